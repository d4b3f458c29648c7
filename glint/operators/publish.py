"""From raw outside vectors to the published vector table, and checks around it.

The published vectors are the latest vector per key from one encoder, kept
only when valid and when an image with that key exists. Every later job
(normalization, search, cells, neighbour graphs) starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.functions import vectors as vf

ENCODER_ID = "vis-enc-64a"
DIMENSION = 64


def image_ids(images: DataFrame) -> DataFrame:
    """Distinct image ids; only the key column is read from the image table."""
    return images.select("image_id").where(F.col("image_id").isNotNull()).distinct()


def latest_vectors(image_vectors: DataFrame, encoder_id: str = ENCODER_ID) -> DataFrame:
    """Latest row per item_key for one encoder (exact repeats count once).

    ``max_by`` aggregates partially on the map side, so a key with a huge
    number of rows still sends one row per task through the shuffle.
    """
    return (
        image_vectors.where(F.col("encoder_id") == encoder_id)
        .groupBy("item_key")
        .agg(F.max_by(F.struct("embedding", "embedded_at"), "embedded_at").alias("latest"))
        .select("item_key", "latest.embedding", "latest.embedded_at")
    )


def vector_outcomes(
    image_vectors: DataFrame, images: DataFrame, encoder_id: str = ENCODER_ID, dim: int = DIMENSION
) -> DataFrame:
    """Every key of the encoder with its latest vector, norm and a reason (NULL when published)."""
    latest = latest_vectors(image_vectors, encoder_id)
    known = image_ids(images).select(F.col("image_id").alias("item_key"), F.lit(True).alias("has_image"))
    return (
        latest.join(known, "item_key", "left")
        .withColumn("valid", vf.is_valid_vector("embedding", dim))
        .withColumn("norm", F.when(F.col("valid"), vf.norm("embedding")))
        .withColumn(
            "reason",
            F.when(~F.col("valid") | ~(F.col("norm") > 0), "invalid_vector").when(
                F.col("has_image").isNull(), "no_image"
            ),
        )
    )


def published_vectors(
    image_vectors: DataFrame, images: DataFrame, encoder_id: str = ENCODER_ID, dim: int = DIMENSION
) -> DataFrame:
    """item_key, embedding, norm, embedded_at of every published key."""
    return (
        vector_outcomes(image_vectors, images, encoder_id, dim)
        .where(F.col("reason").isNull())
        .select("item_key", "embedding", "norm", "embedded_at")
    )


def rejected_keys(
    image_vectors: DataFrame, images: DataFrame, encoder_id: str = ENCODER_ID, dim: int = DIMENSION
) -> DataFrame:
    return (
        vector_outcomes(image_vectors, images, encoder_id, dim)
        .where(F.col("reason").isNotNull())
        .select("item_key", "reason")
    )


def unit_vectors(published: DataFrame) -> DataFrame:
    """item_key, unit (float, each element over the norm in double), norm."""
    return published.select("item_key", vf.scale("embedding", "norm").alias("unit"), "norm")


def vector_status_counts(image_vectors: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Rows per encoder and first failing check (or ok)."""
    return (
        image_vectors.select("encoder_id", vf.vector_status("embedding", dim).alias("status"))
        .groupBy("encoder_id", "status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def keep_with_images(image_vectors: DataFrame, images: DataFrame) -> DataFrame:
    """Vector rows whose key is an image, with their multiplicity and no image column."""
    return image_vectors.join(
        images.select(F.col("image_id").alias("item_key")), "item_key", "left_semi"
    ).select("item_key", "encoder_id", "embedded_at", "embedding")


def join_coverage(image_vectors: DataFrame, images: DataFrame) -> DataFrame:
    """One row of counts before and after keeping vectors with images.

    Both tables are reduced to one row per key first (map-side partial
    counts), then meet in a single full outer join on the key.
    """
    vec_keys = image_vectors.groupBy("item_key").agg(F.count(F.lit(1)).alias("n"))
    img_keys = images.groupBy(F.col("image_id").alias("item_key")).agg(F.count(F.lit(1)).alias("img"))
    joined = vec_keys.join(img_keys, "item_key", "full_outer")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_vector_rows"),
        F.count("n").cast("bigint").alias("n_vector_keys"),
        F.coalesce(F.sum("img"), F.lit(0)).cast("bigint").alias("n_image_rows"),
        F.count(F.when(F.col("item_key").isNotNull(), F.col("img"))).cast("bigint").alias("n_image_ids"),
        F.coalesce(F.sum(F.when(F.col("img").isNotNull() & F.col("item_key").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("n_joined_rows"),
        F.count(F.when(F.col("img").isNull() & F.col("n").isNotNull(), 1)).cast("bigint").alias("n_keys_without_image"),
        F.count(F.when(F.col("n").isNull() & F.col("img").isNotNull() & F.col("item_key").isNotNull(), 1))
        .cast("bigint").alias("n_images_without_vector"),
    )
