"""Bring vectors that were made elsewhere into the catalog, and search them there.

A delivery has a key and one number column per vector position. Table and
column names are the caller's; nothing is renumbered or normalized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions import vectors as vf
from glint.operators.search import COSINE, SearchError, search_vector
from glint.sources.catalog import quoted, save_table


def vectors_to_column(delivered: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key, vector, reason`` per delivered key: its numbers in column order as floats, or why it can't be used.

    Reasons are null_key, conflicting_vectors (a key delivered with different
    vectors), and those of ``functions.vectors.vector_status``. A row without any
    number is a NULL vector. Exact repeats count once. Numbers too large for a float are not finite.
    """
    if not columns:
        raise ValueError("a vector needs at least one number column")
    numbers = [F.col(quoted(c)).cast("float") for c in columns]
    rows = delivered.select(F.col(quoted(key)).alias("key"), F.when(F.coalesce(*numbers).isNotNull(), F.array(*numbers)).alias("vector"))
    keys = rows.groupBy("key").agg(
        F.min("vector").alias("vector"), F.max("vector").alias("other"), F.count("*").alias("n"), F.count("vector").alias("n_vectors")
    )
    status = vf.vector_status("vector", len(columns))
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when((F.col("vector") != F.col("other")) | ((F.col("n_vectors") > 0) & (F.col("n_vectors") < F.col("n"))), "conflicting_vectors")
        .when(status != "ok", status)
    )
    return keys.select("key", "vector", reason.alias("reason"))


def import_vectors(
    delivered: DataFrame, key: str, columns: Sequence[str],
    table: str = "images_with_embeddings", key_name: str = "index", vector_name: str = "image_embeddings",
) -> DataFrame:
    """Save the usable vectors as the catalog table ``table``, and the other keys with a reason as ``<table>_rejected``.

    Both replace what an earlier import saved. Returns the saved table.
    """
    checked = save_table(vectors_to_column(delivered, key, columns), f"{table}_checked")
    save_table(checked.where("reason is not null").select(F.col("key").alias(key_name), "reason"), f"{table}_rejected")
    return save_table(checked.where("reason is null").select(F.col("key").alias(key_name), F.col("vector").alias(vector_name)), table)


def search_table(
    spark: SparkSession, table: str, query: Sequence[float], k: int = 10, metric: str = COSINE,
    key_name: str = "index", vector_name: str = "image_embeddings",
) -> DataFrame:
    """``rank``, the key and ``score`` of the ``k`` nearest vectors of a saved table, by its own column names."""
    stored = spark.table(table).select(F.col(quoted(key_name)).alias("item_key"), F.col(quoted(vector_name)).alias("embedding"))
    first = stored.select(F.size("embedding").alias("n")).first()
    if first is not None and first["n"] != len(query):
        raise SearchError(f"{table} holds vectors of {first['n']} numbers; the query has {len(query)}")
    hits = search_vector(stored.withColumn("norm", vf.norm("embedding")), query, k, metric)
    return hits.select("rank", F.col("item_key").alias(key_name), "score")
