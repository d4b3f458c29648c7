"""Jobs over the outside vector table: validation, publishing, normalization, coverage.

Each job takes the folder holding the tables and returns its result; jobs
that publish a table write it below the session's shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glint.operators import publish
from glint.session import Workspace
from glint.sources.tables import read_table


def load_published(spark: SparkSession, root: str) -> DataFrame:
    """The published vectors (latest valid vis-enc-64a vector per key with an image)."""
    return publish.published_vectors(read_table(spark, root, "image_vectors"), read_table(spark, root, "images"))


def validate_vector_column(spark: SparkSession, root: str) -> DataFrame:
    """Rows per encoder and status against the 64-float vector contract."""
    return publish.vector_status_counts(read_table(spark, root, "image_vectors"))


def publish_vector_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the published vector table (replacing the previous one) and its rejected keys."""
    ws = Workspace(spark, "publish_vector_table")
    vectors = read_table(spark, root, "image_vectors")
    images = read_table(spark, root, "images")
    outcomes = ws.write(publish.vector_outcomes(vectors, images), "outcomes")
    ws.write(outcomes.where(F.col("reason").isNotNull()).select("item_key", "reason"), "rejected_keys")
    return ws.write(
        outcomes.where(F.col("reason").isNull()).select("item_key", "embedding", "norm", "embedded_at"),
        "published_vectors",
    )


def l2_normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length form of every published vector, for cosine scoring by dot product."""
    ws = Workspace(spark, "l2_normalize_vectors")
    return ws.write(publish.unit_vectors(load_published(spark, root)), "unit_vectors")


def keep_vectors_with_images(spark: SparkSession, root: str) -> DataFrame:
    return publish.keep_with_images(read_table(spark, root, "image_vectors"), read_table(spark, root, "images"))


def count_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    return publish.join_coverage(read_table(spark, root, "image_vectors"), read_table(spark, root, "images"))


def utc_day(ts: str, spark: SparkSession):
    """yyyy-MM-dd of a timestamp in UTC, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(F.col(ts), tz), "yyyy-MM-dd")


def append_vector_batches(spark: SparkSession, root: str) -> DataFrame:
    """Append the vector rows day by day (UTC day of embedded_at) to a written table.

    The rows are staged once, partitioned by day, so each append reads only
    its own day. Nothing is deduplicated; the report gives the rows of each
    batch and the table's running total.
    """
    ws = Workspace(spark, "append_vector_batches")
    vectors = read_table(spark, root, "image_vectors").withColumn("batch_day", utc_day("embedded_at", spark))
    staged = ws.write(vectors, "staged_batches", partition_by=["batch_day"])
    staged = staged.withColumn("batch_day", F.col("batch_day").cast("string"))
    days = [r["batch_day"] for r in staged.select("batch_day").distinct().orderBy("batch_day").collect()]
    table = ws.fresh("vector_table")
    for day in days:
        staged.where(F.col("batch_day") == day).drop("batch_day").write.mode("append").parquet(table)
    per_day = staged.groupBy("batch_day").agg(F.count(F.lit(1)).alias("n_rows"))
    running = Window.orderBy("batch_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    report = per_day.withColumn("n_total", F.sum("n_rows").over(running))
    if days:
        written = spark.read.parquet(table).count()
        expected = report.agg(F.sum("n_rows")).first()[0]
        if written != expected:
            raise RuntimeError(f"vector table holds {written} rows after appending {expected}")
    return report.select("batch_day", F.col("n_rows").cast("bigint"), F.col("n_total").cast("bigint"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ----------------

# The published vectors as a SQL common table expression.
PUBLISHED_VECTORS_CTE = """
latest AS (
  SELECT item_key, embedding, embedded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY item_key ORDER BY embedded_at DESC) AS rn
    FROM image_vectors WHERE encoder_id = 'vis-enc-64a') WHERE rn = 1),
checked AS (
  SELECT *, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS norm FROM latest
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))),
published AS (
  SELECT item_key, embedding, norm, embedded_at FROM checked
  WHERE norm > 0 AND item_key IN (SELECT image_id FROM images))
"""

VECTOR_STATUS_COUNTS_SQL = """
SELECT encoder_id, status, count(*) AS n_rows FROM (
  SELECT encoder_id, CASE
    WHEN embedding IS NULL THEN 'null_vector'
    WHEN len(embedding) <> 64 THEN 'wrong_length'
    WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL)) THEN 'null_element'
    WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
    WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero_norm'
    ELSE 'ok' END AS status
  FROM image_vectors)
GROUP BY ALL
"""

PUBLISHED_VECTORS_SQL = f"WITH {PUBLISHED_VECTORS_CTE} SELECT * FROM published"

UNIT_VECTORS_SQL = f"""
WITH {PUBLISHED_VECTORS_CTE}
SELECT item_key, list_transform(embedding, lambda x: (x::DOUBLE / norm)::FLOAT) AS unit, norm FROM published
"""

VECTORS_WITH_IMAGES_SQL = """
SELECT item_key, encoder_id, embedded_at, embedding FROM image_vectors
WHERE item_key IN (SELECT image_id FROM images)
"""

JOIN_COVERAGE_SQL = """
SELECT
  (SELECT count(*) FROM image_vectors) AS n_vector_rows,
  (SELECT count(DISTINCT item_key) FROM image_vectors) AS n_vector_keys,
  (SELECT count(*) FROM images) AS n_image_rows,
  (SELECT count(DISTINCT image_id) FROM images) AS n_image_ids,
  (SELECT count(*) FROM image_vectors WHERE item_key IN (SELECT image_id FROM images)) AS n_joined_rows,
  (SELECT count(DISTINCT item_key) FROM image_vectors
     WHERE item_key NOT IN (SELECT image_id FROM images)) AS n_keys_without_image,
  (SELECT count(DISTINCT image_id) FROM images
     WHERE image_id NOT IN (SELECT item_key FROM image_vectors)) AS n_images_without_vector
"""
