"""Jobs over the external index's logged answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.operators import images as im
from glint.operators import publish
from glint.operators import requests as rq
from glint.operators import responses as rs
from glint.plans.search import search_batch_hits
from glint.session import Workspace
from glint.sources.tables import read_table


def parse_service_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed hit rows of the chosen response per request; report requests with no usable response."""
    ws = Workspace(spark, "parse_service_responses")
    responses = read_table(spark, root, "search_responses")
    ws.write(rs.unanswered(responses), "unanswered_requests")
    return ws.write(rs.hits(responses), "service_hits")


def service_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return rs.outcomes(read_table(spark, root, "search_requests"), read_table(spark, root, "search_responses"))


def join_service_hits_to_images(spark: SparkSession, root: str) -> DataFrame:
    """Service hits with their image record and class name; hits without an image are dropped, ranks kept."""
    # Written hits have a known size. Spark takes them for as few as the responses otherwise and sends all to each task.
    hits = Workspace(spark, "join_service_hits_to_images").write(rs.hits(read_table(spark, root, "search_responses")), "hits")
    images = read_table(spark, root, "images").select(
        F.col("image_id").alias("item_key"), "label", "split", im.md5_or_null("image").alias("image_md5")
    ).distinct()
    names = read_table(spark, root, "label_names").select("label", "class_name")
    return hits.join(images, "item_key").join(names, "label", "left").select(
        "request_id", "rank", "item_key", "similarity_score", "label", "class_name", "split", "image_md5"
    )


def compare_service_to_exact(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the service's keys with exact search, per request answered by both."""
    service = rs.hits(read_table(spark, root, "search_responses")).select("request_id", "item_key").distinct()
    # Written once, as it first tells which requests need an exact search.
    service = Workspace(spark, "compare_service_to_exact").write(service, "service_keys")
    exact = search_batch_hits(spark, root, service.select("request_id"))
    published = publish.published_vectors(
        read_table(spark, root, "image_vectors"), read_table(spark, root, "images")
    ).select("item_key", F.lit(True).alias("is_published"))
    e = exact.select("request_id", "item_key", F.lit(True).alias("in_exact"))
    k = exact.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("k"))
    s = service.join(e, ["request_id", "item_key"], "left").join(published, "item_key", "left")
    per_request = s.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_service"),
        F.count("in_exact").cast("int").alias("n_common"),
        F.count(F.when(F.col("is_published").isNull(), 1)).cast("int").alias("n_unknown"),
    )
    return per_request.join(k, "request_id").where(F.col("k") > 0).select(
        "request_id", "k", "n_service", "n_common", (F.col("n_common") / F.col("k")).alias("overlap"), "n_unknown"
    )


def answer_quality_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Per client: requests sent, rejected, answered by the service, and agreement with exact search.

    Shows which callers send requests that cannot be answered and how far
    the external index's answers drift from exact search for each of them.
    """
    requests = read_table(spark, root, "search_requests")
    checked = rq.validate(requests, read_table(spark, root, "vector_indexes"))
    outcome = rs.outcomes(requests, read_table(spark, root, "search_responses"))
    overlap = compare_service_to_exact(spark, root).select("request_id", "overlap")
    per_request = (
        requests.select("request_id", "client_id")
        .join(checked, "request_id")
        .join(outcome.select("request_id", "outcome"), "request_id")
        .join(overlap, "request_id", "left")
    )
    return per_request.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.count(F.when(~F.col("valid"), 1)).cast("bigint").alias("n_rejected"),
        F.count(F.when(F.col("outcome").isin("answered", "answered_empty"), 1)).cast("bigint").alias("n_service_answered"),
        F.avg("overlap").alias("mean_overlap"),
    )


# ---- reference SQL (DuckDB, tables registered as views under their names) ----------------

# Hit rows of the preferred qualifying response per request: keys must be JSON
# integers or quoted decimal strings that fit in 64 bits, scores JSON numbers.
SERVICE_HITS_SQL = """
WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, received_at DESC, response_id DESC) AS rn
  FROM search_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.result') = 'OBJECT'),
w AS (SELECT request_id, body FROM q WHERE rn = 1),
e AS (
  SELECT request_id, ordinality::INTEGER AS rank, elem
  FROM w, unnest(CASE WHEN json_type(body, '$.result.data_array') = 'ARRAY'
                      THEN json_extract(body, '$.result.data_array[*]') ELSE [] END) WITH ORDINALITY AS t(elem, ordinality)),
typed AS (
  SELECT request_id, rank,
    CASE WHEN json_type(elem, '$[0]') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract_string(elem, '$[0]') AS BIGINT) IS NOT NULL
         THEN TRY_CAST(json_extract_string(elem, '$[0]') AS BIGINT)
         WHEN json_type(elem, '$[0]') = 'VARCHAR' AND regexp_full_match(json_extract_string(elem, '$[0]'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(elem, '$[0]') AS BIGINT) END AS item_key,
    CASE WHEN json_type(elem, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(elem, '$[1]') AS DOUBLE) END AS similarity_score
  FROM e)
SELECT request_id, rank, item_key, similarity_score FROM typed
WHERE item_key IS NOT NULL AND similarity_score IS NOT NULL
"""
