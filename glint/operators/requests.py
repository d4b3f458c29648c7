"""Logged search requests: validation, filter clauses, and query frames.

A request names an index and carries exactly one of a query vector, a prompt
or a query image. Validation gives each invalid request one reason, checked in
a fixed order, so only answerable requests reach search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glint.functions import filters as flt
from glint.functions import vectors as vf

DEFAULT_K = 10

# Validation reasons, in the order they are checked.
REASONS = (
    "unknown_index",
    "bad_modality",
    "wrong_query_kind",
    "bad_vector",
    "bad_k",
    "bad_filter",
    "bad_columns",
)

VECTOR_KINDS = ("self_managed_sync", "direct_access")
IMAGE_ENCODER = "grey8-64"
TEXT_ENCODER = "tok-hash-64"


def has_text(col: str = "query_text") -> Column:
    return F.col(col).isNotNull() & F.col(col).rlike(r"(?U)\S")


def modality_columns() -> dict[str, Column]:
    v = F.col("query_vector").isNotNull()
    t = has_text()
    i = F.col("query_image").isNotNull()
    n_set = v.cast("int") + t.cast("int") + i.cast("int")
    kind = F.when(v, "vector").when(t, "text").when(i, "image")
    return {"n_set": n_set, "query_kind": kind}


def with_index(requests: DataFrame, indexes: DataFrame) -> DataFrame:
    """Requests with the named index's settings (NULL when no index has that exact name).

    The index catalog is a handful of rows; the planner broadcasts it by its
    measured size.
    """
    idx = indexes.select(
        F.col("index_name").alias("_index_name"),
        "kind",
        "key_column",
        "vector_column",
        "dimension",
        "metric",
        F.col("encoder_id").alias("index_encoder"),
    )
    return requests.join(idx, requests["index_name"] == idx["_index_name"], "left")


def validation(requests: DataFrame, indexes: DataFrame) -> DataFrame:
    """Every request with ``valid``, ``reason`` and the index settings it named."""
    r = with_index(requests, indexes)
    m = modality_columns()
    r = r.withColumn("n_set", m["n_set"]).withColumn("query_kind", m["query_kind"])
    accepted = (
        F.when(F.col("kind").isin(*VECTOR_KINDS), "vector")
        .when(F.col("index_encoder") == IMAGE_ENCODER, "image")
        .when(F.col("index_encoder") == TEXT_ENCODER, "text")
    )
    allowed = F.array(F.col("key_column"), F.col("vector_column"), F.lit("label"), F.lit("split"))
    bad_columns = F.coalesce(
        F.exists("columns", lambda c: ~F.coalesce(F.array_contains(allowed, c), F.lit(False))), F.lit(False)
    )
    reason = (
        F.when(F.col("_index_name").isNull(), "unknown_index")
        .when(F.col("n_set") != 1, "bad_modality")
        .when(~F.coalesce(F.col("query_kind") == accepted, F.lit(False)), "wrong_query_kind")
        .when(
            (F.col("query_kind") == "vector") & (vf.vector_status("query_vector", F.col("dimension")) != "ok"),
            "bad_vector",
        )
        .when(F.coalesce(F.col("num_results") < 1, F.lit(False)), "bad_k")
        .when(flt.error_of("filters_json").isNotNull(), "bad_filter")
        .when(bad_columns, "bad_columns")
    )
    return r.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate(requests: DataFrame, indexes: DataFrame) -> DataFrame:
    """request_id, valid, reason for every request."""
    return validation(requests, indexes).select("request_id", "valid", "reason")


def vector_queries(
    requests: DataFrame,
    indexes: DataFrame,
    index_names: tuple[str, ...] = ("gallery_images", "gallery_images_dot"),
    validated: DataFrame | None = None,
) -> DataFrame:
    """Valid vector requests on the given indexes as a query frame.

    Columns: qid, qvec, k, metric, filters_json, requested_at, columns.
    ``validated`` is the output of ``validation`` when it was already computed.
    """
    v = validated if validated is not None else validation(requests, indexes)
    return v.where(
        F.col("valid") & (F.col("query_kind") == "vector") & F.col("index_name").isin(*index_names)
    ).select(
        F.col("request_id").alias("qid"),
        F.col("query_vector").alias("qvec"),
        F.coalesce(F.col("num_results"), F.lit(DEFAULT_K)).alias("k"),
        F.col("metric"),
        F.col("filters_json"),
        F.col("requested_at"),
        F.col("columns"),
        F.col("index_name"),
    )


def filter_clauses(requests: DataFrame) -> DataFrame:
    """One row per request and clause of its JSON filter, or one error row at position 0."""
    parsed = requests.where(F.col("filters_json").isNotNull()).select(
        "request_id", F.explode(flt.clause_rows("filters_json")).alias("c")
    )
    return parsed.select(
        "request_id",
        F.col("c.position").alias("position"),
        F.col("c.column_name").alias("column_name"),
        F.col("c.op").alias("op"),
        F.col("c.value").alias("value"),
        F.col("c.error").alias("error"),
    )
