"""Exact vector search: one query against a table, or many queries at once.

One query is fetched to the driver (a single bounded row) and inlined as a
literal, so scoring is a plain projection over the scan and top-k plans as
TakeOrderedAndProject: no join, no shuffle of the corpus. Many queries go
through the blocked cogroup in ``glint.operators.blocked``.

Ties: score descending (unrounded), then key ascending; ``rank`` starts at 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glint.functions import filters as flt
from glint.functions import vectors as vf
from glint.operators import blocked
from glint.operators.requests import has_text

COSINE = "cosine"
DOT = "dot"


class SearchError(ValueError):
    """A search that cannot run: bad k, bad query, unknown key."""


def image_attributes(images: DataFrame) -> DataFrame:
    """One row per image_id (exact repeats collapse): label, split as stored and normalized.

    Repeated records are exact copies, so a distinct over the selected
    columns keeps one row per image_id and lets filters on label pass below it.
    """
    return images.select(
        "image_id",
        "label",
        F.col("split").alias("split_raw"),
        F.lower(F.trim("split")).alias("split"),
    ).distinct()


def search_corpus(published: DataFrame, images: DataFrame) -> DataFrame:
    """Published vectors with the label and normalized split of their image: key, vec, norm, label, split."""
    attrs = image_attributes(images).select(F.col("image_id").alias("key"), "label", "split")
    return published.select(
        F.col("item_key").alias("key"), F.col("embedding").alias("vec"), "norm"
    ).join(attrs, "key", "left")


def default_query_request(requests: DataFrame, dim: int = 64) -> int:
    """Smallest request_id that sets only a usable query vector."""
    row = (
        requests.where(
            F.col("query_vector").isNotNull()
            & ~has_text()
            & F.col("query_image").isNull()
            & vf.is_valid_vector("query_vector", dim)
        )
        .agg(F.min("request_id").alias("rid"))
        .first()
    )
    if row is None or row["rid"] is None:
        raise SearchError("no request carries a usable query vector")
    return int(row["rid"])


def request_vector(requests: DataFrame, request_id: int | None = None, dim: int = 64) -> list[float]:
    """The query vector of one request; it must have ``dim`` finite elements and a norm above zero."""
    rid = default_query_request(requests, dim) if request_id is None else request_id
    row = (
        requests.where(F.col("request_id") == rid)
        .select("query_vector", vf.is_valid_vector("query_vector", dim).alias("ok"))
        .first()
    )
    if row is None or not row["ok"]:
        raise SearchError(f"request {rid} has no usable {dim}-element query vector")
    return [float(x) for x in row["query_vector"]]


def stored_vector(published: DataFrame, item_key: int) -> list[float]:
    row = published.where(F.col("item_key") == item_key).select("embedding").first()
    if row is None:
        raise SearchError(f"{item_key} is not a published key")
    return [float(x) for x in row["embedding"]]


def score_columns(vec: str, norm: str, q: Sequence[float]) -> dict[str, Column]:
    """dot, cosine and corpus-normalized score of every row against a literal query."""
    qn = vf.literal_norm(q)
    if qn == 0:
        raise SearchError("query vector has zero norm")
    d = vf.dot_literal(vec, q)
    return {
        "dot": d,
        "cosine": d / (F.lit(qn) * F.col(norm)),
        "demo": d / F.col(norm),
    }


def check_k(k: int) -> int:
    if k is None or int(k) < 1:
        raise SearchError(f"k must be at least 1, got {k}")
    return int(k)


def top_k(df: DataFrame, k: int, score: str = "score", key: str = "item_key") -> DataFrame:
    """The k best rows by score descending, key ascending, with rank from 1."""
    k = check_k(k)
    best = df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


def materialize_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Compute a result of at most ``n_rows`` rows once and keep it as a local relation."""
    check_k(n_rows)
    rows = df.limit(n_rows).collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


def search_vector(
    published: DataFrame,
    q: Sequence[float],
    k: int = 10,
    metric: str = COSINE,
    where: Column | None = None,
) -> DataFrame:
    """item_key, score, rank of the k nearest published vectors; ``where`` filters before ranking."""
    if metric not in (COSINE, DOT):
        raise SearchError(f"unknown metric {metric}")
    cols = score_columns("embedding", "norm", q)
    scored = published if where is None else published.where(where)
    scored = scored.where(F.col("norm") > 0).select("item_key", cols[metric].alias("score"))
    return top_k(scored, k)


def filter_on_images(text: str | None, corpus_cols: dict[str, Column]) -> Column:
    """Spark predicate for a JSON filter over label, split and item_key; raises FilterError."""
    return flt.predicate(flt.parse_filter(text, flt.SEARCH_COLUMNS), corpus_cols)


def batch_search(queries: DataFrame, corpus: DataFrame, **kwargs) -> DataFrame:
    """request_id, rank, item_key, score for every query row (see ``blocked.search_many``)."""
    hits = blocked.search_many(queries, corpus, **kwargs)
    return hits.select(
        F.col("qid").alias("request_id"), "rank", F.col("key").alias("item_key"), "score", *(
            ["grp"] if "grp" in hits.columns else []
        )
    )
