"""Exact search of a stored cell index that reads only the cells that can hold a hit.

Each cell has a radius: the widest angle between its centroid and a member. No
member can be nearer to a query than the angle between query and centroid less
that radius, which bounds the scores of the whole cell. A search reads the most
promising cells first; once it has k hits, it needs only those cells whose
bound reaches the k-th score. Counts by label and split tell which cells hold
vectors that pass a filter; the others are not read either.

What is fetched to plan a search has a row per cell, or per cell, label and
split, and doesn't grow with the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.functions import filters as flt
from glint.functions import vectors as vf
from glint.operators import cells as cl
from glint.operators.search import COSINE, DOT, SearchError, check_k, materialize_small, search_vector, top_k

#: Radians that cover rounding in the angles.
SLACK = 1e-6


def cell_bounds(index: DataFrame, centroids: Sequence[Sequence[float]]) -> DataFrame:
    """``cell, least_cosine, least_norm, greatest_norm`` over the members of each cell."""
    near = cl.assign(index.withColumnRenamed("cell", "own"), centroids, "embedding", "norm")
    return near.groupBy(F.col("own").cast("int").alias("cell")).agg(
        F.min("cell_score").alias("least_cosine"), F.min("norm").alias("least_norm"), F.max("norm").alias("greatest_norm")
    )


def cell_members(index: DataFrame) -> DataFrame:
    """``cell, label, split, n``: how many vectors of each label and split a cell holds."""
    return index.groupBy(F.col("cell").cast("int").alias("cell"), "label", "split").agg(F.count("*").alias("n"))


def highest_scores(spark: SparkSession, folder: str, query: Sequence[float], metric: str = COSINE) -> dict[int, float]:
    """For each cell of the index a score that none of its vectors exceeds."""
    size = vf.literal_norm(query)
    if size == 0:
        raise SearchError("query vector has zero norm")
    rows = spark.read.parquet(f"{folder}/cell_bounds").join(spark.read.parquet(f"{folder}/centroids"), "cell").collect()
    found = {}
    for row in rows:
        if len(row["centroid"]) != len(query):
            raise SearchError(f"the index holds vectors of {len(row['centroid'])} numbers; the query has {len(query)}")
        cosine = sum(a * b for a, b in zip(row["centroid"], query)) / (size * vf.literal_norm(row["centroid"]))
        angle = lambda x: math.acos(max(-1.0, min(1.0, x)))
        bound = math.cos(max(0.0, angle(cosine) - angle(row["least_cosine"]) - SLACK))
        if metric == DOT:
            bound *= size * row["greatest_norm" if bound > 0 else "least_norm"]
        found[row["cell"]] = bound
    return found


def passing_members(spark: SparkSession, folder: str, clauses: list[flt.Clause]) -> dict[int, int]:
    """How many vectors of each cell pass the clauses on label and split. Cells without any are left out."""
    known = [c for c in clauses if c.column != "item_key"]
    rows = spark.read.parquet(f"{folder}/cell_members").where(flt.predicate(known, {"label": F.col("label"), "split": F.col("split")}))
    return {r["cell"]: r["n"] for r in rows.groupBy("cell").agg(F.sum("n").alias("n")).collect()}


def search(
    spark: SparkSession, folder: str, query: Sequence[float], k: int = 10, metric: str = COSINE, filter_json: str | None = None,
    read: list[int] | None = None,
) -> DataFrame:
    """``rank, item_key, score, label, split`` of the ``k`` best vectors that pass the filter, exactly.

    ``folder`` is where ``plans.cells.build_index`` stored the index. The cells
    that were read are added to ``read``.
    """
    check_k(k)
    clauses = flt.parse_filter(filter_json, flt.SEARCH_COLUMNS)
    bounds = highest_scores(spark, folder, query, metric)
    members = passing_members(spark, folder, clauses)
    index = spark.read.parquet(f"{folder}/index")
    where = flt.predicate(clauses, {c: F.col(c) for c in ("label", "split", "item_key")})
    order = sorted(members, key=lambda cell: (-bounds[cell], cell))
    read = [] if read is None else read

    def best_of(cells: list[int]) -> DataFrame:
        read.extend(cells)
        rows = index.where(F.col("cell").isin(cells)).where(where)
        hits = search_vector(rows, query, k, metric).drop("rank")
        return hits.join(rows.select("item_key", "label", "split"), "item_key")

    first, held = [], 0
    while len(first) < len(order) and held < k:
        held += members[order[len(first)]]
        first.append(order[len(first)])
    found = materialize_small(best_of(first), k)
    scores = sorted(r["score"] for r in found.select("score").collect())
    # A filter on keys may leave fewer hits than the counts promise; then every cell may hold one.
    least = scores[0] if len(scores) >= k else -math.inf
    rest = [cell for cell in order[len(first) :] if bounds[cell] >= least]
    if rest:
        found = found.union(best_of(rest))
    return top_k(found, k).select("rank", "item_key", "score", "label", "split")
