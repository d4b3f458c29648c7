"""All pairs of vectors above a cosine, without comparing each vector with each other.

Unit vectors with a cosine of at least t are at most r² = 2(1 - t) apart. Their
axes are dealt into groups; in at least one group, such a pair is within an equal
share of r². There, each axis is cut at its median, so the signs of a vector's
coordinates name its cell. For two vectors, add up the squares of each one's
coordinates on the axes where their signs differ: the smaller sum is at most half
the share. So every vector visits the cells that it reaches with that much, and
each near pair meets at least once. What meets is compared on the group's main
axes; pairs that may be near get their exact score. The axes come from a sample
of the vectors, which decides only how much is compared, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.functions.vectors import dot
from glint.operators import blocked
from glint.operators.components import cut_lineage

#: Vectors from which the axes and their medians are learned.
SAMPLE_ROWS = 8192
GROUPS = 4
#: Axes of each group that are used.
GROUP_AXES = 16
#: A cell is cut on until it has so few vectors.
LEAF_ROWS = 256
#: Visitors that are compared at once.
VISITORS = 2048
#: More than the rounding of single-precision distances between points within a unit sphere.
ROUNDING = 2e-5


def learn_axes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal axes (dimension × groups × axes), the widest first and dealt in turn, and the medians on them."""
    centred = units - units.mean(axis=0)
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]
    n = min(GROUP_AXES, units.shape[1] // GROUPS)
    axes = axes[:, : n * GROUPS].reshape(-1, n, GROUPS).transpose(0, 2, 1)
    return axes, np.median(np.tensordot(units, axes, 1), axis=0)


def reached_cells(points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's number with each cell that it reaches, and the reach used up. A cell's bits are the signs on the axes."""
    row, cell, used = np.arange(len(points)), np.zeros(len(points), dtype=np.int64), np.zeros(len(points))
    for axis in range(points.shape[1]):
        x = points[row, axis].astype(np.float64)
        over = used + x * x
        across = over <= reach
        own = (x > 0).astype(np.int64)
        cell = np.concatenate([2 * cell + own, (2 * cell + 1 - own)[across]])
        row, used = np.concatenate([row, row[across]]), np.concatenate([used, over[across]])
    return row, cell, used


def near_points(visitors: np.ndarray, used: np.ndarray, points: np.ndarray, axis: int, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the visitors and points at most ``share`` (squared) apart, of those that meet in a cell.

    The cell is cut on from ``axis``. ``used`` is what each visitor has used of its reach.
    """
    # One more column makes the product x·y - y²/2, which is largest for the nearest points.
    left = np.column_stack([visitors, np.ones(len(visitors), np.float32)])
    right = np.column_stack([points, -0.5 * np.einsum("ij,ij->i", points, points)]).astype(np.float32)
    least = (0.5 * (np.einsum("ij,ij->i", visitors, visitors) - share) - ROUNDING).astype(np.float32)
    cells = [(np.arange(len(visitors)), used, np.arange(len(points)), axis)]
    while cells:
        v, used, p, axis = cells.pop()
        if not len(v) or not len(p):
            continue
        if len(p) > LEAF_ROWS and axis < points.shape[1]:
            x = visitors[v, axis]
            over, above = used + x * x, points[p, axis] > 0
            for side in (False, True):
                at_home = (x > 0) == side
                go = at_home | (over <= share / 2 + ROUNDING)
                cells.append((v[go], np.where(at_home, used, over)[go], p[above == side], axis + 1))
            continue
        for b in range(0, len(p), blocked.TILE_ROWS):
            some = right[p[b : b + blocked.TILE_ROWS]].T
            for a in range(0, len(v), VISITORS):
                rows = v[a : a + VISITORS]
                i, j = np.divmod(blocked._true_places(left[rows] @ some >= least[rows, None]), some.shape[1])
                if len(i):
                    yield rows[i], p[b + j]


def _units(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = np.vstack(batch["vec"].to_numpy(zero_copy_only=False)).astype(np.float64)
    return vectors / batch["norm"].to_numpy(zero_copy_only=False)[:, None]


def _dealt(vectors: DataFrame, axes: np.ndarray, medians: np.ndarray, bits: int, reach: float | None, parts: np.ndarray | None) -> DataFrame:
    """``place, key, used, point`` of each vector in each group: in its own cell or, given a ``reach``, in all that it visits.

    A crowded cell is cut into ``parts`` on both sides, and each part of one side meets each of the other.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["key"].to_numpy()
            points = (np.tensordot(_units(batch), axes, 1) - medians).astype(np.float32)
            for group in range(points.shape[1]):
                row, cell, used = reached_cells(points[:, group, :bits], -1.0 if reach is None else reach)
                place = (group << bits) + cell
                if parts is not None:
                    n = parts[place]
                    own = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)[row] % n
                    copy = np.repeat(np.arange(len(row)), n)
                    other = np.arange(len(copy)) - np.searchsorted(copy, copy)
                    row, used, own = row[copy], used[copy], own[copy]
                    first, second = (other, own) if reach is None else (own, other)
                    place = (place[copy] * parts.max() + first) * parts.max() + second
                flat = points[row, group].reshape(-1)
                lists = pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * points.shape[2], flat)
                yield pa.record_batch([pa.array(place), pa.array(keys[row]), pa.array(used.astype(np.float32)), lists], names=["place", "key", "used", "point"])

    return vectors.select(F.col("key").cast("long"), "vec", "norm").mapInArrow(deal, "place long, key long, used float, point array<float>")


def _candidates(vectors: DataFrame, axes: np.ndarray, medians: np.ndarray, share: float, n: int) -> DataFrame:
    """Pairs of keys ``a < b`` whose vectors are at most ``share`` (squared) apart in a group of axes."""
    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    bits = min(axes.shape[2], int(np.ceil(np.log2(max(n / blocked.BLOCK_ROWS, tasks / GROUPS, 1)))))
    parts = np.ones(GROUPS << bits, dtype=np.int64)
    for place, size in _dealt(vectors, axes, medians, bits, None, None).groupBy("place").count().collect():
        parts[place] = blocked.n_blocks(size, blocked.BLOCK_ROWS)
    points = _dealt(vectors, axes, medians, bits, None, parts)
    visitors = _dealt(vectors, axes, medians, bits, share / 2 + ROUNDING, parts)

    def meet(visitors: pa.Table, points: pa.Table) -> pa.Table:
        found = [np.zeros((0, 2), np.int64)]
        if visitors.num_rows and points.num_rows:
            v, p = (np.concatenate([c.flatten().to_numpy() for c in t["point"].chunks]).reshape(t.num_rows, -1) for t in (visitors, points))
            a, b = visitors["key"].to_numpy(), points["key"].to_numpy()
            found += [np.column_stack([a[i], b[j]])[a[i] != b[j]] for i, j in near_points(v, visitors["used"].to_numpy(), p, bits, share)]
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return visitors.groupBy("place").cogroup(points.groupBy("place")).applyInArrow(meet, "a long, b long").distinct()


def _pays_off(units: np.ndarray, axes: np.ndarray, medians: np.ndarray, share: float) -> bool:
    """Whether visits to cells compare fewer vectors than blocks of all do, judged by a few axes."""
    points = np.tensordot(units[:1024], axes, 1) - medians
    bits = min(8, axes.shape[2])
    visits = sum(len(reached_cells(points[:, g, :bits], share / 2)[0]) for g in range(GROUPS))
    return visits < len(points) << bits


def distinct_pairs_above(vectors: DataFrame, threshold: float) -> DataFrame:
    """``key_a < key_b, score`` of all pairs with a cosine of at least ``threshold``. ``vectors``: key, vec, norm above 0."""
    n = vectors.count()
    sample = vectors.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("vec", "norm").toArrow()
    if n:
        units, share = _units(sample), 2 * (1 - threshold) / GROUPS + ROUNDING
        if units.shape[1] >= GROUPS:
            axes, medians = learn_axes(units)
            if _pays_off(units, axes, medians, share):
                side = lambda k: vectors.select(F.col("key").alias(k), F.col("vec").alias(f"vec_{k}"), F.col("norm").alias(f"norm_{k}"))
                met = _candidates(vectors, axes, medians, share, n).join(side("a"), "a").join(side("b"), "b")
                score = dot("vec_a", "vec_b") / (F.col("norm_a") * F.col("norm_b"))
                return met.select(F.col("a").alias("key_a"), F.col("b").alias("key_b"), score.alias("score")).where(F.col("score") >= threshold)
    return blocked.pairs_above(vectors, threshold, n_corpus=n)


def without_copies(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct vectors above length 0 under their smallest key, and ``key, first`` of all keys whose vector occurs repeatedly."""
    vectors = cut_lineage(corpus.where("norm > 0").groupBy("vec").agg(F.min("key").alias("key"), F.min("norm").alias("norm"), F.count("*").alias("copies")))
    repeated = vectors.where("copies > 1").select("vec", F.col("key").alias("first"))
    return vectors.select("key", "vec", "norm"), corpus.join(repeated, "vec").select("key", "first")


def pairs_above(corpus: DataFrame, threshold: float) -> DataFrame:
    """``key_a < key_b, score`` of all pairs in ``key, vec, norm`` with a cosine of at least ``threshold``."""
    vectors, copies = without_copies(corpus)
    copies = copies.persist()
    own = copies.select("first").distinct().join(vectors, F.col("first") == F.col("key"))
    own = own.select(F.col("key").alias("key_a"), F.col("key").alias("key_b"), (dot("vec", "vec") / (F.col("norm") * F.col("norm"))).alias("score"))
    found = distinct_pairs_above(vectors, threshold).union(own.where(F.col("score") >= threshold))
    for side in ("key_a", "key_b"):
        each = copies.select(F.col("first").alias(side), F.col("key").alias(f"copy_{side}"))
        found = found.join(each, side, "left").withColumn(f"copy_{side}", F.coalesce(f"copy_{side}", side))
    a, b = F.col("copy_key_a"), F.col("copy_key_b")
    # Copies of one vector meet in both orders.
    return found.where((F.col("key_a") != F.col("key_b")) | (a < b)).select(F.least(a, b).alias("key_a"), F.greatest(a, b).alias("key_b"), "score")


def links_above(corpus: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect the same keys as all ``pairs_above``, but with one link for each copy of a vector."""
    vectors, copies = without_copies(corpus)
    pairs = distinct_pairs_above(vectors, threshold).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
    return pairs.union(copies.where("key != first").select("first", "key"))
