"""Exact many-query vector search without a cross join.

Queries and corpus are hashed into blocks; every (query block, corpus block)
pair meets in one cogroup task, which scores the pair with one NumPy matrix
product and emits only each query's local top-k. Scores of the candidates are
then recomputed exactly (element-order sums in double, as SQL would), and a
window per query merges the local lists. No row is ever emitted per pair, a
task holds at most one block of each side, and the shuffle carries each
query once per corpus block and each vector once per query block.

The same task shape serves cell-probing search: the block key is then a cell
(split into sub-blocks when a cell is hot) instead of a hash bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glint.functions import filters as flt

#: Rows of a block on either side. Each row is copied once per block of the other side.
BLOCK_ROWS = 1 << 17
#: Hits that the queries of a cell's block ask for together. A task holds them until it ends.
BLOCK_HITS = 1 << 20

HIT_SCHEMA = "qid bigint, key bigint, score double, grp bigint, k int"


def n_blocks(n_rows: int, rows_per_block: int) -> int:
    return max(1, math.ceil(n_rows / rows_per_block))


def grid_side(df: DataFrame, n_rows: int, rows_per_block: int) -> int:
    """Blocks on one side of a grid that has a task for every core, whatever the sizes."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_blocks(n_rows, rows_per_block), math.ceil(math.sqrt(cores)))


def grid_shape(cores: int, n_queries: int, n_corpus: int, query_rows: int, corpus_rows: int) -> tuple[int, int]:
    """How many blocks to cut queries and corpus into, so that each core has a task if there is work for it.

    Each vector is copied once per block of queries, so queries are cut only
    where they are many: a block has at least ``QUERY_CHUNK_ROWS`` of them.
    """
    by_work = min(n_queries // QUERY_CHUNK_ROWS, math.isqrt(cores))
    n_left = max(n_blocks(n_queries, query_rows), by_work)
    by_cores = min(math.ceil(cores / n_left), n_blocks(n_corpus, QUERY_CHUNK_ROWS))
    return n_left, max(n_blocks(n_corpus, corpus_rows), by_cores)


def hash_grid(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, n_left: int, n_right: int
) -> tuple[DataFrame, DataFrame]:
    """Give both sides block columns _lb, _rb so that each pair of blocks shares one key.

    Blocks come from a hash of the unique key, so they stay even however the
    data is ordered or skewed.
    """
    l = left.withColumn("_lb", F.pmod(F.xxhash64(F.col(left_key)), F.lit(n_left)).cast("int")).withColumn(
        "_rb", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1)))
    )
    r = right.withColumn("_rb", F.pmod(F.xxhash64(F.col(right_key)), F.lit(n_right)).cast("int")).withColumn(
        "_lb", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1)))
    )
    return l, r


def _stack(values: pd.Series, dim: int | None = None) -> np.ndarray:
    if len(values) == 0:
        return np.zeros((0, dim or 0), dtype=np.float64)
    return np.vstack(values.to_numpy()).astype(np.float64)


def exact_dots(q: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Σ q_i·v_i for each row, summed in element order like the SQL expression."""
    if rows.shape[0] == 0:
        return np.zeros(0)
    return np.cumsum(rows * q, axis=1)[:, -1]


def exact_norms(rows: np.ndarray) -> np.ndarray:
    if rows.shape[0] == 0:
        return np.zeros(0)
    return np.sqrt(np.cumsum(rows * rows, axis=1)[:, -1])


def _corpus_columns(cdf: pd.DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    cols: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    if "key" in cdf:
        keys = cdf["key"].to_numpy(dtype=np.int64)
        cols["item_key"] = (keys, np.ones(len(keys), dtype=bool))
    if "label" in cdf:
        lab = cdf["label"]
        present = lab.notna().to_numpy()
        cols["label"] = (lab.fillna(0).to_numpy(dtype=np.int64), present)
    if "split" in cdf:
        sp = cdf["split"]
        cols["split"] = (sp.to_numpy(dtype=object), sp.notna().to_numpy())
    return cols


#: Queries and vectors that are prepared at once.
QUERY_CHUNK_ROWS = 1024
CHUNK_ROWS = 8192
#: Queries and vectors whose scores fit into a core's cache.
TILE_QUERIES = 256
TILE_ROWS = 1024
#: So many queries with the same filter are scored on their own, against only the vectors that pass it.
OWN_FILTER_QUERIES = 32
#: Pairs whose exact scores are computed at once.
EXACT_PAIRS = 1 << 16


def _hits(qid: np.ndarray, key: np.ndarray, score: np.ndarray, k: np.ndarray, grp: int = -1) -> pd.DataFrame:
    return pd.DataFrame({"qid": qid, "key": key, "score": score, "grp": np.full(len(qid), grp, np.int64), "k": k.astype(np.int32)})


def _pair_dots(Q: np.ndarray, C: np.ndarray, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """``exact_dots`` of the given pairs of rows."""
    dots = np.empty(len(query))
    for at in range(0, len(query), EXACT_PAIRS):
        some = slice(at, at + EXACT_PAIRS)
        dots[some] = np.cumsum(C[row[some]] * Q[query[some]], axis=1)[:, -1]
    return dots


def _order(query: np.ndarray, key: np.ndarray, score: np.ndarray) -> np.ndarray:
    """``np.lexsort((key, -score, query))``. One number sorts all but the closest scores, which takes much less time."""
    down = (0.0 - score.astype(np.float64)).view(np.int64)
    down = (down ^ ((down >> 63) & np.int64((1 << 63) - 1))).view(np.uint64) ^ np.uint64(1 << 63)
    bits = int(query.max(initial=0)).bit_length()
    if bits:
        down = (query.astype(np.uint64) << np.uint64(64 - bits)) | (down >> np.uint64(bits))
    order = np.argsort(down)
    down = down[order]
    same = np.zeros(len(order) + 1, dtype=bool)
    same[1:-1] = down[1:] == down[:-1]
    close = np.flatnonzero(same[1:] | same[:-1])
    some = order[close]
    order[close] = some[np.lexsort((key[some], -score[some], query[some]))]
    return order


def _best(query: np.ndarray, key: np.ndarray, score: np.ndarray, ks: np.ndarray, worst: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per query the k best hits, score descending, key ascending. The k-th score goes to ``worst``."""
    order = _order(query, key, score)
    query, key, score = query[order], key[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    last = place == ks[query] - 1
    worst[query[last]] = score[last]
    keep = place < ks[query]
    return query[keep], key[keep], score[keep]


def _lower_bounds(scores: np.ndarray, k: int) -> np.ndarray:
    """A score that the k-th largest of each row reaches: the k-th of its columns. -inf for a row that is shorter."""
    if k > scores.shape[1]:
        return np.full(len(scores), -np.inf, dtype=scores.dtype)
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def _true_places(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for large arrays with few true values: eight are looked at together."""
    flags = flags.reshape(-1)
    if len(flags) % 8:
        return np.flatnonzero(flags)
    eights = np.flatnonzero(flags.view(np.uint64) != 0)
    places = (eights[:, None] * 8 + np.arange(8)).reshape(-1)
    return places[flags[places]]


def _main_axes(C: np.ndarray) -> np.ndarray | None:
    """Orthogonal axes that hold nearly all of the vectors ``C``, or None if these need over half of the dimensions.

    Vectors from a model with a small input or inner layer lie in few dimensions.
    """
    sizes, axes = np.linalg.eigh(C.T @ C)
    n = int((np.cumsum(np.maximum(sizes, 0)) > 1e-12 * sizes.sum()).sum())
    return axes[:, len(sizes) - n :] if 0 < n <= len(sizes) // 2 else None


def top_k_block(
    qdf: pd.DataFrame,
    cdf: pd.DataFrame,
    *,
    exclude_self: bool = False,
    group_col: str | None = None,
    filter_columns: Mapping[str, str] = flt.SEARCH_COLUMNS,
    min_score: float | None = None,
    upper_only: bool = False,
    decode: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> pd.DataFrame:
    """Local exact top-k of one query block against one corpus block.

    qdf: qid, qvec, k, metric ('cosine' or 'dot'), filters_json.
    cdf: key, vec, norm, and any of label, split, plus ``group_col``.
    With ``group_col`` the top-k is kept per query and group value.
    With ``min_score`` every candidate at or above it is kept instead of a top-k.
    ``decode`` adds vec and norm to a slice that holds its vectors in another form.
    Such vectors are rough anyway, so their scores stay in single precision.

    Vectors are scored in single precision first, in tiles that fit into a core's
    cache, and in few dimensions if they lie in few. Only pairs that may beat a
    query's k-th score so far, given the largest possible error, get an exact
    score. So memory stays flat, and the work per pair is little more than the
    matrix product.
    """
    options = dict(exclude_self=exclude_self, filter_columns=filter_columns, min_score=min_score, upper_only=upper_only,
                   decode=decode, chunk_rows=chunk_rows)
    nothing = _hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    if len(qdf) == 0 or len(cdf) == 0:
        return nothing
    if group_col is not None:
        groups = [top_k_block(qdf, rows, **options).assign(grp=np.int64(g)) for g, rows in cdf.groupby(group_col)]
        return pd.concat([nothing, *groups], ignore_index=True)

    qids = qdf["qid"].to_numpy(dtype=np.int64)
    ks = qdf["k"].to_numpy(dtype=np.int64) if "k" in qdf else np.zeros(len(qdf), dtype=np.int64)
    dot = (qdf["metric"] == "dot").to_numpy() if "metric" in qdf else np.zeros(len(qdf), dtype=bool)
    texts = qdf["filters_json"] if "filters_json" in qdf else pd.Series([None] * len(qdf), dtype=object)
    filter_of, texts = pd.factorize(texts.to_numpy(dtype=object))
    clauses = [flt.parse_filter(text, filter_columns) for text in texts]
    Q = _stack(qdf["qvec"])
    qn = exact_norms(Q)
    length = np.where(qn > 0, qn, 1.0)
    directions = (Q / length[:, None]).astype(np.float32)
    # Queries with the same metric and filter stand together.
    order = np.lexsort((filter_of, dot))
    order = order[(dot | (qn > 0))[order] & ((ks > 0) | (min_score is not None))[order]]
    own_filter = (filter_of >= 0) & (np.bincount(filter_of + 1, minlength=len(texts) + 1)[filter_of + 1] >= OWN_FILTER_QUERIES)
    kind = np.where(own_filter, filter_of, -1)
    order = order[np.lexsort((kind[order], dot[order]))]
    ends = np.flatnonzero(np.append(True, (np.diff(kind[order]) != 0) | (np.diff(dot[order].astype(int)) != 0)))[: len(order)]
    slices = [rows[at : at + QUERY_CHUNK_ROWS] for rows in np.split(order, ends[1:]) for at in range(0, len(rows), QUERY_CHUNK_ROWS)]
    worst = np.full(len(qdf), -np.inf if min_score is None else min_score)
    held = [[(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))] for _ in slices]
    axes, axes_known = None, False

    for start in range(0, len(cdf), chunk_rows):
        part = cdf.iloc[start : start + chunk_rows]
        part = part if decode is None else decode(part)
        part = part[part["norm"] > 0].sort_values("key")
        if len(part) == 0:
            continue
        C, cn, keys = _stack(part["vec"]), part["norm"].to_numpy(dtype=np.float64), part["key"].to_numpy(dtype=np.int64)
        columns = _corpus_columns(part)
        masks: dict[int, np.ndarray] = {}
        lengths = exact_norms(C)
        longest = lengths.max() or 1.0
        if not axes_known:
            # Finding axes pays off if many queries use them.
            axes_known = True
            axes = _main_axes(C / np.maximum(lengths, 1e-300)[:, None]) if len(order) >= 2 * C.shape[1] >= 256 else None
            looked_for = directions if axes is None else (directions.astype(np.float64) @ axes).astype(np.float32)
        for i, rows in enumerate(slices):
            by_dot = dot[rows[0]]
            scale = np.full(len(cn), longest) if by_dot else cn
            if i == 0 or by_dot != dot[slices[i - 1][0]]:
                scaled = C / scale[:, None]
                error = (C.shape[1] + 8) * 2.0**-23 * max(1.0, (lengths / scale).max())
                if axes is not None:
                    within = scaled @ axes
                    error += exact_norms(scaled - within @ axes.T).max()
                    scaled = within
                scaled = scaled.astype(np.float32)
            for f in np.unique(filter_of[rows]):
                if f >= 0 and f not in masks:
                    masks[f] = flt.numpy_mask(clauses[f], columns)
            filtered = (filter_of[rows] >= 0).any()
            passing = np.flatnonzero(masks[filter_of[rows[0]]]) if own_filter[rows[0]] else None
            seen, seen_keys = (scaled, keys) if passing is None else (scaled[passing], keys[passing])

            def score(rows: np.ndarray, a: int, b: int) -> np.ndarray:
                scores = looked_for[rows] @ seen[a:b].T
                if passing is None and filtered:
                    ends = np.flatnonzero(np.diff(filter_of[rows], prepend=-2, append=-2))
                    for first, last in zip(ends, ends[1:]):
                        if filter_of[rows[first]] >= 0:
                            np.copyto(scores[first:last], -np.inf, where=~masks[filter_of[rows[first]]][a:b])
                if exclude_self:
                    first, last = (np.searchsorted(seen_keys[a:b], qids[rows], side) for side in ("left", "right"))
                    own = np.repeat(np.arange(len(rows)), last - first)
                    scores[own, np.arange(len(own)) - np.searchsorted(own, own) + first[own]] = -np.inf
                return scores

            limit = worst[rows] / (length[rows] * longest if by_dot else 1.0) - error
            fresh = np.isneginf(limit)
            for k in np.unique(ks[rows[fresh]]):
                some = np.flatnonzero(fresh & (ks[rows] == k))
                # Exact scores of long vectors cost more, so they are worth a closer bound.
                limit[some] = _lower_bounds(score(rows[some], 0, max(2048, 8 * int(k), 16 * C.shape[1])), k) - 2 * error
            limit = np.maximum(limit, np.finfo(np.float32).min).astype(np.float32)
            near = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
            for a in range(0, len(seen), TILE_ROWS):
                for at in range(0, len(rows), TILE_QUERIES):
                    scores = score(rows[at : at + TILE_QUERIES], a, a + TILE_ROWS)
                    query, row = np.divmod(_true_places(scores >= limit[at : at + TILE_QUERIES, None]), scores.shape[1])
                    near.append((query + at, row + a, scores[query, row] if decode is not None else np.zeros(len(row), np.float32)))
            query, row, rough = map(np.concatenate, zip(*near))
            query, row = rows[query], row if passing is None else passing[row]
            if upper_only:
                later = keys[row] > qids[query]
                query, row, rough = query[later], row[later], rough[later]
            if decode is not None:
                exact = rough * (length[query] * longest if by_dot else 1.0)
            else:
                exact = _pair_dots(Q, C, query, row)
                if not by_dot:
                    exact = exact / (qn[query] * cn[row])
            if min_score is not None:
                query, row, exact = (x[exact >= min_score] for x in (query, row, exact))
            held[i].append((query, keys[row], exact))
            # Sorting waits until there is enough to sort.
            if min_score is None and 2 * sum(len(x[0]) for x in held[i][1:]) > len(held[i][0][0]):
                held[i] = [_best(*map(np.concatenate, zip(*held[i])), ks, worst)]

    query, key, score = map(np.concatenate, zip(*[x for some in held for x in some])) if held else (np.zeros(0, np.int64),) * 3
    if min_score is None:
        query, key, score = _best(query, key, score, ks, worst)
    else:
        order = np.lexsort((key, query))
        query, key, score = query[order], key[order], score[order]
    return _hits(qids[query], key, score.astype(np.float64), ks[query])


def top_k_of_lists(qdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
    """Exact top-k of each query among only the vectors that its row lists in ``keys``.

    qdf: qid, qvec, k, metric, keys. cdf: key, vec, norm, in the order of the keys.
    """
    if len(qdf) == 0 or len(cdf) == 0:
        return _hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    Q, C, keys = _stack(qdf["qvec"]), _stack(cdf["vec"]), cdf["key"].to_numpy(dtype=np.int64)
    qids, ks = qdf["qid"].to_numpy(dtype=np.int64), qdf["k"].to_numpy(dtype=np.int64)
    query = np.repeat(np.arange(len(qdf)), [len(x) for x in qdf["keys"]])
    row = np.searchsorted(keys, np.concatenate(qdf["keys"].to_numpy()))
    score = _pair_dots(Q, C, query, row)
    cosine = (qdf["metric"] != "dot").to_numpy()[query]
    score[cosine] /= (exact_norms(Q)[query] * cdf["norm"].to_numpy(dtype=np.float64)[row])[cosine]
    query, key, score = _best(query, keys[row], score, ks, np.zeros(len(qdf)))
    return _hits(qids[query], key, score, ks[query])


def cogroup_top_k(
    left: DataFrame,
    right: DataFrame,
    group_keys: list[str],
    block_fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str = HIT_SCHEMA,
) -> DataFrame:
    """Run ``block_fn`` once per group of ``group_keys`` present on both sides."""

    def _run(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        return block_fn(lp, rp)

    return left.groupBy(*group_keys).cogroup(right.groupBy(*group_keys)).applyInPandas(_run, schema)


def merge_top_k(hits: DataFrame, k: Column | int, partition: list[str] | None = None) -> DataFrame:
    """Keep the k best local hits per query: score descending, key ascending; add rank."""
    part = partition or ["qid"]
    w = Window.partitionBy(*part).orderBy(F.col("score").desc(), F.col("key").asc())
    k_col = k if isinstance(k, Column) else F.lit(k)
    return hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k_col)


def search_many(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    exclude_self: bool = False,
    group_col: str | None = None,
    per_group_k: int | None = None,
    filter_columns: Mapping[str, str] = flt.SEARCH_COLUMNS,
    query_rows_per_block: int = BLOCK_ROWS,
    corpus_rows_per_block: int = BLOCK_ROWS,
    n_queries: int | None = None,
    n_corpus: int | None = None,
    decode: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
) -> DataFrame:
    """Exact top-k for every query row.

    queries: qid, qvec array<float>, k int, metric string, filters_json string.
    corpus: key, vec array<float>, norm double, plus filter or group columns.
    ``decode`` makes vec and norm inside the tasks, from what the corpus holds instead.
    Returns qid, rank, key, score (and grp when ``group_col`` is given).
    """
    nq = n_queries if n_queries is not None else queries.count()
    nc = n_corpus if n_corpus is not None else corpus.count()
    if nq == 0 or nc == 0:
        schema = "qid bigint, rank int, key bigint, score double" + (", grp bigint" if group_col else "")
        return queries.sparkSession.createDataFrame([], schema)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    l, r = hash_grid(queries, corpus, "qid", "key", *grid_shape(cores, nq, nc, query_rows_per_block, corpus_rows_per_block))

    def _block(qdf, cdf):
        return top_k_block(qdf, cdf, exclude_self=exclude_self, group_col=group_col,
                           filter_columns=filter_columns, decode=decode)

    hits = cogroup_top_k(l, r, ["_lb", "_rb"], _block)
    if group_col is not None:
        merged = merge_top_k(hits, per_group_k if per_group_k is not None else F.col("k"), ["qid", "grp"])
        return merged.select("qid", F.col("rank").cast("int"), "key", "score", "grp")
    merged = merge_top_k(hits, F.col("k"))
    return merged.select("qid", F.col("rank").cast("int"), "key", "score")


def pairs_above(
    corpus: DataFrame,
    threshold: float,
    *,
    rows_per_block: int = BLOCK_ROWS,
    n_corpus: int | None = None,
) -> DataFrame:
    """All pairs key_a < key_b with cosine ≥ threshold (a thresholded self-join).

    Only the block pairs on or above the diagonal meet, so each pair is scored
    once; scores are recomputed exactly before the threshold is applied.
    """
    n = n_corpus if n_corpus is not None else corpus.count()
    nb = grid_side(corpus, n, rows_per_block)
    base = corpus.withColumn("_b", F.pmod(F.xxhash64("key"), F.lit(nb)).cast("int"))
    # Left copy of block b meets right blocks j >= b; right copy meets left blocks i <= b.
    left = base.withColumn("_rb", F.explode(F.sequence(F.col("_b"), F.lit(nb - 1)))).withColumnRenamed("_b", "_lb")
    right = base.withColumn("_lb", F.explode(F.sequence(F.lit(0), F.col("_b")))).withColumnRenamed("_b", "_rb")
    left = left.select(F.col("key").alias("qid"), F.col("vec").alias("qvec"), "_lb", "_rb")

    def _block(qdf, cdf):
        # On the diagonal each pair is met twice, so keep key > qid there;
        # off the diagonal every pair is met once, in either key order.
        diagonal = len(qdf) > 0 and int(qdf["_lb"].iloc[0]) == int(qdf["_rb"].iloc[0])
        return top_k_block(qdf, cdf, min_score=threshold, upper_only=diagonal)

    hits = cogroup_top_k(left, right, ["_lb", "_rb"], _block)
    return hits.select(
        F.least("qid", "key").alias("key_a"), F.greatest("qid", "key").alias("key_b"), "score"
    )


def cell_grid(
    queries: DataFrame,
    corpus: DataFrame,
    cell_sizes: Mapping[int, int],
    probe_counts: Mapping[int, int],
    corpus_rows_per_block: int = BLOCK_ROWS,
    query_rows_per_block: int = BLOCK_ROWS,
    probe_hits: Mapping[int, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Block columns for cell-probing search, splitting hot cells on both sides.

    queries carry ``probe`` (one probed cell per row); corpus carries ``cell``.
    A cell with many vectors is cut into sub-blocks by key hash, a cell probed
    by many queries into query sub-blocks; every query sub-block meets every
    vector sub-block of its cell, so no task holds more than one block a side.
    ``probe_hits`` are the hits that each cell's queries ask for; where they are
    many, fewer queries make a block.
    """
    cells = sorted(set(cell_sizes) | set(probe_counts))
    csub = {c: n_blocks(cell_sizes.get(c, 0), corpus_rows_per_block) for c in cells}
    hits = probe_hits or {}
    qsub = {c: max(n_blocks(probe_counts.get(c, 0), query_rows_per_block), n_blocks(hits.get(c, 0), BLOCK_HITS)) for c in cells}

    def lookup(table: Mapping[int, int], cell: Column) -> Column:
        m = F.create_map(*[x for c in cells for x in (F.lit(c), F.lit(table[c]))])
        return F.coalesce(m[cell], F.lit(1))

    q = queries.withColumn("_cell", F.col("probe")).withColumn(
        "_qs", F.pmod(F.xxhash64("qid"), lookup(qsub, F.col("probe"))).cast("int")
    ).withColumn("_cs", F.explode(F.sequence(F.lit(0), lookup(csub, F.col("probe")) - 1)))
    c = corpus.withColumn("_cell", F.col("cell")).withColumn(
        "_cs", F.pmod(F.xxhash64("key"), lookup(csub, F.col("cell"))).cast("int")
    ).withColumn("_qs", F.explode(F.sequence(F.lit(0), lookup(qsub, F.col("cell")) - 1)))
    return q, c


def count_passing(
    filters: DataFrame,
    corpus: DataFrame,
    filter_columns: Mapping[str, str] = flt.SEARCH_COLUMNS,
    filters_per_block: int = 1024,
    corpus_rows_per_block: int = 65536,
) -> DataFrame:
    """filters_json, n_passing: corpus rows passing each distinct JSON filter.

    Filters and corpus meet block by block; each task counts its corpus block
    for its filters and the partial counts are summed per filter.
    """
    nf = filters.count()
    nc = corpus.count()
    if nf == 0:
        return filters.sparkSession.createDataFrame([], "filters_json string, n_passing bigint")
    l, r = hash_grid(
        filters.select("filters_json"), corpus.select("key", "label", "split"), "filters_json", "key",
        n_blocks(nf, filters_per_block), n_blocks(nc, corpus_rows_per_block),
    )

    def _count(fdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        cols = _corpus_columns(cdf)
        texts, counts = [], []
        for text in fdf["filters_json"]:
            n = 0
            if len(cdf):
                n = int(flt.numpy_mask(flt.parse_filter(text, filter_columns), cols).sum())
            texts.append(text)
            counts.append(n)
        return pd.DataFrame({"filters_json": pd.Series(texts, dtype=object), "n_passing": pd.Series(counts, dtype="int64")})

    partial = l.groupBy("_lb", "_rb").cogroup(r.groupBy("_lb", "_rb")).applyInPandas(
        _count, "filters_json string, n_passing bigint"
    )
    return partial.groupBy("filters_json").agg(F.sum("n_passing").cast("bigint").alias("n_passing"))


def count_passing_by_cell(
    filters: DataFrame,
    corpus: DataFrame,
    n_cells: int,
    filter_columns: Mapping[str, str] = flt.SEARCH_COLUMNS,
    filters_per_block: int = 1024,
    corpus_rows_per_block: int = 65536,
) -> DataFrame:
    """filters_json, passing (array<bigint> of length n_cells): vectors per cell passing each filter.

    A NULL filter passes everything. Partial counts per block are summed
    element by element.
    """
    nf = filters.count()
    nc = corpus.count()
    l, r = hash_grid(
        filters.select("filters_json"), corpus.select("key", "label", "split", "cell"), "filters_json", "key",
        n_blocks(nf, filters_per_block), n_blocks(nc, corpus_rows_per_block),
    )

    def _count(fdf: pd.DataFrame, cdf: pd.DataFrame) -> pd.DataFrame:
        cols = _corpus_columns(cdf)
        cells = cdf["cell"].to_numpy(dtype=np.int64) if len(cdf) else np.zeros(0, dtype=np.int64)
        texts, counts = [], []
        for text in fdf["filters_json"]:
            if len(cdf):
                mask = flt.numpy_mask(flt.parse_filter(text, filter_columns), cols)
                c = np.bincount(cells[mask], minlength=n_cells)[:n_cells]
            else:
                c = np.zeros(n_cells, dtype=np.int64)
            texts.append(text)
            counts.append(c.astype(np.int64))
        return pd.DataFrame({"filters_json": pd.Series(texts, dtype=object), "passing": counts})

    partial = l.groupBy("_lb", "_rb").cogroup(r.groupBy("_lb", "_rb")).applyInPandas(
        _count, "filters_json string, passing array<bigint>"
    )
    exploded = partial.select("filters_json", F.posexplode("passing").alias("cell", "n"))
    per_cell = exploded.groupBy("filters_json", "cell").agg(F.sum("n").alias("n"))
    return per_cell.groupBy("filters_json").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("cell", "n"))), lambda e: e["n"]).alias("passing")
    )
