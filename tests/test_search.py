import numpy as np
import pandas as pd
import pytest

from glint.operators import blocked
from glint.operators import search as sr

SPLITS = ["train", "test", "validation", None]


def _corpus(spark, n=300, d=8, seed=1):
    rng = np.random.default_rng(seed)
    vecs = rng.normal(size=(n, d)).astype(np.float32)
    vecs[5] = vecs[4] * 2  # same direction as key 4: ties under cosine
    rows = []
    for i in range(n):
        v = [float(x) for x in vecs[i]]
        norm = float(np.sqrt(np.cumsum(np.float64(vecs[i]) ** 2)[-1]))
        label = None if i % 17 == 0 else int(i % 6)
        rows.append((i, v, norm, label, SPLITS[i % 4]))
    df = spark.createDataFrame(rows, "key bigint, vec array<float>, norm double, label bigint, split string")
    return df, vecs, rows


def _queries(spark, vecs, specs):
    rows = [(qid, [float(x) for x in vecs[src]], k, metric, fj) for qid, src, k, metric, fj in specs]
    return spark.createDataFrame(rows, "qid bigint, qvec array<float>, k int, metric string, filters_json string")


def _brute(q, rows, k, metric, fj):
    from glint.functions import filters as flt

    clauses = flt.parse_filter(fj)
    out = []
    q64 = np.array(q, dtype=np.float64)
    qn = np.sqrt(np.cumsum(q64 * q64)[-1])
    for key, v, norm, label, split in rows:
        ok = True
        for c in clauses:
            val = {"label": label, "split": split, "item_key": key}[c.column]
            if val is None:
                ok = False
                break
            ok = ok and {"=": val == c.value, "<": val < c.value, ">": val > c.value,
                         "<=": val <= c.value, ">=": val >= c.value}[c.op]
        if not ok:
            continue
        d = float(np.cumsum(np.array(v, dtype=np.float64) * q64)[-1])
        out.append((key, d / (qn * norm) if metric == "cosine" else d))
    out.sort(key=lambda t: (-t[1], t[0]))
    return out[:k]


SPECS = [
    (100, 4, 10, "cosine", None),
    (101, 7, 5, "dot", '{"label >=": 2, "label <": 5}'),
    (102, 9, 50, "cosine", '{"split": "test"}'),
    (103, 11, 3, "cosine", '{"item_key": 12}'),
    (104, 13, 1000, "dot", None),
]


@pytest.mark.parametrize("qb, cb", [(1024, 8192), (2, 37)])
def test_blocked_search_equals_brute_force_under_any_blocking(spark, qb, cb):
    corpus, vecs, rows = _corpus(spark)
    queries = _queries(spark, vecs, SPECS)
    got = blocked.search_many(queries, corpus, query_rows_per_block=qb, corpus_rows_per_block=cb).collect()
    for qid, src, k, metric, fj in SPECS:
        mine = sorted((r["rank"], r["key"], r["score"]) for r in got if r["qid"] == qid)
        want = _brute(vecs[src], rows, k, metric, fj)
        assert [(key) for _, key, _ in mine] == [key for key, _ in want]
        assert [s for _, _, s in mine] == [s for _, s in want]
        assert [rank for rank, _, _ in mine] == list(range(1, len(want) + 1))


def test_query_equal_to_a_stored_vector_ties_at_one(spark):
    corpus, vecs, rows = _corpus(spark)
    queries = _queries(spark, vecs, [(1, 4, 3, "cosine", None)])
    got = sorted(blocked.search_many(queries, corpus).collect(), key=lambda r: r["rank"])
    assert [r["key"] for r in got[:2]] == [4, 5]
    assert abs(got[0]["score"] - 1.0) < 1e-12 and got[0]["score"] == got[1]["score"] or abs(got[1]["score"] - 1) < 1e-7


def test_single_query_top_k_is_a_prefix_and_ignores_scale(spark):
    corpus, vecs, rows = _corpus(spark)
    pub = corpus.selectExpr("key as item_key", "vec as embedding", "norm")
    q = [float(x) for x in vecs[3]]
    top5 = [r["item_key"] for r in sr.search_vector(pub, q, 5).orderBy("rank").collect()]
    top6 = [r["item_key"] for r in sr.search_vector(pub, q, 6).orderBy("rank").collect()]
    scaled = [r["item_key"] for r in sr.search_vector(pub, [x * 3 for x in q], 5).orderBy("rank").collect()]
    assert top6[:5] == top5 and scaled == top5
    with pytest.raises(sr.SearchError):
        sr.search_vector(pub, q, 0)


def test_pairs_above_threshold_equal_brute_force(spark):
    corpus, vecs, rows = _corpus(spark, n=120, d=3)
    got = {(r["key_a"], r["key_b"]) for r in blocked.pairs_above(corpus, 0.9, rows_per_block=17).collect()}
    v = vecs.astype(np.float64)
    n = np.sqrt((v * v).sum(1))
    want = set()
    for a in range(len(rows)):
        for b in range(a + 1, len(rows)):
            d = float(np.cumsum(v[a] * v[b])[-1]) / (rows[a][2] * rows[b][2])
            if d >= 0.9:
                want.add((a, b))
    assert got == want and (4, 5) in got


def test_scoring_a_block_in_slices_changes_nothing(spark):
    corpus, vecs, rows = _corpus(spark)
    cdf = corpus.toPandas()
    qdf = _queries(spark, vecs, SPECS).toPandas()

    def norm(df):
        return sorted(map(tuple, df[["qid", "key", "score", "grp"]].itertuples(index=False)))

    for kwargs in ({}, {"group_col": "label"}, {"exclude_self": True}):
        whole = blocked.top_k_block(qdf, cdf, **kwargs)
        sliced = blocked.top_k_block(qdf, cdf, chunk_rows=7, **kwargs)
        assert norm(whole) == norm(sliced)
    pairs_whole = blocked.top_k_block(qdf, cdf, min_score=0.5)
    pairs_sliced = blocked.top_k_block(qdf, cdf, min_score=0.5, chunk_rows=11)
    assert norm(pairs_whole) == norm(pairs_sliced)


def test_large_query_blocks_are_scored_in_slices(spark, monkeypatch):
    corpus, vecs, rows = _corpus(spark)
    cdf, qdf = corpus.toPandas(), _queries(spark, vecs, SPECS).toPandas()
    whole = blocked.top_k_block(qdf, cdf)
    monkeypatch.setattr(blocked, "QUERY_CHUNK_ROWS", 2)
    assert blocked.top_k_block(qdf, cdf).equals(whole)


def test_vectors_are_decoded_once_for_all_queries(spark, monkeypatch):
    corpus, vecs, rows = _corpus(spark)
    cdf, qdf = corpus.toPandas(), _queries(spark, vecs, SPECS).toPandas()
    monkeypatch.setattr(blocked, "QUERY_CHUNK_ROWS", 2)
    seen = []
    blocked.top_k_block(qdf, cdf, chunk_rows=100, decode=lambda part: seen.append(len(part)) or part)
    assert seen == [100, 100, 100]


def test_scores_closer_than_single_precision_are_ranked(spark):
    rng = np.random.default_rng(8)
    vecs = 1e3 * (rng.normal(size=8) + 1e-9 * rng.normal(size=(500, 8)))
    norms = blocked.exact_norms(vecs)
    cdf = pd.DataFrame({"key": rng.permutation(500), "vec": list(vecs), "norm": norms})
    for metric in ("cosine", "dot"):
        q = rng.normal(size=8)
        got = blocked.top_k_block(pd.DataFrame({"qid": [7], "qvec": [q], "k": [20], "metric": [metric]}), cdf, chunk_rows=64)
        scores = blocked.exact_dots(q, vecs) / (blocked.exact_norms(q[None])[0] * norms if metric == "cosine" else 1)
        assert got["key"].tolist() == cdf["key"].to_numpy()[np.lexsort((cdf["key"], -scores))[:20]].tolist()


def test_long_vectors_in_few_dimensions_are_scored_there(monkeypatch):
    rng = np.random.default_rng(3)
    axes = rng.normal(size=(6, 128))
    vecs = (rng.normal(size=(700, 6)) @ axes).astype(np.float32)
    assert blocked._main_axes(vecs.astype(np.float64)).shape == (128, 6)
    assert blocked._main_axes(rng.normal(size=(700, 128))) is None
    # Later vectors leave the axes that the first ones lie on, so only the measured distance keeps them.
    vecs[600:] += rng.normal(size=(100, 128)).astype(np.float32)
    norms = blocked.exact_norms(vecs.astype(np.float64))
    cdf = pd.DataFrame({"key": np.arange(700), "vec": list(vecs), "norm": norms})
    qdf = pd.DataFrame({"qid": np.arange(700), "qvec": list(vecs), "k": 5, "metric": "cosine"})
    widths = []
    axes_of = blocked._main_axes
    monkeypatch.setattr(blocked, "_main_axes", lambda C: widths.append(axes_of(C)) or widths[-1])
    got = blocked.top_k_block(qdf, cdf, chunk_rows=200)
    assert [w.shape for w in widths] == [(128, 6)]
    for i in range(0, 700, 23):
        scores = blocked.exact_dots(vecs[i].astype(np.float64), vecs.astype(np.float64)) / (norms[i] * norms)
        assert got[got["qid"] == i]["key"].tolist() == np.lexsort((np.arange(700), -scores))[:5].tolist()


def test_queries_that_share_a_filter_see_only_what_passes(spark):
    corpus, vecs, rows = _corpus(spark)
    specs = [(i, i, 4, "dot" if i % 3 else "cosine", f) for i, f in enumerate(['{"label": 2}', None, '{"split": "x"}', '{"label <": 3}'] * 60)]
    specs.append((900, 5, 7, "dot", '{"label": 4}'))
    got = blocked.top_k_block(_queries(spark, vecs, specs).toPandas(), corpus.toPandas(), chunk_rows=90)
    for qid, src, k, metric, fj in specs:
        mine = got[got["qid"] == qid]
        assert list(zip(mine["key"], mine["score"])) == _brute(vecs[src], rows, k, metric, fj), (qid, fj)


@pytest.mark.parametrize("n_queries", [1, 2, 5000])
def test_hits_are_ordered_by_query_score_and_key(n_queries):
    rng = np.random.default_rng(6)
    query, key = rng.integers(0, n_queries, 4000), rng.permutation(4000)
    score = rng.choice([-1.5, -1e-300, -0.0, 0.0, 0.3, np.nextafter(0.3, 1), 0.7, 2.0], 4000)
    assert (blocked._order(query, key, score) == np.lexsort((key, -score, query))).all()
    assert len(blocked._order(query[:0], key[:0], score[:0])) == 0
