import numpy as np
import pytest

from glint.functions import vectors as vf
from glint.operators import blocked
from glint.plans import search


@pytest.mark.parametrize("cores", [1, 8, 10_000])
def test_few_queries_leave_the_vectors_uncopied(cores):
    assert blocked.grid_shape(cores, 1, 10**9, 1 << 17, 1 << 17)[0] == 1
    assert blocked.grid_shape(cores, 900, 50, 1 << 17, 1 << 17) == (1, 1)
    queries, vectors = blocked.grid_shape(cores, 10**7, 10**7, 1 << 17, 1 << 17)
    assert queries * vectors >= cores and queries >= 77 and vectors >= 77


def test_codes_find_most_hits_and_all_candidates_find_all(spark, sf01):
    rows = lambda df: {(r["request_id"], r["rank"]): (r["item_key"], r["score"]) for r in df.collect()}
    exact = rows(search.search_batch(spark, sf01))
    found = rows(search.search_compressed_index(spark, sf01))
    assert found.keys() == exact.keys()
    requests = {q for q, _ in exact}
    keys = lambda hits, q: {hits[q, r][0] for r in range(1, 1001) if (q, r) in hits}
    recall = [len(keys(exact, q) & keys(found, q)) / len(keys(exact, q)) for q in requests]
    assert np.mean(recall) >= 0.9
    every = rows(search.search_compressed_index(spark, sf01, candidates_per_hit=10**6))
    assert {at: key for at, (key, _) in every.items()} == {at: key for at, (key, _) in exact.items()}
    assert all(abs(every[at][1] - score) < 1e-9 for at, (_, score) in exact.items())
