import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from glint.llm.source_divergence import _compare, _shares, audit_sources


def brute_force(rows, min_documents, top_terms):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang, holders in held.items():
        kept = [t for t, n in holders.items() if n >= min_documents]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // total for t in kept}

        usual, own = shares(whole), {s: shares(c) for s, c in groups.items()}
        f = lambda p, q: (p - q) * (p - q) // q
        for s, p in own.items():
            pairs = [(-sum(f(p[t], q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-f(p[t], usual[t]), t.encode()) for t in kept if groups[s][t] and p[t] > usual[t]]
            for part, values, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                found += [(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(sorted(values)[:limit], 1)]
    return sorted(found)


def make_rows(n, seed=5):
    pick = random.Random(seed)
    words = ["Ape", "bee's", "été", "漢字", "x1y", "cow", "𝒳", "ÄÖ", "eel", "fox_a", "�"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "B", "ü", None, ""]), " ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=pick.randint(0, 30)))) for _ in range(n)]
    return rows + [("en", "silent", None), ("en", "silent", ""), ("fr", "one", "rare words"), ("fr", "two", "\n 12 ; "), ("it", "alone", "a a a")] + [("en", "a", "ape cow " * 20_000)]


@pytest.mark.parametrize("min_documents, top_terms, cells", [(3, 200, 1 << 20), (2, 4, 20)])
def test_equals_plain_calculation(spark, min_documents, top_terms, cells):
    rows = make_rows(400)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string").repartition(6)
    found = audit_sources(docs, min_documents, top_terms, cells)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, min_documents, top_terms)
    assert dict(found.dtypes)["value"] == "bigint"


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([("en", "a", "same text")] * 3 + [("en", "b", "other")], "lang string, source string, text string")
    assert sorted(tuple(r) for r in audit_sources(docs).collect()) == brute_force([tuple(r) for r in docs.collect()], 3, 200)
    assert audit_sources(docs.limit(0)).count() == 0


def test_shares_of_very_large_counts():
    count, total = 7 * 10**14, 9 * 10**15
    assert _shares(np.array([count]), np.array([total]))[0] == 1 + 10**9 * (count + 1) // total


def test_a_shard_gives_one_row_for_each_source():
    sources = [f"s{i:02}" for i in range(40)]
    shard = {"lang": ["en"], "terms": [["ape", "bee"]], "term": [[0, 1, 1]], "source": [["s00", "s00", "s07"]], "n": [[3, 1, 5]]}
    batch = pa.RecordBatch.from_pydict(shard | {"sources": [sources], "totals": [[4] + [0] * 6 + [5] + [0] * 32], "n_terms": [2]})
    (found,) = _compare(200, 1 << 20)(iter([batch]))
    assert found["source"].to_pylist() == sources
    assert all(len(x) == 40 for x in found["distances"].to_pylist())
