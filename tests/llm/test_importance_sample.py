import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from glint.llm.importance_sample import checksums, sample_towards


def features(text, longest_run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + k]).encode() for k in range(1, longest_run + 1) for i in range(len(words) - k + 1)]


def brute_force(docs, target, percent, longest_run, buckets, min_words):
    count = lambda texts: Counter(zlib.crc32(f) % buckets for t in texts for f in features(t, longest_run)[1])
    s, t = count(x for _, x in docs), count(target)
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows = {}
    for d, text in docs:
        words, found = features(text, longest_run)
        weight = sum(gain(zlib.crc32(f) % buckets) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        rows[d] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words) >= min_words]
    drawable = sorted((-r[2], d) for d, r in rows.items() if r[4])
    for rank, (_, d) in enumerate(drawable[: percent * len(drawable) // 100], 1):
        rows[d][3] = rank
    return {d: tuple(r[:4]) for d, r in rows.items()}


def make_docs(seed=3):
    pick = random.Random(seed)
    words = ["Ape", "bee", "été", "漢字", "x1", "cow", "dog", "ÄÖ", "eel", "fox"] + ["w" * k for k in (31, 255, 256, 257, 900)]
    docs = [(i, pick.choice([" ", ", ", "\n"]).join(pick.choices(words, k=pick.randint(0, 40)))) for i in range(300)]
    return docs + [(900, None), (901, ""), (902, " ;\n"), (903, "ape BEE " * 30_000)]


def test_equals_plain_calculation(spark):
    docs, target = make_docs(), ["bee cow bee", "Fox 漢字 eel", None, ""]
    table = spark.createDataFrame([(d, t, 5, "no") for d, t in docs], "doc_id long, text string, rank int, n_words string").repartition(5)
    for percent, longest_run, buckets in ((10, 1, 10_000), (50, 2, 97)):
        found = sample_towards(table, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest_run, buckets).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == brute_force(docs, target, percent, longest_run, buckets, 20)


def test_checksums_equal_zlib():
    pick = np.random.default_rng(1)
    sizes = np.array([0, 1, 5, 5, 5, 300, 256, 257, 0, 2])
    data = pick.integers(0, 256, sizes.sum(), dtype=np.uint8)
    offsets = np.append(0, np.cumsum(sizes))
    assert checksums(data, offsets).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(1, text)] * 3 + [(None, text)] + [(2, text)], "doc_id long, text string")
    found = sample_towards(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4, 5]
    assert len({r.score for r in found if r.doc_id == 1}) == 1
    assert [r["rank"] for r in sample_towards(docs, docs.limit(0), percent=10).collect()] == [None] * 5
    assert sample_towards(docs.limit(0), docs).count() == 0
