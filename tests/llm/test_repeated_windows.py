import random
from collections import Counter

import pytest

from glint.llm.repeated_windows import remove_repeated_windows


def brute_force(docs, length):
    texts = [(d, (t or "").encode()) for d, t in docs]
    strings = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    rows = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if strings[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = [i for i in range(len(t) + 1) if (i < len(t) and gone[i]) != (i > 0 and gone[i - 1])]
        rows.append((d, len(t), list(zip(spans[::2], spans[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(rows, key=str)


def make_docs(seed=2):
    pick = random.Random(seed)
    noise = lambda n: "".join(pick.choices("abcdeé漢 ", k=n))
    passages = [noise(pick.randint(15, 90)) for _ in range(6)]
    docs = []
    for i in range(120):
        parts = [noise(pick.randint(0, 60)) if pick.random() < 0.5 else pick.choice(passages) for _ in range(pick.randint(0, 5))]
        docs.append((i, "".join(parts)))
    docs += [(200 + i, passages[0] + noise(30)) for i in range(30)] + [(300 + i, docs[7][1]) for i in range(9)]
    return docs + [(400, None), (401, ""), (402, "ab" * 70), (403, "x" * 500), (404, noise(50) * 2), (405, "xyz" * 9 + noise(40) + "xyz" * 9)]


@pytest.mark.parametrize("length, crowd, at_once", [(40, 10_000, 1 << 20), (20, 10_000, 50), (40, 3, 100), (4, 5, 1000)])
def test_equals_brute_force(spark, length, crowd, at_once):
    docs = make_docs()
    table = spark.createDataFrame([(*d, "?", 1) for d in docs], "doc_id long, text string, hash string, n int").repartition(5)
    found = remove_repeated_windows(table, length, crowd, at_once).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) for r in found), key=str) == brute_force(docs, length)


def test_long_text_is_read_in_parts(spark):
    pick = random.Random(4)
    noise = "".join(pick.choices("abcdefgh ", k=5 << 20))
    passage = noise[(2 << 20) - 700 : (2 << 20) + 300]
    docs = spark.createDataFrame([(1, noise), (2, "short " + passage), (3, "third!" + passage[:399])], "doc_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.removed] for r in remove_repeated_windows(docs).drop("kept").collect()}
    assert found == {1: [((2 << 20) - 700, (2 << 20) + 300)], 2: [(6, 1006)], 3: []}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = [(1, "q" * 10 + "abcdefgh")] * 2 + [(None, "abcdefgh"), (None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = remove_repeated_windows(table, 8).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in found) == [(0, b""), (0, b""), (1, b""), (1, b"")]
    assert remove_repeated_windows(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_windows(table, 401)
