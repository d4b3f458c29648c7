import random
import re

from glint.llm.decontaminate import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    """Every window of every item sought at every place of every document."""
    found = {}
    for d, text in docs:
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            item = words_of(item)
            size = min(10, len(item))
            sought = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in sought:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        found[d] = (len(words), len(hit), sorted(names))
    return found


def test_hits_equal_brute_force(spark):
    pick = random.Random(3)
    vocabulary = ["a", "B", "été", "x1", "of", "漢字"]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", ", ", "\n", "\x00"]) for _ in range(n))
    items = [(i, text(pick.randint(0, 30))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "?!"), (23, "Of x1 of"), (24, "unique"), (0, items[0][1]), (25, "of " * 15)]
    docs = [(i, text(pick.randint(0, 60))) for i in range(60)]
    docs += [(100 + i, text(20) + (t or "") + text(20)) for i, t in items[:12]]
    docs += [(200, None), (201, ""), (202, "unique"), (203, "of " * 300), (204, text(3000) + items[3][1])]
    found = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == brute_force(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(docs, none).collect()] == [0, 0]
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
