import random
import re

from glint.llm.repeated_text import MIN_WORDS, cut_repeated_text, find_repeated_text


def brute_force(docs):
    """Lines and runs of sentences in corpus order; each is looked up among those before it."""
    first, units = {}, []
    for d, text in sorted(docs):
        for line in re.finditer(r"[^\n]+", text or ""):
            words = list(re.finditer(r"[^\x20\x09-\x0D]+", line[0]))
            if not words:
                continue
            cuts = [0] + [i for i in range(1, len(words)) if words[i - 1][0][-1] in ".!?"] + [len(words)]
            runs = {(0, len(words))}
            for i in cuts:
                runs |= {(i, min(j for j in cuts if j - i >= MIN_WORDS))} if cuts[-1] - i >= MIN_WORDS else set()
                runs |= {(max(j for j in cuts if i - j >= MIN_WORDS), i)} if i >= MIN_WORDS else set()
            for i, j in runs:
                start, end = line.start() + words[i].start(), line.start() + words[j - 1].end()
                key = tuple(w[0].lower() for w in words[i:j])
                first[key] = min(first.get(key, (d, start)), (d, start))
                units.append((d, start, end, key))
    found = {d: [] for d, _ in docs}
    for d, start, end, key in sorted(units):
        if first[key] != (d, start):
            if found[d] and start < found[d][-1][1]:
                start, before = found[d].pop()
                end = max(end, before)
            found[d].append((start, end))
    return found


def test_ranges_equal_brute_force(spark):
    pick = random.Random(9)
    sentences = [" ".join(pick.choices(["a", "été", "Of", "漢字", "b"], k=pick.randint(3, 12))) + pick.choice([".", "!", "", "?"]) for _ in range(40)]
    text = lambda: "".join(pick.choice(sentences) + pick.choice([" ", "\n", " \n\n", "\t "]) for _ in range(pick.randint(0, 12)))
    docs = [(i, text()) for i in range(80)] + [(90, None), (91, ""), (92, "a b c d e f g.\n" * 3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = find_repeated_text(table)
    ranges = {r.doc_id: [tuple(x) for x in r.repeated] for r in found.collect()}
    assert ranges == brute_force(docs)
    kept = {r.doc_id: r.text for r in cut_repeated_text(table, found).collect()}
    assert kept[90] is None and kept[91] == "" and len(kept) == len(docs)
    assert kept[92].strip() == "a b c d e f g."


def test_short_lines_and_passages_of_short_sentences(spark):
    docs = [(1, "Read more\nNo. Not now. He left. She did too. So it ends.\nOwn line"), (2, "Some other words\nread more\nBut why? Not now. He left. She did too. Who knows?")]
    found = {r.doc_id: [docs[1][1][a:b] for a, b in r.repeated] for r in find_repeated_text(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: [], 2: ["read more", "Not now. He left. She did too."]}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")] * 3 + [(2, "A b  c d e f g")], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.repeated)) for r in find_repeated_text(docs).collect()) == [(1, 0), (1, 0), (1, 0), (2, 1)]
    assert find_repeated_text(docs.limit(0)).count() == 0
