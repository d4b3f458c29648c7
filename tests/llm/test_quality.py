import re

import numpy as np
import pytest

from glint.llm.quality import BUCKETS, QualityModel, _calibrate, judge_quality, train_quality_model

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a b c a b c",
    "x\nx\n x\n\n\nx",
    "é # è é # è <b> naïve|naïve",
    "one two three four five " * 30,
    "　wide space\x1cseparator",
    "\n".join(f"line {i % 7} of many words {i}" for i in range(400)),
    " ".join(f"w{i}" for i in range(60)),
]


def brute_force(text):
    """The statistics counted with plain Python over one text."""
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if word.search(x)]
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        n < 50 or 100 * len(covered) > 50 * n,
    )


def test_statistics_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_words int")
    rows = judge_quality(docs, None).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == brute_force(ODD_TEXTS[r.doc_id]), r.doc_id
        assert r.kept == (not r.base_failed)


def test_classifier_separates_documents_it_has_not_seen(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    model = train_quality_model(docs.where("doc_id % 2 = 0"), labels)
    judged = judge_quality(docs.where("doc_id % 2 = 1"), model).join(labels, "doc_id")
    rows = judged.where("not base_failed").select("quality", "kept").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.95 * len(good)
    assert sum(bad) <= 0.4 * len(bad)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(None, 0), (1, None)]])
def test_no_usable_labels_give_no_model(spark, labels):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int")) is None


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(docs, None).count() == 0


def test_score_does_not_depend_on_other_rows(spark):
    model = QualityModel(np.random.default_rng(1).normal(size=3 * BUCKETS + 1), 1.0, 0.0)
    texts = ["some words of a text", "ab", "", "été 漢字", None, "some words of a text", "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    together = {r.doc_id: r.good_probability for r in judge_quality(docs.coalesce(1), model).collect()}
    alone = {i: judge_quality(docs.where(f"doc_id = {i}"), model).first().good_probability for i in together}
    assert together == alone and together[0] == together[5]


def test_calibration_never_runs_away():
    for seed in range(200):
        pick = np.random.default_rng(seed)
        good = (pick.random(600) < 0.88).astype(float)
        scores = np.where(good == 1, pick.normal(6, 2, 600), pick.normal(-3, 3, 600))
        slope, offset = _calibrate(scores, good)
        assert 0.3 < slope < 5 and abs(offset) < 10, seed
