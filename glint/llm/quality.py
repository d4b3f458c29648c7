"""Quality rules: text statistics and a classifier that learns from labelled documents.

Two fixed rules reject very short and very repetitive texts. All others are
judged by a logistic regression over hashed word and character n-grams. It is
trained on labelled documents, its scores are turned into probabilities on
documents held out from training, and a fixed probability decides.

A NULL text has no words. Repeated rows are judged alike, each on its own row.
Without any usable labels only the fixed rules apply.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glint.llm.tables import read_text_table
from glint.llm.words import NON_SPACE, TextChunk, Words, mix, per_text, range_hashes, repeated, split_words, text_chunks, windows

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Hash buckets for each kind of n-gram.
BUCKETS = 1 << 14
#: Most labelled documents used for training, picked by a hash of their id.
MAX_TRAINING_ROWS = 3000
#: Documents below this probability of being good are rejected.
MIN_PROBABILITY = 0.3


class QualityModel(NamedTuple):
    """Weights of the hashed n-grams, and the line that maps scores to log-odds."""

    weights: np.ndarray
    slope: float
    offset: float


def _ngrams(chunk: TextChunk, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of single words, word pairs and 4-byte sequences, each with the offsets of the texts."""
    bucket = lambda hashes: (hashes >> np.uint64(64 - 14)).astype(np.int64)
    at, pairs = windows(words, 2)
    # Sequences lie within one text, so that no score depends on the text that follows.
    fits = np.maximum(np.diff(chunk.offsets) - 3, 0)
    first = np.append(0, np.cumsum(fits))
    start = np.arange(first[-1]) + np.repeat(chunk.offsets[:-1] - first[:-1], fits)
    grams = np.zeros(len(start), dtype=np.uint32)
    for k in range(4):
        grams = grams << np.uint32(8) | chunk.data[start + k]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
    return [
        (bucket(words.hash), words.first),
        (bucket(pairs) + BUCKETS, np.searchsorted(words.text[at], np.arange(chunk.rows + 1))),
        (grams.astype(np.int64) + 2 * BUCKETS, first),
    ]


def _scores(chunk: TextChunk, words: Words, weights: np.ndarray) -> np.ndarray:
    total = np.full(chunk.rows, weights[-1])
    for buckets, offsets in _ngrams(chunk, words):
        n = np.diff(offsets)
        # Each text is added up on its own, so rounding doesn't depend on its neighbours either.
        total += np.bincount(np.repeat(np.arange(chunk.rows), n), weights[buckets], chunk.rows) / np.maximum(n, 1)
    return total


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its share of every bucket it touches."""
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            words = split_words(chunk)
            kinds = _ngrams(chunk, words)
            buckets, shares = [], []
            for i in range(chunk.rows):
                found = [np.unique(b[o[i] : o[i + 1]], return_counts=True) for b, o in kinds]
                buckets.append(np.concatenate([b for b, _ in found]).astype(np.int32))
                shares.append(np.concatenate([n / max(n.sum(), 1) for _, n in found]).astype(np.float32))
            good = batch["quality"].slice(chunk.first, chunk.rows)
            yield pa.record_batch(
                [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())), good],
                names=["buckets", "shares", "quality"],
            )


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(rows: np.ndarray, buckets: np.ndarray, shares: np.ndarray, good: np.ndarray, steps: int = 250) -> np.ndarray:
    """Logistic regression by Adam steps over all rows; the last weight is the constant."""
    size = 3 * BUCKETS + 1
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    balance = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9)) / len(good)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[buckets] * shares, minlength=len(good)) + weights[-1]
        error = (_logistic(scores) - good) * balance
        slope = np.bincount(buckets, error[rows] * shares, minlength=size)
        slope[-1] = error.sum()
        slope += 1e-7 * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds as a line over the scores, by Newton steps that are halved until they help."""
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
    usual = np.array([1.0, 0.0])

    def loss(line: np.ndarray) -> float:
        odds = x @ line
        return (np.logaddexp(0, odds) - target * odds).sum() + 5e-4 * ((line - usual) ** 2).sum()

    line = usual
    for _ in range(50):
        p = _logistic(x @ line)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (line - usual))
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line - step
    return float(line[0]), float(line[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel | None:
    """Learn from at most ``max_rows`` labelled documents; None when they don't show both classes."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("quality").cast("int").alias("quality"))
    schema = "buckets array<int>, shares array<float>, quality int"
    # In the order of a hash, so that the last fifth can be held out.
    found = texts.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "quality").mapInArrow(_training_rows, schema).toArrow()
    good = found["quality"].to_numpy().astype(float)
    if len(good) < 10 or good.min() == good.max():
        return None
    rows = np.repeat(np.arange(len(good)), found["buckets"].combine_chunks().value_lengths().to_numpy())
    buckets, shares = (found[k].combine_chunks().flatten().to_numpy() for k in ("buckets", "shares"))
    shown = len(good) * 4 // 5
    if good[shown:].min() == good[shown:].max():
        shown = len(good)
    use = slice(np.searchsorted(rows, shown))
    weights = _fit(rows[use], buckets[use], shares[use], good[:shown])
    if shown == len(good):
        return QualityModel(weights, 1.0, 0.0)
    rest = slice(use.stop, None)
    scores = np.bincount(rows[rest] - shown, weights[buckets[rest]] * shares[rest], len(good) - shown) + weights[-1]
    return QualityModel(weights, *_calibrate(scores, good[shown:]))


def _statistics(chunk: TextChunk, words: Words) -> dict[str, np.ndarray]:
    data, offsets = chunk.data, chunk.offsets
    # Code points are the bytes that don't continue a character.
    word_chars = per_text(NON_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    # A text's lines end at its line breaks and at its own end.
    breaks = np.flatnonzero(data == 10)
    line_end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    line_start = np.sort(np.concatenate([breaks + 1, offsets[:-1]]), kind="stable")
    line_text = np.searchsorted(offsets, line_start, side="right") - 1
    has_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    start, end, text = line_start[has_word], line_end[has_word], line_text[has_word]
    own = mix(text.astype(np.uint64) + np.uint64(1))
    copies = repeated(range_hashes(data, start, end) ^ own)[1]
    at, triples = windows(words, 3)
    again = at[repeated(triples ^ mix(words.text[at].astype(np.uint64) + np.uint64(1)))[0]]
    covered = np.zeros(len(words.hash), dtype=bool)
    for k in range(3):
        covered[again + k] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": word_chars,
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(text[copies], minlength=chunk.rows),
        "n_repeat_words": per_text(covered, words.first),
    }


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Every row of ``docs`` with its statistics, ``base_failed``, ``good_probability`` and ``kept``.

    Columns of ``docs`` with one of these names are replaced.
    """
    added = {**dict.fromkeys(STATISTICS, "long"), "base_failed": "boolean", "good_probability": "double", "kept": "boolean"}
    docs = docs.drop(*added)
    schema = StructType(list(docs.schema))
    for name, kind in added.items():
        schema = schema.add(name, kind)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                words = split_words(chunk)
                found = _statistics(chunk, words)
                n = found["n_words"]
                failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                good = np.ones(chunk.rows)
                if model is not None:
                    good = _logistic(model.slope * _scores(chunk, words, model.weights) + model.offset)
                rows = batch.slice(chunk.first, chunk.rows)
                values = [*(found[k].astype(np.int64) for k in STATISTICS), failed, good, ~failed & (good >= min_probability)]
                yield pa.record_batch([*rows.columns, *map(pa.array, values)], names=[*batch.schema.names, *added])

    return docs.mapInArrow(judge, schema)


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document, judged by a model trained on the labelled ones."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_text_table(spark, root, "labels"))
    return judge_quality(docs, model).drop("text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that neither the rules nor the classifier reject."""
    model = train_quality_model(docs, read_text_table(spark, root, "labels"))
    return judge_quality(docs, model).where("kept").select(docs.columns)
