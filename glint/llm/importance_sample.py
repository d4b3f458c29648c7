"""Draw documents whose words are distributed like those of a target text.

Every run of words (a feature) falls into one of a fixed number of buckets by
its CRC-32. A bucket's gain is the logarithm of how much larger its share is
in the target than in the corpus, and a document's weight is the mean gain of
its features. The highest weights plus Gumbel noise make up the sample, which
draws without replacement in proportion to the weights. The noise depends on
``doc_id`` alone, so a document gets the same noise in every run.

Checksums are worked out for all distinct features of one length together:
their bytes form a matrix, and one step per column updates all checksums.

NULL, empty and wordless texts have no features and weight 0. Each row is a
document of its own, also when its id or text is repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from glint.llm.array_sums import sum_over_tasks
from glint.llm.tables import read_text_table
from glint.llm.words import ALPHANUMERIC, TextChunk, per_text, split_words, text_chunks
from glint.operators.components import cut_lineage

BUCKETS = 10_000
#: Documents with fewer words are weighed but never drawn.
MIN_WORDS = 20
PERCENT = 10
SEED = "2024"
#: Longer features are so few that a matrix has hardly any rows; they are summed up one by one.
LONGEST_COLUMN = 256


def _crc_table() -> np.ndarray:
    """What each byte does to a reflected CRC-32 with polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


def checksums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range offsets[i]..offsets[i+1]."""
    sizes = np.diff(offsets)
    sums = np.zeros(len(sizes), dtype=np.uint32)
    order = np.argsort(sizes, kind="stable")
    lengths, first = np.unique(sizes[order], return_index=True)
    for length, rows in zip(lengths.tolist(), np.split(order, first[1:])):
        if length > LONGEST_COLUMN:
            sums[rows] = [zlib.crc32(data[offsets[i] : offsets[i + 1]]) for i in rows]
            continue
        state = np.full(len(rows), 0xFFFFFFFF, dtype=np.uint32)
        for column in data[offsets[rows] + np.arange(length)[:, None]]:
            state = _CRC[(state ^ column) & np.uint32(0xFF)] ^ (state >> np.uint32(8))
        sums[rows] = ~state
    return sums


def _features(chunk: TextChunk, longest_run: int) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """For each length of run: the text number and the bytes of all runs, equal ones encoded once."""
    words = split_words(chunk, ALPHANUMERIC, lower=True)
    # Words in lower case, each followed by one space.
    size = words.end - words.start + 1
    start = np.cumsum(size) - size
    spelled = chunk.data[np.minimum(np.repeat(words.start - start, size) + np.arange(size.sum()), len(chunk.data) - 1)]
    spelled = np.where((spelled >= 65) & (spelled <= 90), spelled + 32, spelled).astype(np.uint8)
    spelled[start + size - 1] = 32
    for run in range(1, longest_run + 1):
        count = max(len(start) - run + 1, 0)
        at = np.flatnonzero(words.text[:count] == words.text[run - 1 :][:count])
        length = (start + size - 1)[at + run - 1] - start[at]
        offsets = np.append(0, np.cumsum(length))
        data = spelled[np.repeat(start[at] - offsets[:-1], length) + np.arange(offsets[-1])]
        runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        yield words.text[at], runs.dictionary_encode()


def _buckets(encoded: pa.DictionaryArray, buckets: int) -> np.ndarray:
    """The bucket of each distinct feature."""
    _, offsets, data = encoded.dictionary.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[: len(encoded.dictionary) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return checksums(data, offsets) % np.uint32(buckets)


def count_buckets(texts: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                for _, encoded in _features(chunk, longest_run):
                    times = np.bincount(encoded.indices.to_numpy(), minlength=len(encoded.dictionary))
                    np.add.at(total, _buckets(encoded, buckets), times)
        return total

    return sum_over_tasks(texts.select("text"), count, buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, with one added to each count."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(n)) / ((corpus + 1.0) * (target.sum() + float(n)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest_run: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each document's features, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                found = np.zeros((longest_run + 1, chunk.rows), dtype=np.int64)
                for run, (text, encoded) in enumerate(_features(chunk, longest_run), 1):
                    first = np.searchsorted(text, np.arange(chunk.rows + 1))
                    found[run] = np.diff(first)
                    found[0] += per_text(gains[_buckets(encoded, len(gains))][encoded.indices.to_numpy()], first)
                n = found[1:].sum(axis=0)
                ids = batch["doc_id"].slice(chunk.first, chunk.rows)
                yield pa.record_batch([ids, found[1], n, found[0] // np.maximum(n, 1)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def rank_highest(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank``, 1, 2, 3..., of the ``percent`` of drawable rows with the highest scores; NULL for all others.

    Scores are thousandths of logarithms, of which there can only be some ten
    thousand different ones. So how many rows stand above each score is worked
    out from one count per score, and rows are sorted among equal scores only.
    """
    counts = scored.where("drawable").groupBy("score").count().toArrow().sort_by([("score", "descending")])
    score, count = counts["score"].to_numpy(), counts["count"].to_numpy()
    wanted = int(count.sum()) * percent // 100
    above = np.cumsum(count) - count
    reached = above < wanted
    if not reached.any():
        return scored.withColumn("rank", F.lit(None).cast("long"))
    places = scored.sparkSession.createDataFrame(pa.table({"score": score[reached], "above": above[reached]}))
    high = F.col("drawable") & (F.col("score") >= int(score[reached][-1]))
    order = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features", "weight")
    rank = F.col("above") + F.row_number().over(order)
    drawn = scored.where(high).join(F.broadcast(places), "score").withColumn("rank", F.when(rank <= wanted, rank)).drop("above")
    return drawn.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("long")))


def sample_towards(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest_run: int = 1, buckets: int = BUCKETS,
    min_words: int = MIN_WORDS, seed: str = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; those with a rank are the sample."""
    gains = bucket_gains(count_buckets(docs, longest_run, buckets), count_buckets(target, longest_run, buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = weigh_documents(docs, gains, longest_run).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= min_words).alias("drawable")
    )
    return rank_highest(cut_lineage(scored), percent).select("doc_id", "n_features", "weight", "score", "rank")


def sample_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, those most like the benchmark texts in their choice of words."""
    return sample_towards(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
