"""Find benchmark passages in training documents by winnowing.

Texts are lower-cased (A-Z) and cut into words. Of every 6 neighbouring 5-word
grams the smallest hash is a fingerprint, so any 10 words that a document and
a benchmark item share contain a fingerprint of both. Fingerprints are joined
and each match is extended word by word; runs of 10 or more equal words are
hits. An item of fewer than 10 words is one fingerprint and must occur whole.

Most document fingerprints are in no benchmark. A bitmap of fixed size with
all benchmark fingerprints drops them before the join; what it lets through by
chance, the join drops.

NULL and wordless texts have no hits. Repeated documents each get their own
row, repeated items count once. Items without an id are found but not named.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.bitmap import broadcast_bitmap, drop_documents, may_hold
from glint.llm.tables import read_text_table
from glint.llm.words import ALPHANUMERIC, TextChunk, Words, mix, split_words, text_chunks, windows

#: Words that a passage must share with an item.
PASSAGE = 10
GRAM = 5
#: Grams of which the smallest is kept: one less than there are grams in a passage would leave gaps.
WINDOW = PASSAGE - GRAM + 1


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are smallest in some window of their text."""
    at, grams = windows(words, GRAM)
    count = len(grams) - WINDOW + 1
    if count <= 0:
        return at[:0], grams[:0]
    least = grams[:count].copy()
    for k in range(1, WINDOW):
        np.minimum(least, grams[k : k + count], out=least)
    # Grams across two texts are left out, so positions without a gap are of one text.
    inside = at[:count] + WINDOW - 1 == at[WINDOW - 1 :]
    chosen = np.zeros(len(grams), dtype=bool)
    for k in range(WINDOW):
        chosen[k : k + count] |= inside & (grams[k : k + count] == least)
    return at[chosen], grams[chosen]


def _whole(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of short items, kept apart from those of grams and of other lengths."""
    return mix(hashes ^ np.uint64(size))


def _spell(chunk: TextChunk, words: Words, first: int, last: int) -> list[str]:
    """Words first..last-1 with A-Z in lower case."""
    found = (chunk.data[words.start[i] : words.end[i]].tobytes().lower() for i in range(first, last))
    return [w.decode("utf-8", "replace") for w in found]


def _around(words: Words, at: int) -> tuple[int, int]:
    """The part of a text in which a passage that holds the gram at ``at`` can lie."""
    text = words.text[at]
    return max(at + GRAM - PASSAGE, int(words.first[text])), min(at + PASSAGE, int(words.first[text + 1]))


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.record_batch([pa.array(v, kind) for v, kind in zip(values, columns.values())], names=list(columns))


def benchmark_fingerprints(items: DataFrame) -> DataFrame:
    """Fingerprints of every item: ``least`` words around ``item_place`` in ``item_words`` must match."""
    columns = {
        "item_id": pa.string(), "least": pa.int32(), "fingerprint": pa.int64(),
        "item_words": pa.list_(pa.string()), "item_place": pa.int32(),
    }

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for chunk in text_chunks(batch["text"]):
                words = split_words(chunk, ALPHANUMERIC, lower=True)
                ids = batch["item_id"].slice(chunk.first, chunk.rows).to_pylist()
                at, hashes = _fingerprints(words)
                for i, h in zip(at.tolist(), hashes.view(np.int64).tolist()):
                    first, last = _around(words, i)
                    rows.append((ids[words.text[i]], PASSAGE, h, _spell(chunk, words, first, last), i - first))
                lengths = np.diff(words.first)
                for size in range(1, PASSAGE):
                    at, hashes = windows(words, size)
                    own = lengths[words.text[at]] == size
                    for i, h in zip(at[own].tolist(), _whole(hashes[own], size).view(np.int64).tolist()):
                        rows.append((ids[words.text[i]], size, h, _spell(chunk, words, i, i + size), 0))
            yield _batch(rows, columns)

    schema = "item_id string, least int, fingerprint long, item_words array<string>, item_place int"
    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(prints, schema).distinct()


def _run(document: list[str], place: int, item: list[str], item_place: int) -> tuple[int, int]:
    """How many equal words stand before the two places, and how many from there on."""
    before = after = 0
    while before < min(place, item_place) and document[place - before - 1] == item[item_place - before - 1]:
        before += 1
    while after < min(len(document) - place, len(item) - item_place) and document[place + after] == item[item_place + after]:
        after += 1
    return before, after


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn joined fingerprints into the ranges of words that document and item share."""
    for batch in batches:
        start, end, item = ([None] * batch.num_rows for _ in range(3))
        for i in np.flatnonzero(batch["item_words"].is_valid().to_numpy(zero_copy_only=False)).tolist():
            words, place, item_words, item_place, first, least, name = (
                batch[k][i].as_py() for k in ("words", "place", "item_words", "item_place", "first", "least", "item_id")
            )
            before, after = _run(words, place, item_words, item_place)
            if before + after >= least:
                start[i], end[i], item[i] = first + place - before, first + place + after, name
        yield pa.record_batch(
            [batch["row"], batch["doc_id"], batch["n_words"], pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(item, pa.string())],
            names=["row", "doc_id", "n_words", "start", "end", "item_id"],
        )


#: Number of words in the sorted ranges ``hits``: each adds what lies beyond the furthest end so far.
_COVERED = """aggregate(hits, named_struct('n', 0L, 'end', 0L), (s, r) -> named_struct(
    'n', s.n + greatest(r.end - greatest(r.start, s.end), 0L), 'end', greatest(s.end, r.end)), s -> s.n)"""


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items, hits`` with the ranges of words found in items."""
    prints = benchmark_fingerprints(items).persist()
    bitmap = broadcast_bitmap(prints, "fingerprint")
    short = [r["least"] for r in prints.where(F.col("least") < PASSAGE).select("least").distinct().collect()]
    columns = {
        "row": pa.int64(), "doc_id": pa.int64(), "n_words": pa.int64(), "fingerprint": pa.int64(), "least": pa.int32(),
        "first": pa.int64(), "words": pa.list_(pa.string()), "place": pa.int32(),
    }

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                words = split_words(chunk, ALPHANUMERIC, lower=True)
                numbers, ids = (batch[k].slice(chunk.first, chunk.rows).to_pylist() for k in ("row", "doc_id"))
                documents = list(zip(numbers, ids, np.diff(words.first).tolist()))
                # Each document has a row of its own, spread by its number, that joins nothing.
                rows = [(*d, d[0], 0, 0, None, 0) for d in documents]
                for least in (PASSAGE, *short):
                    at, hashes = _fingerprints(words) if least == PASSAGE else windows(words, least)
                    hashes = hashes if least == PASSAGE else _whole(hashes, least)
                    keep = may_hold(bitmap.value, hashes)
                    for i, h in zip(at[keep].tolist(), hashes[keep].view(np.int64).tolist()):
                        text = words.text[i]
                        first, last = _around(words, i) if least == PASSAGE else (i, i + least)
                        rows.append((*documents[text], h, least, first - int(words.first[text]), _spell(chunk, words, first, last), i - first))
                yield _batch(rows, columns)

    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        candidates,
        "row long, doc_id long, n_words long, fingerprint long, least int, first long, words array<string>, place int",
    )
    hits = found.join(prints, ["fingerprint", "least"], "left").mapInArrow(
        _extend, "row long, doc_id long, n_words long, start long, end long, item_id string"
    )
    return (
        hits.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end")))).alias("hits"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .select("doc_id", "n_words", F.expr(_COVERED).alias("n_hit"), "items", "hits")
    )


def benchmark_hits_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document how many of its words stand in benchmark passages, and in how many items."""
    found = find_benchmark_passages(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without a benchmark passage. Documents with the same id share one fate."""
    found = find_benchmark_passages(docs, read_text_table(spark, root, "benchmark"))
    return drop_documents(docs, found.where("n_hit > 0"))
