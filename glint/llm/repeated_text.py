"""Find text that repeats across a corpus, line by line.

Units are whole lines of any length and, so that a passage is found wherever in a
line it was pasted, the shortest runs of whole sentences with enough words that
begin or end at each sentence. A unit is known by a digest of its lower-cased
words; white space doesn't count. The first occurrence by document id and place
stays, all others are reported with their original offsets, overlapping ones as one.

NULL and empty texts have no units. Rows with the same id are one document: what
stays in one of them stays in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.bitmap import broadcast_bitmap, may_hold
from glint.llm.tables import read_text_table
from glint.llm.words import NON_SPACE, TextChunk, range_hashes, split_words, text_chunks

#: Shorter runs within a line are too common to tell anything.
MIN_WORDS = 6
_NAMES = ["row", "doc_id", "start", "end", "digest"]


def _units(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end in code points, and digest of each line and run of sentences."""
    words = split_words(chunk, NON_SPACE, lower=True)
    n = len(words.hash)
    if not n:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    breaks = np.append(0, np.cumsum(chunk.data == 10))
    new_line = np.ones(n, dtype=bool)
    new_line[1:] = (breaks[words.start[1:]] != breaks[words.start[:-1]]) | (words.text[1:] != words.text[:-1])
    new = new_line.copy()
    new[1:] |= np.isin(chunk.data[words.end[:-1] - 1], list(b".!?"))
    lines, first = np.append(np.flatnonzero(new_line), n), np.flatnonzero(new)
    last = np.append(first[1:], n)
    line = np.searchsorted(lines, first, side="right") - 1
    # Runs from each sentence on, and up to each sentence: together they cover any passage that is long enough.
    to = last[np.minimum(np.searchsorted(last, first + MIN_WORDS), len(last) - 1)]
    since = first[np.maximum(np.searchsorted(first, last - MIN_WORDS, side="right") - 1, 0)]
    onward = (to - first >= MIN_WORDS) & (to <= lines[line + 1])
    back = (last - since >= MIN_WORDS) & (since >= lines[line])
    begin = np.concatenate([lines[:-1], first[onward], since[back]])
    end = np.concatenate([lines[1:], to[onward], last[back]])
    begin, end = np.divmod(np.unique(begin * (n + 1) + end), n + 1)
    points = np.append(0, np.cumsum((chunk.data & 0xC0) != 0x80))
    text = words.text[begin]
    before = points[chunk.offsets[text]]
    return text, points[words.start[begin]] - before, points[words.end[end - 1]] - before, range_hashes(words.hash, begin, end)


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's ranges in order, with overlapping ones made one."""
    for batch in batches:
        ranges = batch["repeated"].flatten()
        row = np.repeat(np.arange(len(batch)), batch["repeated"].value_lengths().to_numpy())
        start, end = (ranges.field(k).to_numpy() for k in ("start", "end"))
        # Rows are laid one after another, so that no range reaches into the next row.
        shift = row * (end.max(initial=0) + 1)
        order = np.argsort(start + shift, kind="stable")
        start, shift = start[order], shift[order]
        reach = np.maximum.accumulate(end[order] + shift)
        new = np.append(True, start[1:] + shift[1:] >= reach[:-1])[: len(start)]
        last = np.append(new[1:], True)[: len(start)]
        merged = pa.StructArray.from_arrays([start[new], (reach - shift)[last]], names=["start", "end"])
        offsets = np.searchsorted(row[new], np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(offsets, merged)], names=["doc_id", "repeated"])


def find_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeated``, the start and end of all units that stand earlier in the corpus, in order."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")

    def units(keep, each_row: bool) -> DataFrame:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunks(batch["text"]):
                    numbers, ids = batch["row"].slice(chunk.first, chunk.rows), batch["doc_id"].slice(chunk.first, chunk.rows)
                    text, start, end, digest = _units(chunk)
                    use = keep(digest)
                    text, place = pa.array(text[use]), [start[use], end[use], digest[use].view(np.int64)]
                    yield pa.record_batch([numbers.take(text), ids.take(text), *place], names=_NAMES)
                    if each_row:
                        # A line for each document, spread by its number; at -1 it is never a repetition.
                        nowhere = np.full(chunk.rows, -1)
                        yield pa.record_batch([numbers, ids, nowhere, nowhere, numbers], names=_NAMES)

        return rows.mapInArrow(read, ", ".join(f"{n} long" for n in _NAMES))

    place = F.struct("doc_id", "start")
    repeated = (
        units(lambda digest: slice(None), each_row=False)
        .groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("digest", "first").persist()
    )
    bitmap = broadcast_bitmap(repeated, "digest")
    found = units(lambda digest: may_hold(bitmap.value, digest), each_row=True).join(repeated, "digest", "left")
    later = (F.col("start") >= 0) & F.col("first").isNotNull() & ~F.col("first").eqNullSafe(place)
    ranges = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.collect_list(F.when(later, F.struct("start", "end"))).alias("repeated"))
    return ranges.drop("row").mapInArrow(_merge_ranges, "doc_id long, repeated array<struct<start: long, end: long>>")


def cut_repeated_text(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the ``repeated`` ranges of ``found`` cut out of their texts."""
    cut = """aggregate(repeated, named_struct('out', '', 'at', 0L), (s, r) -> named_struct(
        'out', concat(s.out, substring(text, int(s.at) + 1, int(r.start - s.at))), 'at', r.end), s -> concat(s.out, substring(text, int(s.at) + 1)))"""
    return docs.join(found, "doc_id").withColumn("text", F.expr(cut)).select(docs.columns)


def repeated_text_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The repeated passages of every document, and how many characters they hold."""
    found = find_repeated_text(read_text_table(spark, root, "documents"))
    return found.withColumn("n_repeated_chars", F.expr("aggregate(repeated, 0L, (n, r) -> n + r.end - r.start)"))
