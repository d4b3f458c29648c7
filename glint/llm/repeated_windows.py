"""Remove every passage of a given length that stands more than once in a corpus, byte for byte.

All places where a string of ``length`` bytes can start are suffixes, and a
depth-limited radix sort finds those that agree through ``length`` bytes. Each
pass orders the suffixes by their next digit, a quarter of the length, and
goes on only with those that are still tied. What is tied at the end repeats.

Most suffixes are settled before the sort. The digit with the smallest hash in
a string is its anchor; equal strings have equal anchors. Neighbouring suffixes
with the same anchor make up a piece of text, about 150 suffixes long, and
only these pieces are counted across the corpus:

* An anchor that occurs once: no string with it repeats.
* A piece that occurs more than once: all strings in it repeat.
* Different pieces with the same anchor: one copy of each is sorted.

An anchor in very many different pieces would fill one task. Its strings are
counted one by one instead, which Spark spreads over many tasks.

NULL and short texts have no strings and stay whole. Each row is a document of
its own; two rows with the same text lose all strings in it. Strings never
reach from one text into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glint.llm.bitmap import broadcast_bitmap, may_hold
from glint.llm.tables import read_text_table
from glint.llm.words import CHUNK_BYTES, TextChunk, per_text, range_hashes, text_chunks
from glint.session import Workspace

LENGTH = 400
DIGITS = 4
#: Bytes of pieces that a task sorts, and suffixes that it orders at a time.
SORTED_BYTES = 16 << 20
SORTED_AT_ONCE = 1 << 20
#: Different pieces with one anchor that are still sorted in one task.
CROWD = 10_000


def _extreme(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    return choose(values[: len(values) - size + width], values[size - width :]) if width < size else values


def _digits(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    at = np.arange(len(data) - size + 1)
    return range_hashes(data, at, at + size)


def find_pieces(chunk: TextChunk, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first start, number of starts, anchor, content and whether the anchor stands in it more than once, of each piece."""
    data, offsets = chunk.data, chunk.offsets
    digit = length // DIGITS
    inside = length - digit + 1
    if len(data) < length:
        return (*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2, np.zeros(0, bool))
    hashes = _digits(data, digit)
    least = _extreme(hashes, inside, np.minimum)
    # Starts from which a whole string fits into the text.
    fits = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(chunk.rows), fits)
    start = np.arange(len(text)) + np.repeat(offsets[:-1] - (np.cumsum(fits) - fits), fits)
    anchor = least[start]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(start)]
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(start)))
    text, start, anchor = text[first], start[first], anchor[first]
    content = range_hashes(data, start, start + n - 1 + length)
    # A digit is an anchor if it is the least of some string around it.
    none = np.zeros(inside - 1, dtype=np.uint64)
    anchors = np.flatnonzero(_extreme(np.concatenate([none, least, none]), inside, np.maximum) == hashes)
    since, until = np.searchsorted(anchors, start), np.searchsorted(anchors, start + n - 1 + inside)
    held = np.append(0, np.cumsum(until - since))
    within = anchors[np.repeat(since - held[:-1], until - since) + np.arange(held[-1])]
    twice = per_text(hashes[within] == np.repeat(anchor, until - since), held) > 1
    return text, start - offsets[text], n, anchor, content, twice


def _parts(chunk: TextChunk, length: int) -> Iterator[tuple[int, TextChunk]]:
    """A long text in overlapping parts, with the place where each begins, so that memory doesn't grow with it."""
    if chunk.rows > 1 or len(chunk.data) <= 2 * CHUNK_BYTES:
        yield 0, chunk
        return
    for at in range(0, len(chunk.data) - length + 1, CHUNK_BYTES):
        data = chunk.data[at : at + CHUNK_BYTES + length - 1]
        yield at, TextChunk(chunk.first, data, np.array([0, len(data)]))


def tied_suffixes(data: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Marks the suffixes of ``data`` that agree with another one of their group through ``length`` bytes."""
    digit = length // DIGITS
    hashes = _digits(data, digit)
    left = np.arange(len(start))
    for shift in [*range(0, length - digit, digit), length - digit]:
        value = hashes[start[left] + shift]
        order = np.lexsort((value, group))
        left, value, group = left[order], value[order], group[order]
        new = np.append(True, (group[1:] != group[:-1]) | (value[1:] != value[:-1]))[: len(left)]
        tied = ~(new & np.append(new[1:], True)[: len(left)])
        group = np.cumsum(new)[tied]
        left = left[tied]
    marks = np.zeros(len(start), dtype=bool)
    marks[left] = True
    return marks


def _runs(marks: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """For each piece first[i]..first[i+1] the marked runs of its starts."""
    piece = np.repeat(np.arange(len(first) - 1), np.diff(first))
    on = np.flatnonzero(marks)
    begins = np.append(True, (on[1:] != on[:-1] + 1) | (piece[on[1:]] != piece[on[:-1]]))[: len(on)]
    ends = np.append(begins[1:], True)[: len(on)]
    since, until = on[begins], on[ends] + 1
    offsets = np.searchsorted(since, first).astype(np.int32)
    own = first[piece[since]]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([since - own, until - own], names=["since", "until"]))


_FOUND = "anchor long, content long, runs array<struct<since: long, until: long>>"


def _sort_pieces(length: int, at_once: int):
    """For each piece of a table the runs of starts whose strings stand elsewhere in the table too."""

    def sort(table: pa.Table) -> pa.Table:
        # Documents that come twice have sent their pieces twice.
        table = table.group_by(["anchor", "content"], use_threads=False).aggregate([("n", "min"), ("piece", "min")])
        table = table.sort_by("anchor").combine_chunks()
        anchor, n = table["anchor"].to_numpy(), table["n_min"].to_numpy()
        before = np.append(0, np.cumsum(n))
        # Anchors are taken one by one, or as many as have ``at_once`` suffixes together.
        cuts = np.append(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])), len(n))
        found, i = [], 0
        while i < len(cuts) - 1:
            j = max(i + 1, int(np.searchsorted(before[cuts], before[cuts[i]] + at_once, side="right")) - 1)
            a, b = int(cuts[i]), int(cuts[j])
            offsets, data = _bytes_of(table["piece_min"].slice(a, b - a).combine_chunks())
            first = before[a : b + 1] - before[a]
            start = np.repeat(offsets[:-1] - first[:-1], n[a:b]) + np.arange(first[-1])
            found.append(_runs(tied_suffixes(data, start, np.repeat(anchor[a:b], n[a:b]), length), first))
            i = j
        return pa.table({"anchor": anchor, "content": table["content"], "runs": pa.chunked_array(found)})

    return sort


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset :][: len(values) + 1]
    return offsets - offsets[0], np.frombuffer(values.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]


def _count_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The same as the sort, with one row for each string: for anchors that are in too many pieces for one task."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, piece in zip(batch["anchor"].to_pylist(), batch["content"].to_pylist(), batch["piece"]):
                strings = _digits(np.frombuffer(piece.as_buffer(), dtype=np.uint8), length).view(np.int64)
                same = (np.full(len(strings), x) for x in (anchor, content))
                yield pa.record_batch([*same, np.arange(len(strings)), strings], names=["anchor", "content", "at", "string"])

    strings = pieces.mapInArrow(spell, "anchor long, content long, at long, string long")
    place = F.struct("content", "at")
    repeated = strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    found = strings.join(repeated, "string", "left_semi").groupBy("anchor", "content")
    return found.agg(F.collect_set(F.struct(F.col("at").alias("since"), (F.col("at") + 1).alias("until"))).alias("runs"))


def _pieces_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``anchor, content, n, piece``: the bytes of the pieces listed in ``wanted``, cut from the texts that hold them."""
    listed = wanted.groupBy("id", "hash").agg(F.collect_list(F.struct("anchor", "content", "start", "n", "size")).alias("x"))
    bitmap = broadcast_bitmap(wanted, "hash")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bitmap.value, batch["hash"].to_numpy().view(np.uint64))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch["text"], batch["x"]):
                places, text = places.values, memoryview(text.as_buffer())
                pieces = [bytes(text[a : a + k]) for a, k in zip(places.field("start").to_pylist(), places.field("size").to_pylist())]
                yield pa.record_batch([*(places.field(k) for k in ("anchor", "content", "n")), pa.array(pieces, pa.binary())], names=["anchor", "content", "n", "piece"])

    held = texts.mapInArrow(choose, texts.schema).join(listed, ["id", "hash"])
    return held.select("text", "x").mapInArrow(cut, "anchor long, content long, n long, piece binary")


def find_repeated_windows(texts: DataFrame, length: int = LENGTH, crowd: int = CROWD, at_once: int = SORTED_AT_ONCE) -> DataFrame:
    """``id, hash, starts``: the places in each text from which ``length`` bytes stand somewhere else too, as runs.

    ``texts`` has the columns ``id``, ``hash`` and ``text``; rows that are equal in the first two have the same text.
    """
    spark = texts.sparkSession
    space = Workspace(spark, "repeated_windows")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for whole in text_chunks(batch["text"]):
                for at, chunk in _parts(whole, length):
                    text, start, n, anchor, content, twice = find_pieces(chunk, length)
                    rows = pa.array(text + chunk.first)
                    numbers = [start + at, n, anchor.view(np.int64), content.view(np.int64)]
                    yield pa.record_batch([batch["id"].take(rows), batch["hash"].take(rows), *numbers, twice], names=["id", "hash", "start", "n", "anchor", "content", "twice"])

    pieces = space.write(texts.mapInArrow(read, "id long, hash long, start long, n long, anchor long, content long, twice boolean"), "pieces")
    kinds = pieces.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "hash", "start")).alias("place"), F.first("n").alias("n"), F.max("twice").alias("twice")
    )
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("twice").alias("twice")).where("kinds > 1 or twice").drop("twice")
    known = kinds.drop("twice").join(mixed, "anchor", "left").where("copies > 1 or kinds is not null")
    known = space.write(known.select("anchor", "content", "copies", "place.*", "n", (F.col("n") - 1 + length).alias("size"), "kinds"), "known")

    whole = F.array(F.struct(F.lit(0).cast("long").alias("since"), F.col("n").alias("until")))
    found = known.where("copies > 1").select("anchor", "content", whole.alias("runs"))
    sizes = known.where("kinds is not null").agg(
        F.sum(F.when(F.col("kinds") <= crowd, F.col("size"))).alias("sorted"), F.max(F.col("kinds") > crowd).alias("crowded")
    ).first()
    if sizes["sorted"]:
        tasks = sizes["sorted"] // SORTED_BYTES + int(spark.conf.get("spark.sql.shuffle.partitions"))
        task = F.pmod(F.xxhash64("anchor"), F.lit(tasks))
        found = found.union(_pieces_of(texts, known.where(F.col("kinds") <= crowd)).groupBy(task).applyInArrow(_sort_pieces(length, at_once), _FOUND))
    if sizes["crowded"]:
        found = found.union(_count_strings(_pieces_of(texts, known.where(F.col("kinds") > crowd)), length))
    runs = F.expr("transform(runs, r -> struct(start + r.since as since, start + r.until as until))")
    return pieces.join(found, ["anchor", "content"]).groupBy("id", "hash").agg(F.flatten(F.collect_set(runs)).alias("starts"))


def remove_repeated_windows(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD, at_once: int = SORTED_AT_ONCE) -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: the byte ranges covered by repeated strings, and the bytes that are left.

    A range may begin or end within a character, so ``kept`` is binary.
    """
    if length % DIGITS:
        raise ValueError(f"length must be a multiple of {DIGITS}")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("hash"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    long_enough = texts.drop("doc_id").where(F.octet_length("text") >= length)
    found = find_repeated_windows(long_enough, length, crowd, at_once)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts in zip(batch["text"], batch["starts"].to_pylist()):
                text, spans, left, at = memoryview(text.as_buffer()), [], [], 0
                for x in sorted(starts or [], key=lambda x: x["since"]):
                    start, end = x["since"], x["until"] - 1 + length
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                for start, end in spans:
                    left.append(text[at:start])
                    at = end
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join([*left, text[at:]]))
            spans = pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    rows = texts.join(found, ["id", "hash"], "left").select("doc_id", "text", "starts")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def unique_text_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats in passages of 400 bytes or more, and a digest of the rest."""
    found = remove_repeated_windows(read_text_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
