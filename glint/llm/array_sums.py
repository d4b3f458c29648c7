"""Add up large arrays of counts that tasks make from their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Counts that travel together. Spark deals these pieces to tasks, which add them up as they arrive.
PIECE = 1024


def sum_over_tasks(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, kind: type = np.int64) -> np.ndarray:
    """The sum of ``count(batches)``, an array of ``size`` counts, over all partitions of ``rows``.

    ``size`` is fixed by the caller, so the result is as small for a large table
    as for a small one, and so is what a task holds. Sums beyond the range of
    ``kind`` become its largest number.
    """
    schema = "piece long, counts binary"

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count(batches)
        counts = np.pad(counts, (0, -len(counts) % PIECE)).reshape(-1, PIECE)
        some = np.flatnonzero(counts.any(axis=1))
        narrow = np.min_scalar_type(counts.max(initial=0))
        yield pa.record_batch([some, pa.array([x.tobytes() for x in counts[some].astype(narrow)], pa.binary())], names=["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), dtype=f"u{len(counts.as_buffer()) // PIECE}")
                total[piece] = total.get(piece, 0) + counts.astype(np.int64)
        sums = [np.minimum(x, np.iinfo(kind).max).astype(kind).tobytes() for x in total.values()]
        yield pa.record_batch([pa.array(total, pa.int64()), pa.array(sums, pa.binary())], names=["piece", "counts"])

    total = np.zeros(size + -size % PIECE, dtype=kind)
    for row in rows.mapInArrow(one_task, schema).repartition("piece").mapInArrow(add, schema).collect():
        total[row["piece"] * PIECE : (row["piece"] + 1) * PIECE] = np.frombuffer(row["counts"], dtype=kind)
    return total[:size]
