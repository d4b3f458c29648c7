"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.session import shared_root

#: Links that a task joins at a time.
LINKS_AT_ONCE = 1_000_000


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder that all executors share, and read it from there on."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that lead each node to the smallest one that the links ``(a, b)`` connect it with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (least[least] != least).any():
            least = least[least]
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def _join_links(pairs: DataFrame, n_links: int, at_once: int) -> DataFrame:
    """Turn the links of each task into stars. Tasks are as many as ``n_links`` links fill."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= at_once:
                yield turn(held)
                held, size = [], 0
        if size:
            yield turn(held)

    def turn(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        return pa.record_batch(list(stars(table["node"].to_numpy(), table["to"].to_numpy())), names=["node", "to"])

    return pairs.coalesce(n_links // at_once + 1).mapInArrow(join, "node long, to long")


def connected_components(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """``node, component`` for each node of the links ``(a, b)``; a component is named by its smallest node.

    Tasks first join the links that they hold. Then nodes are moved in turns to
    the smallest node among all their neighbours and among their smaller ones,
    and joined again, until nothing changes. The number of links never grows,
    and a node with very many links is only ever the key of a minimum or of a
    join, both of which Spark can spread over many tasks.
    """
    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to"))
    pairs = cut_lineage(_join_links(pairs, pairs.count(), at_once))
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select("node", F.col("to").alias("component")).union(pairs.select("to", "to").distinct())
        state = now
        both = pairs.union(pairs.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        moved = large.join(least, "node")
        moved = moved.select("node", F.col("least").alias("to")).union(moved.select("to", "least").where("to != least")).distinct()
        pairs = cut_lineage(_join_links(moved, now[0], at_once))
