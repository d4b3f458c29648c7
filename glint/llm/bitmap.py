"""A bitmap of fixed size that tells which keys of a table cannot be in it.

Its size doesn't depend on the table, so it can be sent to every task. Keys
that share their last bits with a key of the table pass too; a join that
follows drops them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glint.operators.components import cut_lineage

#: 2 MB.
BITS = 1 << 24


def broadcast_bitmap(keys: DataFrame, column: str) -> Broadcast:
    """One bit for each value that the last 24 bits of the 64-bit column can take."""
    found = (
        keys.select(
            F.expr(f"cast((`{column}` & {BITS - 1}) >> 6 as int)").alias("at"),
            F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))").alias("bit"),
        )
        .where("at is not null").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    bitmap = np.zeros(BITS // 64, dtype=np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for each key (uint64) that is surely not in the table."""
    low = keys & np.uint64(BITS - 1)
    return bitmap[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1) != 0


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``ids``.

    A document stays where it is, unless the bitmap can't tell that it is kept.
    So about as many texts are moved for the join as are dropped.
    """
    ids = cut_lineage(ids.select(F.col("doc_id").cast("long")).distinct())
    bitmap = broadcast_bitmap(ids.select(F.xxhash64("doc_id").alias("key")), "key")

    @F.pandas_udf("boolean")
    def may_go(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bitmap.value, keys.to_numpy().view(np.uint64)))

    go = may_go(F.xxhash64(F.col("doc_id").cast("long")))
    return docs.where(~go).union(docs.where(go).join(ids, "doc_id", "left_anti").select(docs.columns))
