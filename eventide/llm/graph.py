"""Fixed-size membership filters."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Filter:
    """A bitmap of 64-bit hashes, always of the same size.

    It never misses a member. It may let others through, the more of them the
    fuller it gets, so it only saves work: what passes is joined exactly
    afterwards.
    """

    BITS = 1 << 24

    def __init__(self, members: DataFrame, column: str):
        slot = F.expr(f"shiftrightunsigned(`{column}`, 20) & {self.BITS - 1}")
        words = members.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
        words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
        table = np.zeros(self.BITS // 64, np.int64)
        table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        self.table: Broadcast = members.sparkSession.sparkContext.broadcast(table)

    def __getstate__(self):
        return {"table": self.table}

    def has(self, values: np.ndarray) -> np.ndarray:
        """Whether each hash may be a member."""
        slot = (values.view(np.uint64) >> np.uint64(20)) & np.uint64(self.BITS - 1)
        word = self.table.value[(slot >> np.uint64(6)).astype(np.int64)].view(np.uint64)
        return (word >> (slot & np.uint64(63))) & np.uint64(1) == 1
