"""Large sets of hashed keys as one bitmap of fixed size, for tasks that look up every key they see."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAGE = 15


class KeySet:
    """Says of 64-bit keys whether they may be in the set: never wrong about members, seldom about others.

    It always takes 2^``bits`` bits (16 MB), however many keys there are. The fuller it is, the more other keys pass; users
    must give right results with any of these, only later steps then have more to do.
    """

    def __init__(self, data: Broadcast, bits: int):
        self.data, self.bits = data, bits

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        at = keys.view(np.uint64) >> np.uint64(64 - self.bits)
        return (self.data.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_set(keys: DataFrame, bits: int = 27) -> KeySet:
    """The set of the only column of ``keys``, whole numbers that must be well mixed in their upper bits.

    Tasks build pages of 4 KB, of which at most 2^``bits`` / 32,768 exist, so what reaches the driver is bounded.
    """
    at = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - bits)
    pages = keys.select(F.shiftright(at, _PAGE).alias("page"), (at % (1 << _PAGE)).alias("bit")).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    data = np.zeros(1 << (bits - 3), np.uint8)
    for page, found in pages.collect():
        data[page << (_PAGE - 3):(page + 1) << (_PAGE - 3)] = np.frombuffer(found, np.uint8)
    return KeySet(keys.sparkSession.sparkContext.broadcast(data), bits)
