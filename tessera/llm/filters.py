"""A bit filter of fixed size that tells the tasks which rows may matter, before any shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def bit_filter(rows: DataFrame, bit: Column) -> bytes:
    """The bits (0 to ``BITS`` - 1) that occur in ``rows``, 16 MB however many there are."""
    place = bit + 1
    parts = rows.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("at")) \
        .groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits"))
    out = bytearray(BITS // 8)
    for row in parts.toLocalIterator():
        out[(row.part - 1) * len(row.bits):row.part * len(row.bits)] = row.bits
    return bytes(out)


def is_set(flags: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (flags[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def may_be_in(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` occurs in ``ids``, and a few others; nothing is shuffled."""
    bit = F.pmod(F.xxhash64(column), F.lit(BITS))
    sent = rows.sparkSession.sparkContext.broadcast(bit_filter(ids, bit))

    def test(bits: pa.Array) -> pa.Array:
        return pa.array(is_set(np.frombuffer(sent.value, np.uint8), bits.to_numpy(zero_copy_only=False)))

    return rows.where(F.arrow_udf(test, "boolean")(bit))
