"""A filter of fixed size that drops most rows a later join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Bits of the filter: 4 MB, whatever the number of listed values.
FILTER_BITS = 1 << 25


def mostly_listed(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among the values of the same column of ``listed``, and a few others.

    The values are hashed to the bits of a bitmap that is broadcast, so wide
    rows (whole texts) that have no partner never travel.  A row that shares
    its bit with a listed value stays; the join that follows drops it.  Null
    values are dropped.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bitmap = (
        listed.where(F.col(column).isNotNull())
        .select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    )
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.expr("substring(_bits, _position DIV 8 + 1, 1)")), 16, 10).cast("long")
    return (
        df.where(F.col(column).isNotNull())
        .withColumns({"_bucket": F.bitmap_bucket_number(slot), "_position": position})
        .join(F.broadcast(bitmap), "_bucket")
        .where(byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << k) for k in range(8))), F.expr("int(_position % 8) + 1"))) != 0)
        .drop("_bucket", "_position", "_bits")
    )
