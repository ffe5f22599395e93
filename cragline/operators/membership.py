"""Drop rows whose value is surely in no given list, before they are joined to it.

The list becomes a bitmap with one bit per hash. It is of bounded size, so it
is sent to every task at any scale, and only rows that find their bit set
travel to the exact join. A longer list lets more other rows through, but no
row with a listed value is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cragline.sources.tables import store_scratch

#: Bits of one value of ``bitmap_construct_agg``.
PAGE = 32768
MOST_BITS = 1 << 28


def possibly_listed(rows: DataFrame, listed: DataFrame, column: str, most_bits: int = MOST_BITS) -> DataFrame:
    """The ``rows`` whose ``column`` may equal one of ``listed``: all that do,
    and few others."""
    bits = max(PAGE, min(most_bits, 1 << (16 * listed.count()).bit_length()))
    slot = F.xxhash64(column).bitwiseAND(F.lit(bits - 1))
    page, at = F.shiftright("_slot", PAGE.bit_length() - 1), F.col("_slot") % PAGE
    pages = store_scratch(
        listed.where(F.col(column).isNotNull())
        .select(slot.alias("_slot"))
        .groupBy(page.alias("_page"))
        .agg(_numbers(F.bitmap_construct_agg(at)).alias("_bits")),
        "listed-bits",
    )
    marked = rows.where(F.col(column).isNotNull()).withColumn("_slot", slot).withColumn("_page", page)
    return marked.join(F.broadcast(pages), "_page").where(_is_set(F.col("_bits"), at)).select(rows.columns)


def _numbers(bitmap: Column) -> Column:
    """The bitmap as 64-bit numbers: Spark reads one number of an array in
    place, but copies a whole binary value to read one byte of it."""
    starts = F.sequence(F.lit(1), F.lit(PAGE // 8), F.lit(8))
    return F.transform(starts, lambda start: F.conv(F.hex(F.substring(bitmap, start, F.lit(8))), 16, -10).cast("bigint"))


def _is_set(numbers: Column, at: Column) -> Column:
    # The first of a number's eight bytes is its highest, so their order is turned round.
    bit = (at % 64).bitwiseXOR(F.lit(56)).cast("int")
    return F.getbit(F.get(numbers, F.shiftright(at, 6).cast("int")), bit) == 1
