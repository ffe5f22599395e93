"""Dense, deterministic row ids without a single-partition sort.

A global ``row_number()`` over an unpartitioned window pulls every row into
one task, and ``monotonically_increasing_id`` depends on how the input
happens to be partitioned. ``assign_ids`` instead deals the rows out to ranges
of the ordering key. Spark finds the bounds by sampling the keys, so ranges
are even however sparse or clustered the keys are, and there are no more of
them than partitions. Each range is counted, the counts become running offsets
(one small row per range), and rows are numbered within their range.

The rows are stored once before their keys are sampled and once by range, so
an expensive input such as a join is evaluated once, and a lost executor
changes no id. Callers number narrow rows and join texts afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragline.sources.tables import store_scratch


def assign_ids(
    df: DataFrame,
    id_col: str,
    order: list[str],
    start: int | str | Column = 1,
    ranges: int | None = None,
    width: str | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows densely from ``start`` in ``order``.

    ``start`` may be an int, a column, or the name of a column holding the same
    value on every row (used to continue after the largest existing id). Rows
    with equal full ordering keys get distinct but arbitrary consecutive ids,
    so callers pass a unique ordering. ``ranges`` only decides how the work is
    dealt out; by default there are as many as shuffle partitions, fewer for
    small inputs. A row takes as many ids as its column ``width`` says, and
    gets the first of them; without ``width`` it takes one.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    rows = store_scratch(df, "unnumbered")
    dealt = rows.repartitionByRange(ranges, *keys) if ranges else rows.repartitionByRange(*keys)
    dealt = store_scratch(dealt.withColumn("_range", F.spark_partition_id()), "id-ranges")

    # One row per range: small enough for one ordered window.
    running = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.col(width) if width else F.lit(1)
    offsets = dealt.groupBy("_range").agg(F.sum(taken).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    inner = Window.partitionBy("_range").orderBy(*keys)
    base = F.col(start) if isinstance(start, str) else start if isinstance(start, Column) else F.lit(start)
    before = F.sum(taken).over(inner.rowsBetween(Window.unboundedPreceding, 0)) - taken
    number = F.col("_offset") + before + base
    return dealt.join(offsets, "_range").withColumn(id_col, number.cast("bigint")).drop("_range", "_offset")
