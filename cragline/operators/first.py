"""Pick one row per key by an ordering, without moving whole groups.

``first_by`` first reduces the rows to one per distinct key and payload, by
hash aggregation on the map side, so a key holding a third of all rows costs
one small record per payload and input partition; only those records are
sorted to find each key's first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """For each distinct ``keys`` (nulls grouped together), the ``columns`` of
    the row with the smallest ``order``; ``order`` is returned as well."""
    payload = F.struct(*[F.col(c) for c in columns]).alias("_row")
    distinct = df.groupBy(*keys, *columns).agg(F.min(order).alias(order))
    picked = distinct.groupBy(*keys).agg(
        F.min(order).alias(order), F.min_by(payload, F.col(order)).alias("_row")
    )
    return picked.select(*keys, order, *[F.col("_row")[c].alias(c) for c in columns])


def first_row_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Whole rows: for each key, the row with the smallest ``order``, which no
    two rows share.

    Rows equal in ``keys`` are grouped with null equal to null, as GROUP BY
    does. Keys are compared by two 64-bit hashes, so the grouping sees three
    numbers a row; only the first rows themselves are then fetched, unchanged.
    """
    # Hashes pass over nulls, so which keys are null is hashed as well.
    content = [*keys, *[F.isnull(k) for k in keys]]
    hashed = df.select(order, F.xxhash64(F.lit(1), *content).alias("_h1"), F.xxhash64(F.lit(2), *content).alias("_h2"))
    firsts = hashed.groupBy("_h1", "_h2").agg(F.min(order).alias(order)).select(order)
    return df.join(firsts, order, "left_semi").select(df.columns)
