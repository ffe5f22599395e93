"""Averages that do not depend on the order rows are summed in.

Values such as 3.8 stars have no exact binary form, so a floating-point sum
depends on the order in which partitions are combined, and two groups with
the same true mean can differ in the last bit and swap places in a ranking.
``exact_mean`` sums in ``DECIMAL(38,18)`` (exact for any value written with
up to 18 decimals and magnitude below 10**20), divides once and rounds once
to double, so equal means give equal doubles on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"


def exact_mean(value: Column) -> Column:
    """Mean of the non-null values, null if none."""
    return F.avg(value.cast(EXACT)).cast("double")


def exact_sum(value: Column) -> Column:
    """Exact sum of the non-null values as a decimal (null if none)."""
    return F.sum(value.cast(EXACT))


def exact_ratio(total: Column, count: Column) -> Column:
    """total / count as double, null when count is 0.

    The count is divided as DECIMAL(20,0): a wider divisor type would make
    Spark cut the quotient's scale to 6 decimals.
    """
    return F.try_divide(total.cast(EXACT), count.cast("decimal(20,0)")).cast("double")
