"""Averages over several (possibly overlapping) subsets in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cragline.functions.numeric import exact_mean, exact_ratio


def segment_averages(
    df: DataFrame, value: str, segments: list[tuple[str, Column]], label: str, out: str
) -> DataFrame:
    """One row per segment: ``label`` and the mean of non-null ``value`` over
    the rows where the segment's predicate is true.

    All segments are computed by one aggregation (a mean of
    ``when(pred, value)`` per segment, summed exactly),
    so the input is scanned once and the aggregate is combined map-side. A
    segment with no rows gets a null mean, and empty input still yields one
    row per segment.
    """
    aggs = [exact_mean(F.when(pred, F.col(value))).alias(f"_s{i}") for i, (_, pred) in enumerate(segments)]
    return _one_row_each(df.agg(*aggs), segments, label, out)


def segment_ratios(
    df: DataFrame, total: str, count: str, segments: list[tuple[str, Column]], label: str, out: str
) -> DataFrame:
    """As ``segment_averages``, over rows that carry the exact sum (``total``)
    and the number (``count``) of the non-null values they stand for."""
    aggs = [
        exact_ratio(F.sum(F.when(pred, F.col(total))), F.sum(F.when(pred, F.col(count)))).alias(f"_s{i}")
        for i, (_, pred) in enumerate(segments)
    ]
    return _one_row_each(df.agg(*aggs), segments, label, out)


def _one_row_each(wide: DataFrame, segments: list[tuple[str, Column]], label: str, out: str) -> DataFrame:
    pairs = ", ".join(f"'{name}', _s{i}" for i, (name, _) in enumerate(segments))
    return wide.selectExpr(f"stack({len(segments)}, {pairs}) AS ({label}, {out})").select(
        F.col(label), F.col(out).cast("double").alias(out)
    )
