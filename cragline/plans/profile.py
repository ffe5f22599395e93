"""What each column of the exports holds, to look at before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cragline.sources.exports import read_exports

PROFILED = ("mp_routes", "trailspace", "review_forum")


def profile_table(rows: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, nulls, distinct values, smallest and largest
    number (for text: number of characters), and how often the most frequent
    value occurs, with that value if it is text (ties: the first).

    Equal values are counted before anything else, so a value that fills a
    column costs one row per partition. Empty tables have a row per column too.
    """
    cells = rows.select(F.explode(F.array(*(_cell(field) for field in rows.schema))).alias("cell")).select("cell.*")
    values = cells.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("size"))
    listed = rows.sparkSession.createDataFrame(
        [(field.name, _is_text(field), None, 0, None) for field in rows.schema], values.schema
    )
    held = F.when(F.col("value").isNotNull(), F.col("n"))
    return (
        values.unionByName(listed)
        .groupBy("column_name", "is_text")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.coalesce(F.max(held), F.lit(0)).alias("top_count"),
            F.min_by("value", F.when(held.isNotNull(), F.struct(-held, "value"))).alias("top"),
        )
        .select(
            F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "distinct_count",
            "smallest", "largest", "top_count", F.when(F.col("is_text"), F.col("top")).alias("top_text"),
        )
    )


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def _cell(field: T.StructField) -> Column:
    """A value as text, equal exactly for equal values, and its size."""
    value = F.col(f"`{field.name}`")
    if _is_text(field):
        size = F.char_length(value)
    else:
        value = size = value + F.lit(0).cast(field.dataType)  # -0.0 becomes 0.0
    return F.struct(
        F.lit(field.name).alias("column_name"), F.lit(_is_text(field)).alias("is_text"),
        value.cast("string").alias("value"), size.cast("double").alias("size"),
    )


def profile_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = zip(read_exports(spark, folder, *PROFILED), PROFILED, strict=True)
    return reduce(DataFrame.unionByName, (profile_table(rows, name) for rows, name in tables))
