"""Readers for the raw exports stored as Parquet.

Each export is one Parquet table named after it inside a folder. Reads use the
declared schema of ``cragline.schemas`` so column types never depend on the
files, and only the columns a job selects are scanned (Parquet column pruning
and filter pushdown stay intact because nothing here touches the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cragline.schemas import EXPORTS


def export_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read export ``name`` (``mp_routes``, ``trailspace``, ...) from ``folder``."""
    schema = EXPORTS[name]
    return spark.read.schema(schema).parquet(export_path(folder, name))


def read_exports(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_export(spark, folder, name) for name in names]
