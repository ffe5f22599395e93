"""Querying named DataFrames with SQL, with values bound as parameters.

Tables and intermediate results go by the given names while the query text is
resolved, and values are passed as named parameters (``:name`` in the query
text), so user input is never spliced into SQL.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict[str, Any] | None = None
) -> DataFrame:
    """The result of ``query`` over ``tables``. Temporary views that the
    session already has under these names are put back afterwards."""
    present = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    before = {name: spark.table(name) for name in tables if name in present}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query, args=args or {})
    finally:
        for name in tables:
            if name in before:
                before[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
