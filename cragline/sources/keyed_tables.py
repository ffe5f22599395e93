"""Stored tables that are brought up to date by key.

Rows are kept in buckets by a hash of their key, each bucket in a folder of
its own. A small directory table says which folder holds each bucket now. An
update writes new folders for the buckets it changes and then a new directory,
so a stopped update leaves the table as it was, and buckets without changes
are neither read in full nor written. Choose ``buckets`` so that one is small
enough to rewrite, say a gigabyte; keys spread evenly over them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cragline.sources.tables import read_table, write_table

BUCKETS = 64
_DIRECTORY = "bucket int, folder string, key string, schema string"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _directory(spark: SparkSession, target: str, name: str) -> list:
    """One row per bucket; the folder is null while the bucket has no rows."""
    return sorted(read_table(spark, target, f"{name}_buckets").collect())


def _write_buckets(rows: DataFrame, target: str, name: str, key: str, buckets: int) -> tuple[str, set[int]]:
    """Write ``rows`` by bucket; the folder and the buckets found in it."""
    folder = f"{target}/{name}/update={uuid.uuid4().hex}"
    placed = rows.withColumn("_bucket", bucket_of(key, buckets))
    placed.repartition(buckets, "_bucket").write.partitionBy("_bucket").parquet(folder)
    if placed.isEmpty():
        return folder, set()
    return folder, {row[0] for row in rows.sparkSession.read.parquet(folder).select("_bucket").distinct().collect()}


def create_keyed_table(rows: DataFrame, target: str, name: str, key: str, buckets: int = BUCKETS, mode: str = "errorifexists") -> None:
    """Store ``rows`` below ``target``. An existing table is refused
    (``errorifexists``) or replaced (``overwrite``)."""
    folder, filled = _write_buckets(rows, target, name, key, buckets)
    directory = [(b, f"{folder}/_bucket={b}" if b in filled else None, key, rows.schema.json()) for b in range(buckets)]
    write_table(rows.sparkSession.createDataFrame(directory, _DIRECTORY).coalesce(1), target, f"{name}_buckets", mode)


def _read(spark: SparkSession, directory: list, only: set[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(json.loads(directory[0].schema))
    folders = [row.folder for row in directory if row.folder and (only is None or row.bucket in only)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed_table(spark: SparkSession, target: str, name: str, keys: DataFrame | None = None) -> DataFrame:
    """The table as it is now. With ``keys``, a table with the key column, only
    the buckets that may hold one of them are read."""
    directory = _directory(spark, target, name)
    if keys is None:
        return _read(spark, directory)
    wanted = keys.select(bucket_of(directory[0].key, len(directory))).distinct().collect()
    return _read(spark, directory, {row[0] for row in wanted})


def _content(columns: list[str]) -> Column:
    """A hash of all ``columns`` that also tells which of them are null."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def update_keyed_table(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Add the ``rows`` with new keys, replace those that differ from the
    stored ones, and keep stored rows whose key isn't among them.

    Returns the key and ``change`` of every row of the table: ``added``,
    ``updated``, ``unchanged`` or, if ``rows`` lacks it, ``missing``. Keys must
    be unique and not null on both sides. Only keys and hashes of the rows are
    compared; whole rows move for the buckets that change. The same update
    again writes no rows.
    """
    spark = rows.sparkSession
    directory = _directory(spark, target, name)
    key, buckets = directory[0].key, len(directory)
    stored = _read(spark, directory)
    others = [c for c in stored.columns if c != key]
    before = stored.select(key, _content(others).alias("_before"))
    after = rows.select(key, _content(others).alias("_after"))
    change = (
        F.when(F.col("_before").isNull(), "added")
        .when(F.col("_after").isNull(), "missing")
        .when(F.col("_before") != F.col("_after"), "updated")
        .otherwise("unchanged")
    )
    write_table(before.join(after, key, "full").select(key, change.alias("change")), target, f"{name}_changes", "overwrite")
    changes = read_table(spark, target, f"{name}_changes")

    altered = changes.where(F.col("change").isin("added", "updated")).select(bucket_of(key, buckets)).distinct()
    altered = {row[0] for row in altered.collect()}
    if altered:
        fresh = rows.select(stored.columns).where(bucket_of(key, buckets).isin(altered))
        kept = _read(spark, directory, altered).join(rows.select(key), key, "left_anti").select(stored.columns)
        folder, _ = _write_buckets(fresh.unionByName(kept), target, name, key, buckets)
        now = [(r.bucket, f"{folder}/_bucket={r.bucket}" if r.bucket in altered else r.folder, key, r.schema) for r in directory]
        write_table(spark.createDataFrame(now, _DIRECTORY).coalesce(1), target, f"{name}_buckets", "overwrite")
    return changes
