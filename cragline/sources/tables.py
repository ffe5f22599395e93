"""Storing clean tables so that a half-written table is never read.

A table lives in a folder ``<target>/<name>``. Each write goes to its own
subfolder (a *run* for snapshot tables, a *batch* for append-only tables)
through Spark's file committer, which writes ``_SUCCESS`` only once the whole
job has committed. Readers take only subfolders holding ``_SUCCESS``, so the
output of a job stopped mid-write stays invisible, and a rerun writes a fresh
subfolder instead of touching the leftovers. Nothing here deletes files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _complete_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of subfolders ``prefix*`` of ``folder`` that hold ``_SUCCESS``, sorted.

    One glob for ``<folder>/<prefix>*/_SUCCESS`` answers it in a single
    listing, however many batch folders a table has.
    """
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    pattern = jvm.org.apache.hadoop.fs.Path(hpath, f"{prefix}*/{SUCCESS}")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted({status.getPath().getParent().getName() for status in found})


def _run_name() -> str:
    return f"run={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, target: str, name: str) -> bool:
    return bool(_complete_children(spark, f"{target}/{name}", "run="))


def write_table(
    df: DataFrame, target: str, name: str, mode: str = "errorifexists"
) -> bool:
    """Store ``df`` as table ``name`` below ``target``.

    ``mode``: ``errorifexists`` refuses when a complete table is present;
    ``resume`` keeps a complete table and writes only a missing one (used to
    restart a stopped load, whose tables are deterministic); ``overwrite``
    writes a newer run, which readers then prefer. Returns True when written.
    """
    spark = df.sparkSession
    exists = table_exists(spark, target, name)
    if exists and mode == "errorifexists":
        raise FileExistsError(f"table {name} already exists in {target}; pass mode='overwrite' or 'resume'")
    if exists and mode == "resume":
        return False
    if mode not in ("errorifexists", "resume", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    # Neighbouring rows may be copies of one long text, which zstd stores once.
    df.write.mode("errorifexists").parquet(f"{target}/{name}/{_run_name()}", compression="zstd")
    return True


def write_tables(tables: dict[str, DataFrame], target: str, mode: str = "errorifexists") -> list[str]:
    """Store several tables below ``target`` in the given order; returns the
    names actually written (``resume`` skips complete ones)."""
    return [name for name, df in tables.items() if write_table(df, target, name, mode)]


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The latest complete run of table ``name``."""
    runs = _complete_children(spark, f"{target}/{name}", "run=")
    if not runs:
        raise FileNotFoundError(f"no complete table {name} in {target}")
    return spark.read.parquet(f"{target}/{name}/{runs[-1]}")


def batch_folder(target: str, name: str, batch_id: int) -> str:
    return f"{target}/{name}/batch={batch_id:012d}"


def append_batch(df: DataFrame, target: str, name: str, batch_id: int) -> bool:
    """Append ``df`` as batch ``batch_id`` of table ``name``, once.

    A batch already complete is skipped, so replaying a batch after a
    failure (as Structured Streaming does) adds nothing twice. Batch ids are
    folders, so an incomplete attempt is never read.
    """
    spark = df.sparkSession
    done = _complete_children(spark, f"{target}/{name}", f"batch={batch_id:012d}")
    if done:
        return False
    folder = batch_folder(target, name, batch_id)
    fs, hpath, _ = _fs(spark, folder)
    if fs.exists(hpath):
        # A stopped attempt left this folder behind; write beside it.
        folder = f"{folder}-retry-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    return True


def completed_batches(spark: SparkSession, target: str, name: str) -> list[int]:
    return sorted({int(n.split("=")[1][:12]) for n in _complete_children(spark, f"{target}/{name}", "batch=")})


def read_batch(spark: SparkSession, target: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """The complete folder of batch ``batch_id`` of table ``name`` (empty if none)."""
    names = _complete_children(spark, f"{target}/{name}", f"batch={batch_id:012d}")
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/{name}/{names[0]}")


def read_batches(
    spark: SparkSession, target: str, name: str, schema: str, before: int | None = None
) -> DataFrame:
    """Union of the complete batches of table ``name`` (those < ``before``)."""
    names = _complete_children(spark, f"{target}/{name}", "batch=")
    chosen: dict[int, str] = {}
    for n in names:
        bid = int(n.split("=")[1][:12])
        if before is None or bid < before:
            chosen.setdefault(bid, n)
    if not chosen:
        return spark.createDataFrame([], schema)
    paths = [f"{target}/{name}/{chosen[b]}" for b in sorted(chosen)]
    return spark.read.schema(schema).parquet(*paths)


def store_scratch(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and
    return it read back: later plans start from the stored rows (one job to
    write, columnar reads with pruning) instead of recomputing the lineage."""
    from cragline.session import scratch_path

    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
