"""Passages that occur more than once, found byte for byte and cut out.

A byte goes if it lies in a string of ``span`` bytes that also starts anywhere
else, in another text or the same one. Every such string (a window) has an
anchor: among its blocks of a quarter of that length, the one with the smallest hash.
Equal windows have equal anchors in the same place, so only texts whose
anchors agree need a closer look, and one position in eighty is an anchor.

The anchors are indexed as a logarithmic family of suffix arrays. Each batch
of texts gets an array of the suffixes that start at its anchors, ordered by a
hash of their first block, since only whole blocks matter; suffixes with a
long match are neighbours in any such order. The array is scanned side by side
with the levels of the family, and then becomes a level itself. Levels of
equal size merge before the next batch, so a text is merged again only as
often as the family has doubled.

An anchor stands for a few dozen neighbouring windows, its context. A context
that occurs again repeats in all its windows. Where an anchor has several
different contexts, at the ends of a passage, their windows are compared one
by one, together in one task if the contexts are few. The windows of crowded
anchors are counted by hash instead, so a passage found in a third of all
texts puts no group of its texts together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.llm.text import rows_of, slices, span_hashes, text_bytes
from cragline.session import scratch_path

SPAN = 200
BATCHES = 4
#: Contexts of one anchor that are compared in one task, about 6 MB of text.
CROWD = 20_000
#: Windows whose anchors are sought together. A place in them fits 20 bits.
_WINDOWS = 1 << 17
_PLACE = np.uint64((1 << 20) - 1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors_of(data: np.ndarray, offsets: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, ...]:
    """For every anchor of the texts: where its first window starts, how many
    windows it has, and hashes of its block and of its windows together."""
    block = span // 4
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for begin in range(0, len(data) - span + 1, _WINDOWS):
        part = data[begin : begin + _WINDOWS + span - 1]
        places = np.arange(len(part) - block + 1)
        hashes = span_hashes(part, places, places + block)
        # Ties go to the first place, so equal windows agree.
        anchor = _least(hashes & ~_PLACE | places.astype(np.uint64), span - block + 1) & _PLACE
        whole = np.ones(len(anchor), bool)
        for end in offsets[(offsets > begin) & (offsets < begin + len(part))].tolist():
            whole[max(0, end - span + 1 - begin) : end - begin] = False
        start = np.flatnonzero(whole)
        if not len(start):
            continue
        anchor = anchor[start].astype(np.int64)
        first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(anchor) != 0)))
        windows = np.diff(np.append(first, len(start)))
        at = start[first]
        found.append((begin + at, windows, hashes[anchor[first]], span_hashes(part, at, at + windows - 1 + span)))
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchors(rows: DataFrame, span: int) -> DataFrame:
    """``rows(doc_id, text_hash, text)`` -> one row per anchor."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                data, offsets = text_bytes(part.column(2))
                at, windows, key, context = anchors_of(data, offsets, span)
                row = np.repeat(np.arange(part.num_rows), rows_of(at, offsets))
                columns = [*part.select([0, 1]).take(pa.array(row)).columns, pa.array(at - offsets[row]), pa.array(windows), _signed(key), _signed(context)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "at", "windows", "key", "context"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, text_hash bigint, at bigint, windows bigint, key bigint, context bigint")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _merged(levels: list[tuple[int, DataFrame]], path: str) -> list[tuple[int, DataFrame]]:
    """The family with no two levels of the same size."""
    levels = list(levels)
    while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
        (size, newer), (_, older) = levels.pop(), levels.pop()
        both = older.unionByName(newer).distinct().sortWithinPartitions("key")
        levels.append((2 * size, _stored(both, f"{path}/{2 * size}")))
    return levels


def add_batch(levels: list[tuple[int, DataFrame]], keys: DataFrame, path: str) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Add the suffixes of one batch (``keys(key)``, one row per anchor) to the
    family, whose ``levels`` are pairs of a size in batches and a table of
    sorted keys. Returns the new family and the keys of the batch that occur
    again, in the batch or in the family. Tables are kept below ``path``."""
    levels = _merged(levels, f"{path}/merged")
    counted = keys.groupBy("key").agg(F.count("*").alias("n")).sortWithinPartitions("key")
    array = _stored(counted, f"{path}/array")
    again = array.where("n > 1").select("key")
    if levels:
        family = reduce(DataFrame.unionByName, [level for _, level in levels])
        again = again.unionByName(array.select("key").join(family, "key", "left_semi"))
    return [*levels, (1, array.select("key"))], again


def _context_bytes(places: DataFrame, rows: DataFrame, span: int) -> DataFrame:
    """``places(doc_id, text_hash, at, windows, key, n, crowded)`` with
    ``bytes``, the part of the text that the windows cover."""
    wanted = F.collect_list(F.struct("at", "windows", "key", "n", "crowded")).alias("places")
    of_text = places.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(wanted)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            row = np.repeat(np.arange(batch.num_rows), batch.column(3).value_lengths().to_numpy())
            at, windows, key, n, crowded = batch.column(3).flatten().flatten()
            starts = offsets[row] + at.to_numpy()
            parts = [data[a:b].tobytes() for a, b in zip(starts.tolist(), (starts + windows.to_numpy() - 1 + span).tolist(), strict=True)]
            ids = batch.select([0, 1]).take(pa.array(row)).columns
            yield pa.RecordBatch.from_arrays([*ids, at, key, n, crowded, pa.array(parts, pa.binary())], names=["doc_id", "text_hash", "at", "key", "n", "crowded", "bytes"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.join(of_text, same).select("doc_id", "text_hash", "text", "places")
    return found.mapInArrow(take, f"doc_id {kind}, text_hash bigint, at bigint, key bigint, n bigint, crowded boolean, bytes binary")


def _windows_of(parts: pa.RecordBatch | pa.Table, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the ``bytes``: its row, its place there and a hash."""
    data, offsets = text_bytes(parts["bytes"])
    windows = np.diff(offsets) - span + 1
    row = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = offsets[row] + place
    return row, place, span_hashes(data, starts, starts + span)


def _compared(parts: DataFrame, span: int) -> DataFrame:
    """The repeated windows of contexts that occur once, anchor by anchor."""

    def compare(table: pa.Table) -> pa.Table:
        row, place, hashes = _windows_of(table, span)
        order = np.argsort(hashes)
        equal = hashes[order[1:]] == hashes[order[:-1]]
        again = np.zeros(len(hashes), bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        found = np.flatnonzero(again & (table["n"].to_numpy()[row] == 1))
        first = np.flatnonzero(np.append(True, (np.diff(found) != 1) | (np.diff(row[found]) != 0))[: len(found)])
        windows = np.diff(np.append(first, len(found)))
        start = found[first]
        taken = table.select(["doc_id", "text_hash", "at"]).take(pa.array(row[start])).combine_chunks()
        columns = [taken["doc_id"], taken["text_hash"], pa.array(taken["at"].to_numpy() + place[start]), pa.array(windows)]
        return pa.Table.from_arrays(columns, names=["doc_id", "text_hash", "at", "windows"])

    def by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for part in slices(batch, batch.schema.get_field_index("bytes"), 1 << 20):
                keys = part["key"].to_numpy()
                # All rows of the last key wait for those that may follow.
                cut = int(np.searchsorted(keys, keys[-1]))
                if waiting and (cut or waiting[-1]["key"][-1].as_py() != keys[0]):
                    yield from compare(pa.Table.from_batches([*waiting, part.slice(0, cut)])).to_batches()
                    waiting = []
                elif cut:
                    yield from compare(pa.Table.from_batches([part.slice(0, cut)])).to_batches()
                waiting.append(part.slice(cut))
        if waiting:
            yield from compare(pa.Table.from_batches(waiting)).to_batches()

    kind = parts.schema["doc_id"].dataType.simpleString()
    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(by_anchor, f"doc_id {kind}, text_hash bigint, at bigint, windows bigint")


def _counted(parts: DataFrame, path: str, span: int) -> DataFrame:
    """As ``_compared``, by counts of all window hashes."""

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.schema.get_field_index("bytes"), 1 << 20):
                row, place, hashes = _windows_of(part, span)
                taken = part.select(["doc_id", "text_hash", "at", "n"]).take(pa.array(row))
                columns = [*taken.columns[:2], pa.array(taken["at"].to_numpy() + place), taken["n"], _signed(hashes)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "at", "n", "hash"])

    kind = parts.schema["doc_id"].dataType.simpleString()
    windows = _stored(parts.mapInArrow(look, f"doc_id {kind}, text_hash bigint, at bigint, n bigint, hash bigint"), path)
    again = windows.groupBy("hash").agg(F.count("*").alias("contexts")).where("contexts > 1").select("hash")
    return windows.where("n = 1").join(again, "hash").select("doc_id", "text_hash", "at", F.lit(1).cast("bigint").alias("windows"))


def repeated_windows(rows: DataFrame, path: str, span: int = SPAN, batches: int = BATCHES, crowd: int = CROWD) -> DataFrame:
    """``rows(doc_id, text_hash, text)`` -> ``doc_id, text_hash, at, windows``:
    the byte ``at`` which so many neighbouring windows start that all occur
    elsewhere too. ``batches`` and ``crowd`` only decide how the work is dealt
    out, never the result."""
    batch = F.pmod(F.xxhash64("text_hash", "doc_id"), F.lit(batches)).alias("batch")
    anchors = _stored(_anchors(rows, span).select("*", batch), f"{path}/anchors")
    levels, again = [], []
    for number in range(batches):
        levels, keys = add_batch(levels, anchors.where(F.col("batch") == number).select("key"), f"{path}/batch-{number}")
        again.append(keys)
    # Stored, so that the join below can split a key that many anchors share.
    again = _stored(reduce(DataFrame.unionByName, again).distinct(), f"{path}/again")
    shared = _stored(anchors.drop("batch").join(again, "key"), f"{path}/shared")

    place = F.min(F.struct("doc_id", "text_hash", "at", "windows")).alias("place")
    contexts = _stored(shared.groupBy("key", "context").agg(F.count("*").alias("n"), place), f"{path}/contexts")
    whole = shared.join(contexts.where("n > 1").select("key", "context"), ["key", "context"]).select("doc_id", "text_hash", "at", "windows")

    several = contexts.groupBy("key").agg(F.count("*").alias("contexts")).where("contexts > 1")
    unclear = contexts.join(several, "key").select("place.*", "key", "n", (F.col("contexts") > crowd).alias("crowded"))
    parts = _stored(_context_bytes(unclear, rows, span), f"{path}/parts")
    edges = _compared(parts.where(~F.col("crowded")), span)
    return whole.unionByName(edges).unionByName(_counted(parts.where("crowded"), f"{path}/windows", span))


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", span: int = SPAN, batches: int = BATCHES, crowd: int = CROWD) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` (an array of
    ``start, length`` in bytes of the UTF-8 text) and ``kept``, the other bytes.

    Texts are compared as they stand: a passage found in two places goes from
    both. A cut may fall inside a character, so ``kept`` is binary. Null counts
    as empty, and texts shorter than ``span`` stay whole. A repeated row is a
    second place for all of its text. An empty table gives no rows; further
    columns are ignored, whatever their names.
    """
    path = scratch_path(docs.sparkSession, "repeated-passages")
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    windows = repeated_windows(rows, path, span, batches, crowd)
    of_text = windows.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_list(F.struct("at", "windows")).alias("windows"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, offsets = text_bytes(part.column(1))
                lists = part.column(2)
                row = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy())
                first, count = (lists.flatten().field(c).to_numpy() + (offsets[row] if c == 0 else 0) for c in range(2))
                cover = np.zeros(len(data) + 1, np.int32)
                np.add.at(cover, first, 1)
                np.add.at(cover, first + count - 1 + span, -1)
                gone = np.cumsum(cover[:-1]) > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                starts = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
                ends = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
                runs = np.append(0, np.cumsum(rows_of(starts, offsets))).astype(np.int32)
                begin = np.repeat(offsets[:-1], np.diff(runs))
                spans = pa.StructArray.from_arrays([pa.array(starts - begin), pa.array(ends - starts)], ["start", "length"])
                left = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
                columns = [part.column(0), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(runs, spans), kept]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "removed", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.join(of_text, same, "left").select("doc_id", "text", "windows")
    return found.mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, removed array<struct<start:bigint,length:bigint>>, kept binary")


def cut_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in repeated passages, and a digest of
    the rest."""
    cut = cut_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    total = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run.length)
    return cut.select("doc_id", "n_bytes", total.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
