"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in that part's codebook.

Vectors are scaled to whole numbers, so every sum and distance is exact and
codes don't depend on how rows are dealt out. The distinct parts of a batch,
in lexicographic order, are the leaves of a trie with one level per
dimension. Its traversal carries the distances to all entries, added up over
the dimensions so far; parts that begin alike share them. A leaf takes the
nearest entry and adds to its sums by the number of vectors it stands for.
Blocks of leaves are visited depth first, and the nodes of a block level by
level, as array operations.

Codebooks hold ``entries`` rows a part whatever the input, and are the only
thing that meets on Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.sources.tables import store_scratch

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Scaled components are held to this range, so that distances fit 64 bits.
LIMIT = 1 << 26
_LEAVES = 1024


def scaled_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down,
    stored in the scratch folder. Vectors that are null or empty or hold null,
    NaN or infinite components are left out."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), F.floor(x.cast("double") * scale).cast("double"))).cast("int"))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & usable)
    return store_scratch(rows.select(F.col(key).alias("vec_id"), whole.alias("v")), "scaled-vectors")


class PartTrie:
    """The distinct rows of ``parts``, with ``weight``, how often each occurs,
    and ``leaf``, the number of each row's leaf."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        rows = parts[order]
        differs = rows[1:] != rows[:-1]
        new = np.append(True, differs.any(axis=1))
        self.leaves = rows[new]
        self.weight = np.diff(np.append(np.flatnonzero(new), len(rows)))
        self.leaf = np.empty(len(rows), np.int64)
        self.leaf[order] = np.cumsum(new) - 1
        #: Dimensions that a leaf has in common with the one before it.
        self.shared = np.append(0, differs.argmax(axis=1)[new[1:]])

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each leaf the nearest entry (ties: the lower number) and its
        squared distance."""
        code, error = np.empty(len(self.leaves), np.int64), np.empty(len(self.leaves), np.int64)
        reach = int(max(np.abs(self.leaves).max(), np.abs(entries).max()))
        kind = np.int32 if 4 * reach * reach * entries.shape[1] < 1 << 31 else np.int64
        entries = entries.astype(kind)
        for at in range(0, len(self.leaves), _LEAVES):
            leaves = self.leaves[at : at + _LEAVES].astype(kind)
            shared = self.shared[at : at + _LEAVES].copy()
            shared[0] = 0
            sums, node = np.zeros((1, len(entries)), kind), np.zeros(len(leaves), np.int64)
            for d in range(entries.shape[1]):
                opens = np.flatnonzero(shared <= d)
                step = leaves[opens, d, None] - entries[None, :, d]
                step *= step
                step += sums[node[opens]]
                sums, node = step, np.cumsum(shared <= d) - 1
            code[at : at + len(leaves)] = sums.argmin(axis=1)
            error[at : at + len(leaves)] = sums.min(axis=1)
        return code, error


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_codebooks(scaled: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of shape (parts, entries, dimensions of a part) for
    ``scaled_vectors``. They start as the vectors with the smallest ids (fewer
    than ``entries`` if there are no more); each round moves every entry to
    the mean, rounded down, of the parts nearest to it, if any. Vectors whose
    length isn't that of the first take no part."""
    earliest = scaled.orderBy("vec_id", "v")
    head = earliest.first()
    if head is None:
        return np.zeros((parts, 0, 0), np.int64)
    alike = F.size("v") == len(head.v)
    first = [row.v for row in earliest.where(alike).limit(entries).collect()]
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    width = books.shape[2]

    for _ in range(rounds):

        def gather(batches: Iterable[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                vectors = _matrix(batch.column(0))
                for p in range(parts if batch.num_rows else 0):
                    trie = PartTrie(vectors[:, p * width : (p + 1) * width])
                    code, _ = trie.nearest(books[p])
                    np.add.at(sums[p], code, trie.leaves * trie.weight[:, None])
                    np.add.at(counts[p], code, trie.weight)
            part, entry = np.nonzero(counts)
            place = (part * books.shape[1] + entry).repeat(width) * width + np.tile(np.arange(width), len(part))
            columns = [place, sums.reshape(-1)[place], counts[part, entry].repeat(width)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "total", "n"])

        totals = scaled.where(alike).select("v").mapInArrow(gather, "place bigint, total bigint, n bigint").groupBy("place").agg(F.sum("total"), F.sum("n"))
        moved = books.reshape(-1).copy()
        for place, total, n in totals.collect():
            moved[place] = total // n
        books = moved.reshape(books.shape)
    return books


def encode_vectors(scaled: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``codes`` (the number of the nearest entry, by part) and
    ``error`` (the squared distances to them, summed), for every vector of the
    codebooks' length. Repeated rows each give a row, an empty table none."""
    parts, _, width = books.shape

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(1))
            codes, error = np.empty((len(vectors), parts), np.int32), np.zeros(len(vectors), np.int64)
            for p in range(parts):
                trie = PartTrie(vectors[:, p * width : (p + 1) * width])
                code, distance = trie.nearest(books[p])
                codes[:, p] = code[trie.leaf]
                error += distance[trie.leaf]
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), pa.array(codes.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(error)], names=["vec_id", "codes", "error"])

    kind = scaled.schema["vec_id"].dataType.simpleString()
    return scaled.where(F.size("v") == parts * width).select("vec_id", "v").mapInArrow(encode, f"vec_id {kind}, codes array<int>, error bigint")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def encode_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding as hexadecimal digits, its error,
    the error of all vectors with its label, and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    scaled = scaled_vectors(embeddings)
    books = fit_codebooks(scaled)
    digits = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = encode_vectors(scaled, books).select("vec_id", digits.alias("code"), "error")
    labelled = store_scratch(coded.join(embeddings.select("vec_id", "label"), "vec_id"), "vector-codes")
    totals = labelled.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return labelled.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
