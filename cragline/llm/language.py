"""Language identification by nearest centroid.

A text is the vector of its three-byte sequences (letters lower-cased,
everything else a space), hashed to ``SIZE`` places, weighted by TF-IDF and
normalised. Each language has several centroids, found by clustering a
bounded sample of its texts, so that different kinds of text in one language
don't blur into one. A text gets the language of the centroid with the
largest cosine; one that is further from it than nearly all learnt texts were
from theirs is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cragline.llm.text import text_bytes

SIZE = 1 << 12
#: Sampled texts for clustering, over all languages.
SAMPLE = 4_000
CENTROIDS = 4
#: This share of the sample lies further out than the rejection distance.
OUTLIERS = 0.002
UNKNOWN = "und"
_BLOCK_BYTES = 1 << 20

_CODE = np.full(256, 0x20, np.uint32)
_CODE[ord("a") : ord("z") + 1] = _CODE[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_CODE[0x80:] = np.arange(0x80, 0x100)


class Centroids(NamedTuple):
    idf: np.ndarray
    vectors: np.ndarray  # one column per centroid
    language: list[str]  # of each column
    least_cosine: float


def gram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of hashed three-byte sequences for blocks of rows: the first row
    of the block and a row of counts for each text in it."""
    data, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _BLOCK_BYTES, "right")) - 1)
        until = min(until, at + 512)
        counts = np.zeros((until - at) * SIZE, np.float32)
        # A text longer than a block is counted piece by piece.
        for start in range(int(offsets[at]), int(offsets[until]), _BLOCK_BYTES):
            end = min(start + _BLOCK_BYTES, int(offsets[until]))
            codes = _CODE[data[start : min(end + 2, int(offsets[until]))]]
            grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
            places = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
            row = np.repeat(np.arange(until - at), np.diff(np.clip(offsets[at : until + 1], start, end)))[: len(grams)]
            counts += np.bincount(row * SIZE + places, minlength=len(counts))
        yield at, counts.reshape(-1, SIZE)
        at = until


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SIZE + 1, np.int64)
        for batch in batches:
            seen[-1] += batch.num_rows
            for _, counts in gram_counts(batch.column(0)):
                seen[:-1] += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1)), pa.array(seen)], names=["place", "n"])

    # SIZE + 1 rows.
    rows = texts.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(SIZE + 1)
    for place, count_ in rows:
        n[place] = count_
    return np.log((n[-1] + 1) / (n[:-1] + 1)) + 0.1


def _cluster(v: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    """Spherical k-means until no text moves."""
    centres = v[random.permutation(len(v))[:k]]
    mine = None
    while True:
        new = (v @ centres.T).argmax(axis=1)
        if mine is not None and (new == mine).all():
            return centres
        mine = new
        sums = np.stack([v[mine == i].sum(axis=0) if (mine == i).any() else centres[i] for i in range(len(centres))])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)


def learn_languages(texts: DataFrame, sample: int = SAMPLE) -> Centroids | None:
    """Learn from ``texts(doc_id, text, lang)``; rows without a language or a
    letter are left out. Document frequencies come from all rows, centroids
    from ``sample`` rows at most, the same number for each language, taken in
    hash order. None if nothing is left to learn from."""
    known = texts.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    languages = known.select("lang").distinct().count()
    if not languages:
        return None
    idf = _document_frequencies(known.select("text"))
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(1, sample // languages))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, counts in gram_counts(batch.column(1)):
                rows = [v.tobytes() for v in _vectors(counts, idf).astype(np.float32)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), pa.array(rows, pa.binary())], names=["lang", "vector"])

    # ``some`` has at most ``sample`` short rows (one per language at least).
    picked = known.select("doc_id", "text").join(F.broadcast(some.select("doc_id", "lang")), "doc_id").select("lang", "text")
    by_language: dict[str, list] = {}
    for lang, vector in picked.mapInArrow(vectors, "lang string, vector binary").collect():
        by_language.setdefault(lang, []).append(bytes(vector))
    random, centres, names, nearest = np.random.default_rng(3), [], [], []
    for lang, raw in sorted(by_language.items()):
        v = np.frombuffer(b"".join(sorted(raw)), np.float32).reshape(-1, SIZE)
        found = _cluster(v, min(CENTROIDS, len(v)), random)
        centres.append(found)
        names += [lang] * len(found)
        nearest.append((v @ found.T).max(axis=1))
    return Centroids(idf, np.concatenate(centres).T.astype(np.float32), names, float(np.quantile(np.concatenate(nearest), OUTLIERS)))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Centroids | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the cosine with the nearest
    centroid) and ``rejected``. Texts that are null or have no letter are
    ``und`` with score 0, as is everything if the model is None."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            for at, counts in gram_counts(batch.column(1)):
                ids, ok = batch.column(0).slice(at, len(counts)), letters[at : at + len(counts)]
                if model is None:
                    names, cosine = [UNKNOWN] * len(counts), np.zeros(len(counts))
                else:
                    cosines = _vectors(counts, model.idf).astype(np.float32) @ model.vectors
                    names = [model.language[i] if letter else UNKNOWN for i, letter in zip(cosines.argmax(axis=1), ok, strict=True)]
                    cosine = np.where(ok, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
                rejected = cosine < (model.least_cosine if model else 1)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(names, pa.string()), pa.array(cosine), pa.array(rejected)], names=["doc_id", "lang_pred", "score", "rejected"]
                )

    narrow = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), has_letter(F.col(text)).alias("letters"))
    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def identify_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them;
    ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
