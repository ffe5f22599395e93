"""Near-duplicate texts: consistent weighted sampling over TF-IDF shingles.

A text is a weighted set of its five-word shingles (fewer words make one
shingle). A shingle weighs ``1 + ln(count in the text)`` times its inverse
document frequency ``log2(1 + texts / texts holding it)``, which is clipped:
only shingles found in over a third of all texts weigh less than the rest,
so that a large group of near copies doesn't make its own words count for
little. Frequencies are taken over all texts, in a table of fixed size.

Improved consistent weighted sampling draws ``SAMPLES`` samples per text;
two texts agree in one with the probability of their weighted Jaccard
similarity. Samples are joined to bands, and texts that share a band meet.
In each band bucket every text is compared with the bucket's most connected
text, so hot groups cost one comparison per member. Where a bucket still holds
several classes, more of its texts take their turn as centres, ``MORE_CENTRES``
times as many each time, and are compared with those of other classes. It ends
when any two texts of a bucket are linked, directly or through others, or were
compared. Pairs that can't be similar by the weights of their shingles summed
in ``BINS`` parts are ruled out first; every other comparison takes the exact
weighted Jaccard similarity of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.llm.text import mix, rows_of, slices, span_hashes, text_bytes, word_spans
from cragline.operators.components import component_stars
from cragline.session import scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 16, 5
SAMPLES = BANDS * BAND_SAMPLES
#: Document frequencies are counted by hash; a shingle's count is too high by
#: about (shingles per text) / TABLE of all texts.
TABLE = 1 << 18
FULL_IDF = 2.0
MORE_CENTRES = 32
BINS = 64
_BLOCK = 1 << 15
#: Bytes of text whose shingles are held together, on either side of comparisons.
_TOGETHER = 1 << 20

_random = np.random.default_rng(11)
_ODD = _random.integers(1, 1 << 62, SAMPLES + BAND_SAMPLES + SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# The sampling variables of a shingle: r and c follow Gamma(2, 1), b is uniform.
_R = _random.gamma(2.0, 1.0, 1 << 12).astype(np.float32)
_B = _random.random(1 << 12, dtype=np.float32)
_LN_C = np.log(_random.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)


def _level(log_weight: np.ndarray | np.float32, r: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The part of a shingle's sampling value that depends on its weight; it
    stays the same over a range of weights, which makes samples consistent."""
    t = np.floor(log_weight / r + b)
    return -r * (t - b + np.float32(1))


_FULL_LEVEL = _level(np.float32(np.log(FULL_IDF)), _R, _B)


class Shingles:
    """The distinct shingles of a batch of texts, ordered by text."""

    def __init__(self, column: pa.Array, idf: np.ndarray | None = None):
        data, offsets = text_bytes(column)
        starts, ends = word_spans(data, offsets)
        words = span_hashes(data, starts, ends, lower=True)
        n = rows_of(starts, offsets)
        self.first_word = np.concatenate(([0], np.cumsum(n)))
        self.words = words
        # A shingle starts at every word that has four more behind it.
        parts = words * _ODD[-1]
        for k in range(1, SHINGLE_WORDS):
            parts[:-k] += words[k:] * _ODD[-1 - k]
        count = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
        at = np.concatenate(([0], np.cumsum(count)))
        row = np.repeat(np.arange(len(n)), count)
        values = parts[np.arange(at[-1]) - at[row] + self.first_word[row]]
        for i in np.flatnonzero((n > 0) & (n < SHINGLE_WORDS)):
            few = words[self.first_word[i] : self.first_word[i + 1]]
            values[at[i]] = (few * _ODD[-len(few) :]).sum() + np.uint64(len(few))
        values = mix(values)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            values[a:b].sort()
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
        places = np.flatnonzero(new)
        self.value, self.row = values[places], row[places]
        self.at = np.searchsorted(places, at)
        self.bucket = (self.value >> np.uint64(64 - 18)).astype(np.int64)
        if idf is not None:
            times = np.diff(np.append(places, len(values)))
            self.weight = np.where(times > 1, 1 + np.log(times), 1.0) * idf[self.bucket]

    def contents(self) -> pa.Array:
        """A 128-bit key of each text's sequence of words."""
        keys = np.zeros((len(self.first_word) - 1, 2), np.uint64)
        for i, (a, b) in enumerate(zip(self.first_word[:-1].tolist(), self.first_word[1:].tolist(), strict=True)):
            h = self.words[a:b]
            place = np.arange(1, b - a + 1, dtype=np.uint64)
            keys[i] = (h * (place * _ODD[0] | np.uint64(1))).sum(), (mix(h ^ (place * _ODD[1]))).sum()
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(mix(keys).tobytes())]).cast(pa.binary())

    def bands(self) -> np.ndarray:
        """One key per text and band; texts without words have zeros."""
        texts = len(self.at) - 1
        least = np.zeros((SAMPLES, texts), np.float32)
        filled = np.flatnonzero(np.diff(self.at))
        odd_weight = self.weight != FULL_IDF
        done = 0
        while done < len(filled):
            # Whole texts of about _BLOCK shingles together, to stay in cache.
            start = self.at[filled[done]]
            until = max(done + 1, int(np.searchsorted(self.at[filled], start + _BLOCK)))
            block = filled[done:until]
            end = self.at[block[-1] + 1]
            value, begins = self.value[start:end], self.at[block] - start
            other = np.flatnonzero(odd_weight[start:end])
            log_weight = np.log(self.weight[start:end][other]).astype(np.float32)
            for k in range(SAMPLES):
                h = ((value * _ODD[k]) >> np.uint64(36)).view(np.int64)
                low = h & 4095
                sample = _FULL_LEVEL.take(low)
                if len(other):
                    sample[other] = _level(log_weight, _R[low[other]], _B[low[other]])
                h >>= 12
                sample += _LN_C.take(h)
                least[k, block] = np.minimum.reduceat(sample, begins)
            done = until
        bits = least.view(np.uint32).astype(np.uint64).reshape(BANDS, BAND_SAMPLES, texts)
        keys = mix((bits * _ODD[SAMPLES : SAMPLES + BAND_SAMPLES, None]).sum(axis=1) + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None])
        keys[:, np.diff(self.at) == 0] = 0
        return keys.T


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Clipped inverse document frequencies by shingle bucket, from all rows
    of the one text column. Only buckets found in over a third of the texts
    leave Spark; the table has TABLE entries whatever the input."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(TABLE, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for part in slices(batch, 0, _TOGETHER):
                seen += np.bincount(Shingles(part.column(0)).bucket, minlength=TABLE)
        places = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(places, -1)), pa.array(np.append(seen[places], rows))], names=["bucket", "n"])

    counts = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    path = scratch_path(texts.sparkSession, "shingle-counts")
    counts.write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    total = (counts.where("bucket = -1").first() or [0, 0])[1]
    idf = np.full(TABLE, FULL_IDF)
    for bucket, n in counts.where((F.col("bucket") >= 0) & (F.col("n") * 3 > total)).collect():
        idf[bucket] = np.log2(1 + total / n)
    return idf


def _signatures(rows: DataFrame, idf: np.ndarray) -> DataFrame:
    """``rows(doc_id, text_hash, text)`` with ``content``, ``weight``, ``bins``
    (the weight in parts, by shingle) and ``bands`` for the text."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, _TOGETHER):
                shingles = Shingles(part.column(2), idf)
                bands = shingles.bands()
                bins = np.bincount(shingles.row * BINS + (shingles.value % np.uint64(BINS)).astype(np.int64), shingles.weight, part.num_rows * BINS)
                total = bins.reshape(-1, BINS).sum(axis=1)
                parts = pa.ListArray.from_arrays(np.arange(0, bins.size + 1, BINS, dtype=np.int32), pa.array(bins.astype(np.float32)))
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], shingles.contents(), pa.array(total), parts, lists],
                    names=["doc_id", "text_hash", "content", "weight", "bins", "bands"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {kind}, text_hash bigint, content binary, weight double, bins array<float>, bands array<bigint>")


def similarities(a: pa.Array, b: pa.Array, idf: np.ndarray) -> np.ndarray:
    """The weighted Jaccard similarity of the texts in each row; 0 if neither
    has a word."""
    left, right = Shingles(a, idf), Shingles(b, idf)
    n = len(a)
    key = np.concatenate([mix(s.value ^ mix(s.row.astype(np.uint64) + np.uint64(1))) for s in (left, right)])
    weight, row = np.concatenate([left.weight, right.weight]), np.concatenate([left.row, right.row])
    order = np.argsort(key, kind="stable")
    key, weight, row = key[order], weight[order], row[order]
    both = np.flatnonzero(key[1:] == key[:-1])
    shared = np.bincount(row[both], np.minimum(weight[both], weight[both + 1]), n)
    total = np.bincount(row, weight, n) - shared
    return np.divide(shared, total, out=np.zeros(n), where=total > 0)


def _confirmed(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, least: float) -> DataFrame:
    """The ``pairs(src, dst)`` of contents whose texts are similar."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (both for one in slices(batch, 2, _TOGETHER) for both in slices(one, 3, _TOGETHER)):
                similar = similarities(part.column(2), part.column(3), idf) >= least - 1e-9
                yield part.select([0, 1]).filter(pa.array(similar))

    one = lambda name, side: texts.select(F.col("content").alias(side), F.col("text").alias(name))
    joined = pairs.join(one("a", "src"), "src").join(one("b", "dst"), "dst").select("src", "dst", "a", "b")
    return joined.mapInArrow(compare, "src binary, dst binary")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _meeting(contents: DataFrame, path: str) -> DataFrame:
    """Buckets that more than one content falls into: bucket, content, size."""
    placed = contents.where("weight > 0").select(F.explode("bands").alias("bucket"), "content")
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return _stored(placed.join(sizes, "bucket"), path)


def _first_centres(shared: DataFrame) -> DataFrame:
    """``bucket`` and ``centre``, the content that meets most others over all
    its buckets. The origin of many copies meets most."""
    ranks = shared.groupBy("content").agg(F.sum("size").alias("rank"))
    return shared.join(ranks, "content").groupBy("bucket").agg(F.max(F.struct("rank", "content"))["content"].alias("centre"))


def _pairs(met: DataFrame) -> DataFrame:
    """Each two of ``met(content, centre)`` once, whichever was the centre."""
    return met.select(F.greatest("content", "centre").alias("src"), F.least("content", "centre").alias("dst")).distinct()


def _unresolved(waiting: DataFrame, stars: DataFrame) -> DataFrame:
    """``waiting``, with the present ``class`` of each content, of the buckets
    where it holds several classes."""
    labels = stars.select(F.col("id").alias("content"), "component")
    labelled = waiting.drop("class").join(labels, "content", "left").withColumn("class", F.xxhash64(F.coalesce("component", "content"))).drop("component")
    several = labelled.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return labelled.join(several.select("bucket"), "bucket")


def _across_classes(waiting: DataFrame, turns: int, least: float) -> DataFrame:
    """The pairs of a content whose ``turn`` is below ``turns`` and one of
    another class in its bucket whose turn comes later, without those that
    can't be similar: two texts share no more weight than they do bin by bin."""
    centres = waiting.where(F.col("turn") < turns).select("bucket", *[F.col(c).alias(f"centre_{c}") for c in ("content", "turn", "class", "weight", "bins")])
    later = F.struct("turn", "content") > F.struct("centre_turn", "centre_content")
    shared = F.aggregate(F.zip_with("bins", "centre_bins", lambda a, b: F.least(a, b)), F.lit(0.0), lambda total, part: total + part)
    # A little more, as bins are rounded.
    alike = shared * (1 + least) * (1 + 1e-6) >= (F.col("weight") + F.col("centre_weight")) * least
    met = waiting.join(centres, "bucket").where((F.col("class") != F.col("centre_class")) & later & alike)
    return _pairs(met.select("content", F.col("centre_content").alias("centre")))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` (xxhash64 of its text),
    ``class_id`` (the smallest id of the texts it is linked to, directly or
    through others), ``class_size`` and ``kept`` (true for that document).

    Texts with the same words, ignoring the case of A-Z and white space, are
    always in one class; so are all texts without words, null included. Rows
    without an id join a class but don't name it unless no other row does.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    idf = document_frequencies(rows.select("text"))
    signed = _stored(_signatures(rows, idf), f"{path}/signed")

    # One row per content stands for all its exact copies.
    first = signed.groupBy("content").agg(F.min(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias("first"))
    same_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("")) == F.col("first")
    contents = signed.join(first, "content").where(same_id).dropDuplicates(["content"])
    shared = _meeting(contents, f"{path}/shared")
    centres = _stored(_first_centres(shared), f"{path}/centres")
    met = shared.join(centres, "bucket")
    pairs = _stored(_pairs(met.where("content != centre")), f"{path}/pairs/0")

    involved = shared.select("content").distinct()
    standing = contents.join(involved, "content").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("h"), "content")
    of_text = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("h"))
    texts = _stored(rows.join(standing, of_text).select("content", "text").dropDuplicates(["content"]), f"{path}/texts")

    links = _stored(_confirmed(pairs, texts, idf, least), f"{path}/links")
    stars = component_stars(links)
    # About as many contents of a bucket have a turn below n as n says.
    turn = F.pmod(F.xxhash64("bucket", "content"), F.lit(1 << 40)) / float(1 << 40) * F.col("size")
    waiting = _unresolved(met.where("content != centre").select("bucket", "content", turn.alias("turn")), stars)
    waiting, turns = _stored(waiting.join(contents.select("content", "weight", "bins"), "content"), f"{path}/waiting/1"), 1
    while not waiting.isEmpty():
        turns *= MORE_CENTRES
        new = _stored(_across_classes(waiting, turns, least).join(pairs, ["src", "dst"], "left_anti"), f"{path}/pairs/{turns}")
        more = _stored(_confirmed(new, texts, idf, least), f"{path}/links-{turns}")
        pairs = pairs.unionByName(new)
        if not more.isEmpty():
            stars = component_stars(stars.select(F.col("id").alias("src"), F.col("component").alias("dst")).unionByName(more))
        waiting = _stored(_unresolved(waiting.where(F.col("turn") >= turns), stars), f"{path}/waiting/{turns}")

    labelled = signed.select("doc_id", "text_hash", "content").join(stars.withColumnRenamed("id", "content"), "content", "left")
    labelled = labelled.select("doc_id", "text_hash", F.coalesce("component", "content").alias("class"))
    classes = labelled.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return labelled.join(classes, "class").select(
        "doc_id", "text_hash", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of every class, with the columns it came with. Rows that
    repeat both id and text are the same document and stay together."""
    dropped = near_duplicate_classes(docs, least=least).where(~F.col("kept"))
    gone = dropped.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    rows = docs.select(F.struct("*").alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col("_row.text")) == F.col("_hash"))
    return rows.join(gone, same, "left_anti").select("_row.*")


def near_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_hash")
