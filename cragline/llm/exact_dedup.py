"""Exact duplicates by a two-pass Bloom filter, in DataFrame functions only.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space; null counts as empty. Pass one sets a bit for every
text hash and a second bit where the first was already taken. Pass two looks
every hash up in the second filter: a hash whose bits were taken once only
belongs to no other text, so its row goes straight through; the others,
possibly repeated, are grouped by their full SHA-256.

The filter has a fixed size (``filter_bits`` per hash function), so it may be
broadcast at any scale; more rows only make it let more of them through to
the grouping, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.session import scratch_path

FILTER_BITS = 1 << 28
#: Bits in one value of ``bitmap_construct_agg``.
_PAGE_BITS = 32768


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slots(digest: Column, bits: int) -> list[Column]:
    """One bit number per hash function, each in its own half of the filter."""
    part = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long") % bits
    return [part(1), part(17) + bits]


def _page(slot: Column) -> Column:
    return F.floor(slot / _PAGE_BITS)


def repeated_bits(hashes: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Pass one: pages (``page``, ``bitmap``) of the bits that more than one
    row of ``hashes`` (column ``sha``) sets, stored in the scratch folder."""
    slots = hashes.select(F.explode(F.array(*_slots(F.col("sha"), bits))).alias("slot"))
    again = slots.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1")
    pages = again.groupBy(_page(F.col("slot")).alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % _PAGE_BITS).alias("bitmap"))
    path = scratch_path(hashes.sparkSession, "repeated-bits")
    pages.write.parquet(path)
    return hashes.sparkSession.read.parquet(path)


def _is_set(bitmap: Column, slot: Column) -> Column:
    at = slot % _PAGE_BITS
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def possibly_repeated(hashes: DataFrame, pages: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Pass two: ``hashes`` with ``maybe``, false only where no other row has
    the same ``sha``. The broadcast pages hold 2 * ``bits`` bits at most."""
    found = hashes
    for i, slot in enumerate(_slots(F.col("sha"), bits)):
        part = F.broadcast(pages.select(F.col("page").alias(f"page{i}"), F.col("bitmap").alias(f"bitmap{i}")))
        found = found.join(part, _page(slot) == F.col(f"page{i}"), "left")
        found = found.withColumn(f"hit{i}", _is_set(F.col(f"bitmap{i}"), slot)).drop(f"page{i}", f"bitmap{i}")
    return found.withColumn("maybe", F.col("hit0") & F.col("hit1")).drop("hit0", "hit1")


def _stored_hashes(docs: DataFrame, key: str, text: str) -> DataFrame:
    path = scratch_path(docs.sparkSession, "text-hashes")
    docs.select(F.col(key).alias("doc_id"), F.sha2(normalized(F.col(text)), 256).alias("sha")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _groups(repeated: DataFrame) -> DataFrame:
    return repeated.groupBy("sha").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def mark_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the smallest id with an
    equal text, which stays), ``group_size``, ``kept`` and ``text_sha256``.

    Rows without an id never stay beside one that has an id; rows that repeat
    the smallest id count as the same document and are all marked kept.
    """
    hashes = _stored_hashes(docs, key, text)
    marked = possibly_repeated(hashes, repeated_bits(hashes, bits), bits)
    unique = marked.where(~F.col("maybe")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha")
    rest = marked.where("maybe").select("doc_id", "sha")
    repeated = rest.join(_groups(rest), "sha").select("doc_id", "keep_id", "group_size", "sha")
    return unique.unionByName(repeated).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """The rows that stay, one per distinct text, with the columns they came
    with. Rows without a twin are filtered in place; only the possibly
    repeated ones travel to their group."""
    hashes = _stored_hashes(docs, key, text)
    pages = repeated_bits(hashes, bits)
    groups = _groups(possibly_repeated(hashes, pages, bits).where("maybe"))
    rows = docs.select(F.struct("*").alias("_row"), F.col(key).alias("_id"), F.sha2(normalized(F.col(text)), 256).alias("sha"))
    marked = possibly_repeated(rows, pages, bits)
    repeated = marked.where("maybe").join(groups, "sha").where(F.col("_id").eqNullSafe(F.col("keep_id")))
    # Repeated rows share the smallest id as well; one of them stays.
    repeated = repeated.dropDuplicates(["sha"])
    return marked.where(~F.col("maybe")).select("_row.*").unionByName(repeated.select("_row.*"))


def mark_repeated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return mark_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
