"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of equal slots. Slot *n* takes the golden-ratio point
``frac(n * 0.618...)``; the source whose interval of cumulative target shares
holds the point fills the slot. As the points spread evenly, so do the
sources, along the whole mix. Each source's documents lie end to end in
shuffled order, cut into blocks of equally many words; its slots, in order,
take its blocks in order and start again after the last one.

In a large corpus a slot may be longer than a small source. Sources whose
target is below ``FEW`` slots therefore have finer slots of their own, as many
as meet the target, spread evenly along the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cragline.session import scratch_path

#: Weights of the sources in code point order (null last), repeated as needed.
WEIGHTS = (5, 2, 1)
#: A source gives at most this many times its own words.
MOST_PASSES = 3
#: Slots in the schedule: a source's share is met to about a millionth.
SLOTS = 1 << 20
FEW = 1 << 10
_GOLDEN = 0.6180339887498949
#: The unit interval is cut into cells, so that points meet sources by an equality.
_CELLS = 4096


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Per source its ``source_size`` and ``target`` words. Targets share the
    total by weight, stop at ``most`` times the source's size, and what is
    over goes to the others by weight until no target is above.

    With level L, ``target = min(most * size, L * weight)``; ordered by
    ``size / weight`` the sources that stop come first, so L is found at the
    first source that reaches its even share of what those before it left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighted = totals.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(most))
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    leveled = weighted.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return leveled.withColumn("level", F.coalesce(reached["level"], F.lit(float("inf")))).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def place_documents(sizes: DataFrame) -> DataFrame:
    """Adds ``start``: the words that stand before each document when its
    source lies end to end in shuffled order. Running totals are taken in
    two steps, within and over about as many ranges of the shuffled order as
    a range has rows, so no task holds a whole source."""
    ranges = max(1, int(sizes.count() ** 0.5))
    order = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("mix"))
    rows = sizes.withColumn("order", order).withColumn("range", F.pmod(F.shiftright("order", 20), F.lit(ranges)))
    earlier = lambda *by: W.partitionBy(*by).rowsBetween(W.unboundedPreceding, -1)
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    offsets = sums.select(
        F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("size").over(earlier("source").orderBy("range")), F.lit(0)).alias("offset")
    )
    within = F.coalesce(F.sum("size").over(earlier("source", "range").orderBy("order", "doc_id", "size")), F.lit(0))
    return (
        rows.withColumn("within", within)
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .select("doc_id", "source", "size", (F.col("offset") + F.col("within")).alias("start"))
    )


def schedule(spark: SparkSession, targets: DataFrame, slots: int = SLOTS, most: int = MOST_PASSES) -> DataFrame:
    """One row per slot: ``slot``, the ``source`` that fills it, the ``block``
    taken and how many ``blocks`` the source has. ``targets`` has one row per
    source. ``slot`` is a place in the common row of slots, also for sources
    with slots of their own."""
    whole = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    upto = W.orderBy(F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, 0)
    total = F.sum("target").over(whole)
    high = F.sum("target").over(upto) / total
    # Blocks are whole words at least, and of one length within a source.
    length = F.greatest(F.lit(1.0), F.sum("source_size").over(whole) / slots)
    few = F.col("target") < FEW * length
    length = F.when(few, F.greatest(F.lit(1.0), F.col("target") / FEW)).otherwise(length)
    shares = targets.where("target > 0").select(
        "source",
        "source_size",
        "target",
        few.alias("few"),
        (high - F.col("target") / total).alias("low"),
        high.alias("high"),
        F.greatest(F.lit(1), F.round(F.col("source_size") / length)).cast("long").alias("blocks"),
        F.least(F.lit(slots), F.sum("source_size").over(whole)).alias("n_slots"),
    )
    own = shares.where("few").withColumn("n", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")).where("n > 0")
    own = own.withColumn("rank", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    own = own.select(F.floor((F.col("rank") + 0.5) * F.col("n_slots") / F.col("n")).alias("slot"), "source", "blocks", "rank")
    cells = shares.where("not few").withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))))
    point = F.col("id") * F.lit(_GOLDEN) - F.floor(F.col("id") * F.lit(_GOLDEN))
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("at", F.floor(F.col("point") * _CELLS))
    filled = points.join(
        cells, (F.col("at") == F.col("cell")) & (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")) & (F.col("slot") < F.col("n_slots"))
    )
    rank = F.row_number().over(W.partitionBy("source").orderBy("slot")) - 1
    ranked = filled.select("slot", "source", "blocks", rank.cast("long").alias("rank")).unionByName(own).where(F.col("rank") < F.col("blocks") * most)
    return ranked.select("slot", "source", "blocks", (F.col("rank") % F.col("blocks")).alias("block"))


def cut_blocks(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per document and block that it reaches into, with the
    ``words`` it has there, for the first ``used`` blocks of each source.
    ``blocks``: source, source_size, blocks, used."""
    joined = placed.where("size > 0").join(
        blocks.select(F.col("source").alias("s"), "source_size", "blocks", "used"), F.col("source").eqNullSafe(F.col("s"))
    )
    # The first word of block b is ceil(b * source_size / blocks).
    block_of = lambda word: F.floor(word * F.col("blocks") / F.col("source_size"))
    first_word = lambda block: F.ceil(block * F.col("source_size") / F.col("blocks"))
    end = F.col("start") + F.col("size")
    reached = joined.where(block_of(F.col("start")) < F.col("used"))
    pieces = reached.withColumn("block", F.explode(F.sequence(block_of(F.col("start")), F.least(block_of(end - 1), F.col("used") - 1))))
    words = F.least(end, first_word(F.col("block") + 1)) - F.greatest(F.col("start"), first_word(F.col("block")))
    return pieces.select("doc_id", "source", "block", words.cast("long").alias("words")).where("words > 0")


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Per document ``doc_id``, ``size``, ``source_size``, ``target`` (its
    source's) and ``taken``, the words that the mix takes, repeats counted.

    Null sources are one source, the last. Documents without words take part
    with 0. Rows that repeat an id count as one document of their joint size.
    An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mix-sizes")
    sizes = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), size_in_words(F.col(text)).alias("size"))
    sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    source_targets(sizes).write.parquet(f"{path}/targets")
    targets = spark.read.parquet(f"{path}/targets")
    schedule(spark, targets, slots).groupBy("source", "blocks", "block").agg(F.count("*").alias("takes")).write.parquet(f"{path}/takes")
    takes = spark.read.parquet(f"{path}/takes")
    blocks = takes.groupBy("source", "blocks").agg(F.count("*").alias("used")).join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    pieces = cut_blocks(place_documents(sizes), blocks)
    of_block = takes.select(F.col("source").alias("s"), F.col("block").alias("b"), "takes")
    taken = (
        pieces.join(of_block, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .groupBy(F.col("doc_id").alias("d"), F.col("source").alias("s"))
        .agg(F.sum(F.col("words") * F.col("takes")).alias("taken"))
    )
    with_target = sizes.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return with_target.join(taken, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s")), "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def apply_mix(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The mixed corpus: every row as often as the mix takes its document,
    rounded to whole copies, with the columns it came with."""
    mixed = mix_sources(docs, slots=slots).where("size > 0")
    copies = mixed.select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies")
    ).where("_copies > 0")
    rows = docs.select(F.struct("*").alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & F.col("_row.source").eqNullSafe(F.col("_source"))
    return rows.join(copies, same).select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
