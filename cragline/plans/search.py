"""Relevance search over the forum."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.sources.exports import read_export
from cragline.sources.tables import store_scratch

WORD = r"[\p{L}\p{Nd}]+"

# Usual BM25 weights: how fast repeats of a word saturate, and how much long
# posts are discounted.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def post_words(*texts: Column) -> Column:
    """Lower-cased runs of letters and digits of all ``texts``; null has none."""
    runs = [F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(WORD), 0) for t in texts]
    return F.transform(F.concat(*runs), F.lower)


def search_forum(review_forum: DataFrame, question: str = "stuck rope") -> DataFrame:
    """Every forum row sharing a word with ``question``, with its BM25 score:
    rare words weigh more, and so do words repeated in a short post.

    Texts are read once: word counts of every row are stored, and the corpus
    totals and the scores come from those few numbers a row.
    """
    spark = review_forum.sparkSession
    asked = spark.range(1).select(F.array_distinct(post_words(F.lit(question)))).first()[0]
    found = [f"found_{i}" for i in range(len(asked))]
    words = review_forum.select("src_row", "topic", post_words(F.col("topic"), F.col("review_text")).alias("words"))
    counts = store_scratch(
        words.select(
            "src_row",
            "topic",
            F.size("words").alias("length"),
            *[(F.size("words") - F.size(F.array_remove("words", w))).alias(c) for w, c in zip(asked, found)],
        ),
        "forum-word-counts",
    )
    totals = counts.agg(
        F.count(F.lit(1)).alias("rows"), F.avg("length").alias("length"), *[F.count_if(F.col(c) > 0).alias(c) for c in found]
    ).first()
    discount = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals["length"] or 1.0))

    def part(c: str) -> Column:
        rarity = F.log(F.lit(1 + (totals["rows"] - totals[c] + 0.5) / (totals[c] + 0.5)))
        return rarity * (SATURATION + 1) * F.col(c) / (F.col(c) + discount)

    matched = reduce(add, [F.col(c) for c in found], F.lit(0)) > 0
    score = reduce(add, [F.when(F.col(c) > 0, part(c)).otherwise(0.0) for c in found], F.lit(0.0))
    return counts.where(matched).select("src_row", "topic", score.alias("score"))


def search_forum_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_forum(read_export(spark, folder, "review_forum"))
