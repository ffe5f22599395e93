"""Which routes the forum talks about: route names found in forum posts.

Names are matched as phrases of whole words. Every post yields its runs of as
many words as some name has, and an equality join keeps the runs that are
names, so no post is compared with a list of names. Most runs are no name; a
bitmap of the names drops them where they arise, so few are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.functions.numeric import exact_mean
from cragline.functions.text import shingles_of
from cragline.operators.membership import possibly_listed
from cragline.operators.spread import spread
from cragline.sources.exports import read_export
from cragline.sources.tables import store_scratch

MENTIONED_ROUTES = r"""
WITH names AS (
  SELECT array_to_string([lower(w) FOR w IN regexp_extract_all(route_name, '[\p{L}\p{Nd}]+')], ' ') AS name, stars
  FROM mp_routes WHERE len(regexp_extract_all(route_name, '[\p{L}\p{Nd}]+')) >= 2
), routes AS (
  SELECT name, count(*) AS route_rows, avg(stars) AS average_stars FROM names GROUP BY name
), posts AS (
  SELECT likes, ' ' || array_to_string([lower(w) FOR w IN regexp_extract_all(review_text, '[\p{L}\p{Nd}]+')], ' ') || ' ' AS words
  FROM review_forum
)
SELECT name, route_rows, average_stars, count(*) AS mention_rows, coalesce(sum(likes), 0)::BIGINT AS mention_likes
FROM routes JOIN posts ON contains(words, ' ' || name || ' ')
GROUP BY name, route_rows, average_stars
"""


def phrase(text: Column) -> Column:
    """The words of ``text`` (runs of letters and decimal digits), lower-cased
    and joined by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")))


def forum_route_mentions(mp_routes: DataFrame, review_forum: DataFrame, min_words: int = 2) -> DataFrame:
    """One row per route name that forum rows mention: the routes of that name
    with their mean stars, and the forum rows that mention it with their likes.

    Case and punctuation don't matter. Names of fewer than ``min_words`` words
    are left out, since they are often ordinary words. A forum row counts once
    per name, and overlapping names all count.
    """
    named = mp_routes.select(phrase(F.col("route_name")).alias("name"), "stars").withColumn("width", F.size(F.split("name", " ")))
    names = store_scratch(
        named.where((F.col("width") >= min_words) & (F.col("name") != ""))
        .groupBy("name", "width")
        .agg(F.count(F.lit(1)).alias("route_rows"), exact_mean(F.col("stars")).alias("average_stars")),
        "route-names",
    )
    widths = sorted(row.width for row in names.select("width").distinct().collect())
    posts = spread(review_forum.where(F.col("review_text").isNotNull()).select("src_row", "review_text", "likes"), "src_row")
    worded = posts.select("likes", phrase(F.col("review_text")).alias("words"))
    phrases = F.concat(F.array().cast("array<string>"), *[shingles_of(F.col("words"), width) for width in widths])
    said = possibly_listed(worded.select("likes", F.explode(phrases).alias("name")), names.select("name"), "name")
    mentions = said.join(names.select("name"), "name")
    counts = mentions.groupBy("name").agg(F.count(F.lit(1)).alias("mention_rows"), F.coalesce(F.sum("likes"), F.lit(0)).alias("mention_likes"))
    return names.join(counts, "name").select("name", "route_rows", "average_stars", "mention_rows", "mention_likes")


def forum_route_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    return forum_route_mentions(read_export(spark, folder, "mp_routes"), read_export(spark, folder, "review_forum"))
