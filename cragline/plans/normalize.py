"""Normalization: three flat exports become seven related tables.

* route export  -> ``areas`` (one per distinct location and coordinate pair)
  and ``routes`` (each route linked to its area(s) by location name);
* gear reviews  -> ``brands``, ``gear`` (one row per model, owned by the
  first brand seen with it) and ``reviews``;
* forum export  -> ``posts`` (thread openers) and ``comments`` (replies,
  attached to the first post with their topic).

Ids are dense from 1 and follow the export's read order (``src_row``), so a
rerun over the same export gives the same ids however the input is
partitioned. Text keys are compared exactly: case, spaces and accents
matter, and a null key never matches a lookup (it does form its own group
where distinct values are taken).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cragline.functions.numeric import exact_sum
from cragline.operators.first import first_by
from cragline.operators.ids import assign_ids
from cragline.sources.exports import read_export
from cragline.sources.tables import store_scratch


def with_ids(rows: DataFrame, links: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """``rows`` joined by src_row to ``links``, which are numbered in ``order``.

    Links hold a few integers a row. Only they pass through the matching and
    the numbering; the texts in ``rows`` move once, dealt out evenly by
    src_row, however common a name is.
    """
    return rows.join(assign_ids(links, id_col, order), "src_row")


def normalize_areas(mp_routes: DataFrame) -> DataFrame:
    """One area per distinct (location, latitude, longitude); null is a value."""
    triples = mp_routes.groupBy("location", "latitude", "longitude").agg(
        F.min("src_row").alias("first_row")
    )
    return assign_ids(triples, "area_id", ["first_row"]).select(
        "area_id",
        F.col("location").alias("area_location"),
        "latitude",
        "longitude",
    )


def normalize_routes(mp_routes: DataFrame, areas: DataFrame) -> DataFrame:
    """Each route once per area carrying its exact location name.

    A location recorded with k coordinate pairs has k areas, so its routes
    appear k times; a null location matches nothing. Values are copied as
    they are: grades stay text, nulls stay null.

    A route is numbered and moved once, with room for k ids, and multiplied
    only where it is written.
    """
    places = areas.groupBy("area_location").agg(F.min("area_id").alias("first_area"), F.count(F.lit(1)).alias("areas"))
    links = (
        mp_routes.select("src_row", "location")
        .join(places.withColumnRenamed("area_location", "location"), "location")
        .select("src_row", "first_area", "areas")
    )
    by_id = Window.partitionBy("first_area").orderBy("area_id")
    copies = _stored(
        repeated_areas(areas, places).select("first_area", "area_id", (F.row_number().over(by_id) - 1).alias("copy"))
    )
    numbered = assign_ids(links, "first_id", ["src_row"], width="areas").drop("areas")
    return mp_routes.join(numbered, "src_row").join(copies, "first_area", "left").select(
        (F.col("first_id") + F.coalesce("copy", F.lit(0))).alias("route_id"),
        "route_name",
        F.coalesce("area_id", "first_area").alias("location_id"),
        "stars",
        "route_type",
        "rating",
        "pitches",
        "length",
        "route_description",
        "votes",
    )


def repeated_areas(areas: DataFrame, places: DataFrame) -> DataFrame:
    """The areas whose location has several, with its ``first_area``. They are
    few, but most rows of the routes table may belong to them."""
    return areas.join(places.where("areas > 1"), "area_location")


def normalize_brands(trailspace: DataFrame) -> DataFrame:
    """One brand per distinct brand spelling (a null brand is one row too)."""
    spellings = trailspace.groupBy("brand").agg(F.min("src_row").alias("first_row"))
    return assign_ids(spellings, "brand_id", ["first_row"]).select(
        "brand_id", F.col("brand").alias("brand_name")
    )


def normalize_gear(trailspace: DataFrame, brands: DataFrame) -> DataFrame:
    """One gear row per model value, owned by the brand of its first row.

    Only rows whose brand names a brand take part; a null model is one value.
    """
    branded = trailspace.select("src_row", "brand", "model").join(
        brands.select("brand_id", "brand_name"),
        F.col("brand") == F.col("brand_name"),
        "inner",
    )
    owners = first_by(branded, ["model"], "src_row", ["brand_id"])
    return assign_ids(owners, "gear_id", ["src_row"]).select("gear_id", "brand_id", "model")


def normalize_reviews(trailspace: DataFrame, gear: DataFrame) -> DataFrame:
    """Each review attached to the gear row with the same model name.

    The brand written on the review plays no part, so a review counts for
    whichever brand owns the model.
    """
    links = (
        trailspace.select("src_row", "model").join(gear.select("gear_id", "model"), "model").select("src_row", "gear_id")
    )
    return with_ids(trailspace, links, "review_id", ["src_row"]).select(
        "review_id", "gear_id", "rating", F.col("review_text").alias("review")
    )


def opener_condition() -> F.Column:
    """A thread opener is the first post of the first page."""
    return (F.col("page_num") == 1) & (F.col("post_num") == 0)


def normalize_posts(review_forum: DataFrame) -> DataFrame:
    """Thread openers, one post each; repeated titles stay separate posts."""
    openers = review_forum.where(opener_condition())
    return with_ids(openers, openers.select("src_row"), "post_id", ["src_row"]).select(
        "post_id",
        "topic",
        F.col("review_text").alias("post"),
        "join_date",
        "post_date",
        "likes",
    )


def first_post_per_topic(posts: DataFrame) -> DataFrame:
    """The smallest post_id of each non-null topic."""
    return (
        posts.where(F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(F.min("post_id").alias("post_id"))
    )


def reply_rows(review_forum: DataFrame) -> DataFrame:
    """Rows that are replies: post_num present and not 0, on any page."""
    return review_forum.where(F.col("post_num") != 0)


def normalize_comments(review_forum: DataFrame, posts: DataFrame) -> DataFrame:
    """Replies attached to the first post carrying their exact topic.

    Replies whose topic has no post are dropped, and so are page openers
    beyond page one (post_num 0), which are neither posts nor comments.
    """
    replies = reply_rows(review_forum)
    links = replies.select("src_row", "topic").join(first_post_per_topic(posts), "topic").select("src_row", "post_id")
    return with_ids(replies, links, "comment_id", ["src_row"]).select(
        "comment_id",
        "post_id",
        F.col("review_text").alias("comment_text"),
        "join_date",
        "post_date",
        "likes",
    )


# Summaries of the joined tables. Questions about routes, brands and threads
# need sums and counts, not the dense ids, so these skip the id numbering and
# reduce the export to one row per name and group before any join: a name that
# holds a large share of the rows sends one small row per group and partition.


def star_sums(routes: DataFrame, *keys: str) -> DataFrame:
    """Exact sum (``star_sum``) and number (``star_count``) of the non-null
    stars of each group of ``keys``."""
    return routes.groupBy(*keys).agg(exact_sum(F.col("stars")).alias("star_sum"), F.count("stars").alias("star_count"))


def route_area_sums(mp_routes: DataFrame, *keys: str) -> DataFrame:
    """Star sums of the routes joined to their areas: one row per area
    (``area_location``, ``latitude``, ``longitude``) and group of ``keys``.
    A location with several coordinate pairs counts once for each."""
    return with_areas(star_sums(mp_routes, "location", *keys), area_places(mp_routes))


def area_places(mp_routes: DataFrame) -> DataFrame:
    return mp_routes.select("location", "latitude", "longitude").distinct()


def with_areas(sums: DataFrame, places: DataFrame) -> DataFrame:
    return sums.join(places, "location").withColumnRenamed("location", "area_location")


def model_rating_sums(trailspace: DataFrame) -> DataFrame:
    """Rating sums of each model with the brand that owns it (``brand_name``):
    that of the first row listing the model among rows with a brand. Null
    models and models without an owner are left out."""
    return owned_models(listed_models(trailspace))


def listed_models(trailspace: DataFrame) -> DataFrame:
    """Rating sums and first row of each model under each brand listing it."""
    return (
        trailspace.where(F.col("model").isNotNull())
        .groupBy("model", "brand")
        .agg(exact_sum(F.col("rating")).alias("rating_sum"), F.count("rating").alias("rating_count"), F.min("src_row").alias("first_row"))
    )


def owned_models(listed: DataFrame) -> DataFrame:
    # min_by passes over null orderings, here those of rows without a brand.
    owner = F.min_by("brand", F.when(F.col("brand").isNotNull(), F.col("first_row")))
    per_model = listed.groupBy("model").agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count"), owner.alias("brand_name")
    )
    return per_model.where(F.col("brand_name").isNotNull())


def thread_reply_counts(review_forum: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(openers, number of replies attached to them): an opener is identified
    by its src_row, and replies attach to the first opener of their exact
    title, as comments do."""
    openers = thread_openers(review_forum)
    return openers, attached_replies(openers, replies_per_topic(review_forum))


def thread_openers(review_forum: DataFrame) -> DataFrame:
    return review_forum.where(opener_condition()).select(F.col("src_row").alias("opener_row"), "topic", "likes")


def replies_per_topic(review_forum: DataFrame) -> DataFrame:
    return reply_rows(review_forum).groupBy("topic").agg(F.count(F.lit(1)).alias("comment_count"))


def attached_replies(openers: DataFrame, replies: DataFrame) -> DataFrame:
    """The number of replies of each title's first opener."""
    firsts = openers.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.min("opener_row").alias("opener_row"))
    return replies.join(firsts, "topic").select("opener_row", "comment_count")


def _stored(df: DataFrame) -> DataFrame:
    return store_scratch(df, "clean")


# Each chain builds a table from the one before it. Tables that others are
# built from are stored, so these read rows with ids instead of computing them
# again.


def route_tables(mp_routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    areas = _stored(normalize_areas(mp_routes))
    return areas, normalize_routes(mp_routes, areas)


def product_tables(trailspace: DataFrame) -> tuple[DataFrame, DataFrame]:
    brands = _stored(normalize_brands(trailspace))
    return brands, _stored(normalize_gear(trailspace, brands))


def gear_tables(trailspace: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    brands, gear = product_tables(trailspace)
    return brands, gear, normalize_reviews(trailspace, gear)


def forum_tables(review_forum: DataFrame) -> tuple[DataFrame, DataFrame]:
    posts = _stored(normalize_posts(review_forum))
    return posts, normalize_comments(review_forum, posts)


def normalize_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_areas(read_export(spark, folder, "mp_routes"))


def normalize_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_tables(read_export(spark, folder, "mp_routes"))[1]


def normalize_brands_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_brands(read_export(spark, folder, "trailspace"))


def normalize_gear_job(spark: SparkSession, folder: str) -> DataFrame:
    trailspace = read_export(spark, folder, "trailspace")
    return normalize_gear(trailspace, _stored(normalize_brands(trailspace)))


def normalize_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return gear_tables(read_export(spark, folder, "trailspace"))[2]


def normalize_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_posts(read_export(spark, folder, "review_forum"))


def normalize_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    forum = read_export(spark, folder, "review_forum")
    # Comments need the posts' titles only.
    return normalize_comments(forum, _stored(normalize_posts(forum).select("post_id", "topic")))
