"""The six analytical questions over the normalized tables.

1. average stars of sport and of trad routes (``stars_by_style``);
2. brands ranked by the mean rating of the reviews of the models they own
   (``top_brands``);
3. forum threads whose opening post has the fewest likes per reply
   (``controversial_topics``);
4. average stars of American and international routes (``stars_by_region``);
5. average stars north and south of the equator (``stars_by_hemisphere``);
6. average stars per grade (``stars_by_grade``).

Questions 1, 4 and 5 compare overlapping subsets, so each is one aggregation
with one conditional average per subset rather than one pass per subset. Rows
are reduced to exact sums and counts before they are joined to anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cragline.functions.numeric import exact_ratio, exact_sum
from cragline.operators.segments import segment_ratios
from cragline.plans.normalize import (
    model_rating_sums,
    route_area_sums,
    star_sums,
    thread_reply_counts,
)
from cragline.sources.exports import read_export


def stars_by_style(routes: DataFrame) -> DataFrame:
    """'sport' and 'trad': mean stars where route_type contains that text.

    The two tests are independent and case-sensitive, so 'trad, sport'
    counts for both and 'Sport' for neither.
    """
    return stars_by_style_of(star_sums(routes, "route_type"))


def stars_by_style_of(sums: DataFrame) -> DataFrame:
    """As ``stars_by_style`` over star sums per route_type."""
    return segment_ratios(sums, "star_sum", "star_count", style_segments(), "style", "average_stars")


def style_segments() -> list:
    style = F.col("route_type")
    return [("sport", style.contains("sport")), ("trad", style.contains("trad"))]


def sums_with_areas(routes: DataFrame, areas: DataFrame, *area_cols: str) -> DataFrame:
    """Star sums of each area, with columns of that area."""
    return star_sums(routes, F.col("location_id").alias("area_id")).join(areas.select("area_id", *area_cols), "area_id")


def region_segments() -> list:
    loc = F.col("area_location")
    return [("american", ~loc.endswith("international")), ("international", loc.contains("international"))]


def hemisphere_segments() -> list:
    lat = F.col("latitude")
    return [("north", lat > 0), ("south", lat < 0)]


def stars_by_region(routes: DataFrame, areas: DataFrame) -> DataFrame:
    """'american': area name does not end with 'international';
    'international': it contains 'international'. The tests overlap and are
    case-sensitive; a null location is in neither."""
    return stars_by_region_of(sums_with_areas(routes, areas, "area_location"))


def stars_by_region_of(sums: DataFrame) -> DataFrame:
    """As ``stars_by_region`` over star sums per area."""
    return segment_ratios(sums, "star_sum", "star_count", region_segments(), "region", "average_stars")


def stars_by_hemisphere(routes: DataFrame, areas: DataFrame) -> DataFrame:
    """'north': latitude > 0, 'south': latitude < 0; 0 and null in neither."""
    return stars_by_hemisphere_of(sums_with_areas(routes, areas, "latitude"))


def stars_by_hemisphere_of(sums: DataFrame) -> DataFrame:
    """As ``stars_by_hemisphere`` over star sums per area."""
    return segment_ratios(sums, "star_sum", "star_count", hemisphere_segments(), "hemisphere", "average_stars")


def stars_by_grade(routes: DataFrame, k: int = 10000) -> DataFrame:
    """Mean stars per exact grade text, best first, ties by grade; top k."""
    return stars_by_grade_of(star_sums(routes, "rating"), k)


def stars_by_grade_of(sums: DataFrame, k: int = 10000) -> DataFrame:
    """As ``stars_by_grade`` over star sums per grade and anything else."""
    return (
        sums.groupBy("rating")
        .agg(exact_ratio(F.sum("star_sum"), F.sum("star_count")).alias("average_stars"))
        .orderBy(F.col("average_stars").desc_nulls_last(), F.col("rating").asc_nulls_last())
        .limit(k)
    )


def top_brands_of(models: DataFrame, k: int = 75) -> DataFrame:
    """As ``top_brands`` over rating sums per model with its ``brand_name``."""
    per_brand = models.groupBy("brand_name").agg(
        exact_ratio(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating")
    )
    return (
        per_brand.select("avg_rating", "brand_name")
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("brand_name").asc_nulls_last())
        .limit(k)
    )


def controversial_threads(openers: DataFrame, counts: DataFrame, k: int = 500) -> DataFrame:
    """As ``controversial_topics`` over openers (identified by their
    src_row) and the number of replies of each; also returns ``opener_row``,
    which orders like post_id."""
    return (
        openers.where(F.col("likes") != 0)
        .join(counts, "opener_row")
        .withColumn("score", F.col("likes") / F.col("comment_count"))
        .orderBy(F.col("score").asc(), F.col("opener_row").asc())
        .limit(k)
    )


def top_brands(brands: DataFrame, gear: DataFrame, reviews: DataFrame, k: int = 75) -> DataFrame:
    """Brands by the mean rating of reviews of the models they own; top k.

    Reviews are first reduced to one (sum, count) per gear row, so the joins
    to gear and brands see one row per model instead of one per review.
    """
    per_gear = reviews.groupBy("gear_id").agg(
        exact_sum(F.col("rating")).alias("_sum"), F.count("rating").alias("_rated")
    )
    per_brand = (
        per_gear.join(gear.select("gear_id", "brand_id"), "gear_id")
        .join(brands.select("brand_id", "brand_name"), "brand_id")
        .groupBy("brand_name")
        .agg(exact_ratio(F.sum("_sum"), F.sum("_rated")).alias("avg_rating"))
    )
    return (
        per_brand.select(F.col("avg_rating").cast("double"), "brand_name")
        .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("brand_name").asc_nulls_last())
        .limit(k)
    )


def controversial_topics(posts: DataFrame, comments: DataFrame, k: int = 500) -> DataFrame:
    """Posts with replies and some likes, by likes per reply, lowest first.

    Replies are counted per post before the join, so the join sees one row
    per post.
    """
    return controversial_topics_with_ids(posts, comments, k).select(
        "topic", "likes", "comment_count", "score"
    )


def climbing_questions(mp_routes: DataFrame, trailspace: DataFrame, review_forum: DataFrame) -> DataFrame:
    """All six answers as one long table: question, place, label, value.

    Routes are reduced to star sums per location, style and grade, and these
    are joined to the areas. Questions 1, 4 and 5 are six conditional means
    over the joined sums, computed by one aggregation; question 6 groups the
    same sums by grade.
    """
    sums = route_area_sums(mp_routes, "route_type", "rating")
    return answers_of(sums, model_rating_sums(trailspace), *thread_reply_counts(review_forum))


def answers_of(sums: DataFrame, models: DataFrame, openers: DataFrame, replies: DataFrame) -> DataFrame:
    """As ``climbing_questions`` over star sums per area, style and grade,
    rating sums per model, thread openers and the number of their replies."""
    compared_sets = {1: style_segments(), 4: region_segments(), 5: hemisphere_segments()}
    segments = [
        (f"{question}:{place}:{name}", test)
        for question, tests in compared_sets.items()
        for place, (name, test) in enumerate(tests, start=1)
    ]
    means = segment_ratios(sums, "star_sum", "star_count", segments, "_seg", "value")
    parts = F.split(F.col("_seg"), ":")
    compared = means.select(
        parts[0].cast("int").alias("question"),
        parts[1].cast("int").alias("place"),
        parts[2].alias("label"),
        "value",
    )

    def ranked(df: DataFrame, question: int, label: str, value: str, order: list) -> DataFrame:
        # The top-k results are small by construction (k rows), so numbering
        # them in one window is bounded.
        w = Window.orderBy(*order)
        return df.select(
            F.lit(question).alias("question"),
            F.row_number().over(w).cast("int").alias("place"),
            F.col(label).alias("label"),
            F.col(value).cast("double").alias("value"),
        )

    q2 = ranked(
        top_brands_of(models, 75),
        2,
        "brand_name",
        "avg_rating",
        [F.col("avg_rating").desc_nulls_last(), F.col("brand_name").asc_nulls_last()],
    )
    q3 = ranked(
        controversial_threads(openers, replies, 500),
        3,
        "topic",
        "score",
        [F.col("score").asc(), F.col("opener_row").asc()],
    )
    q6 = ranked(
        stars_by_grade_of(sums, 10000),
        6,
        "rating",
        "average_stars",
        [F.col("average_stars").desc_nulls_last(), F.col("rating").asc_nulls_last()],
    )
    return compared.unionByName(q2).unionByName(q3).unionByName(q6)


def controversial_topics_with_ids(posts: DataFrame, comments: DataFrame, k: int) -> DataFrame:
    counts = comments.groupBy("post_id").agg(F.count("comment_id").alias("comment_count"))
    return (
        posts.where(F.col("likes") != 0)
        .select("post_id", "topic", "likes")
        .join(counts, "post_id")
        .withColumn("score", F.col("likes") / F.col("comment_count"))
        .orderBy(F.col("score").asc(), F.col("post_id").asc())
        .limit(k)
    )


# The jobs below answer from summaries of the exports: the answers do not
# depend on the ids, and skipping the numbering saves a shuffle and sort of
# each table.


def stars_by_style_job(spark: SparkSession, folder: str) -> DataFrame:
    return stars_by_style_of(route_area_sums(read_export(spark, folder, "mp_routes"), "route_type"))


def stars_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return stars_by_region_of(route_area_sums(read_export(spark, folder, "mp_routes")))


def stars_by_hemisphere_job(spark: SparkSession, folder: str) -> DataFrame:
    return stars_by_hemisphere_of(route_area_sums(read_export(spark, folder, "mp_routes")))


def stars_by_grade_job(spark: SparkSession, folder: str) -> DataFrame:
    return stars_by_grade_of(route_area_sums(read_export(spark, folder, "mp_routes"), "rating"))


def top_brands_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_brands_of(model_rating_sums(read_export(spark, folder, "trailspace")))


def controversial_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    threads = controversial_threads(*thread_reply_counts(read_export(spark, folder, "review_forum")))
    return threads.select("topic", "likes", "comment_count", "score")


def climbing_questions_job(spark: SparkSession, folder: str) -> DataFrame:
    return climbing_questions(
        read_export(spark, folder, "mp_routes"),
        read_export(spark, folder, "trailspace"),
        read_export(spark, folder, "review_forum"),
    )
