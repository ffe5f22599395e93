"""Browse views over the clean tables.

Each view returns every row when ``n`` is None; otherwise the ``n`` rows with
the lowest id, which Spark runs as a top-k (``TakeOrderedAndProject``)
without sorting the whole table. Joined views show names instead of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.plans.normalize import (
    forum_tables,
    gear_tables,
    normalize_areas,
    normalize_brands,
    normalize_posts,
    product_tables,
    route_tables,
)
from cragline.sources.exports import read_export


def first_n(df: DataFrame, id_col: str, n: int | None, columns: list[str]) -> DataFrame:
    if n is None:
        return df.select(*columns)
    if n <= 0:
        raise ValueError("n must be a positive integer")
    return df.orderBy(F.col(id_col).asc()).limit(n).select(*columns)


def browse_areas(areas: DataFrame, n: int | None = None) -> DataFrame:
    return first_n(areas, "area_id", n, ["area_id", "area_location", "latitude", "longitude"])


def browse_routes(routes: DataFrame, areas: DataFrame, n: int | None = None) -> DataFrame:
    """Routes with their area's name; the grade appears once."""
    joined = routes.join(
        areas.select("area_id", "area_location"), routes["location_id"] == areas["area_id"]
    )
    cols = ["route_id", "area_location", "stars", "route_type", "rating", "pitches", "length", "votes"]
    return first_n(joined, "route_id", n, cols)


def browse_brands(brands: DataFrame, n: int | None = None) -> DataFrame:
    return first_n(brands, "brand_id", n, ["brand_id", "brand_name"])


def browse_products(brands: DataFrame, gear: DataFrame, n: int | None = None) -> DataFrame:
    """Each gear model with the name of the brand that owns it."""
    joined = gear.join(brands.select("brand_id", "brand_name"), "brand_id")
    return first_n(joined, "gear_id", n, ["brand_name", "model"])


def browse_reviews(
    brands: DataFrame, gear: DataFrame, reviews: DataFrame, n: int | None = None
) -> DataFrame:
    """Reviews with the owning brand of their model (not the raw brand)."""
    owners = gear.join(brands.select("brand_id", "brand_name"), "brand_id").select(
        "gear_id", "brand_name", "model"
    )
    joined = reviews.join(owners, "gear_id")
    return first_n(joined, "review_id", n, ["brand_name", "model", "rating", "review"])


def browse_posts(posts: DataFrame, n: int | None = None) -> DataFrame:
    return first_n(posts, "post_id", n, ["post_id", "topic", "post", "join_date", "post_date", "likes"])


def browse_comments(posts: DataFrame, comments: DataFrame, n: int | None = None) -> DataFrame:
    """Replies with their thread's topic and the reply's own likes."""
    joined = comments.join(posts.select("post_id", "topic"), "post_id")
    return first_n(joined, "comment_id", n, ["topic", "comment_text", "likes"])


def browse_users(users: DataFrame, n: int = 20) -> DataFrame:
    """Accounts for an administrator; the password column is never shown."""
    return first_n(users, "user_id", n, ["user_id", "user_name", "admin_flag"])


def browse_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse_areas(normalize_areas(read_export(spark, folder, "mp_routes")))


def browse_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    areas, routes = route_tables(read_export(spark, folder, "mp_routes"))
    return browse_routes(routes, areas)


def browse_brands_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse_brands(normalize_brands(read_export(spark, folder, "trailspace")))


def browse_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse_products(*product_tables(read_export(spark, folder, "trailspace")))


def browse_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse_reviews(*gear_tables(read_export(spark, folder, "trailspace")))


def browse_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse_posts(normalize_posts(read_export(spark, folder, "review_forum")))


def browse_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse_comments(*forum_tables(read_export(spark, folder, "review_forum")))


def browse_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return browse_users(read_export(spark, folder, "users"))
