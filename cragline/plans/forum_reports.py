"""Reports over the forum export: threads, dates, replies the load drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.functions.dates import join_month, post_month
from cragline.functions.numeric import exact_mean
from cragline.plans.normalize import forum_tables, opener_condition, reply_rows
from cragline.sources.exports import read_export

FORUM_VALUE_COLUMNS = ["topic", "page_num", "post_num", "review_text", "join_date", "post_date", "likes"]


def thread_summary(review_forum: DataFrame) -> DataFrame:
    """Per thread title: rows, last page, openers and total likes."""
    return (
        review_forum.where(F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("post_rows"),
            F.max("page_num").alias("pages"),
            F.count(F.when(opener_condition(), True)).alias("openers"),
            F.coalesce(F.sum(F.col("likes").cast("bigint")), F.lit(0)).cast("bigint").alias("total_likes"),
        )
    )


def top_liked_comments(posts: DataFrame, comments: DataFrame, k: int = 100) -> DataFrame:
    """The k most-liked replies (ties by comment_id) with their thread topic.

    The top-k cut happens before the join, so only k rows meet the posts.
    """
    top = (
        comments.where(F.col("likes").isNotNull())
        .orderBy(F.col("likes").desc(), F.col("comment_id").asc())
        .limit(k)
        .select("comment_id", "post_id", "likes")
    )
    return top.join(posts.select("post_id", "topic"), "post_id").select(
        "comment_id", "post_id", "topic", "likes"
    )


def forum_posts_by_month(review_forum: DataFrame) -> DataFrame:
    """Rows and likes per month of the post date ('YYYY-MM', null if unreadable)."""
    return (
        review_forum.groupBy(post_month(F.col("post_date")).alias("post_month"))
        .agg(
            F.count(F.lit(1)).alias("post_rows"),
            F.coalesce(F.sum(F.col("likes").cast("bigint")), F.lit(0)).cast("bigint").alias("total_likes"),
        )
    )


def member_join_cohorts(review_forum: DataFrame) -> DataFrame:
    """Rows and mean likes per join month of the poster."""
    return review_forum.groupBy(join_month(F.col("join_date")).alias("join_month")).agg(
        F.count(F.lit(1)).alias("post_rows"), exact_mean(F.col("likes")).alias("average_likes")
    )


def opener_topics(review_forum: DataFrame) -> DataFrame:
    return review_forum.where(opener_condition() & F.col("topic").isNotNull()).select("topic").distinct()


def orphan_replies(review_forum: DataFrame) -> DataFrame:
    """Replies whose topic no opener carries (or is null): dropped by the load."""
    return reply_rows(review_forum).join(opener_topics(review_forum), "topic", "left_anti").select(
        "src_row", "topic", "page_num", "post_num"
    )


def dropped_page_openers(review_forum: DataFrame) -> DataFrame:
    """First posts of pages other than page one, or of an unknown page:
    neither post nor comment."""
    return review_forum.where((F.col("post_num") == 0) & ~F.col("page_num").eqNullSafe(1)).select(
        "src_row", "topic", "page_num"
    )


def repeated_topic_threads(review_forum: DataFrame) -> DataFrame:
    """Titles opened more than once; all their replies go to the first."""
    openers = (
        review_forum.where(opener_condition() & F.col("topic").isNotNull())
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("opener_count"), F.min("src_row").alias("first_src_row"))
        .where(F.col("opener_count") >= 2)
    )
    replies = reply_rows(review_forum).groupBy("topic").agg(F.count(F.lit(1)).alias("reply_rows"))
    return openers.join(replies, "topic", "left").select(
        "topic",
        "opener_count",
        "first_src_row",
        F.coalesce("reply_rows", F.lit(0)).cast("bigint").alias("reply_rows"),
    )


def duplicate_forum_posts(review_forum: DataFrame) -> DataFrame:
    """Groups of rows equal but for src_row: earliest src_row and group size."""
    return (
        review_forum.groupBy(*FORUM_VALUE_COLUMNS)
        .agg(F.min("src_row").alias("keep_src_row"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("keep_src_row", "copies")
    )


def thread_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_summary(read_export(spark, folder, "review_forum"))


def top_liked_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_liked_comments(*forum_tables(read_export(spark, folder, "review_forum")))


def forum_posts_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return forum_posts_by_month(read_export(spark, folder, "review_forum"))


def member_join_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return member_join_cohorts(read_export(spark, folder, "review_forum"))


def orphan_replies_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_replies(read_export(spark, folder, "review_forum"))


def dropped_page_openers_job(spark: SparkSession, folder: str) -> DataFrame:
    return dropped_page_openers(read_export(spark, folder, "review_forum"))


def repeated_topic_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_topic_threads(read_export(spark, folder, "review_forum"))


def duplicate_forum_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_forum_posts(read_export(spark, folder, "review_forum"))
