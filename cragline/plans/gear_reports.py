"""Reports over the gear-review export, per brand and model as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cragline.functions.numeric import exact_mean
from cragline.operators.first import first_row_per_key
from cragline.sources.exports import read_export


def brand_rating_summary(trailspace: DataFrame) -> DataFrame:
    """Per brand spelling: rated reviews, mean/min/max rating, distinct models."""
    return (
        trailspace.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count("rating").alias("rated_reviews"),
            exact_mean(F.col("rating")).alias("average_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.count_distinct("model").alias("model_count"),
        )
    )


def top_model_per_brand(trailspace: DataFrame) -> DataFrame:
    """Each brand's best model by mean rating.

    Ties go to more rated reviews, then to the smaller model name. Reviews
    are first reduced to one row per (brand, model); the pick per brand is a
    ``min_by`` over an ordering struct, which aggregates map-side.
    """
    per_model = (
        trailspace.where(F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("rating").isNotNull())
        .groupBy("brand", "model")
        .agg(exact_mean(F.col("rating")).alias("average_rating"), F.count(F.lit(1)).alias("rated_reviews"))
    )
    rank_key = F.struct(
        (-F.col("average_rating")).alias("a"), (-F.col("rated_reviews")).alias("b"), F.col("model").alias("c")
    )
    best = per_model.groupBy("brand").agg(
        F.min_by(F.struct("model", "average_rating", "rated_reviews"), rank_key).alias("_best")
    )
    return best.select(
        "brand", "_best.model", "_best.average_rating", F.col("_best.rated_reviews").cast("bigint").alias("rated_reviews")
    )


def review_keyword_search(trailspace: DataFrame, phrase: str = "stitching") -> DataFrame:
    """Reviews whose text contains ``phrase``, both lower-cased."""
    hit = F.lower(F.col("review_text")).contains(F.lower(F.lit(phrase)))
    return trailspace.where(hit).select("src_row", "brand", "model", "rating")


def shared_models_across_brands(trailspace: DataFrame) -> DataFrame:
    """Model names written under several brands, with the brand of their
    first row (the owner the gear table gives them)."""
    return (
        trailspace.where(F.col("brand").isNotNull() & F.col("model").isNotNull())
        .groupBy("model")
        .agg(
            F.count_distinct("brand").alias("brand_count"),
            F.min_by("brand", "src_row").alias("owner_brand"),
            F.count(F.lit(1)).alias("review_rows"),
        )
        .where(F.col("brand_count") >= 2)
    )


def dedupe_gear_reviews(trailspace: DataFrame) -> DataFrame:
    """One row per group of copies (same brand, model, rating and text,
    null equal to null): the earliest row, unchanged."""
    return first_row_per_key(trailspace, ["brand", "model", "rating", "review_text"], "src_row")


def brand_complaints(trailspace: DataFrame, k: int = 10) -> DataFrame:
    """Per brand, the ``k`` words that its bad reviews (rating below 3) use most
    beyond what bad reviews in general would lead to expect.

    A word counts once per review. Excess is compared in whole numbers, so
    equal ones are true ties, which go to the first word.
    """
    complaints = trailspace.where(F.col("brand").isNotNull() & F.col("review_text").isNotNull() & (F.col("rating") < 3))
    found = F.regexp_extract_all("review_text", F.lit(r"[\p{L}\p{Nd}]+"), 0)
    words = complaints.select("brand", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
    used = words.groupBy("brand", "word").agg(F.count(F.lit(1)).alias("complaint_rows"))
    in_all = used.groupBy("word").agg(F.sum("complaint_rows").alias("of_word"))
    sizes = complaints.groupBy("brand").agg(F.count(F.lit(1)).alias("of_brand"))
    total = complaints.select(F.count(F.lit(1))).scalar()
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    compared = used.join(in_all, "word").join(sizes, "brand").withColumn("total", total)
    excess = whole("complaint_rows") * whole("total") - whole("of_brand") * whole("of_word")
    order = Window.partitionBy("brand").orderBy(F.desc("excess"), "word")
    return (
        compared.withColumn("excess", excess)
        .where("excess > 0")
        .withColumn("word_rank", F.row_number().over(order))
        .where(F.col("word_rank") <= k)
        .select("brand", "word_rank", "word", "complaint_rows", (F.col("of_brand") * F.col("of_word") / F.col("total")).alias("expected_rows"))
    )


def brand_complaints_job(spark: SparkSession, folder: str) -> DataFrame:
    return brand_complaints(read_export(spark, folder, "trailspace"))


def brand_rating_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return brand_rating_summary(read_export(spark, folder, "trailspace"))


def top_model_per_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_model_per_brand(read_export(spark, folder, "trailspace"))


def review_keyword_search_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_keyword_search(read_export(spark, folder, "trailspace"))


def shared_models_across_brands_job(spark: SparkSession, folder: str) -> DataFrame:
    return shared_models_across_brands(read_export(spark, folder, "trailspace"))


def dedupe_gear_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_gear_reviews(read_export(spark, folder, "trailspace"))
