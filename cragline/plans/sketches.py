"""Approximate summaries with bounded memory per group.

* quantiles of stars per grade use Spark's Greenwald-Khanna summary
  (``percentile_approx``), whose rank error is at most count/accuracy;
* distinct models per brand use a Theta sketch, which stays exact until a
  group holds more distinct values than its nominal size and then keeps a
  relative error of about 1/sqrt(nominal size);
* heavy forum titles are counted exactly with a map-side combined
  aggregation (one small record per title and partition before the
  shuffle), which meets any error bound and costs no more than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.sources.exports import read_export

QUANTILE_ACCURACY = 10000
THETA_LG_NOMINAL = 12


def stars_quantiles_by_grade(mp_routes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per grade: exact row count, approximate median and 90th percentile.

    The values returned are stars of the group, at a rank within
    count/accuracy of the target; groups smaller than ``accuracy`` are exact.
    """
    rows = mp_routes.where(F.col("rating").isNotNull() & F.col("stars").isNotNull())
    q = rows.groupBy("rating").agg(
        F.count(F.lit(1)).alias("route_count"),
        F.percentile_approx("stars", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("rating", "route_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def distinct_models_per_brand(trailspace: DataFrame, lg_nominal: int = THETA_LG_NOMINAL) -> DataFrame:
    """Per brand: exact review rows and a sketch estimate of distinct models.
    The sketch leaves out empty strings, so every model gets a letter first."""
    rows = trailspace.where(F.col("brand").isNotNull())
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("m"), "model"), lg_nominal))).cast("bigint").alias(
            "models_estimate"
        ),
    )


def heavy_topics(review_forum: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding more than ``share`` of the rows with a title."""
    rows = review_forum.where(F.col("topic").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("row_count_estimate"))
    return counts.where(F.col("row_count_estimate") > total * F.lit(share))


def stars_quantiles_by_grade_job(spark: SparkSession, folder: str) -> DataFrame:
    return stars_quantiles_by_grade(read_export(spark, folder, "mp_routes"))


def distinct_models_per_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_models_per_brand(read_export(spark, folder, "trailspace"))


def heavy_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_topics(read_export(spark, folder, "review_forum"))
