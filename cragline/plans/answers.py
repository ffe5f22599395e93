"""The answers to the six questions, kept up to date load by load.

A load leaves behind sums only: stars by location, style and grade, the
coordinates of each location, ratings by model and brand, thread openers, and
replies by title. Sums of several loads add up to those of all their rows, so
the answers after a load come from the stored sums, and earlier exports are
never read again. This also holds where a later load changes what earlier
rows count for: another coordinate pair of a location, or a thread whose
opener follows its replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.plans.analyses import answers_of
from cragline.plans.normalize import (
    area_places,
    attached_replies,
    listed_models,
    owned_models,
    replies_per_topic,
    star_sums,
    thread_openers,
    with_areas,
)
from cragline.sources.tables import append_batch, completed_batches, read_batches

SUMS = {
    "star_sums": "location string, route_type string, rating string, star_sum decimal(38,18), star_count bigint",
    "places": "location string, latitude double, longitude double",
    "models": "model string, brand string, rating_sum decimal(38,18), rating_count bigint, first_row bigint",
    "openers": "opener_row bigint, topic string, likes int",
    "replies": "topic string, comment_count bigint",
}
ANSWERS = "load int, question int, place int, label string, value double"


def _total(df: DataFrame, keys: list[str], *sums: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def add_load(mp_routes: DataFrame, trailspace: DataFrame, review_forum: DataFrame, target: str) -> DataFrame:
    """Add the rows of one more load of each export to the sums below
    ``target`` and publish all six answers over everything loaded so far.

    Returns the answers after every load (``load`` counts from 1). A load that
    was stopped is completed by running it again.
    """
    spark = mp_routes.sparkSession
    done = completed_batches(spark, target, "answers")
    load = done[-1] + 1 if done else 1
    new = {
        "star_sums": star_sums(mp_routes, "location", "route_type", "rating"),
        "places": area_places(mp_routes),
        "models": listed_models(trailspace),
        "openers": thread_openers(review_forum),
        "replies": replies_per_topic(review_forum),
    }
    for name, df in new.items():
        append_batch(df, target, name, load)
    stars, places, models, openers, replies = (read_batches(spark, target, name, schema) for name, schema in SUMS.items())

    areas = with_areas(_total(stars, ["location", "route_type", "rating"], "star_sum", "star_count"), places.distinct())
    attached = attached_replies(openers, _total(replies, ["topic"], "comment_count"))
    answers = answers_of(areas, owned_models(models), openers, attached)
    append_batch(answers.select(F.lit(load).alias("load"), "question", "place", "label", "value"), target, "answers", load)
    return published_answers(spark, target)


def published_answers(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, "answers", ANSWERS)
