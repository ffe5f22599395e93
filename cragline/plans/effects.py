"""How much style and place change a route's stars, other things being equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.functions.numeric import exact_sum
from cragline.plans.normalize import area_places, with_areas
from cragline.sources.exports import read_export

MARKS = ["sport", "trad", "international", "south"]


def star_effects(mp_routes: DataFrame) -> DataFrame:
    """Per mark, the number of routes that carry it and its effect in stars:
    least squares with a constant for each grade.

    Routes count once for each area of their location. Spark reduces them to
    sums per grade and then to one row with the 4 x 4 normal equations, in
    which the grades' constants are already eliminated; only that row is
    solved here. If the routes leave any effect open, all are null.
    """
    finite = lambda c: F.col(c).between(-1e300, 1e300)
    style = F.col("route_type")
    usable = mp_routes.where(finite("stars") & style.isNotNull() & F.col("rating").isNotNull())
    by_style = usable.groupBy("location", "rating", style.contains("sport").cast("int").alias("sport"), style.contains("trad").cast("int").alias("trad"))
    sums = by_style.agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("stars")).alias("stars"))
    marked = with_areas(sums, area_places(mp_routes).where(finite("latitude") & (F.col("latitude") != 0))).select(
        "rating", "n", "stars", "sport", "trad",
        F.col("area_location").contains("international").cast("int").alias("international"),
        (F.col("latitude") < 0).cast("int").alias("south"),
    )
    pairs = [(a, b) for i, a in enumerate(MARKS) for b in MARKS[i:]]
    per_grade = marked.groupBy("rating").agg(
        F.sum("n").alias("n"),
        F.sum("stars").cast("double").alias("stars"),
        *(F.sum(F.col("n") * F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs),
        *(F.sum(F.when(F.col(a) == 1, F.col("stars")).otherwise(0)).cast("double").alias(f"{a}_stars") for a in MARKS),
    )
    of = lambda a: F.col(f"{a}_{a}")
    row = per_grade.agg(
        *(F.sum(of(a)).alias(f"{a}_routes") for a in MARKS),
        *(F.sum(F.col(f"{a}_{b}") - of(a) * of(b) / F.col("n")).alias(f"{a}_{b}") for a, b in pairs),
        *(F.sum(F.col(f"{a}_stars") - of(a) * F.col("stars") / F.col("n")).alias(f"{a}_stars") for a in MARKS),
    ).first()
    products = np.array([[row[f"{a}_{b}" if (a, b) in pairs else f"{b}_{a}"] or 0.0 for b in MARKS] for a in MARKS])
    sizes = np.linalg.eigvalsh(products)
    effects = [None] * len(MARKS)
    if sizes[0] > 1e-12 * max(sizes[-1], 1.0):
        effects = np.linalg.solve(products, [row[f"{a}_stars"] for a in MARKS]).tolist()
    found = [(a, row[f"{a}_routes"] or 0, effect) for a, effect in zip(MARKS, effects, strict=True)]
    return mp_routes.sparkSession.createDataFrame(found, "mark string, marked_routes bigint, effect double")


def star_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    return star_effects(read_export(spark, folder, "mp_routes"))
