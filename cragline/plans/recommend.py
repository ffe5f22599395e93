"""Routes like a given one, for a climber who liked it.

Every route becomes a short vector: its styles, its grade, its stars, where it
lies and what its description says. A distance of 1 stands for another style,
three grades, one and a half stars or 500 km, and descriptions without a
telling word in common are about that far apart too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.functions.grades import SYSTEM_PATTERNS, grade_difficulty, grade_system
from cragline.operators.neighbours import nearest_neighbours
from cragline.operators.spatial import EARTH_RADIUS_KM
from cragline.operators.spread import spread
from cragline.plans.search import post_words
from cragline.sources.exports import read_export
from cragline.sources.tables import store_scratch

STYLES = ("sport", "trad", "boulder", "tr", "alpine", "aid", "ice", "mixed")
GRADES_APART, STARS_APART, KM_APART = 3.0, 1.5, 500.0
#: The middle of the star scale, for routes without stars.
USUAL_STARS = 2.0
#: A word found in more than this part of all descriptions says nothing.
COMMON = 0.1
WORD_DIMENSIONS = 16


def _measures() -> list[Column]:
    """The dimensions that come from numbers and short texts."""
    styles = F.transform(F.split(F.lower(F.coalesce("route_type", F.lit(""))), ","), F.trim)
    has = [F.array_contains(styles, s).cast("double") for s in STYLES]
    system = grade_system(F.coalesce("rating", F.lit("")))
    systems = [(system == name).cast("double") for name, _ in SYSTEM_PATTERNS]
    grade = F.coalesce(grade_difficulty(F.col("rating")), F.lit(0)) / GRADES_APART
    stars = F.when(F.col("stars").between(0, 4), F.col("stars")).otherwise(USUAL_STARS) / STARS_APART
    known = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = [F.when(known, c * (EARTH_RADIUS_KM / KM_APART)).otherwise(0.0) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    return [c / F.sqrt(F.lit(2.0)) for c in has + systems] + [grade, stars, *place]


def route_vectors(mp_routes: DataFrame) -> DataFrame:
    """``id`` (the src_row) and ``vector`` of every route."""
    words = F.array_distinct(F.transform(post_words(F.col("route_description")), lambda w: F.xxhash64(w)))
    rows = spread(mp_routes.select("src_row", "route_type", "rating", "stars", "latitude", "longitude", "route_description"), "src_row")
    read = store_scratch(rows.select(F.col("src_row").alias("id"), F.array(*_measures()).alias("measures"), words.alias("words")), "route-measures")
    # No more words than an average description has, times ten, are so common.
    often = read.count() * COMMON
    common = [r.word for r in read.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") > often).collect()]

    def join_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(2).flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
            telling = ~np.isin(hashes, common)
            hashes, row = hashes[telling], row[telling]
            said = np.zeros((batch.num_rows, WORD_DIMENSIONS))
            np.add.at(said, (row, hashes % WORD_DIMENSIONS), np.where(hashes >> 32 & 1, 1.0, -1.0))
            said /= np.maximum(np.sqrt(2 * (said**2).sum(axis=1, keepdims=True)), 1e-9)
            measures = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            vectors = np.concatenate([measures, said], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, vectors.shape[1], dtype=np.int32), pa.array(vectors.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "vector"])

    return read.mapInArrow(join_words, "id bigint, vector array<double>")


def similar_routes(mp_routes: DataFrame, k: int = 10) -> DataFrame:
    """For each route the ``k`` others most like it: ``src_row``, ``place``
    (1 is the most alike), ``similar_row`` and ``distance``.

    Repeated scrapes of a route count as one, named by its first row: they get
    the same recommendations and are never recommended to each other. Routes
    without coordinates are compared with one another. Neighbours are found
    approximately; well over nineteen in twenty of the true ones are.
    """
    values = [c for c in mp_routes.columns if c != "src_row"]
    content = F.xxhash64(*values, *[F.isnull(c) for c in values])
    scraped = mp_routes.select("src_row", content.alias("content"))
    firsts = scraped.groupBy("content").agg(F.min("src_row").alias("id"))
    vectors = store_scratch(route_vectors(mp_routes).join(firsts.select("id"), "id", "left_semi"), "route-vectors")
    near = nearest_neighbours(vectors, k).join(firsts, "id")
    return scraped.join(near, "content").select("src_row", "place", F.col("neighbour").alias("similar_row"), "distance")


def similar_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_routes(read_export(spark, folder, "mp_routes"))
