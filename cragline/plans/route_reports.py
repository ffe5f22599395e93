"""Reports over the route export and the route tables.

Most of these read the raw export once per scraped row (no area join), so a
location with two coordinate pairs is not counted twice; ``area_route_summary``
is the exception and works on the normalized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cragline.functions.grades import grade_difficulty, grade_system
from cragline.functions.numeric import exact_mean, exact_ratio, exact_sum
from cragline.operators.first import first_row_per_key
from cragline.plans.normalize import normalize_areas
from cragline.session import scratch_path
from cragline.sources.exports import read_export

ROUTE_VALUE_COLUMNS = [
    "route_name", "location", "stars", "route_type", "rating", "pitches",
    "length", "latitude", "longitude", "route_description", "votes",
]


def stars_by_grade_vote_weighted(mp_routes: DataFrame) -> DataFrame:
    """Per grade: usable rows, their votes and vote-weighted mean stars.

    Usable rows have a grade, stars between 0 and 4 and a vote count.
    """
    usable = mp_routes.where(
        F.col("rating").isNotNull() & F.col("stars").between(0, 4) & F.col("votes").isNotNull()
    )
    return usable.groupBy("rating").agg(
        F.count(F.lit(1)).alias("route_count"),
        F.sum(F.col("votes").cast("bigint")).alias("total_votes"),
        exact_ratio(exact_sum(F.col("stars") * F.col("votes")), F.sum(F.col("votes").cast("bigint"))).alias(
            "weighted_stars"
        ),
    )


def area_route_summary(areas: DataFrame, routes: DataFrame) -> DataFrame:
    """Per area, including areas without routes: count, mean stars, votes
    and multi-pitch routes. Routes are aggregated per area before the join."""
    per_area = routes.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("route_count"),
        exact_mean(F.col("stars")).alias("average_stars"),
        F.sum(F.col("votes").cast("bigint")).alias("total_votes"),
        F.count(F.when(F.col("pitches") > 1, True)).alias("multi_pitch"),
    )
    joined = areas.select("area_id", "area_location").join(
        per_area, areas["area_id"] == per_area["location_id"], "left"
    )
    return joined.select(
        "area_id",
        "area_location",
        F.coalesce("route_count", F.lit(0)).cast("bigint").alias("route_count"),
        "average_stars",
        F.coalesce("total_votes", F.lit(0)).cast("bigint").alias("total_votes"),
        F.coalesce("multi_pitch", F.lit(0)).cast("bigint").alias("multi_pitch"),
    )


def area_route_summary_of_export(mp_routes: DataFrame, areas: DataFrame) -> DataFrame:
    """As ``area_route_summary``, from the export and the areas.

    A route belongs to every area carrying its exact location name, so the
    export is first reduced to one row of sums per location and that small
    table is joined to the areas; no route ids are needed.
    """
    per_location = mp_routes.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("route_count"),
        exact_sum(F.col("stars")).alias("_stars"),
        F.count("stars").alias("_rated"),
        F.sum(F.col("votes").cast("bigint")).alias("total_votes"),
        F.count(F.when(F.col("pitches") > 1, True)).alias("multi_pitch"),
    )
    joined = areas.select("area_id", "area_location").join(
        per_location, areas["area_location"] == per_location["location"], "left"
    )
    return joined.select(
        "area_id",
        "area_location",
        F.coalesce("route_count", F.lit(0)).cast("bigint").alias("route_count"),
        exact_ratio(F.col("_stars"), F.col("_rated")).alias("average_stars"),
        F.coalesce("total_votes", F.lit(0)).cast("bigint").alias("total_votes"),
        F.coalesce("multi_pitch", F.lit(0)).cast("bigint").alias("multi_pitch"),
    )


def location_segments(location: F.Column) -> F.Column:
    """The '>'-separated parts of a location path, each trimmed of spaces."""
    return F.transform(F.split(location, ">"), lambda s: F.trim(s))


def stars_by_location_level(mp_routes: DataFrame) -> DataFrame:
    """Route counts and mean stars rolled up the location path.

    Level 1 is the last path segment (a state, or 'international'); level 2
    the last two joined by ' > ' (a state's area, or a country). Both levels
    come from one grouping-sets aggregation over the rows.
    """
    segs = location_segments(F.col("location"))
    paths = mp_routes.where(F.col("location").isNotNull()).select(
        F.element_at(segs, -1).alias("level1"),
        F.when(
            F.size(segs) >= 2,
            F.concat(F.element_at(segs, -2), F.lit(" > "), F.element_at(segs, -1)),
        ).alias("level2"),
        "stars",
    )
    both = paths.groupingSets(
        [["level1"], ["level2"]],
        "level1",
        "level2",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("route_count"),
        exact_mean(F.col("stars")).alias("average_stars"),
    )
    # grouping_id is 1 for the (level1) set and 2 for the (level2) set.
    return both.select(
        F.when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias("level"),
        F.when(F.col("_gid") == 1, F.col("level1")).otherwise(F.col("level2")).alias("place"),
        "route_count",
        "average_stars",
    ).where((F.col("level") == 1) | F.col("place").isNotNull())


def top_routes_per_area(mp_routes: DataFrame, k: int = 3) -> DataFrame:
    """The k best-starred rows of each exact location.

    Ties go to more votes, then to the earlier row. The filter on the
    row number lets Spark cut each group to k rows on both sides of the
    shuffle, so a location holding many rows sends only k per partition.
    """
    rows = mp_routes.where(F.col("location").isNotNull() & F.col("stars").isNotNull())
    w = Window.partitionBy("location").orderBy(
        F.col("stars").desc(), F.col("votes").desc_nulls_last(), F.col("src_row").asc()
    )
    return (
        rows.select("location", "src_row", "route_name", "stars", "votes")
        .withColumn("route_rank", F.row_number().over(w))
        .where(F.col("route_rank") <= k)
        .select("location", F.col("route_rank").cast("int"), "src_row", "route_name", "stars", "votes")
    )


def route_grade_parse(mp_routes: DataFrame) -> DataFrame:
    """Each distinct grade text with its system and base difficulty."""
    grades = mp_routes.where(F.col("rating").isNotNull()).select("rating").distinct()
    return grades.select(
        "rating",
        grade_system(F.col("rating")).alias("system"),
        grade_difficulty(F.col("rating")).alias("difficulty"),
    )


def routes_by_grade_system(mp_routes: DataFrame) -> DataFrame:
    """Route counts and mean stars per (system, base difficulty).

    Rows are first reduced to one (count, sum, non-null count) per grade
    text, so grade parsing runs once per distinct grade.
    """
    per_grade = (
        mp_routes.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            exact_sum(F.col("stars")).alias("_sum"),
            F.count("stars").alias("_rated"),
        )
    )
    classified = per_grade.select(
        grade_system(F.col("rating")).alias("system"),
        grade_difficulty(F.col("rating")).alias("difficulty"),
        "_n",
        "_sum",
        "_rated",
    )
    return classified.groupBy("system", "difficulty").agg(
        F.sum("_n").cast("bigint").alias("route_count"),
        exact_ratio(F.sum("_sum"), F.sum("_rated")).alias("average_stars"),
    )


def location_coordinate_conflicts(mp_routes: DataFrame) -> DataFrame:
    """Locations seen with two or more coordinate pairs (null is a value)."""
    pairs = (
        mp_routes.where(F.col("location").isNotNull())
        .groupBy("location", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        pairs.groupBy("location")
        .agg(F.count(F.lit(1)).alias("pair_count"), F.sum("_rows").cast("bigint").alias("route_rows"))
        .where(F.col("pair_count") >= 2)
    )


def dedupe_route_export(mp_routes: DataFrame) -> DataFrame:
    """One row per group of repeated scrapes: the earliest, unchanged.

    Copies are rows equal in every column but src_row, null equal to null.
    """
    return first_row_per_key(mp_routes, ROUTE_VALUE_COLUMNS, "src_row")


def route_checks() -> list[tuple[str, F.Column]]:
    """Quality checks of the route load: (reason, test that fails the row)."""
    return [
        ("null_stars", F.col("stars").isNull()),
        ("null_pitches", F.col("pitches").isNull()),
        ("null_length", F.col("length").isNull()),
        ("null_votes", F.col("votes").isNull()),
        ("null_location", F.col("location").isNull()),
        ("stars_out_of_range", F.col("stars").isNotNull() & ~F.col("stars").between(0, 4)),
    ]


def route_problems(mp_routes: DataFrame) -> F.Column:
    """Array of the reasons a route row fails, empty when it passes."""
    return F.filter(
        F.array(*[F.when(test, F.lit(reason)) for reason, test in route_checks()]),
        lambda r: r.isNotNull(),
    )


def validate_route_export(mp_routes: DataFrame) -> DataFrame:
    """One (src_row, reason) per failed check; passing rows do not appear."""
    return mp_routes.select("src_row", F.explode(route_problems(mp_routes)).alias("reason"))


def split_route_export(mp_routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that pass every check, failing rows with their reasons)."""
    flagged = mp_routes.withColumn("_reasons", route_problems(mp_routes))
    clean = flagged.where(F.size("_reasons") == 0).drop("_reasons")
    failed = flagged.where(F.size("_reasons") > 0).select(
        *mp_routes.columns, F.explode("_reasons").alias("reason")
    )
    return clean, failed


def quarantine_route_export(mp_routes: DataFrame, quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write failing rows with their reasons to ``quarantine_path`` and
    return the rows that may go on to the load."""
    clean, failed = split_route_export(mp_routes)
    failed.write.mode(mode).parquet(quarantine_path)
    return clean


def quarantine_route_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failing route rows in a scratch table; return the rows
    that go on to the load."""
    return quarantine_route_export(read_export(spark, folder, "mp_routes"), scratch_path(spark, "quarantine"))


def stars_by_grade_vote_weighted_job(spark: SparkSession, folder: str) -> DataFrame:
    return stars_by_grade_vote_weighted(read_export(spark, folder, "mp_routes"))


def area_route_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    mp_routes = read_export(spark, folder, "mp_routes")
    return area_route_summary_of_export(mp_routes, normalize_areas(mp_routes))


def route_map_tiles(mp_routes: DataFrame, max_zoom: int = 14) -> DataFrame:
    """Routes and their mean stars per tile of a Web Mercator map, at every
    zoom level. Points beyond the map's edge (85.05 degrees) are left out.

    Routes are reduced to the finest tiles first; each coarser tile sums the
    four within it.
    """
    latitude = F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.ln(F.tan(latitude) + 1 / F.cos(latitude)) / F.pi()) / 2
    placed = mp_routes.where((F.col("longitude") >= -180) & (F.col("longitude") < 180) & F.col("latitude").between(-85.05, 85.05))
    finest = placed.groupBy(F.floor(across * 2**max_zoom).alias("x"), F.floor(down * 2**max_zoom).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), exact_sum(F.col("stars")).alias("stars"), F.count("stars").alias("rated")
    )
    steps = F.lit(max_zoom) - F.col("zoom")
    tile = lambda c: F.call_function("shiftright", F.col(c), steps).cast("int")
    return (
        finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy("zoom", tile("x").alias("tile_x"), tile("y").alias("tile_y"))
        .agg(F.sum("n").alias("route_rows"), exact_ratio(F.sum("stars"), F.sum("rated")).alias("average_stars"))
    )


def route_map_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_map_tiles(read_export(spark, folder, "mp_routes"))


def stars_by_location_level_job(spark: SparkSession, folder: str) -> DataFrame:
    return stars_by_location_level(read_export(spark, folder, "mp_routes"))


def top_routes_per_area_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_routes_per_area(read_export(spark, folder, "mp_routes"))


def route_grade_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_grade_parse(read_export(spark, folder, "mp_routes"))


def routes_by_grade_system_job(spark: SparkSession, folder: str) -> DataFrame:
    return routes_by_grade_system(read_export(spark, folder, "mp_routes"))


def location_coordinate_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return location_coordinate_conflicts(read_export(spark, folder, "mp_routes"))


def dedupe_route_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_route_export(read_export(spark, folder, "mp_routes"))
