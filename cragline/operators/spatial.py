"""Pairs of points on a sphere within a distance, without comparing all pairs.

Points are mapped to unit vectors and bucketed into cubes whose side is the
chord length of the search radius. Two points within the radius are at most
one cube apart on each axis, so each point is joined against the 27 cubes
around it. This is exact (every candidate is then checked with the haversine
distance), handles the poles and the date line, and shuffles each point at
most 27 times instead of comparing every pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cells(lat: Column, lon: Column, side: float) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    xyz = [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
    return [F.floor(c / F.lit(side)).cast("bigint") for c in xyz]


def pairs_within(
    points: DataFrame,
    id_col: str,
    radius_km: float,
    lat: str = "latitude",
    lon: str = "longitude",
    same: list[str] | None = None,
) -> DataFrame:
    """Pairs (id_a < id_b) at great-circle distance <= ``radius_km``.

    ``same`` names columns that must also be equal for a pair (they join
    with the cube keys, narrowing the candidates). Points with a null
    coordinate are skipped.
    """
    same = same or []
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    # Chord of the radius, widened slightly so rounding cannot split a
    # qualifying pair across non-adjacent cubes.
    side = max(2 * math.sin(angle / 2), 1e-12) * (1 + 1e-9)
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), *same
    )
    if same:
        # Only points that share these values with another one can pair.
        shared = pts.groupBy(*same).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*same)
        pts = pts.join(shared, same, "left_semi")
    cx, cy, cz = _cells(F.col("_lat"), F.col("_lon"), side)
    home = pts.select("*", cx.alias("_cx"), cy.alias("_cy"), cz.alias("_cz"))
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = (
        home.withColumn("_dx", F.explode(steps))
        .withColumn("_dy", F.explode(steps))
        .withColumn("_dz", F.explode(steps))
        .select(
            *[F.col(c) for c in ["_id", "_lat", "_lon", *same]],
            (F.col("_cx") + F.col("_dx")).alias("_cx"),
            (F.col("_cy") + F.col("_dy")).alias("_cy"),
            (F.col("_cz") + F.col("_dz")).alias("_cz"),
        )
    )
    a = around.alias("a")
    b = home.alias("b")
    keys = ["_cx", "_cy", "_cz", *same]
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a._id") < F.col("b._id")]
    joined = a.join(b, cond)
    dist = haversine_km(F.col("a._lat"), F.col("a._lon"), F.col("b._lat"), F.col("b._lon"))
    return (
        joined.select(F.col("a._id").alias(f"{id_col}_a"), F.col("b._id").alias(f"{id_col}_b"), dist.alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(radius_km))
    )
