"""Operators against brute-force versions on small inputs built here."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from cragline.functions.grades import grade_difficulty, grade_system
from cragline.functions.dates import join_month, post_month
from cragline.operators.components import connected_components
from cragline.operators.spatial import haversine_km, pairs_within


def brute_haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_pairs_within_matches_all_pairs(spark):
    rng = random.Random(3)
    pts = []
    for i in range(300):
        base = rng.choice([(10.0, 20.0), (89.999, 0.0), (0.0, 179.9999), (-45.0, -60.0)])
        pts.append((i, base[0] + rng.uniform(-0.02, 0.02), base[1] + rng.uniform(-0.02, 0.02)))
    pts.append((300, 10.0, 20.0))
    pts.append((301, 10.0, 20.0))  # identical coordinates pair at distance 0
    pts.append((302, None, 20.0))  # skipped
    pts.append((303, 0.0, -179.9999))  # across the date line
    df = spark.createDataFrame(pts, "id long, latitude double, longitude double")
    got = {(r[0], r[1]) for r in pairs_within(df, "id", 2.0).collect()}
    good = [p for p in pts if p[1] is not None]
    expected = {
        (a[0], b[0]) for a, b in itertools.combinations(good, 2)
        if brute_haversine(a[1:], b[1:]) <= 2.0
    }
    assert got == expected
    assert (300, 301) in got


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    (km,) = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()
    assert abs(km - 2 * math.pi * 6371.0 / 360) < 1e-9


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = dict(map(tuple, connected_components(v, e).collect()))
    assert got == expected


def test_grade_parsing(spark):
    grades = ["5.10a", "5.10+", "5.11c R", "5.1", " 5.9 ", "V3-4", "V-easy", "WI4 M5", "v2", "5.8 C2", "Easy 5th"]
    df = spark.createDataFrame([(g,) for g in grades], "rating string")
    got = {r[0]: (r[1], r[2]) for r in df.select("rating", grade_system(F.col("rating")), grade_difficulty(F.col("rating"))).collect()}
    assert got["5.10a"] == ("yds", 10) and got["5.10+"] == ("yds", 10) and got["5.11c R"] == ("yds", 11)
    assert got["5.1"] == ("yds", 1) and got[" 5.9 "] == ("yds", 9)
    assert got["V3-4"] == ("v", 3) and got["V-easy"] == ("other", None) and got["WI4 M5"] == ("wi", 4)
    assert got["v2"] == ("other", None) and got["Easy 5th"] == ("other", None)


def test_date_text_parsing(spark):
    cases = [
        ("Apr 10, 2015", "2015-04"), ("Oct 2, 2020 · 07:13am", "2020-10"), ("2016-11-03 18:05", "2016-11"),
        ("Sep 4, 2021 · 10:30pm", "2021-09"), ("April 10, 2015", None), ("2016-13-03 18:05", None),
        ("", None), (None, None), ("Apr 10 2015", None),
    ]
    df = spark.createDataFrame(cases, "d string, want string")
    for d, got, want in df.select("d", post_month(F.col("d")), "want").collect():
        assert got == want, d
    joins = spark.createDataFrame([("Jan 2011",), ("", ), (None,), ("Janu 2011",)], "j string")
    assert [r[0] for r in joins.select(join_month(F.col("j"))).collect()] == ["2011-01", None, None, None]


def test_exact_mean_makes_equal_means_equal(spark):
    from cragline.functions.numeric import exact_mean, exact_ratio, exact_sum

    # 0.1 + 0.2 is not 0.3 in binary floating point; the exact mean is.
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 0.15), ("b", 0.15), ("c", None)], "g string, v double")
    got = {r[0]: (r[1], r[2]) for r in df.groupBy("g").agg(
        exact_mean(F.col("v")), exact_ratio(exact_sum(F.col("v")), F.count("v"))
    ).collect()}
    assert got["a"] == got["b"] == (0.15, 0.15)
    assert got["c"] == (None, None)


def test_first_row_per_key_keeps_raw_values(spark):
    from cragline.operators.first import first_row_per_key

    df = spark.createDataFrame([(1, "a", -0.0), (2, "a", 0.0), (3, None, None), (4, None, None)], "r long, k string, v double")
    got = sorted(map(tuple, first_row_per_key(df, ["k", "v"], "r").collect()), key=lambda t: t[0])
    assert len(got) == 2 and got[0][0] == 1 and str(got[0][2]) == "-0.0" and got[1] == (3, None, None)


def test_points_alone_with_their_name_are_dropped_before_the_search(spark):
    pts = [(i, 10.0, 20.0, f"n{i}") for i in range(50)] + [(50, 10.0, 20.0, "n7"), (51, 10.0, 20.0, None), (52, 10.0, 20.0, None)]
    df = spark.createDataFrame(pts, "id long, latitude double, longitude double, name string")
    pairs = pairs_within(df, "id", 2.0, same=["name"])
    assert [(r[0], r[1]) for r in pairs.collect()] == [(7, 50)]
    assert "LeftSemi" in pairs._jdf.queryExecution().optimizedPlan().toString()
