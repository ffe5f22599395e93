"""Column profiles, star effects, map tiles, complaints and hashed passwords,
against plain Python on small rows made up for the tests."""

import collections
import math
import random

import numpy as np
import pytest

from cragline.plans.effects import MARKS, star_effects
from cragline.plans.gear_reports import brand_complaints
from cragline.plans.passwords import hash_passwords, password_hash
from cragline.plans.profile import profile_table
from cragline.plans.route_reports import route_map_tiles
from tests.fixtures import frame


def route(row, location="a", stars=1.0, style="sport", grade="5.9", lat=1.0, lon=1.0):
    return (row, None, location, stars, style, grade, None, None, lat, lon, None, None)


def test_profile(spark):
    rows = [(1, "b", "", -0.0, "é😀"), (2, "b", None, 0.0, "é😀"), (3, "a", "", math.nan, "x"), (4, "a", None, math.nan, None), (5, None, None, None, None)]
    got = {r.column_name: tuple(r)[2:] for r in profile_table(frame(spark, "trailspace", rows), "t").collect()}
    assert got["src_row"] == (5, 0, 5, 1.0, 5.0, 1, None)
    assert got["brand"] == (5, 1, 2, 1.0, 1.0, 2, "a")
    assert got["model"] == (5, 3, 1, 0.0, 0.0, 2, "")
    assert got["review_text"] == (5, 2, 2, 1.0, 2.0, 2, "é😀")
    assert got["rating"][:4] == (5, 1, 2, 0.0) and math.isnan(got["rating"][4]) and got["rating"][5:] == (2, None)
    empty = profile_table(frame(spark, "trailspace", []), "t").collect()
    assert len(empty) == 5 and {tuple(r)[2:] for r in empty} == {(0, 0, 0, None, None, 0, None)}


def test_star_effects_match_least_squares(spark):
    r = random.Random(4)
    places = {"a": [3.0], "b > international": [-5.0, -5.5], "c": [-1.0], "d > international": [9.0, 0.0], "e": [None]}
    rows = []
    for i in range(300):
        location = r.choice([*places])
        rows.append(route(i, location, r.choice([-1.0, 2.5, 4.0, None]), r.choice(["sport", "trad", "trad, sport", "Sport", None]), r.choice(["5.9", "5.10", "V4", None]), r.choice(places[location])))
    areas = {(x[2], x[8]) for x in rows if x[8]}
    used = [(x, lat) for x in rows for place, lat in areas if place == x[2] and None not in (x[3], x[4], x[5])]
    marks = np.array([["sport" in x[4], "trad" in x[4], "international" in x[2], lat < 0] for x, lat in used], float)
    grades = np.array([[x[5] == g for g in ("5.9", "5.10", "V4")] for x, _ in used], float)
    want = np.linalg.lstsq(np.hstack([marks, grades]), np.array([x[3] for x, _ in used]), rcond=None)[0][:4]
    got = {x.mark: x for x in star_effects(frame(spark, "mp_routes", rows)).collect()}
    assert [got[m].effect for m in MARKS] == pytest.approx(want.tolist())
    assert [got[m].marked_routes for m in MARKS] == marks.sum(axis=0).tolist()


@pytest.mark.parametrize("rows", [[], [route(1), route(2, stars=3.0, style="trad")]])
def test_open_effects_are_null(spark, rows):
    got = star_effects(frame(spark, "mp_routes", rows)).collect()
    assert len(got) == 4 and all(r.effect is None for r in got)


def test_map_tiles(spark):
    r = random.Random(5)
    points = [(0.0, 0.0), (85.05, -180.0), (-85.05, 179.99), (85.06, 0.0), (1.0, 180.0), (None, 1.0), *((r.uniform(-80, 80), r.uniform(-180, 180)) for _ in range(60))]
    rows = [route(i, lat=lat, lon=lon, stars=r.choice([None, -1.0, 3.5])) for i, (lat, lon) in enumerate(points)]
    tiles = collections.defaultdict(list)
    for x in rows:
        if x[8] is not None and abs(x[8]) <= 85.05 and -180 <= x[9] < 180:
            p = math.radians(x[8])
            for z in range(6):
                tiles[z, math.floor(2**z * (x[9] + 180) / 360), math.floor(2**z * (1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2)].append(x[3])
    got = {tuple(t)[:3]: tuple(t)[3:] for t in route_map_tiles(frame(spark, "mp_routes", rows), 5).collect()}
    assert got.keys() == tiles.keys()
    for tile, stars in tiles.items():
        rated = [s for s in stars if s is not None]
        assert got[tile] == (len(stars), pytest.approx(sum(rated) / len(rated)) if rated else None)


def test_complaints(spark):
    rows = [
        (1, "acme", None, 1.0, "Leaks, leaks! zip"), (2, "acme", None, 2.5, "leaks ZIP torn"), (3, "bolt", None, 2.0, "torn seam_seam"),
        (4, "bolt", None, 3.0, "leaks"), (5, None, None, 1.0, "leaks"), (6, "crux", None, 1.0, None), (7, "dune", None, 1.0, "?!"), (8, "bolt", None, None, "leaks"),
    ]
    got = [tuple(r) for r in brand_complaints(frame(spark, "trailspace", rows), 2).orderBy("brand", "word_rank").collect()]
    assert got == [("acme", 1, "leaks", 2, 1.0), ("acme", 2, "zip", 2, 1.0), ("bolt", 1, "seam", 1, 0.25), ("bolt", 2, "torn", 1, 0.5)]


def test_passwords_are_hashed(spark, workdir):
    users = [(1, "ada", "Straße ", True), (2, "bo", "Straße ", None), (3, None, "", False), (4, "cy", None, False)]
    got = {r.user_id: r for r in hash_passwords(frame(spark, "users", users), workdir, rounds=3).collect()}
    assert got[1].asDict().keys() == {"user_id", "user_name", "admin_flag", "salt", "password_hash"}
    for i, name, password, admin in users:
        assert tuple(got[i])[:3] == (i, name, admin)
        assert got[i].password_hash == (None if password is None else password_hash(password, got[i].salt, 3))
    assert len({got[i].salt for i in (1, 2, 3)}) == 3 and got[4].salt is None
    assert password_hash("password", b"salt".hex(), 1) == "120fb6cffcf8b32c43e7225256c4f837a86548c92ccc35480805987cb70be17b"
