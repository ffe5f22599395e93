"""Account lookups, registration laws, log-in checks, views and small loads."""

from __future__ import annotations

from datetime import datetime

from cragline import schemas
from cragline.plans import accounts, loads, route_reports, views
from cragline.plans.normalize import route_tables
from cragline.sources.tables import read_table
from tests.fixtures import ROUTES, SIGNUPS, USERS, frame


def test_find_user_binds_values(spark):
    users = frame(spark, "users", USERS + [(3, 'x" OR "1"="1', "p", False)])
    assert [tuple(r) for r in accounts.find_user(users, "ada").collect()] == [(1, "ada", True)]
    assert accounts.find_user(users, "ada", "wrong").count() == 0
    # An injection-shaped name only matches the account with that literal name.
    assert [r.user_id for r in accounts.find_user(users, 'x" OR "1"="1').collect()] == [3]
    assert accounts.find_user(users, "' OR 1=1 --").count() == 0
    assert "pswd" not in accounts.find_user(users, "ada").columns


def test_register_users_laws(spark):
    users = frame(spark, "users", USERS)
    signups = frame(spark, "signups", SIGNUPS)
    new = accounts.register_users(users, signups)
    assert sorted(map(tuple, new.collect())) == [(3, "cy", "y", False), (4, "Ada", "w", False)]
    grown = users.unionByName(new)
    assert accounts.register_users(grown, signups).count() == 0
    empty = frame(spark, "users", [])
    assert sorted(r.user_id for r in accounts.register_users(empty, signups).collect()) == [1, 2, 3]


def test_verify_logins(spark):
    users = frame(spark, "users", USERS + [(5, "ada", "pw1", False), (6, None, None, None)])
    # Made-up log-in attempts.
    attempts = [
        (1, "ada", "pw1", datetime(2020, 1, 1)),
        (2, "ada", "nope", datetime(2020, 1, 1)),
        (3, "Ada", "pw1", datetime(2020, 1, 1)),
        (4, None, None, datetime(2020, 1, 1)),
        (5, "bo ", "pw2", datetime(2020, 1, 1)),
    ]
    logins = spark.createDataFrame(attempts, schemas.LOGINS)
    got = {r[0]: tuple(r[1:]) for r in accounts.verify_logins(logins, users).collect()}
    assert got == {1: (True, 1, True), 2: (False, None, None), 3: (False, None, None),
                   4: (False, None, None), 5: (False, None, None)}


def test_views_first_n(spark):
    mp = frame(spark, "mp_routes", ROUTES)
    areas, routes = route_tables(mp)
    assert [r.area_id for r in views.browse_areas(areas, 2).collect()] == [1, 2]
    assert views.browse_routes(routes, areas).count() == 9
    first = views.browse_routes(routes, areas, 3)
    assert [r.route_id for r in first.collect()] == [1, 2, 3]
    assert first.columns == ["route_id", "area_location", "stars", "route_type", "rating", "pitches", "length", "votes"]
    users = frame(spark, "users", USERS)
    assert views.browse_users(users, 1).columns == ["user_id", "user_name", "admin_flag"]


def test_quarantine_split(spark, workdir):
    rows = ROUTES + [
        (8, "bad", None, 5.5, "trad", "5.9", None, 10.0, 1.0, 1.0, "x", 1),
        (9, "neg", "red wall > utah", -1.0, "sport", "5.9", 1, None, 38.5, -109.5, "y", None),
    ]
    mp = frame(spark, "mp_routes", rows)
    reasons = sorted(map(tuple, route_reports.validate_route_export(mp).collect()))
    assert reasons == [
        (8, "null_location"), (8, "null_pitches"), (8, "stars_out_of_range"),
        (9, "null_length"), (9, "null_votes"), (9, "stars_out_of_range"),
    ]
    clean = route_reports.quarantine_route_export(mp, f"{workdir}/quarantine")
    assert sorted(r.src_row for r in clean.collect()) == list(range(1, 8))
    stored = spark.read.parquet(f"{workdir}/quarantine")
    assert stored.count() == 6 and "reason" in stored.columns


def test_only_valid_routes_are_loaded(spark, workdir):
    rows = ROUTES + [(8, "neg", "red wall > utah", -1.0, "sport", "5.9", 1, None, 38.5, -109.5, "y", 3)]
    loaded = loads.load_valid_routes(frame(spark, "mp_routes", rows), workdir)
    assert sorted(r.route_name for r in loaded.collect()) == ["arete", "bloc", "corner", "crack", "roof", "roof", "slab", "slab", "spire"]
    aside = read_table(spark, workdir, "quarantined_routes").select("src_row", "reason").collect()
    assert sorted(map(tuple, aside)) == [(8, "null_length"), (8, "stars_out_of_range")]


def test_run_sql_binds_values(spark):
    from cragline.sources.sql import run_sql

    users = frame(spark, "users", USERS)
    # The name below is made up to look like an injection attempt.
    query = "SELECT user_id FROM accounts WHERE user_name = :name"
    assert run_sql(spark, {"accounts": users}, query, {"name": "' OR '1'='1"}).count() == 0
    assert [r[0] for r in run_sql(spark, {"accounts": users}, query, {"name": "bo"}).collect()] == [2]


def test_write_tables_resume(spark, workdir):
    from cragline.sources.tables import read_table, write_tables

    users = frame(spark, "users", USERS)
    assert write_tables({"a": users, "b": users}, workdir) == ["a", "b"]
    assert write_tables({"a": users, "c": users}, workdir, mode="resume") == ["c"]
    assert read_table(spark, workdir, "c").count() == 2
