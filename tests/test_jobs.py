"""Jobs over the given tables: approximate results against exact ones,
loads that refuse, resume or round-trip, and the rating model's quality."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cragline.plans import loads, rating_model, sketches
from cragline.sources.exports import read_export
from cragline.sources.tables import read_batch, read_table, write_table
from tests.fixtures import FORUM, ROUTES, frame


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_quantiles_within_rank_bounds(spark, odd):
    mp = read_export(spark, odd, "mp_routes")
    got = {r.rating: r for r in sketches.stars_quantiles_by_grade(mp).collect()}
    groups = {}
    for r in mp.where("rating IS NOT NULL AND stars IS NOT NULL").select("rating", "stars").collect():
        groups.setdefault(r.rating, []).append(r.stars)
    assert set(got) == set(groups)
    for grade, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[grade].route_count == n
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            exact = vals[max(1, math.ceil(q * n)) - 1]
            if n < 100:
                assert getattr(got[grade], field) == exact
            else:
                ranks = [i + 1 for i, v in enumerate(vals) if v == getattr(got[grade], field)]
                assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_model_estimates_within_ten_percent(spark, odd):
    ts = read_export(spark, odd, "trailspace")
    got = {r.brand: r for r in sketches.distinct_models_per_brand(ts).collect()}
    exact = {
        r[0]: (r[1], r[2])
        for r in ts.where("brand IS NOT NULL").groupBy("brand").agg(F.count("*"), F.count_distinct("model")).collect()
    }
    assert set(got) == set(exact)
    for b, (rows, models) in exact.items():
        assert got[b].review_rows == rows
        if models < 100:
            assert got[b].models_estimate == models
        else:
            assert abs(got[b].models_estimate - models) <= 0.1 * models


def test_heavy_topics_exact_threshold(spark, odd):
    rf = read_export(spark, odd, "review_forum").where("topic IS NOT NULL")
    n = rf.count()
    counts = {r[0]: r[1] for r in rf.groupBy("topic").count().collect()}
    got = {r[0]: r[1] for r in sketches.heavy_topics(read_export(spark, odd, "review_forum")).collect()}
    must = {t for t, c in counts.items() if c > 0.01 * n}
    assert must <= set(got)
    for t, est in got.items():
        assert counts[t] > 0.009 * n and counts[t] - 0.001 * n <= est <= counts[t]


def test_rating_model_beats_mean(spark, odd):
    ts = read_export(spark, odd, "trailspace")
    preds, report = rating_model.rate_held_out(ts)
    report = report.first()
    assert report.model_mae <= 0.85 * report.baseline_mae
    assert report.held_out_rows == preds.count()
    assert preds.where("predicted_rating < 1 OR predicted_rating > 5").count() == 0
    assert preds.where(F.col("src_row") % 5 != 0).count() == 0


def test_loads_refuse_to_overwrite(spark, odd, workdir):
    mp = read_export(spark, odd, "mp_routes").limit(50)
    loads.load_route_export(mp, workdir)
    with pytest.raises(FileExistsError):
        loads.load_route_export(mp, workdir)


def test_stopped_gear_load_resumes_to_one_clean_load(spark, odd, workdir):
    ts = read_export(spark, odd, "trailspace")
    from cragline.plans.normalize import normalize_brands, normalize_gear

    write_table(normalize_brands(ts), workdir, "brands")
    gear = normalize_gear(ts, read_table(spark, workdir, "brands"))
    broken = gear.withColumn("gear_id", F.when(F.col("gear_id") > 5, F.raise_error(F.lit("stop"))).otherwise(F.col("gear_id")).cast("bigint"))
    with pytest.raises(Exception):
        write_table(broken.repartition(3), workdir, "gear")
    with pytest.raises(FileNotFoundError):
        read_table(spark, workdir, "gear")  # the stopped write is not visible
    resumed = loads.load_gear_export(ts, workdir, mode="resume")
    clean = loads.load_gear_export(ts, f"{workdir}-clean")
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_register_signups_twice_appends_nothing(spark, odd, workdir):
    users, signups = read_export(spark, odd, "users"), read_export(spark, odd, "signups")
    first = loads.register_signups(users, signups, workdir).count()
    assert first > 0
    assert loads.register_signups(users, signups, workdir).count() == 0
    names = loads.accounts_with_added(users, workdir).where("user_name IS NOT NULL")
    assert names.count() == names.select("user_name").distinct().count() + (
        users.where("user_name IS NOT NULL").count() - users.where("user_name IS NOT NULL").select("user_name").distinct().count()
    )


def test_csv_round_trip_keeps_awkward_text(spark, workdir):
    from cragline import schemas
    from cragline.sources.csv_files import read_csv, write_csv

    # Made-up rows with quotes, commas, newlines, spaces and an empty string.
    rows = [
        (1, 'say "hi", then\nleave', " padded ", 1.5, "trad", "5.10", 2, None, 1.0, 2.0, "", 3),
        (2, None, "a > b", None, None, "5.1", None, 30.0, None, None, "line1\r\nline2", None),
    ]
    df = spark.createDataFrame(rows, schemas.MP_ROUTES)
    write_csv(df, f"{workdir}/csv")
    back = read_csv(spark, f"{workdir}/csv", schemas.MP_ROUTES)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_bad_number_fails(spark, workdir):
    from cragline import schemas
    from cragline.sources.csv_files import read_csv

    path = f"{workdir}/bad"
    spark.createDataFrame([("src_row,stars",), ("1,not-a-number",)], "v string").coalesce(1).write.text(path)
    schema = schemas.MP_ROUTES
    with pytest.raises(Exception):
        read_csv(spark, path, schema).collect()


def test_loads_of_empty_exports(spark, workdir):
    from cragline import schemas

    empty_forum = spark.createDataFrame([], schemas.REVIEW_FORUM)
    assert loads.load_forum_export(empty_forum, f"{workdir}/forum").count() == 0
    empty_gear = spark.createDataFrame([], schemas.TRAILSPACE)
    assert loads.load_gear_export(empty_gear, f"{workdir}/gear").count() == 0
    empty_routes = spark.createDataFrame([], schemas.MP_ROUTES)
    assert loads.load_route_export(empty_routes, f"{workdir}/routes").count() == 0


def test_validation_sets_failing_rows_aside_and_loads_the_others(spark, workdir):
    bad = (8, "x", None, 5.0, "sport", "5.9", None, 1.0, 1.0, 1.0, "", 1)
    reasons = loads.validate_and_load_routes(frame(spark, "mp_routes", [*ROUTES, bad]), workdir)
    want = {(8, "null_location"), (8, "null_pitches"), (8, "stars_out_of_range")}
    assert {tuple(r) for r in reasons.collect()} == want
    quarantined = read_table(spark, workdir, "quarantined_routes")
    assert quarantined.count() == 3 and quarantined.first().route_name == "x"
    # Two coordinate pairs of one location make its two routes count twice.
    assert read_table(spark, workdir, "routes").count() == len(ROUTES) + 2


def test_a_forum_load_stores_comment_ids(spark, workdir):
    forum = frame(spark, "review_forum", FORUM)
    loads.load_forum_export(forum, workdir)
    stored = read_batch(spark, workdir, "comment_ids", loads.STORED_IDS, 0)
    assert sorted(map(tuple, stored.collect())) == [(2, 1), (3, 2), (5, 3), (7, 4), (9, 5), (11, 6)]
    # A later batch brings the opener of a waiting reply: ids follow read order again.
    loads.load_forum_increment(frame(spark, "review_forum", [(20, "tents", 1, 0, "late opener", None, None, 1)]), workdir, 1)
    comments = loads.forum_store_tables(spark, workdir)[1]
    assert sorted(r.comment_id for r in comments.collect()) == list(range(1, 8))


def test_the_rating_job_reports_its_errors(spark, odd, caplog):
    with caplog.at_level("INFO"):
        rating_model.review_rating_model_job(spark, odd)
    assert "mean absolute error 0." in caplog.text
