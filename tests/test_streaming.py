"""Streaming jobs: final tables equal the batch jobs, including after a
restart from the checkpoint with more files arriving in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cragline.plans import gear_reports, loads
from cragline.streaming import jobs
from tests.fixtures import FORUM, GEAR, frame


def write_arrivals(df, folder, start, count, order="src_row"):
    """Write rows as ``count`` files (one per src_row range) with rising mtimes."""
    rows = sorted(df.collect(), key=lambda r: r[order])
    size = max(1, -(-len(rows) // count))
    for i in range(count):
        chunk = rows[i * size:(i + 1) * size]
        if not chunk:
            continue
        path = f"{folder}/part-{start + i:05d}"
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_600_000_000 + start + i,) * 2)
    return folder


def test_forum_stream_with_restart_equals_batch_load(spark, workdir):
    rf = frame(spark, "review_forum", FORUM)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    first = rf.where("src_row <= 7")
    later = rf.where("src_row > 7")
    write_arrivals(first, src, 0, 3)
    jobs.load_forum_stream(jobs.export_stream(spark, f"{src}/*", "review_forum", 1), target, ckpt).awaitTermination()
    write_arrivals(later, src, 10, 3)
    jobs.load_forum_stream(jobs.export_stream(spark, f"{src}/*", "review_forum", 1), target, ckpt).awaitTermination()
    got = sorted(map(tuple, jobs.forum_stream_result(spark, target).collect()), key=str)
    expected = sorted(map(tuple, loads.load_forum_export(rf, f"{workdir}/batch").collect()), key=str)
    assert got == expected


def test_brand_ratings_resume_without_double_counting(spark, workdir):
    ts = frame(spark, "trailspace", GEAR)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    write_arrivals(ts.where("src_row <= 3"), src, 0, 2)
    jobs.brand_ratings_stream(jobs.export_stream(spark, f"{src}/*", "trailspace", 1), target, ckpt).awaitTermination()
    write_arrivals(ts.where("src_row > 3"), src, 10, 2)
    jobs.brand_ratings_stream(jobs.export_stream(spark, f"{src}/*", "trailspace", 1), target, ckpt).awaitTermination()
    got = {r[0]: (r[1], r[2]) for r in jobs.brand_ratings_result(spark, target).collect()}
    summary = gear_reports.brand_rating_summary(ts).collect()
    assert got == {r.brand: (r.rated_reviews, r.average_rating) for r in summary}


def test_route_dedupe_stream_remembers_old_rows(spark, workdir):
    from cragline import schemas

    # Made-up route rows: row 3 repeats row 1 and arrives in a later file.
    rows = [
        (1, "a", "x > y", 1.0, "sport", "5.9", 1, None, 1.0, 2.0, "d", 3),
        (2, "b", None, None, None, None, None, None, None, None, None, None),
        (3, "a", "x > y", 1.0, "sport", "5.9", 1, None, 1.0, 2.0, "d", 3),
        (4, "b", None, None, None, None, None, None, None, None, None, None),
        (5, "a", "x > y", 1.0, "sport", "5.9", 1, None, 1.0, 2.0, "d", 4),
    ]
    df = spark.createDataFrame(rows, schemas.MP_ROUTES)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    write_arrivals(df, src, 0, 3)
    jobs.dedupe_routes_stream(jobs.export_stream(spark, f"{src}/*", "mp_routes", 1), target, ckpt).awaitTermination()
    kept = sorted(r.src_row for r in jobs.kept_routes(spark, target).collect())
    assert kept == [1, 2, 5]


def test_signup_stream_checks_earlier_batches(spark, workdir):
    from tests.fixtures import SIGNUPS, USERS

    users = frame(spark, "users", USERS)
    signups = frame(spark, "signups", SIGNUPS)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    write_arrivals(signups, src, 0, 4)
    jobs.register_signups_stream(jobs.export_stream(spark, f"{src}/*", "signups", 1), users, target, ckpt).awaitTermination()
    got = sorted(map(tuple, jobs.registered_accounts(spark, target).collect()))
    assert got == [(3, "cy", "y", False), (4, "Ada", "w", False)]


def test_failed_logins_windows(spark, workdir):
    from datetime import datetime

    from cragline import schemas
    from tests.fixtures import USERS

    # Made-up log-in attempts; attempt 4 arrives late for the first window.
    attempts = [
        (1, "ada", "bad", datetime(2020, 1, 1, 10, 1)),
        (2, "ada", "pw1", datetime(2020, 1, 1, 10, 2)),
        (3, "ada", "bad", datetime(2020, 1, 1, 10, 12)),
        (4, "ada", "bad", datetime(2020, 1, 1, 10, 9, 59)),
        (5, None, "x", datetime(2020, 1, 1, 10, 3)),
        (6, "Ada", "pw1", datetime(2020, 1, 1, 10, 4)),
    ]
    logins = spark.createDataFrame(attempts, schemas.LOGINS)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    write_arrivals(logins, src, 0, 3, order="attempt_id")
    jobs.failed_logins_stream(
        jobs.export_stream(spark, f"{src}/*", "logins", 1), frame(spark, "users", USERS), target, ckpt
    ).awaitTermination()
    got = sorted((r[0], r[1].strftime("%H:%M"), r[2]) for r in jobs.failed_logins_result(spark, target).collect())
    assert got == [("Ada", "10:00", 1), ("ada", "10:00", 2), ("ada", "10:10", 1)]


def test_signup_stream_restart_registers_no_one_twice(spark, workdir):
    from cragline import schemas
    from cragline.plans import accounts
    from tests.fixtures import USERS

    # Made-up sign-up requests; names repeat across the two runs.
    requests = [(i, name, f"p{i}", None) for i, name in enumerate(
        ["cy", "dee", "bo", "cy", "eve", "Dee", "eve", "fay"], start=1)]
    signups = spark.createDataFrame(requests, schemas.SIGNUPS)
    users = frame(spark, "users", USERS)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    write_arrivals(signups.where("src_row <= 4"), src, 0, 2)
    jobs.register_signups_stream(jobs.export_stream(spark, f"{src}/*", "signups", 1), users, target, ckpt).awaitTermination()
    write_arrivals(signups.where("src_row > 4"), src, 10, 2)
    jobs.register_signups_stream(jobs.export_stream(spark, f"{src}/*", "signups", 1), users, target, ckpt).awaitTermination()
    got = sorted(map(tuple, jobs.registered_accounts(spark, target).collect()))
    expected = sorted(map(tuple, accounts.register_users(users, signups).collect()))
    assert got == expected
    assert [r[1] for r in got] == ["cy", "dee", "eve", "Dee", "fay"]


def test_signups_per_day_counts_late_rows_after_restart(spark, workdir):
    from datetime import datetime

    from cragline import schemas

    # Made-up requests; row 4 arrives after a restart but belongs to day 1.
    requests = [
        (1, "a", "x", datetime(2020, 1, 1, 10)),
        (2, "b", "x", datetime(2020, 1, 2, 9)),
        (3, "c", "x", None),
        (4, "d", "x", datetime(2020, 1, 1, 23, 59)),
        (5, "a", "x", datetime(2020, 1, 3, 0, 0)),
    ]
    signups = spark.createDataFrame(requests, schemas.SIGNUPS)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    write_arrivals(signups.where("src_row <= 3"), src, 0, 2)
    jobs.signups_per_day_stream(jobs.export_stream(spark, f"{src}/*", "signups", 1), target, ckpt).awaitTermination()
    write_arrivals(signups.where("src_row > 3"), src, 10, 2)
    jobs.signups_per_day_stream(jobs.export_stream(spark, f"{src}/*", "signups", 1), target, ckpt).awaitTermination()
    got = sorted((r[0].isoformat(), r[1]) for r in jobs.signups_per_day_result(spark, target).collect())
    assert got == [("2020-01-01", 2), ("2020-01-02", 1), ("2020-01-03", 1)]


def test_route_dedupe_memory_survives_restart(spark, workdir):
    from cragline import schemas

    # Made-up route rows; row 4 copies row 1 and arrives after a restart.
    rows = [
        (1, "a", "x > y", 1.0, "sport", "5.9", 1, None, 1.0, 2.0, "d", 3),
        (2, "b", "x > y", -0.0, None, None, None, None, None, None, None, None),
        (3, "c", "x > y", 2.0, "trad", "5.10", 2, 30.0, 1.0, 2.0, "e", 1),
        (4, "a", "x > y", 1.0, "sport", "5.9", 1, None, 1.0, 2.0, "d", 3),
        (5, "b", "x > y", 0.0, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.MP_ROUTES)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    write_arrivals(df.where("src_row <= 3"), src, 0, 2)
    jobs.dedupe_routes_stream(jobs.export_stream(spark, f"{src}/*", "mp_routes", 1), target, ckpt).awaitTermination()
    write_arrivals(df.where("src_row > 3"), src, 10, 2)
    jobs.dedupe_routes_stream(jobs.export_stream(spark, f"{src}/*", "mp_routes", 1), target, ckpt).awaitTermination()
    kept = sorted(r.src_row for r in jobs.kept_routes(spark, target).collect())
    assert kept == [1, 2, 3]


def test_failed_logins_resume_without_double_counting(spark, workdir):
    from datetime import datetime

    from cragline import schemas
    from tests.fixtures import USERS

    # Made-up log-in attempts split over two runs of the stream.
    attempts = [(i, "ada", "bad", datetime(2020, 1, 1, 10, i)) for i in range(1, 7)]
    logins = spark.createDataFrame(attempts, schemas.LOGINS)
    users = frame(spark, "users", USERS)
    src, target, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    os.makedirs(src)
    write_arrivals(logins.where("attempt_id <= 3"), src, 0, 2, order="attempt_id")
    jobs.failed_logins_stream(jobs.export_stream(spark, f"{src}/*", "logins", 1), users, target, ckpt).awaitTermination()
    write_arrivals(logins.where("attempt_id > 3"), src, 10, 2, order="attempt_id")
    jobs.failed_logins_stream(jobs.export_stream(spark, f"{src}/*", "logins", 1), users, target, ckpt).awaitTermination()
    got = [(r[0], r[2]) for r in jobs.failed_logins_result(spark, target).collect()]
    assert got == [("ada", 6)]
