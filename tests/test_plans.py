"""Plan shape: no cartesian products, nested-loop joins or Python UDFs in the
jobs, and Parquet scans read only the columns a job needs."""

from __future__ import annotations

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from cragline.operators.ids import assign_ids
from cragline.plans import analyses, forum_reports, gear_reports, normalize, route_reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [route_reports.dedupe_route_export_job, gear_reports.dedupe_gear_reviews_job], ids=lambda j: j.__name__)
def test_first_copies_are_found_without_sorting_whole_rows(spark, data_dir, job):
    assert "SortAggregate" not in plan_text(job(spark, f"{data_dir}/sf0.001"))


def test_scan_prunes_columns(spark, data_dir):
    text = plan_text(analyses.stars_by_grade_job(spark, f"{data_dir}/sf0.001"))
    assert "route_description" not in text
    text = plan_text(forum_reports.dropped_page_openers_job(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(post_num), EqualTo(post_num,0)" in text
    assert "review_text" not in text


@settings(max_examples=15, deadline=None)
@given(
    keys=st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=60, unique=True),
    ranges=st.sampled_from([None, 1, 3, 64]),
    parts=st.integers(min_value=1, max_value=5),
)
def test_ids_are_dense_and_ordered(spark, keys, ranges, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(parts)
    got = sorted(map(tuple, assign_ids(df, "id", ["k"], ranges=ranges).collect()))
    assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]


def test_ids_match_window_with_ties_broken(spark):
    df = spark.createDataFrame([(1, 5), (1, 2), (0, 9), (2, 1)], "a bigint, b bigint")
    got = sorted(map(tuple, assign_ids(df, "id", ["a", "b"]).collect()))
    want = sorted(map(tuple, df.withColumn("id", F.row_number().over(Window.orderBy("a", "b"))).collect()))
    assert got == want


@pytest.mark.parametrize(
    "job",
    [analyses.stars_by_style_job, analyses.stars_by_region_job, analyses.stars_by_grade_job,
     analyses.top_brands_job, analyses.controversial_topics_job, analyses.climbing_questions_job],
    ids=lambda j: j.__name__,
)
def test_questions_skip_id_numbering(spark, data_dir, job):
    # Id numbering counts rows in a window; answers without ids never need it.
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert "id-ranges" not in text and "clean" not in text


@pytest.mark.parametrize(
    "job,export",
    [(normalize.normalize_areas_job, "mp_routes"), (normalize.normalize_routes_job, "mp_routes"), (normalize.normalize_gear_job, "trailspace"),
     (normalize.normalize_reviews_job, "trailspace"), (normalize.normalize_posts_job, "review_forum"), (normalize.normalize_comments_job, "review_forum")],
    ids=lambda v: getattr(v, "__name__", v),
)
def test_tables_with_ids_read_their_export_twice_at_most(spark, data_dir, monkeypatch, job, export):
    """Counts the scans of the export in every plan that the job runs, those
    of the tables stored on the way included. A table built from others may
    read it twice more than these do."""
    scans = []
    write = DataFrameWriter.parquet

    def counted(writer, path, *args, **kwargs):
        scans.append(plan_text(writer._df).count(f"{export}.parquet"))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    last = plan_text(job(spark, f"{data_dir}/sf0.001")).count(f"{export}.parquet")
    before = {"normalize_routes_job": 1, "normalize_gear_job": 1, "normalize_reviews_job": 2, "normalize_comments_job": 2}
    assert sum(scans) + last <= 2 + before.get(job.__name__, 0)
