"""Hand-made rows at the edges of single jobs: nulls, empty names, reloads."""

import pytest

from cragline import schemas
from cragline.operators.components import connected_components
from cragline.plans import forum_reports, gear_reports, loads, sketches


def reviews(spark, rows):
    """Rows of (brand, model, rating)."""
    return spark.createDataFrame([(i, *r, "text") for i, r in enumerate(rows, 1)], schemas.TRAILSPACE)


def posts(spark, rows):
    """Rows of (topic, page_num, post_num)."""
    return spark.createDataFrame([(i, *r, "text", "Jan 2015", "Jan 2, 2015", 1) for i, r in enumerate(rows, 1)], schemas.REVIEW_FORUM)


def test_top_model_names_its_columns_and_breaks_ties_by_reviews(spark):
    df = gear_reports.top_model_per_brand(reviews(spark, [("A", "x", 4.0), ("A", "y", 4.0), ("A", "y", 4.0), ("A", None, 5.0), ("B", "z", None)]))
    assert df.columns == ["brand", "model", "average_rating", "rated_reviews"]
    assert [tuple(r) for r in df.collect()] == [("A", "y", 4.0, 2)]


def test_openers_of_unknown_pages_are_dropped_openers(spark):
    df = forum_reports.dropped_page_openers(posts(spark, [("t", 1, 0), ("t", 2, 0), ("t", None, 0), ("t", None, 1), ("t", 2, None)]))
    assert sorted(r.src_row for r in df.collect()) == [2, 3]


def test_an_empty_model_name_counts_as_a_model(spark):
    df = sketches.distinct_models_per_brand(reviews(spark, [("A", "", 1.0), ("A", "m", 1.0), ("A", None, 1.0)]))
    assert [tuple(r) for r in df.collect()] == [("A", 3, 2)]


def test_forum_reload_replaces_the_tables(spark, workdir):
    first = posts(spark, [("t", 1, 0), ("t", 1, 1)])
    second = posts(spark, [("u", 1, 0), ("u", 1, 1), ("u", 1, 2)])
    assert loads.load_forum_export(first, workdir).count() == 2
    with pytest.raises(FileExistsError):
        loads.load_forum_export(second, workdir)
    with pytest.raises(ValueError):
        loads.load_forum_export(second, workdir, mode="append")
    assert loads.load_forum_export(second, workdir, mode="overwrite").count() == 3
    assert {r.topic for r in loads.written_forum_rows(spark, workdir).collect()} == {"u"}
    assert loads.load_forum_export(first, workdir, mode="overwrite").count() == 2


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1000).selectExpr("id as src", "id + 1 as dst")
    labels = connected_components(spark.range(1002), chain)
    assert {r.component: r["count"] for r in labels.groupBy("component").count().collect()} == {0: 1001, 1001: 1}
