"""Tables updated by key, on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from cragline.plans.refresh import refresh_route_pages, store_route_pages
from cragline.sources.keyed_tables import create_keyed_table, read_keyed_table, update_keyed_table
from cragline.sources.tables import read_table
from tests.fixtures import ROUTES, frame

SCHEMA = "id long, a double, b double, text string"
ROWS = [(1, 1.0, None, "x"), (2, None, 5.0, ""), (3, 0.0, 1.0, None), (4, 2.0, 2.0, "same"), (5, float("nan"), 1.0, "same")]


def folders(spark, target):
    return {r.bucket: r.folder for r in read_table(spark, target, "t_buckets").collect()}


def test_update_rewrites_only_changed_buckets(spark, workdir):
    create_keyed_table(spark.createDataFrame(ROWS, SCHEMA), workdir, "t", "id", buckets=50)
    before = folders(spark, workdir)
    # 2: the value moves to the other column; 3: null becomes empty text.
    later = [(2, 5.0, None, ""), (3, 0.0, 1.0, ""), (4, 2.0, 2.0, "same"), (5, float("nan"), 1.0, "same"), (9, None, None, None)]
    later = spark.createDataFrame(later, SCHEMA)
    changes = {r.id: r.change for r in update_keyed_table(later, workdir, "t").collect()}
    assert changes == {1: "missing", 2: "updated", 3: "updated", 4: "unchanged", 5: "unchanged", 9: "added"}
    stored = {r.id: tuple(r)[1:] for r in read_keyed_table(spark, workdir, "t").where("id != 5").collect()}
    assert stored == {1: (1.0, None, "x"), 2: (5.0, None, ""), 3: (0.0, 1.0, ""), 4: (2.0, 2.0, "same"), 9: (None, None, None)}
    after = folders(spark, workdir)
    moved = {b for b in after if after[b] != before[b]}
    assert len(moved) == 3 and sum(f is not None for f in after.values()) == 6

    again = {r.id: r.change for r in update_keyed_table(later, workdir, "t").collect()}
    assert again == {1: "missing", 2: "unchanged", 3: "unchanged", 4: "unchanged", 5: "unchanged", 9: "unchanged"}
    assert folders(spark, workdir) == after


def test_reading_by_key_opens_only_their_buckets(spark, workdir):
    create_keyed_table(spark.range(1000).withColumn("v", F.col("id") * 2), workdir, "t", "id", buckets=20)
    found = read_keyed_table(spark, workdir, "t", spark.createDataFrame([(7,), (7,)], "id long"))
    assert len(found.inputFiles()) == 1 and found.where("id = 7").first().v == 14


def test_empty_tables_and_refused_overwrite(spark, workdir):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    create_keyed_table(rows.limit(0), workdir, "t", "id", buckets=4)
    assert read_keyed_table(spark, workdir, "t").collect() == []
    assert {r.change for r in update_keyed_table(rows, workdir, "t").collect()} == {"added"}
    assert {r.change for r in update_keyed_table(rows.limit(0), workdir, "t").collect()} == {"missing"}
    assert read_keyed_table(spark, workdir, "t").count() == 5
    with pytest.raises(FileExistsError):
        create_keyed_table(rows, workdir, "t", "id")


def test_route_pages_that_look_alike_stay_apart(spark, workdir):
    rows = [*ROUTES, (70, *ROUTES[0][1:])]
    store_route_pages(frame(spark, "mp_routes", rows), workdir, buckets=3)
    later = frame(spark, "mp_routes", [(1, "arete", *[None] * 10), (70, *ROUTES[0][1:])])
    pages = {r.src_row: r for r in refresh_route_pages(later, workdir).collect()}
    assert len(pages) == 8 and pages[1].stars is None and pages[1].change == "updated"
    assert (pages[70].stars, pages[70].change, pages[2].change) == (3.0, "unchanged", "missing")
