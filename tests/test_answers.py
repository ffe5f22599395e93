"""Answers kept up to date by load equal those over all rows so far."""

from cragline.plans.analyses import climbing_questions
from cragline.plans.answers import add_load
from cragline.sources.exports import read_exports
from tests.fixtures import FORUM, GEAR, ROUTES, frame


def plain(rows):
    return sorted(map(str, map(tuple, rows)))


def test_every_load_answers_over_all_rows_so_far(spark, data_dir, workdir):
    exports = read_exports(spark, f"{data_dir}/odd", "mp_routes", "trailspace", "review_forum")
    bounds = [-1, 900, 1000, 2600, 1 << 60]
    for load, (low, high) in enumerate(zip(bounds, bounds[1:]), start=1):
        got = add_load(*[e.where(f"src_row > {low} AND src_row <= {high}") for e in exports], workdir)
        want = climbing_questions(*[e.where(f"src_row <= {high}") for e in exports])
        assert plain(got.where(f"load = {load}").drop("load").collect()) == plain(want.collect())
    assert [r.load for r in got.select("load").distinct().orderBy("load").collect()] == [1, 2, 3, 4]


def test_later_rows_change_what_earlier_ones_count_for(spark, workdir):
    # The opener comes after its reply, and a second coordinate pair late.
    replies, openers = [r for r in FORUM if r[3]], [r for r in FORUM if not r[3]]
    moved = (9, "new line", "red wall > utah", None, "sport", "5.10", 1, 80.0, -1.0, -109.5, "", 1)
    frames = lambda routes, forum: (frame(spark, "mp_routes", routes), frame(spark, "trailspace", GEAR[:3]), frame(spark, "review_forum", forum))
    first = add_load(*frames(ROUTES, replies), workdir)
    assert first.where("question = 3").count() == 0
    second = {(r.question, r.label): r.value for r in add_load(*frames([moved], openers), workdir).where("load = 2").collect()}
    assert second[3, "shoes"] == 0.25 and second[5, "south"] == (2 * 2.0 + 2 * 1.0 + 3.0 + 4.0) / 6
