"""Nearest neighbours against all distances, and recommended routes."""

import numpy as np

from cragline.operators.neighbours import nearest_in_block, nearest_neighbours
from cragline.plans.recommend import route_vectors, similar_routes
from cragline.sources.exports import read_export
from tests.fixtures import frame


def recall(spark, points, k, **options):
    rows = sorted(points.collect())
    ids, vectors = np.array([r.id for r in rows]), np.array([r.vector for r in rows])
    _, distance = nearest_in_block(vectors, k)
    furthest = dict(zip(ids.tolist(), np.sqrt(distance.max(axis=1)) + 1e-9, strict=True))
    found = nearest_neighbours(points, k, **options).collect()
    assert len({(r.id, r.neighbour) for r in found}) == len(found) and all(r.id != r.neighbour for r in found)
    assert {r.id for r in found} == set(ids.tolist())
    return sum(r.distance <= furthest[r.id] for r in found) / (len(ids) * k)


def test_route_neighbours_are_nearly_those_of_all_distances(spark, data_dir):
    routes = read_export(spark, f"{data_dir}/sf0.01", "mp_routes")
    # Small groups and blocks, so that the trees cut as often as for many routes.
    assert recall(spark, route_vectors(routes), 10, group=700, block=250) >= 0.9


def test_equal_vectors_are_dealt_to_several_groups(spark):
    r = np.random.default_rng(4)
    vectors = [[1.0, 2.0, 3.0]] * 600 + r.normal(size=(400, 3)).tolist()
    points = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>")
    assert recall(spark, points, 5, group=100, block=60) >= 0.9


def moved_rows(plan):
    """Rows sent through the shuffles of an executed plan."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return moved_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return moved_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(moved_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_more_cuts_find_more_but_move_no_more_rows(spark):
    vectors = np.random.default_rng(6).normal(size=(900, 6)).tolist()
    points = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>")
    found = nearest_neighbours(points, 5, group=300, block=60)
    assert len(found.collect()) == 900 * 5
    # A vector and a list of neighbours for each of the three trees.
    assert 0 < moved_rows(found._jdf.queryExecution().executedPlan()) <= 900 * 3 * 2
    assert recall(spark, points, 5, group=300, block=60) > recall(spark, points, 5, cuts=1, group=300, block=60)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0])], "id long, vector array<double>")
    assert nearest_neighbours(one, 3).collect() == [] == nearest_neighbours(one.limit(0), 3).collect()
    three = spark.createDataFrame([(1, [1.0]), (2, [5.0]), (3, [2.0])], "id long, vector array<double>")
    assert sorted(map(tuple, nearest_neighbours(three, 5).collect())) == [(1, 1, 3, 1.0), (1, 2, 2, 4.0), (2, 1, 3, 3.0), (2, 2, 1, 4.0), (3, 1, 1, 1.0), (3, 2, 2, 3.0)]


def test_recommends_by_style_grade_and_place(spark):
    def route(row, style, grade, stars, lat, lon, said="x"):
        return (row, f"r{row}", "somewhere", stars, style, grade, 1, 30.0, lat, lon, said, 5)

    rows = [
        route(1, "sport", "5.10a", 3.0, 40.0, -105.0), route(2, " Sport", "5.10b", 3.0, 40.1, -105.0), route(3, "ice", "WI4", 3.0, 40.0, -105.0),
        route(4, "sport", "5.10a", 3.0, 45.0, 6.0), route(5, None, None, None, None, None, None), route(6, "trad", "5.9", -1.0, None, 3.0, ""),
    ]
    copy = (7, *rows[1][1:])
    got = {(r.src_row, r.place): r.similar_row for r in similar_routes(frame(spark, "mp_routes", [*rows, copy]), 3).collect()}
    assert len(got) == 7 * 3
    assert got[1, 1] == 2 and got[2, 1] == got[7, 1] == 1 and got[5, 1] == 6 and got[6, 1] == 5
    assert 7 not in got.values()
