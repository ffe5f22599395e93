"""Routes at a location recorded with several coordinate pairs."""

from cragline.plans.loads import load_valid_routes
from tests.fixtures import ROUTES, frame


def test_every_route_is_loaded_once_per_area_of_its_location(spark, workdir):
    moved = [(8, *ROUTES[0][1:8], 38.6, *ROUTES[0][9:]), (9, *ROUTES[0][1:8], 38.7, *ROUTES[0][9:])]
    got = load_valid_routes(frame(spark, "mp_routes", ROUTES + moved), f"{workdir}/t").orderBy("route_id").collect()
    assert [r.route_id for r in got] == list(range(1, len(got) + 1))
    walls = [r for r in got if r.area_location == "red wall > utah"]
    assert [(r.route_name, r.latitude) for r in walls[:6]] == [(n, x) for n in ("arete", "corner") for x in (38.5, 38.6, 38.7)]
    assert len(walls) == 12
    assert len(got) == 12 + 2 * 2 + 3
