"""Small built inputs for area variants, accent-insensitive gear and the
location roll-up."""

from __future__ import annotations

import random

from cragline import schemas
from cragline.plans import route_reports


def plain_distance(a, b):
    """Edit distance, letter by letter."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_location_levels(spark):
    rows = [
        (1, "a", "leaf > crag > utah", 3.0, None, None, None, None, None, None, None, None),
        (2, "b", "crag2 > utah", None, None, None, None, None, None, None, None, None),
        (3, "c", "solo", 1.0, None, None, None, None, None, None, None, None),
        (4, "d", None, 2.0, None, None, None, None, None, None, None, None),
        (5, "e", "x > Spain > International", 2.0, None, None, None, None, None, None, None, None),
    ]
    mp = spark.createDataFrame(rows, schemas.MP_ROUTES)
    got = {(r.level, r.place): (r.route_count, r.average_stars) for r in route_reports.stars_by_location_level(mp).collect()}
    assert got == {
        (1, "utah"): (2, 3.0),
        (1, "solo"): (1, 1.0),
        (1, "International"): (1, 2.0),
        (2, "crag > utah"): (1, 3.0),
        (2, "crag2 > utah"): (1, None),
        (2, "Spain > International"): (1, 2.0),
    }
