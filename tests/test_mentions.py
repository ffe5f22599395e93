"""Route names in forum posts, on hand-made rows."""

from cragline.plans.mentions import forum_route_mentions
from tests.fixtures import frame


def route(row, name, stars):
    return (row, name, None, stars, None, None, None, None, None, None, None, None)


def post(row, text, likes):
    return (row, None, None, None, text, None, None, likes)


def test_mentions_are_whole_phrases(spark):
    routes = [
        route(1, "Loose Crack", 3.0), route(2, "loose-crack!", 2.0), route(3, "Crack Of Dawn", None), route(4, "Roof", 4.0),
        route(5, "The Loose Crack of Dawn", 1.0), route(6, None, 1.0), route(7, " -- ", 1.0), route(8, "Élan 5", 0.5), route(9, "Never Named", 1.0),
    ]
    posts = [
        post(1, "Climbed LOOSE crack, then loose crack again", 2), post(2, "the loose  crack\nof dawn", None), post(3, "a loose cracker", 9),
        post(4, "roof", 1), post(5, None, 1), post(6, "", 1), post(7, "ÉLAN (5)?", -1), post(8, "loose. Crack", 5), post(8, "loose. Crack", 5),
    ]
    got = {r.name: tuple(r)[1:] for r in forum_route_mentions(frame(spark, "mp_routes", routes), frame(spark, "review_forum", posts)).collect()}
    assert got == {
        "loose crack": (2, 2.5, 4, 12),
        "crack of dawn": (1, None, 1, 0),
        "the loose crack of dawn": (1, 1.0, 1, 0),
        "élan 5": (1, 0.5, 1, -1),
    }
    single = forum_route_mentions(frame(spark, "mp_routes", routes), frame(spark, "review_forum", posts), min_words=1)
    assert {r.name for r in single.collect()} == {*got, "roof"}


def test_nothing_to_mention(spark):
    routes, posts = frame(spark, "mp_routes", []), frame(spark, "review_forum", [post(1, "loose crack", 1)])
    assert forum_route_mentions(routes, posts).collect() == []
    assert forum_route_mentions(frame(spark, "mp_routes", [route(1, "Loose Crack", 1.0)]), frame(spark, "review_forum", [])).collect() == []
