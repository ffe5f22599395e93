"""Forum search, database load, SQL questions, name variants and destinations,
each against rows worked out by hand. All rows are made up for the tests."""

import math

import pytest

from cragline.plans import  search
from tests.fixtures import  frame


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_search_scores_rare_words_higher(spark):
    posts = frame(spark, "review_forum", [
        (1, "Rope", 1, 0, "stuck ROPE, stuck", None, None, 0),
        (2, None, 1, 1, "rope", None, None, 0),
        (3, "knots", 1, 1, None, None, None, 0),
        (4, "ropes", 1, 1, "", None, None, 0),
    ])

    def part(f, n, length):
        weight = math.log(1 + (4 - n + 0.5) / (n + 0.5))
        return weight * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (7 / 4)))

    got = {r.src_row: r.score for r in search.search_forum(posts, "Rope stuck rope").collect()}
    assert got == pytest.approx({1: part(2, 2, 4) + part(2, 1, 4), 2: part(1, 2, 1)})
    assert search.search_forum(posts, " ?").count() == 0
    assert search.search_forum(posts.limit(0)).count() == 0
