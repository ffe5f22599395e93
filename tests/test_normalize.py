from pyspark.sql import functions as F

from cragline.plans import analyses, normalize, views
from tests.fixtures import FORUM, GEAR, ROUTES, frame


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_areas_and_routes(spark):
    mp = frame(spark, "mp_routes", ROUTES)
    areas, routes = normalize.route_tables(mp)
    assert sorted(rows(areas, "area_id", "latitude")) == [
        (1, 38.5), (2, -33.5), (3, -33.25), (4, 40.0), (5, 0.0), (6, 42.5)
    ]
    assert sorted(rows(routes, "route_id", "route_name", "location_id")) == [
        (1, "arete", 1), (2, "corner", 1), (3, "roof", 2), (4, "roof", 3), (5, "slab", 2),
        (6, "slab", 3), (7, "crack", 4), (8, "bloc", 5), (9, "spire", 6),
    ]


def test_route_questions(spark):
    mp = frame(spark, "mp_routes", ROUTES)
    areas, routes = normalize.route_tables(mp)
    assert dict(rows(analyses.stars_by_style(routes), "style", "average_stars")) == {
        "sport": 3.5, "trad": 2.625
    }
    region = dict(rows(analyses.stars_by_region(routes, areas), "region", "average_stars"))
    assert abs(region["american"] - 9.5 / 3) < 1e-12 and abs(region["international"] - 12.5 / 7) < 1e-12
    assert dict(rows(analyses.stars_by_hemisphere(routes, areas), "hemisphere", "average_stars")) == {
        "north": 3.25, "south": 1.5
    }
    grades = rows(analyses.stars_by_grade(routes), "rating", "average_stars")
    assert [g for g, _ in grades] == ["5.1", "5.10", "5.9", "v2"]


def test_empty_routes_still_give_two_rows(spark):
    mp = frame(spark, "mp_routes", [])
    areas, routes = normalize.route_tables(mp)
    assert rows(analyses.stars_by_style(routes), "style", "average_stars") == [("sport", None), ("trad", None)]
    assert analyses.stars_by_grade(routes).count() == 0


def test_gear_chain(spark):
    ts = frame(spark, "trailspace", GEAR)
    brands, gear, reviews = normalize.gear_tables(ts)
    assert sorted(rows(brands, "brand_id", "brand_name")) == [(1, "acme"), (2, "bolt"), (3, "crux")]
    assert sorted(rows(gear, "gear_id", "brand_id", "model"), key=str) == sorted(
        [(1, 1, "cam"), (2, 2, "rope"), (3, 1, None)], key=str
    )
    assert sorted(rows(reviews, "review_id", "gear_id", "rating")) == [
        (1, 1, 5.0), (2, 1, 4.0), (3, 1, 1.0), (4, 2, 4.5), (5, 2, 3.5)
    ]
    top = rows(analyses.top_brands(brands, gear, reviews), "avg_rating", "brand_name")
    assert top[0] == (4.0, "bolt") and top[1][1] == "acme" and abs(top[1][0] - 10 / 3) < 1e-12
    assert views.browse_reviews(brands, gear, reviews).where(F.col("review") == "other maker").first()[0] == "acme"


def test_forum_chain(spark):
    rf = frame(spark, "review_forum", FORUM)
    posts, comments = normalize.forum_tables(rf)
    assert sorted(rows(posts, "post_id", "topic", "likes")) == [
        (1, "shoes", 1), (2, "ropes", 6), (3, "shoes", 5), (4, "chalk", 0), (5, "helmets", 8)
    ]
    assert sorted(rows(comments, "comment_id", "post_id", "likes")) == [
        (1, 1, 3), (2, 1, 0), (3, 1, 1), (4, 2, 2), (5, 1, 0), (6, 4, 1)
    ]
    assert rows(analyses.controversial_topics(posts, comments), "topic", "likes", "comment_count", "score") == [
        ("shoes", 1, 4, 0.25), ("ropes", 6, 1, 6.0)
    ]


def test_ids_do_not_depend_on_partitioning(spark):
    mp = frame(spark, "mp_routes", ROUTES)
    a = sorted(rows(normalize.route_tables(mp)[1], "route_id", "route_name", "location_id"))
    shuffled = mp.repartition(5, "route_name").orderBy(F.rand(7))
    b = sorted(rows(normalize.route_tables(shuffled)[1], "route_id", "route_name", "location_id"))
    assert a == b


def test_summaries_answer_like_the_tables(spark, data_dir):
    from cragline.sources.exports import read_export

    for mp, ts, rf in [
        (frame(spark, "mp_routes", ROUTES), frame(spark, "trailspace", GEAR), frame(spark, "review_forum", FORUM)),
        tuple(read_export(spark, f"{data_dir}/odd", n) for n in ("mp_routes", "trailspace", "review_forum")),
    ]:
        areas, routes = normalize.route_tables(mp)
        sums = normalize.route_area_sums(mp, "rating")
        assert rows(analyses.stars_by_region(routes, areas), "*") == rows(analyses.stars_by_region_of(sums), "*")
        assert rows(analyses.stars_by_hemisphere(routes, areas), "*") == rows(analyses.stars_by_hemisphere_of(sums), "*")
        assert rows(analyses.stars_by_grade(routes), "*") == rows(analyses.stars_by_grade_of(sums), "*")
        brands, gear, reviews = normalize.gear_tables(ts)
        assert rows(analyses.top_brands(brands, gear, reviews), "*") == rows(
            analyses.top_brands_of(normalize.model_rating_sums(ts)), "*"
        )
        posts, comments = normalize.forum_tables(rf)
        by_ids = rows(analyses.controversial_topics(posts, comments), "*")
        by_rows = rows(analyses.controversial_threads(*normalize.thread_reply_counts(rf)), "topic", "likes", "comment_count", "score")
        assert by_ids == by_rows


def test_area_summary_from_export_matches_tables(spark, data_dir):
    from cragline.plans import route_reports
    from cragline.sources.exports import read_export

    for mp in (frame(spark, "mp_routes", ROUTES), read_export(spark, f"{data_dir}/odd", "mp_routes")):
        areas, routes = normalize.route_tables(mp)
        a = sorted(rows(route_reports.area_route_summary(areas, routes), "*"))
        b = sorted(rows(route_reports.area_route_summary_of_export(mp, areas), "*"))
        assert a == b
