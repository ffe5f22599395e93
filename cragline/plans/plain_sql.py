"""Plain SQL statements of what the normalization and analysis jobs compute.

They state each result declaratively over the raw export tables (registered
as views named ``mp_routes``, ``trailspace``, ``review_forum``, ``users``,
``signups`` and ``logins``) and serve as an independent check of the
DataFrame jobs: the tests run them on another SQL engine and compare.
Ids are numbered with a global ``row_number``, which is fine for a check but
is exactly what the jobs avoid at scale.
"""

from __future__ import annotations

# Clean tables, one statement each, usable as common table expressions.
AREAS = """
SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS area_id,
       location AS area_location, latitude, longitude
FROM (SELECT location, latitude, longitude, min(src_row) AS first_row
      FROM mp_routes GROUP BY location, latitude, longitude) t
"""

ROUTES = """
SELECT CAST(row_number() OVER (ORDER BY r.src_row, a.area_id) AS BIGINT) AS route_id,
       r.route_name, a.area_id AS location_id, r.stars, r.route_type, r.rating,
       r.pitches, r.length, r.route_description, r.votes
FROM mp_routes r JOIN areas a ON r.location = a.area_location
"""

BRANDS = """
SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS brand_id, brand AS brand_name
FROM (SELECT brand, min(src_row) AS first_row FROM trailspace GROUP BY brand) t
"""

GEAR = """
SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS gear_id, brand_id, model
FROM (SELECT model, min(t.src_row) AS first_row, arg_min(b.brand_id, t.src_row) AS brand_id
      FROM trailspace t JOIN brands b ON t.brand = b.brand_name
      GROUP BY model) g
"""

REVIEWS = """
SELECT CAST(row_number() OVER (ORDER BY t.src_row) AS BIGINT) AS review_id,
       g.gear_id, t.rating, t.review_text AS review
FROM trailspace t JOIN gear g ON t.model = g.model
"""

POSTS = """
SELECT CAST(row_number() OVER (ORDER BY src_row) AS BIGINT) AS post_id,
       topic, review_text AS post, join_date, post_date, likes
FROM review_forum WHERE page_num = 1 AND post_num = 0
"""

COMMENTS = """
SELECT CAST(row_number() OVER (ORDER BY f.src_row) AS BIGINT) AS comment_id,
       p.post_id, f.review_text AS comment_text, f.join_date, f.post_date, f.likes
FROM review_forum f
JOIN (SELECT topic, min(post_id) AS post_id FROM posts GROUP BY topic) p ON f.topic = p.topic
WHERE f.post_num <> 0
"""

ROUTE_CTES = {"areas": AREAS, "routes": ROUTES}
GEAR_CTES = {"brands": BRANDS, "gear": GEAR, "reviews": REVIEWS}
FORUM_CTES = {"posts": POSTS, "comments": COMMENTS}


def with_tables(ctes: dict[str, str], body: str) -> str:
    """Prefix ``body`` with the given statements as named CTEs."""
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


STARS_BY_STYLE = with_tables(
    ROUTE_CTES,
    """
SELECT 'sport' AS style, avg(CASE WHEN contains(route_type, 'sport') THEN stars END) AS average_stars FROM routes
UNION ALL
SELECT 'trad', avg(CASE WHEN contains(route_type, 'trad') THEN stars END) FROM routes
""",
)

STARS_BY_REGION = with_tables(
    ROUTE_CTES,
    """
SELECT 'american' AS region,
       avg(CASE WHEN NOT ends_with(a.area_location, 'international') THEN r.stars END) AS average_stars
FROM routes r JOIN areas a ON r.location_id = a.area_id
UNION ALL
SELECT 'international', avg(CASE WHEN contains(a.area_location, 'international') THEN r.stars END)
FROM routes r JOIN areas a ON r.location_id = a.area_id
""",
)

STARS_BY_HEMISPHERE = with_tables(
    ROUTE_CTES,
    """
SELECT 'north' AS hemisphere, avg(CASE WHEN a.latitude > 0 THEN r.stars END) AS average_stars
FROM routes r JOIN areas a ON r.location_id = a.area_id
UNION ALL
SELECT 'south', avg(CASE WHEN a.latitude < 0 THEN r.stars END)
FROM routes r JOIN areas a ON r.location_id = a.area_id
""",
)

STARS_BY_GRADE = with_tables(
    ROUTE_CTES,
    """
SELECT rating, avg(stars) AS average_stars FROM routes GROUP BY rating
ORDER BY round(average_stars, 12) DESC NULLS LAST, rating ASC NULLS LAST LIMIT 10000
""",
)

TOP_BRANDS = with_tables(
    GEAR_CTES,
    """
SELECT avg(r.rating) AS avg_rating, b.brand_name
FROM reviews r JOIN gear g ON r.gear_id = g.gear_id JOIN brands b ON g.brand_id = b.brand_id
GROUP BY b.brand_name
ORDER BY round(avg_rating, 12) DESC NULLS LAST, brand_name ASC NULLS LAST LIMIT 75
""",
)

CONTROVERSIAL_TOPICS = with_tables(
    FORUM_CTES,
    """
SELECT topic, likes, comment_count, score FROM (
  SELECT p.post_id, p.topic, p.likes, c.comment_count,
         CAST(p.likes AS DOUBLE) / c.comment_count AS score
  FROM posts p
  JOIN (SELECT post_id, count(comment_id) AS comment_count FROM comments GROUP BY post_id) c
    ON p.post_id = c.post_id
  WHERE p.likes <> 0)
ORDER BY score, post_id LIMIT 500
""",
)

NORMALIZE_AREAS = with_tables(ROUTE_CTES, "SELECT * FROM areas")
NORMALIZE_ROUTES = with_tables(ROUTE_CTES, "SELECT * FROM routes")
NORMALIZE_BRANDS = with_tables(GEAR_CTES, "SELECT * FROM brands")
NORMALIZE_GEAR = with_tables(GEAR_CTES, "SELECT * FROM gear")
NORMALIZE_REVIEWS = with_tables(GEAR_CTES, "SELECT * FROM reviews")
NORMALIZE_POSTS = with_tables(FORUM_CTES, "SELECT * FROM posts")
NORMALIZE_COMMENTS = with_tables(FORUM_CTES, "SELECT * FROM comments")

BROWSE_AREAS = with_tables(ROUTE_CTES, "SELECT area_id, area_location, latitude, longitude FROM areas")
BROWSE_ROUTES = with_tables(
    ROUTE_CTES,
    """
SELECT r.route_id, a.area_location, r.stars, r.route_type, r.rating, r.pitches, r.length, r.votes
FROM routes r JOIN areas a ON r.location_id = a.area_id
""",
)
BROWSE_BRANDS = with_tables(GEAR_CTES, "SELECT brand_id, brand_name FROM brands")
BROWSE_PRODUCTS = with_tables(
    GEAR_CTES, "SELECT b.brand_name, g.model FROM gear g JOIN brands b ON g.brand_id = b.brand_id"
)
BROWSE_REVIEWS = with_tables(
    GEAR_CTES,
    """
SELECT b.brand_name, g.model, r.rating, r.review
FROM reviews r JOIN gear g ON r.gear_id = g.gear_id JOIN brands b ON g.brand_id = b.brand_id
""",
)
BROWSE_POSTS = with_tables(FORUM_CTES, "SELECT * FROM posts")
BROWSE_COMMENTS = with_tables(
    FORUM_CTES,
    "SELECT p.topic, c.comment_text, c.likes FROM comments c JOIN posts p ON c.post_id = p.post_id",
)
BROWSE_USERS = "SELECT user_id, user_name, admin_flag FROM users ORDER BY user_id LIMIT 20"

REGISTER_USERS = """
SELECT CAST((SELECT coalesce(max(user_id), 0) FROM users)
            + row_number() OVER (ORDER BY first_row) AS BIGINT) AS user_id,
       user_name, pswd, false AS admin_flag
FROM (SELECT user_name, min(src_row) AS first_row, arg_min(pswd, src_row) AS pswd
      FROM signups
      WHERE user_name IS NOT NULL
        AND user_name NOT IN (SELECT user_name FROM users WHERE user_name IS NOT NULL)
      GROUP BY user_name) a
"""

VERIFY_LOGINS = """
SELECT l.attempt_id, a.user_id IS NOT NULL AS success, a.user_id, a.admin_flag
FROM logins l
LEFT JOIN (SELECT user_name, pswd, min(user_id) AS user_id, arg_min(admin_flag, user_id) AS admin_flag
           FROM users WHERE user_name IS NOT NULL AND pswd IS NOT NULL
           GROUP BY user_name, pswd) a
  ON l.user_name = a.user_name AND l.pswd = a.pswd
"""

DUPLICATE_USER_NAMES = """
SELECT lower(user_name) AS folded_name, count(*) AS account_count, min(user_id) AS min_user_id
FROM users WHERE user_name IS NOT NULL
GROUP BY lower(user_name) HAVING count(*) >= 2
"""

STARS_BY_GRADE_VOTE_WEIGHTED = """
SELECT rating, count(*) AS route_count, sum(votes) AS total_votes,
       CASE WHEN sum(votes) = 0 THEN NULL ELSE sum(stars * votes) / sum(votes) END AS weighted_stars
FROM mp_routes
WHERE rating IS NOT NULL AND stars BETWEEN 0 AND 4 AND votes IS NOT NULL
GROUP BY rating
"""

AREA_ROUTE_SUMMARY = with_tables(
    ROUTE_CTES,
    """
SELECT a.area_id, a.area_location, count(r.route_id) AS route_count, avg(r.stars) AS average_stars,
       coalesce(sum(r.votes), 0) AS total_votes, count(CASE WHEN r.pitches > 1 THEN 1 END) AS multi_pitch
FROM areas a LEFT JOIN routes r ON r.location_id = a.area_id
GROUP BY a.area_id, a.area_location
""",
)

STARS_BY_LOCATION_LEVEL = """
WITH p AS (SELECT list_transform(string_split(location, '>'), lambda s: trim(s, ' ')) AS segs, stars
           FROM mp_routes WHERE location IS NOT NULL)
SELECT 1 AS level, segs[-1] AS place, count(*) AS route_count, avg(stars) AS average_stars
FROM p GROUP BY segs[-1]
UNION ALL
SELECT 2, segs[-2] || ' > ' || segs[-1], count(*), avg(stars)
FROM p WHERE len(segs) >= 2 GROUP BY segs[-2] || ' > ' || segs[-1]
"""

TOP_ROUTES_PER_AREA = """
SELECT location, route_rank, src_row, route_name, stars, votes FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY location
                 ORDER BY stars DESC, votes DESC NULLS LAST, src_row) AS INT) AS route_rank
  FROM mp_routes WHERE location IS NOT NULL AND stars IS NOT NULL)
WHERE route_rank <= 3
"""

GRADE_PARSE_BODY = """
SELECT rating,
       CASE WHEN regexp_matches(trim(rating), '^5\\.[0-9]') THEN 'yds'
            WHEN regexp_matches(trim(rating), '^V[0-9]') THEN 'v'
            WHEN regexp_matches(trim(rating), '^WI[0-9]') THEN 'wi'
            ELSE 'other' END AS system,
       CAST(CASE WHEN regexp_matches(trim(rating), '^5\\.[0-9]') THEN regexp_extract(trim(rating), '^5\\.([0-9]+)', 1)
                 WHEN regexp_matches(trim(rating), '^V[0-9]') THEN regexp_extract(trim(rating), '^V([0-9]+)', 1)
                 WHEN regexp_matches(trim(rating), '^WI[0-9]') THEN regexp_extract(trim(rating), '^WI([0-9]+)', 1)
            END AS INTEGER) AS difficulty
"""

ROUTE_GRADE_PARSE = GRADE_PARSE_BODY + " FROM (SELECT DISTINCT rating FROM mp_routes WHERE rating IS NOT NULL)"

ROUTES_BY_GRADE_SYSTEM = f"""
WITH g AS ({GRADE_PARSE_BODY} , stars FROM mp_routes WHERE rating IS NOT NULL)
SELECT system, difficulty, count(*) AS route_count, avg(stars) AS average_stars
FROM g GROUP BY system, difficulty
"""

LOCATION_COORDINATE_CONFLICTS = """
SELECT location, count(*) AS pair_count, sum(n) AS route_rows
FROM (SELECT location, latitude, longitude, count(*) AS n FROM mp_routes
      WHERE location IS NOT NULL GROUP BY location, latitude, longitude)
GROUP BY location HAVING count(*) >= 2
"""

DEDUPE_ROUTE_EXPORT = """
SELECT * FROM mp_routes WHERE src_row IN (
  SELECT min(src_row) FROM mp_routes
  GROUP BY route_name, location, stars, route_type, rating, pitches, length,
           latitude, longitude, route_description, votes)
"""

VALIDATE_ROUTE_EXPORT = """
SELECT src_row, 'null_stars' AS reason FROM mp_routes WHERE stars IS NULL
UNION ALL SELECT src_row, 'null_pitches' FROM mp_routes WHERE pitches IS NULL
UNION ALL SELECT src_row, 'null_length' FROM mp_routes WHERE length IS NULL
UNION ALL SELECT src_row, 'null_votes' FROM mp_routes WHERE votes IS NULL
UNION ALL SELECT src_row, 'null_location' FROM mp_routes WHERE location IS NULL
UNION ALL SELECT src_row, 'stars_out_of_range' FROM mp_routes WHERE stars < 0 OR stars > 4
"""

BRAND_RATING_SUMMARY = """
SELECT brand, count(rating) AS rated_reviews, avg(rating) AS average_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, count(DISTINCT model) AS model_count
FROM trailspace WHERE brand IS NOT NULL GROUP BY brand
"""

TOP_MODEL_PER_BRAND = """
SELECT brand, model, average_rating, rated_reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY brand
              ORDER BY round(average_rating, 12) DESC, rated_reviews DESC, model) AS rn
  FROM (SELECT brand, model, avg(rating) AS average_rating, count(*) AS rated_reviews
        FROM trailspace WHERE brand IS NOT NULL AND model IS NOT NULL AND rating IS NOT NULL
        GROUP BY brand, model))
WHERE rn = 1
"""

REVIEW_KEYWORD_SEARCH = """
SELECT src_row, brand, model, rating FROM trailspace
WHERE contains(lower(review_text), lower('stitching'))
"""

SHARED_MODELS_ACROSS_BRANDS = """
SELECT model, count(DISTINCT brand) AS brand_count, arg_min(brand, src_row) AS owner_brand,
       count(*) AS review_rows
FROM trailspace WHERE brand IS NOT NULL AND model IS NOT NULL
GROUP BY model HAVING count(DISTINCT brand) >= 2
"""

DEDUPE_GEAR_REVIEWS = """
SELECT * FROM trailspace WHERE src_row IN (
  SELECT min(src_row) FROM trailspace GROUP BY brand, model, rating, review_text)
"""

THREAD_SUMMARY = """
SELECT topic, count(*) AS post_rows, max(page_num) AS pages,
       count(CASE WHEN page_num = 1 AND post_num = 0 THEN 1 END) AS openers,
       coalesce(sum(likes), 0) AS total_likes
FROM review_forum WHERE topic IS NOT NULL GROUP BY topic
"""

TOP_LIKED_COMMENTS = with_tables(
    FORUM_CTES,
    """
SELECT c.comment_id, c.post_id, p.topic, c.likes
FROM (SELECT * FROM comments WHERE likes IS NOT NULL ORDER BY likes DESC, comment_id LIMIT 100) c
JOIN posts p ON c.post_id = p.post_id
""",
)

FORUM_POSTS_BY_MONTH = """
SELECT strftime(try_strptime(post_date, ['%b %d, %Y', '%Y-%m-%d %H:%M', '%b %d, %Y · %I:%M%p']), '%Y-%m')
         AS post_month,
       count(*) AS post_rows, coalesce(sum(likes), 0) AS total_likes
FROM review_forum GROUP BY 1
"""

MEMBER_JOIN_COHORTS = """
SELECT strftime(try_strptime(join_date, '%b %Y'), '%Y-%m') AS join_month,
       count(*) AS post_rows, avg(likes) AS average_likes
FROM review_forum GROUP BY 1
"""

ORPHAN_REPLIES = """
SELECT src_row, topic, page_num, post_num FROM review_forum f
WHERE post_num <> 0 AND (topic IS NULL OR topic NOT IN (
  SELECT topic FROM review_forum WHERE page_num = 1 AND post_num = 0 AND topic IS NOT NULL))
"""

DROPPED_PAGE_OPENERS = """
SELECT src_row, topic, page_num FROM review_forum WHERE post_num = 0 AND page_num IS DISTINCT FROM 1
"""

REPEATED_TOPIC_THREADS = """
SELECT o.topic, o.opener_count, o.first_src_row,
       (SELECT count(*) FROM review_forum r WHERE r.topic = o.topic AND r.post_num <> 0) AS reply_rows
FROM (SELECT topic, count(*) AS opener_count, min(src_row) AS first_src_row
      FROM review_forum WHERE page_num = 1 AND post_num = 0 AND topic IS NOT NULL
      GROUP BY topic HAVING count(*) >= 2) o
"""

DUPLICATE_FORUM_POSTS = """
SELECT min(src_row) AS keep_src_row, count(*) AS copies FROM review_forum
GROUP BY topic, page_num, post_num, review_text, join_date, post_date, likes
HAVING count(*) >= 2
"""

LOAD_ROUTE_EXPORT = with_tables(
    ROUTE_CTES,
    """
SELECT r.route_id, r.route_name, r.location_id, a.area_location, a.latitude, a.longitude,
       r.stars, r.route_type, r.rating, r.pitches, r.length, r.votes
FROM routes r JOIN areas a ON r.location_id = a.area_id
""",
)

LOAD_GEAR_EXPORT = with_tables(
    GEAR_CTES,
    """
SELECT r.review_id, r.gear_id, g.brand_id, b.brand_name, g.model, r.rating, r.review
FROM reviews r JOIN gear g ON r.gear_id = g.gear_id JOIN brands b ON g.brand_id = b.brand_id
""",
)

LOAD_FORUM_EXPORT = with_tables(
    FORUM_CTES,
    """
SELECT 'post' AS kind, post_id AS id, post_id, topic, post AS text, join_date, post_date, likes FROM posts
UNION ALL
SELECT 'comment', c.comment_id, c.post_id, p.topic, c.comment_text, c.join_date, c.post_date, c.likes
FROM comments c JOIN posts p ON c.post_id = p.post_id
""",
)

MP_ROUTES_ROWS = "SELECT * FROM mp_routes"
USERS_ROWS = "SELECT user_id, user_name, pswd, admin_flag FROM users"

NEARBY_AREAS = with_tables(
    ROUTE_CTES,
    """
SELECT area_id_a, area_id_b, distance_km FROM (
  SELECT a.area_id AS area_id_a, b.area_id AS area_id_b,
         2 * 6371.0 * asin(least(1.0, sqrt(
            pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
              * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
  FROM areas a JOIN areas b ON a.area_id < b.area_id
  WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
    AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL)
WHERE distance_km <= 1.0
""",
)

NORMALIZE_GEAR_CASE_INSENSITIVE = """
WITH r AS (SELECT src_row, brand, model, lower(strip_accents(brand)) AS bkey,
                  lower(strip_accents(model)) AS mkey
           FROM trailspace WHERE brand IS NOT NULL),
b AS (SELECT bkey, row_number() OVER (ORDER BY first_row) AS brand_id, brand_name
      FROM (SELECT bkey, min(src_row) AS first_row, arg_min(brand, src_row) AS brand_name FROM r GROUP BY bkey)),
g AS (SELECT row_number() OVER (ORDER BY first_row) AS gear_id, model, bkey
      FROM (SELECT mkey, min(src_row) AS first_row, arg_min(model, src_row) AS model,
                   arg_min(bkey, src_row) AS bkey FROM r GROUP BY mkey))
SELECT g.gear_id, b.brand_id, b.brand_name, g.model FROM g JOIN b ON g.bkey = b.bkey
"""

FIND_FIRST_ACCOUNT_NAME = """
SELECT user_id, user_name, admin_flag FROM users
WHERE user_name = (SELECT user_name FROM users ORDER BY user_id LIMIT 1)
ORDER BY user_id LIMIT 1
"""

HEAVY_TOPICS = """
SELECT topic, count(*) AS row_count_estimate FROM review_forum WHERE topic IS NOT NULL
GROUP BY topic
HAVING count(*) > 0.01 * (SELECT count(*) FROM review_forum WHERE topic IS NOT NULL)
"""

CLIMBING_QUESTIONS = with_tables(
    {**ROUTE_CTES, **GEAR_CTES, **FORUM_CTES},
    """
SELECT 1 AS question, 1 AS place, 'sport' AS label,
       avg(CASE WHEN contains(route_type, 'sport') THEN stars END) AS value FROM routes
UNION ALL SELECT 1, 2, 'trad', avg(CASE WHEN contains(route_type, 'trad') THEN stars END) FROM routes
UNION ALL
SELECT 2, CAST(row_number() OVER (ORDER BY round(avg_rating, 12) DESC NULLS LAST, brand_name ASC NULLS LAST) AS INT),
       brand_name, avg_rating
FROM (SELECT avg(r.rating) AS avg_rating, b.brand_name
      FROM reviews r JOIN gear g ON r.gear_id = g.gear_id JOIN brands b ON g.brand_id = b.brand_id
      GROUP BY b.brand_name ORDER BY round(avg_rating, 12) DESC NULLS LAST, brand_name ASC NULLS LAST LIMIT 75)
UNION ALL
SELECT 3, CAST(row_number() OVER (ORDER BY score, post_id) AS INT), topic, score
FROM (SELECT p.post_id, p.topic, CAST(p.likes AS DOUBLE) / c.n AS score
      FROM posts p JOIN (SELECT post_id, count(comment_id) AS n FROM comments GROUP BY post_id) c
        ON p.post_id = c.post_id
      WHERE p.likes <> 0 ORDER BY score, p.post_id LIMIT 500)
UNION ALL
SELECT 4, 1, 'american', avg(CASE WHEN NOT ends_with(a.area_location, 'international') THEN r.stars END)
FROM routes r JOIN areas a ON r.location_id = a.area_id
UNION ALL
SELECT 4, 2, 'international', avg(CASE WHEN contains(a.area_location, 'international') THEN r.stars END)
FROM routes r JOIN areas a ON r.location_id = a.area_id
UNION ALL
SELECT 5, 1, 'north', avg(CASE WHEN a.latitude > 0 THEN r.stars END) FROM routes r JOIN areas a ON r.location_id = a.area_id
UNION ALL
SELECT 5, 2, 'south', avg(CASE WHEN a.latitude < 0 THEN r.stars END) FROM routes r JOIN areas a ON r.location_id = a.area_id
UNION ALL
SELECT 6, CAST(row_number() OVER (ORDER BY round(average_stars, 12) DESC NULLS LAST, rating ASC NULLS LAST) AS INT),
       rating, average_stars
FROM (SELECT rating, avg(stars) AS average_stars FROM routes GROUP BY rating
      ORDER BY round(average_stars, 12) DESC NULLS LAST, rating ASC NULLS LAST LIMIT 10000)
""",
)

ROUTES_PASSING_CHECKS = """
SELECT * FROM mp_routes
WHERE stars IS NOT NULL AND pitches IS NOT NULL AND length IS NOT NULL AND votes IS NOT NULL
  AND location IS NOT NULL AND stars BETWEEN 0 AND 4
"""

AREA_VARIANT_PAIRS = with_tables(
    ROUTE_CTES,
    """
, k AS (SELECT area_id, area_location, latitude, longitude,
               lower(strip_accents(regexp_replace(trim(area_location), '\\s+', ' ', 'g'))) AS name
        FROM areas WHERE area_location IS NOT NULL)
SELECT a.area_id AS area_id_a, b.area_id AS area_id_b, a.area_location AS area_location_a,
       b.area_location AS area_location_b, d AS distance_km
FROM (SELECT a.area_id AS ia, b.area_id AS ib,
             2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS d
      FROM k a JOIN k b ON a.name = b.name AND a.area_id < b.area_id
      WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
        AND b.latitude IS NOT NULL AND b.longitude IS NOT NULL) p
JOIN k a ON a.area_id = p.ia JOIN k b ON b.area_id = p.ib
WHERE d <= 2.0
UNION ALL
SELECT h.hub, n.area_id, ha.area_location, n.area_location, NULL
FROM (SELECT name, min(area_id) AS hub FROM k WHERE latitude IS NULL OR longitude IS NULL GROUP BY name) h
JOIN k n ON n.name = h.name AND (n.latitude IS NULL OR n.longitude IS NULL) AND n.area_id <> h.hub
JOIN k ha ON ha.area_id = h.hub
""",
)
