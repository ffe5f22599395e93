"""Declared schemas of the raw exports and of the clean tables.

Exports are always read with these schemas, never with type inference, so a
grade such as ``5.10`` stays text and cannot turn into the number 5.1.
"""

from __future__ import annotations

from pyspark.sql import types as T

MP_ROUTES = T.StructType(
    [
        T.StructField("src_row", T.LongType(), False),
        T.StructField("route_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("route_type", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("pitches", T.IntegerType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("route_description", T.StringType()),
        T.StructField("votes", T.IntegerType()),
    ]
)

TRAILSPACE = T.StructType(
    [
        T.StructField("src_row", T.LongType(), False),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_text", T.StringType()),
    ]
)

REVIEW_FORUM = T.StructType(
    [
        T.StructField("src_row", T.LongType(), False),
        T.StructField("topic", T.StringType()),
        T.StructField("page_num", T.IntegerType()),
        T.StructField("post_num", T.IntegerType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("join_date", T.StringType()),
        T.StructField("post_date", T.StringType()),
        T.StructField("likes", T.IntegerType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), False),
        T.StructField("user_name", T.StringType()),
        T.StructField("pswd", T.StringType()),
        T.StructField("admin_flag", T.BooleanType()),
    ]
)

SIGNUPS = T.StructType(
    [
        T.StructField("src_row", T.LongType(), False),
        T.StructField("user_name", T.StringType()),
        T.StructField("pswd", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

LOGINS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType(), False),
        T.StructField("user_name", T.StringType()),
        T.StructField("pswd", T.StringType()),
        T.StructField("attempted_at", T.TimestampNTZType(), False),
    ]
)

EXPORTS = {
    "mp_routes": MP_ROUTES,
    "trailspace": TRAILSPACE,
    "review_forum": REVIEW_FORUM,
    "users": USERS,
    "signups": SIGNUPS,
    "logins": LOGINS,
}

# Clean tables written by the loads.
AREAS = "area_id bigint, area_location string, latitude double, longitude double"
ROUTES = (
    "route_id bigint, route_name string, location_id bigint, stars double, "
    "route_type string, rating string, pitches int, length double, "
    "route_description string, votes int"
)
BRANDS = "brand_id bigint, brand_name string"
GEAR = "gear_id bigint, brand_id bigint, model string"
REVIEWS = "review_id bigint, gear_id bigint, rating double, review string"
POSTS = (
    "post_id bigint, topic string, post string, join_date string, "
    "post_date string, likes int"
)
COMMENTS = (
    "comment_id bigint, post_id bigint, comment_text string, join_date string, "
    "post_date string, likes int"
)
