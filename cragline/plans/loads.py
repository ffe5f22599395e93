"""Loading jobs: exports in, stored clean tables out.

* ``load_route_export``  writes ``areas`` and ``routes``;
* ``load_valid_routes``  does so for the rows that pass the route checks and
  sets the others aside with their reasons;
* ``load_gear_export``   writes ``brands``, ``gear`` and ``reviews``, and can
  be restarted after a stop (``mode='resume'``) without losing or repeating
  a row;
* ``load_forum_increment`` loads forum rows batch by batch (used for a whole
  export, for two-run incremental loads and by the streaming loader);
* ``register_signups``   appends accepted sign-ups to the accounts table.

Each job returns what it wrote, read back from storage, which also cuts the
lineage of the id computations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.operators.ids import assign_ids
from cragline.plans.accounts import register_users
from cragline.plans.normalize import (
    first_post_per_topic,
    normalize_areas,
    normalize_brands,
    normalize_gear,
    normalize_reviews,
    normalize_routes,
    opener_condition,
    repeated_areas,
    reply_rows,
    with_ids,
)
from cragline.plans.route_reports import split_route_export
from cragline.schemas import EXPORTS
from cragline.session import scratch_path
from cragline.sources.csv_files import read_csv, write_csv
from cragline.sources.exports import read_export
from cragline.sources.jdbc import append_jdbc, read_jdbc
from cragline.sources.tables import (
    append_batch,
    completed_batches,
    read_batch,
    read_batches,
    read_table,
    store_scratch,
    write_table,
    table_exists,
)

# --- routes -----------------------------------------------------------------


def load_route_export(mp_routes: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write areas and routes; return each written route with its area.

    Routes are linked to the stored areas, so the area ids are computed once.
    """
    spark = mp_routes.sparkSession
    write_table(normalize_areas(mp_routes), target, "areas", mode)
    write_table(normalize_routes(mp_routes, read_table(spark, target, "areas")), target, "routes", mode)
    return written_routes(spark, target)


def load_valid_routes(mp_routes: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Load the rows that pass every route check; write the others, once per
    reason, to the table ``quarantined_routes`` beside the loaded ones."""
    valid, failed = split_route_export(mp_routes)
    write_table(failed, target, "quarantined_routes", mode)
    return load_route_export(valid, target, mode)


def validate_and_load_routes(mp_routes: DataFrame, target: str) -> DataFrame:
    """Load the valid rows, set the others aside and return why each of these
    fails: one (src_row, reason) per failed check."""
    load_valid_routes(mp_routes, target)
    return read_table(mp_routes.sparkSession, target, "quarantined_routes").select("src_row", "reason")


def written_routes(spark: SparkSession, target: str) -> DataFrame:
    """Each stored route with its area.

    A location with several areas multiplies its routes. Its few areas are
    looked up apart, so the multiplied rows need not move.
    """
    areas = read_table(spark, target, "areas")
    routes = read_table(spark, target, "routes").drop("route_description")
    places = areas.groupBy("area_location").agg(F.min("area_id").alias("first_area"), F.count(F.lit(1)).alias("areas"))
    several = store_scratch(repeated_areas(areas, places).select(areas.columns), "repeated-areas")
    linked = routes["location_id"] == F.col("area_id")
    multiplied = routes.join(several, linked)
    others = routes.join(several, linked, "left_anti").join(areas, linked)
    return multiplied.unionByName(others).select(
        "route_id", "route_name", "location_id", "area_location", "latitude", "longitude",
        "stars", "route_type", "rating", "pitches", "length", "votes",
    )


# --- gear -------------------------------------------------------------------


def load_gear_export(trailspace: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write brands, gear and reviews; return each review with its owner.

    With ``mode='resume'`` a load that was stopped part-way is completed:
    tables already committed are kept (ids are deterministic, so they equal
    what this run would write) and only missing tables are written.
    """
    spark = trailspace.sparkSession
    write_table(normalize_brands(trailspace), target, "brands", mode)
    # Later tables are derived from the stored ones, so a resumed load
    # links to exactly the ids already committed.
    stored_brands = read_table(spark, target, "brands")
    write_table(normalize_gear(trailspace, stored_brands), target, "gear", mode)
    stored_gear = read_table(spark, target, "gear")
    write_table(normalize_reviews(trailspace, stored_gear), target, "reviews", mode)
    return written_reviews(spark, target)


def written_reviews(spark: SparkSession, target: str) -> DataFrame:
    brands = read_table(spark, target, "brands")
    gear = read_table(spark, target, "gear")
    reviews = read_table(spark, target, "reviews")
    return (
        reviews.join(gear, "gear_id")
        .join(brands, "brand_id")
        .select("review_id", "gear_id", "brand_id", "brand_name", "model", "rating", "review")
    )


# --- forum ------------------------------------------------------------------

STORED_POSTS = (
    "post_id bigint, src_row bigint, topic string, post string, join_date string, "
    "post_date string, likes int"
)
STORED_COMMENTS = (
    "src_row bigint, post_id bigint, comment_text string, join_date string, post_date string, likes int"
)
# First post of each thread title, one row per title.
STORED_TOPICS = "topic string, post_id bigint"
# Replies that had no opener for their title when they arrived.
STORED_HELD = "src_row bigint, topic string, review_text string, join_date string, post_date string, likes int"
STORED_IDS = "src_row bigint, comment_id bigint"
# One row per finished batch: the next free post id. Written last, so it
# also marks the batch as complete.
STORED_PROGRESS = "batch_id bigint, next_post_id bigint"


def forum_folder(spark: SparkSession, target: str) -> str:
    """Where the current forum tables lie: the folder of the last load that
    replaced them, or else ``target`` itself."""
    return read_table(spark, target, "current").first()[0] if table_exists(spark, target, "current") else target


def load_forum_increment(rows: DataFrame, target: str, batch_id: int) -> None:
    """Load one batch of forum rows on top of the batches stored before it.

    Rows must come in read order: every src_row of this batch is larger than
    those of earlier batches. Openers become posts with ids continuing after
    the stored ones. A reply becomes a comment of the first post with its
    title, either at once or, if no opener of that title has arrived yet, in
    the batch where the first one does; until then it waits in the held
    table. Each batch reads only the small per-title table, the held replies
    and the last progress row, never all stored posts or comments, so its
    cost follows the batch rather than the history. Every table gets one
    folder per batch and a replayed batch skips folders already committed.
    """
    spark = rows.sparkSession
    target = forum_folder(spark, target)
    progress = read_batches(spark, target, "progress", STORED_PROGRESS, before=batch_id)
    next_id = progress.select(F.coalesce(F.max("next_post_id"), F.lit(1))).scalar()
    known = read_batches(spark, target, "topics", STORED_TOPICS, before=batch_id)
    held = read_batches(spark, target, "held", STORED_HELD, before=batch_id)

    openers = rows.where(opener_condition())
    new_posts = openers.join(assign_ids(openers.select("src_row"), "post_id", ["src_row"], start=next_id), "src_row").select(
        "post_id", "src_row", "topic", F.col("review_text").alias("post"), "join_date", "post_date", "likes"
    )
    append_batch(new_posts, target, "posts", batch_id)
    stored_new = read_batch(spark, target, "posts", STORED_POSTS, batch_id)

    first_now = first_post_per_topic(stored_new).join(known.select("topic"), "topic", "left_anti")
    append_batch(first_now.select("topic", "post_id"), target, "topics", batch_id)
    firsts = known.unionByName(read_batch(spark, target, "topics", STORED_TOPICS, batch_id))

    new_replies = reply_rows(rows).select("src_row", "topic", "review_text", "join_date", "post_date", "likes")
    waiting = new_replies.where(F.col("topic").isNotNull()).join(firsts, "topic", "left_anti")
    append_batch(waiting, target, "held", batch_id)

    matched_new = new_replies.join(firsts, "topic")
    matched_held = held.join(first_now, "topic")
    comments = matched_new.unionByName(matched_held).select(
        "src_row", "post_id", F.col("review_text").alias("comment_text"), "join_date", "post_date", "likes"
    )
    append_batch(comments, target, "comments", batch_id)

    done = stored_new.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.coalesce(F.max("post_id") + 1, F.lit(next_id)).cast("bigint").alias("next_post_id"),
    )
    append_batch(done, target, "progress", batch_id)


def forum_store_tables(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame]:
    """Posts and comments as stored, with comment ids dense in read order.

    A later batch may attach a reply that has waited for its opener and so
    renumber the comments after it. Ids stored after the last batch are used as
    they are; otherwise the comments are numbered here.
    """
    target = forum_folder(spark, target)
    posts = read_batches(spark, target, "posts", STORED_POSTS)
    comments = read_batches(spark, target, "comments", STORED_COMMENTS)
    last = completed_batches(spark, target, "progress")[-1:]
    if last and last == completed_batches(spark, target, "comment_ids")[-1:]:
        return posts, comments.join(read_batch(spark, target, "comment_ids", STORED_IDS, last[0]), "src_row")
    return posts, with_ids(comments, comments.select("src_row"), "comment_id", ["src_row"])


def store_comment_ids(spark: SparkSession, target: str) -> None:
    """Number all comments stored so far and keep their ids."""
    folder = forum_folder(spark, target)
    ids = forum_store_tables(spark, target)[1].select("src_row", "comment_id")
    append_batch(ids, folder, "comment_ids", completed_batches(spark, folder, "progress")[-1])


def written_forum_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every stored post and comment as one table (kind 'post' or 'comment')."""
    posts, comments = forum_store_tables(spark, target)
    post_rows = posts.select(
        F.lit("post").alias("kind"), F.col("post_id").alias("id"), "post_id", "topic",
        F.col("post").alias("text"), "join_date", "post_date", "likes",
    )
    comment_rows = comments.join(posts.select("post_id", "topic"), "post_id").select(
        F.lit("comment").alias("kind"), F.col("comment_id").alias("id"), "post_id", "topic",
        F.col("comment_text").alias("text"), "join_date", "post_date", "likes",
    )
    return post_rows.unionByName(comment_rows)


def next_forum_batch(spark: SparkSession, target: str) -> int:
    done = completed_batches(spark, forum_folder(spark, target), "progress")
    return done[-1] + 1 if done else 0


def load_forum_export(review_forum: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Load a whole forum export as one batch. Existing tables are refused
    (``errorifexists``) or replaced (``overwrite``): the new ones are written
    beside them and become current once they are complete."""
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = review_forum.sparkSession
    exists = next_forum_batch(spark, target) > 0
    if exists and mode == "errorifexists":
        raise FileExistsError(f"forum tables already exist in {target}")
    if exists:
        folder = f"{target}/load-{uuid.uuid4().hex[:12]}"
        load_forum_increment(review_forum, folder, 0)
        write_table(spark.createDataFrame([(folder,)], "folder string"), target, "current", "overwrite")
    else:
        load_forum_increment(review_forum, target, 0)
    store_comment_ids(spark, target)
    return written_forum_rows(spark, target)


def load_forum_in_runs(review_forum: DataFrame, target: str, split_src_row: int) -> DataFrame:
    """Load rows up to ``split_src_row`` in one run, the rest in a second run
    that resumes from the stored tables of the first."""
    spark = review_forum.sparkSession
    load_forum_increment(review_forum.where(F.col("src_row") <= split_src_row), target, next_forum_batch(spark, target))
    load_forum_increment(review_forum.where(F.col("src_row") > split_src_row), target, next_forum_batch(spark, target))
    return written_forum_rows(spark, target)


# --- accounts ---------------------------------------------------------------

ACCOUNT_SCHEMA = "user_id bigint, user_name string, pswd string, admin_flag boolean"


def accounts_with_added(users: DataFrame, target: str) -> DataFrame:
    added = read_batches(users.sparkSession, target, "accounts_added", ACCOUNT_SCHEMA)
    return users.select("user_id", "user_name", "pswd", "admin_flag").unionByName(added)


def register_signups(users: DataFrame, signups: DataFrame, target: str, batch_id: int | None = None) -> DataFrame:
    """Accept free names from ``signups`` and append them to the accounts.

    The accounts are ``users`` plus every batch appended before under
    ``target``; a rerun over the same requests finds every name taken and
    appends nothing. Returns the accepted rows of this run.
    """
    spark = users.sparkSession
    if batch_id is None:
        done = completed_batches(spark, target, "accounts_added")
        batch_id = done[-1] + 1 if done else 0
    before = read_batches(spark, target, "accounts_added", ACCOUNT_SCHEMA, before=batch_id)
    accounts = users.select("user_id", "user_name", "pswd", "admin_flag").unionByName(before)
    accepted = register_users(accounts, signups)
    append_batch(accepted, target, "accounts_added", batch_id)
    return read_batches(spark, target, "accounts_added", ACCOUNT_SCHEMA).where(
        F.col("user_id") > accounts.select(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    )


# --- jobs over a folder of exports --------------------------------------------


def load_route_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_route_export(read_export(spark, folder, "mp_routes"), scratch_path(spark, "routes"))


def load_valid_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_valid_routes(read_export(spark, folder, "mp_routes"), scratch_path(spark, "valid-routes"))


def validate_route_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_and_load_routes(read_export(spark, folder, "mp_routes"), scratch_path(spark, "checked-routes"))


def load_gear_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_gear_export(read_export(spark, folder, "trailspace"), scratch_path(spark, "gear"))


def load_forum_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_forum_export(read_export(spark, folder, "review_forum"), scratch_path(spark, "forum"))


def incremental_forum_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs split at the median src_row of the export."""
    forum = read_export(spark, folder, "review_forum")
    # Any split point gives the same final tables; an approximate median
    # keeps the aggregation buffer small.
    median = forum.select(F.percentile_approx("src_row", 0.5, 10000)).first()[0]
    target = scratch_path(spark, "forum-runs")
    if median is None:  # an empty export: one run loads nothing
        return load_forum_export(forum, target)
    return load_forum_in_runs(forum, target, int(median))


def register_signups_job(spark: SparkSession, folder: str) -> DataFrame:
    return register_signups(
        read_export(spark, folder, "users"), read_export(spark, folder, "signups"), scratch_path(spark, "accounts")
    )


def csv_export_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the route export as CSV and read it back with its schema."""
    path = scratch_path(spark, "routes-csv")
    write_csv(read_export(spark, folder, "mp_routes"), path)
    return read_csv(spark, path, EXPORTS["mp_routes"])


def jdbc_table_roundtrip_job(
    spark: SparkSession,
    folder: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    num_partitions: int = 4,
) -> DataFrame:
    """Append the accounts table over JDBC, then read it back in ranges of
    user_id. Without ``url`` an in-memory embedded Derby database private to
    this process is used (no server); ``properties`` carry the credentials."""
    import uuid

    if url is None:
        url = f"jdbc:derby:memory:cragline_{uuid.uuid4().hex[:12]};create=true"
    props = dict(properties or {})
    if url.startswith("jdbc:derby:"):
        props.setdefault("driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
    users = read_export(spark, folder, "users")
    append_jdbc(users, url, "accounts", props)
    back = read_jdbc(spark, url, "accounts", props, partition_column="user_id", num_partitions=num_partitions)
    return back.select("user_id", "user_name", "pswd", "admin_flag")
