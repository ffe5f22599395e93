"""Streaming jobs over exports arriving as Parquet files.

* ``register_signups_stream``  -- accept sign-ups as they arrive;
* ``load_forum_stream``        -- build posts and comments as rows arrive,
  holding replies until their thread's opener shows up;
* ``dedupe_routes_stream``     -- keep the first scrape of each route,
  remembering every route ever kept;
* ``brand_ratings_stream``     -- running review count and mean per brand;
* ``signups_per_day_stream``   -- running request count per calendar day;
* ``failed_logins_stream``     -- failed log-ins per name and ten-minute window.

Each ``start_*`` function returns the running ``StreamingQuery``; each
``*_result`` function reads the final table from the job's target folder.
Running counters have no watermark on purpose: rows count however late they
arrive, so state grows with the number of keys (brands, days, name-windows);
the RocksDB state store keeps it on local disk rather than on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cragline.functions.numeric import exact_ratio, exact_sum
from cragline.operators.first import first_row_per_key
from cragline.plans.loads import load_forum_increment, register_signups, written_forum_rows, ACCOUNT_SCHEMA
from cragline.plans.route_reports import ROUTE_VALUE_COLUMNS
from cragline.schemas import EXPORTS
from cragline.sources.tables import append_batch, read_batches

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def export_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of export ``name`` arriving in ``path``."""
    reader = spark.readStream.schema(EXPORTS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(df: DataFrame, handler, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- sign-ups -------------------------------------------------------------------


def register_signups_stream(
    signups: DataFrame, users: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Register each micro-batch of sign-ups against the accounts so far.

    A request is checked against ``users`` and every name accepted in earlier
    batches; batch ``n`` appends its accepted accounts as batch ``n`` of the
    accounts table, so a replayed batch appends nothing new.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        register_signups(users, batch, target, batch_id=batch_id)

    return _run(signups, handle, checkpoint, available_now)


def registered_accounts(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, "accounts_added", ACCOUNT_SCHEMA)


# --- forum ----------------------------------------------------------------------


def load_forum_stream(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load posts and comments batch by batch (see ``load_forum_increment``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_forum_increment(batch, target, batch_id)

    return _run(rows, handle, checkpoint, available_now)


def forum_stream_result(spark: SparkSession, target: str) -> DataFrame:
    return written_forum_rows(spark, target)


# --- route dedupe -----------------------------------------------------------------

KEPT_ROUTES = (
    "src_row bigint, route_name string, location string, stars double, route_type string, "
    "rating string, pitches int, length double, latitude double, longitude double, "
    "route_description string, votes int, row_key string"
)


def route_fingerprint() -> F.Column:
    """SHA-256 of every column but src_row, as canonical JSON.

    Nulls stay distinct from values, text is escaped, and -0.0 is folded
    into 0.0 so the fingerprint agrees with grouping equality. Two rows are
    treated as copies when their fingerprints are equal (a collision of
    SHA-256 is not a practical concern).
    """
    doubles = {"stars", "length", "latitude", "longitude"}
    cols = [(F.col(c) + F.lit(0.0)).alias(c) if c in doubles else F.col(c) for c in ROUTE_VALUE_COLUMNS]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def dedupe_routes_stream(routes: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each route whose copy was never kept before.

    Within a batch the earliest copy wins; across batches the kept table is
    the memory of seen routes. Each batch reads only the fingerprint column
    of that table (an anti-join on it), not the stored rows themselves.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_row_per_key(batch, ROUTE_VALUE_COLUMNS, "src_row").withColumn("row_key", route_fingerprint())
        seen = read_batches(spark, target, "routes_kept", KEPT_ROUTES, before=batch_id).select("row_key")
        fresh = firsts.join(seen, "row_key", "left_anti")
        append_batch(fresh.select(*[c.split(" ")[0] for c in KEPT_ROUTES.split(", ")]), target, "routes_kept", batch_id)

    return _run(routes, handle, checkpoint, available_now)


def kept_routes(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target, "routes_kept", KEPT_ROUTES).drop("row_key")


# --- running counters ---------------------------------------------------------------


def _latest(spark: SparkSession, target: str, name: str, schema: str, keys: list[str], values: list[str]) -> DataFrame:
    """Last published row per key over all batches of an update-mode sink."""
    rows = read_batches(spark, target, name, schema)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _publish(name: str, target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), target, name, batch_id)

    return handle


BRAND_RATINGS = "brand string, reviews bigint, rating_sum decimal(38,18), batch_id bigint"


def brand_ratings_stream(reviews: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per brand: rows with a rating and their sum, republished on change."""
    _use_rocksdb(reviews.sparkSession)
    counts = (
        reviews.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count("rating").alias("reviews"), exact_sum(F.col("rating")).alias("rating_sum"))
    )
    return _run(counts, _publish("brand_ratings", target), checkpoint, available_now, "update")


def brand_ratings_result(spark: SparkSession, target: str) -> DataFrame:
    latest = _latest(spark, target, "brand_ratings", BRAND_RATINGS, ["brand"], ["reviews", "rating_sum"])
    return latest.select(
        "brand", "reviews", exact_ratio(F.col("rating_sum"), F.col("reviews")).alias("average_rating")
    )


DAY_COUNTS = "request_day date, requests bigint, batch_id bigint"


def signups_per_day_stream(signups: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Requests per calendar day of requested_at, however late they arrive."""
    _use_rocksdb(signups.sparkSession)
    counts = (
        signups.where(F.col("requested_at").isNotNull())
        .groupBy(F.to_date("requested_at").alias("request_day"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return _run(counts, _publish("signups_per_day", target), checkpoint, available_now, "update")


def signups_per_day_result(spark: SparkSession, target: str) -> DataFrame:
    return _latest(spark, target, "signups_per_day", DAY_COUNTS, ["request_day"], ["requests"])


FAILED_LOGINS = "user_name string, window_start timestamp_ntz, failures bigint, batch_id bigint"


def failed_logins_stream(
    logins: DataFrame, users: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Failed attempts per typed name in ten-minute windows.

    Each attempt is checked against the accounts (a stream-static join with
    accounts reduced to one row per name and password); failures are counted
    per (name, window) with windows aligned to whole ten minutes.
    """
    _use_rocksdb(logins.sparkSession)
    accounts = (
        users.where(F.col("user_name").isNotNull() & F.col("pswd").isNotNull())
        .groupBy("user_name", "pswd")
        .agg(F.min("user_id").alias("user_id"))
    )
    checked = logins.join(accounts, ["user_name", "pswd"], "left")
    failures = checked.where(F.col("user_id").isNull() & F.col("user_name").isNotNull())
    counts = failures.groupBy("user_name", F.window("attempted_at", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    published = counts.select("user_name", F.col("w.start").alias("window_start"), "failures")
    return _run(published, _publish("failed_logins", target), checkpoint, available_now, "update")


def failed_logins_result(spark: SparkSession, target: str) -> DataFrame:
    return _latest(spark, target, "failed_logins", FAILED_LOGINS, ["user_name", "window_start"], ["failures"])
