"""Account table work behind sign-up and log-in, on whole tables.

Names and passwords are always compared as data (column equality with bound
literals or joins), never spliced into SQL text, so a name such as
``x" OR "1"="1`` only ever matches an account with that literal name.
Passwords are read for matching but never returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.operators.first import first_by
from cragline.operators.ids import assign_ids
from cragline.sources.exports import read_export

ACCOUNT_COLUMNS = ["user_id", "user_name", "admin_flag"]


def find_user(users: DataFrame, name: str, password: str | None = None) -> DataFrame:
    """At most one account: exact name (and password when given), lowest id."""
    return _find_user_by(users, F.col("user_name") == F.lit(name), password)


def accepted_signups(users: DataFrame, signups: DataFrame) -> DataFrame:
    """The first request for each free, non-null name (no ids yet)."""
    requests = signups.where(F.col("user_name").isNotNull())
    free = requests.join(
        users.where(F.col("user_name").isNotNull()).select("user_name").distinct(),
        "user_name",
        "left_anti",
    )
    return first_by(free, ["user_name"], "src_row", ["pswd"])


def next_user_id(users: DataFrame) -> F.Column:
    """Largest existing user_id plus one (1 for no accounts), as a scalar
    subquery evaluated once per query."""
    return users.select(F.coalesce(F.max("user_id"), F.lit(0)) + 1).scalar()


def register_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """New accounts for accepted sign-up requests, as non-administrators.

    A request is accepted when its name is taken by no account (exact text,
    so 'Ada' is free when 'ada' is taken) and by no earlier request. Ids
    continue after the largest existing id, in request order.
    """
    accepted = accepted_signups(users, signups)
    numbered = assign_ids(accepted, "user_id", ["src_row"], start=next_user_id(users))
    return numbered.select(
        "user_id", "user_name", "pswd", F.lit(False).alias("admin_flag")
    )


def verify_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """One row per attempt: success, the smallest matching account and its flag.

    Accounts are first reduced to one row per (name, password), so each
    attempt joins at most one row.
    """
    accounts = (
        users.where(F.col("user_name").isNotNull() & F.col("pswd").isNotNull())
        .groupBy("user_name", "pswd")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min_by("admin_flag", "user_id").alias("admin_flag"),
        )
    )
    joined = logins.select("attempt_id", "user_name", "pswd").join(
        accounts, ["user_name", "pswd"], "left"
    )
    return joined.select(
        "attempt_id",
        F.col("user_id").isNotNull().alias("success"),
        "user_id",
        "admin_flag",
    )


def duplicate_user_names(users: DataFrame) -> DataFrame:
    """Names held by several accounts once letter case is ignored."""
    return (
        users.where(F.col("user_name").isNotNull())
        .groupBy(F.lower("user_name").alias("folded_name"))
        .agg(F.count(F.lit(1)).alias("account_count"), F.min("user_id").alias("min_user_id"))
        .where(F.col("account_count") >= 2)
    )


def find_user_job(
    spark: SparkSession, folder: str, name: str | None = None, password: str | None = None
) -> DataFrame:
    """Look up ``name``; without a name, the name of the lowest-id account."""
    users = read_export(spark, folder, "users")
    if name is None:
        first_name = users.orderBy("user_id").limit(1).select("user_name").scalar()
        return _find_user_by(users, F.col("user_name") == first_name, password)
    return find_user(users, name, password)


def _find_user_by(users: DataFrame, name_test: F.Column, password: str | None) -> DataFrame:
    cond = name_test
    if password is not None:
        cond = cond & (F.col("pswd") == F.lit(password))
    return users.where(cond).orderBy("user_id").limit(1).select(*ACCOUNT_COLUMNS)


def register_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return register_users(read_export(spark, folder, "users"), read_export(spark, folder, "signups"))


def verify_logins_job(spark: SparkSession, folder: str) -> DataFrame:
    return verify_logins(read_export(spark, folder, "logins"), read_export(spark, folder, "users"))


def duplicate_user_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_user_names(read_export(spark, folder, "users"))
