"""Accounts without readable passwords."""

from __future__ import annotations

import hashlib
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.operators.spread import spread
from cragline.session import scratch_path
from cragline.sources.exports import read_export
from cragline.sources.tables import read_table, write_table

ROUNDS = 10_000


def password_hash(password: str, salt: str, rounds: int = ROUNDS) -> str:
    """PBKDF2 (HMAC-SHA-256) of the exact password; salt and result are hexadecimal."""
    return hashlib.pbkdf2_hmac("sha256", password.encode(), bytes.fromhex(salt), rounds).hex()


def hash_passwords(users: DataFrame, target: str, rounds: int = ROUNDS) -> DataFrame:
    """Store the table ``accounts`` below ``target`` and return it: every
    account with a random salt and the hash of its password in place of the
    password. Without a password both are null, and nobody can log in.

    Salts are drawn anew in each run, so the result is what was stored; a
    stopped run leaves no table, and an existing one is refused.
    """

    @F.pandas_udf("salt string, password_hash string")
    def hashed(passwords: pd.Series) -> pd.DataFrame:
        salts = [None if p is None else secrets.token_hex(16) for p in passwords]
        hashes = [None if p is None else password_hash(p, salt, rounds) for p, salt in zip(passwords, salts, strict=True)]
        return pd.DataFrame({"salt": salts, "password_hash": hashes}, dtype=object)

    secret = spread(users, "user_id").withColumn("secret", hashed.asNondeterministic()("pswd"))
    write_table(secret.select("user_id", "user_name", "admin_flag", "secret.*"), target, "accounts")
    return read_table(users.sparkSession, target, "accounts")


def hash_passwords_job(spark: SparkSession, folder: str) -> DataFrame:
    return hash_passwords(read_export(spark, folder, "users"), scratch_path(spark, "accounts"))
