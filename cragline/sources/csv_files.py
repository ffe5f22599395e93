"""The route export as CSV files: written and read with a declared schema.

Fields are quoted where needed with quotes doubled, embedded newlines are
kept inside quotes, a null is an empty unquoted field and an empty string a
quoted one. Reading never guesses types (a grade ``5.10`` stays text), and a
malformed number fails the read instead of turning into null. Leading and
trailing spaces are kept on both sides, since they are part of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with ``schema``; multi-line records, fail on bad values."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        # An unquoted empty field reads as this marker and then as null,
        # while a quoted empty field stays an empty string.
        .option("nullValue", NULL_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
