"""Quality rules: a table of thresholds over cheap text measures.

The measures are column expressions (no user functions), and the table
compiles into one projection: a text passes when every measure lies within
its rule's bounds. Words are runs of anything but ASCII white space; a text
that is null counts as one without words.

The stop-word rule knows English, German, French and Spanish. Texts in other
languages mostly fail it from 15 words on; give ``rules`` without it for them.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.session import scratch_path

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Very common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as by this are or from at an "
    "der die das und den von zu mit im des ist ein eine nicht für auf als dem "
    "le la les de et un une du en est que qui dans pour au sur pas par avec "
    "el los las y del se lo con no su una al es"
).split()


class Rule(NamedTuple):
    """A measure and the smallest and largest value a good text may have."""

    measure: str
    least: float | None = None
    most: float | None = None


#: A text failing one of these is rejected whatever the others say.
BASE_RULES = (
    Rule("n_words", least=10),
    Rule("repeated_word_ratio", most=0.2),
)
RULES = (
    Rule("mean_word_length", least=1.5, most=40),
    Rule("symbols_per_word", most=0.1),
    Rule("exclamations_per_word", most=0.2),
    Rule("stop_word_ratio", least=0.035),
    Rule("echoed_word_ratio", most=0.3),
    Rule("repeated_line_ratio", most=0.5),
)


def _count(pattern: str) -> Column:
    return F.regexp_count(F.col("_text"), F.lit(pattern)).cast("long")


def _without_white_space(text: Column) -> Column:
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE, text)


def measure_texts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with one row of measures per text.

    ``n_repeat_words`` counts the words standing in a five-word window that
    the text holds more than once. Windows are compared by a 64-bit hash and
    sorted within the text, so a long text costs n log n.
    """
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE))
    words = docs.select(*keep, trimmed.alias("_text"), F.coalesce(F.col(text), F.lit("")).alias("_whole")).select(
        "*", F.when(F.col("_text") != "", F.split("_text", r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("_words")
    )
    word = F.col("_words")
    window = lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(WINDOW)])
    starts = F.sequence(F.lit(0), F.size(word) - WINDOW)
    hashed = words.select(
        "*",
        F.when(F.size(word) >= WINDOW, F.transform(starts, window)).otherwise(F.array().cast("array<bigint>")).alias("_windows"),
        # Lines are equal with their white space, also at the ends of the text.
        F.filter(F.split("_whole", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    windows = F.col("_windows")
    # Only a text with a repeated window has its windows sorted.
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    ordered = hashed.select("*", F.when(repeated, placed).alias("_sorted"))
    s = F.col("_sorted")
    twin = lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])
    at = F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["at"]))
    covered = F.aggregate(
        at,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, x: F.struct((a["n"] + F.least(F.lit(WINDOW), x - a["last"])).alias("n"), x.alias("last")),
        lambda a: a["n"],
    )
    return ordered.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(_without_white_space(F.col("_text"))).cast("long").alias("word_chars"),
        _count(SYMBOLS).alias("n_symbols"),
        _count("!").alias("n_exclamations"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter(word, lambda w, i: w.eqNullSafe(F.get(word, i - 1)))).cast("long").alias("n_echoed_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _ratios() -> dict[str, Column]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "repeated_word_ratio": share("n_repeat_words", "n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "exclamations_per_word": share("n_exclamations", "n_words"),
        # Half a word more, as a short text may well hold none.
        "stop_word_ratio": (F.col("n_stop_words") + 0.5) / F.greatest("n_words", F.lit(1)),
        "echoed_word_ratio": share("n_echoed_words", "n_words"),
        "repeated_line_ratio": share("n_dup_lines", "n_lines"),
    }


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition over the columns of ``measure_texts``: all rules hold."""
    ratios = _ratios()
    tests = [ratios[r.measure] >= r.least for r in rules if r.least is not None]
    tests += [ratios[r.measure] <= r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def judge_texts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of every text, ``base_failed`` and ``kept``."""
    measured = measure_texts(docs, text, keep)
    return measured.select("*", (~passes(BASE_RULES)).alias("base_failed"), passes(BASE_RULES + rules).alias("kept"))


def stored(measured: DataFrame) -> DataFrame:
    """Measures of texts, written once with all their columns. A filter or a
    narrower choice of columns right on top of them would let Spark work the
    words out again inside every expression over them."""
    path = scratch_path(measured.sparkSession, "text-measures")
    measured.write.parquet(path)
    return measured.sparkSession.read.parquet(path)


def keep_good_texts(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text passes, with the columns they came with (of any
    name: the row travels as one struct)."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_source_text"))
    return stored(judge_texts(rows, "_source_text", ("_row",), rules)).where("kept").select("_row.*")


def judge_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with the counts behind it."""
    return stored(judge_texts(spark.read.parquet(f"{folder}/documents.parquet")))
