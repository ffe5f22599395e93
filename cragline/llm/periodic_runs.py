"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
the same) that is long enough and that no neighbouring word extends. Runs are
read off a dictionary of basic factors: for every power of two, each stretch
of that many words gets a name, equal stretches the same one, made from the
names of its two halves. Where a stretch of ``m`` words occurs again ``q``
words later, and not sooner, with ``m / 2 < q <= m``, the text has period
``q`` there; neighbouring places with the same ``q`` form one run, whose ends
follow from the first and last of them. Every period belongs to one length
``m``, so no run is found twice.

Stretches that occur once in a text drop out at each step, which leaves
little to do beyond the first few lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragline.llm.text import rows_of, slices, span_hashes, text_bytes, word_spans

LEAST_WORDS = 24
LEAST_TIMES = 3


def runs_of(words: np.ndarray, first_word: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """``start, length, period`` of every run, by start, then period. Text
    ``i`` has ``words[first_word[i]:first_word[i + 1]]``; starts count through
    all texts, and no run crosses from one to the next."""
    sizes = np.diff(first_word)
    ends = np.repeat(first_word[1:], sizes)
    at, names = np.arange(len(words)), words
    found = [np.zeros((0, 3), np.int64)]
    m = 1
    while len(at) and m < 2 * max(1, int(sizes.max()) // least_times):
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        again = (name[1:] == name[:-1]) & (ends[place[1:]] == ends[place[:-1]])
        gap = np.diff(place)
        near = again & (gap <= m) & (2 * gap > m)
        found.append(_stretches(place[:-1][near], gap[near], m))

        # Names of twice the length, for stretches whose halves both recur.
        recurs = np.zeros(len(place), bool)
        recurs[:-1] |= again
        recurs[1:] |= again
        number = np.full(len(words), -1)
        number[place[recurs]] = np.cumsum(np.append(True, name[1:] != name[:-1]))[recurs]
        at = np.sort(place[recurs])
        at = at[at + 2 * m <= ends[at]]
        at = at[number[at + m] >= 0]
        names = number[at] * (len(words) + 1) + number[at + m]
        m *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_times * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _stretches(place: np.ndarray, period: np.ndarray, m: int) -> np.ndarray:
    """Runs from the places where ``m`` words occur again ``period`` later."""
    order = np.argsort(place)
    place, period = place[order], period[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (np.diff(period) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1 if len(place) else first
    return np.stack([place[first], place[last] - place[first] + m + period[first], period[first]], axis=1)


def _joined(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text joined by single spaces."""
    starts, ends = starts[kept], ends[kept]
    row = np.searchsorted(offsets, starts, "right")
    # The white space behind a word becomes the space before the next one.
    gap = ends[:-1][row[1:] == row[:-1]]
    taken = np.zeros(len(data) + 1, np.int8)
    taken[starts] += 1
    taken[ends] -= 1
    taken = np.cumsum(taken[:-1], dtype=np.int8).astype(bool)
    taken[gap] = True
    data = data.copy()
    data[gap] = 0x20
    at = np.concatenate(([0], np.cumsum(taken)))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(data[taken]))


def collapse_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``runs`` (an array of
    ``start, length, period``, in words from 0) and ``collapsed``, the text
    with the first period of every run only, its words joined by single spaces.

    Runs have at least ``least_words`` words and ``least_times`` periods. Words
    are separated by ASCII white space and compared exactly. A null or empty
    text has no runs and an empty ``collapsed``; repeated rows each give a row,
    an empty table none, and further columns are ignored, whatever their names.
    """

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                data, offsets = text_bytes(part.column(1))
                starts, ends = word_spans(data, offsets)
                n = rows_of(starts, offsets)
                first_word = np.concatenate(([0], np.cumsum(n)))
                runs = runs_of(span_hashes(data, starts, ends), first_word, least_words, least_times)
                repeats = np.zeros(len(starts) + 1, np.int64)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
                collapsed = _joined(data, offsets, starts, ends, np.cumsum(repeats[:-1]) == 0)
                lists = np.searchsorted(runs[:, 0], first_word).astype(np.int32)
                row = np.searchsorted(first_word, runs[:, 0], "right") - 1
                columns = [runs[:, 0] - first_word[row], runs[:, 1], runs[:, 2]]
                runs_column = pa.ListArray.from_arrays(lists, pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n), runs_column, collapsed], names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: the number of runs, the run
    with most periods (``start``, ``length``, ``period`` and its length in
    thousandths of a period; ties go to the first start, then the shortest
    period) and digests of all runs and of the collapsed text."""
    # The quotient of two word counts is exact enough to tell any two apart.
    strongest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("times"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return collapsed.withColumn("_best", strongest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col(f"_best.{c}").alias(c) for c in ("start", "length", "period")],
        F.floor(F.col("_best.length") * 1000 / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
