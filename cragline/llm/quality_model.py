"""A quality classifier made of rules: conjunctions weighted by a lasso.

Small decision trees, each grown on its own draw of the labelled sample, give
their paths as rules (``n_words > 30 and symbols_per_word <= 0.1``). An
L1-penalised logistic regression keeps the few that matter. The result is
one column expression over text statistics, so scoring runs in Spark without
user functions. Only the bounded sample of labelled rows is brought together
for fitting.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.llm.quality_rules import measure_texts, stored

#: At most so many labelled texts are used for fitting.
SAMPLE = 10_000
TREES, DEPTH, LEAST_LEAF = 24, 3, 20
PENALTY = 0.002
GOOD = 0.7


class Test(NamedTuple):
    """One condition: a statistic above (or not above) a threshold."""

    name: str
    above: bool
    threshold: float


def statistics() -> dict[str, Column]:
    """What the rules look at, over the columns of ``measure_texts``."""
    per = lambda part, whole="n_words": F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word_length": per("word_chars"),
        "symbols_per_word": per("n_symbols"),
        "exclamations_per_word": per("n_exclamations"),
        "stop_words_per_word": per("n_stop_words"),
        "echoes_per_word": per("n_echoed_words"),
        "repeated_words": per("n_repeat_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "words_per_line": per("n_words", "n_lines"),
    }


def _grow(x: np.ndarray, y: np.ndarray, columns: np.ndarray, path: tuple, depth: int) -> list[tuple]:
    """All paths of a tree that splits by the largest fall in Gini impurity."""
    best = (1e-9, None)
    for c in columns if depth and 0 < y.mean() < 1 else ():
        for cut in np.unique(np.quantile(x[:, c], np.linspace(0.02, 0.98, 33))):
            high = x[:, c] > cut
            n = high.sum()
            if min(n, len(y) - n) >= LEAST_LEAF:
                p, q = y[high].mean(), y[~high].mean()
                fall = y.mean() * (1 - y.mean()) - (n * p * (1 - p) + (len(y) - n) * q * (1 - q)) / len(y)
                best = max(best, (fall, (c, cut)), key=lambda b: b[0])
    if best[1] is None:
        return []
    c, cut = best[1]
    high = x[:, c] > cut
    paths = []
    for above, part in ((True, high), (False, ~high)):
        longer = (*path, (int(c), above, float(cut)))
        paths += [longer, *_grow(x[part], y[part], columns, longer, depth - 1)]
    return paths


def _holds(x: np.ndarray, path: tuple) -> np.ndarray:
    return np.logical_and.reduce([(x[:, c] > cut) == above for c, above, cut in path])


def _lasso(z: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights (the last is the intercept, which isn't penalised) of a logistic
    regression by accelerated proximal gradient steps, until they rest."""
    z = np.hstack([z, np.ones((len(z), 1))])
    step = 4 * len(z) / np.linalg.norm(z, 2) ** 2
    w = ahead = np.zeros(z.shape[1])
    t, moved = 1.0, 1.0
    while moved > 1e-4:
        new = ahead - step * z.T @ (1 / (1 + np.exp(-z @ ahead)) - y) / len(z)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        if (ahead - new) @ (new - w) > 0:
            t = 1.0
        later = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = new + (t - 1) / later * (new - w)
        moved, w, t = np.abs(new - w).max(), new, later
    return w


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str]) -> tuple[float, list[tuple[float, tuple[Test, ...]]]]:
    """The intercept and the weighted rules. Without labels of both kinds
    there is no rule and the intercept gives the smoothed share of ones."""
    share = (y.sum() + 1) / (len(y) + 2)
    random = np.random.default_rng(5)
    paths: dict[tuple, None] = {}
    for _ in range(TREES if len(y) else 0):
        rows = random.integers(0, len(y), len(y))
        columns = random.permutation(x.shape[1])[: max(2, x.shape[1] * 2 // 3)]
        paths |= dict.fromkeys(_grow(x[rows], y[rows], columns, (), DEPTH))
    held = {}
    for path in paths:
        held.setdefault(_holds(x, path).tobytes(), path)  # of rules that agree everywhere, one
    if not held:
        return float(np.log(share / (1 - share))), []
    z = np.stack([_holds(x, path) for path in held.values()], axis=1).astype(float)
    *weights, intercept = _lasso(z, y, PENALTY)
    rules = [(float(w), tuple(Test(names[c], above, cut) for c, above, cut in path)) for w, path in zip(weights, held.values(), strict=True) if w]
    return float(intercept), rules


def compile_rules(intercept: float, rules: list[tuple[float, tuple[Test, ...]]]) -> Column:
    """The probability of good quality as one expression over ``statistics``."""
    columns = statistics()
    one = lambda t: columns[t.name] > t.threshold if t.above else columns[t.name] <= t.threshold
    terms = [F.when(reduce(lambda a, b: a & b, map(one, tests)), w).otherwise(0.0) for w, tests in rules]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(intercept))))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[float, list[tuple[float, tuple[Test, ...]]]]:
    """Fit on at most ``sample`` rows of ``labels(doc_id, quality)``, taken in
    hash order; rows without a quality are left out."""
    some = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # ``some`` has at most ``sample`` short rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    columns = statistics()
    rows = stored(measure_texts(texts, keep=("quality",))).select("quality", *[c.alias(n) for n, c in columns.items()]).toPandas()
    return fit_rules(rows[list(columns)].to_numpy(float), rows["quality"].to_numpy(float), list(columns))


def score_quality(docs: DataFrame, intercept: float, rules: list[tuple[float, tuple[Test, ...]]], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``score``, the probability that a text is good, and
    ``predicted``. Null texts score as empty ones."""
    scored = stored(measure_texts(docs, keep=keep)).select(*keep, compile_rules(intercept, rules).alias("score"))
    return scored.select("*", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels;
    ``held_out`` marks the documents of the fourth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_quality(docs, *model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
