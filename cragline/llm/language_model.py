"""Scoring texts with a small causal self-attention language model.

Texts are lower-cased (A-Z), their words joined by single spaces and cut into
subword ids: the first ``SUBWORDS`` tokens of a public byte-level BPE
vocabulary. To predict a token, the model attends to the ``REACH`` tokens
before it. The scores come from learnt query and key vectors and a bias for
each distance; the values are distributions: how often each token follows
the attended one at that distance, counted over all training texts; that of
the nearest token also depends on those just before it. The attention-weighted
mean of distributions is one again, so the probability of a token needs no sum
over the vocabulary.

Whole words come from three places: from memory, with their share of the
training tokens; copied from the text so far, with their share of its words
(``COPIED``); or spelt out by the model (``SPELT``): given that a word begins,
the chance of its tokens and that no further token belongs to it. The chances
of all texts thus never sum to more than 1.

Texts are scored in windows that overlap by ``REACH`` tokens, many at a time:
every token is predicted once, with its whole context.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragline.llm.text import mix, rows_of, slices, span_hashes, text_bytes, word_spans
from cragline.session import scratch_path

SUBWORDS = 1024
EDGE = SUBWORDS  # stands before and after every text
KINDS = SUBWORDS + 1
REACH, WINDOW = 8, 64
#: Distances with a table of their own; the last also serves those beyond it.
TABLES = 4
#: The last tokens, so many at a time, are hashed to SPANS spans with a
#: distribution each. Their frequent tokens are kept in a table by hash.
CONTEXTS = (2,)
SPANS = 1 << 19
KEPT_BITS = 22
WIDTH = 16
#: The parts of the words that are spelt and copied rather than remembered.
SPELT, COPIED = 0.15, 0.3
#: Windows that the attention starts from, and texts they come from; then it is
#: trained on those of all texts, BATCH * 4 at a time.
TRAINING_WINDOWS, TRAINING_TEXTS = 20_000, 600
STEPS, BATCH = 300, 256
#: Words at least this frequent, so at most so many, are looked up in memory.
FREQUENT = 1 << 20
#: Bytes of text whose words and tokens are held together, and counts that wait
#: to be summed: a process that works on texts needs memory for so many.
TOGETHER = 1 << 20
WAITING = 1 << 20
_LN10 = np.log(10)
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Model(NamedTuple):
    values: np.ndarray  # table, attended token, next token -> probability
    places: np.ndarray  # what the table of spans and next tokens holds, ...
    after: np.ndarray  # ... its probability, and ...
    rest: np.ndarray  # ... the part of each span left to shorter ones
    scores: np.ndarray  # last token, attended token -> attention score
    bias: np.ndarray  # of each distance


class Vocabulary(NamedTuple):
    """Counts of frequent words in a table by hash, and what unknown ones need."""

    hashes: np.ndarray
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int


@lru_cache(maxsize=2)
def _subwords(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = dict(line.split() for line in f)
    first = {base64.b64decode(token): int(rank) for token, rank in ranks.items() if int(rank) < SUBWORDS}
    return tiktoken.Encoding("subwords", pat_str=_SPLIT, mergeable_ranks=first, special_tokens={})


def _encode_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words, and how many each has."""
    if not len(starts):
        return np.zeros(0, np.int16), np.zeros(0, np.int64)
    met = pa.array(span_hashes(data, starts, ends, lower=True)).dictionary_encode()
    which = met.indices.to_numpy()
    one = np.empty(len(met.dictionary), np.int64)
    one[which] = np.arange(len(which))
    words = _words(path)
    at, n = (x[which] for x in words.encode(met.dictionary.to_numpy(), data, starts[one], ends[one]))
    return words.ids[np.arange(n.sum()) + np.repeat(at - np.cumsum(n) + n, n)], n


class Words:
    """The tokens of the words met so far, by hash, so that a frequent word is
    encoded once; forgotten when there are more than ``most`` tokens."""

    def __init__(self, path: str, most: int = 1 << 22):
        self.path, self.most = path, most
        self._forget()

    def _forget(self) -> None:
        # Begins with a word of no tokens, so that there is always one.
        self.hashes, self.at, self.n, self.ids = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int16)

    def encode(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For distinct words, where their tokens begin in ``ids``, and how
        many there are."""
        if len(self.ids) > self.most:
            self._forget()
        new = np.flatnonzero(self.hashes.take(np.searchsorted(self.hashes, hashes), mode="clip") != hashes)
        if len(new):
            new = new[np.argsort(hashes[new])]
            whole = data.tobytes()
            text = b" ".join([b"", *(whole[start:end] for start, end in zip(starts[new].tolist(), ends[new].tolist(), strict=True))])
            ids = _subwords(self.path).encode_to_numpy(text.lower().decode("utf-8", "replace"), disallowed_special=()).astype(np.int16)
            at = np.flatnonzero(_starts_word(self.path)[ids])
            place = np.searchsorted(self.hashes, hashes[new])
            self.hashes = np.insert(self.hashes, place, hashes[new])
            self.at = np.insert(self.at, place, at + len(self.ids))
            self.n = np.insert(self.n, place, np.diff(np.append(at, len(ids))))
            self.ids = np.concatenate([self.ids, ids])
        place = np.searchsorted(self.hashes, hashes)
        return self.at[place], self.n[place]


@lru_cache(maxsize=2)
def _words(path: str) -> Words:
    return Words(path)


@lru_cache(maxsize=2)
def _starts_word(path: str) -> np.ndarray:
    """Which tokens begin a word or end a text."""
    tokens = _subwords(path)
    return np.array([tokens.decode_single_token_bytes(i).startswith(b" ") for i in range(SUBWORDS)] + [True])


def windows_of(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of the texts' tokens, and the text of each. A window
    holds REACH tokens of context and WINDOW - REACH to predict; EDGE fills
    what lies before a text, ends it, and -1 pads its last window."""
    step = WINDOW - REACH
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    ids, n = _encode_words(data, starts, ends, path)
    until = np.append(0, np.cumsum(n))[np.cumsum(rows_of(starts, offsets))]
    length = np.diff(until, prepend=0)
    windows = -(-(length + 1) // step)
    row = np.repeat(np.arange(len(length)), windows)
    # All texts in one line, each with its edges, padded to whole windows.
    begin = np.cumsum(windows * step + REACH) - windows * step
    line = np.full(int((windows * step + REACH).sum()), -1, np.int16)
    for d in range(1, REACH + 1):
        line[begin - d] = EDGE
    line[begin + length] = EDGE
    line[np.arange(len(ids)) + np.repeat(begin - until + length, length)] = ids
    first = (begin - REACH)[row] + (np.arange(len(row)) - (np.cumsum(windows) - windows)[row]) * step
    return line[first[:, None] + np.arange(WINDOW)], row


def _hashed(codes: np.ndarray, bits: int) -> np.ndarray:
    return ((codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


def _spans(windows: np.ndarray) -> Iterator[np.ndarray]:
    """The spans before each predicted place, the shortest first."""
    for i, length in enumerate(CONTEXTS):
        code = np.zeros((len(windows), WINDOW - REACH), np.int64)
        for d in range(length, 0, -1):
            code = code * (KINDS + 1) + windows[:, REACH - d : WINDOW - d] + 1
        yield _hashed(code, SPANS.bit_length() - 1) + i * SPANS


def _attend(windows: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each predicted place and distance: the attention, the value's
    probability of the token that stands there, and whether one does."""
    there, seen = windows[:, REACH:] >= 0, np.maximum(windows, 0)
    target, line = seen[:, REACH:], seen * KINDS
    last = line[:, REACH - 1 : -1]
    attention = np.empty((REACH, *target.shape), np.float32)
    chance = np.empty_like(attention)
    for d in range(1, REACH + 1):
        before = slice(REACH - d, WINDOW - d)
        np.add(model.scores.reshape(-1).take(last + seen[:, before]), model.bias[d - 1], out=attention[d - 1])
        chance[d - 1] = model.values[min(d, TABLES) - 1].reshape(-1).take(line[:, before] + target)
    for span in _spans(windows):
        place = span * KINDS + target
        slot = _hashed(place, KEPT_BITS)
        chance[0] = np.where(model.places.take(slot) == place, model.after.take(slot), 0) + model.rest.take(span) * chance[0]
    attention -= attention.max(axis=0)
    np.exp(attention, out=attention)
    attention /= attention.sum(axis=0)
    return attention, chance, there


class Openings(NamedTuple):
    """The chances of all tokens together that begin a word or end a text."""

    values: np.ndarray  # table, attended token
    after: np.ndarray  # span, without the part left to shorter ones


def openings(model: Model, starts_word: np.ndarray) -> Openings:
    held = np.flatnonzero(model.places >= 0)
    held = held[starts_word[model.places[held] % KINDS]]
    after = np.bincount(model.places[held] // KINDS, model.after[held], len(model.rest))
    return Openings(model.values[:, :, starts_word].sum(axis=2), after.astype(np.float32))


def token_chances(windows: np.ndarray, model: Model, opening: Openings) -> tuple[np.ndarray, np.ndarray]:
    """log10 of the probability of all predicted tokens, in order, and of that
    of any token there that begins a word or ends the text."""
    out, opens = [np.zeros(0)], [np.zeros(0)]
    for at in range(0, len(windows), 512):
        part = windows[at : at + 512].astype(np.int64)
        attention, chance, there = _attend(part, model)
        out.append(np.log10((attention * chance).sum(axis=0)[there]).astype(float))
        for d in range(1, REACH + 1):
            chance[d - 1] = opening.values[min(d, TABLES) - 1].take(np.maximum(part[:, REACH - d : WINDOW - d], 0))
        for span in _spans(part):
            chance[0] = opening.after.take(span) + model.rest.take(span) * chance[0]
        opens.append(np.log10((attention * chance).sum(axis=0)[there]).astype(float))
    return np.concatenate(out), np.concatenate(opens)


def word_chances(windows: np.ndarray, model: Model, opening: Openings, starts_word: np.ndarray) -> np.ndarray:
    """log10 of the probability that the model spells each word, and each end,
    where a word or an end is due."""
    tokens = windows[:, REACH:][windows[:, REACH:] >= 0]
    if not len(tokens):
        return np.zeros(0)
    chance, opens = token_chances(windows, model, opening)
    first = np.flatnonzero(starts_word[tokens])
    spelt = np.add.reduceat(chance, first) - opens[first]
    # A word is complete only if the next token does not belong to it.
    spelt[:-1] += np.where(tokens[first[:-1]] == EDGE, 0, opens[first[1:]])
    return spelt


def start_attention(windows: np.ndarray, values: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """Query and key vectors and distance biases, trained on random batches of
    the windows, with the given values."""
    random = np.random.default_rng(1)
    query, key = (random.normal(0, 0.1, (KINDS, WIDTH)).astype(np.float32) for _ in range(2))
    batches = (windows[random.integers(0, len(windows), BATCH)] for _ in range(STEPS if len(windows) else 0))
    return train_attention(batches, values, [query, key, -2 * np.arange(REACH, dtype=np.float32)], 0.03)


def train_attention(batches: Iterable[np.ndarray], values: tuple[np.ndarray, ...], start: list[np.ndarray], rate: float) -> list[np.ndarray]:
    """Better vectors and biases than those at the ``start``, by Adam on the
    likelihood of each batch of windows."""
    query, key, bias = parts = [p.copy() for p in start]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step, batch in enumerate(batches, 1):
        batch = batch.astype(np.int64)
        attention, chance, there = _attend(batch, Model(*values, query @ key.T, bias))
        joint = attention * chance
        pull = np.where(there, joint / joint.sum(axis=0) - attention, 0) / there.sum()
        last = np.maximum(batch[:, REACH - 1 : -1], 0)
        pairs = np.stack([last * KINDS + np.maximum(batch[:, REACH - d : WINDOW - d], 0) for d in range(1, REACH + 1)])
        of_pair = np.bincount(pairs.reshape(-1), pull.reshape(-1), KINDS * KINDS).reshape(KINDS, KINDS).astype(np.float32)
        slopes = [of_pair @ key, of_pair.T @ query, pull.sum(axis=(1, 2))]
        for p, g, m, v in zip(parts, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return parts


def _train_on_all(texts: DataFrame, path: str, values: tuple[np.ndarray, ...], start: list[np.ndarray]) -> list[np.ndarray]:
    """Train on the windows of all rows of the one text column: every task
    goes on from the ``start`` with its rows, and the results are averaged by
    their numbers of windows."""
    shared = texts.sparkSession.sparkContext.broadcast((values, start))

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, start = shared.value
        random, seen = np.random.default_rng(2), 0

        def cut() -> Iterator[np.ndarray]:
            nonlocal seen
            for batch in batches:
                for part in slices(batch, 0):
                    windows = random.permutation(np.concatenate([windows_of(few.column(0), path)[0] for few in slices(part, 0, TOGETHER)]))
                    seen += len(windows)
                    yield from (windows[at : at + 4 * BATCH] for at in range(0, len(windows), 4 * BATCH))

        flat = np.concatenate([p.reshape(-1) for p in train_attention(cut(), values, start, 0.01)]).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(flat))), pa.array(np.append(1.0, flat) * seen)], names=["place", "total"])

    # As many rows as there are parameters.
    totals = dict(texts.mapInArrow(train, "place bigint, total double").groupBy("place").agg(F.sum("total")).collect())
    shared.unpersist()
    if not totals.get(-1):
        return start
    mean = np.array([totals[i] for i in range(len(totals) - 1)]) / totals[-1]
    ends = np.cumsum([p.size for p in start])[:-1]
    return [m.reshape(p.shape).astype(np.float32) for m, p in zip(np.split(mean, ends), start, strict=True)]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends, lower=True).view(np.int64), rows_of(starts, offsets)


def _earlier_share(hashes: np.ndarray, row: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the share of its text's words before it that equal it."""
    key = mix(hashes.view(np.uint64) ^ mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    place = np.arange(len(key))
    earlier = np.empty(len(key))
    earlier[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return earlier / np.maximum(place - first[row], 1)


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The counts of all parts, those of equal places summed."""
    places, n = (np.concatenate(c) for c in zip(*counts, strict=True))
    order = np.argsort(places)
    places = places[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])[: len(places)])
    return places[first], np.add.reduceat(n[order], first) if len(first) else n


class Counts:
    """Counts by place, summed whenever more than ``most`` wait. What is then
    still more than half of that is handed out."""

    def __init__(self, most: int = WAITING):
        self.most, self.parts, self.waiting = most, [], 0

    def add(self, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.parts.append(np.unique(places, return_counts=True))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > self.most:
            self.parts = [_summed(self.parts)]
            self.waiting = len(self.parts[0][0])
            if self.waiting > self.most // 2:
                yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.parts:
            yield _summed(self.parts)
        self.parts, self.waiting = [], 0


def _count_corpus(texts: DataFrame, path: str) -> DataFrame:
    """Over all rows of the one text column: ``kind``, ``place``, ``n``. Kind 0
    counts words by hash (place null: ends), kind 1 pairs of tokens at the
    first TABLES distances, kind 2 tokens after each span."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, texts_seen = np.zeros((TABLES, KINDS * KINDS), np.int64), 0
        words, after = Counts(), Counts()
        rows = lambda kind, place, n: pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(n), kind, np.int32)), pa.array(place, pa.int64()), pa.array(n, pa.int64())], names=["kind", "place", "n"]
        )
        for batch in batches:
            texts_seen += batch.num_rows
            for part in slices(batch, 0, TOGETHER):
                for found in words.add(_word_hashes(part.column(0))[0]):
                    yield rows(0, *found)
                windows = windows_of(part.column(0), path)[0].astype(np.int64)
                target = windows[:, REACH:]
                for d in range(1, TABLES + 1):
                    place = windows[:, REACH - d : WINDOW - d] * KINDS + target
                    pairs[d - 1] += np.bincount(place[target >= 0], minlength=KINDS * KINDS)
                for span in _spans(windows):
                    for found in after.add((span * KINDS + target)[target >= 0].astype(np.int32)):
                        yield rows(2, *found)
        yield rows(0, [None], [texts_seen])
        for found in words.rest():
            yield rows(0, *found)
        for found in after.rest():
            yield rows(2, *found)
        places = np.flatnonzero(pairs)
        yield rows(1, places, pairs.reshape(-1)[places])

    return texts.mapInArrow(count, "kind int, place bigint, n bigint").groupBy("kind", "place").agg(F.sum("n").alias("n"))


def _values(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """The distributions, smoothed towards how often a token occurs at all;
    those of spans leave some probability to shorter ones."""
    pairs = counts.where("kind = 1").select("place", "n").toArrow()  # at most the table's size
    n = np.zeros((TABLES, KINDS, KINDS), np.float32)
    n.reshape(-1)[pairs["place"].to_numpy()] = pairs["n"].to_numpy()
    overall = n[0].sum(axis=0) + 0.5
    overall /= overall.sum()
    # Of the tokens after spans, the most frequent that the table can hold.
    after = counts.where("kind = 2").select("place", "n")
    least, room = 1, 1 << KEPT_BITS
    for size, found in sorted(after.groupBy(F.floor(F.log2("n")).alias("size")).count().collect(), reverse=True):
        room -= found
        if room < 0:
            least = 2 << size
            break
    kept = after.where(F.col("n") >= least).toArrow()
    return (n + 20 * overall) / (n.sum(axis=2, keepdims=True) + 20), *span_values(kept["place"].to_numpy(), kept["n"].to_numpy())


def span_values(places: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The table of tokens after spans. Where two meet in it, the more frequent
    stays; the chance of the other comes from shorter spans."""
    order = np.lexsort((places, n))
    places, n = places[order], n[order]
    held, after = np.full(1 << KEPT_BITS, -1, np.int32), np.zeros(1 << KEPT_BITS, np.float32)
    slot = _hashed(places, KEPT_BITS)
    held[slot] = places
    stays = held[slot] == places
    places, n, slot = places[stays], n[stays], slot[stays]
    span, spans = places // KINDS, len(CONTEXTS) * SPANS
    total = np.bincount(span, n, spans) + 0.5
    after[slot] = (n - 0.6) / total[span]
    return held, after, ((0.6 * np.bincount(span, minlength=spans) + 0.5) / total).astype(np.float32)


def _vocabulary(words: DataFrame) -> Vocabulary:
    """The frequent words of ``words(place, n)`` and the totals. Words
    whose place in the table a more frequent one takes are looked up like rare
    ones."""
    total, distinct, ends = words.agg(F.sum("n"), F.count("*"), F.max(F.when(F.col("place").isNull(), F.col("n")))).first()
    frequent = words.where(F.col("place").isNotNull() & (F.col("n") * FREQUENT >= (total or 0))).toArrow().sort_by([("n", "ascending"), ("place", "ascending")])
    hashes, counts = np.zeros(2 * FREQUENT, np.int64), np.zeros(2 * FREQUENT, np.int64)
    place = _slot(frequent["place"].to_numpy())
    hashes[place], counts[place] = frequent["place"].to_numpy(), frequent["n"].to_numpy()
    return Vocabulary(hashes, counts, ends or 0, total or 0, distinct)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - 21)).astype(np.int64)


def score_texts(docs: DataFrame, training: DataFrame, path: str, key: str = "doc_id", text: str = "text", spelt: float = SPELT, copied: float = COPIED) -> DataFrame:
    """Per document, with the model and counts learnt from ``training``:
    ``n_tokens`` (words and one end), ``n_known`` (tokens found in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed token
    counts) and ``score`` (by the attention model).

    Null counts as empty, whose only token is its end. Rows that repeat an id
    are scored together, as one row, and no rows give none. Other columns are
    ignored. ``path`` names the ``.tiktoken`` file; with ``spelt`` 1 and
    ``copied`` 0 the attention model scores alone.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "language-model")
    _count_corpus(training.select(text), path).write.partitionBy("kind").parquet(f"{folder}/counts")
    counts = spark.read.schema("place bigint, n bigint, kind int").parquet(f"{folder}/counts")
    values = _values(counts)
    words = counts.where("kind = 0").select("place", "n")
    vocabulary = _vocabulary(words)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in windows_of(batch.column(0), path)[0]], pa.binary())], names=["window"])

    named = training.select(F.col(key).alias("id"), F.col(text).alias("text"))
    some = named.select("id").orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS)
    sample = named.join(F.broadcast(some), "id").select("text").mapInArrow(cut, "window binary")
    sample = sample.orderBy(F.xxhash64("window"), "window").limit(TRAINING_WINDOWS).collect()
    start = start_attention(np.frombuffer(b"".join(bytes(w) for (w,) in sample), np.int16).reshape(-1, WINDOW), values)
    query, keys, bias = _train_on_all(training.select(text), path, values, start)
    model = Model(*values, query @ keys.T, bias)

    scale = np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    shared = spark.sparkContext.broadcast((model, openings(model, _starts_word(path)), vocabulary))
    memory = np.log10(max(1 - spelt - copied, 1e-300) / max(vocabulary.tokens, 1))
    of_end = np.log10(vocabulary.ends + 0.5) - scale

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, opening, vocabulary = shared.value
        names = ["doc_id", "word", "n_tokens", "n_known", "base_score", "score"]
        for whole in batches:
            for batch in slices(whole, 1, TOGETHER):
                hashes, n = _word_hashes(batch.column(1))
                row = np.repeat(np.arange(len(n)), n)
                slot = _slot(hashes)
                found = vocabulary.hashes[slot] == hashes
                base = np.bincount(row[found], np.log10(vocabulary.counts[slot[found]] + 0.5) - scale, len(n))
                # Words and ends of all texts, in order.
                end = np.cumsum(n + 1) - 1
                is_word = np.ones(len(hashes) + len(n), bool)
                is_word[end] = False
                times = np.full(len(is_word), vocabulary.ends)
                times[is_word] = np.where(found, vocabulary.counts[slot], 0)
                remembered = np.log10(np.maximum(times, 1e-300)) + memory
                by_model = word_chances(windows_of(batch.column(1), path)[0], model, opening, _starts_word(path)) + np.log10(spelt)
                again = np.log10(np.maximum(_earlier_share(hashes, row, np.cumsum(n) - n) * copied, 1e-300))
                by_model[is_word] = np.logaddexp(by_model[is_word] * _LN10, again * _LN10) / _LN10
                both = np.logaddexp(remembered * _LN10, by_model * _LN10) / _LN10
                rare = np.flatnonzero(~found)
                unremembered = by_model[is_word][rare]
                both[np.flatnonzero(is_word)[rare]] = 0
                total = np.add.reduceat(both, end - n)
                known = np.bincount(row[found], minlength=len(n)) + (vocabulary.ends > 0)
                columns = [batch.column(0), pa.nulls(len(n), pa.int64()), pa.array(n + 1), pa.array(known), pa.array(base + of_end), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                empty = [pa.nulls(len(rare), kind) for kind in (pa.int64(), pa.int64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[rare])), pa.array(hashes[rare]), *empty, pa.array(unremembered)], names=names)

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(score, f"doc_id {kind}, word bigint, n_tokens bigint, n_known bigint, base_score double, score double").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    # Rare words meet their counts by hash; the frequent ones never travel.
    rare = scored.where("word is not null").select("doc_id", "word", "score").join(words.where("place is not null"), F.col("word") == F.col("place"), "left")
    remembered = F.log10("n") + float(memory)
    high, low = F.greatest("score", remembered), F.least("score", remembered)
    rare = rare.select(
        "doc_id",
        F.lit(0).cast("long").alias("n_tokens"),
        F.col("n").isNotNull().cast("long").alias("n_known"),
        (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - float(scale)).alias("base_score"),
        F.when(F.col("n").isNull(), F.col("score")).otherwise(high + F.log10(1 + F.pow(F.lit(10.0), low - high))).alias("score"),
    )
    parts = scored.where("word is null").drop("word").unionByName(rare)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return parts.groupBy("doc_id").agg(*sums).select(
        "doc_id", "n_tokens", "n_known", F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"), "base_score", "score"
    )


def score_documents_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Scores of all documents, learnt from four fifths of them; ``held_out``
    marks the others. The vocabulary defaults to ``byte_bpe_50k.tiktoken`` in
    the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(docs, docs.where(~held_out), path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
