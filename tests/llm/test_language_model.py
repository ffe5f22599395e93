import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from cragline.llm import language_model

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
SCHEMA = "doc_id bigint, text string"


@pytest.mark.parametrize("shares", [(language_model.SPELT, language_model.COPIED), (1.0, 0.0)])
def test_chances_of_all_texts_sum_to_at_most_one(spark, shares):
    """All texts of up to two words over three letters, scored by a model that
    has seen few others: words that begin other words must not count twice."""
    words = ["".join(w) for n in (1, 2, 3) for w in itertools.product("and", repeat=n)]
    texts = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    r = random.Random(3)
    training = [" ".join(r.choices(["an", "and", "a", "add", "dan"], k=r.choice([0, 1, 1, 2, 2]))) for _ in range(300)]
    scored = language_model.score_texts(
        spark.createDataFrame(list(enumerate(texts)), SCHEMA), spark.createDataFrame(list(enumerate(training)), SCHEMA), VOCABULARY, spelt=shares[0], copied=shares[1]
    )
    total = scored.agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0]
    assert 0.5 < total < 1.0001


def test_attention_alone_beats_word_counts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score_texts(docs.where(held_out), docs.where(~held_out), VOCABULARY, spelt=1.0, copied=0.0)
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_windows_predict_every_token_once():
    texts = ["", None, "One two  three\n" * 60, "x", "café 漢字   y " * 30]
    windows, row = language_model.windows_of(pa.array(texts), VOCABULARY)
    tokens = language_model._subwords(VOCABULARY)
    for i, text in enumerate(texts):
        mine = windows[row == i]
        predicted = mine[:, language_model.REACH :].reshape(-1)
        predicted = predicted[predicted >= 0].tolist()
        assert predicted.pop() == language_model.EDGE
        assert tokens.decode(predicted).split(" ")[1:] == [w.decode() for w in (text or "").lower().encode().split()]
        line = [language_model.EDGE] * language_model.REACH + predicted + [language_model.EDGE]
        for k, window in enumerate(mine.tolist()):
            at = k * (language_model.WINDOW - language_model.REACH)
            want = line[at : at + language_model.WINDOW]
            assert window == want + [-1] * (language_model.WINDOW - len(want))


@pytest.mark.parametrize("most", [0, 1 << 20])
def test_words_met_before_are_not_encoded_again(monkeypatch, most):
    """Unless they were forgotten; the tokens are the same either way."""
    words, encoded = language_model.Words(VOCABULARY, most), []
    monkeypatch.setattr(language_model, "_words", lambda path: words)
    subwords = language_model._subwords(VOCABULARY)

    class Counting:
        def encode_to_numpy(self, text, **kwargs):
            encoded.append(text)
            return subwords.encode_to_numpy(text, **kwargs)

    monkeypatch.setattr(language_model, "_subwords", lambda path: Counting())
    first, _ = language_model.windows_of(pa.array(["one Two three one", "two café"]), VOCABULARY)
    again, _ = language_model.windows_of(pa.array(["one two three one", "Two café"]), VOCABULARY)
    more, _ = language_model.windows_of(pa.array(["four one"]), VOCABULARY)
    assert (first == again).all()
    assert subwords.decode(more[0][(more[0] >= 0) & (more[0] < language_model.EDGE)].tolist()) == " four one"
    assert sorted(" ".join(encoded).split()) == sorted(["one", "two", "three", "café"] * (2 if most == 0 else 1) + ["four"] + ["one"] * (most == 0))


def test_sums_of_counts_are_those_of_all_places():
    """However many wait before they are summed."""
    places = np.random.default_rng(4).integers(0, 50, (20, 30))
    want = dict(zip(*(x.tolist() for x in np.unique(places, return_counts=True)), strict=True))
    for most in (0, 60, 1 << 20):
        counts, found = language_model.Counts(most), {}
        for part in [*places, places[0, :0]]:
            for at, n in counts.add(part):
                found |= {a: found.get(a, 0) + b for a, b in zip(at.tolist(), n.tolist(), strict=True)}
        for at, n in counts.rest():
            found |= {a: found.get(a, 0) + b for a, b in zip(at.tolist(), n.tolist(), strict=True)}
        assert found == want and not list(counts.rest())


def test_counting_holds_little_of_its_texts(spark):
    """A process counts 12 MB of text, whose words are made up for the test."""

    class Texts:
        def mapInArrow(self, work, schema):
            self.work = work
            return self

        def groupBy(self, *keys):
            return self

        def agg(self, *sums):
            return self

    r = random.Random(5)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(20_000)]
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(r.choices(words, k=1000)) for _ in range(2000)]})
    work = language_model._count_corpus(Texts(), VOCABULARY).work
    tracemalloc.start()
    counted = sum(rows.filter(pc.equal(rows["kind"], 0)).column(2).to_numpy().sum() for rows in work([batch]))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counted == 2000 * 1000 + 2000
    assert most < 150e6
