"""Periodic runs and vector codes against plain versions, on made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from cragline.llm import periodic_runs, vector_codes


def plain_runs(words, least_words, least_times):
    """Every period in turn: stretches where words that far apart are equal,
    unless a shorter period explains them."""
    found = set()
    for q in range(1, len(words) // least_times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            stretch = words[i : i + length]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if j > i and length >= max(least_words, least_times * q) and not shorter:
                found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period(spark):
    r = random.Random(5)
    texts = [None, "", " \n\t", "one", "a " * 30, "a b c " * 8 + "a b", "x " * 24 + "y " * 24, "é 漢字 " * 12, "A a " * 12]
    for _ in range(150):
        block = [r.choice("abc") for _ in range(r.randint(1, 9))]
        head = [r.choice("abcd") for _ in range(r.randint(0, 12))]
        texts.append(r.choice([" ", "  ", "\r\n"]).join(head + block * r.randint(1, 8) + block[: r.randint(0, len(block))] + head))
    texts += ["long " + " ".join(str(i % 700) for i in range(9000)), "a b " * 15]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, runs string, _row int")
    docs = docs.unionByName(docs.where("doc_id = 5"))
    got = periodic_runs.collapse_runs(docs, least_words=6).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words = (texts[row.doc_id] or "").encode().split()
        want = [(1, 9000, 700)] if len(words) > 9000 else plain_runs(words, 6, 3)
        dropped = {i for start, length, q in want for i in range(start + q, start + length)}
        assert (row.n_words, [tuple(x) for x in row.runs]) == (len(words), want)
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_summary_names_the_run_with_most_periods(spark):
    rows = [(1, "a b " * 12 + "c " * 30), (2, "c " * 24 + "d " * 24), (3, "no repeats here"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.summarize_runs(periodic_runs.collapse_runs(docs)).collect()}
    assert got[1][1:6] == (2, 24, 30, 1, 30000) and got[2][1:6] == (2, 0, 24, 1, 24000)
    assert got[3][1:6] == (0, None, None, None, None) == got[4][1:6]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][6:] == (digest("0,24,2\n24,30,1\n"), digest("a b c"))
    assert got[4][6:] == (digest(""), digest(""))


def test_runs_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.summarize_runs(periodic_runs.collapse_runs(docs)).collect() == []


def plain_codes(vectors, parts, entries, rounds):
    """Vectors in order of their ids; every part is compared with every entry."""
    scaled = np.floor(np.array(vectors, np.float64) * vector_codes.SCALE).astype(np.int64)
    width = scaled.shape[1] // parts
    codes, errors, books = [], 0, []
    for p in range(parts):
        part = scaled[:, p * width : (p + 1) * width]
        book = part[:entries].copy()
        for _ in range(rounds):
            code = ((part[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            for e in set(code.tolist()):
                book[e] = part[code == e].sum(axis=0) // (code == e).sum()
        distance = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        codes.append(distance.argmin(axis=1))
        errors = errors + distance.min(axis=1)
        books.append(book)
    return np.array(codes).T.tolist(), errors.tolist(), np.array(books)


@pytest.mark.parametrize("spread", [0.01, 1.0, 1e4])
def test_codes_equal_those_of_all_distances(spark, spread):
    r = np.random.default_rng(3)
    vectors = (r.normal(size=(1500, 8)) * spread).astype(np.float32).round(3)
    vectors[200:500] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    # Made up for the test: vectors that can't be used, or not with the others.
    odd = [(-5, None, "x"), (-4, [], "x"), (-3, [None] + [0.0] * 7, "x"), (-2, [float("nan")] * 8, "x"), (-1, [float("inf")] * 8, "x"), (9999, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, v string").repartition(5)
    scaled = vector_codes.scaled_vectors(table)
    books = vector_codes.fit_codebooks(scaled, entries=40, rounds=3)
    got = sorted(vector_codes.encode_vectors(scaled, books).collect())
    codes, errors, want = plain_codes(vectors, 4, 40, 3)
    assert (books == want).all()
    assert [row.vec_id for row in got] == list(range(1500))
    assert [row.codes for row in got] == codes and [row.error for row in got] == errors


def test_codes_of_an_empty_table(spark):
    scaled = vector_codes.scaled_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    books = vector_codes.fit_codebooks(scaled)
    assert vector_codes.encode_vectors(scaled, books).collect() == []
    assert vector_codes.codebook_digest(books) == hashlib.sha256(b"").hexdigest()
