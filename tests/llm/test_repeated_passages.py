"""Repeated passages against a plain count of all strings of their length."""

import collections
import random

from cragline.llm.repeated_passages import cut_repeats


def plain_cut(texts, span):
    """The removed bytes of each text: those in a string found twice or more."""
    count = collections.Counter(t[i : i + span] for t in texts for i in range(len(t) - span + 1))
    return [sorted({k for i in range(len(t) - span + 1) if count[t[i : i + span]] > 1 for k in range(i, i + span)}) for t in texts]


def check(spark, rows, span, **dealt):
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string, _id int, windows int").repartition(4)
    got = {(r.doc_id, r.n_bytes, bytes(r.kept), tuple(map(tuple, r.removed))) for r in cut_repeats(docs, span=span, **dealt).collect()}
    texts = [(r[1] or "").encode() for r in rows]
    want = set()
    for (doc_id, *_), text, gone in zip(rows, texts, plain_cut(texts, span), strict=True):
        starts = [k for k in gone if k - 1 not in set(gone)] if len(gone) < 2000 else [gone[0]] + [b for a, b in zip(gone, gone[1:]) if b != a + 1]
        ends = [k for k in gone if k + 1 not in set(gone)] if len(gone) < 2000 else [a for a, b in zip(gone, gone[1:]) if b != a + 1] + [gone[-1]]
        gone_set = set(gone)
        kept = bytes(b for k, b in enumerate(text) if k not in gone_set)
        want.add((doc_id, len(text), kept, tuple((a, b - a + 1) for a, b in zip(starts, ends))))
    assert got == want


def test_cuts_what_any_string_count_cuts(spark):
    r = random.Random(9)
    word = lambda: "".join(r.choice("abcdefgh é漢") for _ in range(r.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(40)
    rows = [None, "", "short", "a" * 39, "a" * 40, "b" * 41, "xyz" * 100, passage, passage + prose(3), prose(3) + passage]
    for _ in range(60):
        cut = sorted(r.sample(range(len(passage)), 2))
        rows.append(prose(r.randint(0, 12)) + passage[cut[0] : cut[1]] + prose(r.randint(0, 12)) + r.choice(["", passage[:60], "ab" * 30]))
    rows += [rows[20], prose(3000) + passage + prose(3000)]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(rows)]
    check(spark, [*rows, (25, *rows[25][1:]), (None, prose(30), "x", 1, 2)], 40)


def test_a_passage_in_most_texts(spark):
    r = random.Random(2)
    passage = " ".join(str(r.random()) for _ in range(12))
    rows = [(i, f"{r.random()} {passage} {r.random()}", "x", 1, 2) for i in range(400)]
    check(spark, rows, 100, crowd=50)
    check(spark, rows, 100, batches=1)


def test_unique_texts_and_an_empty_table_stay(spark):
    r = random.Random(4)
    check(spark, [(i, " ".join(str(r.random()) for _ in range(50)), "x", 1, 2) for i in range(20)], 200)
    check(spark, [], 200)
