"""Text operators against plain Python versions, on small made-up rows."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cragline.llm import bpe, exact_dedup, language, language_model, licences, mixing, near_duplicates, quality_model, quality_rules, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_of(seed, n, words="river stone cloud amber field north paper under seven light green quiet".split()):
    r = random.Random(seed)
    return " ".join(r.choice(words) + r.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made up for the test: nulls, empty and very long texts, repeats."""
    long = text_of(1, 30_000)
    rows = [
        (1, "a  b\nc", "en", "s1"), (2, "a b c", "en", "s1"), (3, None, None, None), (4, "", "en", "s2"), (5, " \n", "en", "s2"),
        (6, long, "en", "s1"), (7, long + " end", "en", "s3"), (8, "x y z w v " * 9, "en", "s3"), (8, "x y z w v " * 9, "en", "s3"),
        (9, "line one\nline one\n# $ %", None, "s4"), (10, "<|endoftext|> é 漢字   z", "fr", None), (None, "no id", "en", "s1"),
    ]
    return [(*r, 0) for r in rows]


@pytest.fixture()
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


def windows_repeated(words):
    at = collections.defaultdict(list)
    for i in range(len(words) - 4):
        at[tuple(words[i : i + 5])].append(i)
    return len({k for v in at.values() if len(v) > 1 for i in v for k in range(i, i + 5)})


def test_quality_measures(odd, odd_rows):
    want = []
    for i, text, *_ in odd_rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        want.append((i or -1, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), windows_repeated(words)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = [(r.doc_id or -1, *(r[n] for n in names)) for r in quality_rules.judge_texts(odd).collect()]
    assert sorted(got) == sorted(want)


def test_lines_keep_their_white_space_at_the_ends_of_a_text(spark):
    docs = spark.createDataFrame([(1, "a b\r\nx\r\na b\r\n"), (2, " a\na"), (3, "x\na\na ")], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_lines, r.n_dup_lines) for r in quality_rules.judge_texts(docs).collect()}
    assert got == {1: (3, 1), 2: (2, 0), 3: (3, 0)}


def test_quality_keeps_prose_and_drops_junk(spark):
    prose = "The river is wide and the stones of the bank are green in the light of the day, as it was in the old tales."
    rows = [(1, prose), (2, " ".join(w.upper() + "!!" for w in prose.split())), (3, "spam " * 40), (4, "short text"), (5, prose.replace(" ", " ### "))]
    docs = spark.createDataFrame(rows, "_row bigint, text string")
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == ["_row", "text"] and [r["_row"] for r in kept.collect()] == [1]


def test_exact_groups(odd, odd_rows):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = collections.defaultdict(list)
    for i, t, *_ in odd_rows:
        groups[plain(t)].append(i)
    least = lambda g: min((i for i in g if i is not None), default=None)
    want = [(i, least(groups[plain(t)]), len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest()) for i, t, *_ in odd_rows]
    got = [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in exact_dedup.mark_repeats(odd, bits=1 << 16).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert exact_dedup.drop_repeats(odd, bits=1 << 16).count() == len(groups)


def test_a_full_filter_only_lets_more_through(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "cast(id % 1500 as string) as text")
    groups = exact_dedup.mark_repeats(docs, bits=64)
    assert groups.where("kept").count() == 1500 and groups.where("group_size = 2").count() == 1000


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(i, text_of(i, 5 + i % 70), "en", "abcd"[min(i % 9, 3)], 0) for i in range(900)], SCHEMA)
    rows = mixing.mix_sources(docs, slots=1 << 16).collect()
    assert all(r.taken <= 3 * r["size"] for r in rows) and len(rows) == 900
    sizes, weights = collections.Counter(), dict(a=5, b=2, c=1, d=5)
    for r in rows:
        sizes[r.source] += r["size"]
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-6:
        share = left / sum(weights[s] for s in open_)
        left = 0.0
        for s in sorted(open_):
            target[s] += share * weights[s]
            if target[s] > 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source])
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in sizes)


def test_tiny_sources_reach_their_targets_beside_a_huge_one(spark):
    docs = [(i, text_of(i, 1000), "en", "huge", 0) for i in range(200)] + [(1000 + i, text_of(i, 10), "en", "tiny", 0) for i in range(5)]
    # Few slots stand for a large corpus: one has 195 words.
    rows = mixing.mix_sources(spark.createDataFrame(docs, SCHEMA), slots=1 << 10).collect()
    assert [r.taken for r in rows if r.source == "tiny"] == [30] * 5
    assert sum(r.taken for r in rows if r.source == "huge") == pytest.approx(200_050 - 150, rel=0.01)


def test_remembered_encodings_stay_small():
    """However many different words a process meets."""
    encoder = bpe.PrefixBpe(bpe.default_vocabulary())
    tracemalloc.start()
    for memory in (encoder._words, encoder._first_parts, encoder._parts):
        memory.encode = str.encode
        assert all(memory[f"word-{i}"] == b"word-%d" % i for i in range(400_000))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 100e6


def test_a_process_keeps_no_texts_between_tasks():
    """Nor does a new encoder hold more than its vocabulary."""
    encoder = bpe.PrefixBpe(bpe.default_vocabulary())
    assert not encoder._edges
    ids = encoder.encode("Routes are long, aren't they")
    encoder.forget()
    assert not any((encoder._words, encoder._first_parts, encoder._parts, encoder._fits))
    assert encoder.encode("Routes are long, aren't they") == ids


def test_bpe_equals_the_library(odd, odd_rows):
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary()
    library, mine = Tokenizer.from_file(path), bpe.load_bpe(path)
    r = random.Random(2)
    letters = [*"abetho s'", " ", "\n", " ", "é", "漢", "́", "²", "<|endoftext|>", "'ll", "   "]
    for text in ["".join(r.choice(letters) for _ in range(r.randint(0, 40))) for _ in range(3000)] + [t or "" for _, t, *_ in odd_rows]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == ids
        assert mine.decode(mine.encode(text)) == library.decode(ids, skip_special_tokens=False)
    assert bpe.token_digests(odd, path).count() == len(odd_rows)


def test_the_last_stage_gives_token_ids(spark, odd):
    import corpus_pipeline

    rows = corpus_pipeline.tokens(spark, odd, "").collect()
    encoder = bpe.load_bpe(bpe.default_vocabulary())
    texts = {r.doc_id: r.text for r in odd.collect()}
    assert len(rows) == 12 and all(r.ids == np.frombuffer(encoder.encode(texts[r.doc_id] or ""), "<u4").tolist() for r in rows)
    assert all(r.n_tokens == len(r.ids) for r in rows)


def test_near_copies_share_a_class(spark):
    r = random.Random(4)
    rows, group = [], {}
    for g in range(40):
        words = text_of(1000 + g, 200).split()
        for copy in range(60 if g == 0 else g % 4 + 1):
            changed = list(words)
            for _ in range(copy and 3):
                changed[r.randrange(200)] = f"new{r.random()}"
            group[len(rows)] = g
            rows.append((len(rows), " ".join(changed), "en", "s", 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    classes = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {i: min(k for k in group if group[k] == g) for i, g in group.items()}
    assert near_duplicates.drop_near_duplicates(docs).count() == 40


def test_attention_learns_from_every_text(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, text_of(i, 60)) for i in range(40)], "doc_id bigint, text string").repartition(4)
    trained = []
    train = language_model._train_on_all
    monkeypatch.setattr(language_model, "_train_on_all", lambda *given: trained.append((given[3], train(*given))) or trained[-1][1])
    monkeypatch.setattr(language_model, "TRAINING_TEXTS", 1)
    assert language_model.score_texts(docs, docs, path).count() == 40
    (start, end), values = trained[0], language_model._values(language_model._count_corpus(docs.select("text"), path))
    windows = language_model.windows_of(pa.array([text_of(i, 60) for i in range(40)]), path)[0]
    opening = language_model.openings(language_model.Model(*values, start[0] @ start[1].T, start[2]), language_model._starts_word(path))
    chance = lambda p: language_model.token_chances(windows, language_model.Model(*values, p[0] @ p[1].T, p[2]), opening)[0].mean()
    assert chance(end) > chance(start)


def test_pairs_within_a_crowd_of_similar_texts_are_linked(spark):
    """Made up for the test: 100 pairs at 0.81 whose texts all derive from one
    template, and so meet many others that are less similar."""
    r, template, texts = random.Random(8), text_of(77, 200).split(), []
    for _ in range(100):
        places = r.sample(range(5, 195, 10), 5)
        base = list(template)
        base[places[0]] = f"new{r.random()}"
        for changed in (places[1:3], places[3:]):
            copy = list(base)
            for at in changed:
                copy[at] = f"new{r.random()}"
            texts.append(" ".join(copy))
    idf = np.full(near_duplicates.TABLE, near_duplicates.FULL_IDF)
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [{tuple(w[i : i + 5]) for i in range(196)} for w in map(str.split, texts)]
    for i in range(len(texts)):
        for k in range(i):
            both = len(sets[i] & sets[k])
            if both >= 0.79 * (392 - both) and near_duplicates.similarities(pa.array([texts[i]]), pa.array([texts[k]]), idf)[0] >= 0.8:
                a, b = sorted((root(i), root(k)))
                parent[b] = a
    # Other texts, so that the template's words are not in a third of all.
    rows = [*enumerate(texts), *((1000 + i, f"other {i}") for i in range(500))]
    classes = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [classes[i] for i in range(len(texts))] == [root(i) for i in range(len(texts))]


def test_weighted_similarity_is_exact():
    a, b = text_of(5, 300), text_of(5, 280) + " other words stand here"
    idf = np.full(near_duplicates.TABLE, near_duplicates.FULL_IDF)

    def weights(t):
        w = t.split()
        n = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        return {k: 1 + math.log(c) for k, c in n.items()}

    x, y = weights(a), weights(b)
    want = sum(min(x.get(k, 0), y.get(k, 0)) for k in x | y) / sum(max(x.get(k, 0), y.get(k, 0)) for k in x | y)
    got = near_duplicates.similarities(pa.array([a, "", None, "one"]), pa.array([b, "", "x", "one"]), idf)
    assert got.tolist() == pytest.approx([want, 0, 0, 1])


def test_licence_expressions():
    allowed = lambda e: licences.permitted(e, {"mit", "apache-2"})
    assert [allowed(e) for e in ("MIT", "GPL-3.0-only OR (mit AND Apache-2.0)", "MIT AND GPL-2.0", "MIT WITH x OR y")] == [True, True, False, True]
    assert [allowed(e) for e in ("", "MIT OR", "(MIT", "MIT)", "MIT MIT", "()", "OR MIT")] == [None] * 7
    found = licences.scan("SPDX-License-Identifier: GPL-3.0-only\nUnder  THE MIT License; apache license, version 2.0")
    assert found[:6] == (16, 2, 7, 11, "apache-2,mit", "apache-2,gpl-3,mit")
    assert licences.scan("") == (0, 0, None, None, "", "", 0.0)


def test_licence_tags_followed_by_other_text():
    tagged = lambda rest: licences.tagged_labels(f"SPDX-License-Identifier: {rest}")
    assert licences.tagged_labels("<!-- SPDX-License-Identifier: MIT -->") == {"mit"}
    assert tagged("(MIT OR Apache-2.0) applies to this file") == {"mit", "apache-2"}
    assert tagged("MIT, see the notice") == tagged("MIT and so on for all files") == {"mit"}
    assert tagged("mit or apache-2.0") == {"mit", "apache-2"} and tagged("") == tagged("(MIT") == set()


def test_archive_round_trip(spark, workdir):
    pages = spark.createDataFrame([(1, "u1", "é" * 50_000), (2, "u2", "é" * 50_000), (3, None, None), (4, "u4", ""), (5, "u5", "a\r\n\r\nb")], "page_id bigint, url string, html string")
    warc.write_archive(pages, workdir + "/w")
    digest = lambda t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()
    want = [(1, 100_000, digest("é" * 50_000), "response", None), (2, 100_000, digest("é" * 50_000), "revisit", 1), (3, 0, digest(""), "response", None),
            (4, 0, digest(""), "revisit", 3), (5, 6, digest("a\r\n\r\nb"), "response", None)]
    assert sorted(map(tuple, warc.read_archive(spark, workdir + "/w").collect())) == want
    some = spark.read.format("warc").load(workdir + "/w").where("record_type = 'revisit' and target_uri like 'u4%'")
    assert [r.target_uri for r in some.collect()] == ["u4"]


def test_languages_and_quality_on_held_out_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language.identify_documents_job(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.95 * len(held)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in quality_model.score_documents_job(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held) > 0.95 * len(held)


def test_language_model_counts_words_exactly(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    tokens = lambda t: [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
    counts = collections.Counter(w for r in docs if zlib.crc32(str(r.doc_id).encode()) % 5 != 1 for w in tokens(r.text))
    total, scale = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    got = {r.doc_id: r for r in language_model.score_documents_job(spark, f"{data_dir}/sf0.01").collect()}
    for r in docs:
        words, row = tokens(r.text), got[r.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - scale for w in words))
        assert row.score < 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    os.environ.setdefault("TOKENIZER_DIR", "")
    for f in (quality_rules.judge_texts, exact_dedup.mark_repeats, mixing.mix_sources, near_duplicates.near_duplicate_classes, licences.scan_licences):
        assert f(none).count() == 0
    assert language.identify(none, language.learn_languages(none)).count() == 0
