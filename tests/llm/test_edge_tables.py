"""Empty tables, columns with clashing names and long runs of tags. All rows
are made up for the tests."""

import os
import time

from cragline.llm import language_model, licences, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_an_archive_of_no_pages_and_one_with_text_ids(spark, workdir):
    schema = "page_id string, url string, html string, id int, target_uri int"
    warc.write_archive(spark.createDataFrame([], schema), f"{workdir}/none")
    assert warc.read_archive(spark, f"{workdir}/none").collect() == []
    pages = [("b-2", "u", "<p>", 1, 1), ("a-1", "v", "<p>", 1, 1), ("c", None, None, 1, 1)]
    warc.write_archive(spark.createDataFrame(pages, schema), f"{workdir}/some")
    got = {r.page_id: (r.record_type, r.refers_to) for r in warc.read_archive(spark, f"{workdir}/some", "string").collect()}
    assert got == {"a-1": ("response", None), "b-2": ("revisit", "a-1"), "c": ("response", None)}


def test_scores_with_clashing_columns(spark):
    rows = [(i, f"the river runs north {i}", 1, 1, "x") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, id int, word string")
    assert language_model.score_texts(docs, docs, VOCABULARY).count() == 12


def test_many_licence_tags_take_one_scan():
    text = "SPDX-License-Identifier: MIT\n" * 20_000
    begin = time.monotonic()
    assert licences.scan(text)[5] == "mit"
    assert time.monotonic() - begin < 20
