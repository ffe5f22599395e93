"""Licence notices in texts: phrases, identifier tags and their expressions.

One Aho-Corasick automaton looks for all notice phrases at once, over the
text reduced to its words with one space between them, so that a phrase is
found whatever case, punctuation or line breaks stand in it. Where an
identifier tag stands, the licence expression behind it (``MIT OR (Apache-2.0
AND BSD-3-Clause)``) is parsed with a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Notices whose places are counted.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices that only add their label.
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "under the bsd license": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n*#<>\"']*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[^\s()]+")
#: How tightly the operators bind.
BINDING = {"or": 1, "and": 2, "with": 3}

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def evaluate(expression: str, licence: Callable[[str], set | bool], join: dict[str, Callable]):
    """The value of a licence expression: ``licence`` values each identifier,
    ``join`` combines two values by ``and``, ``or`` or ``with``. ``with`` binds
    most tightly, then ``and``; operators may be in any case. None if the
    expression is malformed."""
    values: list = []
    waiting: list[str] = []

    def apply() -> bool:
        if waiting[-1] == "(" or len(values) < 2:
            return False
        right, left = values.pop(), values.pop()
        values.append(join[waiting.pop()](left, right))
        return True

    after_value = False
    for token in _TOKEN.findall(expression):
        operator = token.lower()
        if operator in BINDING:
            if not after_value:
                return None
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[operator]:
                if not apply():
                    return None
            waiting.append(operator)
            after_value = False
        elif token == ")":
            while after_value and waiting and waiting[-1] != "(":
                if not apply():
                    return None
            if not after_value or not waiting:
                return None
            waiting.pop()
        elif after_value:
            return None
        elif token == "(":
            waiting.append(token)
        else:
            values.append(licence(token))
            after_value = True
    while waiting:
        if not after_value or not apply():
            return None
    return values[0] if len(values) == 1 else None


def label_of(identifier: str) -> str:
    """The label of a licence identifier: ``Apache-2.0`` and ``apache-2``
    agree, as do the versions of one Creative Commons licence."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-\d[\d.]*$", "", name) if name.startswith("cc-") else re.sub(r"\.0$", "", name)


def leading_expression(line: str) -> str:
    """The longest licence expression that the line starts with. Operators are
    in capitals here, as "and" and "or" may go on with prose."""
    end, depth, after_value = 0, 0, False
    for found in _TOKEN.finditer(line):
        token = found[0]
        if token in ("AND", "OR", "WITH", ")"):
            if not after_value or token == ")" and not depth:
                break
            depth -= token == ")"
            after_value = token == ")"
        elif after_value:
            break
        else:
            depth += token == "("
            after_value = token != "("
        if after_value and not depth:
            end = found.end()
        if token[-1] in ".,;:":
            break
    return line[:end].rstrip(".,;:")


def tagged_labels(text: str) -> set[str]:
    """The labels of all licences in the expressions behind identifier tags;
    an exception (``with``) adds none of its own."""
    both = {"and": set.union, "or": set.union, "with": lambda licence, exception: licence}
    labels = lambda expression: evaluate(expression, lambda x: {label_of(x)}, both)
    lines = (m[1].rstrip(" \t.,;:") for m in _TAGGED.finditer(text))
    found = (labels(line) or labels(leading_expression(line)) for line in lines)
    return set().union(*(x for x in found if x))


def permitted(expression: str, allowed: set[str]) -> bool | None:
    """Whether the allowed labels suffice to use what is under ``expression``."""
    rules = {"and": lambda a, b: a and b, "or": lambda a, b: a or b, "with": lambda licence, exception: licence}
    return evaluate(expression, lambda x: label_of(x) in allowed, rules)


@lru_cache(maxsize=1)
def _phrases() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**MORE_PHRASES, TAG: "", **BASE_PHRASES}.items():
        # Spaces on both sides: whole words only.
        automaton.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in BASE_PHRASES))
    automaton.make_automaton()
    return automaton


def scan(text: str) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score."""
    words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
    plain = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts, base, labels, more, tagged = [], set(), set(), 0, False
    for end, (length, label, is_base) in _phrases().iter(plain):
        if is_base:
            starts.append(end - length)
            base.add(label)
        elif label:
            more += 1
            labels.add(label)
        else:
            tagged = True
    if tagged:
        found = tagged_labels(text)
        more += len(found)
        labels |= found
    place = lambda at: plain.count(" ", 0, at)
    first, last = (place(min(starts)), place(max(starts))) if starts else (None, None)
    # Every further piece of evidence halves the doubt.
    score = 1 - 0.5 ** min(len(starts) + more, 50)
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(base | labels)), score


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``; ``n_base``, ``first_word`` and ``last_word``
    of the base notices (words counted from 0; null without a notice);
    ``base_labels`` and ``labels``, comma-joined; ``score``, from 0 for no
    notice towards 1. Words are runs of a-z, 0-9 and non-ASCII characters
    after lower-casing A-Z. Null counts as empty; repeated rows each give a
    row, an empty table none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*(scan(x.as_py() or "") for x in batch.column(1)), strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
                made = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *made], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
                )

    narrow = docs.select(docs[key].alias("doc_id"), text)
    schema = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, {schema}")


def scan_document_licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
