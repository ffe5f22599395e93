"""Byte-level BPE encoding by dynamic programming over prefixes.

The BPE encoding of a text ends in one certain token, and so does that of
each of its prefixes. An automaton over the vocabulary names every token that
is a suffix of a prefix; the last token is the one that may follow the last
token of what stands before it, that is, the one for which encoding both
together leaves both as they are. Following those tokens back from the end
gives the ids, in time linear in the length even for one endless word.

The vocabulary is a ``tokenizers`` JSON file with a byte-level BPE model,
given by path; its special tokens are split off first, as that library does.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cragline.llm.text import slices

#: How byte-level models split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it has a visible Latin-1 form, else the next from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + i) for i in range(256))
    return [chr(b) if b in visible else next(others) for b in range(256)]


class _Memory(dict):
    """Encodings of pieces met so far; forgotten when there are too many."""

    def __init__(self, encode, most: int = 1 << 18):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.encode(piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class PrefixBpe:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        letters = byte_letters()
        self._letters = dict(enumerate(letters))
        byte_of = {c: b for b, c in enumerate(letters)}
        self._bytes = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        self._automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            self._bytes[i] = bytes(byte_of[c] for c in token)
            self._automaton.add_word(token, (len(token), i))
        self._automaton.make_automaton()
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self._special.items():
            self._bytes[i] = content.encode()
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        # Merge order by pair, and per token the pair it is made of.
        self._order: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int, int]] = {}
        for order, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocab[left], vocab[right]
            self._order[a, b] = order
            self._made_of.setdefault(vocab[left + right], (order, a, b))
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._split = regex.compile(SPLIT)
        # A match of SPLIT starts at every space that has white space on one
        # side at most, so a text may be cut there and its parts remembered.
        self._inner_space = regex.compile(r"\s \s")
        self._words = _Memory(self._encode_word)
        self._first_parts = _Memory(self._encode_part, 1 << 15)
        self._parts = _Memory(lambda part: self._encode_part(" " + part))
        self._joined = np.frombuffer(b"".join(self._bytes), np.uint8)
        self._lengths = np.array([len(b) for b in self._bytes])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def forget(self) -> None:
        """Drop what was remembered of the texts met so far."""
        for memory in (self._words, self._first_parts, self._parts, self._fits):
            memory.clear()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at the left (1) or right (2) edge of a token while it is
        merged, from its outer byte up, each with the merge that ends it."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge, piece, ends = [], token, NEVER
            while piece in self._made_of:
                edge.append((piece, ends))
                ends, piece = self._made_of[piece][0], self._made_of[piece][side]
            edge = self._edges[token, side] = [*edge, (piece, ends)][::-1]
        return edge

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` together leaves the two
        as they are: no merge across the border comes before the merges that
        take the two pieces beside it away. Of equal merges the left one
        comes first."""
        fits = self._fits.get((a, b))
        if fits is None:
            left, right = self._edge(a, 2), self._edge(b, 1)
            i = j = 0
            while True:
                (x, x_ends), (y, y_ends) = left[i], right[j]
                across = self._order.get((x, y), NEVER)
                if across < x_ends and across <= y_ends:
                    fits = False
                elif x_ends == y_ends == NEVER:
                    fits = True
                else:
                    i, j = (i + 1, j) if x_ends <= y_ends else (i, j + 1)
                    continue
                break
            if len(self._fits) >= 1 << 19:
                self._fits.clear()
            self._fits[a, b] = fits
        return fits

    def _encode_part(self, part: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self._split.findall(part)))

    def _encode_word(self, word: str) -> bytes:
        coded = word.encode("utf-8", "replace").decode("latin-1").translate(self._letters)
        last, size = [-1] * (len(coded) + 1), [0] * (len(coded) + 1)
        for at, (length, token) in self._automaton.iter(coded):
            end = at + 1
            if not size[end]:
                before = end - length
                if not before or size[before] and self._may_follow(last[before], token):
                    last[end], size[end] = token, length
        ids, at = [], len(coded)
        while at:
            ids.append(last[at])
            at -= size[at]
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self._at_special.split(text) if self._at_special else [text]:
            if part in self._special:
                out.append(self._special[part].to_bytes(4, "little"))
            elif self._inner_space.search(part):
                out.append(self._encode_part(part))
            else:
                first, *others = part.split(" ")
                out.append(self._first_parts[first])
                out.extend(map(self._parts.__getitem__, others))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are not UTF-8 become U+FFFD."""
        out, tokens = [], np.frombuffer(ids, "<u4")
        for at in range(0, len(tokens), 1 << 16):
            part = tokens[at : at + (1 << 16)]
            lengths = self._lengths[part]
            ends = np.cumsum(lengths)
            places = np.repeat(self._starts[part] - ends + lengths, lengths)
            places += np.arange(len(places))
            out.append(self._joined[places].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> PrefixBpe:
    """One encoder per file and process, so Python workers build it once."""
    return PrefixBpe(path)


def _each_text(docs: DataFrame, vocabulary: str, text: str, keep: tuple[str, ...], schema: str, columns) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            for part in slices(batch, len(keep), 1 << 20):
                rows = (tuple(columns(bpe, x.as_py() or "")) for x in part.column(len(keep)))
                made = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *made], names=[*keep, *(c.split()[0] for c in schema.split(", "))])
        # The process lives on and may do other work next.
        bpe.forget()

    narrow = docs.select(*keep, text)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[: len(keep)])
    return narrow.mapInArrow(run, f"{kept}, {schema}")


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``, the token ids of each whole text; null counts as
    empty and has none. Beside them ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the text decoded
    from them)."""

    def columns(bpe: PrefixBpe, x: str):
        ids = bpe.encode(x)
        yield np.frombuffer(ids, "<u4").astype("i8")
        yield len(ids) // 4
        yield hashlib.sha256(ids).hexdigest()
        yield hashlib.sha256(bpe.decode(ids).encode()).hexdigest()

    return _each_text(docs, vocabulary, text, (key,), "ids array<bigint>, n_tokens bigint, ids_sha256 string, decoded_sha256 string", columns)


def token_digests(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``encode_texts`` without the ids, to compare encodings without moving them."""
    return encode_texts(docs, vocabulary, text, key).drop("ids")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the vocabulary defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary or default_vocabulary())
