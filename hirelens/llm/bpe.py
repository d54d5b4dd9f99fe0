"""Byte-level BPE encoding and decoding, exact with the tokenizer's own file.

Distinct words are walked as a trie: in sorted order, each word keeps the
states of the prefix it shares with the word before. The state of a prefix is
the last token of its encoding, and a word's tokens are read backwards from
its last state, so a prefix that many words share is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import ship_package

# Memory that parts of texts seen before may take in a task, in bytes, and half of it for token pairs.
KEPT = 96 << 20
# What an entry of these tables takes beside its own characters and tokens.
ENTRY = 200
# Characters of text that are taken apart at once.
AT_ONCE = 4 << 20
# How GPT-2 style byte-level tokenizers cut a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same cuts in the quicker standard library, for texts without the characters below.
PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"


def unusual() -> frozenset[str]:
    """Characters that the standard library files under another class: numerals that are no digits, and separators."""
    every = map(chr, range(sys.maxunicode + 1))
    numerals = (c for c in every if c.isnumeric() and not (c.isdecimal() or c.isalpha()))
    return frozenset(numerals) | frozenset("\x1c\x1d\x1e\x1f")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special strings of a byte-level BPE file (its JSON text)."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = split["type"] == "ByteLevel" and split["use_regex"]
        if model["type"] != "BPE" or not plain or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE files are supported")
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        ids = model["vocab"]
        self.ids = {as_bytes(t): i for t, i in ids.items() if t not in self.special}
        self.text = {i: t for t, i in self.ids.items()}
        self.text |= {i: s.encode() for s, i in self.special.items()}
        self.merged, self.halves = {}, {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            made = ids[a + b]
            self.merged[ids[a], ids[b]] = rank
            self.halves.setdefault(made, (rank, ids[a], ids[b]))


class Encoder:
    """Encodes texts; keeps what it has seen, in bounded memory."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.split = regex.compile(SPLIT).findall
        self.plain_split = re.compile(PLAIN_SPLIT).findall
        self.unusual = unusual()
        self.matches = ahocorasick.Automaton()
        for token, i in vocabulary.ids.items():
            self.matches.add_word(token.decode("latin-1"), (i, len(token)))
        self.matches.make_automaton()
        self.parts: dict[str, bytes] = {}
        self.adjoin: dict[int, bool] = {}
        self.held = 0
        self.rims: tuple[dict, dict] = ({}, {})
        marks = sorted(vocabulary.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None

    def rim(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols on one edge of a token as it is built, each with the rank that ends it."""
        if (got := self.rims[side].get(token)) is None:
            got, ends, at = [], float("inf"), token
            while True:
                got.append((at, ends))
                if at not in self.v.halves:
                    break
                ends = self.v.halves[at][0]
                at = self.v.halves[at][1 + side]
            got.reverse()
            self.rims[side][token] = got
        return got

    def can_adjoin(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens apart when they stand side by side."""
        if (known := self.adjoin.get(left << 32 | right)) is None:
            # Replays the merges at the border: the lower rank goes first, the left one on ties.
            a, b, i, j = self.rim(left, 1), self.rim(right, 0), 0, 0
            while True:
                across = self.v.merged.get((a[i][0], b[j][0]), float("inf"))
                if across < a[i][1] and across <= b[j][1]:
                    known = False
                    break
                if i == len(a) - 1 and j == len(b) - 1:
                    known = True
                    break
                if a[i][1] <= b[j][1]:
                    i += 1
                else:
                    j += 1
            if len(self.adjoin) * ENTRY > KEPT // 2:
                self.adjoin.clear()
            self.adjoin[left << 32 | right] = known
        return known

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each word, encoding those not seen before in one walk over their trie."""
        # A word that begins with a space is encoded like the part of a text that follows the space.
        known = {w: self.parts[w[1:]] for w in words if w[0] == " " and w[1:] in self.parts}
        known |= {mark: array("i", [self.v.special[mark]]).tobytes() for mark in words & self.v.special.keys()}
        words = words - known.keys()
        adjoin, can, matches = self.adjoin, self.can_adjoin, self.matches.iter
        before, last, start = "", [-1], [0]
        # A byte is a character here, which keeps the order and the lengths of the bytes.
        for word in sorted([w if w.isascii() else w.encode().decode("latin-1") for w in words]):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], start[shared + 1 :]
            done = shared
            for end, (token, size) in matches(word):
                if end < done:
                    continue
                at = end + 1 - size
                if at:
                    fits = adjoin.get(last[at] << 32 | token)
                    if fits is None:
                        fits = can(last[at], token)
                    if not fits:
                        continue
                last.append(token)
                start.append(at)
                done = end + 1
            out, at = [], len(word)
            while at:
                out.append(last[at])
                at = start[at]
            out.reverse()
            known[word if word.isascii() else word.encode("latin-1").decode()] = array("i", out).tobytes()
            before = word
        return known

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as 32-bit integers in the machine's byte order.

        No token spans a space that follows another kind of character, so texts
        are taken apart at spaces and each distinct part is cut into words once.
        Texts with runs of white space or special strings are cut as a whole.
        """
        rows = [(t or "").split(" ") for t in texts]
        rest = set().union(*[r[1:] for r in rows])
        fresh = rest.difference(self.parts)
        runs = {p for p in rest if not p or p[-1].isspace()}
        runs.update(p for r in rows if r[0][-1:].isspace() or not r[0] for p in r[:1])
        whole = {
            i for i, r in enumerate(rows)
            if not runs.isdisjoint(r) or any(s in (texts[i] or "") for s in self.v.special)
        }
        cuts = {p: [" " + p] if p.isalpha() else self.cut(" " + p) for p in fresh}
        firsts = {i: self.cut_marked(texts[i] or "") if i in whole else self.cut(r[0]) for i, r in enumerate(rows)}
        words = set().union(*cuts.values(), *firsts.values())
        known, parts = self.learn(words).__getitem__, self.parts
        if self.held > KEPT:
            # What these texts hold as well is likely to come again.
            parts = self.parts = {p: parts[p] for p in rest - fresh}
            self.held = sum(map(self.size, parts))
        for p, cut in cuts.items():
            parts[p] = b"".join(map(known, cut))
        self.held += sum(map(self.size, fresh))
        return [
            b"".join(map(known, firsts[i]))
            + (b"" if i in whole else b"".join(map(parts.__getitem__, r[1:])))
            for i, r in enumerate(rows)
        ]

    @staticmethod
    def size(part: str) -> int:
        """Bytes that a part takes; a character and the tokens it becomes take about eight."""
        return ENTRY + 8 * len(part)

    def cut(self, text: str) -> list[str]:
        return (self.plain_split if self.unusual.isdisjoint(text) else self.split)(text)

    def cut_marked(self, text: str) -> list[str]:
        """Words of a text in which special strings stand for themselves."""
        if self.marks is None:
            return self.cut(text)
        special = self.v.special
        return [w for p in self.marks.split(text) for w in ([p] if p in special else self.cut(p))]


def encoded(encoder: Encoder, texts: pa.Array) -> Iterator[bytes]:
    """Token ids of each text of an Arrow column, some texts at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size > AT_ONCE or len(held) == 1024:
            yield from encoder.encode_all(held)
            held, size = [], 0
    yield from encoder.encode_all(held)


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids (array of int) of a text column; null counts as empty.

    ``tokenizer`` is the text of the tokenizer's JSON file, which goes to the
    executors with the job, so they need no file of their own.
    """
    ship_package()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(tokenizer))
        for batch in batches:
            rows = list(encoded(encoder, batch))
            ends = np.cumsum([0, *(len(ids) // 4 for ids in rows)], dtype=np.int32)
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
            yield pa.ListArray.from_arrays(pa.array(ends), flat)

    return F.arrow_udf(run, "array<int>")(text)


def decoded(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text that token ids stand for; bytes that are no valid UTF-8 become U+FFFD."""
    return b"".join(map(vocabulary.text.__getitem__, ids.tolist())).decode("utf-8", "replace")


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids; null counts as no ids."""
    ship_package()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(tokenizer)
        for batch in batches:
            flat, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
            yield pa.array([decoded(vocabulary, flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return F.arrow_udf(run, "string")(ids)


def round_trip(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text, and digests of its token ids and of the text decoded from them.

    Ids are digested as little-endian unsigned 32-bit integers, the decoded text
    in UTF-8, both by SHA-256 in hex. One step does it all, so that neither ids
    nor decoded texts travel.
    """
    ship_package()
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(tokenizer)
        encoder, digest = Encoder(vocabulary), lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for ids in encoded(encoder, batch):
                ids = np.frombuffer(ids, np.int32)
                rows.append((len(ids), digest(ids.astype("<u4")), digest(decoded(vocabulary, ids).encode())))
            yield pa.array([dict(zip(kind.names, r)) for r in rows], kind)

    return F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes it again, and reports length and digests of both.

    A null text counts as empty. ``tokenizer_dir`` holds ``byte_bpe_50k.json``
    and defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return documents.select("doc_id", round_trip(F.col("text"), tokenizer).alias("r")).select("doc_id", "r.*")
