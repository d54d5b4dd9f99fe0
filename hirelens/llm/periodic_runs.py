"""Finds stretches of words that repeat with a fixed period, and collapses them.

A run is a maximal pair: two equal stretches whose neighbouring words differ on
both sides, at a distance (the period) short against their length. The suffixes
of a text, in order, form a tree of LCP intervals. It is walked from the
longest common beginnings down; each interval keeps its suffixes by place, each
with the class of the word on its left. Where two intervals join, suffixes that
become neighbours and differ on the left are a maximal pair, and already the
whole run: nothing is extended or searched further.
"""

from __future__ import annotations

import hashlib
from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirelens.session import ship_package

MIN_LENGTH = 6
MIN_PERIODS = 4
# Words whose texts are sorted together.
BLOCK = 1 << 19


def ordered_suffixes(codes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share two codes or more with another of their text, in order.

    Also gives how many codes each shares with the one before it, 0 at the start
    of a group. Ranks by two codes give ranks by four and so on, until no two
    suffixes are equal; only those still equal are sorted again.
    """
    n, span = len(codes), 2
    several = int(codes.max(initial=0)) + 1
    window = (texts * several + codes) * several + np.append(codes[1:], 0)
    order = np.argsort(window)
    fresh = np.append(True, window[order[1:]] != window[order[:-1]])
    at = np.flatnonzero(fresh)
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = np.repeat(at, np.diff(np.append(at, n))), -1
    held = order[~fresh | ~np.append(fresh[1:], True)]
    order, levels, equal = held, [], held
    while len(equal):
        levels.append((span, rank))
        old = rank[equal]
        key = old * (n + 2) + rank[equal + span] + 1
        by = np.argsort(key)
        equal, key, old = equal[by], key[by], old[by]
        places = np.arange(len(equal))
        fresh = np.append(True, key[1:] != key[:-1])
        group = np.append(True, old[1:] != old[:-1])
        start = np.maximum.accumulate(np.where(fresh, places, 0))
        rank = rank.copy()
        rank[equal] = old + start - np.maximum.accumulate(np.where(group, places, 0))
        equal = equal[~fresh | ~np.append(fresh[1:], True)]
        span *= 2
    order = order[np.argsort(rank[order])]
    a, b, shared = order[:-1], order[1:], np.zeros(len(order), np.int64)
    for span, level in reversed(levels):
        more = np.where(level[a] == level[b], span, 0)
        a, b = a + more, b + more
        shared[1:] += more
    shared[1:] += (codes[a] == codes[b]) & (shared[1:] > 0)
    return order, shared


def maximal_pairs(codes: np.ndarray, texts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(place, distance, length) of maximal pairs of neighbours in one text that share ``least`` codes or more.

    ``texts`` numbers the text of each code; each text ends with a code of its
    own. Only pairs no further apart than their length are given.
    """
    order, shared = ordered_suffixes(codes, texts)
    shared[shared < least] = 0
    inside = (shared > 0) | np.append(shared[1:] > 0, False)
    left = np.append(-1, codes[:-1]).tolist()
    stack: list[tuple[int, list[int]]] = []

    def close(down_to: int):
        """Joins intervals on the stack that share more than ``down_to`` codes with the next suffix."""
        while len(stack) > 1 and stack[-1][0] > down_to:
            length, found = stack.pop()
            below, held = stack.pop()
            if len(found) > len(held):
                found, held = held, found
            spots = [bisect(held, place) for place in found]
            for place, i in zip(found, spots):
                for other in held[max(0, i - 1) : i + 1]:
                    if abs(other - place) <= length and left[other] != left[place]:
                        yield min(place, other), abs(other - place), length
            for place in found:
                insort(held, place)
            stack.append((below, held))

    for place, length in zip(order[inside].tolist(), shared[inside].tolist()):
        yield from close(length)
        if not length:
            stack.clear()
        stack.append((length, [place]))
    yield from close(0)


def find_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[list[tuple]]:
    """(start, length, period) of every run of each text, given as its words, in order."""
    ids: dict = defaultdict(lambda: len(ids))
    # A run shares all but its first period with itself.
    least = min(n - n // min_periods for n in range(min_length, 2 * min_length + min_periods))
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    starts, codes = np.cumsum(sizes) - sizes, np.empty(sizes.sum(), np.int64)
    for start, words in zip(starts.tolist(), texts):
        codes[start : start + len(words)] = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    codes[starts + sizes - 1] = len(ids) + np.arange(len(texts))
    out: list[dict] = [{} for _ in texts]
    text_of = np.repeat(np.arange(len(texts)), sizes)
    for place, period, shared in maximal_pairs(codes, text_of, least):
        length = shared + period
        if length >= max(min_length, min_periods * period):
            found, run = out[text_of[place]], (int(place - starts[text_of[place]]), length)
            found[run] = min(period, found.get(run, period))
    return [sorted((*run, period) for run, period in found.items()) for found in out]


def collapsed(words: list[bytes], runs: list[tuple]) -> list[bytes]:
    """The words without those that only repeat a run's first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def periodic_runs(documents: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """The runs of each document's text, and the text with every run cut to its first period.

    Words are parted by ASCII white space and compared exactly. A run is a
    stretch of ``min_length`` words or more, at least ``min_periods`` times its
    smallest period, that can't be extended. A null text has no words; rows with
    equal ``doc_id`` are treated one by one; other columns are ignored; an
    empty table gives no rows. Returns ``doc_id``, ``runs`` (array of structs
    with ``start`` and ``length`` in words and ``period``, by start, then period)
    and ``text``, the words left, joined by one space (binary, as texts may be very long).
    """
    ship_package()
    run_type = pa.struct([(f, pa.int64()) for f in ("start", "length", "period")])

    def blocks(batches):
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                words = (text.as_py() or b"").split()
                if texts and size + len(words) > BLOCK:
                    yield ids, texts
                    ids, texts, size = [], [], 0
                ids.append(doc_id.as_py())
                texts.append(words)
                size += len(words)
        if texts:
            yield ids, texts

    def run(batches):
        for ids, texts in blocks(batches):
            found = find_runs(texts, min_length, min_periods)
            left = [b" ".join(collapsed(w, r)) for w, r in zip(texts, found)]
            runs = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found]
            columns = [pa.array(ids, pa.int64()), pa.array(runs, pa.list_(run_type)), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text binary"
    )
