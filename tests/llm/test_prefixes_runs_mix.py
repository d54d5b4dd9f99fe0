"""Conversation prefix trees, periodic runs and source mixes against plain-Python versions.

All conversations and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from hirelens.llm import conversation_prefixes
from hirelens.llm.conversation_prefixes import prefix_tree
from hirelens.llm.periodic_runs import find_runs, periodic_runs
from hirelens.llm.source_mix import mix_sources

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>, key string, keys int"


def expected_tree(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or ())
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
            if d:
                children[path[: d - 1]].add(path[:d])
    rows = set()
    for node, inside in members.items():
        below = [v for v in members if v[: len(node)] == node]
        saved = sum((len(members[v]) - 1) * len(v[-1][1].encode()) for v in below if v)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[v] for v in below)
        rows.add((min(inside), len(node), parent, len(inside), len(children[node]), leaves, saved, digest))
    return rows


@pytest.mark.parametrize("piece", [3, 10_000])
def test_prefix_tree_matches_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_prefixes, "PIECE", piece)
    draw = random.Random(1)
    turn = lambda: (draw.choice(["user", "system", None]), draw.choice(["", "hi", "é!", None, "a longer turn"]))
    # Ids don't follow the order of lengths, so a short conversation may end inside a smaller id's path.
    some = [(i, [turn() for _ in range(draw.randrange(5))]) for i in draw.sample(range(1000), 150)]
    some += [(2000 + i, [("user", "same"), ("assistant", "copy")]) for i in range(40)]
    some += [(3000, None), (3001, [("user", "x")] * 300)]
    rows = [(i, t, "extra", 1) for i, t in some] + [(None, [("user", "no id")], "extra", 1)]
    got = prefix_tree(spark.createDataFrame(rows, CONVERSATIONS)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected_tree(some)


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((*run, period) for run, period in found.items())


def test_runs_match_brute_force():
    draw = random.Random(2)
    texts = [[], [b"a"] * 5, [b"a"] * 6, [b"a"] * 500, [b"a", b"b"] * 4, [b"A", b"a"] * 9]
    for _ in range(600):
        letters = draw.choice([b"ab", b"abc", b"abcde"])
        word = lambda: bytes([draw.choice(letters)])
        words, period = [word() for _ in range(draw.randrange(60))], [word() for _ in range(draw.randint(1, 9))]
        at = draw.randint(0, len(words))
        words[at:at] = (period * 9)[: draw.randint(1, 9 * len(period))]
        texts.append(words)
    assert find_runs(texts) == [expected_runs(w) for w in texts]


def test_runs_are_collapsed_and_odd_texts_pass(spark):
    texts = ["x a b a b a b a b y", "no run", None, "", " \t\n", "é " * 20_000, "a a " * 6, "go go go go go"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] * 2
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    want = ["x a b y", "no run", "", "", "", "é", "a a", "go go go go go"]
    assert sorted((r["doc_id"], bytes(r["text"]).decode()) for r in got) == sorted(2 * list(enumerate(want)))
    assert {tuple(map(tuple, r["runs"])) for r in got if r["doc_id"] == 0} == {((1, 8, 2),)}


def test_mix_meets_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * draw.choice([1, 5, 40, 300]), draw.choice("AbcdéF") if i % 3 else "hot", 1) for i in range(900)]
    rows += [(900 + i, t, None, 1) for i, t in enumerate([None, "", " one\ttwo\n", "w " * 9000, "w " * 50])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(documents).collect()
    words = {i: len((t or "").split()) for i, t, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in got} == words and len(got) == len(rows)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)

    names = sorted({r[2] for r in rows}, key=lambda s: (s is None, s or ""))
    size = {s: sum(words[r[0]] for r in rows if r[2] == s) for s in names}
    weight, full, target = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set(), {}
    for _ in names:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        among = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * size[s] if s in full else left * weight[s] / among for s in names}
        full |= {s for s in names if target[s] > 2 * size[s]}
    for s in names:
        mine = [r for r in got if r["source"] == s]
        assert all(r["target"] == pytest.approx(target[s]) and r["source_size"] == size[s] for r in mine)
        assert abs(sum(r["taken"] for r in mine) - target[s]) <= 30
    again = mix_sources(documents.repartition(5)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_empty_tables(spark):
    assert prefix_tree(spark.createDataFrame([], CONVERSATIONS)).count() == 0
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert periodic_runs(documents).count() == 0 and mix_sources(documents).count() == 0
    blank = documents.union(spark.createDataFrame([(1, None, "a")], documents.schema))
    assert [r["taken"] for r in mix_sources(blank).collect()] == [0]
