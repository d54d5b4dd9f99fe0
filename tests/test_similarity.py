"""Connected components, repost clusters and near-duplicate descriptions."""

import random

import pytest
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators.components import connected_components
from hirelens.operators.similar import similar_pairs
from hirelens.plans import crawl, similarity


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, group in pairs:
        find(node)
        if group in groups:
            a, b = find(node), find(groups[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            groups[group] = node
    return {n: find(n) for n in parent}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    # A long chain, a hot group holding many nodes, and random links.
    pairs = [(f"n{i:04d}", f"chain{i // 2 + i % 2}") for i in range(60)]
    pairs += [(f"h{i:04d}", "hot") for i in range(200)]
    pairs += [(f"r{rnd.randint(0, 300):04d}", f"g{rnd.randint(0, 150)}") for _ in range(400)]
    got = connected_components(spark.createDataFrame(pairs, "node string, group string"))
    assert {r.node: r.component for r in got.collect()} == union_find(pairs)


def test_components_compute_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def note(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    pairs = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z")], "node string, group string")
    got = connected_components(pairs.mapInArrow(note, pairs.schema)).collect()
    assert sorted(map(tuple, got)) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")]
    assert read.value == 5


def test_repost_clusters_match_union_find(spark, tiny):
    built = crawl.build_postings(spark, tiny).where("job_id is not null").collect()
    pairs = [
        (r.job_id, tuple(getattr(r, c) for c in schemas.REPOST_KEY))
        for r in built
        if any(getattr(r, c) is not None for c in schemas.EMPTY_FIELDS)
    ]
    comp = union_find(pairs)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = similarity.repost_clusters(spark, tiny).collect()
    assert {r.job_id: (r.cluster_id, r.cluster_size) for r in got} == {
        j: (c, sizes[c]) for j, c in comp.items()
    }


def test_near_duplicates_group_edited_descriptions(spark):
    # Made-up descriptions: two edits of one text and one unrelated text.
    base = " ".join(f"word{i}" for i in range(120))
    edited = base.replace("word60", "changed60")
    rows = [
        ("1000000001", "Acme", base),
        ("1000000002", "Acme Corp", edited),
        ("1000000003", "Other", " ".join(f"term{i}" for i in range(120))),
        ("1000000004", "Acme", base),
    ]
    df = spark.createDataFrame(rows, "job_id string, company string, descriptions string")
    got = similarity.near_duplicates(df).collect()
    assert {r.job_id for r in got} == {"1000000001", "1000000002", "1000000004"}
    assert {r.group_id for r in got} == {"1000000001"}
    assert all(r.n_variants == 2 and r.similarity >= 0.8 for r in got)


def test_near_duplicates_are_told_apart_at_the_threshold(spark):
    # Made-up descriptions of 200 five-word runs; 178 of 222 shared is just over 80 %, 177 of 223 just under.
    rows = []
    for i in range(24):
        text, changed = [f"w{i}x{j}" for j in range(204)], 22 + i % 2
        edited = text[:-changed] + [f"new{i}x{j}" for j in range(changed)]
        rows += [(f"{i:02d}a", "Acme", " ".join(text)), (f"{i:02d}b", "Acme", ", ".join(edited).upper())]
    df = spark.createDataFrame(rows, "job_id string, company string, descriptions string")
    got = {r.job_id: (r.group_id, round(r.similarity, 6)) for r in similarity.near_duplicates(df).collect()}
    assert set(got) == {f"{i:02d}{c}" for i in range(0, 24, 2) for c in "ab"}
    assert all(got[f"{i:02d}{c}"][0] == f"{i:02d}a" for i in range(0, 24, 2) for c in "ab")
    assert {s for _, s in got.values()} == {1.0, round(178 / 222, 6)}


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_pairs_match_brute_force(spark, percent):
    rnd = random.Random(percent)
    sets = {}
    for i in range(40):
        base = rnd.sample(range(60), rnd.randint(1, 25))
        for j in range(4):
            sets[f"{i:02d}{j}"] = sorted({x if rnd.random() > 0.08 else rnd.randrange(60) for x in base})
    sets["none"] = []
    got = similar_pairs(spark.createDataFrame(list(sets.items()), "node string, runs array<long>"), percent)
    want = {
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(set(sets[a]) & set(sets[b])) >= percent * len(set(sets[a]) | set(sets[b]))
    }
    assert sorted(map(tuple, got.collect())) == sorted(want)
