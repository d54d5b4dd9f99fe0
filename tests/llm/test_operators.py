"""Text and vector operators against brute force, the tokenizers' own output and held-out labels.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import bpe
from hirelens.llm.bpe import Encoder, Vocabulary, decode, encode, round_trip
from hirelens.llm.decontamination import contamination, find_windows, occurrences, words_of
from hirelens.llm.jaccard import similar_texts
from hirelens.llm.language import identify_languages
from hirelens.llm.near_vectors import near_vectors, passes_for
from hirelens.llm.quality import score_quality
from hirelens.llm.sharding import shard_by_size, smallest_capacity
from hirelens.llm.substring_dedup import remove_repeats
from hirelens.llm.token_counts import PieceCounter, read_pieces
from hirelens.llm.toxicity import Lexicon, score_toxicity

SCHEMA = "doc_id long, text string, _units string, node long"
ODD = [None, "", " \n\t ", "one", "É!", "a " * 30_000]


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def table(spark, texts):
    """Documents with ids from 0 and extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoding_matches_the_tokenizer(tokenizer):
    from tokenizers import Tokenizer

    draw = random.Random(1)
    texts = ["", " ", "a<|endoftext|> b", "  x\n\n y\t", "aaaa" * 50, "don't I'LL \x85\x1c²½"]
    texts += ["".join(draw.choice("ab the\n'sé漢1!_🎉²") for _ in range(50)) for _ in range(500)]
    want = [e.ids for e in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]
    got = Encoder(Vocabulary(tokenizer)).encode_all(texts)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in got] == want


def test_decoding_returns_the_text(spark, tokenizer):
    df = table(spark, ODD).withColumn("ids", encode(F.col("text"), tokenizer))
    rows = df.select("text", decode(F.col("ids"), tokenizer).alias("back")).collect()
    assert all(r["back"] == (r["text"] or "") for r in rows)


def test_digests_match_the_tokenizer_in_little_memory(spark, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "KEPT", 20_000)
    monkeypatch.setattr(bpe, "AT_ONCE", 300)
    texts = [*ODD, *(" ".join(words(s, 40)) for s in range(60)), "a<|endoftext|> b"]
    model, sha = Tokenizer.from_str(tokenizer), lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for e in model.encode_batch([t or "" for t in texts], add_special_tokens=False):
        back = model.decode(e.ids, skip_special_tokens=False)
        want.append((len(e.ids), sha(np.array(e.ids, "<u4").tobytes()), sha(back.encode())))
    rows = table(spark, texts).select("doc_id", round_trip(F.col("text"), tokenizer).alias("r")).orderBy("doc_id")
    assert [tuple(r["r"]) for r in rows.collect()] == want
    assert table(spark, texts).where("doc_id < 0").select(round_trip(F.col("text"), tokenizer)).count() == 0


def test_full_encoder_keeps_the_parts_of_its_last_texts(monkeypatch, tokenizer):
    monkeypatch.setattr(bpe, "KEPT", 0)
    encoder, texts, learnt = Encoder(Vocabulary(tokenizer)), ["one two, three", "one three four."], []
    first = encoder.encode_all(texts)
    monkeypatch.setattr(encoder, "learn", lambda words: learnt.extend(words) or Encoder.learn(encoder, words))
    assert encoder.encode_all(texts) == first
    assert learnt == ["one"]


def test_repeated_passage_goes_from_later_texts_only(spark):
    passage = " ".join(words(0, 60))
    around = [" ".join(words(s, 40)) for s in range(1, 5)]
    texts = [f"{around[0]} {passage} {around[1]}", f"{around[2]} {passage} {around[3]}", around[0][:90], *ODD]
    rows = remove_repeats(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows if r["doc_id"] != 1] == [t for i, t in enumerate(texts) if i != 1]
    cut = rows[1]
    assert passage not in cut["text"] and cut["text"].startswith(around[2]) and cut["text"].endswith(around[3])
    gone = "".join(texts[1][r["start"] : r["stop"]] for r in cut["removed"])
    assert gone in passage and len(gone.split()) >= 25


def test_repeated_passages_are_cut_whole(spark):
    texts, want = [], []
    for i in range(300):
        passage, around = " ".join(words(5 * i, 51)), [" ".join(words(5 * i + k, 30)) for k in range(1, 5)]
        texts += [f"{around[0]} {passage} {around[1]}", f"{around[2]} {passage} {around[3]}"]
        want += [texts[-2], f"{around[2]}  {around[3]}"]
    got = [r["text"] for r in remove_repeats(table(spark, texts)).orderBy("doc_id").collect()]
    assert sum(a != b for a, b in zip(got, want)) == 0


def test_similar_texts_match_brute_force(spark):
    draw, texts = random.Random(2), list(ODD)
    for s in range(12):
        base = words(s, draw.choice([3, 12, 60, 200]))
        for _ in range(4):
            copy = [w if draw.random() > 0.02 else "new" for w in base]
            texts.append(" ".join(copy))
    sets = [set(zip(*(t.split()[i:] for i in range(min(4, len(t.split())))))) if t and t.split() else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {tuple(r) for r in similar_texts(table(spark, texts), 4, 85).collect()}
    assert got == {(i, len(sets[i]), group[i]) for i in range(len(texts))}


def test_benchmark_windows_match_brute_force(spark):
    item = words(5, 14)
    texts = [" ".join(words(6, 20) + item[2:13] + words(7, 5)), " ".join(item[:9]), "Short, item!", *ODD]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "short ITEM"), (3, None), (4, "")], "item_id long, text string")
    rows = contamination(table(spark, texts), items).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["items"]) for r in rows] == [(11, ["1"]), (0, []), (2, ["2"])] + [(0, [])] * len(ODD)
    count = lambda t: len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or ""))
    assert [r["n_words"] for r in rows] == [count(t) for t in texts]


def test_windows_are_the_same_however_many_there_are(spark):
    pool = words(8, 30)
    draw = random.Random(8)
    text = lambda n: " ".join(draw.choice(pool) for _ in range(n))
    long = [text(400) for _ in range(4)]
    items = [*(" ".join(t.split()[k : k + 15]) for t in long for k in (0, 90, 385)), text(12), pool[0], "", None]
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # The last two rows share an id.
    docs = table(spark, [*long, text(50), *ODD]).union(table(spark, [long[3]]).selectExpr("3L", "text", "_units", "node"))
    few, many = find_windows(docs, items), find_windows(docs, items, small_rows=0)
    assert set(few.collect()) == set(many.collect()) and few.count() > 50

    distinct = items.where("text <> ''").select(words_of(F.col("text")).alias("window"))
    rarest = distinct.selectExpr("window", "size(window) AS length", "window[0] AS word", "0 AS offset")
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    plan = occurrences(texts, rarest, 0)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    nodes = [n for n in plan.split("\n\n") if "hashpartitioning(word#" in n]
    assert nodes and not any("words#" in n for n in nodes)


def test_shards_are_even_and_keep_equal_texts(spark):
    texts = ["same text"] * 40 + [" ".join(words(s, 5 + s % 9)) for s in range(300)]
    rows = shard_by_size(table(spark, texts), 4).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert len(rows) == len(texts) and max(sizes) <= sum(sizes) / 4 + 400
    assert len({r["shard"] for r in rows if r["doc_id"] < 40}) == 1
    for s in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def cuts_of(sizes: list[int], capacity: int) -> int:
    """Shards that a greedy cut fills with this capacity."""
    shards, room = 0, 0
    for size in sizes:
        if size > room:
            shards, room = shards + 1, capacity
        room -= size
    return shards


@pytest.mark.parametrize("groups,shards", [(1, 1), (1, 4), (3, 1), (4, 4), (7, 3), (20, 6), (20, 16)])
def test_capacity_is_the_smallest(spark, groups, shards):
    draw = random.Random(groups * shards)
    sizes = [draw.randint(1, 90) for _ in range(groups)]
    ends = [sum(sizes[: i + 1]) for i in range(groups)]
    cuts = smallest_capacity(spark.createDataFrame([(e,) for e in ends], "end long"), ends[-1], max(sizes), shards)
    least = next(c for c in range(max(sizes), ends[-1] + 1) if cuts_of(sizes, c) <= shards)
    assert cuts[-1] == ends[-1] and len(cuts) <= shards and set(cuts) <= set(ends)
    assert max(b - a for a, b in zip([0, *cuts], cuts)) == least


def test_as_many_shards_as_texts(spark):
    rows = shard_by_size(table(spark, ["a", "bb", "c" * 9, "d" * 40]), 4).collect()
    assert sorted(r["shard"] for r in rows) == [0, 1, 2, 3]


def test_a_text_with_very_many_copies_leaves_no_shard_empty(spark):
    texts = ["same text"] * 900 + ["other text"] * 500 + [" ".join(words(s, 3)) for s in range(800)]
    for n in (8, 16):
        rows = shard_by_size(table(spark, texts), n).collect()
        shards = [[r for r in rows if r["shard"] == s] for s in range(n)]
        sizes = sorted(sum(r["size"] for r in shard) for shard in shards)
        assert sizes[-2:] == [11 * 500, 10 * 900]
        assert sizes[0] > 0 and sizes[-3] == 21 * -(-800 // (n - 2))
        assert all(sorted(r["slot"] for r in shard) == list(range(len(shard))) for shard in shards)


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((30, 16))
    vectors = np.concatenate([c + 0.1 * draw.standard_normal((6, 16)) for c in centres])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, vectors[0].tolist(), [1.0, 2.0]]
    rows = [(i, v if v is None else list(map(float, v))) for i, v in enumerate([*vectors, *odd])]
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.vstack([vectors, vectors[:1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    want = {i: int(n) for i, n in enumerate(links[:-1])} | {len(vectors) + i: 0 for i in range(6)}
    want[len(vectors) + 4] = int(links[-1])
    assert got == want


def test_near_vectors_are_found_in_a_dense_cluster(spark):
    draw = np.random.default_rng(1)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    # Vectors with a mutual cosine of about 0.8; each of the last 1000 is at 0.951 to one of the first.
    cluster = unit(2 * unit(draw.standard_normal(100)) + unit(draw.standard_normal((9000, 100))))
    first = cluster[:1000]
    away = draw.standard_normal(first.shape)
    away = unit(away - (away * first).sum(axis=1, keepdims=True) * first)
    vectors = np.vstack([cluster, 0.951 * first + (1 - 0.951**2) ** 0.5 * away])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("vec_id >= 9000")
    assert got.where("component_id = vec_id - 9000").count() >= 995


def test_keys_grow_with_the_crowd():
    draw = np.random.default_rng(2)
    near = 3 * np.eye(50)[0] + 0.2 * draw.standard_normal((200, 50))
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    (few, short), (many, long) = (passes_for(near, n, 0.99) for n in (10**4, 10**10))
    assert few < many and short < 64 < long


def test_token_counts_match_the_unigram_model():
    from tokenizers import Tokenizer, models

    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    least = min(pieces.values())
    unknown = [(f"<0x{b:02X}>", least) for b in range(256)]
    model = Tokenizer(models.Unigram([("<unk>", least), *pieces.items(), *unknown], 0, True))
    draw, counter = random.Random(3), PieceCounter(pieces)
    texts = ["".join(draw.choice("abc  the\nñ漢ing🎉") for _ in range(40)) for _ in range(500)]
    assert [counter.count(t) for t in texts] == [len(model.encode("▁" + t.replace(" ", "▁")).ids) for t in texts]
    assert counter.count("") == 0


def test_lexicon_forgives_one_edit_in_longer_terms():
    lexicon = Lexicon(["clown", "scum", "blorg*"])
    found = {w: lexicon.match(w) for w in ["clown", "clwn", "cloown", "cl0wn", "clo", "scum", "scun", "blorging"]}
    near = ("clown", 1)
    assert found == {
        "clown": ("clown", 0), "clwn": near, "cloown": near, "cl0wn": near, "clo": None,
        "scum": ("scum", 0), "scun": None, "blorging": ("blorg*", 0),
    }


def test_learnt_scores_hold_on_texts_kept_out(spark):
    good = [" ".join(words(s, 40)) for s in range(120)]
    # Made-up abuse and made-up shouting.
    bad = [" ".join(words(s, 20) + ["clown"] + words(s + 999, 20)) for s in range(120)]
    loud = [t.upper().replace(" ", "!! ") for t in good]
    labels = lambda n: spark.range(2 * n).where("id % 120 < 80").select(F.col("id").alias("doc_id"), (F.col("id") >= n).cast("int").alias("label"))
    for score, texts in ((score_toxicity, good + bad), (score_quality, loud + good)):
        rows = score(table(spark, texts + ODD), labels(120)).collect()
        assert all((r["score"] >= 0.5) == (r["doc_id"] >= 120) for r in rows if r["doc_id"] < 240)
        assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == 240 + len(ODD)


def test_languages_of_one_family_are_told_apart(spark):
    samples = {"fr": "le les des une dans pour avec être", "es": "el los las una para con del ser", "de": "der die das und ist nicht mit ein", "en": "the of and that with from this was"}
    draw, texts, names = random.Random(4), [], []
    for name, common in samples.items():
        for _ in range(40):
            texts.append(" ".join(draw.choice(common.split()) for _ in range(30)))
            names.append(name)
    known = spark.createDataFrame([(i, n) for i, n in enumerate(names) if i % 4], "doc_id long, label string")
    rows = identify_languages(table(spark, [*texts, None, "", "12 !", "½ ²"]), known).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == names + ["und"] * 4


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, ["x"]).where("doc_id < 0")
    labels = empty.select("doc_id", F.lit(1).alias("label"))
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for df in (
        remove_repeats(empty), similar_texts(empty), contamination(empty, items), shard_by_size(empty, 4),
        near_vectors(vectors), score_toxicity(empty, labels), score_quality(empty, labels),
        identify_languages(empty, labels.withColumn("label", F.lit("en"))),
    ):
        assert df.count() == 0
