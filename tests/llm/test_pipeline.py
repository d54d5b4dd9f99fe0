"""What each stage of the corpus pipeline keeps, on small tables made up for the tests."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline


def text(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")


@pytest.fixture
def tables(spark, workdir):
    """Folder with labels (even ids are good texts) and one benchmark item."""
    labels = [(i, (i + 1) % 2) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, text(99, 15))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def test_poor_texts_go(spark, tables):
    good, poor = text(1, 60).split(), text(2, 60).split()
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(poor if i % 2 else good, k=50))) for i in range(60)]
    left = pipeline.keep_good_texts(spark, documents(spark, [*rows, (70, None), (71, "")]), tables)
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(0, 60, 2))


def test_one_of_similar_texts_stays(spark, tables):
    base = text(4)
    rows = [(5, base), (3, base + " more"), (4, text(5)), (4, text(5)), (4, text(6)), (9, None), (None, "x"), (None, "x")]
    left = pipeline.keep_one_of_similar(spark, documents(spark, rows), tables)
    want = [(3, base + " more"), (4, text(5)), (4, text(6)), (9, None), (None, "x"), (None, "x")]
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=repr) == sorted(want, key=repr)


def test_repeated_passages_are_cut(spark, tables):
    shared = text(7, 60)
    rows = [(1, f"{text(8)} {shared}"), (2, f"{shared} {text(9)}"), (3, shared), (4, None), (5, "")]
    left = {r["doc_id"]: r["text"] for r in pipeline.cut_repeated_passages(spark, documents(spark, rows), tables).collect()}
    assert left.pop(2).strip() == text(9)
    assert left == {1: rows[0][1], 4: None, 5: ""}


def test_benchmark_texts_go(spark, tables):
    item = text(99, 15).split()
    rows = [(1, f"{text(1)} {' '.join(item[3:13]).upper()}."), (2, f"{text(1)} {' '.join(item[:9])}"), (3, None), (4, "")]
    left = pipeline.drop_benchmark_texts(spark, documents(spark, rows), tables)
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4]


def test_texts_are_encoded(spark, tables):
    rows = [(1, text(1)), (2, "  É 漢字\n\n1234!"), (3, None), (4, "")]
    model = Tokenizer.from_file(f"{pipeline.os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    want = {i: model.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    got = pipeline.encode_texts(spark, documents(spark, rows), tables).collect()
    assert {r["doc_id"]: r["ids"] for r in got} == want and all(r["n_tokens"] == len(r["ids"]) for r in got)
