"""Turns the documents table into token ids for training, in five stages.

Each stage takes what the one before kept. Between stages the documents are
written as Parquet to the cluster's shared folder and read again, so a failed
run loses one stage at most and no plan grows with the number of stages. Stages
set small Arrow batches first, which bounds what Python holds of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.bpe import encode
from hirelens.llm.decontamination import find_windows
from hirelens.llm.jaccard import similar_texts
from hirelens.llm.quality import score_quality
from hirelens.llm.substring_dedup import remove_repeats
from hirelens.session import configure, new_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that resemble those labelled as poor; null and empty texts go too."""
    configure(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scores = score_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return docs.join(scores.where("score < 0.5").select("doc_id"), "doc_id", "left_anti").where("text <> ''").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 % of its five-word runs.

    Of repeated rows, equal in ``doc_id`` and text, one stays. Rows without an id all stay.
    """
    configure(spark)
    others = similar_texts(docs, n=5, percent=80).where("doc_id <> component_id").select("doc_id")
    left = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    # Repeated ids are few, so only their rows are moved.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = left.join(repeated, "doc_id", "left_anti")
    return single.unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; a text with nothing else in it goes.

    Null and empty texts stay as they are.
    """
    configure(spark)
    left = remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return left.where("size(removed) = 0 or trim(text) <> ''").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a whole shorter item.

    Null and empty texts hold none and stay.
    """
    configure(spark)
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    held = find_windows(docs, items).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, in the vocabulary that the folder TOKENIZER_DIR holds.

    Null and empty texts get an empty list.
    """
    configure(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        ids = encode(F.col("text"), f.read())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_texts),
    ("similar_texts", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_texts),
    ("encode", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the encoded documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
