"""Scores texts by the labelled texts most like them.

Byte profiles of a labelled sample are reduced to their main latent directions.
Every document is placed in the same space, compared by cosine with every
labelled text in blocks of matrix products, and takes the similarity-weighted
vote of the nearest ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.labelled import held_out, profiles, training_profiles, training_texts
from hirelens.session import ship_package

SAMPLE = 1000
DIRECTIONS = 64
NEIGHBOURS = 15


def fit_neighbours(x: np.ndarray, labels: np.ndarray, directions: int = DIRECTIONS) -> dict:
    """Latent directions and the labelled vectors within them."""
    rarity = np.log(len(x) / (1 + np.count_nonzero(x, axis=0))).clip(0.1).astype(np.float32)
    weighted = x * rarity
    values, vectors = np.linalg.eigh(weighted.T @ weighted if len(x) > x.shape[1] else weighted @ weighted.T)
    vectors = vectors[:, np.argsort(values)[::-1][:directions]]
    if len(x) <= x.shape[1]:
        vectors = weighted.T @ vectors
        vectors /= np.maximum(np.linalg.norm(vectors, axis=0), 1e-9)
    model = {"project": (rarity[:, None] * vectors).astype(np.float32), "labels": labels.astype(np.float32)}
    return model | {"known": place(model, x)}


def place(model: dict, x: np.ndarray) -> np.ndarray:
    """Profiles as unit vectors of the latent space."""
    out = x @ model["project"]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def vote(model: dict, x: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 among the nearest labelled texts, each weighted by its cosine."""
    cosine = place(model, x) @ model["known"].T
    k = min(neighbours, cosine.shape[1])
    near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.take_along_axis(cosine, near, axis=1).clip(1e-3) ** 4
    return (weight * model["labels"][near]).sum(axis=1) / weight.sum(axis=1)


def score_quality(documents: DataFrame, training: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score``, the likelihood of label 1, learnt from ``training`` (``doc_id``, ``label``).

    About ``sample`` texts of each label serve as neighbours. Null and empty
    texts score 0; if nothing could be learnt, all other texts score 1.
    """
    ship_package()
    x, labels = training_profiles(training_texts(documents, training, sample), letters_only=False)
    model = fit_neighbours(x, labels) if len(x) else None

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                texts = [t.as_py() or b"" for t in part.column("text").cast(pa.binary())]
                score = vote(model, profiles(texts, letters_only=False)) if model else np.ones(len(texts))
                score = np.where([bool(t) for t in texts], score, 0).clip(0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    apart = held_out(1, 3)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    known = labels.where(~apart).select("doc_id", F.col("quality").alias("label"))
    return score_quality(documents, known).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
