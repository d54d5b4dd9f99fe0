"""Bounded training samples, byte profiles of texts, and linear models over them."""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import ship_package

WIDTH = 4096


def held_out(part: int, of: int):
    """True for documents kept out of training: those whose id, written out, has this CRC-32 remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % of == part


def training_texts(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts with their ``label``, about ``most`` for each label at the largest, picked by a hash of the id.

    ``labels`` has ``doc_id`` and ``label`` and few distinct labels. The sample
    is at most a few times ``most`` rows, so it is sent to all executors and the
    texts are read where they lie.
    """
    labels = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    counts = labels.groupBy("label").count()
    share = F.lit(1_000_000.0) * most / F.col("count")
    picked = labels.join(counts, "label").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return documents.select("doc_id", "text").where("text <> ''").join(
        F.broadcast(picked.select("doc_id", "label")), "doc_id"
    )


def profiles(texts: list[bytes], letters_only: bool) -> np.ndarray:
    """One row per text: how often each group of byte triples occurs, as unit vectors of square roots.

    With ``letters_only``, case and everything between words is left out of account.
    Otherwise the last column tells how much of a text repeats the word before, if that is over a tenth.
    """
    codes = np.arange(256, dtype=np.uint32)
    if letters_only:
        codes[65:91] += 32
        codes[:65] = codes[91:97] = codes[123:128] = 32
    out = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in zip(out, texts):
        b = codes[np.frombuffer(text, np.uint8)] if text else codes[:0]
        if len(b) > 2:
            triple = (b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(0x9E3779B1)
            row += np.sqrt(np.bincount(triple >> np.uint32(20), minlength=WIDTH))
        elif len(b):
            row[int(b.sum()) % WIDTH] = 1
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    if not letters_only:
        words = [t.split() for t in texts]
        repeats = np.array([sum(map(eq, w, w[1:])) / (len(w) or 1) for w in words])
        out[:, -1] = np.where(repeats > 0.1, 2 * repeats, 0)
    return out


def training_profiles(sample: DataFrame, letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Profiles and labels of a bounded sample, computed on the executors and brought to the driver."""
    ship_package()

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                texts = [t.as_py() for t in part.column("text").cast(pa.binary())]
                rows = [r.tobytes() for r in profiles(texts, letters_only).astype(np.float16)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array(rows)], ["doc_id", "label", "profile"]
                )

    kind = sample.schema["label"].dataType.simpleString()
    rows = sample.select("doc_id", "label", "text").mapInArrow(run, f"doc_id long, label {kind}, profile binary")
    found = sorted(rows.collect())
    x = np.frombuffer(b"".join(r.profile for r in found), np.float16).reshape(-1, WIDTH).astype(np.float32)
    return x, np.array([r.label for r in found])


def fit_margin(x: np.ndarray, positive: np.ndarray, steps: int = 120, penalty: float = 1e-4) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; the last weight is the constant.

    Both classes weigh the same however many rows they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w
