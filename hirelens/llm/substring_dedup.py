"""Removes passages that an earlier document already holds.

Lines are hashed in units, but a pasted passage need not fill a line, so a text
is cut into short chunks of words whose ends depend only on the words around
them: a passage gives the same chunks wherever it stands. Two neighbouring
chunks make a unit. Units are normalised (case, white space, punctuation),
grouped by digest over the whole collection, and kept only where they occur
first, in order of ``doc_id`` and place in the text. Chunks at a passage's ends
also depend on words outside it, so each run of repeated units is then extended
word by word along its first occurrence, and the passage is cut whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.graph import kept
from hirelens.llm.words import WordHasher, mix
from hirelens.session import ship_package

MIN_WORDS = 25
REACH = 4
# Every ASCII byte but letters and digits parts words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def chunk_starts(words, reach: int = REACH):
    """Word positions where chunks start: the pair of words there hashes lower than those around it."""
    n = len(words)
    pair = np.full(n + 2 * reach, np.iinfo(np.uint64).max, np.uint64)
    pair[reach : reach + n - 1] = mix(words[:-1] * np.uint64(3) + words[1:])
    here, least = pair[reach : reach + n], np.ones(n, bool)
    for d in range(1, reach + 1):
        least &= here < pair[reach - d : reach - d + n]
        least &= here <= pair[reach + d : reach + d + n]
    least[0] = True
    return np.flatnonzero(least)


def text_units(documents: DataFrame) -> DataFrame:
    """One row per unit: its digest, document, and first and last word."""
    ship_package()

    def run(batches):
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            ids, sizes, parts = [], [], []
            texts = batch.column("text").cast(pa.binary())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                words = hasher(text.as_py())[0]
                if not len(words):
                    continue
                cuts = np.append(chunk_starts(words), len(words))
                lo, hi = cuts[:-1], cuts[1:]
                digest = hasher.spans(words, lo, hi).view(np.int64)
                parts.append((digest, lo, hi))
                ids.append(doc_id)
                sizes.append(len(lo))
            if parts:
                digest, *places = (np.concatenate(p) for p in zip(*parts))
                columns = [digest, np.repeat(ids, sizes), *(p.astype(np.int32) for p in places)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["digest", "doc_id", "lo", "hi"]
                )

    return (
        documents.where("text is not null and doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(run, "digest long, doc_id long, lo int, hi int")
    )


def surroundings(dealt: DataFrame, repeated: DataFrame) -> DataFrame:
    """The words before and after each repeated unit where it occurs first, as 32-bit hashes.

    ``dealt`` holds whole documents (``row``) dealt out by id (``id``). It is joined and
    read as it stands, so that Spark moves the texts once for this and the cutting.

    They reach past the neighbouring chunk and the words that decide where it
    ends: a text that matches further shares the next unit too.
    """
    ship_package()

    def run(batches):
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            rows = []
            texts = pc.struct_field(batch.column("row"), "text").cast(pa.binary())
            for text, units in zip(texts, batch.column("units").to_pylist()):
                if not units or not text.is_valid:
                    continue
                words = hasher(text.as_py())[0]
                cuts, short = np.append(chunk_starts(words), len(words)), words.astype(np.uint32)
                for u in held_units(hasher, words, units):
                    lo, hi = u["lo"], u["hi"]
                    start = cuts[max(0, np.searchsorted(cuts, lo) - 1)] - REACH - 1
                    stop = cuts[min(len(cuts) - 1, np.searchsorted(cuts, hi) + 1)] + REACH + 2
                    rows.append((u["digest"], short[max(0, start) : lo].tobytes(), short[hi:stop].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["digest", "before", "after"])

    units = repeated.groupBy(F.col("first.doc_id").alias("id")).agg(
        F.collect_list(F.struct("digest", "first.lo", "first.hi")).alias("units")
    )
    return (
        dealt.join(units, "id", "left")
        .select("row", "units")
        .mapInArrow(run, "digest long, before binary, after binary")
        .dropDuplicates(["digest"])
    )


def held_units(hasher: WordHasher, words: np.ndarray, units: list[dict]) -> list[dict]:
    """Those of ``units`` that this text holds; others come from a row with the same ``doc_id``."""
    units = [u for u in units if u["hi"] <= len(words)]
    if not units:
        return units
    lo, hi = (np.array([u[k] for u in units]) for k in ("lo", "hi"))
    digests = hasher.spans(words, lo, hi).view(np.int64).tolist()
    return [u for u, digest in zip(units, digests) if u["digest"] == digest]


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading values that two arrays share."""
    n = min(len(a), len(b))
    return int(np.argmin(np.append(a[:n] == b[:n], False)))


def repeated_runs(words: np.ndarray, units: list[dict]) -> list[list[int]]:
    """First and last word of each repeated passage, extended along its first occurrence."""
    runs = []
    for u in sorted(units, key=lambda u: u["lo"]):
        if runs and u["lo"] <= runs[-1][1]:
            if u["hi"] > runs[-1][1]:
                runs[-1][1], runs[-1][3] = u["hi"], u["after"]
        else:
            runs.append([u["lo"], u["hi"], u["before"], u["after"]])
    short, out = words.astype(np.uint32), []
    for lo, hi, before, after in runs:
        before, after = (np.frombuffer(b or b"", np.uint32) for b in (before, after))
        lo -= _matching(short[max(0, lo - len(before)) : lo][::-1], before[::-1])
        hi += _matching(short[hi : hi + len(after)], after)
        if out and lo <= out[-1][1]:
            out[-1] = [min(lo, out[-1][0]), max(hi, out[-1][1])]
        else:
            out.append([lo, hi])
    return out


def _cut(min_words: int):
    """Column function that takes repeated units out of a text and reports the places."""
    ship_package()
    kind = pa.struct(
        [("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]
    )

    def cut(texts: pa.Array, units: pa.Array) -> pa.Array:
        out, hasher = [], WordHasher(SEPARATORS)
        for text, found in zip(texts, units.to_pylist()):
            text, runs = text.as_py(), []
            if text and found:
                data = text.encode()
                words, starts, ends = hasher(data)
                runs = repeated_runs(words, held_units(hasher, words, found))
            runs = [r for r in runs if r[1] - r[0] >= min_words]
            if not runs:
                out.append({"text": text, "removed": []})
                continue
            left, removed, at, chars = [], [], 0, 0
            for lo, hi in runs:
                start, stop = starts[lo], ends[hi - 1]
                before, gone = data[at:start].decode(), data[start:stop].decode()
                left.append(before)
                chars += len(before)
                removed.append({"start": chars, "stop": chars + len(gone)})
                chars, at = chars + len(gone), stop
            left.append(data[at:].decode())
            out.append({"text": "".join(left), "removed": removed})
        return pa.array(out, kind)

    return F.arrow_udf(cut, "text string, removed array<struct<start: int, stop: int>>")


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and their places in ``removed``.

    ``removed`` lists the character offsets [start, stop) in the original text.
    Only repeated passages of ``min_words`` words or more are cut, so short common phrases and notices stay. Null and
    empty texts come back unchanged; rows that share a ``doc_id`` count as one
    document; other columns pass through, but for one named ``removed``.
    """
    first = F.min(F.struct("doc_id", "lo", "hi")).alias("first")
    repeated = kept(
        text_units(documents)
        .groupBy("digest")
        .agg(first, F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    # Packed in one column, the documents may have columns of any name.
    packed = documents.select(
        F.col("doc_id").cast("long").alias("id"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    )
    dealt = packed.repartition("id")
    places = (
        text_units(documents)
        .join(repeated.join(surroundings(dealt, repeated), "digest", "left"), "digest")
        .where("struct(doc_id, lo, hi) > first")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_list(F.struct("digest", "lo", "hi", "before", "after")).alias("units"))
    )
    done = dealt.join(places, "id", "left").select("row", _cut(min_words)(F.col("row.text"), F.col("units")).alias("cut"))
    same = [c for c in documents.columns if c != "removed"]
    return done.select(
        *[F.col("cut.text" if c == "text" else f"row.`{c}`").alias(c) for c in same], F.col("cut.removed")
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, with what was cut and from where."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "text", "removed", (F.size("removed") > 0).alias("repeats")
    )
