"""Names the language of a text: first its family, then the language within it.

One linear support vector machine per family tells it from the others. Within
the chosen family, one machine for each two languages votes, so that closely
related languages are told apart by what differs between just those two.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.labelled import fit_margin, held_out, profiles, training_profiles, training_texts
from hirelens.session import ship_package

SAMPLE = 600
UNKNOWN = "und"
# Languages by family, as ISO 639-1 codes; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "uralic": "et fi hu",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
}


def family_of(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language in codes.split()), language)


def fit_languages(x: np.ndarray, languages: np.ndarray) -> dict:
    """Machines for families and for pairs of languages within one."""
    members: dict[str, list[str]] = {}
    for language in sorted(set(languages.tolist())):
        members.setdefault(family_of(language), []).append(language)
    family = np.array([family_of(v) for v in languages.tolist()])
    one_family = len(members) < 2
    return {
        "members": members,
        "families": None if one_family else np.stack([fit_margin(x, family == f) for f in members], axis=1),
        "pairs": {
            (a, b): fit_margin(x[(languages == a) | (languages == b)], languages[(languages == a) | (languages == b)] == a)
            for group in members.values()
            for a, b in combinations(group, 2)
        },
    }


def name_languages(model: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and certainty (0 to 1) of each profile."""
    sure = lambda margin: 1 / (1 + np.exp(-3 * margin))
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    families = list(model["members"].values())
    margins = np.ones((len(x), 1)) if model["families"] is None else x @ model["families"]
    family, score = margins.argmax(axis=1), sure(margins.max(axis=1))
    names = np.empty(len(x), object)
    for i, group in enumerate(families):
        rows = np.flatnonzero(family == i)
        votes = np.zeros((len(rows), len(group)))
        least = np.full((len(rows), len(group)), 1.0)
        for a, b in combinations(range(len(group)), 2):
            for_a = sure(x[rows] @ model["pairs"][group[a], group[b]])
            # Certainty breaks ties between equal numbers of votes.
            votes[:, a] += (for_a >= 0.5) + 1e-3 * for_a
            votes[:, b] += (for_a < 0.5) + 1e-3 * (1 - for_a)
            least[:, a] = np.minimum(least[:, a], for_a)
            least[:, b] = np.minimum(least[:, b], 1 - for_a)
        won = votes.argmax(axis=1)
        names[rows] = np.array(group, object)[won]
        score[rows] *= least[np.arange(len(rows)), won]
    return names, score


def identify_languages(documents: DataFrame, training: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``doc_id``, learnt from ``training`` (``doc_id``, ``label``).

    About ``sample`` texts of each language are used for training. A text that
    is null or has no letter, or any text if nothing could be learnt, is "und"
    with score 0. Only the text counts in a prediction.
    """
    ship_package()
    x, languages = training_profiles(training_texts(documents, training, sample), letters_only=True)
    model = fit_languages(x, languages) if len(x) else None

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                part = batch.slice(lo, 512)
                texts = [t or "" for t in part.column("text").to_pylist()]
                names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                rows = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))] if model else []
                if rows:
                    names[rows], score[rows] = name_languages(
                        model, profiles([texts[i].encode() for i in rows], letters_only=True)
                    )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the known ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    apart = held_out(2, 4)
    known = documents.where(~apart).select("doc_id", F.col("lang").alias("label"))
    return identify_languages(documents, known).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
