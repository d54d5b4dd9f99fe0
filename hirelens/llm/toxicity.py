"""Scores texts for abuse by a lexicon that forgives misspelling and heeds quotation.

The lexicon is learnt from labelled texts: words, and word beginnings whose
endings vary, that toxic texts hold and others do not. It is stored as a trie.
A Levenshtein automaton runs over the trie, so one pass over a word finds every
entry within one edit; states are built when first needed. Each find is then
weighed by how it is used: between quotation marks or beside a word that
reports speech it counts for less, as the labelled texts show.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.labelled import held_out, training_texts
from hirelens.session import ship_package

SAMPLE = 6000
MOST_TERMS = 500
SHORTEST, LONGEST = 4, 9
LEAST_TEXTS = 5
EDIT_LENGTH = 5
NEARBY = 8
WORDS_KEPT = 400_000
QUOTES = frozenset('"“”«»„')
REPORTS = frozenset("said says say quote quoted quotes called wrote reported".split())
# How often a text is toxic that holds such a find, before any is seen: by edits and quotation.
PRIOR = {(0, False): 0.9, (1, False): 0.7, (0, True): 0.3, (1, True): 0.2}
PRIOR_TEXTS = 5
TOKEN = re.compile(r'[^\W_]+|["“”«»„]')


class Lexicon:
    """Terms in a trie, matched through an automaton; ``term*`` stands for any word that begins so."""

    def __init__(self, terms: list[str]):
        self.after: list[dict[str, int]] = [{}, {}]
        self.ends: dict[int, str] = {}
        self.open: set[int] = set()
        self.exact = {1}
        for term in terms:
            word = term.rstrip("*")
            # Short terms and beginnings stand apart, at root 1, where no edit is allowed.
            at = 0 if word == term and len(word) >= EDIT_LENGTH else 1
            for c in word:
                if c not in self.after[at]:
                    self.after.append({})
                    self.after[at][c] = len(self.after) - 1
                    if at in self.exact:
                        self.exact.add(len(self.after) - 1)
                at = self.after[at][c]
            self.ends[at] = term
            if word != term:
                self.open.add(at)
        self.sets: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[str, int] | None] = []
        self.start = self.state({(0, 0), (1, 0)})
        self.dead = self.state(set())

    def state(self, places: set[tuple[int, int]]) -> int:
        """Number of the automaton state with these places (trie node, edits so far)."""
        # A letter of the term may be missing from the word.
        places |= {(n, 1) for at, edits in places if not edits and at not in self.exact for n in self.after[at].values()}
        key = frozenset(places)
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            ends = [(edits, self.ends[at]) for at, edits in key if at in self.ends]
            self.found.append(min(ends)[::-1] if ends else None)
        return self.numbers[key]

    def move(self, state: int, c: str) -> int:
        places = set()
        for at, edits in self.sets[state]:
            if c in self.after[at]:
                places.add((self.after[at][c], edits))
            if at in self.open:
                places.add((at, edits))
            elif not edits and at not in self.exact:
                places.add((at, 1))
                places |= {(n, 1) for n in self.after[at].values()}
        self.moves[state][c] = to = self.state(places)
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The term this word stands for and the edits between them."""
        at, moves, dead = self.start, self.moves, self.dead
        for c in word:
            to = moves[at].get(c)
            at = self.move(at, c) if to is None else to
            if at == dead:
                return None
        return self.found[at]


class Finder:
    """Finds terms in texts, with their edits and whether each is quoted or reported."""

    def __init__(self, terms: list[str]):
        self.lexicon = Lexicon(terms)
        self.clean: set[str] = set()
        self.hits: dict[str, tuple[str, int]] = {}

    def find(self, text: str) -> set[tuple[str, int, bool]]:
        words = TOKEN.findall(text.lower())
        held = set(words)
        for word in held.difference(self.clean, self.hits):
            if len(self.clean) >= WORDS_KEPT:
                self.clean.clear()
            if hit := self.lexicon.match(word):
                self.hits[word] = hit
            else:
                self.clean.add(word)
        if held.isdisjoint(self.hits):
            return set()
        out = set()
        for i, word in enumerate(words):
            if word in self.hits:
                before, after = words[max(0, i - NEARBY) : i], words[i + 1 : i + 1 + NEARBY]
                between = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
                out.add((*self.hits[word], between or not REPORTS.isdisjoint(before[-3:])))
        return out


def count_terms(sample: DataFrame) -> DataFrame:
    """Words and word beginnings with the number of toxic and other texts that hold them.

    ``contexts`` has one of 64 bits set for each word found before the term in
    toxic texts. A term that only copies of one text hold has few of them.
    """
    ship_package()

    def run(batches):
        for batch in batches:
            toxic, other, contexts = Counter(), Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = TOKEN.findall(text.lower())
                held: dict[str, int] = {}
                for before, word in zip(["", *words], words):
                    if len(word) >= SHORTEST:
                        bit = 1 << crc32(before.encode()) % 63
                        for term in (word, *(word[:n] + "*" for n in range(SHORTEST, min(LONGEST, len(word)) + 1))):
                            held[term] = held.get(term, 0) | bit
                (toxic if label else other).update(held.keys())
                if label:
                    for term, bits in held.items():
                        contexts[term] |= bits
            terms = list(toxic | other)
            columns = [pa.array([c[t] for t in terms], pa.int64()) for c in (toxic, other, contexts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *columns], ["term", "toxic", "other", "contexts"]
            )

    return (
        sample.select("text", "label")
        .mapInArrow(run, "term string, toxic long, other long, contexts long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.bit_or("contexts").alias("contexts"))
    )


def choose_terms(counts: dict[str, int], most: int = MOST_TERMS) -> list[str]:
    """Drops beginnings that one longer term explains, and terms that a kept beginning covers.

    The ``most`` terms that most toxic texts hold are returned.
    """
    best: Counter = Counter()
    for term, n in counts.items():
        word = term.rstrip("*")
        for k in range(SHORTEST, len(word) + (word == term)):
            best[word[:k] + "*"] = max(best[word[:k] + "*"], n)
    kept: dict[str, None] = {}
    for term in sorted(counts, key=lambda t: (len(t.rstrip("*")), t)):
        word = term.rstrip("*")
        covered = any(word[:k] + "*" in kept for k in range(SHORTEST, len(word) + 1))
        if not covered and (word == term or best[term] < 0.8 * counts[term]):
            kept[term] = None
    return sorted(kept, key=lambda t: (-counts[t], t))[:most]


def learn_lexicon(sample: DataFrame, most_terms: int = MOST_TERMS) -> dict[tuple[str, int, bool], float]:
    """Terms and the chance that a text is toxic which holds them in each way of use."""
    sample = sample.where("label in (0, 1)").dropDuplicates(["text", "label"])
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    least = max(LEAST_TEXTS, totals.get(1, 0) // 200)
    clear = F.col("toxic") / max(1, totals.get(1, 0)) > 20 * F.col("other") / max(1, totals.get(0, 0))
    # As many contexts as independent texts would show, or nearly half of that.
    varied = F.bit_count("contexts") >= F.greatest(F.lit(LEAST_TEXTS), 0.4 * 63 * (1 - F.exp(-F.col("toxic") / 63)))
    found = count_terms(sample).where((F.col("toxic") >= least) & clear & varied)
    ranked = found.orderBy(F.desc("toxic"), "term").limit(40 * most_terms).collect()
    terms = choose_terms({r["term"]: r["toxic"] for r in ranked}, most_terms)
    if not terms:
        return {}

    def run(batches):
        finder = Finder(terms)
        for batch in batches:
            rows = [
                (*find, label)
                for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())
                for find in finder.find(text)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["term", "edits", "quoted", "label"])

    used = (
        sample.select("text", F.col("label").cast("long"))
        .mapInArrow(run, "term string, edits long, quoted boolean, label long")
        .groupBy("term", "edits", "quoted")
        .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts"))
        .collect()
    )
    ways: dict[tuple[int, bool], float] = {}
    for way, prior in PRIOR.items():
        rows = [r for r in used if (r["edits"], r["quoted"]) == way]
        toxic, texts = (sum(r[c] for r in rows) for c in ("toxic", "texts"))
        ways[way] = (toxic + PRIOR_TEXTS * prior) / (texts + PRIOR_TEXTS)
    seen = {(r["term"], r["edits"], r["quoted"]): (r["toxic"], r["texts"]) for r in used}
    return {
        (t, *way): (seen.get((t, *way), (0, 0))[0] + PRIOR_TEXTS * p) / (seen.get((t, *way), (0, 0))[1] + PRIOR_TEXTS)
        for t in terms
        for way, p in ways.items()
    }


def score_toxicity(
    documents: DataFrame, training: DataFrame, sample: int = SAMPLE, most_terms: int = MOST_TERMS
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``terms``, the lexicon entries found.

    The lexicon is learnt from ``training`` (``doc_id``, ``label`` 1 for toxic),
    with about ``sample`` texts of each label. It keeps the ``most_terms`` terms
    that most toxic texts hold, picked from 40 times as many words and
    beginnings; raise it for languages or lists with more. Finds add up as independent
    signs. Null and empty texts, and all texts if nothing was learnt, score 0.
    """
    ship_package()
    weights = learn_lexicon(training_texts(documents, training, sample), most_terms)
    terms = list(dict.fromkeys(t for t, _, _ in weights))

    def run(batches):
        finder = Finder(terms)
        for batch in batches:
            finds = [finder.find(t.as_py() or "") if terms else set() for t in batch.column("text")]
            score = [1 - float(np.prod([1 - weights[f] for f in found])) for found in finds]
            names = [sorted({t for t, _, _ in found}) for found in finds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score, pa.float64()), pa.array(names, pa.list_(pa.string()))],
                ["doc_id", "score", "terms"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, terms array<string>"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    apart = held_out(0, 5)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    known = labels.where(~apart).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(documents, known).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms"
    )
