"""Counts the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece in a word; going through
them by end position, each position keeps the best score and the number of
pieces that reach it. Between equal scores the piece that starts first stays,
as in the tokenizers themselves. A character that is no piece costs ten less
than the worst piece and counts one token for each of its bytes.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import ship_package

SPACE = "▁"
UNKNOWN_COST = 10.0
PARTS_KEPT = 600_000


def read_pieces(model_path: str) -> dict[str, float]:
    """The text pieces of a SentencePiece file with log probabilities.

    A file of merges ranks its pieces instead of weighing them; their
    probabilities are then taken to fall with the rank, as words' do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(ids, key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / (r + 1) for r in range(len(ranked))))
    return {model.id_to_piece(i): -math.log(r + 1) - total for r, i in enumerate(ranked)}


class PieceCounter:
    """Counts pieces; ``pieces`` maps each piece of the vocabulary to its log probability."""

    def __init__(self, pieces: dict[str, float]):
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that span words are not supported")
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_COST
        # Words with the marks before them: no piece crosses from a word to the next mark.
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.known: dict[str, int] = {}

    def count_part(self, part: str) -> int:
        """Pieces of the best split of one part."""
        n = len(part)
        best, pieces, single = [0.0] + [-math.inf] * n, [0] * (n + 1), -1
        reached = 0
        for last, (size, score) in self.matches.iter(part):
            end = last + 1
            while reached < last:
                reached += 1
                if single < reached:
                    self.pass_unknown(part, reached, best, pieces)
            score += best[end - size]
            if score > best[end]:
                best[end], pieces[end] = score, pieces[end - size] + 1
            if size == 1:
                single = end
        while reached < n:
            reached += 1
            if single < reached:
                self.pass_unknown(part, reached, best, pieces)
        return pieces[n]

    def pass_unknown(self, part: str, end: int, best: list, pieces: list) -> None:
        """Lets the character before ``end``, which is no piece, stand as its bytes."""
        score = self.unknown + best[end - 1]
        if score > best[end]:
            best[end], pieces[end] = score, pieces[end - 1] + len(part[end - 1].encode())

    def count(self, text: str) -> int:
        if not text:
            return 0
        known, total = self.known, 0
        for part in self.parts(SPACE + text.replace(" ", SPACE)):
            n = known.get(part)
            if n is None:
                if len(known) >= PARTS_KEPT:
                    known.clear()
                n = known[part] = self.count_part(part)
            total += n
        return total


def token_count(text: Column, pieces: dict[str, float]) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""
    ship_package()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(pieces)
        for batch in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in batch], pa.int64())

    return F.arrow_udf(run, "long")(text)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, over the pieces of ``piece_bpe_32k.model`` in the tokenizer folder."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return documents.select("doc_id", token_count(F.col("text"), pieces).alias("n_tokens"))
