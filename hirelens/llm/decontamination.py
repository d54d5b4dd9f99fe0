"""Finds benchmark passages in documents, word for word, as a join on rare words.

A passage is a window of ten consecutive words of a benchmark item. A window
can only occur where its rarest word occurs, so documents are joined on that
word alone. The word's place in the window and the window's length say where
the window would have to lie, and only there are the words compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.graph import kept

WINDOW = 10
SMALL_ROWS = 500_000
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and other non-ASCII characters, with A-Z as a-z."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), _BREAKS)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def sent_whole(small: DataFrame, small_rows: int) -> DataFrame:
    """``small`` marked for broadcast when its counted rows are few; else Spark plans the join."""
    small = kept(small)
    return F.broadcast(small) if small.count() <= small_rows else small


def occurrences(texts: DataFrame, rarest: DataFrame, small_rows: int) -> DataFrame:
    """Places in ``texts`` where a window of ``rarest`` occurs: ``doc_id``, ``start``, ``length``, ``window``.

    Few windows go to every task, which compares them where it reads the text.
    Many are joined with words and their places alone; what they find is then
    compared with the texts, so that each text is moved once and not once per word.
    """
    rarest = kept(rarest)
    few = rarest.count() <= small_rows
    placed = texts.select("doc_id", *(["words"] if few else []), F.posexplode("words").alias("at", "word"))
    found = (
        placed.join(F.broadcast(rarest) if few else rarest, "word")
        .withColumn("start", F.col("at") - F.col("offset"))
        .where("start >= 0")
        .drop("at", "word", "offset")
    )
    if not few:
        found = found.distinct().join(texts, "doc_id")
    same = "start + length <= size(words) and slice(words, start + 1, length) = window"
    return found.where(same).select("doc_id", "start", "length", "window")


def find_windows(documents: DataFrame, items: DataFrame, width: int = WINDOW, small_rows: int = SMALL_ROWS) -> DataFrame:
    """Places where a window of an item occurs in a document: ``doc_id``, ``start``, ``length``, ``item_id``.

    Tables of up to ``small_rows`` rows are broadcast; results don't depend on it.
    Rows that share a ``doc_id`` count as one document that holds the windows of all.
    """
    split = kept(items.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words")))
    size = F.size("words")
    windows = kept(
        split.where(size > 0)
        .select(
            "item_id", "words", F.least(size, F.lit(width)).alias("length"),
            F.explode(F.sequence(F.lit(1), F.greatest(size - width + 1, F.lit(1)))).alias("at"),
        )
        .select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("window"))
        .distinct()
    )
    texts = documents.where("doc_id is not null").select("doc_id", words_of(F.col("text")).alias("words"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = texts.select(F.explode("words").alias("word")).join(sent_whole(vocabulary, small_rows), "word").groupBy("word").count()
    # The rarest word of each distinct window; one that no document holds rules the window out.
    distinct = windows.select("window", "length").distinct()
    rarest = (
        distinct.select("window", "length", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "offset")).alias("rare"))
        .where("rare.count > 0")
        .select("window", "length", "rare.word", "rare.offset")
    )
    places = occurrences(texts, rarest, small_rows)
    return places.join(sent_whole(windows.select("window", "item_id"), small_rows), "window").select(
        "doc_id", "start", "length", "item_id"
    )


def contamination(documents: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Per document, its words, how many lie inside a benchmark window, and the ids of those items.

    An item of fewer than ``width`` words, but not none, is one window. Null and
    empty texts have no words and are never hit; rows with a null id are left
    out; repeated items count once. Returns ``doc_id``, ``n_words``, ``n_hit``
    and ``items`` (sorted as strings).
    """
    found = kept(find_windows(documents, items, width))
    # A word counts once: each start adds what lies beyond the furthest end so far.
    order = Window.partitionBy("doc_id").orderBy("start")
    spans = found.groupBy("doc_id", "start").agg((F.col("start") + F.max("length")).alias("end"))
    reached = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hit = (
        spans.withColumn("new", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"))
    )
    named = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    counted = documents.where("doc_id is not null").select(
        "doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words")
    )
    return (
        counted.join(hit.join(named, "doc_id"), "doc_id", "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every document against all benchmark items, with a digest of the items it repeats."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination(documents, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
