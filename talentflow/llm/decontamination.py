"""Benchmark decontamination: which words of which documents repeat benchmark text.

A set join with a prefix filter. Every benchmark item is cut into windows of
consecutive words. A document that contains a window contains each of its
words, so the rarest one (by count over all documents) is enough to find every
candidate. Candidates are bounded by position and length, then compared with
the window word by word. All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Benchmark words looked up in one pass over the documents; more take more passes.
WORDS_PER_PASS = 100_000
# Windows (at most a few hundred bytes each) that are sent to every executor.
BROADCAST_WINDOWS = 50_000


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z in lower case."""
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(win, item_ids): the distinct windows of all items; a shorter item is one window."""
    split = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - F.lit(window - 1), F.lit(1)))
    return (split.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("win"))
            .groupBy("win").agg(F.collect_set("item_id").alias("item_ids")))


def _blocks(rows: list, size: int) -> Iterator[list]:
    for at in range(0, len(rows), size):
        yield rows[at:at + size]


def _with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds each window's rarest word in ``docs`` (``token``) and its place in the window (``place``).

    Windows with a word that no document has are dropped.
    """
    vocabulary = [r[0] for r in windows.select(F.explode("win").alias("token")).distinct().collect()]
    counts = None
    for block in _blocks(vocabulary, WORDS_PER_PASS):
        found = docs.select(F.explode(F.filter(words(F.col("text")), lambda w: w.isin(block))).alias("token"))
        found = found.groupBy("token").agg(F.count("*").alias("n"))
        counts = found if counts is None else counts.unionByName(found)
    if counts is None:
        return windows.select("*", F.lit("").alias("token"), F.lit(0).alias("place")).limit(0)
    ranked = (windows.select("win", "item_ids", F.posexplode("win").alias("place", "token"))
              .join(counts, "token", "left")
              .groupBy("win").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "place")).alias("rarest"),
                                  F.first("item_ids").alias("item_ids")))
    return ranked.where("rarest.n > 0").select("win", "item_ids", "rarest.token", "rarest.place")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with what it shares with ``benchmark`` (item_id, text).

    Columns: doc_id, text_key (tells rows with one doc_id apart), n_words,
    n_hit (words inside any occurrence of a window), item_ids (sorted text),
    n_items and contaminated. Null and empty texts have no words and no hits.
    Items without words are ignored; an item without an id still marks words
    but isn't listed. Other columns of either table are ignored.
    """
    docs = docs.select("doc_id", "text")
    windows = _with_rarest_word(item_windows(benchmark, window), docs).persist()
    try:
        few = windows.count() <= BROADCAST_WINDOWS
        tokens = sorted(r[0] for r in windows.select("token").distinct().collect())
        rows = [r.asDict(recursive=True) for r in windows.collect()] if few else None
    finally:
        windows.unpersist()
    if rows is not None:
        windows = docs.sparkSession.createDataFrame(rows, windows.schema)
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("w"))
    hits = None
    for block in _blocks(tokens, WORDS_PER_PASS) if tokens else [[]]:
        found = _hits(split, F.broadcast(windows) if few else windows, block, window)
        hits = found if hits is None else hits.unionByName(found)
    covered = F.flatten(F.collect_set(F.when(F.col("start").isNotNull(), F.sequence(
        "start", F.col("start") + F.size("win") - 1))))
    items = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    grouped = hits.groupBy("row", "doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.transform(items, lambda i: i.cast("string"))).alias("item_ids"))
    return grouped.select("doc_id", "text_key", "n_words", "n_hit", "item_ids",
                          F.size("item_ids").cast("long").alias("n_items"),
                          (F.col("n_hit") > 0).alias("contaminated"))


def _hits(split: DataFrame, windows: DataFrame, tokens: list[str], window: int) -> DataFrame:
    """A row for each occurrence of a window, and at least one for each document."""
    reach = window - 1
    places = F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda i: F.get("w", i).isin(tokens)) \
        if tokens else F.array().cast("array<int>")
    near = F.transform(
        F.when(F.size("w") > 0, places),
        lambda i: F.struct(i.alias("at"), F.get("w", i).alias("token"),
                           F.greatest(i - reach, F.lit(0)).alias("from"),
                           F.slice("w", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around")))
    seen = split.select("row", "doc_id", "text_key", F.size("w").cast("long").alias("n_words"),
                        F.explode_outer(near).alias("c")).select("row", "doc_id", "text_key", "n_words", "c.*")
    start = F.col("at") - F.col("place")
    inside = (start >= 0) & (start + F.size("win") <= F.col("n_words"))
    same = F.slice("around", F.greatest(start - F.col("from"), F.lit(0)) + 1, F.size("win")) == F.col("win")
    return (seen.join(windows.withColumnRenamed("token", "rare"), (F.col("token") == F.col("rare")) & inside & same, "left")
            .select("row", "doc_id", "text_key", "n_words", F.when(F.col("win").isNotNull(), start).alias("start"),
                    "win", "item_ids"))
