"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's eight bytes are indexed by position and value. Two fingerprints
within d <= 2 differing bits share at least 6 of the 8 positional bytes, so they
share two of the four byte pairs; the index is keyed on those. For each pair
that meets there, the shared positional bytes are counted, pairs below the
guaranteed minimum are dropped, and the rest is verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.operators.components import connected_components, saved
from talentflow.session import limit_text_batches

HASH_SEED = 42
MAX_BITS = 2
# Fingerprints that meet under one index key and are compared pair by pair;
# fuller keys are linked through common one-bit neighbours instead.
PAIRWISE_KEY_SIZE = 16
COUNTED_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        # One text at a time becomes a Python string.
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def _shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight positional bytes two fingerprints have in common."""
    differing = a.bitwiseXOR(b)
    same = [F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0)
            for i in range(8)]
    return sum(same[1:], same[0])


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``max_bits`` <= 2 bits.

    Every edge joins two fingerprints that close, and two such fingerprints are
    always connected, if not directly then through a third. A key that many
    fingerprints share therefore costs a row for each of them, not for each pair.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the index guarantees pairs of at most 2 differing bits")
    part = [F.shiftrightunsigned("fp", 16 * i).bitwiseAND(F.lit(65535)) for i in range(4)]
    keys = [F.struct(F.lit(n).alias("n"), F.shiftleft(part[i], 16).bitwiseOR(part[j]).alias("value"))
            for n, (i, j) in enumerate(combinations(range(4), 2))]
    posted = fingerprints.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.*")
    sizes = posted.groupBy("n", "value").agg(F.count("*").alias("size")).where("size > 1")
    posted = saved(posted.join(sizes, ["n", "value"]))

    few = posted.where(F.col("size") <= PAIRWISE_KEY_SIZE)
    pairs = (few.select("n", "value", F.col("fp").alias("a"))
             .join(few.select("n", "value", F.col("fp").alias("b")), ["n", "value"])
             .where("a < b").where(_shared_bytes(F.col("a"), F.col("b")) >= 8 - max_bits))

    # Two fingerprints at most 2 bits apart are both within 1 bit of a common neighbour.
    flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(64)] if max_bits else [0]
    if max_bits == 1:
        around = posted.where(F.col("size") > PAIRWISE_KEY_SIZE).select("fp").distinct()
        near = around.select(F.col("fp").alias("a"), F.explode(F.array(*(
            F.col("fp").bitwiseXOR(F.lit(f)) for f in flips))).alias("b")).where("a < b")
        crowded = near.join(around.select(F.col("fp").alias("b")), "b", "left_semi")
    else:
        around = (posted.where(F.col("size") > PAIRWISE_KEY_SIZE).select("fp").distinct()
                  .select("fp", F.explode(F.array(*(F.col("fp").bitwiseXOR(F.lit(f)) for f in flips)))
                          .alias("neighbour")))
        first = around.groupBy("neighbour").agg(F.min("fp").alias("a"), F.count("*").alias("size"))
        crowded = around.join(first.where("size > 1"), "neighbour").select("a", F.col("fp").alias("b"))
    return (pairs.select("a", "b").unionByName(crowded.select("a", "b"))
            .where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (F.col("a") != F.col("b"))))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_key, fp, component, component_id) for every row of ``docs`` (doc_id, text).

    Rows that can reach each other over links of at most ``max_bits`` bits share
    ``component``, the smallest fingerprint, and ``component_id``, the smallest doc_id. A null or empty text has fingerprint 0. Repeated rows each keep a
    row; a null doc_id takes part but is never a component's id unless it is
    alone. ``text_key`` tells rows that share a doc_id apart. Other columns of
    ``docs`` are ignored.
    """
    limit_text_batches(docs.sparkSession)
    marked = saved(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                               fingerprint(F.col("text"), shingle_words).alias("fp")))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(links(distinct.select("fp"), max_bits))
    groups = distinct.join(joined.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(smallest, "component").select("fp", "component", "component_id"), "fp")
