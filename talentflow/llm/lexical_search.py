"""Ranked search for words, over bit-sliced Bloom signatures.

The index holds documents in blocks. Each word of a document sets two bits of the
document's signature, and again two for each doubling of how often the document
has it. A block stores its signatures as slices: one bitmap over its documents for
each bit. The slices of a word tell which documents may hold it, and how often at
most, so that weighted sums over a query's words are upper bounds of the scores.
Documents whose bound reaches the score of the k-th best document found so far are
scored exactly.

A document's score for a query sums, over the query's words with repeats,
w * ((10**9 * tf) div (1000 * tf + 8 * m)), where w = floor(1000 * ln((2N + 2) / (2df + 1))),
m = 25 + (75 * n * N) div L, and N counts the documents with words, L all their words, n
the document's, df the documents that hold the word and tf how often this one does.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from talentflow.llm.query_sets import in_parts
from talentflow.operators.components import saved

# Digits, Latin letters and all bytes of characters outside ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Documents of a block, bits of its slices in all, and bits of a signature for each entry of the fullest one.
BLOCK = 1024
BLOCK_BITS = 1 << 24
BITS_PER_ENTRY = 12
LONGEST_SIGNATURE = 1 << 20
# No text is long enough to double a word more often.
MOST_DOUBLINGS = 31
KNOWN_WORDS = 500_000
QUERY_BYTES = 1_000_000
# As many documents for each query are scored first, to learn what the others have to reach.
LEADERS = 3
# Ids of documents to score that may be sent to all tasks; more are joined by a shuffle.
SENT_IDS = 1_000_000

INDEX = "ids array<long>, n_words array<long>, bits int, slices binary, words array<long>, documents array<long>"
FOUND = "query long, doc_id long, score long"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, only A-Z lower-cased; none of a null."""
    return WORD.findall(text.lower()) if text else []


def _doubling(words: np.ndarray, times: int) -> np.ndarray:
    """What stands for a word that occurs at least 2**times times."""
    with np.errstate(over="ignore"):
        return (words + np.uint64(times)) * np.uint64(0x9E3779B97F4A7C15) if times else words


def _places(entries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that an entry sets."""
    mask = np.uint64(bits - 1)
    return (entries & mask).astype(np.int64), (entries >> np.uint64(32) & mask).astype(np.int64)


def _signature_bits(entries: int) -> int:
    return min(LONGEST_SIGNATURE, 1 << max(6, (BITS_PER_ENTRY * entries - 1).bit_length()))


def _blocks(ids: list, counted: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[dict]:
    """Blocks of documents with about equally many words. counted: all words, different words, how often each."""
    entries = [int(np.frexp(times)[1].sum()) if len(times) else 0 for _, _, times in counted]
    order = sorted(range(len(ids)), key=entries.__getitem__, reverse=True)
    while order:
        bits = _signature_bits(max(1, entries[order[0]]))
        some, order = order[:min(BLOCK, BLOCK_BITS // bits)], order[min(BLOCK, BLOCK_BITS // bits):]
        slices = np.zeros((bits, -(-len(some) // 8) * 8), bool)
        for column, document in enumerate(some):
            _, words, times = counted[document]
            doublings = 0
            while len(words):
                for place in _places(_doubling(words, doublings), bits):
                    slices[place, column] = True
                doublings += 1
                more = times >= 1 << doublings
                words, times = words[more], times[more]
        words, documents = np.unique(np.concatenate([counted[d][1] for d in some]), return_counts=True)
        yield {"ids": [ids[d] for d in some], "n_words": [counted[d][0] for d in some], "bits": bits,
               "slices": np.packbits(slices, axis=1, bitorder="little").tobytes(), "words": words.view(np.int64), "documents": documents}


def _make_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    longs = pa.list_(pa.int64())
    schema = pa.schema([("ids", longs), ("n_words", longs), ("bits", pa.int32()), ("slices", pa.binary()), ("words", longs), ("documents", longs)])
    known: dict[bytes, int] = {}
    for batch in batches:
        counted = []
        for text in batch.column("text"):
            words = Counter(words_of(text.as_py()))
            if len(known) > KNOWN_WORDS:
                known.clear()
            known.update((word, xxhash.xxh3_64_intdigest(word)) for word in words if word not in known)
            counted.append((words.total(), np.fromiter(map(known.__getitem__, words), np.uint64, len(words)),
                            np.fromiter(words.values(), np.int64, len(words))))
        for block in _blocks(batch.column("doc_id").to_pylist(), counted):
            yield pa.RecordBatch.from_pylist([block], schema)


def signature_index(documents: DataFrame) -> DataFrame:
    """The index of ``documents`` (doc_id, text), a row for each block.

    Columns: ids and n_words of its documents, the bits of a signature, their slices,
    and the different words (as 64-bit hashes) with the documents that hold each. A null
    text has no words. Store the result; a search reads it several times.
    """
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(_make_index, INDEX))


class _Queries:
    """A bounded part of the queries, ready to be sent to all tasks."""

    def __init__(self, texts: list[str | None]):
        self.counts = [Counter(words_of(t.encode() if t else None)) for t in texts]
        self.words = sorted({w for c in self.counts for w in c})
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words], np.uint64)
        self.place = {w: i for i, w in enumerate(self.words)}
        self.terms = [np.array([self.place[w] for w in c], np.int64) for c in self.counts]

    def weigh(self, documents: dict[int, int], n: int, total: int) -> None:
        """``documents`` has how many documents hold each word."""
        self.n, self.total = n, total
        self.weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * documents.get(i, 0) + 1))) for i in range(len(self.words))]
        self.sums = [np.array([self.weights[self.place[w]] * times for w, times in c.items()], np.float32) for c in self.counts]

    def length_part(self, n_words):
        return 25 + 75 * n_words * self.n // max(1, self.total)

    def score(self, query: int, held: Counter, n_words: int) -> int:
        m = self.length_part(n_words)
        return sum(self.weights[self.place[word]] * times * (1_000_000_000 * held[word] // (1000 * held[word] + 8 * m))
                   for word, times in self.counts[query].items() if word in held)

    def bounds(self, n_words: np.ndarray, slices: np.ndarray) -> Iterator[np.ndarray]:
        """For each query an upper bound of every document's score in a block."""
        m = 8.0 * np.array([self.length_part(int(n)) for n in n_words])
        parts = np.zeros((len(self.words), len(n_words)), np.float32)
        held, doublings, below = np.arange(len(self.words)), 0, 0.0
        both = np.full((len(held), slices.shape[1]), 255, np.uint8)
        while len(held) and doublings < MOST_DOUBLINGS:
            one, two = _places(_doubling(self.hashes[held], doublings), len(slices))
            both &= slices[one] & slices[two]
            some = both.any(axis=1)
            held, both = held[some], both[some]
            here = 1e9 / (1000 + m / (2 ** (doublings + 1) - 1))
            parts[held] += np.unpackbits(both, axis=1, count=len(n_words), bitorder="little") * (here - below).astype(np.float32)
            doublings, below = doublings + 1, here
        for terms, sums in zip(self.terms, self.sums):
            # The factor makes up for rounding.
            yield sums @ parts[terms] * 1.00001


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            slices = np.frombuffer(batch.column("slices")[row].as_buffer(), np.uint8).reshape(batch.column("bits")[row].as_py(), -1)
            yield batch.column("ids")[row].values, batch.column("n_words")[row].values.to_numpy(), slices


def _holders(index: DataFrame, queries: Broadcast) -> dict[int, int]:
    """How many documents hold each word of the queries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = queries.value.hashes
        total = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                words = batch.column("words")[row].values.to_numpy().view(np.uint64)
                if len(words):
                    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                    total += np.where(words[at] == hashes, batch.column("documents")[row].values.to_numpy()[at], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "documents"])

    counted = index.select("words", "documents").mapInArrow(count, "word long, documents long")
    return {r.word: r.documents for r in counted.groupBy("word").agg(F.sum("documents").alias("documents")).collect()}


def _leaders(index: DataFrame, queries: Broadcast, most: int) -> DataFrame:
    """(query, doc_id) of the documents with the highest bounds."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {}
        for ids, n_words, slices in _blocks_of(batches):
            for query, bound in enumerate(queries.value.bounds(n_words, slices)):
                top = np.argpartition(-bound, most)[:most] if len(bound) > most else np.arange(len(bound))
                found = zip(bound[top].tolist(), ids.take(pa.array(top)).to_pylist())
                best[query] = sorted([*best.get(query, []), *(x for x in found if x[0] > 0)], key=lambda x: -x[0])[:most]
        rows = [(query, doc_id, bound) for query, found in best.items() for bound, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                         ["query", "doc_id", "bound"])

    # So few tasks that what they find stays in proportion to the queries, whatever the size of the index.
    few = index.select("ids", "n_words", "bits", "slices").coalesce(2 * index.sparkSession.sparkContext.defaultParallelism)
    place = F.row_number().over(W.partitionBy("query").orderBy(F.desc("bound"), "doc_id"))
    return few.mapInArrow(search, "query long, doc_id long, bound double").withColumn("place", place).where(F.col("place") <= most).select("query", "doc_id")


def _not_excluded(index: DataFrame, queries: Broadcast, reach: dict[int, int]) -> DataFrame:
    """(query, doc_id) of all documents whose bound is at least what ``reach`` has for the query, and above 0."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, n_words, slices in _blocks_of(batches):
            for query, bound in enumerate(queries.value.bounds(n_words, slices)):
                near = np.flatnonzero((bound >= reach.get(query, 0)) & (bound > 0))
                if len(near):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), query)), ids.take(pa.array(near))], ["query", "doc_id"])

    return index.select("ids", "n_words", "bits", "slices").mapInArrow(search, "query long, doc_id long")


def _scored(documents: DataFrame, pairs: DataFrame, queries: Broadcast) -> DataFrame:
    """(query, doc_id, score) of the pairs, from the documents' whole texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "queries"))):
                held = Counter(words_of(text.as_py()))
                rows += [(query, doc_id.as_py(), queries.value.score(query, held, held.total())) for query in wanted.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["query", "doc_id", "score"])

    wanted = saved(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")).withColumnRenamed("doc_id", "wanted_id"))
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("doc_id", "text", "queries")
            .mapInArrow(score, FOUND).where("score > 0"))


def best_documents(index: DataFrame, documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for each row of ``queries``.

    ``index`` is the :func:`signature_index` of ``documents`` (doc_id, text); ``queries``
    has item_id and text. Equal scores rank by ascending doc_id. A query without words
    finds nothing; repeated rows of ``queries`` count as one; documents with equal ids are
    ranked each.
    """
    spark = documents.sparkSession
    n, total = index.agg(F.sum(F.size(F.filter("n_words", lambda n: n > 0))), F.sum(F.aggregate("n_words", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    ranked = None
    for part in in_parts(queries.select("item_id", "text").distinct(), F.coalesce(F.octet_length("text"), F.lit(0)) + 64, QUERY_BYTES):
        asked = _Queries(part.column("text").to_pylist())
        asked.weigh(_holders(index, spark.sparkContext.broadcast(asked)), n or 0, total or 0)
        shared = spark.sparkContext.broadcast(asked)
        rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        leaders = _scored(documents, _leaders(index, shared, LEADERS * k), shared).withColumn("rank", rank)
        reach = {r.query: r.score for r in leaders.where(F.col("rank") == k).select("query", "score").collect()}
        found = _scored(documents, _not_excluded(index, shared, reach), shared).withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(part.column("item_id").to_pylist())), f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        one = saved(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
        ranked = one if ranked is None else ranked.unionByName(one)
    return ranked
