"""Exact search for the largest inner products, over a bit-sliced index.

The index holds vectors in blocks. A block keeps one bitmap over its rows for
each bit of each component. A query adds up the bitmaps of the higher bits,
weighted by its own components, and so gets a coarse score of every row as
bitmaps again. From the most significant one downward these tell which rows may
be among the best; only those rows are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from talentflow.llm.query_sets import in_parts
from talentflow.operators.components import saved

# A component is stored as the whole part of SCALE times its value.
SCALE = 256
# Larger whole numbers could make a score of more than 64 bits.
LARGEST = 2**24
BLOCK = 8192
# Queries that are brought to the index at once, and those whose bitmaps are added at once.
QUERY_BYTES = 8_000_000
TOGETHER = 8

INDEX = "ids array<long>, width int, low long, bits int, slices binary"


def whole_numbers(vector: str) -> Column:
    """The components times SCALE, rounded down; null for vectors that take no part."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), numbers)


def _block(ids: np.ndarray, values: np.ndarray) -> dict:
    rows, width = values.shape
    low = int(values.min())
    above = (values - low).T
    bits = max(1, int(above.max()).bit_length())
    padded = np.zeros((width, -(-rows // 64) * 64), np.int64)
    padded[:, :rows] = above
    slices = np.stack([np.packbits((padded >> bit & 1).astype(bool), axis=1, bitorder="little") for bit in range(bits)], axis=1)
    return {"ids": ids, "width": width, "low": low, "bits": bits, "slices": slices.tobytes()}


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("width", pa.int32()), ("low", pa.int64()), ("bits", pa.int32()), ("slices", pa.binary())])
    waiting: dict[int, list] = {}

    def take(width: int) -> pa.RecordBatch:
        ids, values = (np.concatenate(x) for x in zip(*waiting.pop(width)))
        return pa.RecordBatch.from_pylist([_block(ids[i:i + BLOCK], values[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)], schema)

    for batch in batches:
        ids, vectors = batch.column("id").to_numpy(zero_copy_only=False), batch.column("numbers")
        widths = np.diff(vectors.offsets.to_numpy())
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            values = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width)
            waiting.setdefault(width, []).append((ids[rows], values))
            if sum(len(x) for x, _ in waiting[width]) >= BLOCK:
                yield take(width)
    for width in list(waiting):
        yield take(width)


def bit_sliced_index(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """The index of ``vectors``, a row for each block: ids, width, low, bits, slices.

    ``slices`` holds a bitmap over the block's rows for each component and each bit
    of its whole number above ``low``. Vectors that are null or empty or hold null,
    infinite or huge components or NaN are left out.
    """
    numbers = vectors.select(F.col(id_column).cast("long").alias("id"), whole_numbers(vector).alias("numbers"))
    return numbers.where("numbers IS NOT NULL AND id IS NOT NULL").mapInArrow(_make_blocks, INDEX)


def _signed_digits(numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each number as a sum of few powers of two, each with the digit 1, 0 or -1."""
    digits, rest, power = [], numbers.copy(), 0
    while rest.any():
        digit = np.where(rest & 1, 2 - (rest & 3), 0)
        digits.append((power, digit))
        rest, power = rest - digit >> 1, power + 1
    return digits


def _add(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Adds bitmaps: columns[p] (queries x bitmaps x words) count 2**p each; the sum has one bitmap for each p."""
    total, carried = [], []
    while columns or carried:
        stack = np.concatenate([*columns[:1], *carried], axis=1)
        columns, carried = columns[1:], []
        while stack.shape[1] > 1:
            third = max(1, stack.shape[1] // 3)
            a, b = stack[:, :third], stack[:, third:2 * third]
            odd = a ^ b
            if stack.shape[1] == 2:
                carried.append(a & b)
                stack = odd
            else:
                c = stack[:, 2 * third:3 * third]
                carried.append(a & b | odd & c)
                stack = np.concatenate([odd ^ c, stack[:, 3 * third:]], axis=1)
        total.append(stack[:, 0])
    return total


def _kth_largest(total: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """For each query the k-th largest sum among ``rows``, 0 if there are fewer."""
    level, sure, tied = np.zeros(len(rows), np.int64), np.zeros_like(rows), rows
    for power in range(len(total) - 1, -1, -1):
        ones = tied & total[power]
        enough = np.bitwise_count(sure | ones).sum(axis=1, dtype=np.int64) >= k
        level += enough.astype(np.int64) << power
        sure = np.where(enough[:, None], sure, sure | ones)
        tied = np.where(enough[:, None], ones, tied & ~ones)
    return level


def _at_least(total: list[np.ndarray], rows: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The ``rows`` whose sum is at least ``level``."""
    above, equal = np.zeros_like(rows), rows
    for power in range(len(total) - 1, -1, -1):
        one = (level >> power & 1).astype(bool)[:, None]
        above = np.where(one, above, above | equal & total[power])
        equal = equal & np.where(one, total[power], ~total[power])
    return above | equal


def _candidates(slices: np.ndarray, rows: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """For each query the ``rows`` of a block that may be among its k best, by the higher two thirds of the bits."""
    width, bits, words = slices.shape
    left_out = bits // 3
    kept = bits - left_out
    # A subtracted component is added as its complement, which shifts all sums of a query alike.
    bitmaps = np.concatenate([slices[:, left_out:].reshape(-1, words), ~slices[:, left_out:].reshape(-1, words), np.zeros((1, words), np.uint64)])
    digits = _signed_digits(queries)
    picks: list[list[list[int]]] = [[[] for _ in queries] for _ in range(kept + len(digits))]
    for power, digit in digits:
        for query, component in zip(*np.nonzero(digit)):
            first = component * kept + (width * kept if digit[query, component] < 0 else 0)
            for bit in range(kept):
                picks[power + bit][query].append(first + bit)
    columns = []
    for column in picks:
        at = np.full((len(queries), max(1, *map(len, column))), len(bitmaps) - 1)
        for query, chosen in enumerate(column):
            at[query, :len(chosen)] = chosen
        columns.append(bitmaps[at])
    total = _add(columns) if digits else [np.zeros_like(rows)]
    # What the bits left out can change between two rows, in units of the lowest bit kept.
    doubt = ((1 << left_out) - 1) * np.abs(queries).sum(axis=1) >> left_out
    return _at_least(total, rows, np.maximum(_kth_largest(total, rows, k) - doubt, 0))


def _search_block(block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """(query, id, score) of the rows of a block that may be among the k best of each query."""
    ids, width, bits = np.array(block["ids"]), block["width"], block["bits"]
    packed = np.frombuffer(block["slices"], np.uint8).reshape(width, bits, -1)
    values = np.zeros((packed.shape[2] * 8, width), np.int64)
    for bit in range(bits):
        values += np.unpackbits(packed[:, bit], axis=1, bitorder="little").T.astype(np.int64) << bit
    values = values[:len(ids)] + block["low"]
    slices = packed.view(np.uint64)
    found = []
    for start in range(0, len(queries), TOGETHER):
        some, own = queries[start:start + TOGETHER], query_ids[start:start + TOGETHER]
        rows = np.zeros((len(some), packed.shape[2] * 8), np.uint8)
        rows[:, :len(ids)] = ids[None, :] != own[:, None]
        rows = np.packbits(rows, axis=1, bitorder="little").view(np.uint64)
        near = _candidates(slices, rows, some, k)
        query, row = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))
        found.append(np.stack([start + query, ids[row], np.einsum("ij,ij->i", values[row], some[query])], axis=1))
    return np.concatenate(found)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query: highest score, then smallest id."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    first = np.flatnonzero(np.append(True, found[1:, 0] != found[:-1, 0])) if len(found) else np.empty(0, int)
    place = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    return found[place < k]


def largest_inner_products(index: DataFrame, queries: DataFrame, id_column: str, vector: str, k: int) -> DataFrame:
    """(query_id, rank, id, score): for each row of ``queries`` the ``k`` rows of ``index`` with the highest scores.

    A score is the inner product of the whole numbers that :func:`whole_numbers`
    makes of both vectors. Equal scores rank by ascending id. Rows with the
    query's own id aren't found for it; rows of the index that repeat another id are
    found each. Of queries with equal ids the one with the smallest vector counts.
    Vectors of different lengths aren't compared. Vectors that the index leaves out
    take no part as queries either.
    """
    asked = (queries.select(F.col(id_column).cast("long").alias("id"), whole_numbers(vector).alias("numbers"))
             .where("numbers IS NOT NULL AND id IS NOT NULL").groupBy("id").agg(F.min("numbers").alias("numbers")))
    spark, found = index.sparkSession, []
    # So few tasks that what they find stays in proportion to the queries, whatever the size of the index.
    blocks = index.coalesce(2 * spark.sparkContext.defaultParallelism)
    for part in in_parts(saved(asked), 8 * F.size("numbers"), QUERY_BYTES):
        shared = spark.sparkContext.broadcast(_by_width(part))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = {width: np.empty((0, 3), np.int64) for width in shared.value}
            for batch in batches:
                for block in batch.to_pylist():
                    if (width := block["width"]) in best:
                        found = _search_block(block, *shared.value[width], k)
                        best[width] = _best(np.concatenate([best[width], found]), k)
            for width, rows in best.items():
                yield pa.RecordBatch.from_arrays([pa.array(shared.value[width][0][rows[:, 0]]), pa.array(rows[:, 1]), pa.array(rows[:, 2])],
                                                 ["query_id", "id", "score"])

        found.append(saved(blocks.mapInArrow(search, "query_id long, id long, score long")))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _by_width(part: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Queries of each length: their ids and their numbers."""
    vectors = part.column("numbers").combine_chunks()
    ids, widths = part.column("id").to_numpy(), np.diff(vectors.offsets.to_numpy())
    made = {}
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        made[int(width)] = ids[rows], vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width)
    return made
