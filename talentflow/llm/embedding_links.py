"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned at random by sign flips and fast Hadamard transforms; its
hash is the axis it then lies nearest to. Several such hashes name a bucket.
Every vector is filed under its own bucket and under the next likeliest ones, in
several tables. The number of buckets follows the number of vectors, so a bucket
keeps its size as the corpus grows; the number of tables is what nearly all pairs
just at the threshold need in order to meet.

Only ids and short bit sketches are sent to the buckets. Vectors with a partner
whose sketch is near follow, and are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators.components import connected_components, saved

COSINE = 0.95
# Share of the pairs just at the threshold that have to meet in a bucket.
RECALL = 0.99
# Buckets a vector is filed under in each table: its own first.
FILED = 3
# Vectors for each bucket of a table, on average.
BUCKET_SIZE = 8
SKETCH_BITS = 256
# Larger buckets are compared in parts of this size, pair of parts by pair of parts.
PART = 2048
PAIRS_AT_ONCE = 100_000
ROWS_AT_ONCE = 1024
# What is compared together: a bucket of a table, and two of its parts.
GROUP = ("slot", "code", "one", "two")


def _turn(columns: np.ndarray, *seed: int) -> np.ndarray:
    """The vectors, one in each column, after three rounds of random sign flips and a fast Hadamard transform."""
    size, count = columns.shape
    rng = np.random.default_rng(seed)
    for _ in range(3):
        columns = columns * (rng.choice([-1.0, 1.0], size) / np.sqrt(size)).astype(columns.dtype)[:, None]
        step = 1
        while step < size:
            pairs = columns.reshape(-1, 2, step, count)
            turned = np.empty_like(pairs)
            np.add(pairs[:, 0], pairs[:, 1], out=turned[:, 0])
            np.subtract(pairs[:, 0], pairs[:, 1], out=turned[:, 1])
            columns = turned.reshape(size, count)
            step *= 2
    return columns


def _size(width: int) -> int:
    """The power of two that vectors are padded to."""
    return max(64, 1 << (width - 1).bit_length())


def _buckets(columns: np.ndarray, table: int, bits: tuple[int, ...]) -> np.ndarray:
    """For each vector its FILED buckets in a table; hash k tells 2 ** bits[k] directions apart."""
    every = np.arange(columns.shape[1])
    code = np.zeros(len(every), np.int64)
    changes, losses, shift = [], [], 0
    for k, b in enumerate(bits):
        turned = _turn(columns, table, k)[:1 << (b - 1)]
        strength = np.abs(turned)
        first = strength.argmax(0)
        most = strength[first, every]
        strength[first, every] = -1
        second = strength.argmax(0)
        digit, other = (2 * axis + (turned[axis, every] > 0) for axis in (first, second))
        code |= digit << shift
        changes.append((digit ^ other) << shift)
        losses.append(most - strength[second, every])
        shift += b
    likeliest = np.argsort(losses, axis=0)[:FILED - 1]
    return np.stack([code, *(code ^ np.take_along_axis(np.array(changes), likeliest, 0))], axis=1).astype(np.int32)


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether two vectors meet in a bucket that is the own one of either; the first such table and bucket."""
    own_a, own_b = (a[:, :, :1] == b).any(2), (b[:, :, :1] == a).any(2)
    table = np.argmax(own_a | own_b, axis=1)
    every = np.arange(len(a))
    return (own_a | own_b).any(1), table, np.where(own_a[every, table], a[every, table, 0], b[every, table, 0])


@cache
def hash_plan(size: int, count: int, cosine: float) -> tuple[int, tuple[int, ...]]:
    """Tables, and bits of each hash of a table, for ``count`` vectors of ``size`` components.

    Tables are added until RECALL of some random pairs at exactly ``cosine`` meet.
    """
    total = int(np.clip(np.ceil(np.log2(max(1, count) / BUCKET_SIZE)), 4, 31))
    hashes = max(2, -(-total // size.bit_length()))
    bits = tuple(total // hashes + (k < total % hashes) for k in range(hashes))
    rng = np.random.default_rng(3)
    a, other = rng.normal(size=(2, size, 2000)).astype(np.float32)
    a /= np.linalg.norm(a, axis=0)
    other -= a * (a * other).sum(0)
    b = np.float32(cosine) * a + np.float32(np.sqrt(1 - cosine ** 2)) * other / np.linalg.norm(other, axis=0)
    met, tables = np.zeros(2000, bool), 0
    while met.mean() < RECALL:
        met |= _first_meeting(_buckets(a, tables, bits)[:, None], _buckets(b, tables, bits)[:, None])[0]
        tables += 1
    return tables, bits


def _units(vectors: pa.ListArray, width: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    # The largest component first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.reshape(-1)))


def _by_width(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    widths = pc.list_value_length(rows.column("vector")).to_numpy()
    for width in np.unique(widths):
        yield int(width), rows if (widths == width).all() else rows.take(pa.array(np.flatnonzero(widths == width)))


def _hash(batches: Iterator[pa.RecordBatch], count: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Adds each vector's sketch and its buckets in all tables."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            for width, rows in _by_width(batch.slice(at, ROWS_AT_ONCE)):
                size = _size(width)
                tables, bits = hash_plan(size, count, cosine)
                columns = np.zeros((size, len(rows)), np.float32)
                columns[:width] = _units(rows.column("vector"), width).T
                signs = np.concatenate([_turn(columns, 1 << 20, i) > 0 for i in range(-(-SKETCH_BITS // size))])[:SKETCH_BITS]
                sketch = np.ascontiguousarray(np.packbits(signs, axis=0).T).view(np.int64)
                codes = np.concatenate([_buckets(columns, table, bits) for table in range(tables)], axis=1)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("id", "copies", "vector")), _lists(sketch), _lists(codes)],
                                                 ["id", "copies", "vector", "sketch", "codes"])


def _whole_groups(batches: Iterator[pa.RecordBatch], work: Callable[[pa.Table], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies ``work`` to rows ordered by bucket and parts: whole groups, many at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        last, first = batch.slice(len(batch) - 1), waiting[0].slice(0, 1)
        if all(last.column(c).equals(first.column(c)) for c in GROUP):
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        same = np.all([table.column(c).to_numpy() == last.column(c)[0].as_py() for c in GROUP], axis=0)
        whole = int(np.argmax(same))
        yield work(table.slice(0, whole))
        waiting = table.slice(whole).combine_chunks().to_batches()
    if waiting:
        yield work(pa.Table.from_batches(waiting).combine_chunks())


def _pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that a group has to compare, a bounded number at a time."""
    keys = np.stack([rows.column(c).to_numpy() for c in GROUP])
    part, one, two = (rows.column(c).to_numpy() for c in ("part", "one", "two"))
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
    begin = np.repeat(starts, np.diff(np.append(starts, len(rows))))
    before = np.arange(len(rows)) - begin
    total = np.append(0, np.cumsum(before))
    at = 0
    while at < len(rows):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, side="right")) - 1)
        a = np.repeat(np.arange(at, stop), before[at:stop])
        b = np.arange(len(a)) - np.repeat(total[at:stop] - total[at], before[at:stop]) + begin[a]
        at = stop
        fits = (part[a] != part[b]) | (one[a] == two[a])
        yield a[fits], b[fits]


def _with_partner(rows: pa.Table, cosine: float) -> pa.RecordBatch:
    """The filed ids that share their bucket with a vector whose sketch is near."""
    share = np.arccos(cosine) / np.pi
    # Six standard deviations above what a pair just at the threshold differs in.
    most = SKETCH_BITS * share + 6 * np.sqrt(SKETCH_BITS * share * (1 - share))
    sketch = rows.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    found = np.zeros(len(rows), bool)
    for a, b in _pairs(rows):
        near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1) <= most
        found[a[near]] = found[b[near]] = True
    return rows.select(["id", "slot", "code"]).filter(pa.array(found)).combine_chunks().to_batches()[0] if found.any() else (
        pa.RecordBatch.from_pylist([], pa.schema([("id", pa.int64()), ("slot", pa.int64()), ("code", pa.int32())])))


def _links(rows: pa.Table, cosine: float) -> pa.RecordBatch:
    """Links within buckets: for each vector how many others, and one edge that ties it to its group."""
    made = []
    for width, some in _by_width(rows):
        units = _units(some.column("vector").combine_chunks(), width)
        ids, copies, slot, code = (some.column(c).to_numpy() for c in ("id", "copies", "slot", "code"))
        codes = some.column("codes").combine_chunks().flatten().to_numpy().reshape(len(some), -1, FILED)
        links, label = np.zeros(len(some), np.int64), np.arange(len(some))
        for a, b in _pairs(some):
            near = np.concatenate([np.einsum("ij,ij->i", units[a[i:i + 8192]], units[b[i:i + 8192]])
                                   for i in range(0, len(a), 8192)] or [np.zeros(0)]) >= cosine
            a, b = a[near], b[near]
            swap = ids[a] > ids[b]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            # A pair may meet in several buckets; it counts in the first.
            _, table, place = _first_meeting(codes[a], codes[b])
            here = (slot[a] == (width << 32 | table)) & (code[a] == place)
            a, b = a[here], b[here]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            while (label[a] != label[b]).any():
                low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
                np.minimum.at(label, high, low)
                while (label[label] != label).any():
                    label = label[label]
        linked = links > 0
        made.append(pa.table({"id": ids[linked], "links": links[linked], "other": ids[label[linked]]}))
    return pa.concat_tables(made).combine_chunks().to_batches()[0] if any(map(len, made)) else (
        pa.RecordBatch.from_pylist([], made[0].schema))


def _grouped(filed: DataFrame) -> DataFrame:
    """Drops what is alone in its bucket (slot, code) and splits large buckets into pairs of parts."""
    sizes = filed.groupBy("slot", "code").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.count("*").alias("n"))
    return (filed.join(sizes.where("n > 1").drop("n"), ["slot", "code"]).withColumn("part", F.pmod(F.hash("id"), "parts"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"one": F.least("part", "with"), "two": F.greatest("part", "with")}).drop("parts", "with"))


def embedding_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    n_links: how many other rows have a cosine of at least ``cosine`` (0.5 or
    more) with this one, as far as they meet in a bucket; component_id: the
    smallest vec_id reachable over such links; kept: whether that is the row
    itself. Vectors that are null, empty or zero or hold null or infinite
    components or NaN have no links; vectors of different lengths don't link.
    Equal vectors are compared as one. Other columns of ``vectors`` are ignored.
    """
    if not 0.5 <= cosine < 1:
        raise ValueError("cosine must be at least 0.5 and below 1")
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", F.col("embedding").cast(kind).alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & ~broken & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = saved(distinct.select("id", "copies", "vector"))
    count = distinct.count()
    hashed = saved(distinct.mapInArrow(lambda b: _hash(b, count, cosine),
                                       f"id long, copies long, vector {kind}, sketch array<long>, codes array<int>"))
    slot = F.shiftleft(F.size("vector").cast("long"), 32).bitwiseOR(F.floor(F.col("place") / FILED))
    filed = (hashed.select("id", "sketch", "vector", F.posexplode("codes").alias("place", "code"))
             .select("id", "sketch", slot.alias("slot"), "code"))
    partners = saved(_grouped(filed).repartition(*GROUP).sortWithinPartitions(*GROUP)
                     .mapInArrow(lambda b: _whole_groups(b, lambda t: _with_partner(t, cosine)), "id long, slot long, code int")
                     .distinct())
    found = saved(_grouped(partners).join(hashed.drop("sketch"), "id").repartition(*GROUP).sortWithinPartitions(*GROUP)
                  .mapInArrow(lambda b: _whole_groups(b, lambda t: _links(t, cosine)), "id long, links long, other long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))

    def keys() -> list:
        # 128 bits that stand for the vector.
        return [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2")]

    known = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left").where("copies > 1 OR links > 0")
             .select(*keys(), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    # Without an id a row takes no part, whatever its vector.
    return (rows.select("vec_id", *(F.when(F.col("vec_id").isNotNull(), k).alias(n) for k, n in zip(keys(), ("key", "key2"))))
            .join(known, ["key", "key2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
