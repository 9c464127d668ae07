"""Removing passages that already occur earlier in the corpus, byte by byte.

A passage is any string of ``length`` bytes. Which passages repeat is read off
a Burrows-Wheeler transform: starting with the empty string, intervals of rows
that share a prefix are extended backwards one byte at a time, breadth first.
The common prefixes so come out by increasing length, only repeated ones are
followed, and the expansion stops at ``length``.

One transform of a whole corpus fits no task. Every passage is therefore sent
to the block named by the smallest hash among the short strings inside it.
Equal passages have the same smallest hash and meet in one block, whatever
surrounds them. Places whose hash occurs once in the corpus can't repeat and
are left out first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators.components import saved
from talentflow.session import limit_text_batches

LENGTH = 100
GRAM = 24
SCANNED_AT_ONCE = 1 << 18
PLACES = 2 * SCANNED_AT_ONCE
# Bytes of text in one transform; a worker needs about 60 times as much memory.
BLOCK_BYTES = 1 << 19
# Slices of names that occur more often are thinned out before they meet in a block.
CROWDED = 100_000
# Hashes of repeated texts that may be sent to all tasks.
SENT_KEYS = 1_000_000
CLOSED, LAST = 254, 255
BEFORE_ALL = -(1 << 63)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash for each ``gram`` consecutive bytes, built from strings of doubling length."""
    rng = np.random.Generator(np.random.PCG64(7))
    table = rng.integers(1, 2**63, 256, dtype=np.uint64)
    factors = rng.integers(1, 2**62, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    power, size, total, done = table[data], 1, None, 0
    while True:
        if gram & size:
            if total is None:
                total = power
            else:
                n = len(data) - done - size + 1
                total = total[:n] * factors[size.bit_length() + 8] + power[done:done + n]
            done += size
        if done == gram:
            break
        power = power[:len(power) - size] * factors[size.bit_length()] + power[size:]
        size *= 2
    total = total ^ (total >> np.uint64(31))
    total = total * np.uint64(0x9E3779B97F4A7C15)
    return total ^ (total >> np.uint64(29))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:len(values) - size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def named_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive passages that are named by the same place, in concatenated documents.

    Returns name, document number, first start within the document, and number
    of starts, which is at most ``length - GRAM + 1``.
    """
    found = []
    for at in range(0, max(0, len(data) - length + 1), SCANNED_AT_ONCE):
        hashes = _gram_hashes(data[at:at + SCANNED_AT_ONCE + length - 1], GRAM)
        # The leading bits of a hash and its place, so that of equal hashes the first wins.
        placed = hashes & ~np.uint64(PLACES - 1) | np.arange(len(hashes), dtype=np.uint64)
        named_by = (_window_minimum(placed, length - GRAM + 1) & np.uint64(PLACES - 1)).astype(np.int64)
        first = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(named_by))] - at
        cuts = np.unique(np.concatenate([[0], np.flatnonzero(named_by[1:] != named_by[:-1]) + 1, first]))
        doc = np.searchsorted(offsets, cuts + at, side="right") - 1
        starts = np.minimum(np.append(cuts[1:], len(named_by)), offsets[doc + 1] - length + 1 - at) - cuts
        cuts, doc, starts = (x[starts > 0] for x in (cuts, doc, starts))
        found.append((hashes[named_by[cuts]].view(np.int64), doc, cuts + at - offsets[doc], starts))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each starts, without copying them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _name_passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        data, offsets = _text_bytes(batch.column("text"))
        name, doc, start, starts = named_runs(data, offsets, length)
        yield pa.RecordBatch.from_arrays(
            [pa.array(name), batch.column("doc").take(pa.array(doc)), batch.column("text_key").take(pa.array(doc)),
             pa.array(start << 8 | starts - 1)], ["name", "doc", "text_key", "run"])


def _suffix_order(closed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of a row of bytes with a unique last one, and each suffix's rank."""
    total = len(closed)
    rank = np.zeros(total, np.int64)
    for i in range(min(7, total)):
        rank[:total - i] |= closed[i:].astype(np.int64) << 8 * (6 - i)
    size = 7
    order = np.argsort(rank)
    while True:
        ordered = rank[order]
        number = np.append(0, np.cumsum(ordered[1:] != ordered[:-1]))
        rank = np.empty(total, np.int64)
        rank[order] = number
        if number[-1] == total - 1:
            return order, rank
        rank *= total
        rank[:total - size] += rank[size:] // total
        size *= 2
        # Suffixes that are told apart by now keep their rows.
        tied = np.append(number[1:] == number[:-1], False)
        tied[1:] |= tied[:-1]
        rows = np.flatnonzero(tied)
        some = order[rows]
        order[rows] = some[np.argsort(rank[some])]


def repeated_intervals(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which places of ``text`` start a string of ``length`` bytes that occurs at least twice.

    ``text`` is a row of UTF-8 strings that end before ``ends``; no occurrence
    spans two of them. Returns the suffix array and the first and last-plus-one
    row of each interval of equal strings.
    """
    # Every string is closed by a byte that UTF-8 never has, the last one by another.
    total = len(text) + len(ends)
    closed = np.full(total, CLOSED, np.uint8)
    closed[np.arange(len(text)) + np.searchsorted(ends, np.arange(len(text)), side="right")] = text
    closed[-1] = LAST
    marks = ends + np.arange(len(ends))
    order, rank = _suffix_order(closed)

    before = closed[order - 1]  # the transform: the byte before each suffix
    # The row of the suffix that is one byte longer; none where that would leave the string.
    back = np.where(before < CLOSED, rank[order - 1], -1).astype(np.int32)
    change = np.flatnonzero(before[1:] != before[:-1]) + 1
    stops = np.append(change, total).astype(np.int32)
    run_of = np.zeros(total, np.int32)
    run_of[change] = 1
    run_of = np.cumsum(run_of, dtype=np.int32)
    same_until = stops[run_of]

    low, high = np.array([0], np.int32), np.array([total], np.int32)
    for _ in range(length):
        # Most intervals have one preceding byte throughout and just move.
        plain = same_until[low] >= high
        moved, size = back[low[plain]], (high - low)[plain]
        # The others are cut where it changes, and parts with the same byte are put together.
        cut = np.flatnonzero(~plain)
        first = run_of[low[cut]]
        runs = run_of[high[cut] - 1] - first + 1
        owner = np.repeat(cut, runs)
        run = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs - first, runs)
        begin = np.maximum(np.where(run > 0, stops[run - 1], 0), low[owner])
        amount = np.minimum(stops[run], high[owner]) - begin
        label = owner << 8 | before[begin]
        by = np.argsort(label * total + begin)
        label, begin, amount = label[by], begin[by], amount[by]
        heads = np.flatnonzero(np.append(True, label[1:] != label[:-1])) if len(by) else by
        amount = np.add.reduceat(amount, heads) if len(by) else amount
        repeated = amount > 1
        low = np.append(moved, back[begin[heads[repeated]]])
        high = low + np.append(size, amount[repeated]).astype(np.int32)
        inside = low >= 0
        low, high = low[inside], high[inside]
    return order - np.searchsorted(marks, order), low, high


def _spans(doc: np.ndarray, key: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Joins spans that touch or overlap."""
    by = np.lexsort((start, key, doc))
    doc, key, start, stop = doc[by], key[by], start[by], stop[by]
    new = np.ones(len(by), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (start[1:] > stop[:-1])
    heads = np.flatnonzero(new)
    ends = np.maximum.reduceat(stop, heads) if len(heads) else stop
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[heads], key[heads], start[heads], ends)],
                                      ["doc", "text_key", "start", "stop"])


def _repeats_in_block(block: pa.Table, length: int) -> pa.RecordBatch:
    """The spans of a block's slices that hold passages which also start at an earlier place."""
    name, doc, key, start = (block.column(c).to_numpy() for c in ("name", "doc", "text_key", "start"))
    slices = block.column("slice").combine_chunks()
    sizes = np.diff(np.frombuffer(slices.buffers()[1], np.int32)[slices.offset:slices.offset + len(slices) + 1])
    content = slices.dictionary_encode().indices.to_numpy()

    # Of slices with the same bytes, only the earliest has to be compared with others.
    by = np.lexsort((start, key, doc, content))
    first = np.ones(len(by), bool)
    first[1:] = content[by][1:] != content[by][:-1]
    earliest = by[first]
    like = earliest[np.cumsum(first) - 1]
    copy = by[(doc[by] != doc[like]) | (key[by] != key[like]) | (start[by] != start[like])]

    _, group, members = np.unique(name[earliest], return_inverse=True, return_counts=True)
    rows = np.sort(earliest[members[group] > 1])
    if not len(rows):
        return _spans(doc[copy], key[copy], start[copy], start[copy] + sizes[copy])
    data, offsets = _text_bytes(slices.take(pa.array(rows)))
    order, low, high = repeated_intervals(data, offsets[1:], length)
    amount = high - low
    group = np.repeat(np.arange(len(low)), amount)
    at = order[np.arange(len(group)) - np.repeat(np.cumsum(amount) - amount, amount) + low[group]]
    inner = np.searchsorted(offsets, at, side="right") - 1
    row = rows[inner]
    places = start[row] + at - offsets[inner]
    by = np.lexsort((places, key[row], doc[row], group))
    row, places, group = row[by], places[by], group[by]
    head = np.searchsorted(group, group)
    later = (doc[row] != doc[row[head]]) | (key[row] != key[row[head]]) | (places != places[head])
    row, places = row[later], places[later]
    return _spans(np.append(doc[copy], doc[row]), np.append(key[copy], key[row]),
                  np.append(start[copy], places), np.append(start[copy] + sizes[copy], places + length))


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same slices in batches of about a quarter of ``BLOCK_BYTES`` at most, so that blocks are hardly larger than that."""
    for batch in batches:
        rows = max(1, len(batch) * BLOCK_BYTES // (4 * max(1, batch.column("slice").nbytes)))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _search_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Gathers slices, ordered by name, into blocks of whole names, and searches each."""
    waiting, size = [], 0
    for batch in _in_parts(batches):
        waiting.append(batch)
        size += batch.column("slice").nbytes
        if size < BLOCK_BYTES:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        names = table.column("name").to_numpy()
        whole = int(np.searchsorted(names, names[-1]))
        if whole:
            yield _repeats_in_block(table.slice(0, whole), length)
            waiting = table.slice(whole).to_batches()
            size = sum(b.column("slice").nbytes for b in waiting)
    if waiting:
        yield _repeats_in_block(pa.Table.from_batches(waiting), length)


def _cut_slices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes that each run of passages covers."""
    schema = pa.schema([("name", pa.int64()), ("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()),
                        ("slice", pa.binary()), ("crowded", pa.bool_())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        out: list[tuple] = []
        for doc, key, text, runs in zip(*(batch.column(c) for c in ("_doc", "_text_key", "text", "_runs"))):
            view, doc, key = memoryview(text.as_buffer()), doc.as_py(), key.as_py()
            for name, run, crowded in zip(*(runs.values.field(f).to_pylist() for f in ("name", "run", "crowded"))):
                start = run >> 8
                out.append((name, doc, key, start, view[start:start + (run & 255) + length].tobytes(), crowded))
            if len(out) > 20_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)


def _repeats_of_crowded(slices: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Thins out the slices of names that very many places share.

    Equal slices are reduced to the earliest before they meet; the others are
    repeats throughout. Returns the spans found and the slices that are left for
    the blocks. Names that still have too many different ones are settled here,
    passage by passage.
    """
    slices = saved(slices.select("name", "slice", F.struct("doc", "text_key", "start").alias("at")))
    first = saved(slices.groupBy("name", "slice").agg(F.min("at").alias("first")))
    spans = slices.join(first, ["name", "slice"]).where("at > first").select(
        "at.*", (F.col("at.start") + F.octet_length("slice")).alias("stop"))
    crowded = first.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED)
    single = (first.join(crowded, "name", "left_semi")
              .select("slice", "first", F.explode(F.sequence(F.lit(0), F.octet_length("slice") - length)).alias("i"))
              .select(F.substring("slice", F.col("i") + 1, F.lit(length)).alias("passage"),
                      F.struct("first.doc", "first.text_key", (F.col("first.start") + F.col("i")).alias("start")).alias("at")))
    earliest = single.groupBy("passage").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    spans = spans.unionByName(single.join(earliest, "passage").where("at > first")
                              .select("at.*", (F.col("at.start") + length).alias("stop")))
    return spans, first.join(crowded, "name", "left_anti").select("name", "first.*", "slice")


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(BEFORE_ALL)),
                             "_text_key": F.xxhash64("text")})


def _whole_copies(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The spans of texts that an earlier document has as a whole, and the other texts, which alone need a search.

    A text's first document holds all that its copies could repeat or be repeated by.
    """
    sizes = saved(texts.select("_doc", "_text_key", F.octet_length("text").alias("size")).where(F.col("size") >= length))
    several = saved(sizes.groupBy("_text_key").agg(F.min("_doc").alias("_first"), F.max("_doc").alias("_last"))
                    .where("_last > _first").select("_text_key", "_first"))
    several = F.broadcast(several) if several.count() <= SENT_KEYS else several
    copies = sizes.join(several, "_text_key").where("_doc > _first").distinct().select(
        F.col("_doc").alias("doc"), F.col("_text_key").alias("text_key"), F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("stop"))
    return copies, texts.join(several, "_text_key", "left").where("_first IS NULL OR _doc = _first")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(_doc, _text_key, _spans) for the documents (doc_id, text) with passages that start earlier.

    ``_spans`` are the (start, stop) byte positions these passages cover, in
    order and possibly overlapping. Earlier means a smaller doc_id, or the same
    document and a smaller start.
    """
    limit_text_batches(docs.sparkSession)
    texts = _identified(docs)
    place = "doc long, text_key long, start long"
    copies, originals = _whole_copies(texts, length)
    named = originals.select(F.col("_doc").alias("doc"), F.col("_text_key").alias("text_key"), "text").mapInArrow(
        lambda b: _name_passages(b, length), "name long, doc long, text_key long, run long")
    counts = saved(named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1"))
    runs = (named.join(counts, "name").groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_text_key"))
            .agg(F.collect_set(F.struct("name", "run", (F.col("n") > CROWDED).alias("crowded"))).alias("_runs")))
    # All columns go along, so that this shuffle of the texts also serves the caller's join.
    cut = texts.join(runs, ["_doc", "_text_key"]).mapInArrow(
        lambda b: _cut_slices(b, length), f"name long, {place}, slice binary, crowded boolean")
    columns = ["name", "doc", "text_key", "start", "slice"]
    slices, spans = cut.where("NOT crowded").select(columns), None
    if counts.where(F.col("n") > CROWDED).head(1):
        spans, rest = _repeats_of_crowded(cut.where("crowded"), length)
        slices = slices.unionByName(rest)
    found = (slices.repartition("name").sortWithinPartitions("name")
             .mapInArrow(lambda b: _search_blocks(b, length), f"{place}, stop long"))
    found = (found if spans is None else found.unionByName(spans)).unionByName(copies)
    return found.groupBy(F.col("doc").alias("_doc"), F.col("text_key").alias("_text_key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("_spans"))


def _without(text: bytes, spans: list) -> tuple[bytes, int]:
    """The bytes outside of ordered spans, and how many stretches were taken out."""
    kept, at, count = [], 0, 0
    for span in spans:
        if span["start"] > at or not count:
            kept.append(text[at:span["start"]])
            count += 1
        at = max(at, span["stop"])
    return b"".join([*kept, text[at:]]), count


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` with its text free of passages that occur earlier in the corpus.

    Adds a column ``repeats`` (replacing one of that name): the ``kept`` bytes,
    ``n_bytes`` of the text, ``n_removed`` of them, and ``n_spans``, the number of
    stretches taken out. A null text is empty. Rows with the same doc_id and text
    count as one document, so they don't remove each other; a null doc_id comes
    before all others. Texts below ``length`` bytes stay whole.
    """

    @F.pandas_udf("kept binary, n_spans long")
    def rest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        made = [(t, 0) if s is None else _without(t, s) for t, s in zip(texts, spans)]
        return pd.DataFrame(made, columns=["kept", "n_spans"])

    marked = _identified(docs).join(repeated_spans(docs, length), ["_doc", "_text_key"], "left")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    changed = F.col("_spans").isNotNull()
    made = marked.withColumn("_rest", rest(F.when(changed, text), F.col("_spans")))
    kept = F.when(changed, F.col("_rest.kept")).otherwise(text)
    return made.withColumn("repeats", F.struct(
        kept.alias("kept"), F.octet_length(text).cast("long").alias("n_bytes"),
        (F.octet_length(text) - F.octet_length(kept)).cast("long").alias("n_removed"),
        F.coalesce("_rest.n_spans", F.lit(0)).cast("long").alias("n_spans"))).drop("_doc", "_text_key", "_spans", "_rest")
