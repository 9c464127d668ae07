"""Counting the tokens of each document in flat token files.

The files hold nothing but token ids, each document closed by an end mark, and
have no index. Files are cut into ranges of bytes, and each range is searched for end
marks on its own; what a range begins or ends in the middle of is put together from
running totals over ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from talentflow.operators.components import saved

SEARCHED_AT_ONCE = 1 << 20
RANGE_BYTES = 1 << 25
# Stores of which a task can read a part of a file; files of others are read whole, by Spark.
READ_IN_RANGES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs")


def _ends(tokens: np.ndarray, end: int) -> np.ndarray:
    """Where the end marks are, found block by block."""
    found = [np.flatnonzero(tokens[at:at + SEARCHED_AT_ONCE] == end) + at for at in range(0, len(tokens), SEARCHED_AT_ONCE)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _read(path: str, start: int, size: int) -> bytes:
    """A part of a file in shared storage."""
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        store, name = fs.LocalFileSystem(), "/" + rest.lstrip("/")
    else:
        authority, _, name = rest.removeprefix("//").partition("/")
        store, root = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{authority}/")
        name = f"{root.rstrip('/')}/{name}"
    with store.open_input_file(name) as file:
        file.seek(start)
        return file.read(size)


def token_counts(spark: SparkSession, path: str, end: int, kind: str = "<u2") -> DataFrame:
    """(document, start, n_tokens, closed) for every document in the files under ``path``.

    Files follow each other in the order of their names, and documents may run on
    from one to the next. ``document`` counts from 0; ``start`` is the number of
    ids before it, end marks included; ``n_tokens`` leaves its own end mark out.
    Tokens after the last end mark are a document that isn't ``closed``. Empty
    files add nothing. ``kind`` is the numpy type of an id.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, at, size, content in zip(batch["path"], batch["at"], batch["size"], batch["content"]):
                tokens = np.frombuffer(_read(name, at, size) if content is None else content, kind)
                ends = _ends(tokens, end)
                since = np.append(0, ends + 1)
                # The last row stands for what follows the last end mark.
                yield pd.DataFrame({"file": name, "at": at, "nth": np.arange(len(since)), "since": since,
                                    "until": np.append(ends, len(tokens)), "last": np.arange(len(since)) == len(ends)})

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    size, scheme = files.agg(F.sum("length"), F.min(F.substring_index("path", ":", 1))).first()
    if scheme is None or scheme in READ_IN_RANGES:
        starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long")))
        tasks = (size or 0) // RANGE_BYTES + spark.sparkContext.defaultParallelism
        parts = (files.select("path", "length", starts.alias("at")).repartition(tasks)
                 .select("path", "at", F.least(F.lit(RANGE_BYTES), F.col("length") - F.col("at")).alias("size"),
                         F.lit(None).cast("binary").alias("content")))
    else:
        parts = files.select("path", F.lit(0).cast("long").alias("at"), F.col("length").alias("size"), "content")
    found = saved(parts.mapInPandas(search, "file string, at long, nth long, since long, until long, last boolean"))

    # One row per range: totals of the ranges before it, and where its first document began.
    before = W.orderBy("file", "at").rowsBetween(W.unboundedPreceding, -1)
    ranges = found.where("last").select("file", "at", F.coalesce(F.sum("nth").over(before), F.lit(0)).alias("documents"),
                                       F.coalesce(F.sum("until").over(before), F.lit(0)).alias("tokens"), "nth", "since", "until")
    began = F.max(F.when(F.col("nth") > 0, F.col("tokens") + F.col("since"))).over(before)
    ranges = ranges.withColumn("began", F.coalesce(began, F.lit(0)))
    start = F.when(F.col("nth") == 0, F.col("began")).otherwise(F.col("tokens") + F.col("since"))
    closed = (found.where("NOT last").join(ranges.select("file", "at", "documents", "tokens", "began"), ["file", "at"])
              .select((F.col("documents") + F.col("nth")).alias("document"), start.alias("start"),
                      (F.col("tokens") + F.col("until") - start).alias("n_tokens"), F.lit(True).alias("closed")))
    total = ranges.agg(F.max(F.col("documents") + F.col("nth")).alias("document"),
                      F.max(F.when(F.col("nth") > 0, F.col("tokens") + F.col("since")).otherwise(F.col("began"))).alias("start"),
                      F.max(F.col("tokens") + F.col("until")).alias("stop"))
    rest = total.where("stop > start").select("document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"),
                                              F.lit(False).alias("closed"))
    return closed.unionByName(rest)
