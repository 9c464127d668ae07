"""Packing token sequences into fixed-length training sequences.

Documents are tokenized where they lie, once. Places are found from the lengths of
their pieces alone and then joined to the token ids. Pieces are packed by the sum-of-squares rule: each goes where the
squared counts of open sequences per remaining gap become smallest in sum.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.session import new_work_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# Pieces packed together in one task. Each such group leaves a few sequences partly filled.
PIECES_PER_GROUP = 40_000
CACHED_WORDS = 1_200_000
# Documents whose token ids a task holds in memory together.
DOCUMENTS_AT_ONCE = 1_000
# Latin letters, then marks that are tokenized apart from them.
WORD_AND_MARKS = re.compile(r"([a-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Maps a blank-separated word to its token ids, for a vocabulary that ignores case
    and whose tokens never span spaces.

    A word is tokenized at its first use and remembered, up to a fixed number of
    words. Plain words go straight to the model, others through the tokenizer's
    own normalizing and splitting.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        letters = "".join(map(chr, range(0xC0, 0x100)))
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = dict(zip(letters.encode(), as_bytes.pre_tokenize_str(letters)[0][0]))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := WORD_AND_MARKS.fullmatch(text):
            letters, marks = plain.groups()
            named = letters.lower().encode().decode("latin-1").translate(self.byte_names)
            found = array("I", [t.id for t in self.model.tokenize(named)]).tobytes()
            if marks:
                found += self[marks.encode()]
        else:
            found = array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as native unsigned 32-bit numbers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = (text or "").encode().lower().replace(b"\n", b" ").split(b" ")
        return b"".join([self[w] for w in words])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The tokenizer, loaded once for all tasks of a worker process."""
    return WordIds(path)


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
           end: int = END_OF_DOCUMENT) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's tokens and an end mark, cut only
    where they are longer than a sequence. ``ids`` holds them as little-endian unsigned 32-bit
    numbers. A null text is empty: one piece, the end mark."""
    closing = np.asarray([end], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer)
        try:
            for batch in (b[at:at + DOCUMENTS_AT_ONCE] for b in batches for at in range(0, len(b), DOCUMENTS_AT_ONCE)):
                out = []
                for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                    ids = words.encode(text) + closing
                    out += [(doc_id, n, at // 4, len(part := ids[at:at + 4 * sequence_tokens]) // 4, part)
                            for n, at in enumerate(range(0, len(ids), 4 * sequence_tokens))]
                made = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
                yield made.assign(doc_id=made["doc_id"].astype("Int64"))
        finally:
            # An idle worker process stays alive; the words would take up memory that later stages need.
            words.clear()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, none above ``capacity``.

    Longest first, each length goes to the gap for which the sum
    over gaps of the squared number of sequences with that gap becomes smallest; on a tie
    to the tightest. A new sequence opens only where no open one has room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g]) + 2.
        after = count[:capacity - size + 1].copy()
        after[0] = 0
        change = 2 * (after - count[size:]) + 2
        change[0] -= 1 + after[0]  # a filled sequence no longer counts
        change[count[size:] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change))
        if count[size + best]:
            gap = size + best
            at = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap, at, made = capacity, made, made + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            open_with[gap - size].append(at)
            count[gap - size] += 1
    return sequence, offset


def pack(cut: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to pieces (with a ``length`` of 1 to ``sequence_tokens``).

    A sequence is the ``ids`` of its pieces in the order of their offsets. Pieces are
    dealt to groups of about PIECES_PER_GROUP at random, so each group has the same
    mix of lengths, however the input is ordered or skewed. Only lengths are dealt;
    the places found are joined to the pieces.
    """
    stored = new_work_dir(cut.sparkSession, "pieces")
    # Token ids are four bytes each, half of them zero, so they compress well. Small blocks keep little in memory.
    (cut.withColumn("_nth", F.monotonically_increasing_id()).write.option("compression", "zstd")
     .option("parquet.compression.codec.zstd.level", 1).option("parquet.enable.dictionary", False).option("parquet.block.size", 16 << 20).parquet(stored))
    cut = cut.sparkSession.read.parquet(stored)
    groups = max(1, round(cut.count() / PIECES_PER_GROUP))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_nth")  # a task that runs again finds the same places
        sequence, offset = sum_of_squares(group["length"].to_numpy(), sequence_tokens)
        return pd.DataFrame({"_nth": group["_nth"], "sequence_id": group["pack_group"] + groups * sequence, "offset": offset})

    dealt = cut.select("_nth", "length", F.pmod(F.xxhash64("_nth"), F.lit(groups)).alias("pack_group"))
    places = dealt.groupBy("pack_group").applyInPandas(place, "_nth long, sequence_id long, offset long")
    return cut.join(places, "_nth").drop("_nth")
