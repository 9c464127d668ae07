"""Finding license notices in documents.

The blocks of a text are all windows of consecutive words about as long as a notice,
since notices are wrapped. A block holds a notice if it has at least a given share of
the notice's different words, and word for word the phrases that tell it from others.
Words are ordered by how few documents have them. A text with such a block must have
one of the first words of the notice in this order, which rules out almost all texts;
length and position bounds rule out more, and the rest is counted exactly. Fixed
phrases are found word for word besides.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 0.8
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Labels with the wording of their usual notices, and what no notice of another license has.
NOTICES = [
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction", ["free of charge", "deal in the software"]),
    ("apache-2", "Licensed under the Apache License, Version 2.0", ["apache license", "version 2"]),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", ["gnu general public license", "version 3"]),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation, either version 3 of the License",
     ["gnu general public license", "version 3"]),
    ("lgpl-3", "Licensed under the GNU Lesser General Public License, version 3", ["gnu lesser general public license", "version 3"]),
    ("agpl-3", "Licensed under the GNU Affero General Public License, version 3", ["gnu affero general public license", "version 3"]),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license", "2 0"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met", ["source and binary forms", "with or without modification"]),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa 4 0"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc 4 0"]),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ["creative commons attribution 4 0"]),
]
# Bytes that aren't part of words become blanks, A-Z become lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def word_documents(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs."""
    vocabulary = frozenset(w for _, notice, _ in NOTICES for w in _words(notice))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                total.update(vocabulary.intersection(_words(text)))
        yield pd.DataFrame({"word": list(total), "n": list(total.values())}).astype({"n": "int64"})

    counted = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(vocabulary, 0) | {bytes(r["word"]): r["n"] for r in counted.collect()}


def _places_of(phrase: list[bytes], words: list[bytes]) -> list[int]:
    """Where the words of a phrase start to stand consecutively."""
    return [i for i, w in enumerate(words) if w == phrase[0] and words[i:i + len(phrase)] == phrase]


class NoticeFinder:
    def __init__(self, documents: dict[bytes, int], share: float = SHARE):
        self.place = {w: i for i, w in enumerate(sorted(documents, key=lambda w: (documents[w], w)))}
        self.notices = []
        self.widths: list[int] = []
        self.starting: dict[bytes, list[tuple[int, int]]] = {}
        for number, (label, notice, telling) in enumerate(NOTICES):
            ordered = sorted(set(_words(notice)), key=self.place.get)
            needed = math.ceil(share * len(ordered) - 1e-9)
            self.notices.append((label, frozenset(ordered), needed, [_words(t) for t in telling]))
            # Room for as many other words as may be missing.
            self.widths.append(math.ceil(len(_words(notice)) / share))
            for at, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self.starting.setdefault(word, []).append((number, at))
        self.first_words = frozenset(self.starting)
        self.phrases = [(b" %b " % p.encode(), frozenset(p.encode().split()), label) for p, label in PHRASES.items()]

    def possible(self, present: set[bytes]) -> set[int]:
        """The notices of which a text with these words may have a block."""
        ordered = sorted(self.place.keys() & present, key=self.place.get)
        seen, found = set(), set()
        for at, word in enumerate(ordered):
            for number, start in self.starting.get(word, ()):
                if number in seen:
                    continue
                seen.add(number)
                _, notice, needed, _ = self.notices[number]
                if min(len(notice) - start, len(ordered) - at) >= needed and len(notice & present) >= needed:
                    found.add(number)
        return found

    def best_share(self, words: list[bytes], number: int) -> float:
        """The largest share of a notice's words in a window that holds it; 0 if there is none."""
        _, notice, needed, telling = self.notices[number]
        told = [(_places_of(phrase, words), len(phrase)) for phrase in telling]
        if not all(places for places, _ in told):
            return 0.0
        inside: Counter = Counter()
        waiting: deque[int] = deque()
        best = 0
        for last, word in enumerate(words):
            if word not in notice:
                continue
            inside[word] += 1
            waiting.append(last)
            while waiting[0] <= last - self.widths[number]:
                gone = words[waiting.popleft()]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
            if len(inside) >= needed and len(inside) > best and all(
                    (at := bisect_left(places, waiting[0])) < len(places) and places[at] + size - 1 <= last for places, size in told):
                best = len(inside)
        return best / len(notice)

    def scan(self, text: str | None) -> tuple:
        """n_words, n_base, first_word, last_word, base_labels, labels, score."""
        words = _words(text or "")
        present = set(words)
        starts, base, labels, score = [], set(), set(), 0.0
        for phrase, needed, label in self.phrases:
            if needed <= present:
                joined = b" %b " % b" ".join(words)
                at = joined.find(phrase)
                while at >= 0:
                    starts.append(joined.count(b" ", 0, at))
                    base.add(label)
                    at = joined.find(phrase, at + 1)
        if not self.first_words.isdisjoint(present):
            for number in self.possible(present):
                if share := self.best_share(words, number):
                    labels.add(self.notices[number][0])
                    score = max(score, share)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | labels)), 1.0 if base else score)


def license_notices(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """What license notices each row of ``docs`` (doc_id, text) holds.

    n_words; n_base, first_word and last_word: number and places of the fixed
    phrases; base_labels and labels: theirs, and together with those of notices;
    score: the largest share of a notice's words in one window, 1 for a phrase.
    Null texts are empty. Other columns of ``docs`` are ignored.
    """
    documents = word_documents(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(documents, share)
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        for batch in batches:
            made = pd.DataFrame([finder.scan(t) for t in batch["text"]], columns=names)
            whole = made.astype({n: "Int64" for n in names[:4]})
            yield whole.assign(doc_id=batch["doc_id"].array)[["doc_id", *names]]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")
