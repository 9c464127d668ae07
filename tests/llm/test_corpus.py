"""Corpus operators against brute-force versions on small made-up texts.

The documents below are invented for the tests: random words, planted copies and
passages, rows with nulls, repeated rows and columns with clashing names.
"""

from __future__ import annotations

import math
import os
import random
import re
import textwrap
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from talentflow.llm import (decontamination, embedding_links, jobs, licenses, near_duplicates, packing, page_text, quality,
                            repeated_passages, token_counts, url_filter)
from talentflow.session import TEXT_BATCH_BYTES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SYLLABLES = ["ka", "lo", "mi", "ter", "son", "é", "gra", "Vu", "pin", "ost", "ü", "rel"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def odd_documents() -> list[tuple]:
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 400)) for _ in range(60)]
    texts += [t + " " + prose(rng, 2) for t in texts[:8]] + texts[10:14]
    texts += [prose(rng, 50) + texts[20][100:700] + prose(rng, 5), "no " * 300, None, "", "  \n ", "x", prose(rng, 20000)]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[4]), (7, "another text with the same id"), (None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", 1, 2) for i, t in odd_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, name int").repartition(5)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_contamination_equals_brute_force(spark, documents, no_documents):
    texts = [t for _, t in odd_documents()]
    items = [(0, " ".join(WORD.findall(texts[5])[3:30])), (1, "X"), (2, None), (3, "!?"), (4, texts[9].upper() if texts[9] else ""),
             (4, "ka lo"), (None, " ".join(WORD.findall(texts[6])[:12])), (12, "no no no"), (5, "word that no document has")]
    windows = defaultdict(set)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    for item, text in items:
        w = WORD.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    want = Counter()
    for doc_id, text in odd_documents():
        w, hit, found = WORD.findall(lower(text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        want[doc_id, len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(documents, benchmark)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got.collect()) == want
    assert decontamination.contamination(no_documents, benchmark).count() == 0
    assert decontamination.contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_packing_keeps_every_token_once(documents, no_documents):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    got = packing.pack(packing.pieces(documents, packing.tokenizer_path(), 256), 256).collect()
    want = Counter()
    for doc_id, text in odd_documents():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at:at + 256], "<u4")
            want[doc_id, n, at, len(part), part.tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(places[-1]) <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 256 + 1
    assert packing.pack(packing.pieces(no_documents, packing.tokenizer_path())).count() == 0


def test_packing_stores_token_ids_compressed(spark):
    ids = np.random.default_rng(0).integers(0, 49_000, (200, 1000)).astype("<u4")  # made up for the test
    pieces = spark.createDataFrame([(i, 0, 0, 1000, bytearray(row.tobytes())) for i, row in enumerate(ids)],
                                   "doc_id long, piece int, start long, length long, ids binary")
    stored = packing.pack(pieces).inputFiles()
    assert stored and sum(os.path.getsize(f.removeprefix("file://")) for f in stored) < 0.8 * ids.nbytes


def test_packed_sequences_have_checksums_of_their_tokens(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    cut = packing.pieces(documents, packing.tokenizer_path()).collect()
    got = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.start, r.ids_crc32) for r in got) == Counter((r.doc_id, r.start, zlib.crc32(r.ids)) for r in cut)


def test_word_ids_equal_the_tokenizer():
    known, tokenizer = packing.WordIds(packing.tokenizer_path()), Tokenizer.from_file(packing.tokenizer_path())
    tokenizer.encode_special_tokens = True
    for text in ["It's 12,3 o'clock...", "a.,b", "\tTab wide  ", "İstanbul ΑΣ Å Å Ⅷ", "<|endoftext|> x", "crème, brûlée!!", "É'"]:
        assert np.frombuffer(known.encode(text), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def groups_by_brute_force(keys: list, linked) -> list[int]:
    group = list(range(len(keys)))
    for i in range(len(keys)):
        for j in range(i):
            if linked(keys[i], keys[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_brute_force(documents, no_documents):
    rows = odd_documents()
    prints = []
    for _, text in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = groups_by_brute_force(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    got = near_duplicates.near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == Counter(
        (d, p, first[g]) for (d, _), p, g in zip(rows, prints, group))
    assert near_duplicates.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_crowded_fingerprints_link_like_sparse_ones(spark, bits):
    rng = random.Random(bits)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 5))) for _ in range(150)}
    prints |= {rng.getrandbits(64) for _ in range(100)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    edges = near_duplicates.links(spark.createDataFrame([(p,) for p in prints], "fp long"), bits)
    from talentflow.operators.components import connected_components
    got = {r.node: r.component for r in connected_components(edges).collect()}
    group = groups_by_brute_force(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= bits)
    assert [got.get(p, p) for p in prints] == [prints[g] for g in group]


@pytest.mark.parametrize("crowded", [100_000, 1])
def test_repeated_passages_equal_brute_force(documents, no_documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    seen, want = {}, Counter()
    for doc_id, text in sorted(odd_documents(), key=lambda r: (r[0] is not None, r[0] or 0, xxhash.xxh64_intdigest(r[1] or "", 42) + 2**63 & 2**64 - 1)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen.setdefault(data[at:at + 100], (doc_id, text, at)) != (doc_id, text, at):
                gone[at:at + 100] = True
        spans = int(np.sum(np.diff(np.append(0, gone.astype(int))) == 1))
        want[doc_id, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])] += 1
    got = repeated_passages.remove_repeats(documents).select("doc_id", "repeats.*").collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert repeated_passages.remove_repeats(no_documents).count() == 0


def test_transform_finds_all_repeated_strings():
    rng = random.Random(3)
    for _ in range(100):
        strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(1, 5))]
        length, places, at = rng.randint(1, 6), defaultdict(set), 0
        for s in strings:
            for i in range(len(s) - length + 1):
                places[s[i:i + length]].add(at + i)
            at += len(s)
        order, low, high = repeated_passages.repeated_intervals(
            np.frombuffer(b"".join(strings), np.uint8), np.cumsum([len(s) for s in strings]), length)
        assert sorted(sorted(order[a:b].tolist()) for a, b in zip(low, high)) == sorted(sorted(p) for p in places.values() if len(p) > 1)


def test_quality_on_held_out_documents(spark, documents, no_documents):
    rng = random.Random(9)
    good = [prose(rng, 80) + "." for _ in range(300)]
    bad = [rng.choice([t.upper().replace(" ", "!! "), " | ".join(t.split()), (t.split()[0] + " ") * 80]) for t in good]
    rows = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(bad, good) for x in pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.quality_scores(docs, docs.select("doc_id", "quality")).where("held_out").collect()
    assert len(scored) > 80 and np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.97
    unlabelled = docs.select("doc_id", "quality").limit(0)
    assert quality.quality_scores(documents, unlabelled).where("score between 0 and 1").count() == len(odd_documents())
    assert quality.quality_scores(no_documents, docs.select("doc_id", "quality")).count() == 0


def test_license_notices(spark):
    cases = [("Some text. Released under the MIT License.", "mit", "mit"), ("x\nLicensed under CC BY-NC 4.0.\ny", "cc-by-nc", "cc-by-nc"),
             ("This work is licensed under the GNU General Public License, version 3.", "", "gpl-3"),
             ("Licensed under the Apache License, Version 2.0", "apache-2", "apache-2"), ("Licensed under CC BY 4.0", "", "cc-by"),
             ("a license of the public work under version 3 of this", "", ""), (None, "", ""), ("", "", ""),
             ("This code was released under the BSD license", "", ""), ("The song was released by the band under a new license", "", ""),
             ("Version 4.0 was licensed by Acme under contract", "", ""),
             ("This work is licensed under the GNU General Public License, version 2", "", ""),
             ("This work is licensed under the GNU General Public License, version 3, and its library is licensed under the GNU Lesser "
              "General Public License, version 3.", "", "gpl-3,lgpl-3")]
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(cases)], "doc_id long, text string")
    got = licenses.license_notices(docs).orderBy("doc_id").collect()
    assert [(r.base_labels, r.labels) for r in got] == [c[1:] for c in cases]
    assert (got[0].n_words, got[0].first_word, got[0].last_word, got[0].score) == (7, 3, 3, 1.0)
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_wrapped_notices_are_found(spark):
    texts = [("code\n" + "".join(f" * {line}\n" for line in textwrap.wrap(notice, 40)) + "more code", label) for label, notice, _ in licenses.NOTICES]
    texts.append((" ".join(["Permission granted by"] + ["other words"] * 40 + ["free of charge to any person"]), ""))
    got = licenses.license_notices(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string"))
    assert [r.labels for r in got.orderBy("doc_id").collect()] == [label for _, label in texts]


def test_notice_search_equals_comparing_all_blocks():
    rng = random.Random(4)
    vocabulary = sorted({w.decode() for _, n, _ in licenses.NOTICES for w in licenses._words(n)})
    finder = licenses.NoticeFinder({w.encode(): rng.randint(0, 9) for w in vocabulary})
    held = 0
    for _ in range(400):
        words = rng.choices([*vocabulary, "other"], k=rng.randint(0, 20))
        for _, notice, _ in rng.choices(licenses.NOTICES, k=2):
            part = [w for w in re.findall("[a-z0-9]+", notice.lower()) if rng.random() > 0.08]
            words += part + rng.choices(["other", *vocabulary], k=rng.randint(0, 4))
        want, best = set(), 0.0
        for label, notice, telling in licenses.NOTICES:
            own = re.findall("[a-z0-9]+", notice.lower())
            width = math.ceil(len(own) / 0.8)
            for start in range(1 - width, len(words)):
                block = words[max(0, start):start + width]
                share = len(set(own) & set(block)) / len(set(own))
                if share >= 0.8 and all(f" {t} " in f" {' '.join(block)} " for t in telling):
                    want.add(label)
                    best = max(best, share)
        _, n_base, _, _, base, labels, score = finder.scan(" ".join(words))
        assert set(filter(None, labels.split(","))) == want | set(filter(None, base.split(",")))
        assert score == (1.0 if n_base else best)
        held += bool(want)
    assert held > 200


def test_addresses(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    cases = {"http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "https://b.com/casino": ("b.com", "/casino", "com/", "allow"), "http://com": ("com", "", None, "allow"),
             "http://best-casino.net/": ("best-casino.net", "/", None, "block"), "http://casinos.net/": ("casinos.net", "/", None, "allow"),
             "http://free.org/free": ("free.org", "/free", None, "allow"), "http://free.org/bets#x": ("free.org", "/bets", None, "block"),
             "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_addresses(pages, rules).collect()}
    assert got == cases
    assert url_filter.judge_addresses(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("url, verdict", [
    ("http://x.net/out?to=casino", "block"), ("http://x.net/#free%20bets", "block"), ("casino-porn.net/xxx", "block"),
    ("http://farm.example.org/track/5", "allow"), ("http://hot.org/deal?win=x", "allow"), ("http://shop.org/free/loan", "allow")])
def test_whole_addresses_are_searched(url, verdict):
    assert url_filter.AddressJudge({}).judge(url)[3] == verdict


def test_page_text(spark):
    article = "<nav><a>Menu</a></nav><article><h1>Title &amp; more</h1><p>One <b>two</b>\n three<br>four<div class='comments'>Hi</div></article>"
    furniture = "<div>All about us</div><div>{}</div><div>Contact</div>"
    pages = [(1, "http://a.b/x/10", f"<html><head><title>T</title></head><body>{article}<footer>F</footer></body></html>"),
             (2, "http://a.b/x/11", furniture.format("First story")), (3, "http://a.b/x/12", furniture.format("Second story")),
             (4, "http://lonely.b/", "<p>Only page</p>"), (5, None, None), (6, "http://a.b/x/13", "")]
    got = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["Title & more\nOne two three four", "First story", "Second story", "Only page", "", ""]


def test_inside_articles_only_shared_lines_of_links_go(spark):
    story = "<main><p><a href='/l'>Join our letter</a></p><p>Story {0} goes on for a while, and says what only story {0} says</p></main>"
    version = "<article><p>Day {}</p><p>One long text that all of its versions have in common</p></article>"
    recipe = "<article><h1>Soup</h1><h2>Ingredients</h2><p>Salt</p><h2>Method</h2><p>Stir {0} times</p></article>"
    pages = [(i, f"http://a.b/{i}", story.format(i)) for i in range(3)] + [(i, f"http://c.d/{i}", version.format(i)) for i in range(3, 6)]
    pages += [(i, f"http://e.f/{i}", recipe.format(i)) for i in (6, 7, 8)]
    got = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert got[1].text == "Story 1 goes on for a while, and says what only story 1 says"
    assert got[4].text == "Day 4\nOne long text that all of its versions have in common"
    assert got[7].text == "Soup\nIngredients\nSalt\nMethod\nStir 7 times"


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>All about us</div><div>{}</div>"
    pages = [(i, f"http://a.b/x?copy={i}", page.format("Story")) for i in range(4)] + [(4, "http://a.b/y", page.format("Other"))]
    pages += [(i, f"http://c.d/x?copy={i}", page.format("Only")) for i in (5, 6)]
    got = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["Story"] * 4 + ["Other"] + ["All about us\nOnly"] * 2


def test_neighbours_are_found_across_ranges(spark):
    rows = [(h, f"/{i:03}", i, [i]) for h, n in (("a", 150), ("b", 1), ("c", 20)) for i in range(n)]
    pages = spark.createDataFrame(rows, "host string, path string, key long, lines array<long>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.host, r.key): (r.before, r.after) for r in page_text.with_neighbours(pages).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    known = {(h, i) for h, _, i, _ in rows}
    assert got == {(h, i): tuple([j] if (h, j) in known else None for j in (i - 1, i + 1)) for h, i in known}


@pytest.mark.parametrize("html, want", [
    ("<article><p class='share'>Share<p>One</p><p>Two</p></article>", ["One", "Two"]),
    ("<article><p>One</p><svg/><p>Two</p></article>", ["One", "Two"]),
    ("<ul><li class='ad'>Buy<li>One</ul><p>Two", ["One", "Two"]),
    ("<div><p class='share'>Share</div><p>One</p>", ["One"]),
    ("<article><h2 id='related-work'>Related work</h2><pre>x <span class='comment'># why</span></pre></article>", ["Related work", "x # why"]),
    ("<section id='navy'>Ships</section><div class='share-prices'>Up</div><div id='social-science'>Facts</div><div class='x\nAds y'>Buy</div>",
     ["Ships", "Up", "Facts"]),
    ("<p title=it's>One</p><p>Two 'three'</p>", ["One", "Two 'three'"]), ("<p title='a>b' class=\"ad\">Buy</p><p data-id=ad>1 > 0</p>", ["1 > 0"]),
    ("<nav><ul><li>Menu<li>More</ul></nav><div class='ad'><div>Buy</div>now</div><p>One", ["One"])])
def test_left_out_elements_end_where_html_ends_them(html, want):
    assert [t for t, _ in page_text.page_blocks(html)] == want


@pytest.mark.parametrize("piece", ["<a ", "<p title=\"x ", "<p title='x ", "<", "<!--", "<script>", "<a b= ", "</p", "<div></p>", "<p><table></p>", "<!x ", "= '"])
def test_malformed_pages_take_time_in_proportion(piece):
    """A million characters each; made up to be as bad as possible."""
    began = time.process_time()
    page_text.page_blocks("One" + piece * (1_000_000 // len(piece)) + "<p>Two</p>" * 10)
    assert time.process_time() - began < 5


def test_common_lines_are_longest():
    rng = random.Random(2)
    for _ in range(100):
        a, b = (rng.choices("abcd", k=rng.randint(0, 10)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(page_text.common_lines(a, b)) == best[-1][-1]


def test_embedding_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 48))
    vectors = [c + rng.normal(size=48) * rng.uniform(0, 0.3) for c in centres for _ in range(12)] + [centres[0]] * 5
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [1.0, None], [float("inf"), 1.0], [1.0, 2.0], [1e300, 0.0, 0.0]]
    table = spark.createDataFrame(rows + [(10_000 + i, v, "y") for i, v in enumerate(odd)] + [(None, rows[0][1], "z")],
                                  "vec_id long, embedding array<double>, id string")
    result = embedding_links.embedding_links(table).collect()
    got = {r.vec_id: r for r in result}
    assert len(result) == len(rows) + len(odd) + 1 and got[None].n_links == 0
    links = np.array([got[i].n_links for i in range(len(rows))])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.98 * (near.sum() - len(rows))
    assert all(got[10_000 + i].n_links == 0 and got[10_000 + i].kept for i in range(len(odd)))
    lowest = np.arange(len(rows))
    for _ in rows:
        lowest = np.where(near, lowest, len(rows)).min(1)
    assert np.mean([got[i].component_id == lowest[i] for i in range(len(rows))]) >= 0.99
    assert all(got[i].component_id >= lowest[i] and got[i].kept == (got[i].component_id == i) for i in range(len(rows)))
    assert embedding_links.embedding_links(table.limit(0)).count() == 0


def test_embedding_links_of_a_crowded_bucket(spark, monkeypatch):
    # All vectors are near each other, so one bucket is compared in many parts.
    monkeypatch.setattr(embedding_links, "PART", 32)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=64) + rng.normal(size=(400, 64)) * 0.1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    got = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(r.n_links for r in got) >= 0.99 * 400 * 399 and max(r.n_links for r in got) <= 399


@pytest.mark.parametrize("count", [1000, 100_000, 10_000_000])
def test_embedding_buckets_join_pairs_at_the_threshold_at_every_size(count):
    rng = np.random.default_rng(8)
    a, other = rng.normal(size=(2, 64, 3000))
    a, other = a / np.linalg.norm(a, axis=0), other - a * (a * other).sum(0) / (a * a).sum(0)
    b = 0.95 * a + np.sqrt(1 - 0.95 ** 2) * other / np.linalg.norm(other, axis=0)
    tables, bits = embedding_links.hash_plan(64, count, 0.95)
    codes = [np.stack([embedding_links._buckets(x.astype(np.float32), t, bits) for t in range(tables)], axis=1) for x in (a, b)]
    assert embedding_links._first_meeting(*codes)[0].mean() >= 0.97
    # Vectors spread over all the buckets.
    assert len(np.unique(codes[0][:, 0, 0])) >= 0.8 * min(3000, 2 ** sum(bits)) * (0.5 if count == 1000 else 1)


@pytest.mark.parametrize("range_bytes", [1 << 25, 64])
def test_token_counts_across_files(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(token_counts, "RANGE_BYTES", range_bytes)
    rng = np.random.default_rng(6)
    tokens = rng.integers(2, 9, 5000).astype("<u2")
    tokens[rng.choice(5000, 40, replace=False)] = 1
    tokens[-3:] = 5
    cuts = np.sort(rng.choice(5000, 60))
    for i, part in enumerate(np.split(tokens, cuts)):
        (tmp_path / f"part-{i:03}").write_bytes(part.tobytes())
    got = token_counts.token_counts(spark, str(tmp_path), 1).orderBy("document").collect()
    ends = np.flatnonzero(tokens == 1)
    starts = np.append(0, ends + 1)
    assert [(r.document, r.start, r.n_tokens, r.closed) for r in got] == [
        (i, a, b - a, i < len(ends)) for i, (a, b) in enumerate(zip(starts, np.append(ends, 5000)))]


def test_token_files_are_read_in_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "RANGE_BYTES", 1000)
    np.full(5000, 7, "<u2").tofile(tmp_path / "one file")
    # A file above the limit can't be loaded whole.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 2000)
    try:
        got = token_counts.token_counts(spark, str(tmp_path), 1).collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert [tuple(r) for r in got] == [(0, 0, 5000, False)]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, documents, tmp_path):
    texts = {i: t for i, t in odd_documents()}
    documents.select("doc_id", "text", "lang", F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, texts[30])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert 30 not in kept and {40, 41, 42} <= kept
    # The last stage stores the tokens themselves.
    assert docs.where("length(ids) = 4 * length AND length > 0").count() == docs.count()
    # Two different texts have the id 7.
    assert len(kept) + 1 == docs.where("piece = 0").count()


def test_large_batches_of_slices_are_searched_in_small_blocks(monkeypatch):
    slices = [bytes([65 + i % 26]) * 150 for i in range(10_000)]
    batch = pa.RecordBatch.from_pydict({"name": np.arange(10_000) // 2, "slice": slices})
    monkeypatch.setattr(repeated_passages, "_repeats_in_block", lambda block, length: block)
    blocks = list(repeated_passages._search_blocks(iter([batch]), 100))
    assert max(b.column("slice").nbytes for b in blocks) < 1.3 * repeated_passages.BLOCK_BYTES
    names = [b.column("name").to_pylist() for b in blocks]
    assert sum(names, []) == batch.column("name").to_pylist()
    assert all(a[-1] != b[0] for a, b in zip(names, names[1:]))


def test_few_texts_go_to_python_at_once(spark):
    texts = spark.range(0, 3000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 2000).alias("text"))
    repeated_passages.repeated_spans(texts.limit(10))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long").collect()
    assert max(r.n for r in sizes) < 1.1 * TEXT_BATCH_BYTES
