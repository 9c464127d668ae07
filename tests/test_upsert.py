"""Upsert by key: matched rows replaced, new rows inserted, nothing deleted."""

from __future__ import annotations

import shutil

import pytest

from talentflow.operators import upsert
from talentflow.operators.upsert import UpsertError, latest_per_key, merge_frames, read_upserted, upsert_table

SCHEMA = "k int, v string"


def _rows(df):
    return sorted(((r.k, r.v) for r in df.collect()), key=lambda t: (t[0] is None, t[0] or 0, t[1]))


def _table(spark, tmp_path, rows):
    path = str(tmp_path / "target")
    if rows is not None:
        spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return path


@pytest.mark.parametrize("target, source, expected", [
    (None, [(1, "a")], [(1, "a")]),
    ([(1, "a"), (2, "b")], [(2, "x"), (3, "y")], [(1, "a"), (2, "x"), (3, "y")]),
    ([(None, "a")], [(None, "x")], [(None, "a"), (None, "x")]),
    ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")]),
    ([(1, "a")], [(2, "x"), (2, "y")], [(1, "a"), (2, "x"), (2, "y")]),
])
def test_upsert_cases(spark, tmp_path, target, source, expected):
    path = _table(spark, tmp_path, target)
    out = upsert_table(spark, path, spark.createDataFrame(source, SCHEMA), ["k"])
    assert _rows(out) == sorted(expected, key=lambda t: (t[0] is None, t[0] or 0, t[1]))


def test_ambiguous_match_fails_and_keeps_target(spark, tmp_path):
    path = _table(spark, tmp_path, [(1, "a")])
    with pytest.raises(UpsertError):
        upsert_table(spark, path, spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA), ["k"])
    assert _rows(spark.read.parquet(path)) == [(1, "a")]


@pytest.mark.parametrize("keys", [[], ["missing"]])
def test_bad_keys_fail(spark, tmp_path, keys):
    path = _table(spark, tmp_path, [(1, "a")])
    with pytest.raises(UpsertError):
        upsert_table(spark, path, spark.createDataFrame([(1, "x")], SCHEMA), keys)
    assert _rows(spark.read.parquet(path)) == [(1, "a")]


def test_upsert_is_idempotent_for_unique_keys(spark, tmp_path):
    path = _table(spark, tmp_path, [(1, "a"), (2, "b")])
    src = spark.createDataFrame([(2, "x"), (3, "y")], SCHEMA)
    once = _rows(upsert_table(spark, path, src, ["k"]))
    twice = _rows(upsert_table(spark, path, src, ["k"]))
    assert once == twice


def test_collapsed_batches_equal_sequential_batches(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "n")], SCHEMA)
    batches = spark.createDataFrame(
        [(1, 1, "x1"), (1, 3, "y1"), (2, 4, "z1"), (2, 4, "z1"), (3, 2, "x2"), (3, 3, "x3"), (4, 5, "y4")],
        "batch int, k int, v string")
    sequential = target
    for b in sorted({r.batch for r in batches.collect()}):
        batch = batches.filter(batches.batch == b).select("k", "v").distinct()
        sequential = spark.createDataFrame(merge_frames(sequential, batch, ["k"]).collect(), SCHEMA)
    collapsed = merge_frames(target, latest_per_key(batches, ["k"], "batch", ["k", "v"]), ["k"])
    assert _rows(collapsed) == _rows(sequential)


def test_interrupted_replacement_is_finished_by_the_next_upsert(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "target")
    upsert_table(spark, path, spark.createDataFrame([(k, "a") for k in range(20)], SCHEMA), ["k"], buckets=4)

    def lose_the_driver(spark, staging, path):
        # Spark deletes the old folder of a bucket before it moves the new one there.
        shutil.rmtree(next((tmp_path / "target").glob("merge_bucket*=" + staged_bucket(staging))))
        raise RuntimeError("lost")

    def staged_bucket(staging):
        return next((tmp_path / "target__merge_staging").glob("merge_bucket*")).name.split("=")[1]

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "_put_in_place", lose_the_driver)
        with pytest.raises(UpsertError):
            upsert_table(spark, path, spark.createDataFrame([(2, "x")], SCHEMA), ["k"])
    out = upsert_table(spark, path, spark.createDataFrame([(30, "z")], SCHEMA), ["k"])
    assert _rows(out) == [(k, "x" if k == 2 else "a") for k in range(20)] + [(30, "z")]


def test_only_buckets_with_source_keys_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "target")
    upsert_table(spark, path, spark.createDataFrame([(k, "a") for k in range(200)], SCHEMA), ["k"], buckets=8)

    def files():
        return {f: f.stat().st_mtime_ns for f in (tmp_path / "target").glob("*/*.parquet")}

    before = files()
    upsert_table(spark, path, spark.createDataFrame([(7, "x")], SCHEMA), ["k"])
    changed = {f.parent.name for f in before.keys() ^ files().keys()}
    assert len(changed) == 1 and len({f.parent.name for f in before}) == 8
    assert _rows(read_upserted(spark, path)) == [(k, "x" if k == 7 else "a") for k in range(200)]


def test_source_is_evaluated_once(spark, tmp_path):
    path = _table(spark, tmp_path, [(1, "a")])
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    upsert_table(spark, path, spark.createDataFrame([(1, "x"), (2, "y")], SCHEMA).mapInPandas(count, SCHEMA), ["k"])
    assert seen.value == 2


def test_empty_tables_merge(spark, tmp_path):
    path = str(tmp_path / "target")
    nothing = spark.createDataFrame([], SCHEMA)
    assert _rows(upsert_table(spark, path, nothing, ["k"])) == []
    assert _rows(upsert_table(spark, path, nothing, ["k"])) == []
    assert _rows(upsert_table(spark, path, spark.createDataFrame([(1, "a")], SCHEMA), ["k"])) == [(1, "a")]


def _python_merge(target, source):
    """Direct reading of merge by key: replace matches, insert the rest, keep others."""
    by_key = {k: (k, v) for k, v in source if k is not None}
    target_keys = {k for k, _ in target if k is not None}
    out = [by_key.get(k, (k, v)) if k is not None else (k, v) for k, v in target]
    out += [(k, v) for k, v in source if k is None or k not in target_keys]
    return out


def test_merge_matches_python_merge_on_random_tables(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.integers(0, 6))
    rows = st.lists(st.tuples(keys, st.sampled_from(["a", "b", "c", None])), max_size=12)

    @settings(max_examples=10, deadline=None)
    @given(rows, rows)
    def check(target, source):
        seen, unique_source = set(), []
        for k, v in source:
            if k is None or k not in seen:
                unique_source.append((k, v))
                seen.add(k)
        t = spark.createDataFrame(target, SCHEMA)
        s = spark.createDataFrame(unique_source, SCHEMA)
        got = sorted(((r.k, r.v) for r in merge_frames(t, s, ["k"]).collect()), key=repr)
        assert got == sorted(_python_merge(target, unique_source), key=repr)

    check()
