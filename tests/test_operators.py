import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wardline.operators.keys import KeyViolation, key_violations, orphan_references, require_key
from wardline.operators.sequence import sequential_ids
from wardline.operators.skew import anti_join, hot_keys, join_on_hot_key, semi_join
from wardline.operators.updates import update_from
from wardline.operators.versions import latest_per_key, merge_latest

T = dt.datetime


def test_hot_keys_finds_a_key_holding_a_third(spark):
    rows = [(1,)] * 3000 + [(i,) for i in range(2, 6002)]
    df = spark.createDataFrame(rows, "k long")
    assert hot_keys(df, "k", share=0.01, min_rows=100, fraction=1.0) == [1]
    assert hot_keys(df, "k", share=0.01, min_rows=10_000, fraction=1.0) == []


def test_semi_and_anti_join_with_hot_keys(spark):
    child = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 1), (3, 1), (None, 1)], "k long, v long")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    for hot in ([], [1], [1, 3]):
        semi = sorted(map(tuple, semi_join(child, parent, "k", hot=hot).collect()))
        anti = sorted(map(tuple, anti_join(child, parent, "k", hot=hot).collect()), key=repr)
        assert semi == sorted([(1, i) for i in range(50)] + [(2, 1)])
        assert anti == sorted([(3, 1), (None, 1)], key=repr)


def test_salted_route_when_both_sides_are_large(spark, monkeypatch):
    import wardline.operators.skew as skew

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    parent = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, p string")
    child = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 0)], "k long, v long")
    got = sorted(map(tuple, join_on_hot_key(parent, child, "k", hot=[1]).collect()))
    assert got == sorted([(1, p, i) for p in "ab" for i in range(30)] + [(2, "c", 0)])


def test_key_violations_counts_rows_and_copies(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e")], "id long, x string"
    )
    got = {r.key_value: (r.row_count, r.distinct_rows, r.problem) for r in key_violations(df, "id", "t").collect()}
    assert got == {"1": (2, 1, "duplicate"), "2": (2, 2, "duplicate"), None: (2, 1, "null")}
    with pytest.raises(KeyViolation):
        require_key(df, "id", "t")
    require_key(df.where("id = 3"), "id", "t")


def test_orphan_references(spark):
    child = spark.createDataFrame([(10, 1), (10, 1), (11, 5), (12, None), (13, 2)], "cid long, pid long")
    parent = spark.createDataFrame([(1,), (2,)], "pid long")
    got = [tuple(r) for r in orphan_references(child, "c", "cid", "pid", parent, "pid").collect()]
    assert got == [("c", 11, 5, 1)]


def test_latest_per_key_ties(spark):
    rows = [
        (1, "b", T(2020, 1, 2)),
        (1, "a", T(2020, 1, 2)),
        (1, None, T(2020, 1, 2)),
        (1, "z", T(2020, 1, 1)),
        (2, "q", T(2019, 1, 1)),
        (None, "n", T(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id long, mrn string, updated_at timestamp_ntz")
    got = {r.id: (r.mrn, r.updated_at) for r in latest_per_key(df, "id", "updated_at", ["mrn"]).collect()}
    assert got == {1: (None, T(2020, 1, 2)), 2: ("q", T(2019, 1, 1))}


def test_merge_latest_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "old", T(2020, 1, 1)), (2, "keep", T(2020, 1, 1))], "id long, v string, at timestamp_ntz")
    batch = spark.createDataFrame(
        [(1, "new", T(2021, 1, 1)), (1, "new", T(2021, 1, 1)), (2, "stale", T(2019, 1, 1)), (3, "add", T(2020, 5, 5))],
        "id long, v string, at timestamp_ntz",
    )
    once = merge_latest(stored, batch, "id", "at")
    twice = merge_latest(once, batch, "id", "at")
    expected = [(1, "new", T(2021, 1, 1)), (2, "keep", T(2020, 1, 1)), (3, "add", T(2020, 5, 5))]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_update_from_overwrites_with_null_and_keeps_unmatched(spark):
    target = spark.createDataFrame([(1, "r1", "z1", 1), (2, "r2", "z2", 1)], "id long, race string, zip string, v int")
    source = spark.createDataFrame([(1, None, "z9", 3), (1, "x", "x", 2)], "id long, race string, zip string, v int")
    got = sorted(map(tuple, update_from(target, source, "id", ["race", "zip", "v"], "v").collect()))
    assert got == [(1, None, "z9", 3), (2, "r2", "z2", 1)]


def test_sequential_ids_gap_free_in_order(spark):
    random.seed(3)
    rows = [(random.choice([None, 1, 2, 2, 3]), random.randint(0, 50)) for _ in range(500)]
    df = spark.createDataFrame(rows, "d int, k int")
    order = [F.col("d").asc_nulls_last(), F.col("k").asc()]
    got = sequential_ids(df, order, partitions=7).orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [(r.d, r.k) for r in got] == expected


def test_workspace_create_use_drop(spark):
    from wardline.session import Workspace

    ws = Workspace.fresh(spark, "scratch").use()
    spark.range(3).write.saveAsTable("t")
    assert spark.table(ws.table("t")).count() == 3
    ws.drop()
    assert not spark.catalog.databaseExists(ws.database)
    assert spark.catalog.currentDatabase() == "default"


def test_left_join_keeps_hot_parents_missing_from_child(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, p string")
    child = spark.createDataFrame([(1, 10), (3, 30)], "k long, v long")
    plain = sorted(map(tuple, join_on_hot_key(parent, child, "k", "left", hot=[]).collect()), key=repr)
    routed = sorted(map(tuple, join_on_hot_key(parent, child, "k", "left", hot=[1, 2]).collect()), key=repr)
    assert plain == routed == sorted([(1, "a", 10), (2, "b", None), (None, "c", None)], key=repr)
