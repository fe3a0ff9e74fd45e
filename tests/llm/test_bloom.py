"""Rows dropped by key, against plain Python."""

import re

import pytest

from wardline.llm.bloom import without_keys


@pytest.mark.parametrize("max_bytes", [16 << 20, 32])
def test_only_listed_rows_go(spark, tmp_path, max_bytes):
    rows = [(k % 3000, f"text {k}") for k in range(5000)] + [(None, "no key")]
    spark.createDataFrame(rows, "id long, `a.b` string").write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    unwanted = spark.range(0, 6000, 7).toDF("id")
    left = without_keys(stored, unwanted, "id", max_bytes)
    assert left.columns == stored.columns
    assert "Python" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, left.collect()), key=repr) == sorted((r for r in rows if r[0] is None or r[0] % 7), key=repr)


def test_whole_rows_are_not_shuffled(spark, tmp_path):
    rows = [(k if k % 9 else None, "text") for k in range(3000)]
    spark.createDataFrame(rows, "id long, text string").write.parquet(str(tmp_path / "rows"))
    size = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as if the list were too long to be broadcast
    try:
        left = without_keys(spark.read.parquet(str(tmp_path / "rows")), spark.range(0, 3000, 2), "id")
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert left.count() == sum(k is None or k % 2 for k, _ in rows)
    finally:
        spark.conf.set(size, usual)
    # Only the filter's own blocks are dealt out, to be summed up.
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) <= {"block", "_groupingexpression"}


def test_many_keys_spared_by_a_full_filter(spark, monkeypatch):
    monkeypatch.setattr("wardline.llm.bloom.BROADCAST_ROWS", 5)
    left = without_keys(spark.range(1000), spark.range(0, 1000, 2), "id", 32)
    assert sorted(r.id for r in left.collect()) == list(range(1, 1000, 2))


def test_nothing_listed(spark):
    rows = spark.range(10)
    assert without_keys(rows, spark.range(0), "id").count() == 10
