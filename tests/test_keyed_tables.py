"""Tables keep their declared keys: through clones, inserts and migrations."""

import pytest

from wardline.operators.keys import KeyViolation
from wardline.plans import migration
from wardline.sinks.keyed import PRIMARY_KEY, Insert, clone_layout, insert_rows
from wardline.sinks.tables import replace_table, table_exists, table_property


def test_clone_keeps_its_key_and_refuses_bad_rows(spark, ws):
    columns = "name string, id long"
    source, clone = ws.table("people"), ws.table("clone")
    replace_table(spark.createDataFrame([("a", 1), ("b", 2)], columns), source, properties={PRIMARY_KEY: "id"})
    assert clone_layout(spark, source, clone) == "id" and table_property(spark, clone, PRIMARY_KEY) == "id"
    assert spark.table(clone).schema == spark.table(source).schema and spark.table(clone).count() == 0
    assert insert_rows(spark.table(source), clone) == Insert(2, 0, 0)
    bad = {
        Insert(2, 0, 2): [("a", 1), ("b", 2)],  # stored already
        Insert(3, 0, 1): [("c", 3), ("c", 3), ("d", 4)],  # repeated, though equal
        Insert(3, 2, 1): [("c", None), ("d", None), ("e", 2)],
    }
    for outcome, rows in bad.items():
        assert insert_rows(spark.createDataFrame(rows, columns), clone) == outcome and not outcome.accepted
    assert insert_rows(spark.createDataFrame([], columns), clone).accepted
    # Columns go in by position, whatever their names.
    assert insert_rows(spark.createDataFrame([("c", 3)], "other string, number long"), clone).accepted
    assert sorted(map(tuple, spark.table(clone).collect())) == [("a", 1), ("b", 2), ("c", 3)]
    with pytest.raises(ValueError, match="no declared key"):
        replace_table(spark.table(source), ws.table("keyless"))
        insert_rows(spark.table(source), ws.table("keyless"))


def test_filled_clones_refuse_the_same_rows_again(spark, ws, small_dir):
    from wardline.sinks.keyed import register_source

    register_source(spark, f"{small_dir}/departments.parquet", ws.table("raw"), "department_id")
    for _ in range(2):  # a second run starts from an empty clone
        report = migration.clone_tables(spark, {"departments": ws.table("raw")}, ws).collect()
        assert [tuple(r) for r in report] == [("departments", "department_id", 30, 0, 0, 30)]
    assert insert_rows(spark.table(ws.table("raw")), ws.table("departments")) == Insert(30, 0, 30)
    assert spark.table(ws.table("departments")).count() == 30


def test_migration_stores_its_violations(spark, ws):
    target, violations = ws.table("staged"), ws.table("violations")
    rows = [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    with pytest.raises(KeyViolation):
        migration.migrate_table(spark.createDataFrame(rows, "id long, name string"), target, "id", violations)
    assert not table_exists(spark, target)
    assert {(r.key_value, r.row_count, r.problem) for r in spark.table(violations).collect()} == {("2", 2, "duplicate"), (None, 1, "null")}
    good = spark.createDataFrame(rows[:2], "id long, name string")
    for _ in range(2):  # a rerun replaces the copy
        copied = migration.migrate_table(good, target, "id", violations)
        assert sorted(map(tuple, copied.collect())) == rows[:2] and copied.dtypes == good.dtypes
        assert spark.table(violations).count() == 0
    assert table_property(spark, target, PRIMARY_KEY) == "id"


def test_populating_reports_refused_rows(spark, ws):
    source = spark.createDataFrame([(1,), (1,), (None,), (None,), (3,)], "id long")
    stored = migration.create_then_populate(spark, source, "id", ws.table("ids"), ws.table("refused"))
    assert sorted(r.id for r in stored.collect()) == [1, 3] and table_property(spark, ws.table("ids"), PRIMARY_KEY) == "id"
    assert [r.null_keys for r in spark.table(ws.table("refused")).collect()] == [2]
