import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardline.plans import marts, migration, quality, wide
from wardline.sinks.tables import AppendRefused, append_by_name, replace_table
from wardline.sources.tables import read_table


def test_clustered_files_hold_disjoint_sorted_ranges(spark, ws, odd_dir):
    w = wide.wide_rows(read_table(spark, odd_dir, "patients"), read_table(spark, odd_dir, "encounters"), hot=[])
    wide.write_clustered(w, ws.table("clustered"))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {ws.table('clustered')}").where("col_name = 'Location'").collect()[0][1]
    ranges = []
    for path in glob.glob(os.path.join(location.replace("file:", ""), "*.parquet")):
        dates = pq.read_table(path, columns=["admit_date"]).column("admit_date").to_pylist()
        if not dates:
            continue
        nulls = [d is None for d in dates]
        assert nulls == sorted(nulls, reverse=True)  # nulls first and together
        known = [d for d in dates if d is not None]
        assert known == sorted(known)
        if known:
            ranges.append((known[0], known[-1]))
    ranges.sort()
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_create_new_table_refuses_existing_target(spark, ws, small_dir):
    patients = read_table(spark, small_dir, "patients")
    target = ws.table("first_rows")
    first = migration.migrate_first_rows(patients, target, "patient_id", 5)
    assert first.count() == 5
    with pytest.raises(Exception):
        migration.migrate_first_rows(patients, target, "patient_id", 10)
    assert spark.table(target).count() == 5
    ids = [r.patient_id for r in first.collect()]
    smallest = [r.patient_id for r in patients.where("patient_id IS NOT NULL").orderBy("patient_id").limit(5).collect()]
    assert sorted(ids) == smallest


def test_first_rows_by_serial_ids_for_large_caps(spark, small_dir, monkeypatch):
    monkeypatch.setattr(migration, "TOP_K_ROWS", 3)
    patients = read_table(spark, small_dir, "patients")
    got = migration.first_rows_by_key(patients, "patient_id", 40)
    want = patients.where("patient_id IS NOT NULL").orderBy("patient_id").limit(40)
    assert got.count() == 40
    assert sorted(r.patient_id for r in got.collect()) == sorted(r.patient_id for r in want.collect())


def test_append_by_name_refusals(spark, ws):
    table = ws.table("people")
    replace_table(spark.createDataFrame([(1, "a")], "id long, name string"), table)
    with pytest.raises(AppendRefused):
        append_by_name(spark.createDataFrame([(2, "b", 1)], "id long, name string, extra int"), table, "id")
    with pytest.raises(AppendRefused):
        append_by_name(spark.createDataFrame([("c", 1)], "name string, id long"), table, "id")
    with pytest.raises(AppendRefused):
        append_by_name(spark.createDataFrame([("d", 3), ("e", 3)], "name string, id long"), table, "id")
    with pytest.raises(AppendRefused):
        append_by_name(spark.createDataFrame([("f", None)], "name string, id long"), table, "id")
    assert spark.table(table).count() == 1
    out = append_by_name(spark.createDataFrame([(4,)], "id long"), table, "id")
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (4, None)]


def test_reload_and_schema_only_are_repeatable(spark, ws, small_dir):
    departments = read_table(spark, small_dir, "departments")
    for _ in range(2):
        again = migration.reload_table(spark, departments, ws.table("departments"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, departments.collect()))
    p, e = read_table(spark, small_dir, "patients"), read_table(spark, small_dir, "encounters")
    for _ in range(2):
        empty = wide.write_schema_only(spark, wide.wide_rows(p, e, hot=[]), ws.table("pat_enc"))
    assert empty.count() == 0 and empty.columns == wide.wide_columns(p)


def test_dashboard_estimates_are_close(spark, small_dir):
    encounters = read_table(spark, small_dir, "encounters")
    got = {r.admit_year: r for r in marts.patients_by_year(encounters).collect()}
    dated = encounters.where("admit_date IS NOT NULL").withColumn("y", F.year("admit_date"))
    for r in dated.groupBy("y").agg(F.count_distinct("patient_id").alias("p"), F.count("*").alias("n")).collect():
        est = got[r.y]
        assert est.encounters == r.n
        assert abs(est.approx_patients - r.p) <= 0.02 * r.p
        ages = sorted(x.age for x in dated.where(F.col("y") == r.y).select("age").collect() if x.age is not None)
        if ages:
            rank = sum(1 for a in ages if a < est.approx_median_age)
            assert abs(rank - len(ages) / 2) <= 0.01 * len(ages) + ages.count(est.approx_median_age)


def test_row_count_matrix_and_table_function(spark, small_dir, odd_dir):
    m = quality.row_count_matrix_of(spark, [("a", small_dir), ("b", odd_dir), ("missing", small_dir + "_none")])
    rows = {r.table_name: r for r in m.collect()}
    assert [r.table_name for r in m.collect()] == sorted(rows)
    assert rows["patients"].a == read_table(spark, small_dir, "patients").count()
    assert rows["encounters"].b == read_table(spark, odd_dir, "encounters").count()
    assert rows["patients"].missing is None
    from_sql = spark.sql("SELECT * FROM row_count_matrix() WHERE table_name = 'departments'").collect()[0]
    assert from_sql.a == 30
