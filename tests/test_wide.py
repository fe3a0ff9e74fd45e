import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import Row

from wardline.plans import wide

P_SCHEMA = "patient_id bigint, mrn string, gender string, race string, birth_date date, zip_code string, updated_at timestamp_ntz"
E_SCHEMA = (
    "encounter_id bigint, patient_id bigint, admit_date timestamp_ntz, discharge_date timestamp_ntz, "
    "department_id int, provider_id int, age int, bp_systolic int, bp_diastolic int, temperature double, "
    "pulse int, height double, weight double, loaded_at timestamp_ntz"
)
T = dt.datetime


def patients(spark):
    # Patient and encounter rows here are made up for the test.
    rows = [
        (1, "00000001", "M", "A", None, "01234", T(2019, 1, 1)),
        (1, "00000001", "M", "A", None, "01234", T(2019, 1, 1)),  # exact repeat
        (2, "00000002", "M ", None, None, "", T(2019, 1, 1)),  # padded gender
        (3, "00000003", "F", "B", None, None, T(2019, 1, 1)),  # childless
        (None, "00000004", "M", None, None, None, T(2019, 1, 1)),  # no id
        (99999999, "00000000", "U", None, None, None, T(2019, 1, 1)),  # placeholder
    ]
    return spark.createDataFrame(rows, P_SCHEMA)


def encounters(spark):
    def enc(eid, pid, admit, age=40):
        return (eid, pid, admit, None if admit is None else admit + dt.timedelta(hours=5), 1, 2, age,
                120, 80, 98.6, 70, 170.0, 70.0, T(2020, 1, 1))

    rows = [
        enc(10, 1, T(2014, 12, 31, 23, 59, 59, 999999)),
        enc(11, 1, T(2015, 1, 1, 0, 0, 0)),
        enc(12, 2, T(2016, 2, 29, 12, 0, 0)),
        enc(13, 2, None),
        enc(14, None, T(2014, 5, 5)),  # null reference
        enc(15, 777, T(2014, 5, 5)),  # unknown patient
        enc(16, 1, T(2014, 1, 1), age=None),
    ] + [enc(100 + i, 99999999, T(2014, 3, 1 + i % 28)) for i in range(40)]
    return spark.createDataFrame(rows, E_SCHEMA)


def brute_wide(p_rows, e_rows):
    out = []
    for p in p_rows:
        matches = [e for e in e_rows if p.patient_id is not None and e.patient_id == p.patient_id]
        if not matches:
            out.append((p.patient_id, None))
        for e in matches:
            out.append((p.patient_id, e.encounter_id))
    return sorted(out, key=repr)


def test_wide_rows_left_join_semantics(spark):
    p, e = patients(spark), encounters(spark)
    got = wide.wide_rows(p, e, hot=[])
    expected = brute_wide(p.collect(), e.collect())
    assert sorted([(r.patient_id, r.encounter_id) for r in got.collect()], key=repr) == expected
    assert got.columns == wide.wide_columns(p)


def test_hot_key_route_gives_same_rows(spark):
    p, e = patients(spark), encounters(spark)
    plain = sorted(map(tuple, wide.wide_rows(p, e, hot=[]).collect()), key=repr)
    routed = sorted(map(tuple, wide.wide_rows(p, e, hot=[99999999, 1]).collect()), key=repr)
    assert plain == routed


def test_timestamp_split(spark):
    w = wide.wide_rows(patients(spark), encounters(spark), hot=[])
    r = w.where("encounter_id = 10").collect()[0]
    assert r.admit_date == dt.date(2014, 12, 31)
    assert r.admit_time == "23:59:59.999999" and len(r.admit_time) == 15
    undated = w.where("encounter_id = 13").collect()[0]
    assert undated.admit_date is None and undated.admit_time is None and undated.admit_ts is None


def test_yearly_partitions_bounds_and_quarantine(spark, ws):
    w = wide.wide_rows(patients(spark), encounters(spark), hot=[])
    stored = wide.write_yearly_partitions(w, ws.table("y"), ws.table("q"))
    by_id = {r.encounter_id: r.admit_year for r in stored.collect()}
    assert by_id[10] == 2014 and by_id[11] == 2015 and by_id[12] == 2016
    quarantined = spark.table(ws.table("q")).collect()
    assert {r.encounter_id for r in quarantined} == {13, None}
    # rerun replaces rather than appends
    again = wide.write_yearly_partitions(w, ws.table("y"), ws.table("q"))
    assert again.count() == stored.count()
    plan = wide.scan_year(spark, ws.table("y"), 2014)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "admit_year" in plan


def test_period_cohort_same_rows_in_every_layout(spark, ws):
    p, e = patients(spark), encounters(spark)
    first, last = dt.date(2014, 1, 1), dt.date(2014, 12, 31)
    direct = wide.period_cohort(p, e, first, last)
    w = wide.wide_rows(p, e, hot=[])
    flat = wide.period_rows(wide.write_wide_table(w, ws.table("flat")), first, last)
    clustered = wide.period_rows(wide.write_clustered(w, ws.table("clus")), first, last)
    parted = wide.period_rows(
        wide.write_yearly_partitions(w, ws.table("part"), ws.table("q")), first, last, partitioned_by_year=True
    )
    rows = [sorted(map(tuple, d.collect()), key=repr) for d in (direct, flat, clustered, parted)]
    assert rows[0] == rows[1] == rows[2] == rows[3]
    assert {r[7] for r in rows[0]} == {10}  # only 'M' exactly, age known, Dec 31 included
    dates = [r.admit_date for r in direct.collect()]
    assert dates == sorted(dates, reverse=True)


def test_shares_text(spark):
    p = spark.createDataFrame([(i, "m", "M", None, None, None, T(2019, 1, 1)) for i in range(1, 9)], P_SCHEMA)
    e = spark.createDataFrame(
        [(1, 1, T(2014, 6, 1), None, 1, 1, 1, 1, 1, 1.0, 1, 1.0, 1.0, T(2020, 1, 1))], E_SCHEMA
    )
    assert wide.period_share(p, e, 2014).collect()[0] == Row(part_rows=1, total_rows=8, share="12.50%")
    p800 = spark.createDataFrame([(i, "m", "M", None, None, None, T(2019, 1, 1)) for i in range(1, 801)], P_SCHEMA)
    assert wide.period_share(p800, e, 2014).collect()[0].share == "0.13%"
    shares = {r.admit_year: (r.rows, r.share) for r in wide.yearly_shares(p, e).collect()}
    assert shares == {2014: (1, "12.50%"), None: (7, "87.50%")}
    empty = spark.createDataFrame([], P_SCHEMA)
    with pytest.raises(Exception):
        wide.period_share(empty, e.limit(0), 2014).collect()


def test_manifest(spark):
    m = wide.partition_manifest(encounters(spark))
    rows = {(r.grain, r.partition_name): (r.lower_bound, r.upper_bound) for r in m.collect()}
    assert rows[("year", "pat_enc_2016")] == (dt.date(2016, 1, 1), dt.date(2017, 1, 1))
    assert rows[("day", "pat_enc_2016_02_29")] == (dt.date(2016, 2, 29), dt.date(2016, 3, 1))
    assert rows[("day", "pat_enc_2014_12_31")] == (dt.date(2014, 12, 31), dt.date(2015, 1, 1))


def test_dated_and_undated_rows_partition_the_wide_rows(spark):
    p, e = patients(spark), encounters(spark)
    whole = sorted(map(tuple, wide.wide_rows(p, e, hot=[]).collect()), key=repr)
    parts = wide.dated_rows(p, e).unionByName(wide.undated_rows(p, e))
    assert sorted(map(tuple, parts.collect()), key=repr) == whole
    assert wide.undated_rows(p, e).where("admit_date IS NOT NULL").count() == 0


def test_load_yearly_matches_write_yearly(spark, ws):
    p, e = patients(spark), encounters(spark)
    a = wide.load_yearly_partitions(p, e, ws.table("a"), ws.table("qa"))
    b = wide.write_yearly_partitions(wide.wide_rows(p, e, hot=[]), ws.table("b"), ws.table("qb"))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    qa = sorted(map(tuple, spark.table(ws.table("qa")).collect()), key=repr)
    assert qa == sorted(map(tuple, spark.table(ws.table("qb")).collect()), key=repr)


def test_daily_partitions(spark, ws):
    p, e = patients(spark), encounters(spark)
    a = wide.load_daily_partitions(p, e, ws.table("da"), ws.table("qa"))
    b = wide.write_daily_partitions(wide.wide_rows(p, e, hot=[]), ws.table("db"), ws.table("qb"))
    assert a.columns == b.columns == wide.wide_columns(p)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert a.where("admit_date IS NULL").count() == 0
    day = wide.scan_day(spark, ws.table("da"), dt.date(2014, 12, 31), wide.wide_columns(p))
    assert [r.encounter_id for r in day.collect()] == [10, 10]  # the patient row is repeated
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        day.explain("formatted")
    assert "PartitionFilters: [isnotnull(admit_date" in out.getvalue()
    assert a.select("admit_date").distinct().count() == a.where("admit_date IS NOT NULL").select("admit_date").distinct().count()
