import datetime as dt

import pytest

from wardline.sinks import tables
from wardline.streaming import encounters
from wardline.streaming.encounters import ingest_encounters
from wardline.streaming.landing import loaded_cases, stream_case_files

T = dt.datetime
E_SCHEMA = (
    "encounter_id bigint, patient_id bigint, admit_date timestamp_ntz, discharge_date timestamp_ntz, "
    "department_id int, provider_id int, age int, bp_systolic int, bp_diastolic int, temperature double, "
    "pulse int, height double, weight double, loaded_at timestamp_ntz"
)
L_SCHEMA = "file_id bigint, path string, kind string, encoding string, received_at timestamp_ntz, content binary"


# Encounter rows and delivered files below are made up for the test.


def enc(eid, admit, loaded, pulse):
    return (eid, 1, admit, None, 1, 1, 30, 120, 80, 98.6, pulse, 170.0, 70.0, loaded)


def test_encounter_ingest_survives_restart(spark, ws):
    feed, table, ckpt = ws.folder("feed"), ws.table("current"), ws.folder("ckpt")
    first = [enc(1, T(2014, 12, 31, 23, 59, 59), T(2015, 1, 1), 70), enc(2, None, T(2015, 1, 1), 60)]
    second = [
        enc(1, T(2015, 1, 1), T(2015, 6, 1), 71),  # corrected admit moves it to another year
        enc(1, T(2014, 12, 31), T(2014, 1, 1), 99),  # an old version arriving late
        enc(3, T(2016, 2, 29), T(2016, 3, 1), 80),
        enc(3, T(2016, 2, 29), T(2016, 3, 1), 80),  # repeated row
    ]
    spark.createDataFrame(first, E_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    ingest_encounters(spark, feed, spark.createDataFrame([], E_SCHEMA).schema, table, ckpt)
    spark.createDataFrame(second, E_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    ingest_encounters(spark, feed, spark.createDataFrame([], E_SCHEMA).schema, table, ckpt)
    ingest_encounters(spark, feed, spark.createDataFrame([], E_SCHEMA).schema, table, ckpt)
    got = {r.encounter_id: (r.pulse, r.admit_year) for r in spark.table(table).collect()}
    assert got == {1: (71, 2015), 2: (60, None), 3: (80, 2016)}
    assert spark.table(table).count() == 3


def test_case_files_loaded_once_each(spark, ws):
    arrivals, table, rejected, ckpt = ws.folder("arr"), ws.table("cases"), ws.table("rej"), ws.folder("ckpt")
    header = "date,county,state,fips,cases,deaths\n"
    good = header + "2020-03-01,A,S,01001,5,\n"
    bad = header + "2020-03-01,B,S,01002,n/a,1\n"
    late = header + "2020-03-02,A,S,01001,6,0\n"
    rows1 = [(1, "c/1.csv", "cases_csv", "utf-8", T(2020, 3, 2), bytearray(good.encode())),
             (2, "c/2.csv", "cases_csv", "utf-8", T(2020, 3, 2), bytearray(bad.encode()))]
    rows2 = [(3, "c/3.csv", "cases_csv", "utf-8", T(2020, 4, 20), bytearray(late.encode()))]
    schema = spark.createDataFrame([], L_SCHEMA).schema
    spark.createDataFrame(rows1, L_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
    stream_case_files(spark, arrivals, schema, table, rejected, ckpt)
    spark.createDataFrame(rows2, L_SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
    stream_case_files(spark, arrivals, schema, table, rejected, ckpt)
    stream_case_files(spark, arrivals, schema, table, rejected, ckpt)
    got = sorted((r.source_path, r.date, r.cases) for r in loaded_cases(spark, table).collect())
    assert got == [("c/1.csv", dt.date(2020, 3, 1), 5), ("c/3.csv", dt.date(2020, 3, 2), 6)]
    assert [r.source_path for r in spark.table(rejected).collect()] == ["c/2.csv"]


def test_stopped_merge_loses_no_encounter(spark, ws, monkeypatch):
    feed, table, ckpt = ws.folder("feed"), ws.table("current"), ws.folder("ckpt")
    schema = spark.createDataFrame([], E_SCHEMA).schema
    first = [enc(i, T(2014, 1, i), T(2015, 1, 1), 60) for i in (1, 2)]
    spark.createDataFrame(first, E_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    ingest_encounters(spark, feed, schema, table, ckpt)
    # The only two rows of 2014 move to 2016, and the merge stops after the old table is dropped.
    second = [enc(i, T(2016, 1, i), T(2017, 1, 1), 61) for i in (1, 2)] + [enc(3, None, T(2017, 1, 1), 62)]
    spark.createDataFrame(second, E_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    drop = tables.drop_table

    def stop_after_drop(session, name):
        drop(session, name)
        if name == table:
            raise KeyboardInterrupt

    monkeypatch.setattr(tables, "drop_table", stop_after_drop)
    with pytest.raises(KeyboardInterrupt):
        ingest_encounters(spark, feed, schema, table, ckpt)
    monkeypatch.undo()
    ingest_encounters(spark, feed, schema, table, ckpt)
    got = sorted((r.encounter_id, r.pulse, r.admit_year) for r in spark.table(table).collect())
    assert got == [(1, 61, 2016), (2, 61, 2016), (3, 62, None)]


def test_failed_merge_is_made_up_by_the_next_run(spark, ws, monkeypatch):
    feed, table, ckpt = ws.folder("feed"), ws.table("current"), ws.folder("ckpt")
    schema = spark.createDataFrame([], E_SCHEMA).schema
    spark.createDataFrame([enc(1, None, T(2015, 1, 1), 60)], E_SCHEMA).write.mode("append").parquet(feed)
    monkeypatch.setattr(encounters, "merge_arrivals", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ingest_encounters(spark, feed, schema, table, ckpt)
    monkeypatch.undo()
    ingest_encounters(spark, feed, schema, table, ckpt)
    assert [r.encounter_id for r in spark.table(table).collect()] == [1]
