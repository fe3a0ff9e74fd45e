import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardline.functions.temporal import time_of_day
from wardline.operators.versions import latest_per_key
from wardline.plans import wide

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

timestamps = st.datetimes(min_value=dt.datetime(1999, 1, 1), max_value=dt.datetime(2030, 12, 31))


@SETTINGS
@given(st.lists(timestamps, min_size=1, max_size=30))
def test_time_of_day_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    got = [r[0] for r in df.select(time_of_day(F.col("t"))).collect()]
    assert got == [v.strftime("%H:%M:%S.%f") for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.sampled_from(["a", "b", None])), min_size=1, max_size=40))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k long, v long, s string")
    got = sorted(map(tuple, latest_per_key(df, "k", "v", ["s"]).collect()))
    best = {}
    for k, v, s in rows:
        rank = (-v, s is not None, s or "")
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k, v, s))
    assert got == sorted(t for _, t in best.values())


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), timestamps)), max_size=40), st.integers(1, 8))
def test_year_shares_add_up(spark, encounter_rows, n_patients):
    patients = spark.createDataFrame(
        [(i, "m", "M", None, None, None, dt.datetime(2020, 1, 1)) for i in range(1, n_patients + 1)],
        "patient_id bigint, mrn string, gender string, race string, birth_date date, zip_code string, updated_at timestamp_ntz",
    )
    encounters = spark.createDataFrame(
        [(i, p, t, None, 1, 1, 1, 1, 1, 1.0, 1, 1.0, 1.0, dt.datetime(2020, 1, 1)) for i, (p, t) in enumerate(encounter_rows)],
        "encounter_id bigint, patient_id bigint, admit_date timestamp_ntz, discharge_date timestamp_ntz, "
        "department_id int, provider_id int, age int, bp_systolic int, bp_diastolic int, temperature double, "
        "pulse int, height double, weight double, loaded_at timestamp_ntz",
    )
    shares = wide.yearly_shares(patients, encounters).collect()
    total = wide.wide_rows(patients, encounters, hot=[]).count()
    assert sum(r.rows for r in shares) == total
    by_year = wide.wide_rows(patients, encounters, hot=[]).groupBy(F.year("admit_date").alias("y")).count()
    assert {r.y: r["count"] for r in by_year.collect()} == {r.admit_year: r.rows for r in shares}
