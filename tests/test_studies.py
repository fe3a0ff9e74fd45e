"""Matched pairs, anonymous records and readmission risks on small rows made up for the tests."""

import datetime as dt
import random

import pytest

from wardline.plans.anonymity import anonymous_records
from wardline.plans.risk import fit_readmission_model, readmission_risks, with_history
from wardline.plans.stays import stays_and_returns
from wardline.plans.studies import exposures_of_pairs, matched_pairs

T = dt.datetime
PATIENT = "patient_id long, gender string, race string, birth_date date, zip_code string"
STAY = "encounter_id long, patient_id long, age int, admit_date timestamp_ntz, discharge_date timestamp_ntz"
DISEASE = "encounter_id long, disease_type_id int, status string, recorded_at timestamp_ntz"


def test_cases_meet_controls_in_order_of_birth(spark):
    born = dt.date(1985, 1, 1)
    people = [(i, "F", None, born + dt.timedelta(days=-i), None) for i in range(1, 7)]
    people += [(7, None, None, born, None), (8, "F", None, None, None), (9, "M", None, born, None), (10, "F", None, born, None)]
    visits = spark.createDataFrame([(i, i) for i in range(1, 10)] + [(11, 10), (12, 10)], "encounter_id long, patient_id long")
    found = spark.createDataFrame([(i, T(2015, 1, i)) for i in (2, 5, 7, 8, 9, 10)], "patient_id long, index_time timestamp_ntz")
    pairs = matched_pairs(spark.createDataFrame(people, PATIENT), visits, found)
    assert sorted((r.case_id, r.control_id) for r in pairs.collect()) == [(2, 4), (5, 6)]

    orders = [
        (2, 1, T(2015, 1, 1)), (4, 1, T(2015, 1, 1)),  # both
        (5, 1, T(2015, 1, 4)), (5, 1, T(2015, 1, 3)), (6, 1, T(2015, 1, 5)),  # the control only at the index time
        (4, 2, T(2015, 1, 1)), (2, 3, T(2015, 1, 2)), (2, 4, T(2014, 1, 1)), (3, 5, T(2014, 1, 1)),
    ]
    medications = spark.createDataFrame(orders, "encounter_id long, medication_type_id int, ordered_at timestamp_ntz")
    got = sorted(tuple(r) for r in exposures_of_pairs(pairs, visits, medications).collect())
    assert got == [(1, 2, 1, 1, 0, None), (2, 2, 0, 0, 1, 0.0), (4, 2, 0, 1, 0, None)]


def test_records_are_told_as_precisely_as_a_group_allows(spark):
    def people(n, year, zip_code, race="x"):
        return [("F", race, year and dt.date(year, 5, 5), zip_code)] * n

    rows = [
        *people(3, 1981, "12345"),  # released by year and zip code
        *people(2, 1982, "12399"), *people(1, 1989, "12300"),  # by decade and the start of the zip code
        *people(2, 1983, "99999"), *people(1, 1984, None),  # by decade
        *people(3, None, None, None),  # nulls agree
        *people(2, 1990, "12345"),  # too few
    ]
    patients = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], PATIENT)
    diagnoses = spark.createDataFrame([(0, "b"), (0, "a"), (0, "b"), (99, "c")], "patient_id long, category string")
    got = sorted((tuple(r) for r in anonymous_records(patients, diagnoses, size=3).collect()), key=repr)
    assert got == sorted(
        [("F", "x", 1981, 1981, "12345", ["a", "b"])] + [("F", "x", 1981, 1981, "12345", [])] * 2
        + [("F", "x", 1980, 1989, "123", [])] * 3 + [("F", "x", 1980, 1989, None, [])] * 3 + [("F", None, None, None, None, [])] * 3,
        key=repr,
    )


def _histories(seed=1):
    """Patients of whom every fourth comes back every few weeks."""
    pick, rows = random.Random(seed), []
    for patient in range(80):
        at = T(2014, 1, 1) + dt.timedelta(days=pick.randrange(60))
        while at < T(2019, 12, 1):
            rows.append((len(rows), patient, pick.choice([None, 50]), at, at + dt.timedelta(days=pick.randrange(5))))
            at += dt.timedelta(days=pick.randrange(10, 60) if patient % 4 == 0 else pick.randrange(150, 500))
    return rows


def _risks(spark, rows, diseases=()):
    encounters = spark.createDataFrame(rows, STAY)
    stays = with_history(stays_and_returns(encounters), encounters, spark.createDataFrame(list(diseases), DISEASE)).checkpoint()
    found = readmission_risks(stays, fit_readmission_model(stays))
    return {r.encounter_id: r.risk for r in found.collect()}


def test_frequent_patients_have_higher_risks_and_later_events_change_none(spark):
    rows, now = _histories(), T(2018, 9, 1)
    risks = _risks(spark, rows, [(0, 1, "confirmed", T(2014, 1, 1))])
    recent = [r for r in rows if r[4] >= T(2018, 1, 1)]
    often, seldom = ([risks[r[0]] for r in recent if (r[1] % 4 == 0) == is_often] for is_often in (True, False))
    assert min(often) > max(seldom)

    changed = [r for r in rows if r[3] < now] + [(10_000 + i, i % 80, 50, now + dt.timedelta(days=i % 90), None) for i in range(300)]
    late = [(r[0], 1, "confirmed", now) for r in rows if r[4] < now]
    again = _risks(spark, changed, [(0, 1, "confirmed", T(2014, 1, 1)), *late])
    for r in recent:
        if r[4] < now:
            assert again[r[0]] == pytest.approx(risks[r[0]], abs=1e-6)


def test_risks_without_or_with_one_kind_of_past(spark):
    later = [(1, 1, 50, T(2018, 5, 1), T(2018, 5, 2)), (2, 2, None, T(2018, 5, 1), T(2018, 5, 1))]
    assert _risks(spark, later) == {1: None, 2: None}
    calm = _risks(spark, [*later, (3, 3, 50, T(2015, 5, 1), T(2015, 5, 2)), (4, 4, 50, T(2015, 5, 1), T(2015, 5, 2))])
    assert all(0 <= risk <= 0.5 for risk in calm.values())
