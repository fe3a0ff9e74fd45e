"""Reports and document matching on small rows made up for the tests."""

import datetime as dt

from wardline.plans.cases import new_cases
from wardline.plans.documents import document_numbers, match_patients
from wardline.plans.stays import midnight_census, readmissions

T = dt.datetime
STAY = "encounter_id long, patient_id long, department_id int, admit_date timestamp_ntz, discharge_date timestamp_ntz"


def test_readmission_bounds(spark):
    out = T(2015, 1, 31, 12)
    rows = [
        (1, 1, 1, T(2015, 1, 1), out), (2, 1, 2, out + dt.timedelta(days=30), None),  # the last moment counts
        (3, 2, 1, T(2015, 1, 1), out), (4, 2, 2, out + dt.timedelta(days=30, microseconds=1), None),
        (5, 3, 1, T(2015, 1, 1), out), (6, 3, 2, out, None),  # not later than the discharge
        (7, 99999999, 1, T(2015, 1, 1), out), (8, None, 1, T(2015, 1, 1), out),
        (9, 4, 1, T(2015, 2, 1), out),  # left before it came
    ]
    got = [tuple(r) for r in readmissions(spark.createDataFrame(rows, STAY)).collect()]
    assert got == [(1, 2015, 3, 1, 1 / 3)]


def test_census_counts_midnights(spark):
    rows = [
        (1, 1, 1, T(2015, 6, 1, 10), T(2015, 6, 3, 9)),
        (2, None, 1, T(2015, 6, 3), T(2015, 6, 3, 1)),  # admitted at midnight
        (3, 1, 1, T(2015, 6, 1, 10), T(2015, 6, 2)),  # left at midnight
        (4, 1, 1, T(2015, 6, 5, 1), T(2015, 6, 5, 23)),
        (5, 1, 1, T(2015, 6, 7), None),
    ]
    got = sorted((r.census_date.day, r.present) for r in midnight_census(spark.createDataFrame(rows, STAY)).collect())
    assert got == [(2, 1), (3, 2)]


def test_new_cases_use_the_last_delivery(spark):
    day = dt.date(2020, 3, 1)
    rows = [
        (1, day, "A", "S", None, 5), (2, day, "A", "S", None, 4),  # corrected later
        (1, day + dt.timedelta(days=2), "A", "S", None, 10), (1, day + dt.timedelta(days=9), "A", "S", None, 8),
        (1, None, "A", "S", None, 8), (1, day, "A", "S", "", 1),
    ]
    counts = spark.createDataFrame(rows, "delivered int, date date, county string, state string, fips string, cases int")
    got = sorted((r.date.day, r.cases, r.days, r.new_cases, r.weekly_pace) for r in new_cases(counts).where("fips IS NULL").collect())
    assert got == [(1, 4, None, 4, None), (3, 10, 2, 6, None), (10, 8, 7, -2, -2 / 7)]


def test_documents_matched_by_record_number(spark):
    def doc(identifier):
        return '{"identifier": %s}' % identifier

    mrn = '{"system": "urn:example:mrn", "value": "%s"}'
    texts = [
        doc("[" + '{"value": "x"}, ' + mrn % "007" + ", " + mrn % "008" + "]"), doc(mrn % "008"), doc(mrn % "7"),
        doc("null"), "{}", "{", doc("[]"), doc('[{"system": "urn:example:mrn"}]'),
    ]
    schema = "file_id long, source_path string, text string"
    lines = spark.createDataFrame([(1, "a", "\n".join(texts) + "\n"), (2, "b", None)], schema)
    pretty = spark.createDataFrame([(3, "c", doc("[\n" + mrn % "007" + "]"))], schema)
    patients = spark.createDataFrame([(1, "007"), (1, "007"), (None, "007"), (2, "008"), (3, "008")], "patient_id long, mrn string")
    found = document_numbers(pretty, lines, "urn:example:mrn")
    assert sorted((r.file_id, r.line) for r in found.where("NOT valid").collect()) == [(1, 6), (2, 1)]
    got = sorted((r.file_id, r.line, r.outcome, r.patient_id) for r in match_patients(found.where("valid"), patients).collect())
    assert got == [
        (1, 1, "matched", 1), (1, 2, "ambiguous", None), (1, 3, "unknown", None), (1, 4, "no_mrn", None),
        (1, 5, "no_mrn", None), (1, 7, "no_mrn", None), (1, 8, "no_mrn", None), (3, 1, "matched", 1),
    ]
