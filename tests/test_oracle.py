import datetime as dt

import pytest

from tests.oracle import rows_of_spark, rows_of_sql
from wardline.plans import (
    anonymity, basics, current, episodes, exports, marts, migration, quality, release, stays, studies, subsets, surveillance, survey, wide,
)

CASES = [
    (wide.denormalize_encounters, wide.WIDE_ROWS_SQL),
    (wide.yearly_partitioned_load, wide.YEAR_PARTITIONED_ROWS_SQL),
    (wide.partition_manifest_job, wide.PARTITION_MANIFEST_SQL),
    (wide.partition_scan, wide.YEAR_2014_PARTITION_SQL),
    (wide.period_cohort_job, wide.MALE_2014_COHORT_SQL),
    (wide.partition_share, wide.SHARE_2014_SQL),
    (wide.yearly_partition_shares, wide.YEARLY_SHARES_SQL),
    (wide.cluster_by_column, wide.WIDE_ROWS_SQL),
    (exports.patients_csv_export, exports.PATIENTS_SQL),
    (exports.female_patients_export, exports.FEMALE_PATIENTS_SQL),
    (current.encounter_current_version, current.CURRENT_ENCOUNTERS_SQL),
    (current.patient_current_version, current.CURRENT_PATIENTS_SQL),
    (current.sequential_id, current.ENCOUNTER_SERIAL_IDS_SQL),
    (subsets.orphan_quarantine, subsets.ORPHAN_ENCOUNTERS_SQL),
    (subsets.consistent_subset, subsets.LINKED_PATIENTS_SQL),
    (subsets.consistent_subset_all, subsets.SUBSET_COUNTS_SQL),
    (quality.primary_key_check, quality.KEY_VIOLATIONS_SQL),
    (quality.foreign_key_check, quality.ORPHAN_REFERENCES_SQL),
    (migration.migrate_table_job, migration.KEY_CLEAN_PATIENTS_SQL),
    (migration.create_then_populate_job, migration.DISTINCT_PATIENT_IDS_SQL),
    (migration.clone_keyed_tables, migration.CLONED_TABLES_SQL),
    (migration.insert_select, migration.ENCOUNTERS_SINCE_2010_SQL),
    (current.encounter_version_history, current.ENCOUNTER_VERSIONS_SQL),
    (stays.readmission_rates, stays.READMISSION_RATES_SQL),
    (stays.daily_census, stays.DAILY_CENSUS_SQL),
    (stays.comorbidity_pairs, stays.COMORBIDITY_PAIRS_SQL),
    (episodes.care_episodes, episodes.EPISODES_SQL),
    (episodes.infection_exposure, episodes.EXPOSURES_SQL),
    (surveillance.outbreak_alerts, surveillance.OUTBREAKS_SQL),
    (surveillance.admission_nowcast, surveillance.NOWCAST_SQL),
    (surveillance.adjusted_stay_lengths, surveillance.STAY_LENGTHS_SQL),
    (studies.case_control_study, studies.CASE_CONTROL_SQL),
    (anonymity.anonymous_release, anonymity.ANONYMOUS_RECORDS_SQL),
    (survey.survey_income_estimates, survey.INCOME_ESTIMATES_SQL),
    (release.keyed_subset_release, release.RELEASE_ACCOUNT_SQL),
    (marts.department_year_crosstab, marts.DEPARTMENT_YEAR_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert rows_of_spark(job(spark, path)) == rows_of_sql(path, sql)


def test_sequential_ids_order_matches(spark, odd_dir):
    got = [tuple(r) for r in current.sequential_id(spark, odd_dir).orderBy("row_id").collect()]
    want = rows_of_sql(odd_dir, current.ENCOUNTER_SERIAL_IDS_SQL + " ORDER BY row_id")
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    assert len(got) == len(want)


def test_approximate_profiles_are_close(spark, small_dir):
    exact = {(r.table_name, r.column_name): r for r in quality.column_statistics(spark, small_dir).collect()}
    approx = quality.approx_column_statistics(spark, small_dir).collect()
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        if e.distinct_count < 100:
            assert r.approx_distinct == e.distinct_count
        else:
            assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count
        assert r.null_fraction == pytest.approx(e.null_count / e.row_count)


BASIC = sorted(basics.SQL)


@pytest.mark.parametrize("name", BASIC)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_single_operation_jobs_match_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job = getattr(basics, "semi_join_patients" if name == "semi_join" else name)
    assert rows_of_spark(job(spark, path)) == rows_of_sql(path, basics.SQL[name])


def test_month_first_dates_parse(spark, small_dir):
    rows = basics.parse_date_mdy(spark, small_dir).collect()
    assert rows
    for r in rows:
        month, day, year = (int(x) for x in r.week_end_text.split("/"))
        assert r.week_end_date == dt.date(year, month, day)
