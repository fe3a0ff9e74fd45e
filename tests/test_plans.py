import contextlib
import io

import pytest
from pyspark.sql import functions as F

from wardline.operators.skew import anti_join, join_on_hot_key, semi_join
from wardline.plans import current, marts, quality, subsets, wide
from wardline.plans.documents import match_patients
from wardline.plans.release import with_fate

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cohort_predicates_reach_both_scans(spark, small_dir):
    plan = plan_text(wide.period_cohort_job(spark, small_dir))
    assert "EqualTo(gender,M)" in plan
    assert "GreaterThanOrEqual(admit_date,2014-01-01T00:00)" in plan and "LessThan(admit_date,2015-01-01T00:00)" in plan
    assert "IsNotNull(age)" in plan


def test_layout_reads_prune(spark, small_dir):
    partitioned = plan_text(wide.period_cohort_partitioned(spark, small_dir))
    assert "PartitionFilters: [isnotnull(admit_year" in partitioned and "admit_year" in partitioned
    clustered = plan_text(wide.period_cohort_clustered(spark, small_dir))
    assert "GreaterThanOrEqual(admit_date,2014-01-01)" in clustered


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(wide.partition_share(spark, small_dir))
    assert "ReadSchema: struct<patient_id:bigint,admit_date:timestamp_ntz>" in plan
    assert "ReadSchema: struct<patient_id:bigint>" in plan


def test_no_python_in_relational_jobs(spark, small_dir):
    jobs = [
        wide.period_cohort_job, wide.partition_share, wide.yearly_partition_shares,
        current.encounter_current_version, current.patient_current_version,
        quality.primary_key_check, quality.foreign_key_check, subsets.orphan_quarantine,
        marts.department_year_crosstab, marts.approx_distinct_patients_by_year,
    ]
    for job in jobs:
        plan = plan_text(job(spark, small_dir))
        assert not any(op in plan for op in PYTHON_OPERATORS), job.__name__


@pytest.fixture()
def split_early(spark):
    """Settings under which a few thousand rows of one key count as skewed."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in previous.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "semi", "anti", "fate", "documents"])
def test_adaptive_execution_splits_a_hot_key(spark, split_early, how):
    # One key holds a third of the child rows.
    hot = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id"))
    child = spark.range(30_000).select(hot.alias("k"), F.col("id").alias("v")).repartition(8)
    parent = spark.range(0, 30_000, 2).select(F.col("id").alias("k"), (F.col("id") * 2).alias("p"))
    known = sum(1 for i in range(30_000) if i % 3 and i % 2 == 0)
    if how == "inner":
        joined, rows = join_on_hot_key(parent, child, "k", how="inner"), known
    elif how == "semi":
        joined, rows = semi_join(child, parent, "k"), known
    elif how == "anti":
        joined, rows = anti_join(child, parent, "k"), 30_000 - known
    elif how == "fate":
        joined, rows = with_fate(child, "k", parent.select("k").distinct(), F.lit(True)), 30_000
    else:
        documents = child.select(F.col("v").alias("file_id"), F.lit(1).alias("line"), F.col("k").cast("string").alias("mrn"))
        patients = parent.select(F.col("k").cast("string").alias("mrn"), F.col("k").alias("patient_id"))
        joined, rows = match_patients(documents, patients), 30_000
    assert len(joined.collect()) == rows
    assert "skew=true" in plan_text(joined)
