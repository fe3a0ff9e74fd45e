"""Dashboard aggregates over encounters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import configure
from wardline.sources.tables import read_table

CROSSTAB_YEARS = tuple(range(2008, 2020))


# HyperLogLog sketch size (2 ** 16 registers): about 0.4% relative standard error.
SKETCH_LG_K = 16


def patients_by_year(encounters: DataFrame, lg_k: int = SKETCH_LG_K, accuracy: int = 10_000) -> DataFrame:
    """Per admit year: exact encounter count, estimated distinct patients and median age.

    Distinct patients come from a HyperLogLog sketch (one mergeable object per
    year, about 0.4% standard error, well inside 2%); the median rank error of
    ``percentile_approx`` is ``1 / accuracy``.  Everything is aggregated
    map-side, so years of any size and hot patients cost the same.
    """
    dated = encounters.where(F.col("admit_date").isNotNull())
    return dated.groupBy(F.year("admit_date").alias("admit_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_k)).cast("bigint").alias("approx_patients"),
        F.percentile_approx("age", 0.5, accuracy).cast("int").alias("approx_median_age"),
    )


def department_year_counts(
    encounters: DataFrame, departments: DataFrame, years: Sequence[int] = CROSSTAB_YEARS
) -> DataFrame:
    """Encounter counts with departments as rows and the listed admit years as columns.

    Every department appears; a cell without encounters is null.  The year
    list is fixed, so the pivot needs no extra pass to find its columns.
    """
    counts = (
        encounters.select("department_id", F.year("admit_date").alias("y"))
        .where(F.col("y").isin(list(years)))
        .groupBy("department_id")
        .pivot("y", list(years))
        .count()
    )
    cells = [F.col(str(y)).cast("bigint").alias(f"y{y}") for y in years]
    return (
        departments.select("department_id", "department_name")
        .join(counts.select("department_id", *cells), "department_id", "left")
        .orderBy("department_id")
    )


def approx_distinct_patients_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per admit year: encounters, estimated distinct patients and median age."""
    configure(spark)
    return patients_by_year(read_table(spark, source_dir, "encounters"))


def department_year_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter counts per department and admit year 2008-2019."""
    configure(spark)
    return department_year_counts(read_table(spark, source_dir, "encounters"), read_table(spark, source_dir, "departments"))


DEPARTMENT_YEAR_COUNTS_SQL = """
WITH c AS (
  SELECT department_id, CAST(year(admit_date) AS INTEGER) AS y, CAST(count(*) AS BIGINT) AS n
  FROM encounters WHERE year(admit_date) BETWEEN 2008 AND 2019 GROUP BY ALL)
SELECT d.department_id, d.department_name,
""" + ",\n".join(
    f"  (SELECT n FROM c WHERE c.department_id = d.department_id AND y = {y}) AS y{y}" for y in CROSSTAB_YEARS
) + """
FROM departments d ORDER BY d.department_id
"""
