"""The wide patient-encounter table and the period queries built on it.

Patients are left-joined to their encounters on ``patient_id``; each admit
and discharge timestamp is split into a date, a fixed-width time of day and
the timestamp itself.  The table can be stored flat, partitioned by admit
year or day, or clustered by admit date, and the period queries return the
same rows from every layout.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.temporal import (
    date_in_days,
    split_timestamp,
    timestamp_in_days,
)
from wardline.functions.text import percent_text
from wardline.operators.skew import hot_keys, join_on_hot_key
from wardline.session import Workspace, configure
from wardline.sinks.tables import create_empty_table, replace_table
from wardline.sources.tables import read_table

# Encounter columns of the wide table, after the patient columns.
ENCOUNTER_COLUMNS = (
    "encounter_id",
    "admit_date",
    "admit_time",
    "admit_ts",
    "discharge_date",
    "discharge_time",
    "discharge_ts",
    "department_id",
    "provider_id",
    "age",
    "bp_systolic",
    "bp_diastolic",
    "temperature",
    "pulse",
    "height",
    "weight",
)
MEASURE_COLUMNS = ENCOUNTER_COLUMNS[7:]
PARTITION_PREFIX = "pat_enc_"
# Upper bound on rows per file in the laid-out tables (files stay a few hundred MB).
ROWS_PER_FILE = 5_000_000


def _encounter_side(encounters: DataFrame) -> DataFrame:
    return encounters.select(
        "patient_id",
        "encounter_id",
        *split_timestamp("admit_date", "admit"),
        *split_timestamp("discharge_date", "discharge"),
        *MEASURE_COLUMNS,
    )


def wide_rows(patients: DataFrame, encounters: DataFrame, how: str = "left", hot=None) -> DataFrame:
    """Patients joined to encounters on patient_id, timestamps split.

    ``how="left"`` keeps patients without encounters (with null encounter
    columns); ``how="inner"`` keeps matched pairs only.  Encounters whose
    patient_id is null or unknown never appear.  The join routes hot patient
    ids (such as a registration placeholder) around the shuffle.
    """
    joined = join_on_hot_key(patients, _encounter_side(encounters), "patient_id", how=how, hot=hot)
    return joined.select(*patients.columns, *ENCOUNTER_COLUMNS)


def wide_columns(patients: DataFrame) -> list[str]:
    return [*patients.columns, *ENCOUNTER_COLUMNS]


def dated_rows(patients: DataFrame, encounters: DataFrame, hot=None) -> DataFrame:
    """Wide rows with an admit date: matched pairs of dated encounters only.

    The date predicate reaches the encounters scan, and no unmatched patient
    can have a date, so an inner join gives exactly these rows.
    """
    return wide_rows(patients, encounters.where(F.col("admit_date").isNotNull()), how="inner", hot=hot)


def undated_rows(patients: DataFrame, encounters: DataFrame, hot=None) -> DataFrame:
    """Wide rows without an admit date: undated encounters with their patients, and patients with no encounter.

    Together with :func:`dated_rows` these are exactly the wide rows, computed
    without a second full join: the undated encounters are a pushed-down
    filter, and childless patients come from an anti join against the
    distinct encounter patient ids (aggregated map-side).
    """
    undated = wide_rows(patients, encounters.where(F.col("admit_date").isNull()), how="inner", hot=hot)
    with_visits = encounters.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    childless = patients.join(with_visits, "patient_id", "left_anti")
    side = _encounter_side(encounters)
    empty_encounter = [F.lit(None).cast(side.schema[c].dataType).alias(c) for c in ENCOUNTER_COLUMNS]
    return undated.unionByName(childless.select(*patients.columns, *empty_encounter))


# --- layouts -----------------------------------------------------------------


def write_wide_table(wide: DataFrame, table: str) -> DataFrame:
    """Store the wide rows flat as ``table`` and return them read back."""
    return replace_table(wide, table)


def write_schema_only(spark: SparkSession, wide: DataFrame, table: str) -> DataFrame:
    """Create ``table`` empty with exactly the wide layout.

    Only the schema of ``wide`` is used, which Spark resolves from file
    footers without reading rows.
    """
    return create_empty_table(spark, wide.schema, table)


def write_tasks(df: DataFrame) -> int:
    """Number of write tasks for a laid-out table: the session's shuffle width.

    The count is given explicitly so that adaptive execution does not merge
    the range partitions of a small input into one task, which would then
    write every storage partition alone.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _dated(wide: DataFrame) -> DataFrame:
    # Range-partition on the date (ties split by encounter) so each task writes
    # a few neighbouring partitions and no single hot day lands in one task.
    return wide.where(F.col("admit_date").isNotNull()).repartitionByRange(
        write_tasks(wide), F.col("admit_date"), F.col("encounter_id")
    )


def write_yearly_partitions(wide: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Store dated wide rows partitioned by admit year; undated rows go to quarantine.

    ``admit_year`` is appended as the partition column.  A rerun replaces both
    tables.
    """
    replace_table(wide.where(F.col("admit_date").isNull()), quarantine_table)
    dated = _dated(wide).withColumn("admit_year", F.year("admit_date"))
    return replace_table(dated, table, partition_by=["admit_year"], max_records_per_file=ROWS_PER_FILE)


def load_yearly_partitions(patients: DataFrame, encounters: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Build the wide rows from their sources and store them partitioned by admit year.

    Same result as :func:`write_yearly_partitions` over :func:`wide_rows`,
    with the quarantined rows computed without repeating the full join.
    """
    hot = hot_keys(encounters, "patient_id")
    replace_table(undated_rows(patients, encounters, hot), quarantine_table)
    dated = _dated(dated_rows(patients, encounters, hot)).withColumn("admit_year", F.year("admit_date"))
    return replace_table(dated, table, partition_by=["admit_year"], max_records_per_file=ROWS_PER_FILE)


def load_daily_partitions(patients: DataFrame, encounters: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Build the wide rows from their sources and store them with one partition per admit day."""
    hot = hot_keys(encounters, "patient_id")
    replace_table(undated_rows(patients, encounters, hot), quarantine_table)
    stored = replace_table(
        _dated(dated_rows(patients, encounters, hot)), table, partition_by=["admit_date"], max_records_per_file=ROWS_PER_FILE
    )
    return stored.select(*wide_columns(patients))


def write_daily_partitions(wide: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Store dated wide rows with one storage partition per admit day.

    The partition column is ``admit_date`` itself; the read-back keeps the wide
    column order.
    """
    replace_table(wide.where(F.col("admit_date").isNull()), quarantine_table)
    stored = replace_table(_dated(wide), table, partition_by=["admit_date"], max_records_per_file=ROWS_PER_FILE)
    return stored.select(*wide.columns)


def write_clustered(wide: DataFrame, table: str) -> DataFrame:
    """Rewrite the wide rows laid out by admit_date.

    A range shuffle gives each file a contiguous admit_date range disjoint from
    the others: a day lies in one file.  Rows without a date sort first and are
    spread by patient.  Rows are sorted inside each file, so Parquet min/max
    statistics let date-range reads skip most files and row groups.
    """
    undated = F.when(F.col("admit_date").isNull(), F.xxhash64("patient_id", "mrn")).otherwise(0)
    laid_out = wide.repartitionByRange(
        write_tasks(wide), F.col("admit_date").asc_nulls_first(), undated
    ).sortWithinPartitions(F.col("admit_date").asc_nulls_first(), F.col("admit_ts"))
    return replace_table(laid_out, table)


# --- partition bookkeeping ---------------------------------------------------


def partition_manifest(encounters: DataFrame, date_col: str = "admit_date", prefix: str = PARTITION_PREFIX) -> DataFrame:
    """Yearly and daily partitions the dates call for, with half-open bounds."""
    days = encounters.select(F.to_date(date_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    yearly = (
        days.select(F.year("d").alias("y"))
        .distinct()
        .select(
            F.lit("year").alias("grain"),
            F.concat(F.lit(prefix), F.col("y").cast("string")).alias("partition_name"),
            F.make_date("y", F.lit(1), F.lit(1)).alias("lower_bound"),
            F.make_date(F.col("y") + 1, F.lit(1), F.lit(1)).alias("upper_bound"),
        )
    )
    daily = days.select(
        F.lit("day").alias("grain"),
        F.concat(F.lit(prefix), F.replace(F.col("d").cast("string"), F.lit("-"), F.lit("_"))).alias("partition_name"),
        F.col("d").alias("lower_bound"),
        F.date_add("d", 1).alias("upper_bound"),
    )
    return yearly.unionByName(daily)


def scan_year(spark: SparkSession, table: str, year: int) -> DataFrame:
    """Rows of one admit-year partition; the filter prunes all other directories."""
    return spark.table(table).where(F.col("admit_year") == F.lit(year))


# --- period queries ----------------------------------------------------------


def cohort_filters(gender: str, first_day: dt.date, last_day: dt.date):
    """Patient and encounter predicates of the period cohort."""
    on_patients = F.col("gender") == F.lit(gender)
    on_encounters = F.col("age").isNotNull() & timestamp_in_days(F.col("admit_date"), first_day, last_day)
    return on_patients, on_encounters


def period_cohort(
    patients: DataFrame,
    encounters: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    gender: str = "M",
) -> DataFrame:
    """Wide rows of one gender with a recorded age admitted in a date range, newest first.

    The predicates are applied to the two inputs before the join, so they
    reach both Parquet scans; only the matching pairs are joined.
    """
    on_patients, on_encounters = cohort_filters(gender, first_day, last_day)
    wide = wide_rows(patients.where(on_patients), encounters.where(on_encounters), how="inner")
    return wide.orderBy(F.col("admit_date").desc())


def period_rows(
    wide_table: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    gender: str = "M",
    partitioned_by_year: bool = False,
) -> DataFrame:
    """The period cohort read from a stored wide table of any layout.

    On the year-partitioned layout the admit-year predicate is added so the
    scan reads only the matching year directories; the partition column is
    dropped from the result.
    """
    pred = (
        (F.col("gender") == F.lit(gender))
        & F.col("age").isNotNull()
        & date_in_days(F.col("admit_date"), first_day, last_day)
    )
    if partitioned_by_year:
        pred = pred & F.col("admit_year").between(first_day.year, last_day.year)
    out = wide_table.where(pred)
    if partitioned_by_year:
        out = out.drop("admit_year")
    return out.orderBy(F.col("admit_date").desc())


def _rows_per_patient_year(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Wide-row counts per admit year without building the wide rows.

    Each patients row contributes one wide row per matching encounter, or one
    row with no date when it has none.  Counting encounters per (patient_id,
    year) and patients rows per patient_id, then multiplying, gives the same
    totals with only key-level data in the shuffles; partial aggregation
    absorbs hot patients.
    """
    enc = (
        encounters.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", F.year("admit_date").alias("admit_year"))
        .agg(F.count(F.lit(1)).alias("enc_rows"))
    )
    pat = patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("pat_rows"))
    matched = pat.where(F.col("patient_id").isNotNull()).join(enc, "patient_id", "inner").select(
        "admit_year", (F.col("pat_rows") * F.col("enc_rows")).alias("rows")
    )
    with_enc = enc.select("patient_id").distinct()
    childless = pat.join(with_enc, "patient_id", "left_anti").select(
        F.lit(None).cast("int").alias("admit_year"), F.col("pat_rows").alias("rows")
    )
    return matched.unionByName(childless)


def period_share(patients: DataFrame, encounters: DataFrame, year: int) -> DataFrame:
    """Share of wide rows admitted in ``year``: part_rows, total_rows and ``12.50%`` text."""
    counted = _rows_per_patient_year(patients, encounters).agg(
        F.coalesce(F.sum(F.when(F.col("admit_year") == year, F.col("rows"))), F.lit(0)).cast("bigint").alias("part_rows"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )
    return counted.select("part_rows", "total_rows", percent_text(F.col("part_rows"), F.col("total_rows")).alias("share"))


def yearly_shares(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Row count and share of every admit year (null year for undated wide rows)."""
    per_year = _rows_per_patient_year(patients, encounters).groupBy("admit_year").agg(
        F.sum("rows").cast("bigint").alias("rows")
    )
    # per_year has one row per calendar year, so a window over all of it is small.
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return per_year.select("admit_year", "rows", percent_text(F.col("rows"), total).alias("share"))


# --- jobs over a folder of source tables --------------------------------------

COHORT_FIRST_DAY = dt.date(2014, 1, 1)
COHORT_LAST_DAY = dt.date(2014, 12, 31)


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, source_dir, "patients"), read_table(spark, source_dir, "encounters")


def denormalize_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the wide patient-encounter table; return it read back."""
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    return write_wide_table(wide_rows(patients, encounters), ws.table("pat_enc_full"))


def schema_only_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the empty table with the wide layout."""
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    return write_schema_only(spark, wide_rows(patients, encounters, hot=[]), ws.table("pat_enc"))


def yearly_partitioned_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the wide rows partitioned by admit year; undated rows are quarantined."""
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    return load_yearly_partitions(patients, encounters, ws.table("pat_enc"), ws.table("pat_enc_undated"))


def daily_partitioned_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the wide rows with one partition per admit day; undated rows are quarantined."""
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    return load_daily_partitions(patients, encounters, ws.table("pat_enc_daily"), ws.table("pat_enc_undated"))


def partition_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly and daily partitions, with names and bounds, for the encounter admit dates."""
    configure(spark)
    return partition_manifest(read_table(spark, source_dir, "encounters"))


def partition_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the year-partitioned wide table, then read only its 2014 partition."""
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    table = ws.table("pat_enc")
    load_yearly_partitions(patients, encounters, table, ws.table("pat_enc_undated"))
    return scan_year(spark, table, 2014)


SCAN_DAY = dt.date(2014, 12, 31)


def scan_day(spark: SparkSession, table: str, day: dt.date, columns: list[str]) -> DataFrame:
    """Rows of one admit-day partition; the filter prunes every other day directory."""
    return spark.table(table).where(F.col("admit_date") == F.lit(day)).select(*columns)


def daily_partition_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the day-partitioned wide table, then read only its 2014-12-31 partition."""
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    table = ws.table("pat_enc_daily")
    load_daily_partitions(patients, encounters, table, ws.table("pat_enc_undated"))
    return scan_day(spark, table, SCAN_DAY, wide_columns(patients))


def period_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Male patients with a recorded age admitted during 2014, newest admission first."""
    patients, encounters = _inputs(spark, source_dir)
    return period_cohort(patients, encounters, COHORT_FIRST_DAY, COHORT_LAST_DAY, gender="M")


def period_cohort_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2014 male cohort read from the year-partitioned layout (built first).

    Only the 2014 directory is listed and read; the rows equal period_cohort.
    """
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    stored = load_yearly_partitions(patients, encounters, ws.table("pat_enc"), ws.table("pat_enc_undated"))
    return period_rows(stored, COHORT_FIRST_DAY, COHORT_LAST_DAY, "M", partitioned_by_year=True)


def period_cohort_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2014 male cohort read from the admit_date-clustered layout (built first).

    The date bounds reach the Parquet scan, whose file and row-group
    statistics skip data outside 2014; the rows equal period_cohort.
    """
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    stored = write_clustered(wide_rows(patients, encounters), ws.table("pat_enc_clustered"))
    return period_rows(stored, COHORT_FIRST_DAY, COHORT_LAST_DAY, "M")


def partition_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of wide rows admitted in 2014, as percentage text."""
    patients, encounters = _inputs(spark, source_dir)
    return period_share(patients, encounters, 2014)


def yearly_partition_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and share of every admit-year partition of the wide table."""
    patients, encounters = _inputs(spark, source_dir)
    return yearly_shares(patients, encounters)


def layout_build_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and elapsed seconds of building each layout of the wide table from its sources."""
    layouts = {
        "flat": denormalize_encounters,
        "clustered": cluster_by_column,
        "yearly": yearly_partitioned_load,
        "daily": daily_partitioned_load,
    }
    costs = []
    for layout, build in layouts.items():
        start = time.monotonic()
        stored = build(spark, source_dir)
        seconds = time.monotonic() - start
        costs.append((layout, stored.count(), seconds))
    return spark.createDataFrame(costs, "layout string, rows bigint, seconds double")


def cluster_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the wide table clustered by admit_date; return it read back."""
    patients, encounters = _inputs(spark, source_dir)
    ws = Workspace.fresh(spark, "wide")
    return write_clustered(wide_rows(patients, encounters), ws.table("pat_enc_clustered"))


# --- DuckDB SQL stating what the jobs above return, used by the tests ----------

WIDE_ROWS_SQL = """
SELECT p.*, e.encounter_id,
       CAST(e.admit_date AS DATE) AS admit_date,
       strftime(e.admit_date, '%H:%M:%S.%f') AS admit_time,
       e.admit_date AS admit_ts,
       CAST(e.discharge_date AS DATE) AS discharge_date,
       strftime(e.discharge_date, '%H:%M:%S.%f') AS discharge_time,
       e.discharge_date AS discharge_ts,
       e.department_id, e.provider_id, e.age, e.bp_systolic, e.bp_diastolic,
       e.temperature, e.pulse, e.height, e.weight
FROM patients p LEFT JOIN encounters e ON p.patient_id = e.patient_id
"""

EMPTY_WIDE_TABLE_SQL = f"SELECT * FROM ({WIDE_ROWS_SQL}) w WHERE false"

YEAR_PARTITIONED_ROWS_SQL = f"""
SELECT *, CAST(year(admit_date) AS INTEGER) AS admit_year
FROM ({WIDE_ROWS_SQL}) w WHERE admit_date IS NOT NULL
"""

DAY_PARTITIONED_ROWS_SQL = f"SELECT * FROM ({WIDE_ROWS_SQL}) w WHERE admit_date IS NOT NULL"

PARTITION_MANIFEST_SQL = """
WITH days AS (SELECT DISTINCT CAST(admit_date AS DATE) AS d FROM encounters WHERE admit_date IS NOT NULL)
SELECT DISTINCT 'year' AS grain, 'pat_enc_' || CAST(year(d) AS VARCHAR) AS partition_name,
       make_date(CAST(year(d) AS INTEGER), 1, 1) AS lower_bound,
       make_date(CAST(year(d) AS INTEGER) + 1, 1, 1) AS upper_bound
FROM days
UNION ALL
SELECT 'day', 'pat_enc_' || replace(CAST(d AS VARCHAR), '-', '_'), d, CAST(d + INTERVAL 1 DAY AS DATE)
FROM days
"""

YEAR_2014_PARTITION_SQL = f"SELECT * FROM ({YEAR_PARTITIONED_ROWS_SQL}) w WHERE admit_year = 2014"

LAST_DAY_2014_PARTITION_SQL = f"SELECT * FROM ({WIDE_ROWS_SQL}) w WHERE admit_date = DATE '2014-12-31'"

MALE_2014_COHORT_SQL = f"""
SELECT * FROM ({WIDE_ROWS_SQL}) w
WHERE gender = 'M' AND age IS NOT NULL AND admit_date BETWEEN DATE '2014-01-01' AND DATE '2014-12-31'
ORDER BY admit_date DESC
"""

SHARE_2014_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE year(admit_date) = 2014) AS BIGINT) AS part_rows,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(round(CAST(count(*) FILTER (WHERE year(admit_date) = 2014) AS DECIMAL(20,0)) * 100
                  / CAST(count(*) AS DECIMAL(20,0)), 2) AS DECIMAL(25,2))::VARCHAR || '%' AS share
FROM ({WIDE_ROWS_SQL}) w
"""

YEARLY_SHARES_SQL = f"""
WITH per_year AS (
  SELECT CAST(year(admit_date) AS INTEGER) AS admit_year, CAST(count(*) AS BIGINT) AS rows
  FROM ({WIDE_ROWS_SQL}) w GROUP BY 1)
SELECT admit_year, rows,
       CAST(round(CAST(rows AS DECIMAL(20,0)) * 100 / CAST(sum(rows) OVER () AS DECIMAL(20,0)), 2)
            AS DECIMAL(25,2))::VARCHAR || '%' AS share
FROM per_year
"""
