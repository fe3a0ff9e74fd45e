"""Single-operation queries over the hospital tables.

Each job applies one relational operation or column function the ETL work
relies on (a projection, a filter, a join, a sort, a union, a cast, a text
function, a sentinel rule) to the source tables, so every operation can be
run and checked on its own at any data size.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.temporal import date_in_days, time_of_day, timestamp_in_days
from wardline.operators.skew import join_on_hot_key, semi_join
from wardline.plans.loads import ILI_FIELDS
from wardline.plans.marts import CROSSTAB_YEARS
from wardline.plans.survey import SURVEY_COLUMNS
from wardline.plans.wide import partition_manifest
from wardline.session import Workspace, configure
from wardline.sinks.tables import replace_table
from wardline.sources.delimited import parse_strings
from wardline.sources.landing import landed_files, with_text
from wardline.sources.tables import HOSPITAL_TABLES, read_table

YEAR = 2014
FIRST_DAY, LAST_DAY = dt.date(YEAR, 1, 1), dt.date(YEAR, 12, 31)
TOP_ROWS = 100_000
# Sentinel readings that stand for "not measured".
PULSE_SENTINEL = 999
WEIGHT_SENTINEL = 0.0


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, source_dir, name)


# --- scans, projections and filters ----------------------------------------------


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patients row and column."""
    return _t(spark, source_dir, "patients")


def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """All patient columns plus a named expression (birth year)."""
    return _t(spark, source_dir, "patients").select("*", F.year("birth_date").alias("birth_year"))


def filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients with gender exactly 'M' and race exactly 'White'."""
    p = _t(spark, source_dir, "patients")
    return p.where((F.col("gender") == F.lit("M")) & (F.col("race") == F.lit("White")))


def filter_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters with a recorded age."""
    return _t(spark, source_dir, "encounters").where(F.col("age").isNotNull())


def filter_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters admitted in 2014, written as timestamp bounds so the scan can skip data."""
    e = _t(spark, source_dir, "encounters")
    return e.where(timestamp_in_days(F.col("admit_date"), FIRST_DAY, LAST_DAY))


def filter_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters whose admit calendar date lies in 2014-01-01 .. 2014-12-31, both ends included."""
    e = _t(spark, source_dir, "encounters")
    return e.where(date_in_days(F.to_date("admit_date"), FIRST_DAY, LAST_DAY))


def named_subquery(spark: SparkSession, source_dir: str) -> DataFrame:
    """2014 encounters per department name, written in SQL with named intermediate results."""
    suffix = uuid.uuid4().hex[:8]
    enc, dep = f"encounters_{suffix}", f"departments_{suffix}"
    _t(spark, source_dir, "encounters").createOrReplaceTempView(enc)
    _t(spark, source_dir, "departments").createOrReplaceTempView(dep)
    try:
        return spark.sql(
        f"""
        WITH admitted AS (
          SELECT department_id FROM {enc}
          WHERE admit_date >= TIMESTAMP_NTZ '2014-01-01 00:00:00' AND admit_date < TIMESTAMP_NTZ '2015-01-01 00:00:00'),
        per_department AS (
          SELECT department_id, count(*) AS encounters FROM admitted GROUP BY department_id)
        SELECT d.department_id, d.department_name, p.encounters
        FROM per_department p JOIN {dep} d ON p.department_id = d.department_id
        """
        )
    finally:
        # The returned plan is already resolved; the names are no longer needed.
        spark.catalog.dropTempView(enc)
        spark.catalog.dropTempView(dep)


# --- joins -----------------------------------------------------------------------


def _visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "encounters").select("patient_id", "encounter_id", "admit_date")


def left_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patients row with each of its encounters; patients without one keep null encounter columns."""
    p = _t(spark, source_dir, "patients")
    return join_on_hot_key(p, _visits(spark, source_dir), "patient_id", how="left")


def inner_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patients row paired with each of its encounters."""
    p = _t(spark, source_dir, "patients")
    return join_on_hot_key(p, _visits(spark, source_dir), "patient_id", how="inner")


def semi_join_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients rows that have at least one encounter, each kept once."""
    p = _t(spark, source_dir, "patients")
    return semi_join(p, _t(spark, source_dir, "encounters").select("patient_id"), "patient_id")


# --- aggregates, sorts and limits -------------------------------------------------------


def count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of encounters rows (0 for an empty table)."""
    return _t(spark, source_dir, "encounters").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct admit years (null for undated encounters)."""
    return _t(spark, source_dir, "encounters").select(F.year("admit_date").alias("admit_year")).distinct()


def sort_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters newest admit day first (undated first, as descending order puts nulls), then by id."""
    e = _t(spark, source_dir, "encounters")
    return e.orderBy(F.to_date("admit_date").desc_nulls_first(), F.col("encounter_id").asc_nulls_last())


def top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 100,000 identified patients by patient_id."""
    p = _t(spark, source_dir, "patients").where(F.col("patient_id").isNotNull())
    return p.orderBy("patient_id").limit(TOP_ROWS)


# --- set operations ------------------------------------------------------------------------


def union_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the eight hospital tables stacked, each tagged with its table name."""
    counts = [
        _t(spark, source_dir, name).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in HOSPITAL_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionAll(c)
    return out


def inline_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """A literal list of report years matched with the encounter count of each (null when none)."""
    years = ", ".join(f"({y})" for y in CROSSTAB_YEARS)
    listed = spark.sql(f"SELECT CAST(y AS INT) AS admit_year FROM VALUES {years} AS t(y)")
    counts = (
        _t(spark, source_dir, "encounters")
        .groupBy(F.year("admit_date").alias("admit_year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("encounters"))
    )
    return listed.join(counts, "admit_year", "left")


# --- column functions -------------------------------------------------------------------------


def _admits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _t(spark, source_dir, "encounters")


def cast_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar date of each admit timestamp."""
    return _admits(spark, source_dir).select("encounter_id", F.to_date("admit_date").alias("admit_day"))


def cast_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time of day of each admit timestamp as HH:MM:SS.ffffff."""
    return _admits(spark, source_dir).select("encounter_id", time_of_day(F.col("admit_date")).alias("admit_time"))


def extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar year of each admit timestamp."""
    return _admits(spark, source_dir).select("encounter_id", F.year("admit_date").alias("admit_year"))


def add_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day after each admit day (the exclusive upper bound of its daily partition)."""
    return _admits(spark, source_dir).select("encounter_id", F.date_add(F.to_date("admit_date"), 1).alias("next_day"))


def parse_date_mdy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-first week-ending dates of the surveillance files, as text and as dates."""
    configure(spark)
    files = with_text(landed_files(spark, source_dir, "ili_tsv"))
    rows = parse_strings(files, [f.name for f in ILI_FIELDS], "\t")
    return rows.select(
        "source_path",
        "region",
        "week",
        F.col("week_end_date").alias("week_end_text"),
        F.try_to_date("week_end_date", "M/d/yyyy").alias("week_end_date"),
    )


def concat_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age as text with a unit; a missing age stays missing."""
    return _admits(spark, source_dir).select(
        "encounter_id", F.concat(F.col("age").cast("string"), F.lit(" years")).alias("age_text")
    )


def _quoted(c) -> F.Column:
    return F.concat(F.lit("'"), F.replace(c.cast("string"), F.lit("'"), F.lit("''")), F.lit("'"))


def format_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partition definition text for every yearly and daily partition, bounds quoted as literals."""
    manifest = partition_manifest(_admits(spark, source_dir))
    ddl = F.format_string(
        "CREATE TABLE %s PARTITION OF pat_enc FOR VALUES FROM (%s) TO (%s)",
        F.col("partition_name"),
        _quoted(F.col("lower_bound")),
        _quoted(F.col("upper_bound")),
    )
    return manifest.select("grain", "partition_name", ddl.alias("definition"))


def replace_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admit day as text with '-' replaced by '_' (the daily partition suffix)."""
    day = F.to_date("admit_date").cast("string")
    return _admits(spark, source_dir).select("encounter_id", F.replace(day, F.lit("-"), F.lit("_")).alias("day_suffix"))


def integer_arithmetic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per admit year: the next year, the encounter count and its truncated monthly average."""
    per_year = (
        _admits(spark, source_dir)
        .where(F.col("admit_date").isNotNull())
        .groupBy(F.year("admit_date").alias("admit_year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("encounters"))
    )
    return per_year.select(
        "admit_year",
        (F.col("admit_year") + 1).alias("next_year"),
        "encounters",
        F.expr("encounters div 12").cast("bigint").alias("per_month"),
    )


def fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey numbers with every missing value (NaN or null) replaced by 0."""
    return _t(spark, source_dir, "survey_demo").na.fill(0.0)


def sentinel_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounter vitals with the sentinel readings (pulse 999, weight 0) turned into nulls."""
    e = _admits(spark, source_dir)
    return e.select(
        "encounter_id",
        F.nullif(F.col("pulse"), F.lit(PULSE_SENTINEL)).alias("pulse"),
        F.nullif(F.col("weight"), F.lit(WEIGHT_SENTINEL)).alias("weight"),
    )


# --- namespaces ------------------------------------------------------------------------------------


def staging_namespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a namespace, make it current, stage the hospital tables in it and list them with row counts."""
    configure(spark)
    ws = Workspace.fresh(spark, "staging").use()
    try:
        for name in HOSPITAL_TABLES:
            replace_table(read_table(spark, source_dir, name), name)
        listed = [t.name for t in spark.catalog.listTables(ws.database) if not t.isTemporary]
        rows = [(name, spark.table(name).count()) for name in sorted(listed)]
    finally:
        spark.catalog.setCurrentDatabase("default")
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# --- DuckDB SQL stating what the jobs above return, used by the tests -------------------------------

SQL = {
    "table_scan": "SELECT * FROM patients",
    "project_alias": "SELECT *, CAST(year(birth_date) AS INTEGER) AS birth_year FROM patients",
    "filter_equals": "SELECT * FROM patients WHERE gender = 'M' AND race = 'White'",
    "filter_not_null": "SELECT * FROM encounters WHERE age IS NOT NULL",
    "filter_year": "SELECT * FROM encounters WHERE year(admit_date) = 2014",
    "filter_date_range": "SELECT * FROM encounters WHERE CAST(admit_date AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2014-12-31'",
    "named_subquery": """
        WITH admitted AS (SELECT department_id FROM encounters WHERE year(admit_date) = 2014),
             per_department AS (SELECT department_id, CAST(count(*) AS BIGINT) AS encounters FROM admitted GROUP BY 1)
        SELECT d.department_id, d.department_name, p.encounters
        FROM per_department p JOIN departments d ON p.department_id = d.department_id""",
    "left_join": """
        SELECT p.*, e.encounter_id, e.admit_date
        FROM patients p LEFT JOIN encounters e ON p.patient_id = e.patient_id""",
    "inner_join": """
        SELECT p.*, e.encounter_id, e.admit_date
        FROM patients p JOIN encounters e ON p.patient_id = e.patient_id""",
    "semi_join": "SELECT * FROM patients WHERE patient_id IN (SELECT patient_id FROM encounters)",
    "count_rows": "SELECT CAST(count(*) AS BIGINT) AS rows FROM encounters",
    "distinct_values": "SELECT DISTINCT CAST(year(admit_date) AS INTEGER) AS admit_year FROM encounters",
    "sort_rows": "SELECT * FROM encounters ORDER BY CAST(admit_date AS DATE) DESC NULLS FIRST, encounter_id",
    "top_k": "SELECT * FROM patients WHERE patient_id IS NOT NULL ORDER BY patient_id LIMIT 100000",
    "union_all": " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}" for name in HOSPITAL_TABLES
    ),
    "inline_values": """
        SELECT CAST(v.y AS INTEGER) AS admit_year, c.encounters
        FROM (VALUES """ + ", ".join(f"({y})" for y in CROSSTAB_YEARS) + """) v(y)
        LEFT JOIN (SELECT year(admit_date) AS y, CAST(count(*) AS BIGINT) AS encounters FROM encounters GROUP BY 1) c
        ON c.y = v.y""",
    "cast_date": "SELECT encounter_id, CAST(admit_date AS DATE) AS admit_day FROM encounters",
    "cast_time": "SELECT encounter_id, strftime(admit_date, '%H:%M:%S.%f') AS admit_time FROM encounters",
    "extract_year": "SELECT encounter_id, CAST(year(admit_date) AS INTEGER) AS admit_year FROM encounters",
    "add_interval": "SELECT encounter_id, CAST(CAST(admit_date AS DATE) + INTERVAL 1 DAY AS DATE) AS next_day FROM encounters",
    "concat_text": "SELECT encounter_id, CAST(age AS VARCHAR) || ' years' AS age_text FROM encounters",
    "format_text": """
        WITH days AS (SELECT DISTINCT CAST(admit_date AS DATE) AS d FROM encounters WHERE admit_date IS NOT NULL),
        m AS (
          SELECT DISTINCT 'year' AS grain, 'pat_enc_' || CAST(year(d) AS VARCHAR) AS partition_name,
                 make_date(CAST(year(d) AS INTEGER), 1, 1) AS lo, make_date(CAST(year(d) AS INTEGER) + 1, 1, 1) AS hi
          FROM days
          UNION ALL
          SELECT 'day', 'pat_enc_' || replace(CAST(d AS VARCHAR), '-', '_'), d, CAST(d + INTERVAL 1 DAY AS DATE) FROM days)
        SELECT grain, partition_name,
               'CREATE TABLE ' || partition_name || ' PARTITION OF pat_enc FOR VALUES FROM (''' ||
               CAST(lo AS VARCHAR) || ''') TO (''' || CAST(hi AS VARCHAR) || ''')' AS definition
        FROM m""",
    "replace_text": "SELECT encounter_id, replace(CAST(CAST(admit_date AS DATE) AS VARCHAR), '-', '_') AS day_suffix FROM encounters",
    "integer_arithmetic": """
        SELECT CAST(year(admit_date) AS INTEGER) AS admit_year, CAST(year(admit_date) AS INTEGER) + 1 AS next_year,
               CAST(count(*) AS BIGINT) AS encounters, CAST(count(*) // 12 AS BIGINT) AS per_month
        FROM encounters WHERE admit_date IS NOT NULL GROUP BY 1""",
    "fill_missing": "SELECT "
    + ", ".join(f"CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) LIKE '%nan' THEN 0.0 ELSE {c} END AS {c}" for c in SURVEY_COLUMNS)
    + " FROM survey_demo",
    "sentinel_to_null": """
        SELECT encounter_id, nullif(pulse, 999) AS pulse, nullif(weight, 0.0) AS weight FROM encounters""",
    "staging_namespace": " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}" for name in HOSPITAL_TABLES
    ),
}
