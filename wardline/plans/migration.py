"""Copying tables into a staging area under declared keys.

Keys are validated before anything is written; writes go through Spark's
commit protocol, so a refused or failed copy leaves no partial table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.temporal import timestamp_from_year
from wardline.operators.keys import KeyViolation, key_violations, require_none
from wardline.operators.sequence import sequential_ids
from wardline.session import Workspace, configure
from wardline.sinks.keyed import PRIMARY_KEY, clone_layout, insert_rows, register_source
from wardline.sinks.tables import create_empty_table, create_new_table, drop_table, replace_table
from wardline.sources.tables import HOSPITAL_TABLES, read_table, table_path

# Above this many rows a capped copy is cut by serial ids rather than a single-task top-k.
TOP_K_ROWS = 1_000_000
MIGRATION_ROWS = 100_000
INSERT_FROM_YEAR = 2010


def migrate_table(source: DataFrame, target: str, key: str, violations: str) -> DataFrame:
    """Copy ``source`` to ``target`` if ``key`` is a valid primary key; else raise.

    When the key is null or repeated on any row, nothing is copied.  The table
    ``violations`` then lists every such key, and is empty after a copy.  A rerun
    replaces both tables rather than appending to them.
    """
    found = replace_table(key_violations(source, key, target.replace("`", "")), violations)
    require_none(found, f"{target}: key {key}")
    return replace_table(source, target, properties={PRIMARY_KEY: key})


def first_rows_by_key(source: DataFrame, key: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``key`` (null keys excluded), exactly ``n`` when enough exist.

    Small caps use Spark's top-k (one task holds at most ``n`` rows); large
    caps number the rows in parallel and keep ids up to ``n``.
    """
    keyed = source.where(F.col(key).isNotNull())
    if n <= TOP_K_ROWS:
        return keyed.orderBy(F.col(key)).limit(n)
    numbered = sequential_ids(keyed, [F.col(key)], id_col="__n")
    return numbered.where(F.col("__n") <= n).drop("__n")


def migrate_first_rows(source: DataFrame, target: str, key: str, n: int) -> DataFrame:
    """Copy the first ``n`` rows by key into a new table; fail if it exists."""
    return create_new_table(first_rows_by_key(source, key, n), target)


def create_then_populate(spark: SparkSession, source: DataFrame, key: str, target: str, refused: str) -> DataFrame:
    """Declare a one-column keyed table, then fill it with the distinct non-null keys.

    Returns the table read back.  Repeated keys are stored once, as the declared
    key requires.  The table ``refused`` gets one row with the number of source
    rows that were refused for a null key.
    """
    key_type = source.schema[key].dataType.simpleString()
    drop_table(spark, target)
    spark.sql(f"CREATE TABLE {target} ({key} {key_type} NOT NULL) USING parquet TBLPROPERTIES ('{PRIMARY_KEY}' = '{key}')")
    keys = source.select(key)
    keys.where(F.col(key).isNotNull()).distinct().write.insertInto(target)
    count = keys.where(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("null_keys"))
    replace_table(count.select(F.lit(target.replace("`", "")).alias("table_name"), "null_keys"), refused)
    return spark.table(target)


def insert_by_position(spark: SparkSession, source: DataFrame, rows: DataFrame, target: str) -> DataFrame:
    """Create ``target`` with the layout of ``source`` and insert ``rows`` by column position."""
    create_empty_table(spark, source.schema, target)
    rows.write.insertInto(target)
    return spark.table(target)


def clone_tables(spark: SparkSession, sources: dict[str, str], ws: Workspace) -> DataFrame:
    """Clone stored tables with their keys into ``ws`` and fill each clone from its source, all rows at once.

    ``sources`` maps a clone's name to its source table, which has a declared key.  A
    clone whose key the rows would break stays empty.  Returns one row per table.
    """
    report = []
    for name, source in sources.items():
        key = clone_layout(spark, source, ws.table(name))
        outcome = insert_rows(spark.table(source), ws.table(name))
        filled = spark.table(ws.table(name)).count()
        report.append((name, key, outcome.rows, outcome.null_keys, outcome.repeated_keys, filled))
    return spark.createDataFrame(
        report,
        "table_name string, key_column string, source_rows bigint, null_keys bigint, repeated_keys bigint, cloned_rows bigint",
    )


def reload_table(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Drop ``target`` if present and write it again from ``source``.

    Running it any number of times, or again after a run stopped part-way,
    ends in the same table.
    """
    return replace_table(source, target)


# --- jobs ------------------------------------------------------------------------


def migrate_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage patients under a primary key on patient_id, refusing a copy that breaks it.

    On refusal nothing is staged, the result is empty (with the patients layout)
    and the offending keys are in the table patients_key_violations beside it.
    """
    configure(spark)
    patients = read_table(spark, source_dir, "patients")
    ws = Workspace.fresh(spark, "staging")
    try:
        return migrate_table(patients, ws.table("patients"), "patient_id", ws.table("patients_key_violations"))
    except KeyViolation:
        return patients.where(F.lit(False))


def migrate_first_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the first 100,000 patients by patient_id into a new table."""
    configure(spark)
    ws = Workspace.fresh(spark, "staging")
    return migrate_first_rows(read_table(spark, source_dir, "patients"), ws.table("patients_first"), "patient_id", MIGRATION_ROWS)


def create_then_populate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A keyed one-column patients table filled with the distinct known ids."""
    configure(spark)
    ws = Workspace.fresh(spark, "staging")
    patients = read_table(spark, source_dir, "patients")
    return create_then_populate(spark, patients, "patient_id", ws.table("patient_ids"), ws.table("refused_rows"))


def insert_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters admitted in 2010 or later copied by position into a clone of the layout."""
    configure(spark)
    encounters = read_table(spark, source_dir, "encounters")
    ws = Workspace.fresh(spark, "staging")
    rows = encounters.where(timestamp_from_year(F.col("admit_date"), INSERT_FROM_YEAR))
    return insert_by_position(spark, encounters, rows, ws.table("encounters_since_2010"))


def clone_keyed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clone the eight hospital tables with their keys, fill the clones and report what they refuse."""
    configure(spark)
    raw, ws = Workspace.fresh(spark, "raw"), Workspace.fresh(spark, "clones")
    for name in HOSPITAL_TABLES:
        path = table_path(source_dir, name)
        register_source(spark, path, raw.table(name), key=spark.read.parquet(path).columns[0])
    return clone_tables(spark, {name: raw.table(name) for name in HOSPITAL_TABLES}, ws)


def reload_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staged departments lookup (repeatable)."""
    configure(spark)
    ws = Workspace.fresh(spark, "staging")
    departments = read_table(spark, source_dir, "departments")
    reload_table(spark, departments, ws.table("departments"))
    return reload_table(spark, departments, ws.table("departments"))


KEY_CLEAN_PATIENTS_SQL = """
SELECT * FROM patients
WHERE (SELECT count(patient_id) = count(*) AND count(DISTINCT patient_id) = count(*) FROM patients)
"""

FIRST_PATIENTS_SQL = "SELECT * FROM patients WHERE patient_id IS NOT NULL ORDER BY patient_id LIMIT 100000"

DISTINCT_PATIENT_IDS_SQL = "SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL"

ENCOUNTERS_SINCE_2010_SQL = "SELECT * FROM encounters WHERE admit_date >= TIMESTAMP '2010-01-01'"

DEPARTMENTS_SQL = "SELECT * FROM departments"

CLONED_TABLES_SQL = """
WITH keys(t, k, v) AS (
  SELECT 'patients', 'patient_id', patient_id FROM patients
  UNION ALL SELECT 'encounters', 'encounter_id', encounter_id FROM encounters
  UNION ALL SELECT 'diseases', 'disease_id', disease_id FROM diseases
  UNION ALL SELECT 'medications', 'medication_id', medication_id FROM medications
  UNION ALL SELECT 'departments', 'department_id', department_id FROM departments
  UNION ALL SELECT 'providers', 'provider_id', provider_id FROM providers
  UNION ALL SELECT 'disease_types', 'disease_type_id', disease_type_id FROM disease_types
  UNION ALL SELECT 'medication_types', 'medication_type_id', medication_type_id FROM medication_types
), counts AS (SELECT t, k, v, count(*) AS n FROM keys GROUP BY ALL),
report AS (SELECT t, k, sum(n) AS total, coalesce(sum(n) FILTER (v IS NULL), 0) AS nulls, count(*) FILTER (v IS NOT NULL AND n > 1) AS repeated
           FROM counts GROUP BY t, k)
SELECT t, k, CAST(total AS BIGINT), CAST(nulls AS BIGINT), CAST(repeated AS BIGINT),
       CAST(CASE WHEN nulls = 0 AND repeated = 0 THEN total ELSE 0 END AS BIGINT)
FROM report
"""
