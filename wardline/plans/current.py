"""Current versions of re-sent rows, merges of new batches, and serial row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.sequence import sequential_ids
from wardline.operators.versions import latest_per_key
from wardline.session import configure
from wardline.sinks.tables import replace_table
from wardline.sources.tables import read_table
from wardline.streaming.encounters import merge_batch

COMPARED_COLUMNS = (
    "patient_id", "admit_date", "discharge_date", "department_id", "provider_id", "age",
    "bp_systolic", "bp_diastolic", "temperature", "pulse", "height", "weight",
)
PATIENT_TIE_BREAK = ("mrn", "gender", "race", "birth_date", "zip_code")


def current_encounters(encounters: DataFrame) -> DataFrame:
    """One row per encounter_id: the most recently loaded version."""
    return latest_per_key(encounters, "encounter_id", "loaded_at")


def current_patients(patients: DataFrame) -> DataFrame:
    """One row per patient_id: the latest update, ties settled on the demographic columns."""
    return latest_per_key(patients, "patient_id", "updated_at", PATIENT_TIE_BREAK)


def version_history(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Every version of each ``key`` with its number, the end of its validity and what changed.

    Rows equal in ``key`` and ``version`` are copies.  A version is valid up to
    ``valid_to``, exclusive: the key's next version, null for the newest.
    ``changed_columns`` names the columns that differ from the previous version
    (nulls equal each other); it is null for the first one.
    """
    # Dealt by key, so that dropping copies and the window share one shuffle.
    versions = rows.repartition(key).dropDuplicates([key, version])
    in_order = Window.partitionBy(key).orderBy(version)
    compared = [c for c in rows.columns if c not in (key, version)]
    before = F.lag(F.struct(*compared)).over(in_order)
    numbered = versions.select(
        "*",
        F.row_number().over(in_order).alias("version"),
        F.lead(version).over(in_order).alias("valid_to"),
        before.alias("__before"),
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("__before")[c]), F.lit(c)) for c in compared])
    )
    return numbered.select(
        *rows.columns, "version", "valid_to", F.when(F.col("version") > 1, changed).alias("changed_columns")
    )


def store_current_encounters(encounters: DataFrame, table: str) -> DataFrame:
    """Store the current version of every encounter, partitioned by admit year."""
    current = current_encounters(encounters).withColumn("admit_year", F.year("admit_date"))
    return replace_table(current, table, partition_by=["admit_year"])


def upsert_encounters(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of encounter rows into the stored current-encounters ``table``.

    ``table`` is partitioned by admit year (see :func:`store_current_encounters`).
    The latest loaded_at wins per encounter; applying the same batch twice
    changes nothing, and a merge that stops leaves the table as it was.  Returns the encounter columns of the table after the merge.
    """
    merge_batch(spark, batch, table)
    return spark.table(table).drop("admit_year")


def number_encounters(encounters: DataFrame) -> DataFrame:
    """row_id 1, 2, 3 ... over all encounter rows in admission order (undated last)."""
    order = [F.col("admit_date").asc_nulls_last(), F.col("encounter_id").asc(), F.col("loaded_at").asc()]
    numbered = sequential_ids(encounters.select("encounter_id", "admit_date", "loaded_at"), order, "row_id")
    return numbered.select("row_id", "encounter_id", "admit_date", "loaded_at")


# --- jobs ------------------------------------------------------------------------


def encounter_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every encounter."""
    configure(spark)
    return current_encounters(read_table(spark, source_dir, "encounters"))


def patient_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every identified patient."""
    configure(spark)
    return current_patients(read_table(spark, source_dir, "patients"))


def encounter_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each encounter with its period of validity and changed columns."""
    configure(spark)
    return version_history(read_table(spark, source_dir, "encounters"), "encounter_id", "loaded_at")


def sequential_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free serial ids for all encounter rows in admission order."""
    configure(spark)
    return number_encounters(read_table(spark, source_dir, "encounters"))


CURRENT_ENCOUNTERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_at DESC) AS rn
  FROM encounters) WHERE rn = 1
"""

CURRENT_PATIENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC,
         mrn ASC NULLS FIRST, gender ASC NULLS FIRST, race ASC NULLS FIRST,
         birth_date ASC NULLS FIRST, zip_code ASC NULLS FIRST) AS rn
  FROM patients WHERE patient_id IS NOT NULL) WHERE rn = 1
"""

ENCOUNTER_SERIAL_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY admit_date ASC NULLS LAST, encounter_id, loaded_at) AS BIGINT) AS row_id,
       encounter_id, admit_date, loaded_at
FROM encounters
"""

ENCOUNTER_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT ON (encounter_id, loaded_at) * FROM encounters)
SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w > 1 THEN list_filter([
""" + ",\n".join(
    f"         CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in COMPARED_COLUMNS
) + """], lambda c: c IS NOT NULL) END AS changed_columns
FROM v WINDOW w AS (PARTITION BY encounter_id ORDER BY loaded_at)
"""
