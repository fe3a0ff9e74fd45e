"""Consistent subsets of the hospital tables and quarantine of unlinkable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.temporal import timestamp_from_year
from wardline.operators.skew import anti_join, semi_join
from wardline.session import Workspace, configure
from wardline.sinks.tables import replace_table
from wardline.sources.tables import HOSPITAL_TABLES, read_table

SUBSET_FROM_YEAR = 2010


def admitted_since(encounters: DataFrame, year: int) -> DataFrame:
    """Encounters whose admit date falls in ``year`` or later (undated ones excluded)."""
    return encounters.where(timestamp_from_year(F.col("admit_date"), year))


def linked_patients(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Patients rows whose patient_id is referenced by at least one encounter (repeats kept)."""
    return semi_join(patients, encounters.select("patient_id"), "patient_id")


def write_consistent_subset(
    patients: DataFrame, encounters: DataFrame, year: int, patients_table: str, encounters_table: str
) -> DataFrame:
    """Store encounters admitted since ``year`` and the patients they refer to.

    Both subsets keep the source layouts.  Returns the stored patient subset.
    """
    kept = replace_table(admitted_since(encounters, year), encounters_table)
    return replace_table(linked_patients(patients, kept), patients_table)


def write_subset_of_all(tables: dict[str, DataFrame], year: int, ws: Workspace) -> DataFrame:
    """Cut all eight hospital tables to the encounters admitted since ``year``.

    Children keep rows of kept encounters; lookups keep rows referenced by a
    kept row.  Each subset is stored under its source name and the result has
    one row per table with the number of rows written.
    """
    enc = replace_table(admitted_since(tables["encounters"], year), ws.table("encounters"))
    out = {"encounters": enc}
    out["patients"] = replace_table(linked_patients(tables["patients"], enc), ws.table("patients"))
    enc_ids = enc.select("encounter_id")
    out["diseases"] = replace_table(semi_join(tables["diseases"], enc_ids, "encounter_id"), ws.table("diseases"))
    out["medications"] = replace_table(
        semi_join(tables["medications"], enc_ids, "encounter_id"), ws.table("medications")
    )
    lookups = {
        "departments": ("department_id", enc),
        "providers": ("provider_id", enc),
        "disease_types": ("disease_type_id", out["diseases"]),
        "medication_types": ("medication_type_id", out["medications"]),
    }
    for name, (key, referrer) in lookups.items():
        # The referenced ids are few (lookups are small); distinct runs map-side.
        used = referrer.select(key).where(F.col(key).isNotNull()).distinct()
        out[name] = replace_table(tables[name].join(used, key, "left_semi"), ws.table(name))
    counts = [
        out[name].agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in HOSPITAL_TABLES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def quarantine_orphans(
    encounters: DataFrame, patients: DataFrame, clean_table: str, quarantine_table: str
) -> DataFrame:
    """Split encounters into linkable rows and quarantined ones, with the reason.

    A row is quarantined when its patient_id is null ('null_patient') or
    matches no patients row ('unknown_patient').  The clean rows are stored
    unchanged; the quarantine rows (encounter_id, patient_id, loaded_at,
    reason) are stored and returned.
    """
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull())
    with_ref = encounters.where(F.col("patient_id").isNotNull())
    replace_table(semi_join(with_ref, known, "patient_id"), clean_table)
    no_ref = encounters.where(F.col("patient_id").isNull()).select(
        "encounter_id", "patient_id", "loaded_at", F.lit("null_patient").alias("reason")
    )
    unknown = anti_join(with_ref, known, "patient_id").select(
        "encounter_id", "patient_id", "loaded_at", F.lit("unknown_patient").alias("reason")
    )
    return replace_table(no_ref.unionByName(unknown), quarantine_table)


# --- jobs ------------------------------------------------------------------------


def consistent_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters admitted since 2010 and the patients they refer to; returns the patients."""
    configure(spark)
    ws = Workspace.fresh(spark, "subset")
    return write_consistent_subset(
        read_table(spark, source_dir, "patients"),
        read_table(spark, source_dir, "encounters"),
        SUBSET_FROM_YEAR,
        ws.table("patients"),
        ws.table("encounters"),
    )


def consistent_subset_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight hospital tables cut to encounters admitted since 2010, with row counts."""
    configure(spark)
    tables = {name: read_table(spark, source_dir, name) for name in HOSPITAL_TABLES}
    return write_subset_of_all(tables, SUBSET_FROM_YEAR, Workspace.fresh(spark, "subset"))


def orphan_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters that cannot be linked to a patient, with the reason."""
    configure(spark)
    ws = Workspace.fresh(spark, "quarantine")
    return quarantine_orphans(
        read_table(spark, source_dir, "encounters"),
        read_table(spark, source_dir, "patients"),
        ws.table("encounters_clean"),
        ws.table("encounters_quarantine"),
    )


LINKED_PATIENTS_SQL = """
SELECT * FROM patients
WHERE patient_id IN (SELECT patient_id FROM encounters WHERE admit_date >= TIMESTAMP '2010-01-01')
"""

SUBSET_COUNTS_SQL = """
WITH e AS (SELECT * FROM encounters WHERE admit_date >= TIMESTAMP '2010-01-01'),
     d AS (SELECT * FROM diseases WHERE encounter_id IN (SELECT encounter_id FROM e)),
     m AS (SELECT * FROM medications WHERE encounter_id IN (SELECT encounter_id FROM e))
SELECT 'patients' AS table_name,
       CAST((SELECT count(*) FROM patients WHERE patient_id IN (SELECT patient_id FROM e)) AS BIGINT) AS rows
UNION ALL SELECT 'encounters', CAST((SELECT count(*) FROM e) AS BIGINT)
UNION ALL SELECT 'diseases', CAST((SELECT count(*) FROM d) AS BIGINT)
UNION ALL SELECT 'medications', CAST((SELECT count(*) FROM m) AS BIGINT)
UNION ALL SELECT 'departments', CAST((SELECT count(*) FROM departments WHERE department_id IN (SELECT department_id FROM e)) AS BIGINT)
UNION ALL SELECT 'providers', CAST((SELECT count(*) FROM providers WHERE provider_id IN (SELECT provider_id FROM e)) AS BIGINT)
UNION ALL SELECT 'disease_types', CAST((SELECT count(*) FROM disease_types WHERE disease_type_id IN (SELECT disease_type_id FROM d)) AS BIGINT)
UNION ALL SELECT 'medication_types', CAST((SELECT count(*) FROM medication_types WHERE medication_type_id IN (SELECT medication_type_id FROM m)) AS BIGINT)
"""

ORPHAN_ENCOUNTERS_SQL = """
SELECT encounter_id, patient_id, loaded_at,
       CASE WHEN patient_id IS NULL THEN 'null_patient' ELSE 'unknown_patient' END AS reason
FROM encounters e
WHERE patient_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id)
"""
