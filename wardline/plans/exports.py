"""Exports of patients and of the 2014 cohort as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import wide
from wardline.session import Workspace, configure
from wardline.sinks.delimited import export_delimited
from wardline.sources.tables import read_table


def _patients(spark: SparkSession, source_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, source_dir, "patients")


def patients_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """All patients, all columns, as comma-separated text with a header."""
    ws = Workspace.fresh(spark, "export")
    return export_delimited(_patients(spark, source_dir), ws.folder("patients_csv"), ",")


def patients_tsv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """All patients, all columns, as tab-separated text with a header."""
    ws = Workspace.fresh(spark, "export")
    return export_delimited(_patients(spark, source_dir), ws.folder("patients_tsv"), "\t")


def patients_column_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """patient_id, gender and race of every patient as comma-separated text."""
    ws = Workspace.fresh(spark, "export")
    cols = _patients(spark, source_dir).select("patient_id", "gender", "race")
    return export_delimited(cols, ws.folder("patients_columns_csv"), ",")


def female_patients_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose gender is exactly 'F', all columns, as tab-separated text."""
    ws = Workspace.fresh(spark, "export")
    female = _patients(spark, source_dir).where(F.col("gender") == F.lit("F"))
    return export_delimited(female, ws.folder("female_patients_tsv"), "\t")


def cohort_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2014 male cohort of wide rows as tab-separated text (file order is not kept)."""
    configure(spark)
    patients = read_table(spark, source_dir, "patients")
    encounters = read_table(spark, source_dir, "encounters")
    on_patients, on_encounters = wide.cohort_filters("M", wide.COHORT_FIRST_DAY, wide.COHORT_LAST_DAY)
    cohort = wide.wide_rows(patients.where(on_patients), encounters.where(on_encounters), how="inner")
    ws = Workspace.fresh(spark, "export")
    return export_delimited(cohort, ws.folder("cohort_2014_tsv"), "\t")


PATIENTS_SQL = "SELECT * FROM patients"
PATIENT_COLUMNS_SQL = "SELECT patient_id, gender, race FROM patients"
FEMALE_PATIENTS_SQL = "SELECT * FROM patients WHERE gender = 'F'"
