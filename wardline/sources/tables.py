"""Reading the Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The hospital tables, in the order reports list them.
HOSPITAL_TABLES = (
    "patients",
    "encounters",
    "diseases",
    "medications",
    "departments",
    "providers",
    "disease_types",
    "medication_types",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))
