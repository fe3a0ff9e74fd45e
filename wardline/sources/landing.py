"""Delivered files held as rows: one row per file with its bytes and encoding.

Decoding and line splitting are column expressions, so every file is handled
by the task that holds its row and files are processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import configure
from wardline.sources.tables import read_table

# Encodings a delivery may declare, with the charset name used to decode them.
ENCODINGS = {
    "utf-8": "UTF-8",
    "utf8": "UTF-8",
    "windows-1251": "windows-1251",
    "cp1251": "windows-1251",
    "windows-1252": "windows-1252",
    "latin-1": "ISO-8859-1",
    "iso-8859-1": "ISO-8859-1",
    "us-ascii": "US-ASCII",
}


def landed_files(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """Rows of ``landing_files`` of one kind (the filter reaches the scan)."""
    return read_table(spark, source_dir, "landing_files").where(F.col("kind") == F.lit(kind))


def decoded(content: Column, encoding: Column) -> Column:
    """File bytes decoded by their declared encoding; null for an unknown encoding."""
    enc = F.lower(F.trim(encoding))
    out = None
    for name, charset in ENCODINGS.items():
        branch = F.decode(content, charset)
        out = F.when(enc == F.lit(name), branch) if out is None else out.when(enc == F.lit(name), branch)
    return out


def with_text(files: DataFrame) -> DataFrame:
    """``source_path`` and decoded ``text`` of each file, plus its receipt time.

    Applies the session settings that legacy charsets need.
    """
    configure(files.sparkSession)
    return files.select(
        F.col("file_id"),
        F.col("path").alias("source_path"),
        F.col("received_at"),
        decoded(F.col("content"), F.col("encoding")).alias("text"),
    )


def text_lines(text: Column) -> Column:
    """Lines of a text split at line feeds; a final line feed adds no empty line."""
    return F.split(F.regexp_replace(text, r"\n\z", ""), "\n", -1)
