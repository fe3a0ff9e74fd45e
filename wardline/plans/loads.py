"""Loading delivered case-count CSV and illness-surveillance TSV files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.session import Workspace, configure
from wardline.sinks.tables import replace_table
from wardline.sources.delimited import (
    Field,
    apply_types,
    header_names,
    infer_types,
    parse_strings,
    split_by_layout,
    parse_typed,
)
from wardline.sources.landing import landed_files, with_text

# Declared layout of the daily county case files.
CASES_FIELDS = [
    Field("date", "date", "yyyy-MM-dd"),
    Field("county", "text"),
    Field("state", "text"),
    Field("fips", "text"),
    Field("cases", "int"),
    Field("deaths", "int"),
]

# Declared layout of the weekly surveillance files; dates are month/day/year.
ILI_FIELDS = [
    Field("region", "text"),
    Field("week", "text"),
    Field("week_end_date", "date", "M/d/yyyy"),
    Field("cli", "double"),
    Field("ili", "double"),
]


def load_typed(files: DataFrame, fields: list[Field], sep: str, table: str, rejected_table: str) -> DataFrame:
    """Parse, validate and store delivered files; rejected file paths go to ``rejected_table``.

    ``files`` has ``source_path`` and decoded ``text``.  Returns the stored
    rows read back.
    """
    rows, rejected = parse_typed(files, fields, sep)
    replace_table(rejected, rejected_table)
    return replace_table(rows, table)


def load_inferred(
    files: DataFrame, sep: str, table: str, month_first_dates: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load delivered files with column types inferred from all their values.

    Returns ``(report, stored)``: the report has one row per column with its
    position, name and inferred type; ``stored`` is the written table.  Files
    with another header or a record of another width load nothing; their paths
    go to the table of the same name with ``_rejected`` appended.
    """
    names = header_names(files, sep)
    files, rejected = split_by_layout(files, names, sep)
    replace_table(rejected, f"{table[:-1]}_rejected`" if table.endswith("`") else f"{table}_rejected")
    text_rows = parse_strings(files, names, sep)
    types = infer_types(text_rows, names, month_first_dates)
    stored = replace_table(apply_types(text_rows, types, month_first_dates), table)
    spark = files.sparkSession
    report = spark.createDataFrame(
        [(i + 1, name, kind) for i, (name, kind) in enumerate(types)],
        "position int, column_name string, inferred_type string",
    )
    return report, stored


def _files(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    configure(spark)
    return with_text(landed_files(spark, source_dir, kind))


def county_cases_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed county case counts from the delivered CSV files; bad files are rejected whole."""
    ws = Workspace.fresh(spark, "cases")
    return load_typed(
        _files(spark, source_dir, "cases_csv"), CASES_FIELDS, ",", ws.table("nyt_covid"), ws.table("rejected_files")
    )


def ili_weekly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed weekly surveillance rows from the delivered TSV files (month-first dates)."""
    ws = Workspace.fresh(spark, "ili")
    return load_typed(
        _files(spark, source_dir, "ili_tsv"), ILI_FIELDS, "\t", ws.table("ncd_cli_ili"), ws.table("rejected_files")
    )


def county_cases_inferred_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred column types of the case files; the table is stored with those types."""
    ws = Workspace.fresh(spark, "cases")
    report, _ = load_inferred(_files(spark, source_dir, "cases_csv"), ",", ws.table("nyt_covid_inferred"))
    return report


def ili_inferred_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred column types of the surveillance files, month-first dates recognised."""
    ws = Workspace.fresh(spark, "ili")
    report, _ = load_inferred(
        _files(spark, source_dir, "ili_tsv"), "\t", ws.table("ncd_cli_ili_inferred"), month_first_dates=True
    )
    return report
