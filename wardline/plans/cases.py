"""New cases and weekly pace from the cumulative county case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.plans.loads import CASES_FIELDS
from wardline.sources.delimited import parse_typed
from wardline.sources.landing import landed_files, with_text

COUNTY = ("county", "state", "fips")


def new_cases(counts: DataFrame) -> DataFrame:
    """Changes of each county's cumulative ``cases`` between its dates.

    ``counts`` has date, the county columns, cases, and ``delivered``, which
    sorts later deliveries higher: of several counts for one date the last
    delivered holds, then the highest.  Missing dates get no row, and
    corrections downward give negative new cases.  ``weekly_pace`` is the daily
    change since the latest date at least seven days earlier.
    """
    final = (
        counts.where(F.col("date").isNotNull() & F.col("cases").isNotNull())
        .groupBy("date", *COUNTY)
        .agg(F.max(F.struct("delivered", "cases"))["cases"].alias("cases"))
        .withColumn("day", F.unix_date("date"))
    )
    in_order = Window.partitionBy(*COUNTY).orderBy("day")
    week_before = in_order.rangeBetween(Window.unboundedPreceding, -7)
    compared = final.select(
        "*",
        F.lag("day").over(in_order).alias("last_day"),
        F.lag("cases").over(in_order).alias("last_cases"),
        F.last(F.struct("day", "cases")).over(week_before).alias("week"),
    )
    cases = F.col("cases").cast("bigint")
    return compared.select(
        "date",
        *COUNTY,
        "cases",
        (F.col("day") - F.col("last_day")).alias("days"),
        (cases - F.coalesce("last_cases", F.lit(0))).alias("new_cases"),
        ((cases - F.col("week.cases")) / (F.col("day") - F.col("week.day"))).alias("weekly_pace"),
    )


def county_new_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """New cases and weekly pace of every county from the delivered case files."""
    files = with_text(landed_files(spark, source_dir, "cases_csv"))
    # The order of delivery takes the place of the path, which tells a row's file.
    delivered = files.select(F.struct("received_at", "file_id").alias("source_path"), "text")
    rows, _ = parse_typed(delivered, CASES_FIELDS, ",")
    return new_cases(rows.withColumnRenamed("source_path", "delivered"))
