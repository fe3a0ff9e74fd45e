"""Cleaning decoded survey numbers.

Survey transport files store every value as a double.  Whole-number columns
become nullable 64-bit integers (NaN to null, other values truncated toward
zero).  The fractional columns are cleaned in one of two ways: the standard
rule keeps only values above a tiny threshold and turns everything else,
missing and negative values included, into 0.0; the strict rule only replaces
the stray near-zero value that a decoded zero becomes, and keeps missing
values missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import Workspace, configure
from wardline.sinks.tables import drop_table, create_new_table
from wardline.sources.tables import read_table

# How a decoded zero reads back from a transport file (16 ** -65).
STRAY_ZERO = 5.397605346934028e-79
# Fractional values must exceed ten times that to be kept by the standard rule.
KEEP_ABOVE = 5.397605346934028e-78

# Columns of the decoded demographics survey, in file order.
SURVEY_COLUMNS = (
    "resp_id", "cycle", "interview_status", "sex", "age_years", "age_months", "ethnic_group",
    "ethnic_group_ext", "exam_period", "age_months_exam", "military_status", "birth_country",
    "citizenship", "years_in_country", "education_child", "education_adult", "marital_status",
    "pregnancy_status", "household_lang", "sp_interviewed", "sp_proxy", "sp_interpreter", "family_lang",
    "family_proxy", "family_interpreter", "mec_lang", "mec_proxy", "mec_interpreter", "household_size",
    "family_size", "children_under_5", "children_6_17", "adults_over_60", "ref_gender", "ref_age",
    "ref_birth_country", "ref_education", "ref_marital", "spouse_education", "interview_weight",
    "exam_weight", "pseudo_psu", "pseudo_stratum", "household_income", "family_income", "income_ratio",
)

# Fractional columns of the demographics survey (positions 40, 41 and 46).
FRACTIONAL_COLUMNS = ("interview_weight", "exam_weight", "income_ratio")


def to_nullable_long(c: Column) -> Column:
    """NaN and null become null; any other value is truncated toward zero."""
    return F.when(F.isnan(c) | c.isNull(), F.lit(None)).otherwise(c).cast("bigint")


def keep_above(c: Column, threshold: float = KEEP_ABOVE) -> Column:
    """Values above ``threshold`` are kept; all others, NaN and null included, become 0.0."""
    return F.when(~F.isnan(c) & (c > F.lit(threshold)), c).otherwise(F.lit(0.0))


def fix_stray_zero(c: Column) -> Column:
    """The stray near-zero value becomes 0.0, NaN becomes null, everything else is kept."""
    return (
        F.when(F.isnan(c), F.lit(None).cast("double"))
        .when(c == F.lit(STRAY_ZERO), F.lit(0.0))
        .otherwise(c)
    )


def clean_survey(df: DataFrame, fractional: Sequence[str] = FRACTIONAL_COLUMNS, strict: bool = False) -> DataFrame:
    """All columns except ``fractional`` become integers; ``fractional`` ones are cleaned.

    One projection: every column is converted by a built-in expression in the
    same pass, names and order unchanged.
    """
    frac = set(fractional)
    clean_fraction = fix_stray_zero if strict else keep_above
    return df.select(
        *[
            (clean_fraction(F.col(c)) if c in frac else to_nullable_long(F.col(c))).alias(c)
            for c in df.columns
        ]
    )


def replace_cleaned(spark: SparkSession, cleaned: DataFrame, target: str) -> DataFrame:
    """Drop ``target`` and write the cleaned rows as it again."""
    drop_table(spark, target)
    return create_new_table(cleaned, target)


def mean_by_group(survey: DataFrame, group: str, value: str, weight: str, stratum: str, unit: str) -> DataFrame:
    """Weighted mean of ``value`` per ``group`` with its design-based standard error.

    The sample is every row with a positive weight and a known stratum and
    unit.  A group's error comes from the spread, within each stratum, of the
    units' summed linearised values; units without members of the group count
    as zero, and a stratum with a single unit adds nothing.  After one pass over
    the sample, everything works on sums per unit and group.
    """
    w, y = F.col(weight), F.col(value)
    member = F.col(group).isNotNull() & y.isNotNull()
    per_unit = (
        survey.where((w > 0) & F.col(stratum).isNotNull() & F.col(unit).isNotNull())
        .groupBy(stratum, unit, F.when(member, F.col(group)).alias(group))
        .agg(F.count(F.lit(1)).alias("respondents"), F.sum(w).alias("w"), F.sum(w * y).alias("wy"))
    )
    units = per_unit.groupBy(stratum).agg(F.count_distinct(unit).alias("units"))
    members = per_unit.where(F.col(group).isNotNull())
    means = members.groupBy(group).agg(
        F.sum("respondents").alias("respondents"),
        F.sum("w").alias("population"),
        (F.sum("wy") / F.sum("w")).alias("mean_ratio"),
    )
    totals = members.join(means.select(group, "population", "mean_ratio"), group).select(
        group, stratum, ((F.col("wy") - F.col("mean_ratio") * F.col("w")) / F.col("population")).alias("z")
    )
    average = F.aggregate("z", F.lit(0.0), lambda a, z: a + z) / F.col("units")
    # A unit holds at most one total of a group, so the arrays are as long as a stratum has units.
    spread = (
        totals.groupBy(group, stratum)
        .agg(F.collect_list("z").alias("z"))
        .join(units, stratum)
        .select(group, "units", "z", average.alias("m"))
        .select(
            group,
            F.when(
                F.col("units") > 1,
                F.col("units") / (F.col("units") - 1)
                * (
                    F.aggregate("z", F.lit(0.0), lambda a, z: a + (z - F.col("m")) * (z - F.col("m")))
                    + (F.col("units") - F.size("z")) * F.col("m") * F.col("m")
                ),
            ).otherwise(F.lit(0.0)).alias("variance"),
        )
    )
    errors = spread.groupBy(group).agg(F.round(F.sqrt(F.sum("variance")), 6).alias("std_error"))
    return means.join(errors, group)


def clean_numeric_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned survey numbers (standard rule), stored in place of the previous table."""
    configure(spark)
    ws = Workspace.fresh(spark, "survey")
    return replace_cleaned(spark, clean_survey(read_table(spark, source_dir, "survey_demo")), ws.table("demo_j"))


def clean_numeric_survey_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned survey numbers (strict rule: only the stray zero changes, missing stays missing)."""
    configure(spark)
    return clean_survey(read_table(spark, source_dir, "survey_demo"), strict=True)


def survey_income_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The population's mean income ratio per ethnic group, with its standard error."""
    survey = clean_numeric_survey_strict(spark, source_dir)
    return mean_by_group(
        survey, "ethnic_group", "income_ratio", "interview_weight", "pseudo_stratum", "pseudo_psu"
    )


INCOME_ESTIMATES_SQL = """
WITH c AS (
  SELECT TRY_CAST(trunc(ethnic_group) AS BIGINT) AS g, TRY_CAST(trunc(pseudo_stratum) AS BIGINT) AS h,
         TRY_CAST(trunc(pseudo_psu) AS BIGINT) AS u,
         interview_weight AS w, CASE WHEN income_ratio = 5.397605346934028e-79 THEN 0 ELSE income_ratio END AS y
  FROM (SELECT ethnic_group, pseudo_stratum, pseudo_psu,  -- missing values are NaN, which file statistics leave out
               CAST(nullif(interview_weight::VARCHAR, 'nan') AS DOUBLE) AS interview_weight,
               CAST(nullif(income_ratio::VARCHAR, 'nan') AS DOUBLE) AS income_ratio
        FROM survey_demo)),
s AS (SELECT * FROM c WHERE w > 5.397605346934028e-79 AND h IS NOT NULL AND u IS NOT NULL),
m AS (SELECT g, count(*) AS n, sum(w) AS p, sum(w * y) / sum(w) AS r
      FROM s WHERE g IS NOT NULL AND y IS NOT NULL GROUP BY g),
t AS (SELECT m.g, h, u, sum(CASE WHEN s.g = m.g AND y IS NOT NULL THEN w * (y - r) / p ELSE 0 END) AS z
      FROM s, m GROUP BY ALL),
v AS (SELECT g, h, CASE WHEN count(*) = 1 THEN 0 ELSE count(*) * var_samp(z) END AS v FROM t GROUP BY ALL)
SELECT g, n, p, r, round(sqrt((SELECT sum(v) FROM v WHERE v.g = m.g)), 6) FROM m
"""
