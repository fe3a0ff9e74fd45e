"""Key validation: primary keys (null or repeated values) and references (orphans).

Parquet tables cannot enforce keys, so these checks run as jobs before or
after a load and return the offending keys as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import BROADCAST_ROWS, anti_join


class KeyViolation(ValueError):
    """Raised by strict checks when a key constraint does not hold."""


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys held by two or more rows, and the null key if any row lacks one.

    Columns: table_name, key_value (decimal text, null for the null key),
    row_count, distinct_rows (different whole rows with that key; 1 means
    exact copies only) and problem ('duplicate' or 'null').

    Keys are counted first from the key column alone.  Whole rows are then
    compared only for the offending keys: when those are few (counted), they
    are broadcast and only their rows are shuffled; otherwise every whole row
    is counted once.  Both counts aggregate map-side, so a key held by a huge
    number of rows never gathers them in one task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    offenders = per_key.where(F.col(key).isNull() | (F.col("row_count") >= 2))
    repeated = offenders.where(F.col(key).isNotNull()).select(key)
    if repeated.count() <= BROADCAST_ROWS:
        suspect = df.where(F.col(key).isNull()).unionByName(df.join(F.broadcast(repeated), key, "left_semi"))
    else:
        suspect = df
    whole_rows = suspect.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_row_key = whole_rows.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    joined = offenders.join(per_row_key, offenders[key].eqNullSafe(per_row_key[key]), "inner").select(
        offenders[key].alias(key), "row_count", "distinct_rows"
    )
    return joined.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("decimal(38,0)").cast("string").alias("key_value"),
        "row_count",
        "distinct_rows",
        F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
    )


def require_key(df: DataFrame, key: str, table_name: str) -> None:
    """Raise :class:`KeyViolation` when ``key`` is null or repeated in ``df``."""
    require_none(key_violations(df, key, table_name), f"{table_name}: key {key}")


def require_none(violations: DataFrame, what: str) -> None:
    """Raise :class:`KeyViolation` with a few examples when there are any ``violations``."""
    found = violations.limit(5).collect()
    if found:
        sample = ", ".join(f"{r['key_value']} ({r['problem']}, {r['row_count']} rows)" for r in found)
        raise KeyViolation(f"{what} violated, e.g. {sample}")


def orphan_references(
    child: DataFrame,
    child_table: str,
    child_key: str,
    ref: str,
    parent: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Distinct (child_key, ref) pairs whose non-null ``ref`` matches no parent key.

    Columns: child_table, child_key, ref_value, rows (child rows with that id
    and reference).  Child rows are counted per pair before the join; the join
    routes hot reference values around the shuffle.
    """
    pairs = (
        child.where(F.col(ref).isNotNull())
        .groupBy(F.col(child_key).alias("child_key"), F.col(ref).alias("__ref"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    parent_keys = parent.select(F.col(parent_key).alias("__ref"))
    missing = anti_join(pairs, parent_keys, "__ref")
    return missing.select(
        F.lit(child_table).alias("child_table"),
        F.col("child_key").cast("bigint").alias("child_key"),
        F.col("__ref").cast("bigint").alias("ref_value"),
        "rows",
    )
