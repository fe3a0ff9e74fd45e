"""Reducing a feed of re-sent rows to the current row per key.

The current row is chosen with one ``min`` over a struct whose first field
orders versions newest first and whose following fields break ties.  ``min``
is aggregated map-side before the shuffle, so a key with very many versions
costs no more than a few partial rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import broadcast_if_small


def _newest_first(df: DataFrame, version: str) -> Column:
    """A value that sorts ascending when ``version`` sorts descending."""
    kind = df.schema[version].dataType.typeName()
    v = F.col(version)
    if kind == "timestamp_ntz":
        return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), v)
    if kind == "timestamp":
        return -F.unix_micros(v)
    if kind == "date":
        return -F.unix_date(v)
    return -v


def latest_per_key(
    df: DataFrame,
    key: str,
    version: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One row per non-null ``key``: the row with the latest ``version``.

    Among rows tied on the version, the one that sorts first on ``tie_break``
    (each ascending, nulls first) wins, then the remaining columns decide, so
    the choice is deterministic.  Columns and their order are unchanged.
    """
    rest = [c for c in df.columns if c not in (key, version, *tie_break)]
    order_fields = [
        F.when(F.col(version).isNull(), F.lit(1)).otherwise(F.lit(0)).alias("__v_null"),
        _newest_first(df, version).alias("__v"),
        *[F.col(c).alias(f"__t{i}") for i, c in enumerate(tie_break)],
        *[F.col(c).alias(f"__r{i}") for i, c in enumerate(rest)],
        F.col(version).alias("__version"),
    ]
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*order_fields)).alias("__best"))
    )
    source = {version: "__version"}
    source.update({c: f"__t{i}" for i, c in enumerate(tie_break)})
    source.update({c: f"__r{i}" for i, c in enumerate(rest)})
    return best.select(*[F.col(key) if c == key else F.col("__best")[source[c]].alias(c) for c in df.columns])


def merge_latest(stored: DataFrame, batch: DataFrame, key: str, version: str) -> DataFrame:
    """The stored current rows after applying a batch: per key, the latest version wins.

    Only keys present in the batch can change.  The batch is first reduced to
    its latest row per key; stored rows of untouched keys pass through an
    anti join and the touched keys are decided between at most two rows each.
    Re-applying the same batch gives the same result.  ``batch`` is read more
    than once, so pass a materialized batch (a table, files or a checkpoint).
    """
    newest = latest_per_key(batch, key, version)
    # A batch is usually small next to the stored table: broadcast its keys
    # (after counting them) so the stored rows are filtered where they lie.
    touched_keys = broadcast_if_small(newest.select(key))
    untouched = stored.join(touched_keys, key, "left_anti")
    contenders = stored.join(touched_keys, key, "left_semi").unionByName(newest)
    decided = latest_per_key(contenders, key, version)
    return untouched.unionByName(decided.select(*stored.columns))
