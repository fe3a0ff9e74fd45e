"""Updating a table's columns from a joined source of corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import broadcast_if_small
from wardline.operators.versions import latest_per_key


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    version: str,
) -> DataFrame:
    """Target rows with ``columns`` taken from the newest source row of the same key.

    The source is first reduced to one row per key (latest ``version``), so
    every target row matches at most once.  A match overwrites even with
    null; target rows without a match are unchanged.  Other columns and the
    column order are kept.
    """
    newest = latest_per_key(source.select(key, *[c for c in columns if c != key]), key, version)
    src = newest.select(
        F.col(key), F.lit(True).alias("__matched"), *[F.col(c).alias(f"__src_{c}") for c in columns if c != key]
    )
    # Corrections are usually few: broadcast them (after a count) so the
    # target is not shuffled; large sources fall back to a shuffle join.
    joined = target.join(broadcast_if_small(src), key, "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    return joined.select(
        *[
            F.when(matched, F.col(f"__src_{c}")).otherwise(F.col(c)).alias(c) if c in columns and c != key else F.col(c)
            for c in target.columns
        ]
    )
