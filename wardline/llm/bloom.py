"""Blocked Bloom filters: pass over rows that certainly aren't in a long list, without shuffling them.

Each key sets one bit in each of the eight words of a single block, so a lookup touches one
cache line.  A filter never outgrows `max_bytes`: a list too long for it only lets more
rows through, which an exact join then sorts out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import BROADCAST_ROWS, anti_join
from wardline.session import stored

WORDS = 8
BITS_PER_KEY = 12
# Columns that rows have while they are tested.
ADDED = ["__key", "__block", "__words"]


def filter_blocks(keys: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """The filter over column `key` (long hashes) as rows (block, w0 to w7), and the number of blocks there may be."""
    count = keys.count()
    blocks = int(max(1, min(max_bytes // (4 * WORDS), count * BITS_PER_KEY // (32 * WORDS) + 1)))
    bits = [F.expr(f"bit_or(shiftleft(1L, int(shiftright(key, {5 * k}) & 31)))").alias(f"w{k}") for k in range(WORDS)]
    return keys.groupBy(F.expr(f"pmod(shiftright(key, 40), {blocks})").alias("block")).agg(*bits), blocks


def bloom_filter(keys: DataFrame, max_bytes: int = 64 << 20) -> np.ndarray:
    """Filter over column `key` (long hashes): an array of (blocks, 8) 32-bit words."""
    found, blocks = filter_blocks(keys, max_bytes)
    table = np.zeros((blocks, WORDS), np.uint32)
    rows = found.toPandas()
    table[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.uint32)
    return table


def in_filter(keys: DataFrame, max_bytes: int = 64 << 20):
    """A function of a column of hashes: whether each may be in column `key` of `keys`; false is certain."""
    shared = keys.sparkSession.sparkContext.broadcast(bloom_filter(keys, max_bytes))
    shifts = 5 * np.arange(WORDS)

    @F.pandas_udf("boolean")
    def hit(key: pd.Series) -> pd.Series:
        key = key.to_numpy(np.int64)
        block = shared.value[(key >> 40) % len(shared.value)]
        return pd.Series(((block >> ((key[:, None] >> shifts) & 31).astype(np.uint32)) & 1).all(axis=1))

    return hit


def _tested(rows: DataFrame, keys: DataFrame, key: str, max_bytes: int) -> tuple[DataFrame, Column]:
    """`rows` with three more columns, and a condition on them: whether `key` may be in that column of `keys`.

    The filter is a broadcast table of at most `max_bytes` / 32 blocks, so rows are
    tested without leaving the JVM.
    """
    found, blocks = filter_blocks(keys.select(F.xxhash64(key).alias("key")), max_bytes)
    words = found.select(F.col("block").alias("__block"), F.struct(*[f"w{k}" for k in range(WORDS)]).alias("__words"))
    tested = rows.withColumn("__key", F.xxhash64(key)).withColumn("__block", F.expr(f"pmod(shiftright(__key, 40), {blocks})"))
    tested = tested.join(F.broadcast(words), "__block", "left")
    bits = [f"(shiftright(__words.w{k}, int(shiftright(__key, {5 * k}) & 31)) & 1) = 1" for k in range(WORDS)]
    return tested, F.expr(f"coalesce({' AND '.join(bits)}, false)")


def possibly_with_keys(rows: DataFrame, keys: DataFrame, key: str, max_bytes: int = 16 << 20) -> DataFrame:
    """The rows whose `key` is in that column of `keys`, and a few more; none is shuffled.  `keys` is read twice."""
    tested, hit = _tested(rows, keys, key, max_bytes)
    return tested.where(hit).drop(*ADDED)


def without_keys(rows: DataFrame, unwanted: DataFrame, key: str, max_bytes: int = 16 << 20) -> DataFrame:
    """The rows whose `key` isn't in that column of `unwanted`.

    Keys that pass the filter though they aren't unwanted are few.  They are found first, by
    `key` alone, and broadcast, so whole rows stay where they are.  Only if they are too many for that
    are the rows that pass the filter shuffled.  `rows` is read twice, so it should be a stored table.
    """
    unwanted = stored(unwanted.select(key).where(F.col(key).isNotNull()).distinct())
    tested, hit = _tested(rows, unwanted, key, max_bytes)
    hit &= F.col(key).isNotNull()
    spared = stored(anti_join(tested.where(hit).select(key), unwanted, key).distinct())
    if spared.count() > BROADCAST_ROWS:
        return tested.where(~hit).drop(*ADDED).unionByName(anti_join(tested.where(hit).drop(*ADDED), unwanted, key))
    spared = spared.select(F.col(key).alias("__spared"))
    kept = tested.join(F.broadcast(spared), F.col(key) == F.col("__spared"), "left")
    return kept.where(~hit | F.col("__spared").isNotNull()).drop(*ADDED, "__spared")
