"""Split a corpus into shards of near-equal bytes with a k-d tree.

The tree splits all rows at the weighted median of their widest dimension, then both
halves at theirs, until a leaf holds no more than the wanted bytes.  A row's position in
a dimension is one long: its value scaled to 21 bits, then 21 bits of its id's hash, so
that equal values, even a third of all rows, can be split anywhere.  Medians are found
by summing bytes over 2**14 ranges of positions, three times, each time within the range
that holds the median; those sums are all that leaves the tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.numbering import number_within
from wardline.session import shared_dir

DIGIT, DIGITS = 14, 3
HALF = DIGIT * DIGITS // 2


@dataclass
class Leaf:
    """A region of the tree: bounds as a list of (dimension, from, to) and the shards it is to hold."""

    bounds: list[tuple[str, int, int]]
    shards: int

    def holds(self) -> Column:
        inside = F.lit(True)
        for name, low, high in self.bounds:
            inside &= (F.col(name) >= low) & (F.col(name) < high)
        return inside


def _leaf_of(leaves: list[Leaf]) -> Column:
    cases = F.when(leaves[0].holds(), 0)
    for k, leaf in enumerate(leaves[1:], 1):
        cases = cases.when(leaf.holds(), k)
    return cases


def _positions(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Replace each dimension by its rows' positions; null counts as the smallest value."""
    bounds = rows.agg(*(f(F.col(d).cast("double")).alias(f"{n}_{d}") for d in dimensions for n, f in (("low", F.min), ("high", F.max)))).first()
    for d in dimensions:
        low, high = bounds[f"low_{d}"] or 0.0, bounds[f"high_{d}"] or 0.0
        scale = ((1 << HALF) - 1) / (high - low) if high > low else 0.0
        value = F.coalesce(((F.col(d).cast("double") - low) * scale).cast("long"), F.lit(0))
        tie = F.shiftrightunsigned(F.xxhash64("id", F.lit(d)), 64 - HALF)
        rows = rows.withColumn(d, F.shiftleft(value, HALF) + tie)
    return rows.checkpoint()


def _split(rows: DataFrame, leaves: list[Leaf], dimensions: list[str]) -> list[Leaf]:
    """Split every leaf that is to hold several shards."""
    open_leaves = [x for x in leaves if x.shards > 1]
    rows = rows.withColumn("leaf", _leaf_of(open_leaves)).where("leaf IS NOT NULL")
    # Width: the spread of the bytes along a dimension, in units of the whole table's range.
    spread = {r["leaf"]: r for r in rows.groupBy("leaf").agg(F.sum("size").alias("bytes"), *(F.stddev_pop(F.shiftright(d, HALF)).alias(d) for d in dimensions)).collect()}
    plan = []
    for k, leaf in enumerate(open_leaves):
        widest = max(dimensions, key=lambda d: spread[k][d]) if k in spread else dimensions[0]
        total = spread[k]["bytes"] if k in spread else 0
        plan.append([widest, 0, total * (leaf.shards // 2) / leaf.shards])
    for digit in range(DIGITS):
        width = DIGIT * (DIGITS - 1 - digit)
        position, low = F.lit(None).cast("long"), F.lit(None).cast("long")
        for k, (widest, start, _) in enumerate(plan):
            position = F.when(F.col("leaf") == k, F.col(widest)).otherwise(position)
            low = F.when(F.col("leaf") == k, F.lit(start)).otherwise(low)
        step = F.shiftright(position - low, width)
        sums = rows.select("leaf", "size", step.alias("step")).where(F.col("step").between(0, (1 << DIGIT) - 1)).groupBy("leaf", "step").agg(F.sum("size").alias("bytes"))
        goals = rows.sparkSession.createDataFrame([(k, float(goal)) for k, (_, _, goal) in enumerate(plan)], "leaf int, goal double")
        upto = F.expr("sum(bytes) OVER (PARTITION BY leaf ORDER BY step)")
        reached = sums.withColumn("upto", upto).join(F.broadcast(goals), "leaf").where("upto >= goal").groupBy("leaf").agg(F.min(F.struct("step", F.col("upto") - F.col("bytes"))).alias("x"))
        for r in reached.collect():
            entry = plan[r["leaf"]]
            entry[1] += r["x"][0] << width
            entry[2] -= r["x"][1]
    out = [x for x in leaves if x.shards == 1]
    for leaf, (widest, cut, _) in zip(open_leaves, plan):
        out.append(Leaf([*leaf.bounds, (widest, 0, cut)], leaf.shards // 2))
        out.append(Leaf([*leaf.bounds, (widest, cut, 1 << 62)], leaf.shards - leaf.shards // 2))
    return out


def kd_tree_shards(rows: DataFrame, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Add column shard (int, from 0) to `rows` (id, size and numeric `dimensions`).

    Give the number of `shards`, or `target_bytes`, the most that a shard should hold.
    Shards hold near-equal bytes: they differ by about one row's size for each level of
    the tree.  A row's shard depends on its id, size and dimensions only, so rows that
    repeat an id with equal values stay together.  Null dimensions count as smallest.
    """
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    scaled = [f"_{d}" for d in dimensions]
    shared_dir(rows.sparkSession)
    placed = _positions(rows.select("*", *(F.col(d).alias(s) for d, s in zip(dimensions, scaled))), scaled)
    leaves = [Leaf([], shards)]
    while any(x.shards > 1 for x in leaves):
        leaves = _split(placed, leaves, scaled)
    return placed.withColumn("shard", _leaf_of(leaves).cast("int")).drop(*scaled)


def sharded_corpus(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, split by length, source and language."""
    shared_dir(spark)
    text = F.col("text").cast("binary")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        F.col("doc_id").alias("id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.log1p(F.coalesce(F.octet_length("text"), F.lit(0))).alias("log_length"),
        F.pmod(F.xxhash64("source"), F.lit(1024)).alias("source_code"),
        F.pmod(F.xxhash64("lang"), F.lit(1024)).alias("lang_code"),
    )
    placed = kd_tree_shards(documents.checkpoint(), ["log_length", "source_code", "lang_code"], shards=shards)
    numbered = number_within(placed, "shard", ["id"], "slot")
    return numbered.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
