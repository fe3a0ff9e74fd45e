"""Gap-free numbering within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import shared_dir


def number_within(rows: DataFrame, group: str, order: list[str], name: str, size: str | None = None) -> DataFrame:
    """Add column `name`: 0, 1, 2 ... within each value of `group`, in the order of `order`; and column `size`, if named: the group's rows.

    Rows are range-partitioned and sorted on group and order, so a group spreads over as
    many tasks as its size needs.  Each task numbers its own rows; the start of each
    (task, group) comes from a table that has one row for each of them.  Rows that tie
    in all of `order` get numbers in any order; nulls of `group` form one group.
    """
    shared_dir(rows.sparkSession)
    # The ids below hold the partition number and the row's place in it; the checkpoint keeps them.
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", 33)
    runs = placed.groupBy(task.alias("_task"), F.col(group).alias("_group")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.expr("coalesce(sum(_n) OVER (PARTITION BY _group ORDER BY _task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    sizes = {size: F.expr("sum(_n) OVER (PARTITION BY _group)")} if size else {}
    runs = runs.select("_task", "_group", "_first", before.alias("_before"), *[s.alias(c) for c, s in sizes.items()])
    joined = placed.join(F.broadcast(runs), (task == F.col("_task")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn(name, F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_task", "_group", "_first", "_before")
