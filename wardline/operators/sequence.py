"""Gap-free row numbers in a total order, computed in parallel.

A single unpartitioned window would number rows in one task.  Instead rows
are range-partitioned on the order (ties of a hot value spread over tasks by
the later order columns), sorted inside each partition and tagged with their
partition and position.  The tagged rows are checkpointed to the shared
folder so that the numbering stays fixed if tasks are re-run; then the rows
per partition are counted (one small row per partition) and each row's number
is its partition's offset plus its position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import shared_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_POSITION_BITS = 33


def sequential_ids(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str = "row_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` numbering its rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order up to identical rows (ties among identical
    rows do not change the result).  The id column comes first.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__mid"), _POSITION_BITS).alias("__part")
    counts = sorted((r["__part"], r["count"]) for r in tagged.groupBy(part).count().collect())
    offsets, running = [], start
    for p, c in counts:
        offsets.append((p, running))
        running += c
    # One row per non-empty partition: bounded by the partition count.
    offset_df = spark.createDataFrame(offsets, "__part long, __offset long")
    position = F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = tagged.withColumn("__part", F.shiftright(F.col("__mid"), _POSITION_BITS)).join(
        F.broadcast(offset_df), "__part", "inner"
    )
    return numbered.select(
        (F.col("__offset") + position).cast("bigint").alias(id_col),
        *[F.col(c) for c in df.columns],
    )
