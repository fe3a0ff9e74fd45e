"""Writing DataFrames as catalog tables.

Every writer returns the stored table read back, so callers see exactly what
was committed.  Spark's file commit protocol makes each write all or nothing:
a failed job leaves no partial rows under the table.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Between a table's name and the time of writing, in the name of rows that are to replace it.
NEXT = "__next_"


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as ``table``, replacing any previous contents; return it read back.

    The new rows are written under a name of their own.  Only then is the old
    table dropped and the new one renamed, so a write that fails leaves the old
    table as it was and no partial files at the table's place.  A replacement
    that stopped between the drop and the renaming is finished by
    :func:`finish_replacement`.  ``df`` may read ``table`` itself.
    ``max_records_per_file`` splits a task's output into several files, which
    keeps files bounded however large a partition grows.  ``properties`` are
    table properties that take effect together with the new rows.
    """
    spark = df.sparkSession
    finish_replacement(spark, table)
    beside = _named_like(table, f"{NEXT}{time.time_ns():020d}")
    writer = df.write.mode("errorifexists").format("parquet")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(beside)
    if properties:
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {beside} SET TBLPROPERTIES ({listed})")
    if table_exists(spark, table):
        # DataFrames that read the partitions of the old rows forget their files and find the new ones.
        spark.catalog.refreshTable(table)
    drop_table(spark, table)
    _rename(spark, beside, table)
    return spark.table(table)


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Give ``table`` its name back if a replacement stopped after dropping the old rows.

    Call it before testing whether a table exists that jobs replace.
    """
    if table_exists(spark, table):
        return
    *database, name = table.replace("`", "").split(".")
    waiting = [
        t.name
        for t in spark.catalog.listTables(".".join(database) or None, f"{name}{NEXT}*")
        if not t.isTemporary
    ]
    if waiting:
        newest = _named_like(table, max(waiting)[len(name):])
        _rename(spark, newest, table)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
    if any(c.isPartition for c in spark.catalog.listColumns(new.replace("`", ""))):
        # Without a metastore, the catalog still looks for the partitions under the old name.
        spark.sql(f"MSCK REPAIR TABLE {new} SYNC PARTITIONS")


def _named_like(table: str, ending: str) -> str:
    return f"{table[:-1]}{ending}`" if table.endswith("`") else f"{table}{ending}"


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """The value of one table property, or null when it is not set."""
    found = [r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r["key"] == key]
    return found[0] if found else None


def create_new_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new ``table``; fail, touching nothing, if it already exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def create_empty_table(spark: SparkSession, schema: StructType, table: str) -> DataFrame:
    """Create (or re-create) ``table`` with ``schema`` and no rows."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.createDataFrame([], schema).write.format("parquet").saveAsTable(table)
    return spark.table(table)


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def swap_in(spark: SparkSession, table: str, updated: DataFrame) -> DataFrame:
    """Store ``updated`` (which may be derived from ``table``) in place of ``table``.

    Parquet tables cannot be rewritten while they are read, so the new rows
    are written beside the old table, which is then dropped, and the new
    table takes its name.  Between the drop and the rename the name is absent.
    """
    return replace_table(updated, table)


class AppendRefused(ValueError):
    """Raised when a batch cannot be appended without breaking the target's layout or key."""


def append_by_name(batch: DataFrame, table: str, key: str) -> DataFrame:
    """Append ``batch`` to ``table`` matching columns by name, all or nothing.

    A batch column the table lacks refuses the append; a table column the
    batch lacks is filled with null.  Before writing, the batch keys are
    checked together with the stored ones: a null key, a key repeated in the
    batch or a key already stored refuses the whole append.
    """
    spark = batch.sparkSession
    target = spark.table(table)
    extra = [c for c in batch.columns if c not in target.columns]
    if extra:
        raise AppendRefused(f"{table}: batch has columns the table lacks: {extra}")
    aligned = batch.select(
        *[
            (F.col(f.name) if f.name in batch.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )
    keys = aligned.select(key)
    problems = (
        keys.groupBy(key)
        .count()
        .where(F.col(key).isNull() | (F.col("count") > 1))
        .select(key)
        .unionByName(keys.join(target.select(key), key, "left_semi"))
        .limit(1)
        .collect()
    )
    if problems:
        raise AppendRefused(f"{table}: key {key} null, repeated or already stored: {problems[0][0]}")
    aligned.write.mode("append").format("parquet").saveAsTable(table)
    return spark.table(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for (by column position)."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(key, previous if previous is not None else "static")


def write_batch(df: DataFrame, table: str, batch_column: str) -> None:
    """Store one batch in ``table``, partitioned by ``batch_column``; a repeated batch replaces itself."""
    finish_replacement(df.sparkSession, table)
    if table_exists(df.sparkSession, table):
        overwrite_partitions(df, table)
    else:
        replace_table(df, table, partition_by=[batch_column])
