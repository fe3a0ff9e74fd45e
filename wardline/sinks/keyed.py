"""Stored tables with a declared primary key, which inserts are checked against.

The key is a table property.  Parquet tables don't enforce it, so rows go in
through :func:`insert_rows`, which refuses a batch as a whole before anything is
written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.skew import broadcast_if_small
from wardline.sinks.tables import create_empty_table, table_property

# Table property that declares a stored table's primary key.
PRIMARY_KEY = "primary_key"


@dataclass(frozen=True)
class Insert:
    """What became of a batch: its rows, those without a key, and the keys that would stand on several rows."""

    rows: int
    null_keys: int
    repeated_keys: int

    @property
    def accepted(self) -> bool:
        return not (self.null_keys or self.repeated_keys)


def declare_key(spark: SparkSession, table: str, key: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PRIMARY_KEY}' = '{key}')")


def register_source(spark: SparkSession, path: str, table: str, key: str) -> DataFrame:
    """Make Parquet files known to the catalog as ``table`` with a declared key; the files stay where they are."""
    spark.sql(f"CREATE TABLE {table} USING parquet OPTIONS (path '{path}') TBLPROPERTIES ('{PRIMARY_KEY}' = '{key}')")
    return spark.table(table)


def clone_layout(spark: SparkSession, source: str, target: str) -> str | None:
    """Create ``target`` empty, with the column names, types, order and key of the stored table ``source``; return the key."""
    key = table_property(spark, source, PRIMARY_KEY)
    create_empty_table(spark, spark.table(source).schema, target)
    if key:
        declare_key(spark, target, key)
    return key


def insert_rows(rows: DataFrame, table: str) -> Insert:
    """Insert a batch by column position if the table's key then still holds; else leave the table as it was.

    A key must not be null, nor stand on two rows of the batch and the table
    together.  Keys are counted map-side, so one that very many rows share costs no
    more than others; stored keys are compared where they lie if the batch is small.
    """
    spark = rows.sparkSession
    key = table_property(spark, table, PRIMARY_KEY)
    if key is None:
        raise ValueError(f"{table} has no declared key")
    place = spark.table(table).columns.index(key)
    counts = rows.select(F.col(rows.columns[place]).alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    total, nulls = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0))).first()
    known = counts.where(F.col("k").isNotNull())
    stored = spark.table(table).select(F.col(key).alias("k")).join(broadcast_if_small(known.select("k")), "k", "left_semi")
    repeated = known.where(F.col("n") > 1).select("k").union(stored).distinct().count()
    outcome = Insert(total, nulls, repeated)
    if outcome.accepted:
        rows.write.insertInto(table)
    return outcome
