"""Continuous ingest of the encounters feed into a year-partitioned current table.

The stream appends what arrives to a table of arrivals, one partition for each
micro-batch, so a batch replayed after a stop replaces itself.  When the
delivered files are consumed, the arrivals not merged yet are merged once: per
encounter_id the row with the latest loaded_at wins, whatever the order of
arrival.  The merged table is written beside the stored one, which it then
replaces together with the number of the last merged batch, so a stop at any
point loses nothing and merging a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.operators.versions import latest_per_key, merge_latest
from wardline.session import configure, shared_dir
from wardline.sinks.tables import finish_replacement, replace_table, table_exists, table_property, write_batch

KEY = "encounter_id"
VERSION = "loaded_at"
PARTITION = "admit_year"
BATCH_COLUMN = "arrival_batch"
# Table property of the current table: the last batch of arrivals it holds.
MERGED_UP_TO = "wardline.merged_up_to"


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.year("admit_date"))


def merge_batch(spark: SparkSession, batch: DataFrame, table: str, properties: dict[str, str] | None = None) -> None:
    """Merge encounter rows into the year-partitioned current table, created when it does not exist.

    Stored rows of encounters that the batch lacks pass through unshuffled when
    the batch's keys are few.  The whole table is written anew, so gather
    small batches before merging them.
    """
    finish_replacement(spark, table)
    newest = latest_per_key(batch, KEY, VERSION).persist()
    try:
        if table_exists(spark, table):
            stored = spark.table(table).drop(PARTITION)
            current = merge_latest(stored, newest.select(*stored.columns), KEY, VERSION)
        else:
            current = newest
        replace_table(_with_year(current), table, partition_by=[PARTITION], properties=properties)
    finally:
        newest.unpersist()


def merge_arrivals(spark: SparkSession, arrivals: str, table: str) -> None:
    """Merge the batches of ``arrivals`` that ``table`` does not hold yet, if there are any."""
    finish_replacement(spark, table)
    merged = table_property(spark, table, MERGED_UP_TO) if table_exists(spark, table) else None
    waiting = spark.table(arrivals).where(F.col(BATCH_COLUMN) > F.lit(int(merged or -1)))
    last = waiting.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is not None:
        merge_batch(spark, waiting.drop(BATCH_COLUMN), table, {MERGED_UP_TO: str(last)})


def ingest_encounters(
    spark: SparkSession,
    source_folder: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    arrivals: str | None = None,
    files_per_batch: int = 100,
):
    """Run the ingest over the Parquet files in ``source_folder`` until all are consumed.

    Returns the finished streaming query.  Calling it again with the same
    ``checkpoint`` processes only files not yet consumed.  Arrivals are kept in
    the table ``arrivals`` (by default named like ``table``), which belongs to
    that checkpoint and from which the current table can be built again.
    """
    configure(spark)
    shared_dir(spark)
    if arrivals is None:
        arrivals = f"{table[:-1]}_arrivals`" if table.endswith("`") else f"{table}_arrivals"
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_folder)
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), arrivals, BATCH_COLUMN)

    query = (
        stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if table_exists(spark, arrivals):
        merge_arrivals(spark, arrivals, table)
    return query
