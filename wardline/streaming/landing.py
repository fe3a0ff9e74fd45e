"""Loading county case files as they land, each file exactly once.

Delivered file rows arrive as a stream (a folder of Parquet files of
landing rows).  Each micro-batch is parsed and validated exactly as the
batch load does; accepted rows and rejected paths are written into
partitions named by the batch id with dynamic partition overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
The stream checkpoint makes a restarted query skip consumed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.plans.loads import CASES_FIELDS
from wardline.session import configure, shared_dir
from wardline.sinks.tables import write_batch
from wardline.sources.delimited import parse_typed
from wardline.sources.landing import with_text

BATCH_COLUMN = "load_batch"


def load_cases_batch(batch: DataFrame, batch_id: int, table: str, rejected_table: str) -> None:
    """Parse one batch of delivered case files; store rows and rejected paths under the batch id."""
    rows, rejected = parse_typed(with_text(batch.where(F.col("kind") == F.lit("cases_csv"))), CASES_FIELDS, ",")
    tag = F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
    write_batch(rows.select("*", tag), table, BATCH_COLUMN)
    write_batch(rejected.select("*", tag), rejected_table, BATCH_COLUMN)


def stream_case_files(
    spark: SparkSession,
    source_folder: str,
    schema: StructType,
    table: str,
    rejected_table: str,
    checkpoint: str,
    files_per_batch: int = 100,
):
    """Run the loader over the landing rows in ``source_folder`` until all are consumed."""
    configure(spark)
    shared_dir(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_folder)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: load_cases_batch(df, batch_id, table, rejected_table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def loaded_cases(spark: SparkSession, table: str) -> DataFrame:
    """The loaded case rows without the batch bookkeeping column."""
    return spark.table(table).drop(BATCH_COLUMN)
