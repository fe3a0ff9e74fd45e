"""Turn a raw corpus into packed training sequences.

Documents of poor quality, near duplicates and documents that hold benchmark items go;
personal data are redacted in the rest, which is then packed.  Every stage takes a table
with the columns of `documents` and works on all that the stage before it kept.  Rows are
judged and dropped by a key of their own, so a doc_id may be repeated or null, and texts
stay where they are unless their row may have to go.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bloom import without_keys
from wardline.llm.decontamination import find_benchmark_items
from wardline.llm.near_duplicates import near_duplicate_components
from wardline.llm.packing import pack, tokenized_pieces
from wardline.llm.personal_data import find_personal_data, redact
from wardline.llm.quality_rules import quality_verdicts
from wardline.operators.skew import join_grouped
from wardline.session import shared_dir, stored

SEQUENCE_TOKENS, END_ID = 4096, 1
# Marks the column of row keys in its metadata, which Parquet files keep.
MARK = "corpus_row_key"


def _new_name(docs: DataFrame, name: str) -> str:
    """`name`, or that with underscores if `docs` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Give every row a key, unless an earlier stage did; return the rows and the key's column.

    The checkpoint keeps new keys the same in every reading.
    """
    for field in docs.schema:
        if field.metadata.get(MARK):
            return docs, field.name
    shared_dir(docs.sparkSession)
    key = _new_name(docs, "row_key")
    return docs.withColumn(key, F.monotonically_increasing_id()).withMetadata(key, {MARK: True}).checkpoint(), key


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs, key = _keyed(docs)
    return without_keys(docs, quality_verdicts(docs, id=key).where("NOT kept"), key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates; one with a null doc_id only if all are null."""
    docs, key = _keyed(docs)
    groups = near_duplicate_components(docs, words=5, percent=80, id=key).select(F.col(key).alias("row"), "component_id")
    members = stored(docs.select("doc_id", F.col(key).alias("row")).join(groups, "row"))
    firsts = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    others = join_grouped(members, firsts, ["component_id"]).where("row <> first")
    return without_keys(docs, others.select(F.col("row").alias(key)), key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    docs, key = _keyed(docs)
    found = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id=key)
    return without_keys(docs, found.select(F.col("doc_id").alias(key)), key)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by their kind; n_chars follows the new text."""
    spans = _new_name(docs, "spans")
    clean = redact(find_personal_data(docs, spans=spans), spans=spans)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096; pieces carry their document's row key and doc_id."""
    docs, key = _keyed(docs)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(tokenized_pieces(docs, tokenizer, END_ID, SEQUENCE_TOKENS, id=key), SEQUENCE_TOKENS)
    return docs.select("doc_id", key).join(packed.withColumnRenamed("id", key), key)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
