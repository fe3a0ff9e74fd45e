"""Draw documents that resemble a target collection, by importance resampling.

Documents and target texts are reduced to counts of hashed word runs.  A run that is more
frequent in the target raises a document's weight, one that is rarer lowers it.  Weights with
Gumbel noise added give a sample without replacement whose odds follow the weights: it is
the documents with the highest sums.

A batch of texts is joined with a separator that no text can hold.  One regular expression
finds all words and separators, so runs that reach over a separator are found by their
places and left out before counting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.numbering import number_within
from wardline.llm.words import lower_case, text_slices
from wardline.session import shared_dir

# Digits, a-z and everything outside ASCII, as UTF-8 bytes; the byte FF occurs in no UTF-8 text.
SEPARATOR = b"\xff"
TOKEN = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


def hashed_runs(column: pa.Array, most_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, words of each text, buckets of all word runs, their texts), a slice of texts at a time."""
    for first, data, offsets in text_slices(column):
        whole = lower_case(data).tobytes()
        texts = [whole[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        tokens = TOKEN.findall(SEPARATOR.join(texts) + SEPARATOR)
        ends = np.flatnonzero(np.fromiter((t == SEPARATOR for t in tokens), bool, len(tokens)))
        owner = np.searchsorted(ends, np.arange(len(tokens)))
        words = np.diff(ends, prepend=-1) - 1
        found, texts_of = [], []
        for n in range(1, most_words + 1):
            runs = tokens if n == 1 else map(b" ".join, zip(*(tokens[k:] for k in range(n))))
            starts = np.arange(max(0, len(tokens) - n + 1))
            # A run lies in one text if no separator comes before its end.
            inside = ends[owner[starts]] >= starts + n
            hashes = np.fromiter(map(crc32, runs), np.uint32, len(starts))
            found.append(hashes[inside] % buckets)
            texts_of.append(owner[starts][inside])
        yield first, words, np.concatenate(found).astype(np.int64), np.concatenate(texts_of)


def bucket_counts(texts: DataFrame, most_words: int, buckets: int) -> np.ndarray:
    """How many word runs of column `text` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found, _ in hashed_runs(batch.column("text"), most_words, buckets):
                counts += np.bincount(found, minlength=buckets)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], ["bucket", "n"])

    totals = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(totals["bucket"], totals["n"], buckets).astype(np.int64)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a word run of each bucket adds to a weight: 1000 times the log ratio of its smoothed shares, rounded down."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    ratio = lambda s, t: (t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance_weights(documents: DataFrame, gains: np.ndarray, most_words: int) -> DataFrame:
    """Return (id, n_words, n_features, weight) for each row of `documents` (id, text)."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, found, texts in hashed_runs(batch.column("text"), most_words, len(shared.value)):
                runs, sums = np.bincount(texts, minlength=len(words)), np.bincount(texts, shared.value[found], len(words))
                columns = [batch.column("id").slice(first, len(words)), *(pa.array(x.astype(np.int64)) for x in (words, runs, sums))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])

    return documents.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int, least_words: int, most_words: int = 1, buckets: int = 10_000, seed: int = 2024, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw `percent` % of the documents that have `least_words` words or more, those like `target` (column text) with better odds.

    Returns every document: id, n_features (word runs of 1 to `most_words` words), weight,
    score (weight plus noise) and rank (1, 2, 3 ... by descending score, ties to the smaller
    id; null if not drawn).  The noise depends on `seed` and id alone.  Null and empty texts
    have no features and weight 0.  Rows that repeat an id are drawn one by one; one with a
    null id gets no noise and can't be drawn.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(documents, most_words, buckets), bucket_counts(target, most_words, buckets))
    rows = importance_weights(documents, gains, most_words)
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))
    rows = rows.withColumn("open", (F.col("n_words") >= least_words) & F.col("id").isNotNull()).withColumn("lowest", -F.col("score"))
    placed = number_within(rows, "open", ["lowest", "id"], "place")
    drawn = percent * (placed.agg(F.count_if("open")).first()[0]) // 100
    rank = F.when(F.col("open") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select(F.col("id").alias(id), "n_features", "weight", "score", rank.alias("rank"))


def corpus_sample_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents table's longer texts, by likeness to the benchmark table."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, benchmark, percent=10, least_words=20)
