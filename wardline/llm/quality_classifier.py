"""Quality score of documents: logistic regression on hashed word n-grams.

Words are split into runs of letters, digits and signs, and hashed with their case; single
runs and pairs of neighbours are the features, each weighted by its share of the text.  The
model is fitted with follow-the-regularised-leader updates, which keep most weights at
zero, on a bounded sample of labelled documents.  Scoring is a sparse dot product over the
whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.samples import labelled_texts
from wardline.llm.words import run_hashes, text_slices

BUCKETS = 1 << 18
SCALE = 16.0


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of single runs and pairs (two columns), and the index of each text's first run."""
    hashes, firsts = run_hashes(data, offsets)
    pairs = hashes.copy()
    pairs[:-1] += hashes[1:] * np.uint64(0xD6E8FEB86659FD93)
    last = firsts[1:][np.diff(firsts) > 0] - 1
    pairs[last] = hashes[last] * np.uint64(3)
    pairs *= np.uint64(0x9E3779B97F4A7C15)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return np.stack([hashes >> shift, pairs >> shift], axis=1).astype(np.int64), firsts


def fit(sample: pd.DataFrame, epochs: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights of the feature buckets, and last the intercept, from texts with label 0 or 1."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rows = []
    for first, data, offsets in text_slices(pa.array(sample["text"], pa.string())):
        buckets, firsts = _features(data, offsets)
        for k in range(len(offsets) - 1):
            found, times = np.unique(buckets[firsts[k] : firsts[k + 1]], return_counts=True)
            value = np.append(times * (SCALE / max(1, 2 * (firsts[k + 1] - firsts[k]))), 1.0)
            rows.append((np.append(found, BUCKETS), value, float(sample["label"].iloc[first + k])))

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(3)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, value, label = rows[k]
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def score(documents: DataFrame, weights: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (id, score): the chance of label 1 for every row.  A null, empty or blank text gets the intercept's."""
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                buckets, firsts = _features(data, offsets)
                sums = np.concatenate([[0.0], np.cumsum(shared.value[buckets].sum(axis=1), dtype=np.float64)])
                n = np.maximum(1, 2 * np.diff(firsts))
                margin = np.diff(sums[firsts]) * SCALE / n + shared.value[-1]
                out = pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n)), out], [id, "score"])

    return documents.select(F.col(id).cast("long").alias(id), text).mapInArrow(scored, f"`{id}` long, score double")


def corpus_quality_scores(spark: SparkSession, folder: str, per_label: int = 4000) -> DataFrame:
    """Quality score of every document; the labels of one id in five (by CRC-32) are held out of the fit."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    sample = labelled_texts(documents.withColumnRenamed("doc_id", "id"), labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")), per_label)
    scored = score(documents, fit(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
