"""Language of documents: averaged subword embeddings and a linear softmax.

Subwords are runs of one to four bytes of the lower-cased text, hashed into buckets that
each have an embedding; a text is the average of its subwords' embeddings.  Embeddings and
softmax are trained together by stochastic gradient descent on pieces of labelled texts of
many lengths.  Because all of it is linear up to the softmax, scoring needs only each
bucket's summand for each language.  A temperature and a rejection bound, set on texts kept
out of the training, turn scores into usable probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.samples import labelled_texts
from wardline.llm.words import lower_case, text_slices

BUCKETS = 1 << 16
SIZES = (1, 2, 3, 4)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    summands: np.ndarray  # (BUCKETS, languages): each subword's part of the scores
    temperature: float
    least: float  # answers below this probability are rejected


def _subwords(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the subword of `size` bytes at each position but the last size - 1."""
    code = np.full(max(0, len(data) - size + 1), size, np.uint64)
    for k in range(size):
        code = code * np.uint64(257) + data[k : k + len(code)]
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def fit(sample: pd.DataFrame, dimensions: int = 16, steps: int = 15_000, rate: float = 0.5) -> LanguageModel:
    """Train on columns text and label; every tenth text only sets the temperature and the rejection bound."""
    languages = sorted(sample["label"].unique())
    random = np.random.default_rng(11)
    embeddings = random.normal(0, 0.1, (BUCKETS, dimensions))
    weights = random.normal(0, 0.1, (dimensions, len(languages)))
    texts = [lower_case(t) for t in sample["text"]]
    labels = sample["label"].map({x: k for k, x in enumerate(languages)}).to_numpy()
    usable = [k for k, t in enumerate(texts) if len(t)]
    training, rest = [k for k in usable if k % 10], [k for k in usable if k % 10 == 0]
    if len(languages) < 2 or not training:
        return LanguageModel(languages or [UNKNOWN], np.zeros((BUCKETS, max(1, len(languages)))), 1.0, 0.0)

    def piece(k: int) -> tuple[np.ndarray, np.ndarray]:
        length = int(10 ** random.uniform(0.8, 2.7))
        at = random.integers(0, max(1, len(texts[k]) - length))
        data = texts[k][at : at + length]
        return np.unique(np.concatenate([_subwords(data, n) for n in SIZES]), return_counts=True)

    for step in range(steps):
        k = training[random.integers(len(training))]
        found, times = piece(k)
        share = times / times.sum()
        mean = share @ embeddings[found]
        odds = np.exp(mean @ weights - np.max(mean @ weights))
        error = odds / odds.sum()
        error[labels[k]] -= 1
        now = rate * (1 - step / steps)
        back = weights @ error
        weights -= now * np.outer(mean, error)
        embeddings[found] -= now * len(found) ** 0.5 * np.outer(share, back)
    summands = embeddings @ weights
    held = [(piece(k), labels[k]) for k in rest for _ in range(4)]
    scores = np.array([(t / t.sum()) @ summands[f] for (f, t), _ in held]).reshape(-1, len(languages))
    truth = np.array([label for _, label in held], int)

    def chances(temperature: float) -> np.ndarray:
        odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
        return odds / odds.sum(axis=1, keepdims=True)

    loss = {t: -np.log(chances(t)[np.arange(len(truth)), truth] + 1e-12).sum() for t in 2.0 ** np.arange(-4, 4.5, 0.5)}
    temperature = min(loss, key=loss.get)
    best = chances(temperature)
    right = best.argmax(axis=1) == truth
    # Reject what is less certain than all but one in a hundred of the right answers.
    least = float(np.quantile(best.max(axis=1)[right], 0.01)) if right.any() else 0.0
    return LanguageModel(languages, summands, temperature, least)


def identify(documents: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (id, lang_pred, score, accepted) for every row.

    lang_pred is a learned language, or `und` with score 0 if the text is null or has no
    letter.  accepted is false below the model's rejection bound.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.summands / model.temperature).astype(np.float32))
    languages, least = np.array(model.languages), model.least

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                data, n = lower_case(data), len(offsets) - 1
                sums, count = np.zeros((n, len(languages))), np.zeros(n)
                for size in SIZES:
                    parts = shared.value[_subwords(data, size)]
                    ends = np.maximum(offsets[:-1], offsets[1:] - size + 1)
                    for k in np.flatnonzero(ends > offsets[:-1]):
                        sums[k] += parts[offsets[k] : ends[k]].sum(axis=0, dtype=np.float64)
                    count += ends - offsets[:-1]
                means = sums / np.maximum(count, 1)[:, None]
                odds = np.exp(means - means.max(axis=1, keepdims=True))
                best = odds.argmax(axis=1)
                chance = odds.max(axis=1) / odds.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, n) for c in (0, 2)), pa.array(languages[best].tolist(), pa.string()), pa.array(chance)],
                    [id, "letters", "lang_pred", "score"],
                )

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    found = documents.select(F.col(id).cast("long").alias(id), text, letters).mapInArrow(identified, f"`{id}` long, letters boolean, lang_pred string, score double")
    score = F.when(F.col("letters"), F.col("score")).otherwise(0.0)
    return found.select(id, F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), score.alias("score"), (F.col("letters") & (score >= least)).alias("accepted"))


def corpus_languages(spark: SparkSession, folder: str, per_label: int = 800) -> DataFrame:
    """Language of every document; one id in four (by CRC-32) is held out of the training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    known = documents.where(~held_out).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    model = fit(labelled_texts(known.select("id", "text"), known.select("id", "label"), per_label))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
