"""Weights, scores and ranks equal those of a plain count of every text's words."""

import collections
import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from wardline.llm.resampling import corpus_sample_like_benchmark, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text, most):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return len(words), [" ".join(words[k : k + n]) for n in range(1, most + 1) for k in range(len(words) - n + 1)]


def _plain(documents, target, percent, least, most, buckets):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = (collections.Counter(bucket(r) for text in texts for r in _runs(text, most)[1]) for texts in ([d[1] for d in documents], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for id, text in documents:
        n, runs = _runs(text, most)
        h = int(hashlib.sha256(f"2024:{id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in runs)
        rows.append([id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= least])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("most", [1, 3])
def test_equals_plain_count(spark, most):
    texts = ["", None, "...", "one", "One two\x00three", "été 中文 x9", "a b " * 3000, "same words here", "same words here", "z" * 9000]
    texts += [f"word{k % 7} of text {k} and word{k % 3}" for k in range(200)]
    documents, target = list(enumerate(texts)), ["word1 of words", None, "same words here and été"]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("rank", F.lit("clash"))
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 3, most, 500)
    assert sorted(tuple(r) for r in found.collect()) == _plain(documents, target, 30, 3, most, 500)


def test_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none, 10, 1).collect() == []
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted((r["rank"] or 0) for r in resample(rows, none, 100, 1).collect()) == [0, 1, 2]


def test_documents_table(spark, odd_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
    assert sorted(tuple(r) for r in corpus_sample_like_benchmark(spark, odd_dir).collect()) == _plain(documents, target, 10, 20, 1, 10_000)
