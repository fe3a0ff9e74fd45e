"""The nearest vectors equal those of a plain search over all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from wardline.llm import inner_products
from wardline.llm.inner_products import corpus_nearest_vectors, quantized, top_inner_products


def _plain(rows, k, asked):
    """All pairs, in whole numbers of any size."""
    usable = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    found = set()
    for q, wanted in usable:
        if asked(q):
            scores = [(sum(a * b for a, b in zip(wanted, v)), i) for i, v in usable if i != q]
            best = sorted(((min(max(s, -(2**63)), 2**63 - 1), i) for s, i in scores), key=lambda x: (-x[0], x[1]))[:k]
            found |= {(q, n + 1, i, s) for n, (s, i) in enumerate(best)}
    return found


@pytest.mark.parametrize("spread", ["even", "steep", "huge"])
def test_equals_all_pairs(spark, monkeypatch, spread):
    # Small blocks, so that lengths, scores and rotations carry over from block to block.
    monkeypatch.setattr(inner_products, "VECTOR_BLOCK", 16)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 8)
    dice = random.Random(spread)
    largest = {"even": 200, "steep": 200, "huge": 2**61}[spread]
    rows = [(i, [dice.randint(-largest, largest) // (1 + i % 40 if spread == "steep" else 1) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, [50] * 6) for i in range(90)]  # a vector that is very common
    rows += [(2000, None), (2005, [1, None]), (None, [9] * 6), (2010, []), (2015, [0] * 6), (2020, [7])]
    table = spark.createDataFrame(rows, "id long, vector array<long>").withColumn("score", F.lit("clash"))
    found = top_inner_products(table, F.col("id") % 5 == 0, 4)
    assert {tuple(r) for r in found.collect()} == _plain(rows, 4, lambda i: i % 5 == 0)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [0.5]), (2, [float("nan")]), (3, [float("inf")]), (4, None)], "id long, v array<double>")
    table = rows.select("id", quantized("v", 2).alias("vector"))
    assert [tuple(r) for r in top_inner_products(table, F.col("id") == 0, 5).collect()] == [(0, 1, 1, 2)]
    assert top_inner_products(table, F.lit(False), 5).collect() == []
    assert top_inner_products(table.limit(0), F.lit(True), 5).collect() == []


def test_embeddings_table(spark, small_dir):
    rows = [(r[0], [int(256 * x // 1) for x in r[1]]) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in corpus_nearest_vectors(spark, small_dir).collect()} == _plain(rows, 5, lambda i: i % 50 == 0)
