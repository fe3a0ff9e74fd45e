"""Exact search for the vectors with the largest inner products.

1. Vectors are sorted by descending length and packed into blocks.
2. A few blocks, the longest vectors among them, give a rotation (their right singular
   vectors) that moves most of every length into the first dimensions, and for each query a
   first score that its results must reach.
3. Every block of queries meets every block of vectors.  A vector is passed over when its
   length alone, or its product in the first rotated dimensions plus the product of both
   remainders' lengths (Cauchy-Schwarz), can't reach the query's score.  The others are
   multiplied in whole numbers, and good ones raise that score.
4. The best of all blocks are ranked.

The blocks only decide how fast results are found, never which.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import shared_dir

VECTOR_BLOCK, QUERY_BLOCK = 4096, 1024
# Blocks that the rotation and the first scores are taken from, besides the one with the longest vectors.
SAMPLED_BLOCKS = 3
# Share of the squared lengths that the first rotated dimensions hold.
HEAD_SHARE = 0.9
# Queries in packed form that are sent to every task; more are joined block by block.
BROADCAST_BYTES = 32 << 20
# Pairs multiplied at once.
PORTION = 1 << 16
LONG = np.iinfo(np.int64)
BLOCK = "longest double, ids binary, lengths binary, vectors binary"


def _inner(pattern: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond the range of a long become its nearest."""
    sizes = [np.sqrt((x.astype(float) ** 2).sum(axis=-1).max(initial=0)) for x in (a, b)]
    if sizes[0] * sizes[1] < 1 << 52:
        return np.einsum(pattern, a.astype(float), b.astype(float), optimize=True).astype(np.int64)
    return np.clip(np.einsum(pattern, a.astype(object), b.astype(object)), LONG.min, LONG.max).astype(np.int64)


def _packed(ids: np.ndarray, lengths: np.ndarray, vectors: np.ndarray) -> list[bytes]:
    """Bytes of a block; the vectors use the smallest integers that hold them."""
    kind = next(k for k in (np.int16, np.int32, np.int64) if np.iinfo(k).min <= vectors.min(initial=0) and vectors.max(initial=0) <= np.iinfo(k).max)
    return [ids.tobytes(), lengths.tobytes(), vectors.astype(kind).tobytes()]


def _unpacked(ids: bytes, lengths: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    kind = f"i{len(vectors) // (len(ids) * width)}"
    return ids, np.frombuffer(lengths, np.float64), np.frombuffer(vectors, kind).reshape(len(ids), width)


def _blocks(rows: int, width: int):
    """Pack rows of (id, length, vector) in their order; shorter vectors are filled up with zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                lists = part.column("vector")
                sizes = lists.value_lengths().to_numpy()
                vectors = np.zeros((len(lists), width), np.int64)
                vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                lengths = part.column("length").to_numpy()
                block = [pa.array([x], pa.binary()) for x in _packed(part.column("id").to_numpy(), lengths, vectors)]
                yield pa.RecordBatch.from_arrays([pa.array([lengths.max()]), *block], ["longest", "ids", "lengths", "vectors"])

    return pack


def _rotation(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Directions in descending order of the vectors' extent, and how many of them hold HEAD_SHARE of it."""
    _, extents, directions = np.linalg.svd(vectors.astype(float), full_matrices=False)
    shares = np.cumsum(extents**2) / max((extents**2).sum(), 1e-300)
    return directions.T, int(np.searchsorted(shares, HEAD_SHARE)) + 1


def _best(k: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Places of each query's k best (query, id, score), ties to the smaller id."""
    order = np.lexsort((ids, ~scores, queries))
    firsts = np.searchsorted(queries[order], queries[order])
    return order[np.arange(len(order)) - firsts < k]


def _with_first_scores(k: int, width: int, pilot):
    """Append to each block of queries the k-th best score among the pilot's vectors, the least long if it has fewer."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, _ = pilot.value
        for batch in batches:
            least = []
            for row in batch.to_pylist():
                own, _, wanted = _unpacked(row["ids"], row["lengths"], row["vectors"], width)
                scores = np.full((len(own), max(k, len(ids))), LONG.min)
                scores[:, : len(ids)] = np.where(own[:, None] == ids, LONG.min, _inner("ij,kj->ik", wanted, vectors))
                least.append(np.partition(scores, -k, axis=1)[:, -k].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(least, pa.binary())], ["q_ids", "q_lengths", "q_vectors", "least"])

    return add


def _search(k: int, width: int, pilot):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *_, (rotation, head) = pilot.value
        seen: dict[bytes, np.ndarray] = {}

        def heads(vectors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """First rotated dimensions at length 1, and the length that remains, rounded up for float errors."""
            turned = (vectors / np.maximum(lengths, 1e-300)[:, None]) @ rotation[:, :head]
            rest = np.sqrt(np.maximum(0, 1 - (turned**2).sum(axis=1))) + 0.02
            return turned.astype(np.float32), rest.astype(np.float32)

        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, vectors = _unpacked(row["ids"], row["lengths"], row["vectors"], width)
                q_ids, q_lengths, wanted = _unpacked(row["q_ids"], row["q_lengths"], row["q_vectors"], width)
                # The k best scores that this task has found for each query.
                top = seen.setdefault(row["q_ids"], np.full((len(q_ids), k), LONG.min))
                least = np.maximum(np.frombuffer(row["least"], np.int64), top[:, 0])
                near = len(ids)
                if least.min() > 0:  # lengths descend: the rest can't reach any query's score
                    near = int(np.searchsorted(-lengths, -(least / np.maximum(q_lengths, 1e-300)).min() * (1 - 1e-9), "right"))
                if not near:
                    continue
                (a, a_rest), (b, b_rest) = heads(wanted, q_lengths), heads(vectors[:near], lengths[:near])
                most = (a @ b.T + np.outer(a_rest, b_rest)) * np.outer(q_lengths, lengths[:near])
                query, other = np.nonzero(most >= least[:, None])
                found = []
                for first in range(0, len(query), PORTION):
                    q, o = query[first : first + PORTION], other[first : first + PORTION]
                    scores = _inner("ij,ij->i", wanted[q], vectors[o])
                    good = np.flatnonzero((scores >= least[q]) & (q_ids[q] != ids[o]))
                    good = good[_best(k, q[good], ids[o[good]], scores[good])]
                    found.append((q[good], ids[o[good]], scores[good]))
                if not found:
                    continue
                q, o, scores = (np.concatenate(x) for x in zip(*found))
                good = _best(k, q, o, scores)
                q, o, scores = q[good], o[good], scores[good]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                new = np.full((len(q_ids), k), LONG.min)
                new[q, place] = scores
                seen[row["q_ids"]] = np.sort(np.concatenate([top, new], axis=1), axis=1)[:, -k:]
                yield pa.RecordBatch.from_arrays([pa.array(q_ids[q]), pa.array(o), pa.array(scores)], ["query_id", "id", "score"])

    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, id: str = "id", vector: str = "vector") -> DataFrame:
    """The k vectors with the largest inner product for every row of `vectors` that `is_query` selects.

    `vector` is an array<long>.  Returns query_id, rank (from 1), id and score; ties go to
    the smaller id.  A query's own id is no result; if there are fewer than k others, all are.
    Vectors that are null, hold a null or have a null id take no part.  Missing components
    at a vector's end count as 0.  Rows that repeat an id are all candidates, and as queries
    share one list.  Scores beyond the range of a long become its nearest value.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    rows = rows.withColumn("length", F.expr("sqrt(aggregate(vector, 0D, (a, x) -> a + double(x) * x))"))
    width, asked = rows.agg(F.max(F.size("vector")), F.count_if("asked")).first()
    results = "query_id long, id long, score long"
    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    width = max(width, 1)
    by_length = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    blocks = by_length.mapInArrow(_blocks(VECTOR_BLOCK, width), BLOCK).checkpoint()

    sample = blocks.orderBy(F.desc("longest"), F.xxhash64("ids")).limit(1).union(blocks.orderBy(F.xxhash64("ids")).limit(SAMPLED_BLOCKS)).distinct().collect()
    ids, _, some = (np.concatenate(x) for x in zip(*(_unpacked(*map(bytes, r[1:]), width) for r in sample)))
    pilot = vectors.sparkSession.sparkContext.broadcast((ids, some, _rotation(some)))

    queries = rows.where("asked").repartition(-(-asked // QUERY_BLOCK)).mapInArrow(_blocks(QUERY_BLOCK, width), BLOCK)
    queries = queries.mapInArrow(_with_first_scores(k, width, pilot), "q_ids binary, q_lengths binary, q_vectors binary, least binary").checkpoint()
    if asked * (width + 3) * 8 <= BROADCAST_BYTES:
        queries = F.broadcast(queries)
    found = blocks.crossJoin(queries).mapInArrow(_search(k, width, pilot), results)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantized(vector: str, steps: int) -> Column:
    """An array column of numbers as whole steps of 1 / `steps`, rounded down; null if one is null, NaN or infinite."""
    whole = F.expr(f"transform({vector}, x -> floor({steps} * double(x)))")
    return F.when(F.expr(f"forall({vector}, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"), whole)


def corpus_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products, in steps of 1/256, for every fiftieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantized("embedding", 256).alias("vector"))
    found = top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5, id="vec_id")
    return found.withColumnRenamed("id", "vec_id")
