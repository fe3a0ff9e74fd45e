"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes a set of word shingles.  Its minima under many hash functions
   are grouped into bands for candidate search, and their low four bits are packed
   into a signature.
2. Texts with equal sets form one class; only the class's smallest id goes on.
3. Classes that share a band value form a candidate group.  Groups with the same
   members are merged, so a pair of near copies that agrees in most bands is looked
   at once.
4. Within a group, the signatures' equal low bits, corrected for chance agreement,
   estimate each pair's similarity.  Members without a pair that may reach the
   threshold leave the group, so few full sets have to travel.  A group too large for
   one task is cut into parts, and every pair of parts gets a task of its own.
5. The remaining pairs that aren't connected yet are compared on their full sets.
6. Connected components of the confirmed links give the result.

No group is capped, and no task emits more links than it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.bloom import possibly_with_keys, without_keys
from wardline.llm.components import connected_components
from wardline.llm.words import mix, shingle_hashes, text_slices, word_hashes, word_spans
from wardline.operators.skew import anti_join, join_grouped
from wardline.session import shared_dir, stored

BAND_ROWS = 6
LOW_BITS = 4
PER_WORD = 64 // LOW_BITS
# Chance that a pair exactly at the threshold shares no band.
MISS_RATE = 1e-5
# Shingles that one comparing task holds at most (8 bytes each).
GROUP_SHINGLES = 2_000_000


def band_count(similarity: float) -> int:
    """Bands needed to miss a pair at the threshold with at most MISS_RATE."""
    return max(1, math.ceil(math.log(MISS_RATE) / math.log1p(-min(similarity, 0.999) ** BAND_ROWS)))


def _hash_factors(bands: int) -> np.ndarray:
    count = math.ceil(bands * BAND_ROWS / PER_WORD) * PER_WORD
    return np.random.default_rng(7).integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, sorted distinct shingle hashes, offsets by text)."""
    for first, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets)
        shingles, heads = shingle_hashes(word_hashes(data, starts, ends), firsts, words)
        order = np.lexsort((shingles, np.repeat(np.arange(len(heads) - 1), np.diff(heads))))
        shingles = shingles[order]
        fresh = np.ones(len(shingles), bool)
        fresh[1:] = shingles[1:] != shingles[:-1]
        fresh[heads[:-1][np.diff(heads) > 0]] = True
        yield first, shingles[fresh], np.concatenate([[0], np.cumsum(fresh)])[heads]


def _sketch(words: int, bands: int):
    factors = _hash_factors(bands)
    shifts = np.arange(PER_WORD, dtype=np.uint64) * np.uint64(LOW_BITS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, heads in shingle_sets(batch.column("text"), words):
                n = np.diff(heads)
                full = np.flatnonzero(n)
                minima = np.zeros((len(n), len(factors)), np.uint32)
                if len(full):
                    at, top = heads[full], (shingles >> np.uint64(32)).astype(np.uint32)
                    for k, factor in enumerate(factors):
                        minima[full, k] = np.minimum.reduceat(top * factor, at)
                low = (minima & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(len(n), -1, PER_WORD)
                packed = np.bitwise_or.reduce(low << shifts, axis=2)
                keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(n), 1))
                for r in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, r : bands * BAND_ROWS : BAND_ROWS])
                sums = np.zeros((2, len(n)), np.uint64)
                if len(full):
                    sums[0, full] = np.add.reduceat(shingles, at)
                    sums[1, full] = np.add.reduceat(mix(shingles), at)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, len(n)),
                        pa.array(n.astype(np.int64)),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in packed], pa.binary()),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "signature"],
                )

    return sketch


def _with_sets(words: int):
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, heads in shingle_sets(batch.column("text"), words):
                sets = [shingles[a:b].tobytes() for a, b in zip(heads[:-1], heads[1:])]
                rest = [batch.column(c).slice(first, len(sets)) for c in ("id", "signature", "groups", "cells")]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.binary())], ["id", "signature", "groups", "cells", "shingles"])

    return with_sets


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to others: equal low bits, corrected for those equal by chance."""
    differ = others ^ one
    for shift in (1, 2):
        differ |= differ >> np.uint64(shift)
    differ &= np.uint64(0x1111111111111111)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / (others.shape[1] * PER_WORD)
    return (equal - 2.0**-LOW_BITS) / (1 - 2.0**-LOW_BITS)


class _Cell:
    """Members of one group, or of two parts of it, and which pairs of them may reach the threshold."""

    def __init__(self, key: tuple, table: pa.Table, sizes: np.ndarray, percent: int):
        group, self.across = key[0].as_py(), key[1].as_py() != key[2].as_py()
        self.parts, self.sizes, self.percent = table["part"].to_numpy(), sizes, percent
        self.signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(table), -1)
        self.earlier = [set(g for g in groups if g < group) for groups in table["groups"].to_pylist()]
        share, hashes = percent / 100, self.signatures.shape[1] * PER_WORD
        # Five standard deviations of the estimate below the threshold.
        self.least = share - 5 * math.sqrt(share * (1 - share) / hashes) / (1 - 2.0**-LOW_BITS)

    def likely(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Those of the members `rest` that are to be compared with member `i` here."""
        sizes = self.sizes
        if self.across:
            rest = rest[self.parts[rest] != self.parts[i]]
        rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= self.percent * np.maximum(sizes[rest], sizes[i])]
        if len(rest):
            rest = rest[estimated_similarity(self.signatures[i], self.signatures[rest]) >= self.least]
        if len(rest) and self.earlier[i]:  # a pair is compared in the first group that holds both
            rest = rest[[self.earlier[i].isdisjoint(self.earlier[j]) for j in rest]]
        return rest


def _chooser(percent: int):
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
    schema = pa.schema(list(zip(["id", "signature", "groups", "group", "part", "i", "j"], kinds)))

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        """The members that have someone to be compared with."""
        cell = _Cell(key, table, table["n_shingles"].to_numpy(), percent)
        chosen = np.zeros(len(table), bool)
        for i in range(len(table) - 1):
            rest = np.arange(i + 1, len(table))
            rest = cell.likely(i, rest[~chosen[rest]] if chosen[i] else rest)
            if len(rest):
                chosen[i] = chosen[rest] = True
        return table.filter(pa.array(chosen)).select(schema.names).cast(schema)

    return choose


def _linker(percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(key: tuple, table: pa.Table) -> pa.Table:
        """Confirmed links of one group, or between two parts of it, as a forest."""
        table = table.sort_by("id")
        ids, sets = table["id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        cell = _Cell(key, table, sizes, percent)
        tree = np.arange(len(ids))
        found = []
        for i in range(len(ids) - 1):
            rest = np.arange(i + 1, len(ids))
            rest = cell.likely(i, rest[tree[rest] != tree[i]])
            if not len(rest):
                continue
            pool, heads = np.concatenate([sets[j] for j in rest]), np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            place = np.minimum(np.searchsorted(sets[i], pool), sizes[i] - 1)
            common = np.add.reduceat((sets[i][place] == pool).astype(np.int64), heads)
            for j in rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]:
                if tree[j] != tree[i]:
                    tree[tree == tree[j]] = tree[i]
                    found.append((ids[i], ids[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.Table.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return link


def near_duplicate_components(documents: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by `percent` % of their union or more, directly or through others.

    Returns one row per id: the id, n_shingles (size of its set), component_id (the
    smallest id reachable) and kept (whether it is that id).  Words are compared with
    A-Z as a-z.  A text of fewer than `words` words is one shingle.  A null, empty or
    blank text has no shingles and is linked with nothing.  Rows with a null id are
    left out.  Ids are expected once; rows that repeat one each give a row, with the
    smallest component of their texts.  Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    bands = band_count(percent / 100)
    texts = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    sketches = texts.mapInArrow(
        _sketch(words, bands), "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"
    ).checkpoint()
    some = sketches.where("n_shingles > 0")
    classes = some.groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("class"))
    copies = anti_join(some.select("id"), classes.select(F.col("class").alias("id")), "id")
    leaders = without_keys(some, copies, "id")

    # Most band values occur once; only the others' rows are dealt to groups.
    in_band = leaders.select("id", "n_shingles", F.explode("bands").alias("band"))
    repeated = stored(in_band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"))
    in_band = stored(possibly_with_keys(in_band, repeated, "band"))
    groups = (
        in_band.groupBy("band")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("x"),
            F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
            F.sum("n_shingles").alias("size"),
        )
        .where("n > 1")
        .select("band", F.xxhash64("n", "x", "y").alias("group"), F.ceil(F.col("size") / GROUP_SHINGLES).cast("int").alias("parts"))
    )
    members = stored(join_grouped(in_band, groups, ["band"]).groupBy("id").agg(F.collect_set(F.struct("group", "parts")).alias("g")))
    signatures = possibly_with_keys(leaders.select("id", "n_shingles", "signature"), members, "id")
    cells = (
        members.join(signatures, "id")
        .select("id", "n_shingles", "signature", F.col("g.group").alias("groups"), F.explode("g").alias("g"))
        .select("id", "n_shingles", "signature", "groups", "g.*", F.expr("int(pmod(xxhash64(id, 2), g.parts))").alias("part"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("id", "n_shingles", "signature", "groups", "group", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    chosen = cells.groupBy("group", "i", "j").applyInArrow(
        _chooser(percent), "id long, signature binary, groups array<long>, group long, part int, i int, j int"
    )
    chosen = chosen.groupBy("id", "signature").agg(F.first("groups").alias("groups"), F.collect_list(F.struct("group", "part", "i", "j")).alias("cells"))
    chosen = stored(chosen)
    # Texts without candidates stay where they are.
    rows = (
        possibly_with_keys(texts, chosen, "id")
        .join(chosen, "id")
        .mapInArrow(
            _with_sets(words),
            "id long, signature binary, groups array<long>, cells array<struct<group:long,part:int,i:int,j:int>>, shingles binary",
        )
        .select("id", "signature", "groups", "shingles", F.explode("cells").alias("cell"))
        .select("id", "signature", "groups", "shingles", "cell.*")
    )
    links = rows.groupBy("group", "i", "j").applyInArrow(_linker(percent), "a long, b long")
    same = join_grouped(some, classes, ["n_shingles", "set_a", "set_b"]).select("id", "class")
    components = connected_components(links)
    labelled = same.join(components.withColumnRenamed("id", "class"), "class", "left")
    labelled = labelled.groupBy("id").agg(F.min(F.coalesce("component", "class")).alias("component_id"))
    result = sketches.select("id", "n_shingles").join(labelled, "id", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicates_of_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the documents table at three-word shingles and 85 % overlap."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
