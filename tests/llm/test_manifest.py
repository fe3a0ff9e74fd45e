"""Proofs equal those read off whole trees built level by level."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from wardline.llm.manifest import GrowingTree, corpus_manifest, merkle_proofs


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, place):
    out = []
    for nodes in levels[:-1]:
        run = place // 8 * 8
        out.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
        place //= 8
    return out


def _manifest(groups):
    """Groups of (id, leaf, presented leaf), in order, to the rows of the manifest."""
    trees = [_levels([leaf for _, leaf, _ in rows]) for rows in groups]
    top = _levels([t[-1][0] for t in trees])
    out = []
    for k, rows in enumerate(groups):
        for place, (id, leaf, node) in enumerate(rows):
            steps = _siblings(trees[k], place) + _siblings(top, k)
            for before, after in steps:
                node = _h(before, node, after)
            out.append((id, leaf, trees[k][-1][0], top[-1][0], _h(*(x for s in steps for x in s)), node, node == top[-1][0]))
    return sorted(out)


def _found(proofs):
    return sorted(tuple(r[c] for c in ("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")) for r in proofs.collect())


@pytest.mark.parametrize("size", [1, 7, 8, 9, 63, 64, 65, 512])
def test_growing_tree(size):
    tree = GrowingTree()
    leaves = [_h(str(k)) for k in range(size)]
    for leaf in leaves:
        tree.append(leaf)
    levels = _levels(leaves)
    assert tree.close() == levels[-1][0]
    assert tree.witnesses == [[x for step in _siblings(levels, k) for x in step] for k in range(size)]


@pytest.mark.parametrize("levels", [2, 3])
def test_groups_of_all_sizes(spark, levels):
    sizes = {None: 3, "": 1, "a": 600, "é": 8, "\U0001f600": 65, "￮": 9, **{f"g{k:02d}": 2 for k in range(20)}}
    rows = [(1000 * g + k, group) for g, (group, n) in enumerate(sizes.items()) for k in range(n)]
    table = spark.createDataFrame(rows, "id long, lang string").withColumn("tree", F.lit("clash")).repartition(5)
    leaf = F.sha2(F.col("id").cast("string"), 256)
    wrong = F.when(F.col("id") % 7 == 0, F.sha2(F.lit("other"), 256)).otherwise(leaf)
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    want = [[(i, _h(str(i)), _h("other") if i % 7 == 0 else _h(str(i))) for i, g in rows if g == group] for group in order]
    assert _found(merkle_proofs(table, "lang", "id", leaf, wrong, levels)) == _manifest(want)


def test_repeated_null_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None)], "id long, lang string")
    leaf = F.sha2(F.coalesce(F.col("id").cast("string"), F.lit("-")), 256)
    found = merkle_proofs(rows, "lang", "id", leaf).collect()
    assert len(found) == 4 and all(r["verified"] for r in found)
    assert merkle_proofs(rows.limit(0), "lang", "id", leaf).collect() == []


def test_documents_table(spark, odd_dir):
    def leaf(*values):
        return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for r in sorted(spark.read.parquet(f"{odd_dir}/documents.parquet").collect(), key=lambda r: r["doc_id"]):
        values = [r[c] for c in ("doc_id", "source", "lang", "n_chars")]
        lower = r["text"] and "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r["text"])
        shown = lower if zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 else r["text"]
        groups.setdefault(r["lang"], []).append((r["doc_id"], leaf(*values, r["text"]), leaf(*values, shown)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    found = corpus_manifest(spark, odd_dir).withColumnRenamed("doc_id", "id")
    assert _found(found) == _manifest([groups[g] for g in order])
