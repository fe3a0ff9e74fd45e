"""Merkle manifest of a data set: one root for all rows, and for each row the proof that it belongs.

The rows of each group form a tree, in order; every eight consecutive nodes have one parent.
The groups' roots form the tree above them.

A tree grows by appending nodes.  Each leaf carries a witness, the siblings met on the way
up so far.  When a run of eight is complete, its parent is appended one level higher and
the witnesses of all leaves below are extended; runs still open at the end are completed
as they are.  A task does this for a block of nodes, a few whole levels.  The blocks' roots
are appended in the same way, again in blocks, until one is left, and their witnesses
continue those of the rows.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.numbering import number_within
from wardline.session import shared_dir

FANOUT = 8
NODES = "tree string, place long, nodes long, node string"
WITNESSES = "tree string, place long, subroot string, witness array<string>"
PROOFS = "id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of the joined parts."""
    return sha256("".join(parts).encode()).hexdigest()


class GrowingTree:
    """A tree of appended leaves that keeps every leaf's witness up to date.

    A witness holds two texts for each level: the siblings before and those after.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self._open: list[list[tuple[str, int]]] = [[]]  # nodes without a parent by level, with the first leaf below each

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._add(0, leaf, len(self.witnesses) - 1)

    def _add(self, level: int, node: str, first: int) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((node, first))
        if len(self._open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        nodes, firsts = [n for n, _ in run], [f for _, f in run] + [len(self.witnesses)]
        for k in range(len(run)):
            siblings = "".join(nodes[:k]), "".join(nodes[k + 1 :])
            for witness in self.witnesses[firsts[k] : firsts[k + 1]]:
                witness.extend(siblings)
        self._add(level + 1, digest(*nodes), firsts[0])

    def close(self, levels: int | None = None) -> str:
        """Complete what is open and return the root: the node after `levels` levels, or else the first to be alone."""
        for level in count():
            if level == levels or levels is None and len(self._open[level]) == 1 and not any(self._open[level + 1 :]):
                return self._open[level][0][0]
            if self._open[level]:
                self._complete(level)


def _grow(table: pa.Table, levels: int) -> tuple[GrowingTree, str]:
    """The tree of a block's nodes, and its root."""
    tree = GrowingTree()
    for node in table["node"].to_pylist():
        tree.append(node)
    return tree, tree.close(None if table["nodes"][0].as_py() <= FANOUT**levels else levels)


def _block_root(key: tuple, block: pa.Table, levels: int) -> pa.Table:
    _, root = _grow(block.sort_by("place"), levels)
    blocks = -(-block["nodes"][0].as_py() // FANOUT**levels)
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "nodes": [blocks], "node": [root]})


def _witnesses(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Witnesses of a block's nodes up to the root of everything; `above` has its own root's."""
    block = block.sort_by("place")
    rest = above["witness"][0].as_py()
    whole = pa.array([own + rest for own in _grow(block, levels)[0].witnesses], pa.list_(pa.string()))
    return pa.table({"tree": block["tree"], "place": block["place"], "subroot": pa.array([above["subroot"][0].as_py()] * len(block), pa.string()), "witness": whole})


def _proofs(block: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """What a block's leaves prove: the root that each presented leaf leads to with its witness."""
    block = block.sort_by("place")
    witnesses = _witnesses(block, above, levels)
    proofs, roots = [], []
    for node, witness in zip(block["presented"].to_pylist(), witnesses["witness"].to_pylist()):
        proofs.append(digest(*witness))
        for before, after in zip(witness[::2], witness[1::2]):
            node = digest(before, node, after)
        roots.append(node)
    return pa.table({"id": block["id"], "leaf": block["node"], "subroot": witnesses["subroot"], "proof_sha256": proofs, "folded_root": roots})


def _by_block(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.expr(f"place div {FANOUT**levels}")).groupBy("tree", "block")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """`nodes` of all trees, the roots of their blocks, the roots of those roots' blocks and so on, up to one root a tree.

    `nodes` has tree, place (0, 1, 2 ... in each tree), nodes (how many the tree has) and node.
    """
    rounds, most = [nodes], nodes.agg(F.max("nodes")).first()[0]
    while most > 1:
        lower = _by_block(rounds[-1].select("tree", "place", "nodes", "node"), levels)
        rounds.append(lower.applyInArrow(lambda key, block: _block_root(key, block, levels), NODES).checkpoint())
        most = -(-most // FANOUT**levels)
    return rounds


def _below(nodes: DataFrame, above: DataFrame, levels: int, results=_witnesses, schema: str = WITNESSES) -> DataFrame:
    """`results` of nodes and the witnesses of their blocks' roots."""
    pairs = _by_block(nodes, levels).cogroup(above.groupBy("tree", "place"))
    return pairs.applyInArrow(lambda block, above: results(block, above, levels), schema)


def merkle_proofs(rows: DataFrame, group: str, id: str, leaf: Column, presented: Column | None = None, block_levels: int = 3) -> DataFrame:
    """The manifest of `rows`: (id, leaf, subroot, root, proof_sha256, folded_root, verified) for each row.

    `leaf` is a row's digest (see `record_digest`).  The leaves of each value of `group`
    ascend by id, then by leaf; their tree's root is `subroot`.  The subroots, by group (null
    first, then by UTF-8 bytes), lead to `root`.  `proof_sha256` is the digest of all of a
    leaf's siblings.  `folded_root` is where the `presented` leaf (the row's own, unless
    given) leads with them, and `verified` tells whether that is the root.  Rows that are
    repeated are leaves of their own.  An empty table gives no rows.  A task grows
    `block_levels` levels at a time, 512 nodes by default; results don't depend on it.
    """
    shared_dir(rows.sparkSession)
    # Text that sorts like the group, with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id).cast("long").alias("id"), leaf.alias("node"), (leaf if presented is None else presented).alias("presented"))
    leaves = number_within(leaves, "tree", ["id", "node"], "place", size="nodes")
    if not leaves.head(1):
        return rows.sparkSession.createDataFrame([], PROOFS + ", root string, verified boolean")
    trees = _climb(leaves, block_levels)
    subroots = trees[-1].select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("node"))
    subroots = number_within(subroots, "all", ["name"], "place", size="nodes").withColumnRenamed("all", "tree")
    top = _climb(subroots, block_levels)
    root = top[-1].first()["node"]
    above = rows.sparkSession.createDataFrame([("", 0, None, [])], WITNESSES)
    for nodes in [*top[-2:0:-1], subroots]:
        above = _below(nodes, above, block_levels)
    above = subroots.select("name", "place", F.col("node").alias("subroot")).join(above.drop("tree", "subroot"), "place")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "witness")
    for nodes in trees[-2:0:-1]:
        above = _below(nodes, above, block_levels)
    proofs = _below(leaves, above, block_levels, _proofs, PROOFS)
    return proofs.withColumn("root", F.lit(root)).withColumn("verified", F.col("folded_root") == F.col("root"))


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as its UTF-8 byte count, a colon and its text; null as `-`."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents table, by language; one text in three is presented lower-cased, to show what is noticed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    leaf, altered = (record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text) for text in (F.col("text"), lower))
    found = merkle_proofs(documents, "lang", "doc_id", leaf, F.when(changed, altered).otherwise(leaf))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
