"""A Merkle tree over a data set: one hash per row, per source and for everything.

Each row is a leaf. The leaves of a source stand in order of ``doc_id``; every 16 consecutive nodes
are hashed to the node above them, until one is left, and the sources' last nodes make a tree in the
same way. With the hashes beside its path, a row can be checked against the root alone.

The work on the tree is done in blocks of up to 16^3 neighbouring nodes, so a large source is spread over
many tasks. A first pass up turns each block into one node of the next table, until all is one node.
A pass down gives each block the path above it. Inside a block, every parent keeps the state of its
hash from before each child. To put another hash in the place of a child, the kept state is
resumed with it and with the children to its right; what stands to the left is not hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators.ordering import running_totals
from chatlake.session import new_output_dir

ARITY = 16
BLOCK_LEVELS = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 in hex of the values: ``-`` for NULL, else the number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


class Parent:
    """A node with the state of its hash from before each child."""

    def __init__(self, children: Sequence[str]):
        self.children = [c.encode() for c in children]
        self._before = []
        state = hashlib.sha256()
        for child in self.children:
            self._before.append(state.copy())
            state.update(child)
        self._after = [b"".join(self.children[i + 1:]) for i in range(len(self.children))]
        self.hash = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The node's hash with another child in ``slot``."""
        state = self._before[slot].copy()
        state.update(child.encode())
        state.update(self._after[slot])
        return state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot]) + self._after[slot]


def _levels(nodes: Sequence[str], in_tree: int, height: int) -> list[list[Parent]]:
    """The parents above a block of nodes, level by level.

    A block with all ``in_tree`` nodes of its tree ends with one node; others have ``height`` levels.
    """
    levels: list[list[Parent]] = []
    while len(nodes) > 1 if in_tree <= ARITY ** height else len(levels) < height:
        levels.append([Parent(nodes[i:i + ARITY]) for i in range(0, len(nodes), ARITY)])
        nodes = [p.hash for p in levels[-1]]
    return levels


def _blocks_up(nodes: DataFrame, height: int) -> DataFrame:
    """The next table ``tree, pos, n, hash``: one node for each block of ``nodes``."""
    size = ARITY ** height

    def up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        first = rows.iloc[0]
        levels = _levels(rows["hash"].tolist(), first.n, height)
        top = levels[-1][0].hash if levels else first["hash"]
        return pd.DataFrame([(first.tree, first.pos // size, -(-first.n // size), top)], columns=["tree", "pos", "n", "hash"])

    return nodes.select("tree", "pos", "n", "hash", F.expr(f"pos div {size}").alias("block")) \
        .groupBy("tree", "block").applyInPandas(up, "tree string, pos long, n long, hash string")


_PATH = "slots array<int>, runs array<string>"


def _above(path: pd.DataFrame) -> list[tuple[int, Parent]]:
    """Slots and parents of the path above a block, from its own row of the table above."""
    if not len(path):
        return []
    return [(int(s), Parent([run[i:i + 64] for i in range(0, len(run), 64)]))
            for s, run in zip(path.iloc[0].slots, path.iloc[0].runs)]


def _paths_down(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``tree, pos, slots, runs``: for each node its place among its siblings on every level up to the root.

    ``runs`` holds the joined hashes of the nodes at those places and their siblings. A node has a
    few levels, so a row has a few kilobytes, and there is one per block of the table below.
    """
    def down(rows: pd.DataFrame, path: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        levels = _levels(rows["hash"].tolist(), rows.iloc[0].n, height) if len(rows) else []
        slots, runs = ([], []) if not len(path) else (list(path.iloc[0].slots), list(path.iloc[0].runs))
        out = []
        for i, (tree, pos) in enumerate(zip(rows.tree, rows.pos)):
            own = [(i // ARITY ** k % ARITY, level[i // ARITY ** (k + 1)]) for k, level in enumerate(levels)]
            out.append((tree, pos, [s for s, _ in own] + slots, [b"".join(p.children).decode() for _, p in own] + runs))
        return pd.DataFrame(out, columns=["tree", "pos", "slots", "runs"])

    return _by_block(nodes, above, height).applyInPandas(down, f"tree string, pos long, {_PATH}")


def _by_block(nodes: DataFrame, above: DataFrame, height: int):
    """Each block of ``nodes`` with the row of ``above`` that stands for it."""
    blocks = nodes.withColumn("block", F.expr(f"pos div {ARITY ** height}"))
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "pos"))


def _fold_rows(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root`` for every leaf."""
    def fold(rows: pd.DataFrame, path: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])
        rows = rows.sort_values("pos")
        levels = _levels(rows["hash"].tolist(), rows.iloc[0].n, height)
        upper = _above(path)
        root = upper[-1][1].hash if upper else levels[-1][0].hash if levels else rows.iloc[0]["hash"]
        proofs, folded = [], []
        for i, other in enumerate(rows.candidate):
            proof = hashlib.sha256()
            for slot, parent in _path(i, levels, upper):
                proof.update(parent.siblings(slot))
                other = parent.fold(slot, other)
            proofs.append(proof.hexdigest())
            folded.append(other)
        return pd.DataFrame({"doc_id": rows.doc_id, "leaf": rows["hash"], "subroot": path.iloc[0].subroot, "root": root,
                             "proof_sha256": proofs, "folded_root": folded})

    return _by_block(nodes, above, height).applyInPandas(
        fold, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def _path(i: int, levels: list[list[Parent]], upper: list[tuple[int, Parent]]) -> Iterator[tuple[int, Parent]]:
    """Slot and parent on each level from node ``i`` of a block to the root."""
    for level in levels:
        yield i % ARITY, level[i // ARITY]
        i //= ARITY
    yield from upper


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos`` (from 0) and ``n`` (the number of rows) within each ``tree``, in the order of columns that stand first."""
    numbered = running_totals(rows, ["tree"], [F.col(c) for c in order], {"pos": F.lit(1)}, {"n": "pos"})
    return numbered.withColumn("pos", (F.col("pos") - 1).cast("long")).withColumn("n", F.col("n").cast("long"))


def _climb(spark: SparkSession, nodes: DataFrame, height: int, out: str) -> list[DataFrame]:
    """The tables from ``nodes`` up to the one in which every tree has one node, each written below ``out``."""
    tables = [nodes]
    while True:
        _blocks_up(tables[-1], height).write.parquet(f"{out}/{len(tables)}")
        tables.append(spark.read.parquet(f"{out}/{len(tables)}"))
        if not tables[-1].where(F.col("n") > 1).head(1):
            return tables


def check_against_manifest(rows: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for each row.

    ``rows`` has ``doc_id, source``, ``leaf`` (the row's hash when the manifest was made) and
    ``candidate`` (its hash now). The tree is made of the leaves. ``proof_sha256`` is the hash of the
    siblings on the way to the root. ``folded_root`` is the root with ``candidate`` in the leaf's place,
    and ``verified`` says whether that is the root, so whether the row is unchanged. Rows without
    a source make a tree that stands first, rows without a ``doc_id`` stand first in their tree;
    rows with one id stand in the order of their hashes. Other columns are not kept. ``height`` is the number of
    levels that one block of neighbouring nodes spans.
    """
    spark = rows.sparkSession
    out = new_output_dir(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0")).alias("tree")
    leaves = _numbered(rows.select(tree, "doc_id", F.col("leaf").alias("hash"), "candidate"), ["doc_id", "hash", "candidate"])
    leaves.write.parquet(f"{out}/leaves")
    leaves = spark.read.parquet(f"{out}/leaves")
    sources = _climb(spark, leaves, height, f"{out}/sources")
    # the sources' last nodes are the leaves of one more tree
    subroots = _numbered(sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash"), ["source"])
    subroots.write.parquet(f"{out}/subroots")
    subroots = spark.read.parquet(f"{out}/subroots")
    tops = _climb(spark, subroots, height, f"{out}/tops")
    above = tops[-1].select("tree", "pos", F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("runs"))
    for table in reversed(tops[:-1]):
        above = _paths_down(table, above, height)
    above = above.join(subroots.select("pos", "source", "hash"), "pos") \
        .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("pos"), "slots", "runs", F.col("hash").alias("subroot"))
    for table in reversed(sources[1:-1]):
        ends = above.select("tree", "subroot")
        above = _paths_down(table, above.drop("subroot"), height).join(ends, "tree")
    folded = _fold_rows(leaves, above, height)
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def lower_case_ascii(text: Column) -> Column:
    """``text`` with A-Z in small letters and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tampered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents, checked against a copy in which every fifth text, by hash of its id, lost its capitals."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    text = F.when(changed, lower_case_ascii(F.col("text"))).otherwise(F.col("text"))
    columns = [F.col(c) for c in LEAF_COLUMNS]
    return check_against_manifest(docs.select("doc_id", "source", leaf_hash(columns).alias("leaf"),
                                              leaf_hash([*columns[:-1], text]).alias("candidate")))
