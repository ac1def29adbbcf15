"""A tamper-evident manifest of a dataset: a Merkle tree over its rows.

Every row has a digest.  Rows are ordered within their branch (a language, a
source), every eight neighbours have a digest of their own, and so on up to the
branch's top; the branches' tops are joined likewise up to the root.  The root
stands for the whole dataset, and a row is proven by the digests beside its path.

Checking a received row against the manifest changes one leaf, so the tree is
*persistent*: a changed leaf makes a new version that shares all nodes with the
stored tree but those on its own path, which are copied.

The tree is built in blocks of aligned nodes: a block climbs several levels in
one task, and the blocks' tops are the next, far smaller table.  Paths
come back the same way, from the root down.  No task holds more than a block,
however many rows a branch has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.tables import shuffle_partitions, stored

FANOUT = 8
#: Levels that a block climbs: it has at most 4096 nodes.
LEVELS = 4


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns' values in order.  Each counts with its length in
    bytes, so that no two different rows read alike; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` within their ``branch``, from 0, and the
    branch's ``size``.

    Ranges of the order are numbered side by side and then moved by the sizes of
    the ranges before, so that a branch with most rows isn't one task's work.
    """
    ranges = nodes.repartitionByRange(shuffle_partitions(nodes.sparkSession), "branch", *order)
    ranges = stored(ranges.withColumn("range", F.spark_partition_id()), "ranges")
    counts = ranges.groupBy("branch", "range").agg(F.count(F.lit(1)).alias("n"))
    branch = Window.partitionBy("branch")
    before = F.coalesce(F.sum("n").over(branch.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("branch", "range", before.alias("before"), F.sum("n").over(branch).alias("size"))
    within = F.row_number().over(Window.partitionBy("branch", "range").orderBy(*order))
    return (
        ranges.withColumn("within", within)
        .join(offsets, ["branch", "range"])
        .withColumn("place", F.col("before") + F.col("within") - 1)
        .drop("within", "before", "range")
    )


def levels_above(size: int) -> int:
    """How often ``size`` nodes are joined until one remains."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


class Block:
    """Aligned neighbours of one branch and the nodes above them, as far as the
    branch (of ``size`` nodes) goes on having more than one."""

    def __init__(self, digests: list[str], size: int, levels: int):
        self.levels = [digests]
        for _ in range(min(levels, levels_above(size))):
            below = self.levels[-1]
            self.levels.append([digest("".join(below[k : k + FANOUT])) for k in range(0, len(below), FANOUT)])
        self.sides: dict[tuple[int, int], tuple[str, str]] = {}

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def path(self, k: int) -> list[tuple[str, str]]:
        """What stands before and after node ``k`` and each node above it, among
        those that are digested together."""
        found = []
        for level, nodes in enumerate(self.levels[:-1]):
            if (level, k) not in self.sides:
                start = k - k % FANOUT
                self.sides[level, k] = "".join(nodes[start:k]), "".join(nodes[k + 1 : start + FANOUT])
            found.append(self.sides[level, k])
            k //= FANOUT
        return found


def copied_path(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with this leaf has for itself, up to its root."""
    nodes = [leaf]
    for before, after in path:
        nodes.append(digest(before + nodes[-1] + after))
    return nodes


PATH = "array<struct<before: string, after: string>>"
_SIDE = pa.struct([("before", pa.string()), ("after", pa.string())])


def _block(nodes: pa.Table, levels: int) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("place")
    return nodes, Block(nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py(), levels)


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT**levels))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The tops of all blocks, as the nodes of a smaller table."""

    def climb(nodes: pa.Table) -> pa.Table:
        rows, block = _block(nodes, levels)
        size = -(-rows.column("size")[0].as_py() // FANOUT**levels)
        return pa.table({"branch": rows.column("branch")[:1], "place": rows.column("block")[:1], "size": [size], "digest": [block.top]})

    wanted = _blocks(nodes.select("branch", "place", "size", "digest"), levels)
    return wanted.groupBy("branch", "block").applyInArrow(climb, "branch string, place long, size long, digest string")


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``branch``, ``place`` and whole ``path`` of each node, given the paths of
    the blocks' tops."""

    def descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        rows, block = _block(nodes, levels)
        rest = above.column("path")[0].as_py()
        paths = [[{"before": b, "after": a} for b, a in block.path(k)] + rest for k in range(len(rows))]
        return pa.table({"branch": rows.column("branch"), "place": rows.column("place"), "path": pa.array(paths, pa.list_(_SIDE))})

    return _with_blocks(nodes, above, levels).applyInArrow(descend, f"branch string, place long, path {PATH}")


def _with_blocks(nodes: DataFrame, above: DataFrame, levels: int):
    own = above.select("branch", F.col("place").alias("block"), "path").groupBy("branch", "block")
    return _blocks(nodes, levels).groupBy("branch", "block").cogroup(own)


class Tree(NamedTuple):
    """Tables of nodes from the leaves upwards, each holding the tops of the
    blocks of the one before; the last has one node for each branch."""

    tables: list[DataFrame]
    levels: int

    @property
    def tops(self) -> DataFrame:
        return self.tables[-1].select("branch", "digest")


def build_tree(leaves: DataFrame, levels: int = LEVELS) -> Tree:
    """A tree for each branch of ``leaves`` (``branch``, ``place``, ``size``,
    ``digest``)."""
    tables = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 1
    while most > 1 or len(tables) == 1:
        tables.append(stored(_tops(tables[-1], levels), "tree"))
        most = -(-most // FANOUT**levels)
    return Tree(tables, levels)


def _top_paths(tree: Tree, paths: DataFrame) -> DataFrame:
    """Paths of the lowest blocks' tops, from those of the branches' tops."""
    for nodes in reversed(tree.tables[1:-1]):
        paths = stored(_paths(nodes, paths, tree.levels), "paths")
    return paths


def verified_rows(
    documents: DataFrame,
    columns: Sequence[str],
    branch: str,
    order: str,
    received: Mapping[str, str] | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """Build the manifest of ``documents`` and check received values against it.

    Rows are digested over ``columns`` and ordered by ``order`` within
    ``branch``; equal ones by digest, and NULL comes first in both.  ``received``
    names, for columns that were delivered anew, the column that holds the
    received value; a row whose received values differ is a version of its own.

    Per row: ``order``, ``leaf``, ``subroot`` (its branch's top), ``root``,
    ``proof_sha256`` (digest of all digests beside its path, from the leaf up),
    ``version`` (the nodes copied for the received row, leaf and root included;
    empty if nothing changed), ``folded_root`` (the root that the received row
    gives with the stored digests beside it) and ``verified``: both roots agree.
    """
    received = received or {}
    own_branch = F.when(F.col(branch).isNull(), "").otherwise(F.concat(F.lit("="), F.col(branch).cast("string")))
    rows = documents.select(
        F.col(order).alias("row"),
        own_branch.alias("branch"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([F.col(received.get(c, c)) for c in columns]).alias("received"),
    )
    leaves = stored(numbered(stored(rows, "leaves"), ["row", "digest"]), "numbered-leaves")
    tree = build_tree(leaves, levels)
    tops = tree.tops.withColumnsRenamed({"branch": "of"}).withColumn("branch", F.lit(""))
    crown = build_tree(stored(numbered(tops, ["of"]), "branches"), levels)
    start = crown.tables[-1].select("branch", "place", F.array().cast(PATH).alias("path"))
    above = _paths(crown.tables[0], _top_paths(crown, start), levels)
    branches = crown.tables[0].select("branch", "place", "of").join(above, ["branch", "place"])
    top_places = branches.select(F.col("of").alias("branch"), F.lit(0).cast("long").alias("place"), "path")
    paths = _top_paths(tree, stored(top_places, "paths"))

    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        rows, block = _block(nodes, levels)
        rest = [(side["before"], side["after"]) for side in above.column("path")[0].as_py()]
        rest_text = "".join(b + a for b, a in rest)
        stored_nodes = copied_path(block.top, rest)
        subroot = stored_nodes[levels_above(rows.column("size")[0].as_py()) - len(block.levels) + 1]
        proofs, versions, folded = [], [], []
        for k, (leaf, now) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("digest", "received")))):
            path = block.path(k)
            proofs.append(digest("".join(b + a for b, a in path) + rest_text))
            nodes_copied = copied_path(now, path + rest)
            versions.append(nodes_copied if now != leaf else [])
            folded.append(nodes_copied[-1])
        return pa.table(
            {
                "row": rows.column("row"),
                "leaf": rows.column("digest"),
                "subroot": [subroot] * len(rows),
                "root": [stored_nodes[-1]] * len(rows),
                "proof_sha256": proofs,
                "version": pa.array(versions, pa.list_(pa.string())),
                "folded_root": folded,
            }
        )

    kind = leaves.schema["row"].dataType.simpleString()
    schema = f"row {kind}, leaf string, subroot string, root string, proof_sha256 string, version array<string>, folded_root string"
    proven = _with_blocks(leaves, paths, levels).applyInArrow(prove, schema)
    return proven.withColumnRenamed("row", order).withColumn("verified", F.col("folded_root") == F.col("root"))
