"""A Merkle manifest of a dataset, with a proof for every record.

Records are hashed into leaves, and the leaves of one tree (one language, say)
are ordered and numbered. Runs of 1,024 consecutive leaves form a superblock:
each is reduced to one top node on its own, the tops form superblocks of the next
tier, and so on up to the root of the tree; the roots form one last tree.

Proofs then travel down the same tiers. The nodes of a superblock meet the outer
nodes above its top (one row a superblock) in a cogroup, which finishes the local
levels, joins both parts of every proof and folds the received record with it. No
task ever holds more than one superblock, however many leaves a tree has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.common import settled, type_of

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels within one superblock, which therefore has up to 1,024 nodes.
BLOCK_LEVELS = 10
OUTER = "tree long, position long, path array<string>, subroot string, root string"


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a record: ``-`` for each null, else the value's length in bytes, ``:`` and the value."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(f) for f in fields]), 256)


def digest(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_of(nodes: list[str], total: int, height: int = BLOCK_LEVELS) -> list[list[str]]:
    """The levels of one superblock from ``nodes`` up to its top.

    ``total`` counts the nodes of the whole tree at the height of ``nodes``: a tree
    stops growing where one node is left, while a superblock that is alone only at
    the end of a larger tree is hashed on.
    """
    levels = [nodes]
    while total > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
        total = (total + 1) // 2
    return levels


def siblings(levels: list[list[str]], index: int) -> list[str]:
    """The steps from a node to the top: ``<`` or ``>`` and the sibling on that side, or ``=`` without one."""
    steps = []
    for level in levels[:-1]:
        other = index ^ 1
        steps.append("=" if other == len(level) else ("<" if other < index else ">") + level[other])
        index >>= 1
    return steps


def fold(node: str, path: Sequence[str]) -> str:
    """The root that ``node`` leads to along ``path``."""
    for step in path:
        node = digest(step[1:], node) if step[0] == "<" else digest(node, step[1:])
    return node


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0) and ``total`` within each ``tree``.

    Rows are sorted over all tasks; only one row a task and tree is combined.
    """
    placed = settled(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    pieces = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn("total", F.sum("n").over(Window.partitionBy("tree")))
    return placed.join(pieces.drop("n"), ["tree", "part"]).withColumn("position", F.expr("place - first + before")).drop("place", "part", "first", "before")


def in_blocks(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.shiftright("position", height)).groupBy("tree", "block")


def tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every superblock: the nodes of the next tier."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        total = int(block["total"].iloc[0])
        top = levels_of(block["node"].tolist(), total, height)[-1][0]
        return pd.DataFrame({"tree": [block["tree"].iloc[0]], "position": [block["position"].iloc[0] >> height], "total": [-(-total >> height)], "node": [top]})

    return in_blocks(nodes.select("tree", "position", "total", "node"), height).applyInPandas(reduce, "tree long, position long, total long, node string")


def tiers_of(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the tiers above them, up to one node a tree."""
    tiers = [nodes]
    largest = nodes.agg(F.max("total")).first()[0] or 1
    while largest > 1:
        tiers.append(settled(tops(tiers[-1], height)))
        largest = -(-largest >> height)
    return tiers


def paths(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """The path of every node of a tier to the root, given those of the tier above."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        levels = levels_of(block["node"].tolist(), int(block["total"].iloc[0]), height)
        rest = list(above["path"].iloc[0])
        found = [siblings(levels, i) + rest for i in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "position": block["position"], "path": found, "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0]})

    above = outer.withColumnRenamed("position", "block").groupBy("tree", "block")
    return in_blocks(nodes.select("tree", "position", "total", "node"), height).cogroup(above).applyInPandas(join, OUTER)


def merkle_manifest(
    docs: DataFrame, received: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS, tree: str = "lang", order: str = "doc_id", height: int = BLOCK_LEVELS
) -> DataFrame:
    """Leaf, roots and proof of every record, and whether the record as received still leads to the root.

    One tree is built for each value of ``tree`` (null has its own) with leaves in
    ascending ``order``, and one over their roots. ``received`` names, for some fields,
    the columns that hold the values as received; the others are taken as they are.
    A superblock has ``height`` levels.

    Returns one row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof`` (the steps of ``siblings``), ``folded_root`` and ``verified``. Rows with
    the same ``order`` (null comes first) stand in the order of their digests, so the
    roots depend on the rows alone; repeated rows have leaves of their own. An empty
    table gives an empty manifest. Other columns play no part.
    """
    received = dict(received or {})
    leaf = record_digest([F.col(f) for f in fields])
    changed = F.lit(False)
    for field, column in received.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(column))
    arrived = F.when(changed, record_digest([F.col(received.get(f, f)) for f in fields]))
    leaves = settled(docs.select(F.col(tree).alias("name"), F.col(order).alias("id"), leaf.alias("node"), arrived.alias("arrived")))

    names = numbered(leaves.select(F.lit(0).cast("long").alias("tree"), "name").distinct(), ["name"])
    trees = settled(names.select("name", F.col("position").alias("number"), F.col("total").alias("n_trees")))
    planted = leaves.join(F.broadcast(trees) if trees.count() <= 10_000 else trees, leaves["name"].eqNullSafe(trees["name"]))
    nodes = settled(numbered(planted.select(F.col("number").alias("tree"), "id", "node", "arrived"), ["id", "node"]))
    nodes = nodes.withColumn("id", F.col("id").cast("string"))  # pandas would turn a column of integers and nulls into floats

    tiers = tiers_of(nodes, height)
    subroots = tiers[-1].join(trees, F.col("tree") == F.col("number")).select(
        F.lit(0).cast("long").alias("tree"), F.col("number").alias("position"), F.col("n_trees").alias("total"), "node"
    )
    crown = tiers_of(settled(subroots), height)
    outer = crown[-1].select("tree", F.lit(0).cast("long").alias("position"), F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    for tier in reversed(crown[:-1]):
        outer = paths(tier, outer, height)
    outer = outer.drop("subroot", "tree").join(crown[0].select("position", F.col("node").alias("subroot")), "position")
    outer = outer.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "path", "subroot", "root")
    for tier in reversed(tiers[1:-1]):
        outer = paths(tier, outer, height)

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        levels = levels_of(block["node"].tolist(), int(block["total"].iloc[0]), height)
        rest = list(above["path"].iloc[0])
        proofs = [siblings(levels, i) + rest for i in range(len(block))]
        folded = [fold(a or n, p) for n, a, p in zip(block["node"], block["arrived"], proofs)]
        return pd.DataFrame({"doc_id": block["id"], "leaf": block["node"], "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0], "proof": proofs, "folded_root": folded})

    above = outer.withColumnRenamed("position", "block").groupBy("tree", "block")
    proved = in_blocks(nodes, height).cogroup(above).applyInPandas(prove, "doc_id string, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return proved.withColumn("doc_id", F.col("doc_id").cast(type_of(docs, order))).withColumn("verified", F.col("folded_root") == F.col("root"))
