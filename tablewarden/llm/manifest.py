"""A Merkle tree over a data set: one digest for all rows, and a short proof for each row.

Every row is a leaf. The leaves of a group, in the order of their key, are hashed in pairs, level by level,
up to the group's own root; the groups' roots, in the order of the groups, likewise give the root of all.

The tree is cut into blocks of 2^LEVELS neighbouring nodes, so a large group is spread over many tasks. Each
block is reduced to one node, and the nodes of all blocks are leaves of the next, much smaller tree, up to a
single one. On the way back, the outer nodes that a block needs meet its own nodes in one cogrouped task. It
rebuilds the block, joins the inner and the outer part of each proof, and folds the claimed leaves to a root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.tables import checkpointed, with_lookup
from tablewarden.operators.ordering import with_position

#: Levels of the tree inside a block.
LEVELS = 12

#: First characters of a proof's steps: the other node stands before or after, or there is none.
BEFORE, AFTER, ALONE = "<", ">", "-"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256, in lowercase hex, of the fields in a row: `-` for null, else the byte count, `:` and the value as text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], height: int) -> Iterator[list[str]]:
    """The nodes of a block on each of its levels, from the bottom to its single top node."""
    yield nodes
    for _ in range(height):
        nodes = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        yield nodes


def _inner_steps(levels: list[list[str]], place: int) -> list[str]:
    """The other nodes that a node needs to reach the top of its block."""
    steps = []
    for nodes in levels[:-1]:
        other = place ^ 1
        steps.append(ALONE if other >= len(nodes) else (BEFORE if other < place else AFTER) + nodes[other])
        place //= 2
    return steps


def _fold(node: str, steps: list[str]) -> str:
    for step in steps:
        node = _digest(step[1:] + node if step[0] == BEFORE else node + step[1:])
    return node


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Add the block of each node, and how many levels it has: all that its tree needs, LEVELS at most."""
    needed = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    return nodes.withColumn("block", F.shiftright("place", LEVELS)).withColumn("height", F.least(needed, F.lit(LEVELS)))


def _reduce(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place")
    *_, top = _levels(block["node"].tolist(), int(block["height"].iloc[0]))
    return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1], "node": top})


def _extend(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Steps from each node of a block to the root of its tree, of which ``outer`` has those beyond the block."""
    nodes = nodes.sort_values("place", ignore_index=True)
    levels = list(_levels(nodes["node"].tolist(), int(nodes["height"].iloc[0])))
    beyond = list(outer["steps"].iloc[0])
    return nodes[["tree", "place", "node"]].assign(steps=[_inner_steps(levels, i) + beyond for i in range(len(nodes))])


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Finish the proofs of a block of leaves, and fold what the rows claim to be."""
    found = _extend(leaves, outer)
    claimed = leaves.sort_values("place", ignore_index=True)["claimed"]
    return pd.DataFrame(
        {
            "tree": found["tree"],
            "place": found["place"],
            "proof_sha256": [_digest("".join(step[1:] for step in steps)) for steps in found["steps"]],
            "folded_root": [_fold(node, steps) for node, steps in zip(claimed, found["steps"])],
        }
    )


def _trees(nodes: DataFrame) -> list[DataFrame]:
    """The nodes in their blocks, and the smaller trees above them, up to trees of a single block."""
    trees = [_in_blocks(nodes)]
    while not trees[-1].where("block > 0").isEmpty():
        below = trees[-1]
        tops = below.groupBy("tree", "block").applyInPandas(_reduce, "tree bigint, place bigint, node string")
        sizes = below.groupBy("tree").agg((F.max("block") + 1).alias("size"))
        trees.append(checkpointed(_in_blocks(tops.join(sizes, "tree"))))
    return trees


def _with_steps(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    together = nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "place"))
    return together.applyInPandas(_extend, "tree bigint, place bigint, node string, steps array<string>")


def _steps_above(trees: list[DataFrame]) -> DataFrame:
    """Steps from each block of the lowest nodes to the root of its tree: (tree, place, steps)."""
    none = F.array().cast("array<string>")
    steps = checkpointed(trees[-1].select("tree", F.col("block").alias("place"), none.alias("steps")).distinct())
    for nodes in reversed(trees[1:]):
        steps = checkpointed(_with_steps(nodes, steps).drop("node"))
    return steps


def _roots(trees: list[DataFrame]) -> DataFrame:
    return trees[-1].groupBy("tree", "block").applyInPandas(_reduce, "tree bigint, place bigint, node string").select("tree", "node")


def build_manifest(leaves: DataFrame, group: str, key: str, leaf: str, claimed: str | None = None) -> DataFrame:
    """Every row of ``leaves`` with subroot, root, proof_sha256, folded_root and verified.

    ``leaf`` names a column of digests (see leaf_digest). Groups are in the order of ``group``, their rows in
    that of ``key``, nulls first and texts compared byte by byte; rows with equal keys go by their digest.
    ``proof_sha256`` is the digest of the other nodes on the way to the root. ``folded_root`` is the root that
    follows from a row's ``claimed`` digest (by default its leaf) and these nodes; the row is ``verified`` if
    it equals the root. A table without rows gives none.
    """
    named = [F.col(column).alias(name) for column, name in ((group, "group"), (key, "key"), (leaf, "node"), (claimed or leaf, "claimed"))]
    order = [F.col(name).asc_nulls_first() for name in ("group", "key", "node")]
    placed = with_position(leaves.select(F.struct("*").alias("row"), *named), order, "at")
    sizes = placed.groupBy("group").agg(F.min("at").alias("start"), F.count("*").alias("size"))
    groups = with_position(sizes, [F.col("group").asc_nulls_first()], "tree")
    nodes = _in_blocks(with_lookup(placed, groups, ["group"]).withColumn("place", F.col("at") - F.col("start")))
    trees = _trees(nodes.select("tree", "place", "node", "size"))

    subroots = checkpointed(_roots(trees))
    last = _trees(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "node", F.lit(subroots.count()).alias("size")))
    root = _roots(last).first()
    ends = _with_steps(last[0], _steps_above(last)).select(F.col("place").alias("tree"), F.col("node").alias("subroot"), F.col("steps").alias("last_steps"))
    ends = checkpointed(ends)
    outer = with_lookup(_steps_above(trees), ends, ["tree"]).select("tree", "place", F.concat("steps", "last_steps").alias("steps"))

    together = nodes.select("tree", "place", "node", "claimed", "block", "height").groupBy("tree", "block").cogroup(outer.groupBy("tree", "place"))
    proofs = together.applyInPandas(_prove, "tree bigint, place bigint, proof_sha256 string, folded_root string")
    proven = with_lookup(nodes.select("tree", "place", "row").join(proofs, ["tree", "place"]), ends, ["tree"])
    proven = proven.withColumn("root", F.lit(root.node if root else None))
    return proven.select("row.*", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
