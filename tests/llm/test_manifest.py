"""The digest tree against a plain Python version that holds all rows at once."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablewarden.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each node the pairs (others before, others after) on its way."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = nodes[place // 2 * 2 : place // 2 * 2 + 2]
            path.append((run[: place % 2], run[place % 2 + 1 :]))
        places = [place // 2 for place in places]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def fold(node, path):
    for before, after in path:
        node = digest("".join([*before, node, *after]))
    return node


#: Groups of 21, 8, 1 and 3 rows, one of them without a name; some rows have no text.
ROWS = [(i, group, None if i % 6 == 0 else f"text ü {i}") for group, ids in ((None, range(21)), ("b", range(30, 38)), ("B", [50]), ("é", range(60, 63))) for i in ids]


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_a_tree_of_all_rows(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    docs = spark.createDataFrame(ROWS, "doc_id long, lang string, text string").repartition(3)
    texts = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf"), manifest.leaf_digest(F.col("doc_id"), texts).alias("claimed"))
    got = {r.doc_id: r for r in manifest.build_manifest(leaves, "lang", "doc_id", "leaf", "claimed").collect()}
    assert len(got) == len(ROWS)

    groups = [[row for row in ROWS if row[1] == name] for name in (None, "B", "b", "é")]
    trees = [tree([leaf(i, text) for i, _, text in rows]) for rows in groups]
    root, last = tree([subroot for subroot, _ in trees])
    for rows, (subroot, paths), end in zip(groups, trees, last):
        for (i, _, text), path in zip(rows, paths):
            path = path + end
            assert (got[i].subroot, got[i].root) == (subroot, root)
            assert got[i].proof_sha256 == digest("".join("".join(before + after) for before, after in path))
            changed = i % 5 == 0 and text is not None
            assert got[i].folded_root == fold(leaf(i, text + "!" if changed else text), path)
            assert got[i].verified != changed


def test_repeated_and_missing_keys_have_a_place(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, None)], "key long, tree string, node string")
    rows = docs.withColumn("leaf", manifest.leaf_digest(F.col("key"), F.col("node")))
    got = manifest.build_manifest(rows, "tree", "key", "leaf").collect()
    assert len(got) == 5 and all(r.verified for r in got)
    first, _ = tree([leaf(None, "z"), *sorted([leaf(1, "x"), leaf(1, "x"), leaf(1, "y")])])
    assert {r.root for r in got} == {tree([leaf(None, None), first])[0]}


def test_no_rows(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "k long, g string, leaf string"), "g", "k", "leaf").count() == 0
