"""Similarity join of texts on the Jaccard similarity of their sets of five-word shingles.

1. Each text gets a MinHash signature of TREES x DEPTH values. The first values of each tree are
   hashed into one key, and texts that share a key meet.
2. All keys take the same number of values: the most at which a pair at the least similarity still
   meets in some tree with the target recall (``prefix_depth``).
3. Texts that meet are put into clusters, through links to the least text of each node only, and
   each cluster compares its shingle sets exactly, in blocks, and counts links inside the task. So
   a large group of near copies costs a row per text and block, not one per pair.

Equal texts are joined once, as one text. Characters of scripts without spaces between words, such as
Chinese, count as a word each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tablewarden.llm.components import connected
from tablewarden.llm.tables import checkpointed, text_key, texts_of
from tablewarden.llm.words import by_slices, mixed, spaced, split_words, string_hashes, windows

SHINGLE = 5
SIMILARITY = 0.8
TREES, DEPTH = 32, 8
RECALL = 0.999

#: Texts compared with each other at once.
BLOCK = 256


def prefix_depth(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix at which two texts of the given similarity meet in some tree with the target recall."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of each text; a shorter text with words is one shingle."""
    found = split_words(spaced(texts))
    hashes = string_hashes(found.words)
    # Fill texts of one to four words up, so that each has a window.
    missing = np.where(found.counts > 0, np.maximum(SHINGLE - found.counts, 0), 0)
    at = np.repeat(found.starts[1:], missing)
    starts = np.concatenate([[0], np.cumsum(found.counts + missing)])
    return windows(np.insert(hashes, at, np.uint64(0)), starts, SHINGLE)


def signatures(texts: pa.Array) -> np.ndarray:
    """One-permutation MinHash: the least shingle hash in each of TREES x DEPTH bins.

    A bin without a shingle takes the value of another bin, tried in an order that all texts share.
    """
    hashes, edges = shingles(texts)
    bins, empty = TREES * DEPTH, np.uint64(2**64 - 1)
    out = np.full((len(texts), bins), empty)
    text_of = np.repeat(np.arange(len(texts)), np.diff(edges))
    np.minimum.at(out.reshape(-1), text_of * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes)
    full, filled = out != empty, out.copy()
    open_rows = np.flatnonzero(full.any(1) & ~full.all(1))
    turn = 0
    while len(open_rows):
        turn += 1
        donors = (mixed(np.arange(bins) + turn * bins) % np.uint64(bins)).astype(np.int64)
        values = out[open_rows][:, donors]
        rows = filled[open_rows]
        take = (rows == empty) & (values != empty)
        rows[take] = mixed(values + np.uint64(turn))[take]
        filled[open_rows] = rows
        open_rows = open_rows[(rows == empty).any(1)]
    return filled


@F.arrow_udf(ArrayType(LongType()))
@by_slices
def _prefixes(texts: pa.Array) -> pa.Array:
    values = signatures(texts).reshape(len(texts), TREES, DEPTH)
    keys = np.tile(mixed(np.arange(TREES)), (len(texts), 1))
    for level in range(prefix_depth()):
        keys = mixed(keys * np.uint64(31) + values[:, :, level])
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * TREES, pa.array(keys.view(np.int64).ravel()))


@F.arrow_udf(ArrayType(LongType()))
@by_slices
def _shingle_sets(texts: pa.Array) -> pa.Array:
    hashes, edges = shingles(texts)
    sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(edges, edges[1:])]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(starts, pa.array(np.concatenate([np.empty(0, np.int64), *sets])))


def similar_pairs(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Whether the similarity of each pair (set of ``one``, set of ``other``) is high enough."""
    common, codes = np.unique(np.concatenate([*one, *other]), return_inverse=True)
    shared = np.zeros((len(one), len(other)), np.float32)
    row = np.repeat(np.arange(len(one) + len(other)), [len(s) for s in [*one, *other]])
    order = np.argsort(codes, kind="stable")
    codes, row = codes[order], row[order]
    for low in range(0, len(common), 8192):  # bounds the memory of the two tables below
        a, b = np.searchsorted(codes, [low, low + 8192])
        table = np.zeros((len(one) + len(other), min(8192, len(common) - low)), np.float32)
        table[row[a:b], codes[a:b] - low] = 1
        shared += table[: len(one)] @ table[len(one) :].T
    sizes = np.array([len(s) for s in one])[:, None] + np.array([len(s) for s in other]) - shared
    return shared >= SIMILARITY * sizes - 1e-6


def _roots(links: np.ndarray) -> np.ndarray:
    """Least member of each connected part of a symmetric table of links."""
    root = np.arange(len(links))
    while True:
        following = np.where(links, root, len(links)).min(1)
        following = np.minimum(root, following)
        following = following[following]
        if (following == root).all():
            return root
        root = following


def _compare(group: pa.Table) -> pa.Table:
    """Links inside one block or between two: per text the number of links, and a text it is connected to."""
    keys = group.column("key").to_pylist()
    order = sorted(range(len(keys)), key=keys.__getitem__)
    keys, side = [keys[i] for i in order], group.column("side").to_numpy()[order]
    sets = group.column("shingles").combine_chunks()
    sets = [sets[i].values.to_numpy() for i in order]
    links = np.eye(len(keys), dtype=bool)
    one, other = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    if len(other):
        between = similar_pairs([sets[i] for i in one], [sets[i] for i in other])
        links[np.ix_(one, other)], links[np.ix_(other, one)] = between, between.T
    else:
        links |= similar_pairs(sets, sets)
    return pa.table({"a": keys, "b": [keys[r] for r in _roots(links)], "n": links.sum(1) - 1})


def link_texts(docs: DataFrame) -> DataFrame:
    """Classes of similar texts: (key, class_key, n_links), for each text with a link.

    ``key`` is the ``text_key`` of a text, ``class_key`` the least key among all texts connected to
    it by links, and n_links the number of other texts whose similarity to it is at least SIMILARITY.
    Null texts and texts without words have no shingles and no links.
    """
    texts = docs.select(text_key(F.col("text")).alias("key"), "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    forest = texts.select("key", _prefixes("text").alias("prefixes"))
    forest = checkpointed(forest.groupBy("key").agg(F.first("prefixes").alias("prefixes")))
    nodes = forest.select("key", F.explode("prefixes").alias("node"))
    meeting = nodes.groupBy("node").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most")
    clusters = checkpointed(connected(nodes.join(meeting, "node").select(F.col("key").alias("a"), F.col("least").alias("b"))))

    # Large clusters are cut into blocks, and every pair of blocks is compared in a task of its own.
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sets = texts_of(texts, clusters.select(F.col("node").alias("key"))).select("key", _shingle_sets("text").alias("shingles"))
    sets = sets.join(members, F.col("key") == F.col("node")).select("key", "component", "blocks", "block", "shingles")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")
    dealt = sets.select("key", "component", "block", "shingles", partner).select(
        "key",
        "component",
        F.least("block", "partner").alias("one"),
        F.greatest("block", "partner").alias("other"),
        (F.col("block") > F.col("partner")).cast("int").alias("side"),
        "shingles",
    )
    found = checkpointed(dealt.groupBy("component", "one", "other").applyInArrow(_compare, "a binary, b binary, n bigint"))
    classes = connected(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("n").alias("n_links")).where("n_links > 0")
    return counts.join(classes, F.col("a") == F.col("node")).select(
        F.col("a").alias("key"), F.col("component").alias("class_key"), "n_links"
    )


def join_similar(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every document with the class of texts it belongs to and its number of links.

    Needs the column text. Returns ``document`` (the whole input row, or its ``carry`` columns), key
    (of its text), class_key and n_links. Equal texts are one text: they share a class and don't count
    as links. All texts without words, null ones too, are each in the class of their own text.
    """
    classes = checkpointed(link_texts(docs))
    rows = docs.select(F.struct(*(carry or ["*"])).alias("document"), text_key(F.col("text")).alias("text_key"))
    return rows.join(classes, F.col("text_key") == F.col("key"), "left").select(
        "document",
        F.col("text_key").alias("key"),
        F.coalesce("class_key", "text_key").alias("class_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep one document of each class of similar or equal texts, with the columns of ``docs``.

    The text with the most links stays, as it stands for its class best; ties go by the key, and
    among equal texts to the least row.
    """
    joined = checkpointed(join_similar(docs, carry=[c for c in docs.columns if c != "text"]))
    best = joined.groupBy("class_key").agg(F.max(F.struct("n_links", "key")).alias("best")).select("best.key")
    # Equal texts are combined before the join, so that each task sends one of them.
    rows = docs.select(text_key(F.col("text")).alias("text_key"), F.struct("*").alias("document"))
    different = rows.groupBy("text_key").agg(F.min("document").alias("document"))
    return different.join(best, F.col("text_key") == F.col("key"), "left_semi").select("document.*")
