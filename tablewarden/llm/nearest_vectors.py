"""Nearest vectors by inner product, found through cross-polytope hashing.

A fast pseudo-random rotation (random signs and a Hadamard transform, three times) turns a vector; the
signed axis nearest to the result is its hash. TABLES rotations give as many tables of cells. A vector is
filed once, in the table whose axis comes nearest to it, so the tables together are no larger than the
data. A query probes all cells of all tables whose axis is near enough to it, and the vectors filed there
are ranked by their exact inner product.

How near is enough follows from the data: the true neighbours of at most SAMPLE queries are found by
comparing them with every vector, and the limit is set so that RECALL of those neighbours lie in probed
cells. Vectors without any structure need about half of all cells, clustered ones a few.

Cells lie side by side on a line that is cut into groups of equal size, one task each, so a cell with very
many vectors is divided. Of equal vectors, only as many are kept per batch as a result can name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tablewarden.llm.tables import checkpointed
from tablewarden.llm.words import mixed

TABLES = 4
RECALL = 0.96
SAMPLE = 256

#: Least number of groups, and bytes of vectors (in double precision) in a group before there are more.
GROUPS = 16
GROUP_BYTES = 64_000_000

#: Numbers held at once in a matrix of vectors or scores.
_AT_ONCE = 4_000_000

_FILED = "group int, probes boolean, ids array<bigint>, vector {}"
_FOUND = "ids array<bigint>, key bigint, nearest array<struct<less: double, id: bigint>>"


@dataclass(frozen=True)
class Axes:
    """The signed axes of all rotations for vectors of up to ``width`` components."""

    width: int

    @property
    def cells(self) -> int:
        return 2 * TABLES * self._padded

    @property
    def _padded(self) -> int:
        return 1 << (self.width - 1).bit_length()

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Inner product of each vector, scaled to length one, with every signed axis."""
        n, size = len(vectors), self._padded
        start = np.zeros((n, size))
        start[:, : self.width] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        start /= np.linalg.norm(start, axis=1, keepdims=True)
        turned = []
        for signs in np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, 3, size)):
            now = start
            for flips in signs:
                now = _hadamard(now * flips)
            turned += [now, -now]
        return np.concatenate(turned, axis=1)


def _hadamard(vectors: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, scaled so that lengths stay as they are."""
    n, size = vectors.shape
    step = 1
    while step < size:
        pairs = vectors.reshape(n, -1, 2, step)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        step *= 2
    return vectors.reshape(n, size) / np.sqrt(size)


@dataclass(frozen=True)
class Layout:
    """How many vectors each cell has, how they are dealt into groups, and which cells a query probes."""

    axes: Axes
    counts: np.ndarray
    groups: int
    least: float
    wanted: int

    def group(self, cells: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Group of vectors that lie at these shares (0 to 1) of their cells."""
        starts = np.cumsum(self.counts) - self.counts
        places = (starts[cells] + shares * self.counts[cells]) / self.counts.sum()
        return np.minimum(places * self.groups, self.groups - 1).astype(np.int32)

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """Which cells each query probes: all that are near enough, and the nearest until enough vectors are met."""
        products = self.axes.products(queries)
        order = np.argsort(-products, axis=1)
        met = np.cumsum(self.counts[order], axis=1) - self.counts[order]
        probed = np.empty(products.shape, bool)
        np.put_along_axis(probed, order, (np.take_along_axis(products, order, axis=1) >= self.least) | (met < self.wanted), axis=1)
        return probed & (self.counts > 0)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last group of each cell."""
        cells = np.arange(len(self.counts))
        return self.group(cells, np.zeros(len(cells))), self.group(cells, np.ones(len(cells)))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _read(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, in double precision and filled up with zeros, some at a time."""
    for batch in batches:
        for start in range(0, len(batch), max(1, _AT_ONCE // width)):
            part = batch.slice(start, max(1, _AT_ONCE // width))
            lists = part.column("vector")
            lengths = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(part)), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            vectors = np.zeros((len(part), width))
            vectors[row, place] = lists.flatten().to_numpy(zero_copy_only=False)
            yield part.column("id").to_numpy(), vectors + 0.0


def _keys(vectors: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each vector."""
    odd = np.random.default_rng(1).integers(0, 2**63, vectors.shape[1], np.uint64) * np.uint64(2) + np.uint64(1)
    return mixed((mixed(vectors.view(np.uint64)) * odd).sum(axis=1, dtype=np.uint64))


def _survey(axes: Axes, sample_ids: np.ndarray, sample: np.ndarray, count: int) -> Callable:
    """Per task: how many vectors each cell has, and the sampled queries' nearest, with the query's nearness to their cell."""

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(axes.cells, np.int64)
        scores = np.full((len(sample), count), -np.inf)
        nearness = np.zeros((len(sample), count))
        products = axes.products(sample)
        for ids, vectors in _read(batches, axes.width):
            cells = axes.products(vectors).argmax(axis=1)
            counts += np.bincount(cells, minlength=axes.cells)
            now = sample @ vectors.T
            now[sample_ids[:, None] == ids] = -np.inf
            scores, nearness = np.hstack([scores, now]), np.hstack([nearness, products[:, cells]])
            best = np.argpartition(-scores, count - 1, axis=1)[:, :count]
            scores, nearness = np.take_along_axis(scores, best, axis=1), np.take_along_axis(nearness, best, axis=1)
        found = np.isfinite(scores)
        query = np.nonzero(found)[0]
        nearest = pa.StructArray.from_arrays([pa.array(query), pa.array(scores[found]), pa.array(nearness[found])], ["query", "score", "nearness"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([counts]), pa.ListArray.from_arrays(pa.array([0, len(nearest)], pa.int32()), nearest)], ["counts", "nearest"]
        )

    return survey


def _laid_out(rows: DataFrame, queries: DataFrame, axes: Axes, count: int) -> Layout:
    """Count the cells and find how near a cell must be, from the true neighbours of a sample of the queries."""
    sampled = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    ids, sample = (np.concatenate(parts) for parts in zip(*_read(sampled.to_batches(), axes.width)))
    schema = "counts array<bigint>, nearest array<struct<query: bigint, score: double, nearness: double>>"
    surveyed = checkpointed(rows.mapInArrow(_survey(axes, ids, sample, count), schema))
    counts = np.zeros(axes.cells, np.int64)
    for cell, n in surveyed.select(F.posexplode("counts")).groupBy("pos").sum("col").toLocalIterator():
        counts[cell] = n
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    nearest = surveyed.select(F.inline("nearest")).withColumn("rank", best).where(F.col("rank") <= count)
    least = nearest.agg(F.percentile("nearness", 1 - RECALL)).first()[0]
    groups = max(GROUPS, -(-int(counts.sum()) * axes.width * 8 // GROUP_BYTES))
    return Layout(axes, counts, groups, 0.0 if least is None else least, count + 1)


def _distinct(ids: np.ndarray, vectors: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the different rows in the order of their hash, then id, and where the rows of each hash start.

    Of rows with equal vectors, only the ``most`` with the least ids are kept.
    """
    keys = _keys(vectors)
    order = np.lexsort((ids, keys))
    fresh = np.ones(len(order), bool)
    new_key = keys[order[1:]] != keys[order[:-1]]
    fresh[1:] = new_key | (ids[order[1:]] != ids[order[:-1]])
    order, starts = order[fresh], np.flatnonzero(np.concatenate([[True], new_key])[fresh])
    if most is not None:
        rank = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
        order, starts = order[rank < most], np.flatnonzero(rank[rank < most] == 0)
    return order, starts


def _file_vectors(layout: Layout, kind: pa.DataType) -> Callable:
    """Deal vectors to the group of their cell; equal ones only as far as a result can name them."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _read(batches, layout.axes.width):
            kept, _ = _distinct(ids, vectors, layout.wanted)
            ids, vectors = ids[kept], vectors[kept]
            groups = layout.group(layout.axes.products(vectors).argmax(axis=1), _keys(vectors) / 2.0**64)
            yield _sent(groups, False, pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32), pa.array(ids)), vectors, kind)

    return file


def _file_queries(layout: Layout, kind: pa.DataType) -> Callable:
    """Send each query to all groups that hold a cell it probes; equal ones of a batch travel as one."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = layout.spans()
        for ids, vectors in _read(batches, layout.axes.width):
            order, starts = _distinct(ids, vectors)
            names = pa.ListArray.from_arrays(np.append(starts, len(order)).astype(np.int32), pa.array(ids[order]))
            vectors = vectors[order[starts]]
            query, cell = np.nonzero(layout.probed(vectors))
            changes = np.zeros((len(vectors), layout.groups + 1), np.int32)
            np.add.at(changes, (query, first[cell]), 1)
            np.add.at(changes, (query, last[cell] + 1), -1)
            query, group = np.nonzero(np.cumsum(changes, axis=1)[:, :-1])
            for start in range(0, len(query), max(1, _AT_ONCE // layout.axes.width)):
                part = slice(start, start + max(1, _AT_ONCE // layout.axes.width))
                yield _sent(group[part], True, names.take(pa.array(query[part])), vectors[query[part]], kind)

    return file


def _sent(groups: np.ndarray, probes: bool, ids: pa.Array, vectors: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    lists = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), vectors.shape[1]).cast(kind)
    columns = [pa.array(groups.astype(np.int32)), pa.array(np.full(len(groups), probes)), ids, lists]
    return pa.RecordBatch.from_arrays(columns, ["group", "probes", "ids", "vector"])


def _ranked(layout: Layout) -> Callable:
    """Nearest vectors of a group to each of its queries; a task gets the vectors first, then the queries."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, vectors, cells = [], None, None, None
        for batch in batches:
            queries = batch.filter(batch.column("probes"))
            members = batch.filter(pc.invert(batch.column("probes")))
            if len(members):
                members = pa.RecordBatch.from_arrays([members.column("ids").flatten(), members.column("vector")], ["id", "vector"])
                held += _read([members], layout.axes.width)
            if not len(queries) or not held:
                continue
            if ids is None:
                ids, vectors = (np.concatenate(parts) for parts in zip(*held))
                kept, _ = _distinct(ids, vectors, layout.wanted)
                ids, vectors = ids[kept], vectors[kept]
                parts = np.array_split(vectors, -(-vectors.size // _AT_ONCE))
                cells = np.concatenate([layout.axes.products(part).argmax(axis=1) for part in parts])
                longest = np.linalg.norm(vectors, axis=1).max()
            numbered = pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), queries.column("vector")], ["id", "vector"])
            for number, asked in _read([numbered], layout.axes.width):
                for start in range(0, len(asked), max(1, _AT_ONCE // len(ids))):
                    some = slice(start, start + max(1, _AT_ONCE // len(ids)))
                    yield _nearest(layout, queries.column("ids").take(pa.array(number[some])), asked[some], ids, vectors, cells, longest)

    return rank


def _nearest(layout: Layout, names: pa.Array, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, longest: float) -> pa.RecordBatch:
    """Best vectors for each query among those in cells that it probes, by exact score, then id.

    The matrix product finds the candidates; as its last digits depend on a vector's place in the matrix,
    the candidates are scored again one by one, so that equal vectors score the same.
    """
    scores = np.where(layout.probed(queries)[:, cells], queries @ vectors.T, -np.inf)
    least = np.full(len(queries), -np.inf)
    if len(ids) > layout.wanted:
        least = np.partition(scores, -layout.wanted, axis=1)[:, -layout.wanted]
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * longest
    query, member = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
    exact = (queries[query] * vectors[member]).sum(axis=1)
    order = np.lexsort((ids[member], -exact, query))
    counts = np.bincount(query, minlength=len(queries))
    order = order[np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < layout.wanted]
    nearest = pa.StructArray.from_arrays([pa.array(-exact[order]), pa.array(ids[member[order]])], ["less", "id"])
    ends = np.concatenate([[0], np.cumsum(np.minimum(counts, layout.wanted))]).astype(np.int32)
    columns = [names, pa.array(_keys(queries).view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), nearest)]
    return pa.RecordBatch.from_arrays(columns, ["ids", "key", "nearest"])


def find_nearest(vectors: DataFrame, queries: DataFrame, count: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` for each row of ``queries``: (query_id, rank, <key>, score).

    Both need an integer ``key`` and an array of numbers ``vector``; nearness is the inner product, in double
    precision. A row is never the neighbour of one with its own key. Equal scores go
    by the lesser key, and equal rows count once. A query gets all other rows if there are no more than ``count``. Rows whose key or
    vector is null, and vectors that are empty, all zeros or hold a null, NaN or infinity, take no part.
    Shorter vectors count as filled up with zeros.
    """
    single = isinstance(vectors.schema[vector].dataType.elementType, FloatType)
    typed, kind = ("array<float>", pa.list_(pa.float32())) if single else ("array<double>", pa.list_(pa.float64()))

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(typed).alias("vector")).where(F.col("id").isNotNull() & _usable(F.col("vector")))

    rows, asked = usable(vectors), usable(queries).distinct()
    width = rows.unionAll(asked).agg(F.max(F.size("vector"))).first()[0]
    result = f"query_id bigint, rank int, {key} bigint, score double"
    if width is None or asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], result)
    layout = _laid_out(rows, asked, Axes(width), count)
    filed = rows.mapInArrow(_file_vectors(layout, kind), _FILED.format(typed))
    sent = asked.mapInArrow(_file_queries(layout, kind), _FILED.format(typed))
    dealt = filed.unionAll(sent).repartitionById(layout.groups, "group").sortWithinPartitions("probes")
    found = dealt.mapInArrow(_ranked(layout), _FOUND)
    merged = found.groupBy("key", "ids").agg(F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, count + 1).alias("nearest"))
    each = merged.select(F.explode("ids").alias("query_id"), "nearest")
    others = F.slice(F.filter("nearest", lambda n: n["id"] != F.col("query_id")), 1, count)
    ranked = each.select("query_id", F.posexplode(others).alias("rank", "found"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("found.id").alias(key), (0.0 - F.col("found.less")).alias("score"))
