"""Pack tokenized documents into training windows that all hold the same mixture of sources.

Each source is a queue of tokens. Deficit round-robin fills one window after the other: a
queue gets its share of the window in whole tokens, and the fraction it is owed is carried
into the next window. What each queue has given after any number of windows then has a
closed form (``Mixture.given``), so every task can start at the window where its documents
belong, with the deficits carried up to there, and no task has to see all windows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tablewarden.llm.tables import checkpointed, stored, with_lookup
from tablewarden.llm.tokens import WordEncoder, ranges
from tablewarden.llm.words import slices

WINDOW = 2048
END_OF_TEXT = 1


class Mixture:
    """How many tokens each queue has given when any number of tokens has been packed."""

    def __init__(self, totals: list[int], weights: list[float] | None = None):
        """``weights`` are the target shares; by default each queue's share of all tokens, so all end together.

        Where a queue runs dry early, a new phase begins in which the others share its part. Queues
        without a weight come last.
        """
        self.totals = np.array(totals, np.int64)
        self.weights = np.array(weights or np.zeros(len(totals)), float)
        weighted = self.weights > 0
        self.dry = np.full(len(totals), np.inf)  # tokens per unit of weight when the queue is empty
        self.dry[weighted] = self.totals[weighted] / self.weights[weighted]
        self.ends = np.unique(self.dry[weighted])
        self.starts = [self._before(phase)[-1] for phase in range(len(self.ends) + 1)]
        self.total = sum(self.totals.tolist())

    @lru_cache(maxsize=64)
    def _before(self, phase: int) -> list[int]:
        """Tokens that the first 0, 1, 2, ... queues have given when a phase begins."""
        given = np.zeros_like(self.totals)
        if phase > len(self.ends):
            given = self.totals
        elif phase:
            end = self.ends[phase - 1]
            given = np.where(self.dry <= end, self.totals, np.minimum(self.totals, (self.weights * end).astype(np.int64)))
        return [0, *np.cumsum(given).tolist()]

    def given(self, packed: int, queue: int) -> tuple[int, int]:
        """Tokens given by a queue, and by all queues before it, when ``packed`` tokens are packed in all.

        The rest of a phase is split between two halves of the queues in proportion and rounded down,
        then inside the half, and so on, in exact integers: counts never fall, always add up, and stay
        within a few tokens of the share. The work grows with the logarithm of the number of queues.
        """
        phase = bisect_right(self.starts, min(packed, self.total)) - 1
        start, end = self._before(phase), self._before(phase + 1)
        rest, before = min(packed, self.total) - self.starts[phase], 0
        low, high = 0, len(self.totals)
        while high - low > 1:
            middle = (low + high) // 2
            left, both = (end[k] - start[k] - end[low] + start[low] for k in (middle, high))
            left = rest * left // both if both else 0
            if queue < middle:
                rest, high = left, middle
            else:
                rest, before, low = rest - left, before + left, middle
        return start[queue + 1] - start[queue] + rest, start[queue] + before

    def taken(self, packed: np.ndarray) -> np.ndarray:
        """Tokens given by each queue [position, queue] when ``packed`` tokens are packed in all."""
        return np.array([[self.given(int(n), queue)[0] for queue in range(len(self.totals))] for n in packed])

    def window_of(self, queue: int, position: int) -> int:
        """The last window that begins before or at a position of a queue."""
        low, high = 0, self.total // WINDOW + 1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.given(middle * WINDOW, queue)[0] <= position else (low, middle)
        return low


def tokenize(docs: DataFrame, encoder: Callable[[], WordEncoder]) -> DataFrame:
    """Ids of each text (little-endian 32-bit), with its place among the task's tokens of the same source."""
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    added = [("ids", BinaryType()), ("n", LongType()), ("task", IntegerType()), ("before", LongType())]
    schema = StructType([*rows.schema.fields[:2], *[StructField(name, kind) for name, kind in added]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, seen, task = encoder(), {}, TaskContext.get().partitionId()
        for batch in slices(batches):
            ids, starts = codec.encode(batch.column("text"), END_OF_TEXT)
            counts, before = np.diff(starts), []
            for source, n in zip(batch.column("source").to_pylist(), counts.tolist()):
                before.append(seen.get(source, 0))
                seen[source] = before[-1] + n
            binary = pa.Array.from_buffers(
                pa.binary(), len(counts), [None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], binary, pa.array(counts), pa.array(np.full(len(counts), task, np.int32)), pa.array(before, pa.int64())],
                names=schema.names,
            )

    return stored(rows.mapInArrow(encode, schema), "tokens")


def _cut(batch: pa.RecordBatch, queues: dict[str | None, int], mixture: Mixture) -> Iterator[list[np.ndarray]]:
    """Pieces of the batch's documents: row, start, length, sequence, offset."""
    start, n = (batch.column(c).to_numpy() for c in ("start", "n"))
    queue = np.array([queues[source] for source in batch.column("source").to_pylist()], np.int64)
    for q in np.unique(queue).tolist():
        rows = np.flatnonzero(queue == q)
        begin, end = start[rows], start[rows] + n[rows]
        low, high = mixture.window_of(q, int(begin.min())), mixture.window_of(q, int(end.max()) - 1)
        edges, earlier = np.array([mixture.given(window * WINDOW, q) for window in range(low, high + 2)], np.int64).T
        earlier = np.diff(earlier)
        first, last = (np.searchsorted(edges, x, "right") - 1 for x in (begin, end - 1))
        window, row = ranges(first, last - first + 1), np.repeat(np.arange(len(rows)), last - first + 1)
        piece, piece_end = np.maximum(begin[row], edges[window]), np.minimum(end[row], edges[window + 1])
        full = piece_end > piece
        row, window, piece, piece_end = row[full], window[full], piece[full], piece_end[full]
        yield [rows[row], piece - begin[row], piece_end - piece, low + window, earlier[window] + piece - edges[window]]


def pack(docs: DataFrame, encoder: Callable[[], WordEncoder], weights: dict[str | None, float] | None = None) -> DataFrame:
    """Pack all documents into windows of WINDOW tokens; only the last window may be shorter.

    Needs doc_id, source and text. ``encoder`` makes the encoder inside each task. ``weights``
    are target shares by source, by default each source's share of all tokens; sources without a
    weight come when the others are used up. Every source is a queue of its own; one whose share is below
    a token per window gives a token every few windows. Returns one row per piece: doc_id, start (tokens of the
    document before it), length, ids_crc32, doc_tokens, sequence_id, offset, source. Every token,
    with one end-of-text id per document, is in exactly one piece. Null and empty texts are that id
    alone; a null source is a queue of its own; equal rows are packed one by one.
    """
    tokens = tokenize(docs, encoder)
    by_task = checkpointed(tokens.groupBy("task", "source").agg(F.sum("n").alias("n")))
    sources = by_task.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source").collect()
    queues = {row.source: i for i, row in enumerate(sources)}
    mixture = Mixture([row.n for row in sources], [weights.get(row.source, 0.0) for row in sources] if weights else None)
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = checkpointed(by_task.select("task", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("task_start")))
    placed = with_lookup(tokens, places, ["task", "source"]).withColumn("start", F.col("task_start") + F.col("before"))
    rows = placed.select("doc_id", "source", "ids", "n", "start")
    counts = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([rows.schema["doc_id"], *[StructField(c, LongType()) for c in counts], rows.schema["source"]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            texts = [ids.as_buffer() for ids in batch.column("ids")]
            for row, start, length, sequence, offset in _cut(batch, queues, mixture):
                crc = [zlib.crc32(texts[i].slice(4 * s, 4 * k)) for i, s, k in zip(row.tolist(), start.tolist(), length.tolist())]
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(at),
                        *[pa.array(x, pa.int64()) for x in (start, length, crc)],
                        batch.column("n").take(at),
                        *[pa.array(x.astype(np.int64)) for x in (sequence, offset)],
                        batch.column("source").take(at),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(cut, schema)
