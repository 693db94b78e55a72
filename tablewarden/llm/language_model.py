"""Score documents with an n-gram language model counted on the same corpus, with stupid backoff.

Documents are dealt into blocks of some BLOCK_BYTES of text. Each block lists its different n-grams of
no, one and two words with their counts in the block; the n-gram of no words counts all words. The lists
are sorted by hash and partitioned by ranges of it. A range's counts are summed up over all blocks, and
the sums go back to the blocks in the order of their lists, where they are added up per document. So even
the most frequent n-gram has one entry per block, and every word and pair of the corpus is counted exactly.

The lists travel as packed bytes, one row per block and range. With very many blocks they get shorter, and
their cost nears that of one row per block and n-gram.

A pair seen LEAST times scores its count over the count of its first word; any other word scores
BACKOFF times its share of all words.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tablewarden.llm.words import mixed, slices, split_words, string_hashes
from tablewarden.session import new_run_folder

BLOCK_BYTES = 24_000_000
BACKOFF = 0.4
LEAST = 2

#: Text whose n-grams are summed up in one task.
RANGE_BYTES = 8_000_000

#: Stands for the n-gram of no words.
NO_WORDS = 0


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the number of its block to each row."""
    first, dealt = TaskContext.get().partitionId() << 32, 0
    for batch in slices(batches):
        ends = dealt + np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        dealt = int(ends[-1])
        yield pa.RecordBatch.from_arrays([pa.array(first + ends // BLOCK_BYTES), *batch.columns], ["block", *batch.schema.names])


def _packed(numbers: np.ndarray) -> bytes:
    """Unsigned integers as compressed bytes: first the lowest byte of each, then the next ones."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words and pairs of a batch.

    Returns hashes of the different words in lower case, in order; which of them each word is; the hash of each word with
    the word before; whether it has one; and where texts start.
    """
    found = split_words(texts)
    coded = found.words.dictionary_encode()
    different, codes = np.unique(string_hashes(pc.utf8_lower(coded.dictionary)), return_inverse=True)
    which = codes[coded.indices.to_numpy()]
    words = different[which]
    follows = np.ones(len(words), bool)
    follows[found.starts[:-1][found.counts > 0]] = False
    return different, which, mixed(mixed(np.roll(words, 1)) + words), follows, found.starts


def _texts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    return slices(rows.combine_chunks().to_batches())


def _summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in order, and the sum of ``n`` for each."""
    order = np.argsort(grams)
    grams = grams[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[starts], np.add.reduceat(n[order], starts)


def _listed(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a block in order, with their counts."""
    grams, counts = [np.array([NO_WORDS], np.uint64)], [np.array([0])]
    for batch in _texts(rows):
        words, which, pairs, follows, _ = _grams(batch.column("text"))
        counts[0] += len(which)
        different, n = np.unique(pairs[follows], return_counts=True)
        grams += [words, different]
        counts += [np.bincount(which, minlength=len(words)), n]
    return _summed(np.concatenate(grams), np.concatenate(counts))


def _list_grams(ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Lists of a block's n-grams and their counts, one row for each range of hashes."""
    limits = np.array([k * 2**64 // ranges for k in range(1, ranges)], np.uint64)

    def listed(rows: pa.Table) -> pa.Table:
        grams, counts = _listed(rows)
        edges = [0, *np.searchsorted(grams, limits), len(grams)]
        spans = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.table(
            {
                "block": pa.array([rows["block"][0].as_py()] * len(spans), pa.int64()),
                "range": pa.array([k for k, _ in spans], pa.int32()),
                "size": pa.array([span.stop - span.start for _, span in spans], pa.int64()),
                "grams": pa.array([_packed(np.diff(grams[span], prepend=np.uint64(0))) for _, span in spans], pa.binary()),
                "counts": pa.array([_packed(counts[span]) for _, span in spans], pa.binary()),
            }
        )

    return listed


def _add_up(lists: pa.Table) -> pa.Table:
    """Sums over all blocks for the n-grams of a range, in the order of each block's list."""
    sizes = lists["size"].to_numpy()
    grams = np.concatenate([np.cumsum(_unpacked(data, n), dtype=np.uint64) for data, n in zip(lists["grams"].to_pylist(), sizes)])
    counts = np.concatenate([_unpacked(data, n) for data, n in zip(lists["counts"].to_pylist(), sizes)])
    different, totals = _summed(grams, counts)
    sums = [_packed(totals[np.searchsorted(different, part)]) for part in np.split(grams, np.cumsum(sizes)[:-1])]
    return pa.table([lists["block"], lists["range"], lists["size"], pa.array(sums, pa.binary())], ["block", "range", "size", "sums"])


def _score_block(rows: pa.Table, sums: pa.Table) -> pa.Table:
    """Number of words and log score of each document of a block.

    Each different n-gram of a batch is looked up once, in the order of the block's list.
    """
    batches, known = [], [np.array([NO_WORDS], np.uint64)]
    for batch in _texts(rows):
        words, which, pairs, follows, starts = _grams(batch.column("text"))
        pairs, which_pair = np.unique(pairs[follows], return_inverse=True)
        known += [words, pairs]
        batches.append((batch.column("document"), words, which, pairs, which_pair, follows, starts))
    known, _ = np.unique(np.concatenate(known), return_counts=True)  # with counts numpy sorts, which is faster here than its hash table
    sums = sums.sort_by("range")
    totals = np.concatenate([_unpacked(data, n) for data, n in zip(sums["sums"].to_pylist(), sums["size"].to_numpy())]).astype(float)

    parts = []
    for documents, words, which, pairs, which_pair, follows, starts in batches:
        singles = totals[np.searchsorted(known, words)][which]
        together = np.zeros(len(which))
        together[follows] = totals[np.searchsorted(known, pairs)][which_pair]
        seen = together >= LEAST
        scores = np.log(np.where(seen, together / np.roll(singles, 1), BACKOFF * singles / totals[0]))
        text = np.repeat(np.arange(len(documents)), np.diff(starts))
        sums_of_scores = np.bincount(text, scores, minlength=len(documents)).astype(float)
        parts.append(pa.table([documents, pa.array(np.diff(starts)), pa.array(sums_of_scores)], ["document", "n_words", "log_score"]))
    return pa.concat_tables(parts)


@contextmanager
def _in_blocks(rows: DataFrame) -> Iterator[DataFrame]:
    """Write ``rows`` with their blocks, bucketed by block, so that texts aren't shuffled to meet their counts.

    The files lie in the shared folder. The session's catalog lists them only until the block ends; what was
    planned in it can still read them.
    """
    spark = rows.sparkSession
    dealt = rows.mapInArrow(_deal, StructType([StructField("block", LongType()), *rows.schema.fields]))
    name = f"language_model_blocks_{uuid.uuid4().hex}"
    writer = dealt.write.option("path", new_run_folder(spark, "language-model")).option("compression", "zstd")
    writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(name, format="parquet")
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def score_documents(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each document with n_words, log_score (sum over its words) and perplexity.

    Needs the column text. Returns ``document``: the whole input row, or its ``carry`` columns. Null and
    empty texts have no words, log_score 0 and a null perplexity. Equal rows are scored one by one.
    """
    rows = docs.select("text", F.struct(*(carry or ["*"])).alias("document"))
    ranges = max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES)
    with _in_blocks(rows) as dealt:
        lists = "block bigint, range int, size bigint, grams binary, counts binary"
        listed = dealt.select("block", "text").groupBy("block").applyInArrow(_list_grams(ranges), lists)
        sums = listed.groupBy("range").applyInArrow(_add_up, "block bigint, range int, size bigint, sums binary")
        result = StructType([rows.schema["document"], StructField("n_words", LongType()), StructField("log_score", DoubleType())])
        scored = dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(_score_block, result)
        return scored.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
