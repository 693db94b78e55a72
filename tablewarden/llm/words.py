"""Words, word windows and their hashes for whole Arrow batches of texts.

A word is a run of characters other than the six ASCII white-space characters.
The functions work on one batch at a time with numpy and Arrow kernels, so a
task needs memory for one batch, whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers that mix the words of a window into one 64-bit hash.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

#: A character of a script that puts no spaces between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

#: Text handled at once inside a task.
SLICE_BYTES = 8_000_000


@dataclass(frozen=True)
class Words:
    """The words of a batch: document i has words ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    words: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def documents(self) -> np.ndarray:
        """Index of the document of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts with about SLICE_BYTES of text; a longer single text stays whole."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES)) + 1), len(texts)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield start, end - start
    pa.default_memory_pool().release_unused()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text."""
    for batch in batches:
        for start, rows in _parts(batch.column(column)):
            yield batch.slice(start, rows)


def by_slices(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Apply a function of a column of texts to about SLICE_BYTES of text at a time."""

    @wraps(function)
    def whole(texts: pa.Array) -> pa.Array:
        results = [function(texts.slice(start, rows)) for start, rows in _parts(texts)]
        return pa.concat_arrays(results) if results else function(texts)

    return whole


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        words = words.filter(pa.array(full))
    return Words(starts, words)


def spaced(texts: pa.Array) -> pa.Array:
    """Set each character of scripts without spaces between words apart, so that it counts as a word."""
    if not pc.any(pc.match_substring_regex(texts, UNSPACED)).as_py():
        return texts
    return pc.replace_substring_regex(texts, UNSPACED, r" \1 ")


def per_document(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each document's range (0 for an empty one); the ranges follow each other."""
    sums = np.zeros(len(starts) - 1, np.int64)
    full = starts[1:] > starts[:-1]
    if full.any():
        sums[full] = np.add.reduceat(values, starts[:-1][full], dtype=np.int64)
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on all input bits."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash per string, equal in every task; each distinct string of the batch is hashed once."""
    coded = strings.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[coded.indices.to_numpy()] if len(strings) else np.empty(0, np.uint64)


def windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` words, and the range of windows of each document.

    Windows do not cross documents; a document with fewer words has none.
    """
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    edges = np.concatenate([[0], np.cumsum(counts)])
    if not edges[-1]:
        return np.empty(0, np.uint64), edges
    n = len(hashes) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _STEP + hashes[i : i + n]
    first = np.arange(edges[-1]) + np.repeat(starts[:-1] - edges[:-1], counts)
    return mixed(out[first]), edges


def repeated(values: np.ndarray) -> np.ndarray:
    """True for each value that occurs twice or more."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[at] == values
