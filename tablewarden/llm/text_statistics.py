"""Counts and ratios that describe a whole text, computed batch by batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewarden.llm.words import Words, mixed, per_document, repeated, split_words, string_hashes, windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: What SHAPES holds besides the counts, each for one whole text.
SHAPES = [
    "mean_word",  # code points per word
    "distinct_words",  # share of different words
    "same_as_before",  # share of words equal to the word before
    "top_word",  # share of the most frequent word
    "symbols_per_word",
    "repeat_share",  # share of words in repeated windows
    "dup_line_share",
    "words_per_line",
    "letters",  # shares of bytes by kind
    "capitals",
    "digits",
    "stops",
    "non_ascii",
    "long_words",  # share of words over 20 code points
]


def _byte_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars)] = 1
    return table


_KINDS = {
    "letters": _byte_table(bytes(range(65, 91)) + bytes(range(97, 123))),
    "capitals": _byte_table(bytes(range(65, 91))),
    "digits": _byte_table(b"0123456789"),
    "stops": _byte_table(b".,;:!?"),
    "non_ascii": _byte_table(bytes(range(128, 256))),
}


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    first = np.frombuffer(texts.buffers()[1], offset_type)[texts.offset] if len(texts) else 0
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[first : first + starts[-1]] if data is not None else np.empty(0, np.uint8)
    return flat, starts


def repeated_line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word and equal an earlier line of the text; all lines that hold a word."""
    lists = pc.split_pattern(texts, "\n")
    lines, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    full = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy(zero_copy_only=False) > 0
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))[full]
    keys = mixed(string_hashes(lines.filter(pa.array(full))) + mixed(text_of))
    _, first = np.unique(keys, return_index=True)
    n_lines = np.bincount(text_of, minlength=len(texts))
    return n_lines - np.bincount(text_of[first], minlength=len(texts)), n_lines


def repeated_word_flags(hashes: np.ndarray, found: Words) -> np.ndarray:
    """True for each word inside a five-word window that occurs twice or more in its text."""
    keys, edges = windows(hashes, found.starts, REPEAT_WINDOW)
    text_of = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    again = repeated(mixed(keys + mixed(text_of)))
    first = np.arange(len(keys)) + np.repeat(found.starts[:-1] - edges[:-1], np.diff(edges))
    flags = np.zeros(len(hashes), bool)
    for i in range(REPEAT_WINDOW):
        flags[first[again] + i] = True
    return flags


def text_counts(texts: pa.Array, shapes: bool = False) -> dict[str, np.ndarray]:
    """The COUNTS of each text, and its SHAPES if asked for; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    found = split_words(texts)
    hashes = string_hashes(found.words)
    chars = pc.utf8_length(found.words).to_numpy(zero_copy_only=False)
    flat, starts = _bytes_of(texts)
    dup_lines, lines = repeated_line_counts(texts)
    in_repeats = repeated_word_flags(hashes, found)
    n_symbols = per_document(_byte_table(SYMBOLS.encode())[flat], starts)
    out = {
        "n_words": found.counts,
        "word_chars": per_document(chars, found.starts),
        "n_symbols": n_symbols,
        "n_dup_lines": dup_lines,
        "n_repeat_words": per_document(in_repeats, found.starts),
    }
    if not shapes:
        return out

    words, size = np.maximum(found.counts, 1), np.maximum(np.diff(starts), 1)
    ordered = np.sort(mixed(hashes) >> np.uint64(24) | (found.documents.astype(np.uint64) << np.uint64(40)))
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, int)
    owner = (ordered[new] >> np.uint64(40)).astype(np.int64)
    top = np.zeros(len(texts))
    np.maximum.at(top, owner, np.diff(np.append(new, len(ordered))))
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.empty(0, bool)
    out |= {
        "mean_word": out["word_chars"] / words,
        "distinct_words": np.bincount(owner, minlength=len(texts)) / words,
        "same_as_before": per_document(same, found.starts) / words,
        "top_word": top / words,
        "symbols_per_word": n_symbols / words,
        "repeat_share": out["n_repeat_words"] / words,
        "dup_line_share": dup_lines / np.maximum(lines, 1),
        "words_per_line": found.counts / np.maximum(lines, 1),
        "long_words": per_document(chars > 20, found.starts) / words,
    }
    return out | {name: per_document(table[flat], starts) / size for name, table in _KINDS.items()}
