"""Token ids of whole Arrow batches of texts, for tokenizers that never join words across white space.

Such a tokenizer gives a text the ids of its words in a row, so each distinct word of a
batch is encoded once and the ids are then put together with numpy.
"""

from __future__ import annotations

import sys
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewarden.llm.words import split_words

#: Letter runs joined into one string for each call of the tokenizer.
_AT_ONCE = 512

#: Size of the words whose ids an encoder keeps.
_KNOWN_BYTES = 24_000_000

#: Marks that may follow a word; its letters and they are encoded apart.
_TAIL = ".,;:!?"


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every range, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


@cache
def _divided_letters() -> str:
    """Letters that turn into a letter and a mark when written small and normalised, so a tokenizer may part a word at them."""
    letters = filter(str.isalpha, map(chr, range(sys.maxunicode + 1)))
    return "".join(letter for letter in letters if len(normalize("NFC", letter.lower())) > 1)


class WordEncoder:
    """Encodes texts word by word with the tokenizer in a file, whose vocabulary marks the ends of words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix or self._ids(["a b,; c"]) != self._ids(["a", "b", ",;", "c"]):
            raise ValueError(f"{path} doesn't encode words apart from each other")
        self.any_case = self._ids(["Ab"]) == self._ids(["ab"])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_ids, self.known_lengths = pa.array([], pa.string()), np.empty(0, np.uint32), np.empty(0, np.int64)

    def _ids(self, texts: list[str]) -> list[int]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [i for e in encoded for i in e.ids]

    def _letters(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of letter runs in a row, and how many each run has: an id that ends a word ends its run."""
        texts = runs.to_pylist()
        ids = [np.empty(0, np.uint32)]
        for i in range(0, len(texts), _AT_ONCE):
            ids.append(np.array(self._ids([" ".join(texts[i : i + _AT_ONCE])]), np.uint32))
        ids = np.concatenate(ids)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and how many each word has."""
        plain = pc.match_substring_regex(words, rf"^[^\PL{_divided_letters()}]+[{_TAIL}]*$")
        letters = pc.if_else(plain, pc.utf8_rtrim(words, characters=_TAIL), "")
        rest = pc.if_else(plain, pc.replace_substring_regex(words, r"^\pL+", ""), words)
        letters = (pc.ascii_lower(letters) if self.any_case else letters).dictionary_encode()
        rest = rest.dictionary_encode()

        full = pc.binary_length(letters.dictionary).to_numpy(zero_copy_only=False) > 0
        ids, run_lengths = self._letters(letters.dictionary.filter(pa.array(full)))
        letter_lengths = np.zeros(len(full), np.int64)
        letter_lengths[full] = run_lengths
        encoded = self.tokenizer.encode_batch_fast(rest.dictionary.to_pylist(), add_special_tokens=False)
        rest_ids = [np.array(e.ids, np.uint32) for e in encoded]

        lengths = np.concatenate([letter_lengths, [len(x) for x in rest_ids]]).astype(np.int64)
        parts = np.column_stack([letters.indices.to_numpy(), len(full) + rest.indices.to_numpy().astype(np.int64)])
        table, first = np.concatenate([ids, *rest_ids]), np.cumsum(lengths) - lengths
        return table[ranges(first[parts.ravel()], lengths[parts.ravel()])], lengths[parts].sum(1)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words among the known ones; new words are encoded and added.

        Most words of a text were in earlier ones, so they are encoded once, not once per batch. When the known
        words take more than _KNOWN_BYTES, the encoder starts anew.
        """
        if self.known.nbytes > _KNOWN_BYTES:
            self._forget()
        words = words.cast(pa.string())
        found = pc.index_in(words, self.known)
        new = words.filter(found.is_null())
        places = found.fill_null(0).to_numpy().astype(np.int64)
        places[found.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        ids, lengths = self.words(new)
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids = np.concatenate([self.known_ids, ids])
        self.known_lengths = np.concatenate([self.known_lengths, lengths])
        return places

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by the id ``end``, and where each text starts."""
        found = split_words(texts)
        coded = found.words.dictionary_encode()
        codes = self._learn(coded.dictionary)[coded.indices.to_numpy()]
        ids, lengths = self.known_ids, self.known_lengths
        first = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])[found.starts[1:]]
        flat = ids[ranges(first[codes], lengths[codes])]
        return np.insert(flat, ends, end).astype(np.uint32), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


@cache
def shared_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file that all tasks of a Python process use in turn, with the words it knows."""
    return WordEncoder(path)
