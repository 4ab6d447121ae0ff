"""Token ids of many texts, encoding each distinct word once.

Tokenizers of the family this module serves fold case, drop white space and
never join characters across it, so a text's ids are its words' ids in a row.
A task therefore encodes each distinct word once and gathers the ids of whole
texts with numpy. A tokenizer of another kind is noticed when it is loaded and
encodes whole texts instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ridelens.llm.words import as_texts, coded_words, slices

CACHED_WORDS = 300_000
_PROBE = "The end. 'Tis 42 Naïve,\nwords; l'été über-All\t..x,y.  Größe, ñandú."
# Words of lower-case Latin letters with at most one full stop or comma behind:
# nothing in them is folded or split, so the model can encode them directly.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([.,]?)")


@dataclass
class Encoded:
    """Ids of consecutive texts, with the words they came from."""

    ids: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    words: pa.Array
    word_counts: np.ndarray


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``, optionally ending each with ``end_id``."""

    def __init__(self, path: str, end_id: int | None = None):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.end_id = end_id
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({chr(c): spell(chr(c))[0][0] for c in range(0xDF, 0x100)})
        self.known: dict[str, int] = {}
        self.flat = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.by_word = True
        texts = pa.array([_PROBE], pa.large_string())
        self.by_word = np.array_equal(self._by_word(texts).ids, self._whole(texts).ids)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self._ids(word)
        ids = [t.id for t in self.model.tokenize(plain[1].translate(self.spelling))]
        return ids + [t.id for t in self.model.tokenize(plain[2])] if plain[2] else ids

    def _find(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word lie in the store, encoding the words that are new."""
        at = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            found = [self._word_ids(words[i]) for i in new]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            first, end = len(self.starts) - 1, int(self.starts[-1])
            size = end + int(lengths.sum())
            if size > len(self.flat):
                self.flat = np.concatenate([self.flat[:end], np.empty(2 * size - end, np.uint32)])
            self.flat[end:size] = np.fromiter((i for ids in found for i in ids), np.uint32, size - end)
            self.starts = np.concatenate([self.starts, end + np.cumsum(lengths)])
            at[new] = first + np.arange(len(new))
            for i, k in zip(new[:max(0, CACHED_WORDS - len(self.known))].tolist(), range(first, first + len(new))):
                self.known[words[i]] = k
        return at

    def _by_word(self, texts: pa.Array) -> Encoded:
        codes, words, counts = coded_words(texts)
        at = self._find(words.to_pylist())
        starts, sizes = self.starts[at], self.starts[at + 1] - self.starts[at]
        per_word = sizes[codes]
        ends = np.cumsum(per_word)
        take = np.repeat(starts[codes] - (ends - per_word), per_word)
        take += np.arange(len(take))
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        ids = self.flat[take]
        self.starts = self.starts[:len(self.known) + 1]  # words beyond the cache are forgotten
        return Encoded(ids, np.diff(bounds), codes, words, counts)

    def _whole(self, texts: pa.Array) -> Encoded:
        found = [self._ids(t) for t in texts.to_pylist()]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        return Encoded(ids, lengths, *coded_words(texts))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, Encoded]]:
        """Ids of a column's texts (null as empty), a few megabytes of text at a time."""
        texts = as_texts(column)
        for start, stop in slices(texts):
            part = texts.slice(start, stop - start)
            got = self._by_word(part) if self.by_word else self._whole(part)
            if self.end_id is not None:
                got.ids = np.insert(got.ids, np.cumsum(got.lengths), self.end_id)
                got.lengths = got.lengths + 1
            yield start, stop, got


@lru_cache(maxsize=1)
def shared_encoder(path: str, end_id: int | None = None) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs one after the other, so words are not encoded anew in each."""
    return TextEncoder(path, end_id)


def binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of a numpy array as one Arrow row of bytes each."""
    values = np.ascontiguousarray(values)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
