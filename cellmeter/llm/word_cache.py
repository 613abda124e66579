"""Token ids of texts by way of their distinct words.

Byte-level tokenizers split a text into pieces before they merge bytes, and a
blank between two other characters always starts a new piece. So a text can be
cut at its blanks, and each distinct word is encoded once while a worker
remembers it. A text in which blanks touch other white space is encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a worker remembers; when full it starts afresh.
CACHED_WORDS = 1_000_000
#: Characters that are cut up at a time.
BLOCK_CHARS = 4_000_000
#: Longer words are encoded each time they occur.
LONGEST_CACHED = 100

#: Stands before the first word of a text and before a text that is encoded whole; both have no blank before them.
_START = "\x00"
_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_WHOLE = f" {_SPACE}|{_SPACE} |{_START}"


def _written(words: list[str]) -> list[str]:
    """The words as they stand in their texts: after a blank, or at the start."""
    return [w[1:] if w[:1] == _START else " " + w for w in words]


class WordCache:
    """Encodes texts with ``encode``, which turns a list of strings into little-endian 32-bit ids.

    With a ``limit`` of 0 it remembers no words.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = CACHED_WORDS,
                 block_chars: int = BLOCK_CHARS):
        self._encode = encode
        self._block_chars = block_chars
        self._limit = limit
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one block of texts after another: all ids, and where each text's ids start and end."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + self._block_chars, "right")))
            yield self._block(texts.slice(start, stop - start))
            start = stop

    def _block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.match_substring_regex(texts, _WHOLE)
        marked = pc.binary_join_element_wise(_START, texts, "")
        words = pc.split_pattern(marked, " ")
        if pc.any(whole).as_py():
            single = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int32()), marked)
            words = pc.if_else(whole, single, words)
        coded = words.flatten().dictionary_encode()
        ids, lengths = self._ids(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        starts, sizes = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(starts[codes] - ends[:-1], sizes)
        places += np.arange(len(places))
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        return ids[places], ends[np.concatenate([[0], np.cumsum(counts)])]

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._limit:
            if len(self._known) > self._limit:
                self._known.clear()
            new = [word for word in words if word not in self._known]
            found = dict(zip(new, self._encode(_written(new))))
            self._known |= {word: ids for word, ids in found.items() if len(word) <= LONGEST_CACHED}
            values = [found.get(word) or self._known.get(word, b"") for word in words]
        else:
            values = list(self._encode(_written(words)))
        return np.frombuffer(b"".join(values), "<u4"), np.fromiter(map(len, values), np.int64, len(values)) // 4
