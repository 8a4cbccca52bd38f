"""Vectorised word splitting and hashing over flat arrays, so tasks avoid per-word Python loops."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from hearthcast.llm.arrays import (
    offsets,
    owners,
    segment_sums,
    concat_ranges,
    prefix_sums,
    mix64,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# For lowercased text: a run of ASCII letters, digits and non-ASCII characters.
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Attributes:
        counts: the number of words in each text.
        bounds: the index of each text's first word, followed by the total word count.
    """

    def __init__(
        self, texts: list[bytes], pattern: str = WORD_PATTERN, lower: bool = False
    ):
        """``pattern`` must match a run of a single character class. ``lower`` lowercases A-Z only."""
        # The padding lets the last word be read eight bytes at a time.
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        self._data = joined.lower() if lower else joined
        word_chars = set(b"".join(re.findall(pattern.encode(), bytes(range(256)))))
        in_word = np.frombuffer(
            self._data.translate(bytes(byte in word_chars for byte in range(256))), bool
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.bounds = np.searchsorted(
            self._edges[::2], offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return int(self.bounds[-1])

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        starts = self._edges[::2]
        sizes = self._edges[1::2] - starts
        hashes = (
            mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * _HASH_BASE
        )

        long_word_idx = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            uint64_view[starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_offsets, 8)]
        )
        tail_hashes = segment_sums(
            mix64(tail_blocks + mix64(byte_offsets)), offsets(n_tail_blocks)
        )
        hashes[long_word_idx] = mix64(hashes[long_word_idx] + tail_hashes)
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        return prefix_sums(self.hashes * _powers(_HASH_BASE, len(self))), _powers(
            _HASH_BASE_INVERSE, len(self)
        )

    def run_hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of the ``length`` words at each index in ``starts``."""
        prefix_hashes, inverse_powers = self._polynomial
        return mix64(
            (prefix_hashes[starts + length] - prefix_hashes[starts])
            * inverse_powers[starts]
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words within a single text."""
        starts = np.flatnonzero(self.remaining >= length)
        return starts, self.run_hashes(starts, length)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of every n-gram. A non-empty text shorter than ``length`` is one window."""
        is_start = self.remaining >= length
        is_start[self.bounds[:-1][self.counts > 0]] = True
        starts = np.flatnonzero(is_start)
        return starts, np.minimum(self.remaining[starts], length)

    def spelling(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the words at the given indices."""
        byte_offsets = np.append(self._edges, len(self._data)).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers).take(
            2 * indices
        )

    def byte_starts(self) -> np.ndarray:
        """Return each word's byte offset in the texts joined by a one-byte separator."""
        return self._edges[::2] - 1
