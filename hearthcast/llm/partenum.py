"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Two sets with Jaccard similarity of at least t differ in at most k = n(1 - t)/t elements, where n is
the size of the smaller set. For each size band, the shingle domain is partitioned into groups and
each group into cells. A signature hashes a set's elements in one group with one cell left out, and
signatures are enumerated over all groups and cells. At least two differing elements are needed to
change every signature of a group, so with more than k/2 groups, two similar sets share a signature
in the smaller set's band.

This implementation uses more groups than that minimum. Similar sets then share several signatures,
so each set can skip its most frequent ones, which come from boilerplate, without missing a match.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from hearthcast.llm.arrays import (
    offsets,
    segment_sums,
    concat_ranges,
    mark_run_starts,
    mix64,
)
from hearthcast.llm.postings import Postings
from hearthcast.llm.words import Words

# A signature's owner ID is the set's tag followed by this many bits for the size band.
BAND_BITS = 6


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes for each text in a batch, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], n_words: int) -> Self:
        """Build shingle sets from lowercased texts. A text shorter than ``n_words`` forms a single shingle."""
        words = Words(texts, lower=True)
        starts, lengths = words.windows(n_words)
        hashes = words.run_hashes(starts, lengths)
        bounds = np.searchsorted(starts, words.bounds)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = mark_run_starts(hashes)
        distinct_mask[bounds[bounds < len(hashes)]] = True
        return cls(hashes[distinct_mask], np.diff(offsets(distinct_mask)[bounds]))

    def only(self, mask: np.ndarray) -> Self:
        """Return the sets selected by a boolean mask."""
        return type(self)(self.hashes[mask.repeat(self.sizes)], self.sizes[mask])

    def tags(self) -> np.ndarray:
        """Return a hash of each set, truncated to leave room for the band bits."""
        return (
            segment_sums(self.hashes, offsets(self.sizes)).view(np.int64) >> BAND_BITS
        )

    def checks(self) -> np.ndarray:
        """Return a checksum of each set. Sets with the same tag and checksum are treated as equal."""
        return segment_sums(mix64(self.hashes), offsets(self.sizes)).view(np.int64)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """Similarity threshold and signature scheme. ``cells`` and ``spare`` affect only performance.

    Attributes:
        shingle_words: number of words per shingle.
        percent: minimum Jaccard similarity for a match, as a percentage.
        cells: number of cells per group.
        spare: multiplier applied to the minimum required number of groups.
    """

    shingle_words: int = 5
    percent: int = 80
    cells: int = 3
    spare: float = 1.25

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.cells < 2
            or self.spare < 1
        ):
            raise ValueError(
                f"need shingle_words >= 1, 0 < percent <= 100, cells >= 2 and spare >= 1: {self}"
            )

    def links(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size and set sizes."""
        return 100 * overlap >= self.percent * (left_sizes + right_sizes - overlap)

    def _max_distance(self, size: np.ndarray) -> np.ndarray:
        return size * (100 - self.percent) // self.percent

    def signatures(self, sets: ShingleSets) -> Postings:
        """Generate each set's signatures in every band that could contain a match of equal or smaller size.

        Requires one or more sets, all non-empty. A posting's value is the minimum number of signatures
        that its owner shares with any matching set.
        """
        band = _size_band(sets.sizes)
        min_band = _size_band(-(-sets.sizes * self.percent // 100))
        band_postings = []
        while len(band):
            band_postings.append(self._signatures_in(sets, band))
            has_lower_band = band > min_band
            sets = sets.only(has_lower_band)
            band = band[has_lower_band] - 1
            min_band = min_band[has_lower_band]
        return Postings(*map(np.concatenate, zip(*band_postings)))

    def _signatures_in(self, sets: ShingleSets, band: np.ndarray) -> Postings:
        max_size = (1 << band) - 1
        n_groups = (self._max_distance(max_size) * self.spare / 2).astype(np.int64) + 1
        n_cells = n_groups * self.cells
        cell_bounds = offsets(n_cells)

        # Each cell covers a range of hash values, so its shingles are contiguous in the sorted set.
        cell_ids = (
            (sets.hashes >> 32) * n_cells.view(np.uint64).repeat(sets.sizes) >> 32
        ).view(np.int64)
        cell_counts = np.bincount(
            cell_ids + cell_bounds[:-1].repeat(sets.sizes), minlength=cell_bounds[-1]
        )
        cell_hashes = segment_sums(sets.hashes, offsets(cell_counts))

        def sum_by_group(values: np.ndarray) -> np.ndarray:
            return sum(values[offset :: self.cells] for offset in range(self.cells))

        def sum_other_cells(values: np.ndarray) -> np.ndarray:
            return sum_by_group(values).repeat(self.cells) - values

        # Unrelated sets share empty signatures, so emit those only if a match could differ in every non-empty one.
        is_nonempty = sum_other_cells(cell_counts) > 0
        n_nonempty = sum_by_group(is_nonempty.astype(np.int16))
        min_edits = segment_sums(
            np.sign(n_nonempty) + (n_nonempty == self.cells), offsets(n_groups)
        ).view(np.int64)
        min_shared = min_edits - self._max_distance(np.minimum(sets.sizes, max_size))
        used_idx = np.flatnonzero(is_nonempty | (min_shared < 1).repeat(n_cells))

        n_used = np.diff(np.searchsorted(used_idx, cell_bounds))
        key = mix64(
            (
                sum_other_cells(cell_hashes)
                + concat_ranges(band << 40, n_cells).view(np.uint64)
            )[used_idx]
        )
        return Postings(
            key,
            (sets.tags() << BAND_BITS | band).repeat(n_used),
            np.maximum(min_shared, 1).repeat(n_used),
        )
