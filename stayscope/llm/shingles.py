"""Word shingle sets as sorted hash arrays, and candidate filters for a Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from stayscope.llm.ragged import Ragged
from stayscope.llm.words import hash_words, split_words

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words``, and the Jaccard ``threshold`` at which texts count as similar."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 0.1 to 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def overlap_share(self) -> Fraction:
        """The minimum overlap that makes two sets similar, as a fraction of their summed sizes."""
        return self.ratio / (1 + self.ratio)

    @cached_property
    def band_ends(self) -> np.ndarray:
        """Exclusive upper bound of each size band. Similar sets are in the same or adjacent bands."""
        ends = [1]
        while len(ends) < 2 or ends[-2] < 2**31:
            ends.append(int(ends[-1] * max(1 / self.ratio, Fraction(3, 2))) + 1)
        return np.array(ends)

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.band_ends, sizes, "right")

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length of each set for prefix filtering.

        Under any global ordering, the prefixes of similar sets share at least one shingle.
        """
        min_overlap = -(-sizes * self.ratio.numerator // self.ratio.denominator)
        return np.minimum(sizes - min_overlap + 1, sizes)

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than the shingle size yields one shingle, or none if it has no words. The top
        byte of each hash sorts shingles by descending length, since long ones tend to be rare.
        """
        words = hash_words(split_words(texts))
        padding = self.words - 1
        counts = words.codes.lengths
        # Pad after each text so that shingles never cross text boundaries.
        indices = (
            np.arange(len(words.codes.values)) + padding * words.codes.row_numbers()
        )
        total = len(indices) + padding * len(counts)
        hashes = np.zeros(total + padding, np.uint64)
        sizes = np.zeros(total + padding, np.int32)
        hashes[indices] = words.hashes[words.codes.values]
        sizes[indices] = words.sizes[words.codes.values]
        shingle_hashes = np.zeros(total, np.uint64)
        shingle_lengths = np.zeros(total, np.int32)
        for offset in range(self.words):
            shingle_hashes += hashes[offset : offset + total]
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_lengths += sizes[offset : offset + total]
        keys = (255 - np.minimum(shingle_lengths, 255)).astype(
            np.uint64
        ) << 56 | shingle_hashes >> 8
        starts = words.codes.offsets[:-1] + padding * np.arange(len(counts))
        shingles = Ragged.of_ranges(
            keys, starts, np.maximum(counts - padding, counts > 0)
        )
        for row in shingles:
            row.sort()
        return shingles.where(~shingles.repeats())

    def signatures(self, sets: Ragged, bands: np.ndarray) -> Ragged:
        """Build an XOR bitmap signature for each set, as wide as the largest set in its band.

        Each shingle flips one bit. A shared shingle flips the same bit in both signatures, so their
        Hamming distance is at most the size of the sets' symmetric difference (Sandes, Teodoro and
        Melo, 2020).
        """
        widths = 64 * -(-self.band_ends[bands] // 64)
        rows = sets.row_numbers()
        bit_indices = (np.cumsum(widths) - widths)[rows] + sets.values.view(
            np.int64
        ) % widths[rows]
        parity = np.bincount(bit_indices, minlength=widths.sum()) & 1
        return Ragged.of_lengths(np.packbits(parity).view(np.int64), widths // 64)


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    if not len(second):
        return 0
    return int(
        np.count_nonzero(second.take(second.searchsorted(first), mode="clip") == first)
    )
