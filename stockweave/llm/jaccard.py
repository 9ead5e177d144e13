"""Filter bounds for Jaccard similarity joins on sets sorted in a global token order."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

_HASH_BITS = 57


class JaccardThreshold:
    """Bounds for the prefix, length and positional filters, in exact integer arithmetic.

    Sizes and positions are integer arrays; :meth:`met` also accepts Spark columns.
    """

    def __init__(self, similarity: float) -> None:
        if not 0.01 <= similarity <= 1:
            raise ValueError(
                f"the similarity must lie between 0.01 and 1, not {similarity}"
            )
        self._part, self._whole = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )

    def met(self, overlap, size, other_size):
        """Check whether two sets sharing ``overlap`` tokens meet the threshold."""
        return overlap * (self._part + self._whole) >= (size + other_size) * self._part

    def least_overlap(self, size, other_size):
        """Return the minimum overlap two sets need to meet the threshold."""
        return -(-(size + other_size) * self._part // (self._part + self._whole))

    def most_differences(self, size, other_size):
        """Return the maximum size of the symmetric difference of two similar sets."""
        return size + other_size - 2 * self.least_overlap(size, other_size)

    def smallest_partner(self, size):
        """Return the minimum size of a similar set."""
        return -(-size * self._part // self._whole)

    def largest_partner(self, size, position=0):
        """Return the maximum size of a similar set that shares no token before ``position``."""
        return (size - position) * (self._part + self._whole) // self._part - size

    def prefix_length(self, size):
        """Return the length of the prefix that must share a token with any similar set."""
        return size - self.smallest_partner(size) + 1


def to_frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Bucket counts into logarithmic frequency classes from 0 to 127."""
    return np.minimum(4 * np.log2(np.maximum(counts, 1)), 127).astype(np.uint8)


def encode_frequency_classes(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Store the frequency class in the high bits of each hash, so that rare tokens sort first."""
    return classes.astype(np.uint64) << np.uint64(_HASH_BITS) | strip_frequency_classes(
        hashes
    )


def extract_frequency_classes(tokens: np.ndarray) -> np.ndarray:
    """Extract the frequency class from the high bits of each token."""
    return tokens >> np.uint64(_HASH_BITS)


def strip_frequency_classes(tokens: np.ndarray) -> np.ndarray:
    """Clear the frequency class bits of each token."""
    return tokens & np.uint64((1 << _HASH_BITS) - 1)
