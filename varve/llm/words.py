"""Vectorized word splitting and hashing for batches of texts, using NumPy.

A word is a run of characters other than ASCII whitespace. Case and punctuation are preserved.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE}]+"

# 2**64 divided by the golden ratio, and a SplitMix64 multiplier. Both are odd.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that makes every output bit pseudorandom."""
    values = (values ^ (values >> 32)) * MIX_MULTIPLIER
    values = (values ^ (values >> 29)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def view_byte_8grams(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each 8-byte sliding window of ``data`` as a uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class TokenizedTexts:
    """The words of ``texts`` in order. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._joined = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self._joined, np.uint8)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        grams = view_byte_8grams(self._joined)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
        pending = np.arange(len(self))
        for offset in range(0, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                grams[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.spellings(pending)), np.uint64
        )
        return hashes

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at ``indices``."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self._joined[start:end] for start, end in spans]

    def spaced(
        self, values: np.ndarray, pad_width: int, pad_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-word ``values`` around each text. Return the array and each word's position."""
        positions = np.arange(len(self)) + pad_width * (self.owners + 1)
        padded = np.full(
            len(self) + pad_width * (len(self.counts) + 1), pad_value, values.dtype
        )
        padded[positions] = values
        return padded, positions

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the ``width``-gram starting at each word, and flag those that fit in their text."""
        padded, positions = self.spaced(self.hashes, width - 1, 0)
        num_windows = len(padded) - width + 1
        ngram_hashes = padded[:num_windows]
        for shift in range(1, width):
            ngram_hashes = (
                ngram_hashes * GOLDEN_RATIO_64 + padded[shift : shift + num_windows]
            )
        is_complete = np.arange(len(self)) + width <= self.bounds[1:][self.owners]
        return mix64(ngram_hashes[positions]), is_complete

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])
