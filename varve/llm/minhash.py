"""Per-task routines for the Jaccard join: MinHash signatures and exact comparison within a tile."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from varve.llm.words import TokenizedTexts, lengths_to_offsets

HASH_LABEL_BYTES = 2
COLUMNS_PER_PRODUCT = 2048


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Return each text's distinct n-grams of ``shingle_words`` words, as sorted 64-bit hashes.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = TokenizedTexts(texts)
    hashes, _ = words.windows(shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        shingles = np.sort(
            hashes[start : max(end - shingle_words + 1, min(start + 1, end))]
        )
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


@dataclass(frozen=True)
class LSHForest:
    """Parameters of an LSH forest (Bawa, Condie and Ganesan, 2005).

    In each of the ``trees``, a set's path is the tree index followed by ``depth`` labels, one per
    MinHash. Two sets share a label with a probability equal to their Jaccard similarity.
    """

    trees: int = 32
    depth: int = 8
    seed: int = 0

    def prefix_bytes(self, prefix_length: int) -> int:
        return 1 + HASH_LABEL_BYTES * prefix_length

    def sign(
        self, shingle_sets: Sequence[np.ndarray], threshold: float
    ) -> tuple[list[bytes], np.ndarray]:
        """Return each non-empty set's concatenated paths and longest prefix match with its *probe*.

        The probe is a random subset that just meets ``threshold``, making it the hardest match the
        forest must find. Its MinHashes are a by-product of computing those of the full set.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1]
        probe_sizes = np.ceil(threshold * sizes).astype(np.int64)
        segment_starts = np.column_stack(
            [starts, starts + np.minimum(probe_sizes, sizes - 1)]
        ).ravel()
        hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=self.trees * self.depth, dtype=np.uint32) | 1
        )
        minima = np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, segment_starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        set_minhashes = np.minimum(minima[0::2], minima[1::2])
        probe_minhashes = np.where(
            (probe_sizes == sizes)[:, None], set_minhashes, minima[0::2]
        )

        is_match = (set_minhashes == probe_minhashes).reshape(
            len(shingle_sets), self.trees, self.depth
        )
        match_lengths = (
            np.logical_and.accumulate(is_match, axis=2).sum(axis=2).max(axis=1)
        )
        paths = np.empty(
            (len(shingle_sets), self.trees, self.prefix_bytes(self.depth)), np.uint8
        )
        paths[:, :, 0] = np.arange(self.trees)
        labels = (set_minhashes >> 1).astype(np.uint16)
        paths[:, :, 1:] = labels.view(np.uint8).reshape(
            len(shingle_sets), self.trees, -1
        )
        return [path.tobytes() for path in paths], match_lengths

    def shorten(
        self, probe_histogram: Mapping[int, int], threshold: float, recall: float
    ) -> int:
        """Return the longest prefix length, in labels, that achieves ``recall``.

        Both the empirical recall (the fraction of corpus probes that match at that length) and the
        theoretical recall for a pair exactly at ``threshold`` must reach the target.
        """
        num_probes = sum(probe_histogram.values())
        num_matched = 0
        for prefix_length in range(self.depth, 0, -1):
            num_matched += probe_histogram.get(prefix_length, 0)
            expected_recall = 1 - (1 - threshold**prefix_length) ** self.trees
            if expected_recall >= recall and num_matched >= recall * num_probes:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {recall} at {threshold}"
        )


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``left`` and ``right`` are boolean masks that select the sets on each side. Intersection sizes
    are computed as products of incidence matrices, after pruning shingles that occur in only one
    set, and sets with too many such shingles to reach the threshold.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles, set_ids = (
        shingles[order],
        np.repeat(np.arange(len(shingle_sets)), sizes)[order],
    )
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    is_candidate = (
        np.bincount(set_ids[is_shared], minlength=len(shingle_sets)) / sizes
        >= threshold
    )
    left = np.flatnonzero(left & is_candidate)
    right = np.flatnonzero(right & is_candidate)
    if not len(left) or not len(right):
        return left[:0], right[:0]

    keep_mask = is_shared & is_candidate[set_ids]
    shingles, set_ids = shingles[keep_mask], set_ids[keep_mask]
    columns = np.cumsum(np.append(False, shingles[1:] != shingles[:-1]))
    width = min(COLUMNS_PER_PRODUCT, columns[-1] + 1)
    intersections = np.zeros((len(left), len(right)))
    for start, end in pairwise(
        np.searchsorted(columns, range(0, columns[-1] + width + 1, width))
    ):
        incidence = np.zeros((len(shingle_sets), width), np.float32)
        incidence[set_ids[start:end], columns[start:end] % width] = 1
        intersections += incidence[left] @ incidence[right].T
    left_matches, right_matches = np.nonzero(
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    return left[left_matches], right[right_matches]
