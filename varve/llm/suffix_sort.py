"""Per-task routines for the suffix sort: select suffixes, or sort and compare a bucket of them.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the position
with the smallest hash among those at least ``lead`` bytes from the window's end. This depends only
on the window's content, so equal windows have their anchors at the same offset, and the suffixes at
those anchors share a prefix of ``lead`` bytes (Roberts et al., "Reducing Storage Requirements for
Biological Sequence Comparison", 2004). Consecutive windows usually share an anchor, so one suffix
and its left context (the bytes just before it) represent all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from varve.llm.words import GOLDEN_RATIO_64, view_byte_8grams, lengths_to_offsets, mix64

HASHED_BYTES = 8
POSITION_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays with one entry per anchor.

    ``owners`` is the index of the anchor's text. Within that text, ``starts`` is the start of its
    first window, ``places`` its position and ``ends`` the end of its last window. ``leads`` is the
    hash of the ``lead`` bytes starting at the anchor.
    """

    owners: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    ends: np.ndarray
    leads: np.ndarray


def find_anchors(texts: Sequence[bytes], window: int, lead: int) -> Anchors:
    """Return the anchors of all windows in ``texts``, ordered by text and position."""
    bounds = lengths_to_offsets([len(text) for text in texts])
    ngrams = view_byte_8grams(b"".join([*texts, bytes(window + HASHED_BYTES)]))
    minimizers = ngrams * GOLDEN_RATIO_64 & ~POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered, num_candidates = 1, window - lead + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    # Split runs of windows where the anchor changes, and where a text's windows begin and end.
    start_limits = np.maximum(bounds[:-1], bounds[1:] - window + 1)
    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_run_start[bounds] = is_run_start[start_limits] = True
    run_bounds = np.flatnonzero(is_run_start[: bounds[-1] + 1])
    text_idx = np.searchsorted(bounds, run_bounds[:-1], side="right") - 1
    is_valid = run_bounds[:-1] < start_limits[text_idx]
    text_idx = text_idx[is_valid]
    first_starts = run_bounds[:-1][is_valid]
    last_starts = run_bounds[1:][is_valid] - 1
    positions = (minimizers[first_starts] & POSITION_MASK).astype(np.int64)

    lead_hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, lead - HASHED_BYTES, HASHED_BYTES), lead - HASHED_BYTES):
        lead_hashes = mix64(lead_hashes ^ ngrams[positions + offset])
    base = bounds[text_idx]
    return Anchors(
        text_idx,
        first_starts - base,
        positions - base,
        last_starts + window - base,
        lead_hashes.view(np.int64),
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot on one column, and only rows equal to the
    pivot advance to the next column. Each step is vectorized across all unsorted partitions.
    """
    order = np.arange(len(keys))
    # Track the unsorted positions in ``order``, their current columns and the partition sizes.
    positions = np.arange(len(keys))
    columns = np.zeros(len(keys), np.int64)
    sizes = np.array([len(keys)])
    rng = np.random.default_rng(0)
    while len(positions):
        rows = order[positions]
        values = keys[rows, columns]
        pivots = np.repeat(
            values[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        subpartition_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        perm = np.argsort(subpartition_ids, kind="stable")
        order[positions] = rows[perm]
        subpartition_ids = subpartition_ids[perm]
        columns = (columns + (values == pivots))[perm]
        unsorted = (np.bincount(subpartition_ids)[subpartition_ids] > 1) & (
            columns < keys.shape[1]
        )
        positions = positions[unsorted]
        columns = columns[unsorted]
        sizes = np.bincount(subpartition_ids[unsorted])
        sizes = sizes[sizes > 0]
    return order


@dataclass(frozen=True)
class Strings:
    """Byte strings stored as the rows of a zero-padded matrix."""

    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes], max_length: int) -> "Strings":
        width = max_length + 8 - max_length % 8
        matrix = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        return cls(matrix, np.fromiter(map(len, strings), np.int64, len(strings)))

    def __getitem__(self, rows: np.ndarray) -> "Strings":
        return Strings(self.matrix[rows], self.lengths[rows])

    def keys(self) -> np.ndarray:
        """Return sort keys: eight bytes per column, then the length so that prefixes sort first."""
        return np.column_stack(
            [self.matrix.view(">u8"), self.lengths.astype(np.uint64)]
        )

    def shared_with_previous(self) -> np.ndarray:
        """Return each string's longest common prefix (LCP) length with the previous string.

        The first entry is 0.
        """
        mismatches = self.matrix[1:] != self.matrix[:-1]
        mismatches[:, -1] = True
        min_lengths = np.minimum(self.lengths[1:], self.lengths[:-1])
        return np.append(0, np.minimum(mismatches.argmax(axis=1), min_lengths))[
            : len(self.lengths)
        ]


def compare_bucket(
    before: Sequence[bytes],
    suffixes: Sequence[bytes],
    repeated: np.ndarray,
    window: int,
    lead: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort a bucket and find the windows that occur in it more than once.

    ``repeated`` flags rows already known to be repeated in full. Returns three lengths per row: how
    far its repeated windows extend left and right of the anchor (the right extent is 0 if there are
    none), and an upper bound on its suffix's LCP with any suffix outside the bucket.
    """
    right = Strings.of(suffixes, window)
    left = Strings.of([text[::-1] for text in before], window)
    keys = np.hstack([right.keys(), left.keys()])
    order = multikey_quicksort(keys)
    keys = keys[order]
    is_duplicate = np.append(False, (keys[1:] == keys[:-1]).all(axis=1))
    is_full_match = repeated.copy()
    is_full_match[order[is_duplicate | np.roll(is_duplicate, -1)]] = True

    distinct_rows = order[~is_duplicate]
    lcp = right[distinct_rows].shared_with_previous()
    left_extent, right_extent, boundary_lcp = np.zeros((3, len(order)), np.int64)
    is_candidate = (lcp >= lead) | (np.roll(lcp, -1) >= lead)
    if is_candidate.any():
        rows = distinct_rows[is_candidate]
        left_extent[rows], right_extent[rows] = _find_repeated_windows(
            lcp[is_candidate], left[rows], window, lead
        )

    # No suffix outside the bucket has a longer LCP with a row than the first or last suffix does.
    boundary_lengths = right.lengths[distinct_rows[[0, -1]]]
    lcp_with_first = np.minimum.accumulate(np.append(boundary_lengths[0], lcp[1:]))
    lcp_with_last = np.minimum.accumulate(
        np.append(lcp[1:], boundary_lengths[1])[::-1]
    )[::-1]
    boundary_lcp[distinct_rows] = np.maximum(lcp_with_first, lcp_with_last)
    return (
        np.where(is_full_match, left.lengths, left_extent),
        np.where(is_full_match, right.lengths, right_extent),
        boundary_lcp,
    )


def _find_repeated_windows(
    right_lcp: np.ndarray, left_contexts: Strings, window: int, lead: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeated windows extend left and right of each sorted suffix's anchor.

    The window that starts ``offset`` bytes before an anchor is repeated if another row matches that
    many bytes to the left and the remainder to the right. Rows that match on the right are
    contiguous when sorted by suffix, and rows that match on the left are contiguous when sorted by
    reversed left context.
    """
    prefix_groups = np.cumsum(right_lcp < lead).astype(np.uint64)
    order = multikey_quicksort(np.column_stack([prefix_groups, left_contexts.keys()]))
    ranks = np.argsort(order)
    left_lcp = np.where(
        right_lcp < lead, -1, left_contexts[order].shared_with_previous()
    )
    max_right_lcp = np.maximum(right_lcp, np.roll(right_lcp, -1))
    max_left_lcp = np.maximum(left_lcp, np.roll(left_lcp, -1))[ranks]

    left_extent, right_extent = np.zeros((2, len(order)), np.int64)
    for offset in range(window - lead + 1):
        rows = np.flatnonzero(
            (max_left_lcp >= offset) & (max_right_lcp >= window - offset)
        )
        run_keys = np.cumsum(right_lcp < window - offset)[rows] << 32
        run_keys |= np.cumsum(left_lcp < offset)[ranks[rows]]
        run_order = np.argsort(run_keys, kind="stable")
        duplicate_indices = np.flatnonzero(np.diff(run_keys[run_order]) == 0)
        matched_rows = rows[
            run_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
        ]
        left_extent[matched_rows] = offset
        right_extent[matched_rows] = np.maximum(
            right_extent[matched_rows], window - offset
        )
    return left_extent, right_extent
