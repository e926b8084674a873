"""Suffix-sort deduplication removes the same bytes as a brute-force count of all windows."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from varve.llm.queries import repeated_passages
from varve.llm.suffix_dedup import remove_repeated_spans
from varve.llm.suffix_sort import multikey_quicksort


def brute_force_dedup(
    texts: list[str | None], window: int
) -> list[tuple[int, list[bytes]]]:
    """Return the number of removed spans and the remaining byte segments for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if window_counts[data[offset : offset + window]] > 1:
                removed_mask[offset : offset + window] = b"\x01" * window
        runs = [
            (is_removed, bytes(byte for _, byte in run))
            for is_removed, run in groupby(
                zip(removed_mask, data), key=lambda pair: pair[0]
            )
        ]
        results.append(
            (
                sum(is_removed for is_removed, _ in runs),
                [run for is_removed, run in runs if not is_removed],
            )
        )
    return results


def assert_matches_brute_force(spark, rows, window: int, bucket_rows: int) -> None:
    docs_df = with_conflicting_columns(table(spark, "documents", rows))
    result = remove_repeated_spans(docs_df, window, bucket_rows).collect()
    expected = Counter(
        (
            doc_id,
            span_count,
            b"".join(segments),
            "".join(segment.decode(errors="ignore") for segment in segments),
        )
        for (doc_id, _), (span_count, segments) in zip(
            rows, brute_force_dedup([text for _, text in rows], window)
        )
    )
    actual = Counter(
        (row.doc.doc_id, len(row.spans), bytes(row.kept_bytes), row.kept_text)
        for row in result
    )
    assert actual == expected


@pytest.mark.parametrize(("rows", "values"), [(0, 2), (1, 2), (500, 2), (500, 1000)])
def test_multikey_quicksort_sorts(rows, values):
    keys = np.random.default_rng(0).integers(values, size=(rows, 6), dtype=np.uint64)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


def test_sample_matches_brute_force(spark):
    docs = read_rows(sample_dir("sf0.001"), "documents")
    expected = []
    for doc, (span_count, segments) in zip(
        docs, brute_force_dedup([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        remaining = b"".join(segments)
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(remaining),
                span_count,
                sha256(remaining).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        repeated_passages(spark, sample_dir("sf0.001"))
    ) == sorted(expected)


@pytest.mark.parametrize("bucket_rows", [40_000, 60])
def test_finds_duplicates_near_window_size_within_and_across_buckets(
    spark, bucket_rows
):
    rng = random.Random(0)
    passage = generate_text(0, 80)
    texts = []
    for seed in range(1, 120):
        start = rng.randrange(150)
        shared = passage[start : start + rng.randint(170, 200)]
        texts.append(
            generate_text(seed, rng.randrange(30))
            + shared
            + generate_text(-seed, rng.randrange(30))
        )
    for seed, size in enumerate((199, 200, 201), 1000):
        shared = generate_text(seed, 60).replace("é", "e")[:size]
        texts += [f"x{shared}x", f"y{shared}y", shared[:100], shared[100:]]
    texts += [f"{char}{generate_text(2000, 50)}{char}" for char in "😀😁☀ĀÀ"]
    texts += [
        *EDGE_CASE_TEXTS,
        "w" * 200,
        "v" * 201,
        "ab" * 400,
        generate_text(3000, 60) * 2,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(4000, 50)),
        (None, generate_text(4000, 70)),
        (0, generate_text(5, 90)),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (900, generate_text(6, 60)), (900, generate_text(6, 60))],
        200,
        bucket_rows,
    )


def test_removes_random_repeats_in_small_alphabet(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("\x00a", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 15, 80)


def test_finds_duplicate_at_end_of_long_text(spark):
    assert_matches_brute_force(
        spark,
        [
            (0, generate_text(0, 60_000) + generate_text(1, 60)),
            (1, generate_text(1, 60)),
        ],
        200,
        40_000,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
