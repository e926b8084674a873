"""Tests that source mixing meets its targets and keeps their proportions throughout the schedule."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, sample_dir
from varve.llm.mixing import mix_sources, round_robin_weights
from varve.llm.queries import source_mix, build_training_mix


def compute_expected_targets(source_sizes: dict) -> dict:
    """Allocate the word budget by weight, redistributing excess until no source exceeds its cap."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped = [source for source in source_sizes if source not in capped_targets]
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_matches_targets(result, docs: list[dict]) -> None:
    rows = result.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = compute_expected_targets(source_sizes)
    expected = Counter((doc["doc_id"], len(split_words(doc["text"]))) for doc in docs)
    assert Counter((row.doc_id, row.size) for row in rows) == expected
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=0.501)


@pytest.fixture(scope="module")
def odd_docs():
    sources = ["big"] * 6 + ["Z", "é", "😀", "￿", None, ""]
    docs = [
        {
            "doc_id": n,
            "text": generate_text(n, 5 + 7 * n % 90),
            "source": sources[n % 12],
        }
        for n in range(120)
    ]
    docs += [
        {"doc_id": None, "text": text, "source": "odd"} for text in EDGE_CASE_TEXTS
    ]
    long_doc = {"doc_id": 500, "text": generate_text(500, 5000), "source": "big"}
    return [*docs, docs[0], long_doc, {"doc_id": 501, "text": None, "source": "silent"}]


def test_sample_meets_targets_without_python_udfs(spark):
    result = source_mix(spark, sample_dir("sf0.01"))
    assert "Python" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
    assert_matches_targets(result, read_rows(sample_dir("sf0.01"), "documents"))


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, odd_docs):
    docs = with_conflicting_columns(table(spark, "documents", odd_docs))
    mix = build_training_mix(docs)
    assert_matches_targets(mix.taken(), odd_docs)
    allocations = collect_sorted_rows(mix.taken())
    assert allocations == collect_sorted_rows(
        build_training_mix(docs.repartition(3)).taken()
    )

    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns
    assert sum(len(split_words(row.text)) for row in mixed.collect()) == sum(
        row[4] for row in allocations
    )


def test_every_schedule_prefix_approximates_source_weights(spark):
    rows = [
        {"doc_id": n, "text": generate_text(n, 100), "source": "abc"[n % 3]}
        for n in range(300)
    ]
    mix = mix_sources(
        table(spark, "documents", rows), round_robin_weights([5, 2, 1]), block_words=10
    )
    blocks = mix.pieces.groupBy("slot", "source").agg(F.sum("length").alias("words"))
    blocks = blocks.orderBy("slot").collect()
    assert [block.words for block in blocks] == [10] * 3000
    assert len({block.slot for block in blocks}) == 3000
    block_counts = Counter()
    for prefix_length, block in enumerate(blocks, 1):
        block_counts[block.source] += 1
        assert all(
            abs(block_counts[source] - prefix_length * weight / 8) < 5
            for source, weight in zip("abc", (5, 2, 1))
        )


def test_empty_input_returns_empty_mix(spark):
    assert build_training_mix(table(spark, "documents", [])).taken().isEmpty()
