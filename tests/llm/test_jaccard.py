"""Tests that the LSH forest finds the same near-duplicate pairs as an all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    fetch_sql_rows,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import collect_sorted_rows, sample_dir
from varve.llm.jaccard import deduplicate_similar_texts, cluster_similar_texts
from varve.llm.minhash import LSHForest, compute_shingle_sets
from varve.llm.queries import similar_documents
from varve.llm.queries_sql import SIMILAR_DOCUMENTS


def generate_similar_texts() -> list[str | None]:
    """Generate texts that exercise near-duplicate detection.

    Includes a dense cluster near the similarity threshold, a chain of overlapping texts, pairs at
    and just below the threshold, exact duplicates and shared boilerplate.
    """
    rng, texts = random.Random(0), []
    for i in range(120):
        words = generate_text(0, 150).split()
        for position in rng.sample(range(150), rng.randint(1, 3)):
            words[position] = f"edit{i}"
        texts.append(" ".join(words))
    chain_words = generate_text(1, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        generate_text(seed, size)
        for seed in range(10, 30)
        for size in (104, 83 + seed % 2)
    ]
    texts += [generate_text(2, 40)] * 150 + [generate_text(2, 40).replace(" ", "\n ")]
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, 30)}" for seed in range(100, 140)
    ]
    texts += [
        generate_text(4, 30_000),
        generate_text(4, 28_000),
        generate_text(4, 20_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def test_sample_matches_reference_sql(spark):
    corpus_dir = sample_dir("sf0.01")
    assert collect_sorted_rows(similar_documents(spark, corpus_dir)) == fetch_sql_rows(
        SIMILAR_DOCUMENTS, corpus_dir
    )


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_finds_known_near_duplicates_regardless_of_block_size(
    spark, tmp_path, block_rows
):
    texts = generate_similar_texts()
    result = cluster_similar_texts(documents(spark, texts), block_rows=block_rows)
    assert result.columns == ["doc_id", "n_links", "class_id", "kept"]
    corpus_dir = write_tables(tmp_path, documents=list(enumerate(texts)))
    assert collect_sorted_rows(result) == fetch_sql_rows(SIMILAR_DOCUMENTS, corpus_dir)


def test_probe_match_rate_agrees_with_theoretical_probability():
    shingle_sets = compute_shingle_sets(
        [generate_text(seed, 104).encode() for seed in range(2000)], 5
    )
    _, match_lengths = LSHForest(trees=4).sign(shingle_sets, 0.8)
    for prefix_length in (2, 5, 8):
        assert np.mean(match_lengths >= prefix_length) == pytest.approx(
            1 - (1 - 0.8**prefix_length) ** 4, abs=0.03
        )


def test_shortens_prefix_until_theoretical_and_probe_recall_meet_target():
    forest = LSHForest(trees=32, depth=8)
    assert forest.shorten({8: 100}, 0.8, 0.99) == 8
    assert forest.shorten({8: 100}, 0.8, 0.99999) == 5
    assert forest.shorten({8: 100}, 0.5, 0.99) == 2
    assert forest.shorten({8: 95, 6: 3, 4: 2}, 0.8, 0.99) == 4
    with pytest.raises(ValueError, match="cannot reach"):
        forest.shorten({}, 0.01, 0.99)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    rows = [(1, generate_text(0, 30))] * 2 + [
        (2, generate_text(0, 30)),
        (None, generate_text(1, 30)),
        (4, None),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            "documents",
            [*rows, (3, generate_text(2, 30)), (3, generate_text(3, 30))],
        )
    )
    deduplicated = deduplicate_similar_texts(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3, 4]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_texts(documents(spark, [])).isEmpty()
