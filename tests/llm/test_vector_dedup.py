"""The pigeonhole similarity join finds the same links as a brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm.support import (
    fetch_sql_rows,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import make_df, collect_sorted_rows, sample_dir
from varve.llm.queries import similar_embeddings
from varve.llm.queries_sql import SIMILAR_EMBEDDINGS
from varve.llm.vector_dedup import cluster_similar_vectors


def generate_similar_vectors(dimensions: int) -> list[tuple]:
    """Generate clusters around the cosine threshold, a chain, duplicates and invalid vectors."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(25, dimensions))
    clustered = np.repeat(centroids, 20, axis=0) + rng.normal(
        0, 0.33, (500, dimensions)
    )
    chain = [
        np.cos(angle) * centroids[0] + np.sin(angle) * centroids[1]
        for angle in np.arange(0, 3, 0.3)
    ]
    scaled = clustered * rng.uniform(0.01, 100, (500, 1))
    vectors = [vector.tolist() for vector in (*scaled, *chain, *[centroids[2]] * 250)]
    vectors += [None, [], [0.0] * dimensions, [0.0] * dimensions]
    vectors += [
        [invalid_value, *vectors[0][1:]]
        for invalid_value in (None, np.nan, np.inf, np.inf)
    ]
    return list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors))


def test_sample_matches_reference_sql(spark):
    source_dir = sample_dir("sf0.01")
    assert collect_sorted_rows(similar_embeddings(spark, source_dir)) == fetch_sql_rows(
        SIMILAR_EMBEDDINGS, source_dir
    )


@pytest.mark.parametrize(
    ("length", "block_dims", "tile_rows"), [(64, 16, 8192), (64, 8, 30), (7, 2, 12)]
)
def test_links_do_not_depend_on_blocks_cells_or_tiles(
    spark, tmp_path, length, block_dims, tile_rows
):
    rows = generate_similar_vectors(length)
    embeddings_df = with_conflicting_columns(table(spark, "embeddings", rows))
    result_df = cluster_similar_vectors(embeddings_df, 0.9, block_dims, tile_rows)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert collect_sorted_rows(result_df) == fetch_sql_rows(
        SIMILAR_EMBEDDINGS, write_tables(tmp_path, embeddings=rows)
    )


def test_handles_edge_case_ids_lengths_and_magnitudes(spark):
    rows = [(1, [1e300, 1e300]), (1, [1e300, 1e300]), (1, None), (2, [1e-300, 1e-300])]
    rows += [
        (3, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
        (4, [5.0]),
        (5, [0.1]),
        (6, [-1.0]),
    ]
    result_df = cluster_similar_vectors(
        make_df(spark, "vec_id long, embedding array<double>", rows)
    )
    expected = [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6)]
    assert [row[:3] for row in collect_sorted_rows(result_df)] == expected


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_vectors(table(spark, "embeddings", [])).isEmpty()
