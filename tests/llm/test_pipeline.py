"""Tests that each pipeline stage handles its injected test cases and preserves clean documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from varve.llm.queries import read_table
from varve.sources.workspace import materialize


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {n: generate_text(n, 120) for n in range(60)}
    # Synthetic text, deliberately corrupted for this test.
    low_quality = {
        n: generate_text(n, 60).replace(" ", "### ") for n in range(100, 120)
    }
    passage = generate_text(999, 60)
    overlapping = {
        n: f"{generate_text(n, 90)} {passage} {generate_text(n + 10, 90)}"
        for n in (300, 301)
    }
    duplicates = {200: clean[0], 201: clean[1] + " more"}
    texts = (
        clean
        | low_quality
        | overlapping
        | duplicates
        | dict(enumerate(EDGE_CASE_TEXTS, 400))
    )
    rows = [
        (n, text, None, (None, "a", "b")[n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, int(n in clean)) for n in clean | low_quality]
    corpus_dir = write_tables(
        tmp_path, documents=[*rows, rows[5], (None, "no id")], labels=labels
    )

    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.dtypes == results[0][0]
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append((docs.dtypes, docs.collect()))
    filtered, deduplicated, trimmed, mixed, chunks = (rows for _, rows in results)

    def get_doc_ids(rows):
        return {row.doc_id for row in rows}

    assert (
        get_doc_ids(filtered) >= (clean | overlapping | duplicates).keys()
        and not get_doc_ids(filtered) & low_quality.keys()
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        get_doc_ids(filtered) - {*duplicates, None}
    )
    trimmed_texts = {row.doc_id: row.text for row in trimmed}
    assert trimmed_texts.items() >= clean.items()
    assert all(
        passage not in trimmed_texts[n] and generate_text(n, 89) in trimmed_texts[n]
        for n in overlapping
    )
    assert all(row.n_chars == len(row.text or "") for row in (*trimmed, *mixed))

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 2
    first_chunk_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert first_chunk_counts == Counter(row.doc_id for row in mixed)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
