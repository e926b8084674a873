"""Tests that the classifier predicts held-out labels from the text alone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    write_tables,
)
from tests.support import make_df, collect_sorted_rows, sample_dir
from varve.llm.classifier import TrainingConfig, fit_classifier
from varve.llm.queries import is_held_out, quality_scores

FAST_TRAINING_CONFIG = TrainingConfig(bucket_bits=12, min_steps=600)


def test_held_out_recall_meets_threshold_for_both_classes(spark):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(sample_dir("sf0.01"), "labels")
    }
    scored = quality_scores(spark, sample_dir("sf0.01")).collect()
    assert len(scored) == len(read_rows(sample_dir("sf0.01"), "documents"))
    held_out = [row for row in scored if row.held_out and row.doc_id in true_labels]
    for label, min_recall in ((0, 0.75), (1, 0.97)):
        is_correct = [
            row.predicted == label
            for row in held_out
            if true_labels[row.doc_id] == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs = [(n, generate_text(n, 20) + " ###" * (n % 2) * 20) for n in range(40)]
    held_out = make_df(spark, "doc_id long", docs).filter(is_held_out())
    held_out_ids = {row.doc_id for row in held_out.collect()}

    def compute_scores(flipped_ids):
        labels = [(n, (n % 2) ^ (n in flipped_ids)) for n in range(40)]
        corpus_dir = write_tables(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return collect_sorted_rows(quality_scores(spark, corpus_dir))

    assert held_out_ids and compute_scores(held_out_ids) == compute_scores(set())


def test_subword_features_generalize_to_unseen_words_with_three_classes(spark):
    suffixes = ("ung", "tion", "esque")
    texts = [
        generate_text(n, 15).replace(" ", f"{suffixes[n % 3]} ") for n in range(90)
    ]
    labels = make_df(spark, "doc_id long, label int", [(n, n % 3) for n in range(60)])
    docs = documents(spark, texts)
    model = fit_classifier(docs, labels, TrainingConfig(classes=3, min_steps=600))
    scores = docs.select(
        "doc_id", *(model.probability(spark, label) for label in range(3))
    )
    for doc_id, *probabilities in scores.collect():
        assert np.argmax(probabilities) == doc_id % 3 and sum(
            probabilities
        ) == pytest.approx(1)


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark):
    long_text = generate_text(1, 50_000)
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "good words",
            "$$$ ###",
            long_text,
            long_text + " $$$ ###" * 9000,
        ],
    )
    docs = docs.union(docs.filter("doc_id = 6")).union(
        docs.withColumn("doc_id", F.lit(None))
    )
    labels = [(6, 1), (6, 1), (7, 0), (0, 1), (1, None), (2, 9), (None, 0), (99, 0)]
    model = fit_classifier(
        docs, make_df(spark, "doc_id long, label int", labels), FAST_TRAINING_CONFIG
    )
    rows = docs.select("doc_id", model.probability(spark, 1)).collect()
    scores = dict(rows)
    assert len(rows) == 21 and all(0 <= score <= 1 for _, score in rows)
    assert scores[0] == scores[1] == scores[2]
    assert scores[7] < 0.5 < scores[6] and scores[9] < scores[8]


def test_training_sample_respects_max_bytes(spark):
    docs = documents(spark, ["x" * 100, "tiny"])
    labels = make_df(spark, "doc_id long, label int", [(0, 0), (1, 1)])
    capped_model = fit_classifier(
        docs, labels, TrainingConfig(bucket_bits=12, min_steps=600, max_bytes=50)
    )
    short_doc_model = fit_classifier(
        docs, labels.filter("doc_id = 1"), FAST_TRAINING_CONFIG
    )
    assert np.array_equal(capped_model.embeddings, short_doc_model.embeddings)


def test_predicts_uniform_probabilities_without_labels(spark, tmp_path):
    corpus_dir = write_tables(tmp_path, documents=[(1, "some text")])
    assert [row.score for row in quality_scores(spark, corpus_dir).collect()] == [0.5]


def test_empty_input_returns_no_scores(spark, tmp_path):
    assert quality_scores(spark, write_tables(tmp_path)).isEmpty()
