"""Tests that metrics match a Python reference and the label model recovers known rule accuracies."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, sample_dir
from varve.llm.queries import quality_verdicts
from varve.llm.rules import QualityRule, fit_label_model, evaluate_quality

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def assert_metrics_match(rows, docs) -> None:
    actual = Counter(
        (row.doc_id, *(row[name] for name in BASE_METRIC_COLUMNS)) for row in rows
    )
    assert actual == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in docs
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_sample_metrics_match_reference_and_predictions_match_labels(spark):
    corpus_dir = sample_dir("sf0.01")
    rows = quality_verdicts(spark, corpus_dir).collect()
    assert_metrics_match(
        rows,
        [(doc["doc_id"], doc["text"]) for doc in read_rows(corpus_dir, "documents")],
    )
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")
    }
    for label, min_recall in ((0, 0.75), (1, 0.97)):
        eligible_rows = [
            row
            for row in rows
            if not row.base_failed and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.kept == label for row in eligible_rows]) >= min_recall


def test_edge_case_metrics_match_reference(spark):
    half_repeated_texts = [
        f"{generate_text(1, 15)} {generate_text(2, filler_words)} {generate_text(1, 15)}"
        for filler_words in (29, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *half_repeated_texts,
        generate_text(3, 49),
        generate_text(3, 50),
        generate_text(4, 200_000),
        "a a a a",
        "a a a",
    ]
    texts += ["x\n\n \nx\n \nx\r\nx \n\n", "<#> *|* $5 & 7%", "a b", "c a b c"]
    docs = [*enumerate(texts), (None, "no id"), (3, "one")]
    assert_metrics_match(
        evaluate_quality(
            with_conflicting_columns(table(spark, "documents", docs))
        ).collect(),
        docs,
    )


def test_label_model_learns_accuracies_and_downweights_weak_rule(spark):
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.55}
    rng = random.Random(0)
    true_labels = [rng.random() < 0.7 for _ in range(8000)]
    rows = [
        (
            1,
            *(
                int(is_good == (rng.random() < accuracy))
                for accuracy in accuracies.values()
            ),
        )
        for is_good in true_labels
    ]
    schema = "one int, a int, b int, c int, d int"
    rules = [
        QualityRule(name, name, "one", good=(1, 1), tolerated=(1, 2))
        for name in accuracies
    ]
    model = fit_label_model(make_df(spark, schema, rows), rules)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)

    cases = make_df(spark, schema, [(1, 1, 1, 1, 0), (1, 0, 0, 1, 1)])
    weak_reject_posterior, strong_reject_posterior = (
        row[0] for row in cases.select(model.posterior()).collect()
    )
    assert weak_reject_posterior > 0.9 and strong_reject_posterior < 0.5


def test_empty_input_returns_no_predictions(spark):
    assert evaluate_quality(table(spark, "documents", [])).isEmpty()
