"""Tests for masked LM probability normalization, bidirectional context and score aggregation."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    split_words,
)
from tests.support import make_df, sample_dir
from varve.llm import masked_lm
from varve.llm.masked_lm import (
    NUM_WORD_FORMS,
    TrainingConfig,
    get_most_frequent_words,
    fit_masked_model,
    compute_word_keys,
)
from varve.llm.queries import pseudo_likelihoods
from varve.llm.window_network import NetworkShape, WindowNetwork
from varve.llm.words import TokenizedTexts

SMALL_TRAINING_CONFIG = TrainingConfig(
    NetworkShape(groups=16, group_size=20), passes=2, batch_words=128
)


@pytest.fixture
def network():
    network = WindowNetwork(NetworkShape(embedding=3, hidden=5, groups=3, group_size=4))
    network.weights[:] = np.random.default_rng(0).normal(0, 0.5, len(network.weights))
    return network


def test_symbol_probabilities_sum_to_one(network):
    log_probs = network.log_probabilities(
        np.tile([1, 12, 7, 7], (12, 1)), np.arange(12)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(13, size=(30, 4)), rng.integers(12, size=30)

    def compute_loss(delta):
        perturbed = WindowNetwork(network.shape, network.weights + delta)
        return -perturbed.log_probabilities(*batch).mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(network.weights))
    ]
    assert network.gradient(*batch) == pytest.approx(numerical_gradient, abs=1e-3)


def test_predicts_words_from_bidirectional_context(spark):
    def generate_paired_text(seed):
        pair_ids = random.Random(seed).choices(range(12), k=40)
        return " ".join(f"open{pair_id} close{pair_id}" for pair_id in pair_ids)

    corpus = documents(
        spark, [generate_paired_text(seed) for seed in range(600)]
    ).repartition(2)
    model = fit_masked_model(corpus, SMALL_TRAINING_CONFIG)
    shuffled_text = " ".join(
        random.Random(0).sample(generate_paired_text(999).split(), 80)
    )
    held_out_row, shuffled_row = sorted(
        model.score(
            documents(spark, [generate_paired_text(999), shuffled_text])
        ).collect()
    )
    # With unidirectional context, every other word would be a uniform guess among 12 candidates.
    assert held_out_row.mean_log_likelihood > -math.log(12) / 4
    assert shuffled_row.mean_log_likelihood < -math.log(24)


def test_scores_match_brute_force_for_frequent_and_rare_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 9, 40 + seed) for seed in range(20)),
        generate_text(50, 30_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, texts[7]), (7, "another text")]
    model = fit_masked_model(
        table(spark, "documents", rows),
        replace(SMALL_TRAINING_CONFIG, shared_words=100),
    )
    word_counts = Counter(word for _, text in rows for word in split_words(text))
    assert model.counts.count() == len(word_counts)

    def look_up_symbols(words):
        return model.lexicon.value.look_up(
            compute_word_keys(TokenizedTexts([" ".join(words).encode()]))
        )[0]

    symbol_counts = Counter(look_up_symbols(list(word_counts.elements())).tolist())

    def compute_expected_log_likelihood(text):
        words = split_words(text)
        if not words:
            return 0
        symbols = look_up_symbols(words)
        padded = np.pad(symbols, 2, constant_values=SMALL_TRAINING_CONFIG.shape.symbols)
        contexts = np.array(
            [padded[[i, i + 1, i + 3, i + 4]] for i in range(len(words))]
        )
        return model.network.log_probabilities(contexts, symbols).sum() + sum(
            math.log(max(word_counts[word], 1) / (symbol_counts[symbol] + 1))
            for word, symbol in zip(words, symbols.tolist())
            if symbol < NUM_WORD_FORMS
        )

    rows.append((99, "words never seen before"))
    scored = model.score(table(spark, "documents", rows)).collect()
    doc_lengths = [(doc_id, len(split_words(text))) for doc_id, text in rows]
    assert Counter(row[:2] for row in scored) == Counter(doc_lengths)
    expected = dict(
        zip(doc_lengths, (compute_expected_log_likelihood(text) for _, text in rows))
    )
    for row in scored:
        assert row.log_likelihood == pytest.approx(expected[row[:2]], rel=1e-5)
        assert (row.pseudo_perplexity is None) == (row.n_tokens == 0)


def test_rare_words_are_emitted_in_packed_rows_without_changing_scores(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = [
        " ".join(f"word{rng.randrange(4000)}" for _ in range(300)) for _ in range(40)
    ]
    docs = documents(spark, texts)
    packed_model = fit_masked_model(
        docs, replace(SMALL_TRAINING_CONFIG, shared_words=100)
    )
    full_lexicon_model = replace(
        packed_model,
        lexicon=fit_masked_model(
            docs, replace(SMALL_TRAINING_CONFIG, epochs=0)
        ).lexicon,
    )
    expected = sorted(full_lexicon_model.score(docs).collect())
    emitted_row_counts = []
    original_map_batches = masked_lm.map_batches

    def map_batches_spy(*args):
        df = original_map_batches(*args)
        emitted_row_counts.append(df.count())
        return df

    monkeypatch.setattr(masked_lm, "map_batches", map_batches_spy)
    monkeypatch.setattr(masked_lm, "BUCKET_WORDS", 2000, raising=False)
    assert sorted(packed_model.score(docs).collect()) == expected
    assert 0 < sum(emitted_row_counts) < 100


@pytest.mark.parametrize(
    ("least", "most", "taken"),
    [(2, 9, 7), (2, 6, 3), (5, 6, 5), (10, 20, 10), (100, 200, 57)],
)
def test_most_frequent_words_respect_size_bounds_with_ties(spark, least, most, taken):
    ranked = list(enumerate([900, 40, 40, 3, 3, 3, 3, *[1] * 50]))
    word_counts = make_df(spark, "word long, count long", ranked[::-1]).repartition(3)
    assert get_most_frequent_words(word_counts, least, most).collect() == ranked[:taken]


def test_every_sample_document_gets_a_finite_score(spark):
    rows = pseudo_likelihoods(spark, sample_dir("sf0.001")).collect()
    assert len(rows) == 200 and all(-30 < row.mean_log_likelihood < 0 for row in rows)


def test_empty_input_returns_no_scores(spark):
    empty_docs = documents(spark, [])
    assert (
        fit_masked_model(empty_docs, SMALL_TRAINING_CONFIG).score(empty_docs).isEmpty()
    )
