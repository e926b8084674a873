"""A fastText-style text classifier based on learned subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. Each text is
represented by its mean embedding, which a softmax layer maps to class probabilities (Joulin et al.,
"Bag of Tricks for Efficient Text Classification", 2017). Both layers are trained with stochastic
gradient descent on a bounded sample of the labelled rows. Scoring is one pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.tasks import (
    select_keyed_texts,
    ship_library,
    iter_slice_bounds,
    to_utf8_bytes,
)
from varve.llm.words import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIER,
    TokenizedTexts,
    lengths_to_offsets,
)

SPACE = ord(" ")
# Shared feature for all repeated-word bigrams, so repetition need not be learned per word.
REPEATED_WORD_FEATURE = np.uint64(1)
BAG_BATCH_BYTES = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training limits.

    The sample is capped at ``max_rows`` labelled rows and ``max_bytes`` of text. Training runs for
    ``epochs`` epochs, or longer if needed to reach ``min_steps`` steps.
    """

    classes: int = 2
    bucket_bits: int = 18
    dimensions: int = 16
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    max_rows: int = 10_000
    max_bytes: int = 24 << 20
    epochs: int = 5
    min_steps: int = 8_000
    embedding_rate: float = 20.0
    output_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model whose size depends only on ``TrainingConfig``, not on the corpus."""

    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(
        self, spark: SparkSession, label: int, text_col: str = "text"
    ) -> Column:
        """Return the predicted probability of ``label`` for the full text in ``text_col``.

        Null, empty or blank text has no features, so its probability depends only on the bias.
        """
        ship_library(spark)
        # Both layers are linear, so the logits for each bucket can be precomputed.
        broadcast_logits = spark.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )
        training, bias = self.training, self.bias

        @F.arrow_udf("double")
        def class_probability(column: pa.Array) -> pa.Array:
            texts = column.to_pylist()
            scores = np.empty(len(texts))
            for start, end in iter_slice_bounds(texts):
                logits = (
                    _mean_logits(texts[start:end], broadcast_logits.value, training)
                    + bias
                )
                scores[start:end] = _softmax(logits)[:, label]
            return pa.array(scores)

        return class_probability(to_utf8_bytes(text_col))


def fit_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Fit a classifier to ``labels`` (``doc_id``, ``label``) using only the ``text`` of ``docs``.

    Labels that are null, out of range or have no matching document are ignored, and duplicate rows
    count once. Training is deterministic for the same input rows. With no training examples, the
    model predicts a uniform distribution.
    """
    texts, targets = _sample_labelled_texts(docs, labels, training)
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    output = rng.normal(size=(training.dimensions, training.classes)).astype(np.float32)
    output /= np.linalg.norm(output, axis=0)
    bias = np.log(
        np.bincount(targets, minlength=training.classes) + 1, dtype=np.float32
    )

    steps = max(training.epochs * len(texts), training.min_steps) if texts else 0
    for step, (index, (buckets, freqs)) in zip(
        range(steps), _iter_training_examples(texts, training, rng)
    ):
        vectors = embeddings[buckets]
        mean_embedding = freqs @ vectors
        grad = _softmax(mean_embedding @ output + bias)
        grad[targets[index]] -= 1
        grad *= 1 - step / steps
        embeddings[buckets] = vectors - np.outer(
            freqs, training.embedding_rate * output @ grad
        )
        output -= training.output_rate * np.outer(mean_embedding, grad)
        bias -= training.output_rate * grad
    return SubwordClassifier(training, embeddings, output, bias)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[list[bytes], np.ndarray]:
    """Sample untruncated texts and their labels in hash order, within the row and byte limits."""
    texts = select_keyed_texts(docs)
    key_cols = ["doc_id", "variant"]
    int_labels = labels.select("doc_id", F.col("label").cast("int"))
    candidates = (
        texts.select(*key_cols, F.length("text").alias("bytes"))
        .join(
            int_labels.filter(F.col("label").between(0, training.classes - 1)), "doc_id"
        )
        .distinct()
        .orderBy(F.xxhash64(*key_cols, F.lit(training.seed)), *key_cols, "label")
        .limit(training.max_rows)
        .collect()
    )
    selected, remaining_bytes = [], training.max_bytes
    for row in candidates:
        if row.bytes <= remaining_bytes:
            selected.append(row.asDict() | {"draw": len(selected)})
            remaining_bytes -= row.bytes
    if not selected:
        return [], np.empty(0, np.int64)
    selected_df = docs.sparkSession.createDataFrame(pa.Table.from_pylist(selected))
    sample = (
        texts.join(F.broadcast(selected_df), key_cols)
        .select("draw", "text")
        .dropDuplicates(["draw"])
    )
    targets = np.array([row["label"] for row in selected])
    return [bytes(text) for _, text in sorted(sample.collect())], targets


def _iter_training_examples(
    texts: Sequence[bytes], training: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield each text's index and feature bag indefinitely, reshuffling every epoch.

    Feature bags use far more memory than the raw texts, so they are built lazily.
    """
    while True:
        order = rng.permutation(len(texts))
        shuffled = [texts[index] for index in order]
        for start, end in iter_slice_bounds(shuffled, BAG_BATCH_BYTES):
            yield from zip(
                order[start:end], _iter_feature_bags(shuffled[start:end], training)
            )


def _extract_features(
    texts: Sequence[bytes], training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hash buckets of all occurrences and the per-text offsets."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes * GOLDEN_RATIO_64 >> 64 - training.bucket_bits).view(np.int64)

    words = TokenizedTexts(texts)
    yield to_buckets(words.hashes), words.bounds
    bigrams, is_complete = words.windows(2)
    bigrams[is_complete & (words.hashes == np.roll(words.hashes, -1))] = (
        REPEATED_WORD_FEATURE
    )
    yield to_buckets(bigrams), words.bounds

    # Spaces mark word boundaries and may appear only at the start or end of an n-gram.
    max_n = max(training.char_ngrams)
    padded = [f" {text.decode(errors='replace')}{' ' * max_n}" for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    chars = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    chars[(chars >= 0x09) & (chars <= 0x0D)] = SPACE
    non_space = chars != SPACE
    ngrams = chars
    within_word = non_space[:-1] | non_space[1:]
    for size in range(2, max_n + 1):
        ngrams = ngrams[:-1] * MIX_MULTIPLIER + chars[size - 1 :]
        if size > 2:
            within_word = within_word[:-1] & non_space[size - 2 : -1]
        if size in training.char_ngrams:
            starts = np.flatnonzero(within_word)
            yield to_buckets(ngrams[starts]), np.searchsorted(starts, offsets)


def _iter_feature_bags(
    texts: Sequence[bytes], training: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    features_by_type = [
        [buckets[start:end] for start, end in pairwise(offsets)]
        for buckets, offsets in _extract_features(texts, training)
    ]
    for features in zip(*features_by_type):
        buckets, counts = np.unique(
            np.concatenate(features, dtype=np.int32), return_counts=True
        )
        yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _mean_logits(
    texts: Sequence[bytes], logits: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Average ``logits``, of shape (classes, buckets), over each text's features."""
    sums = np.zeros((len(texts), len(logits)))
    counts = np.zeros(len(texts))
    for buckets, offsets in _extract_features(texts, training):
        counts += np.diff(offsets)
        non_empty = np.flatnonzero(np.diff(offsets))
        for label, bucket_logits in enumerate(logits):
            sums[non_empty, label] += np.add.reduceat(
                bucket_logits[buckets], offsets[non_empty]
            )
    return sums / np.maximum(counts, 1)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
