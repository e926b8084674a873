"""Masked pseudo-likelihood scoring: how well each word of a document is predicted by its context.

A bidirectional window network predicts every word from both sides, and a document's score is the
sum of those conditional log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020).

The network predicts *symbols*. The most frequent words each have a dedicated symbol. Every other
word maps to the symbol for its word form, and gets a share of that probability proportional to its
corpus count. The vocabulary is therefore open: all words are counted in a distributed table.

Training reads every word once per epoch, split over a few passes. In each pass, every task trains
a replica of the network on its partition, and Spark averages the replicas' weights.

Larger corpora have a higher share of rare words, whose counts are not broadcast. Texts are
therefore scored in blocks, and each block looks up its distinct rare words in packed arrays.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import ceil
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.tasks import (
    Batches,
    Columns,
    select_keyed_texts,
    map_batches,
    iter_text_slices,
)
from varve.llm.window_network import Adam, NetworkShape, WindowNetwork
from varve.llm.words import TokenizedTexts, lengths_to_offsets
from varve.sources.workspace import materialize

NUM_WORD_FORMS = 256
# Log-probabilities are summed as fixed-point integers so that the result is order-independent.
UNITS_PER_NAT = 1 << 20
SHUFFLE_BUFFER_BYTES = 1 << 20
LATER_BATCH_FACTOR = 2
SCORING_BATCH_WORDS = 2048
BINS_PER_DOUBLING = 8
RARE_OCCURRENCES_PER_BLOCK = 1 << 18
TEXTS_PER_BLOCK = 1 << 15
BUCKET_WORDS = 1 << 20

# The arrays have one entry per text. ``words`` packs the block's distinct rare words in ascending
# order, and ``uses`` packs the index into ``words`` of each rare word occurrence, in text order.
BLOCK_SCHEMA = """
    doc_id array<long>, n_tokens array<long>, units array<long>, n_rare array<long>,
    n_words long, words binary, uses binary
"""

IS_CAPITAL = np.isin(np.arange(256), list(ascii_uppercase.encode())).astype(np.uint8)
WORD_ENDING_CODES = np.zeros(256, np.uint8)
WORD_ENDING_CODES[list((punctuation + digits).encode())] = 1
WORD_ENDING_CODES[list(b",;:")] = 2
WORD_ENDING_CODES[list(b".!?")] = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the model.

    Up to ``shared_words`` of the most frequent words are broadcast, at 16 bytes each. The rest are
    looked up through a shuffle, so this limit affects performance but not the model.
    """

    shape: NetworkShape = NetworkShape()
    shared_words: int = 1 << 18
    epochs: int = 1
    passes: int = 4
    batch_words: int = 2048
    rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words``, by descending ``counts``, and each symbol's corpus count."""

    words: np.ndarray
    counts: np.ndarray
    symbol_counts: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    def of_symbols(self) -> "Lexicon":
        """Keep only words with a dedicated symbol: enough for training, and faster to search."""
        num_word_symbols = len(self.symbol_counts) - NUM_WORD_FORMS
        return Lexicon(
            self.words[:num_word_symbols],
            self.counts[:num_word_symbols],
            self.symbol_counts,
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and rank in ``words`` (or -1). Form symbols come first."""
        ranks = self._index.get_indexer(keys)
        has_own_symbol = (ranks >= 0) & (
            ranks < len(self.symbol_counts) - NUM_WORD_FORMS
        )
        return (
            np.where(
                has_own_symbol, NUM_WORD_FORMS + ranks, keys & NUM_WORD_FORMS - 1
            ).astype(np.int32),
            ranks,
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A fitted network, with the ``counts`` of every ``word`` in its training corpus."""

    network: WindowNetwork
    lexicon: Broadcast
    counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, returning ``doc_id``, ``n_tokens``, ``log_likelihood`` in
        nats, ``mean_log_likelihood`` per word and ``pseudo_perplexity``.

        A null, empty or blank text has 0 tokens, log-likelihood 0 and null for the other two
        metrics. Unseen words get a count of 1. Duplicate rows and null ids are scored normally,
        other columns are dropped, and empty input gives an empty result.
        """
        texts = select_keyed_texts(docs).select("doc_id", "text")
        score_partition = partial(
            _score_blocks, network=self.network, lexicon=self.lexicon
        )
        scored = map_batches(texts, score_partition, BLOCK_SCHEMA)
        blocks = materialize(
            scored.withColumn("block", F.monotonically_increasing_id())
        )
        totals = (
            blocks.drop("n_words", "words")
            .groupBy("block")
            .cogroup(self._rare_counts(blocks).groupBy("block"))
            .applyInArrow(_add_rare_counts, "doc_id long, n_tokens long, units long")
            .withColumn("total", F.col("units") / UNITS_PER_NAT)
        )
        mean_log_likelihood = F.try_divide("total", "n_tokens")
        return totals.select(
            "doc_id",
            "n_tokens",
            F.col("total").alias("log_likelihood"),
            mean_log_likelihood.alias("mean_log_likelihood"),
            F.exp(-mean_log_likelihood).alias("pseudo_perplexity"),
        )

    def _rare_counts(self, blocks: DataFrame) -> DataFrame:
        """Return packed rare word log counts (``units``) per ``block`` and hash ``bucket``."""
        (num_lookups,) = blocks.agg(F.zeroifnull(F.sum("n_words"))).first()
        buckets = 1 + (num_lookups + self.counts.count()) // BUCKET_WORDS
        lookups = map_batches(
            blocks.select("block", "words"),
            partial(_split_by_hash_bucket, buckets=buckets),
            "block long, bucket long, words binary",
        )
        bucket = F.shiftright(F.shiftright("word", 32) * buckets, 32)
        repeated_words = self.counts.where(F.col("count") > 1).withColumn(
            "bucket", bucket
        )
        return (
            lookups.groupBy("bucket")
            .cogroup(repeated_words.groupBy("bucket"))
            .applyInArrow(_look_up_rare_counts, "block long, bucket long, units binary")
        )


def fit_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Count words and train a model on the ``text`` of ``docs``. Null text is treated as empty."""
    texts = select_keyed_texts(docs).select("variant", "text")
    partial_counts = map_batches(
        texts.select("text"), _count_words, "word long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = docs.sparkSession.sparkContext.broadcast(_build_lexicon(counts, training))

    network = WindowNetwork.unigram(
        training.shape, lexicon.value.symbol_counts, training.seed
    )
    total_passes = training.epochs * training.passes
    for pass_index in range(total_passes):
        shard = texts.where(
            F.pmod("variant", F.lit(training.passes)) == pass_index % training.passes
        )
        rate = training.rate * (1 - pass_index / total_passes)
        train = partial(
            _train_partition,
            network=network,
            lexicon=lexicon,
            training=training,
            rate=rate,
        )
        replica_weights = map_batches(
            shard.select("text"), train, "at int, weight float, words long"
        )
        weighted_mean = F.sum(F.col("weight").cast("double") * F.col("words")) / F.sum(
            "words"
        )
        averaged = (
            replica_weights.groupBy("at")
            .agg(weighted_mean.alias("weight"))
            .toArrow()
            .sort_by("at")
        )
        if len(averaged):
            network = WindowNetwork(training.shape, averaged["weight"].to_numpy())
    return MaskedLanguageModel(network, lexicon, counts)


def compute_word_keys(words: TokenizedTexts) -> np.ndarray:
    """Return each word's hash, with its form (case, ending and initial) in the lowest byte."""
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    form = (
        IS_CAPITAL[first_bytes] << 7
        | WORD_ENDING_CODES[last_bytes] << 5
        | first_bytes & 31
    )
    return (words.hashes << 8 | form).view(np.int64)


def get_most_frequent_words(counts: DataFrame, least: int, max_words: int) -> DataFrame:
    """Return the top ``least`` words by count, extended by whole bins up to ``max_words``.

    A plain top-k would send ``max_words`` rows from every partition to one task. Instead, a
    histogram of a few hundred bins first determines the minimum count to filter on.
    """
    bins = counts.groupBy(F.floor(F.log2("count") * BINS_PER_DOUBLING))
    min_count = num_selected = 0
    for _, bin_min, bin_size in sorted(
        bins.agg(F.min("count"), F.count("*")).collect(), reverse=True
    ):
        if num_selected >= least and num_selected + bin_size > max_words:
            break
        min_count = bin_min
        num_selected = num_selected + bin_size
    ranked = counts.where(F.col("count") >= min_count).orderBy(F.desc("count"), "word")
    return ranked.limit(num_selected if num_selected <= max_words else least)


def _build_lexicon(counts: DataFrame, training: TrainingConfig) -> Lexicon:
    num_word_symbols = training.shape.symbols - NUM_WORD_FORMS
    top_words = get_most_frequent_words(
        counts, num_word_symbols, max(training.shared_words, num_word_symbols)
    ).toArrow()
    words = top_words["word"].to_numpy()
    word_counts = top_words["count"].to_numpy()

    symbol_counts = np.zeros(training.shape.symbols, np.int64)
    for form, count in (
        counts.groupBy(F.pmod("word", F.lit(NUM_WORD_FORMS))).sum("count").collect()
    ):
        symbol_counts[form] = count
    word_symbol_counts = word_counts[:num_word_symbols]
    np.subtract.at(
        symbol_counts, words[:num_word_symbols] % NUM_WORD_FORMS, word_symbol_counts
    )
    symbol_counts[NUM_WORD_FORMS : NUM_WORD_FORMS + len(word_symbol_counts)] = (
        word_symbol_counts
    )
    return Lexicon(words, word_counts, symbol_counts)


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in filter(len, batches):
        keys = [
            compute_word_keys(TokenizedTexts(texts))
            for _, texts in iter_text_slices([batch])
        ]
        words, counts = np.unique(np.concatenate(keys), return_counts=True)
        yield {"word": words, "count": counts}


def _iter_examples(
    words: TokenizedTexts,
    symbols: np.ndarray,
    batches: Iterable[np.ndarray],
    shape: NetworkShape,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context symbols and target symbols for each batch of word indices."""
    padded, positions = words.spaced(symbols, shape.reach, shape.symbols)
    offsets = (offset for offset in range(-shape.reach, shape.reach + 1) if offset)
    contexts = np.column_stack([padded[positions + offset] for offset in offsets])
    for batch in batches:
        yield contexts.take(batch, axis=0), symbols[batch]


def _train_partition(
    batches: Batches,
    network: WindowNetwork,
    lexicon: Broadcast,
    training: TrainingConfig,
    rate: float,
) -> Iterator[Columns]:
    replica = WindowNetwork(network.shape, network.weights)
    optimizer = Adam(replica.weights, rate)
    words_seen = 0
    symbol_lexicon = lexicon.value.of_symbols()
    for _, texts in iter_text_slices(batches, SHUFFLE_BUFFER_BYTES):
        words = TokenizedTexts(texts)
        symbols, _ = symbol_lexicon.look_up(compute_word_keys(words))
        # Small batches converge fastest at first; later, larger ones do as well at lower cost.
        num_steps = ceil(
            len(words)
            / training.batch_words
            / (LATER_BATCH_FACTOR if words_seen else 1)
        )
        # Assign words round-robin so that each batch samples every text and every symbol group.
        order = replica.by_group(symbols)
        minibatches = (order[step::num_steps] for step in range(num_steps))
        for example in _iter_examples(words, symbols, minibatches, replica.shape):
            optimizer.step(replica.gradient(*example))
        words_seen += len(words)
    if words_seen:
        num_weights = len(replica.weights)
        yield {
            "at": np.arange(num_weights),
            "weight": replica.weights,
            "words": np.full(num_weights, words_seen),
        }


def _quantize_log_counts(counts: np.ndarray) -> np.ndarray:
    """Return the fixed-point logs of ``counts``, with a trailing 0 as the value for rank -1."""
    return np.append(np.rint(np.log(counts) * UNITS_PER_NAT).astype(np.int64), 0)


def _score_texts(
    batches: Batches, network: WindowNetwork, lexicon: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield per-text log-likelihoods, excluding rare word log counts, and the rare word keys."""
    local_lexicon: Lexicon = lexicon.value
    log_count_units = _quantize_log_counts(local_lexicon.counts)
    log_count_units[: network.shape.symbols - NUM_WORD_FORMS] = 0
    log_form_counts = np.log(local_lexicon.symbol_counts + 1)
    log_form_counts[NUM_WORD_FORMS:] = 0

    for rows, texts in iter_text_slices(batches):
        words = TokenizedTexts(texts)
        keys = compute_word_keys(words)
        symbols, ranks = local_lexicon.look_up(keys)
        order, log_probs = network.by_group(symbols), np.empty(len(words))
        minibatches = [
            order[start : start + SCORING_BATCH_WORDS]
            for start in range(0, len(words), SCORING_BATCH_WORDS)
        ]
        for indices, example in zip(
            minibatches, _iter_examples(words, symbols, minibatches, network.shape)
        ):
            log_probs[indices] = network.log_probabilities(*example)
        units = np.rint((log_probs - log_form_counts[symbols]) * UNITS_PER_NAT).astype(
            np.int64
        )
        is_rare = ranks < 0
        totals = {
            "doc_id": rows["doc_id"],
            "n_tokens": words.counts,
            "units": words.totals(units + log_count_units[ranks]),
            "n_rare": words.totals(is_rare),
        }
        yield pa.record_batch(totals), keys[is_rare]


def _score_blocks(
    batches: Batches, network: WindowNetwork, lexicon: Broadcast
) -> Iterator[Columns]:
    buffer, num_texts, num_rare = [], 0, 0
    for totals, rare_keys in _score_texts(batches, network, lexicon):
        buffer.append((totals, rare_keys))
        num_texts = num_texts + len(totals)
        num_rare = num_rare + len(rare_keys)
        if num_texts >= TEXTS_PER_BLOCK or num_rare >= RARE_OCCURRENCES_PER_BLOCK:
            yield _build_block(*zip(*buffer))
            buffer, num_texts, num_rare = [], 0, 0
    if buffer:
        yield _build_block(*zip(*buffer))


def _build_block(
    totals: Sequence[pa.RecordBatch], rare_keys: Sequence[np.ndarray]
) -> Columns:
    words, word_indices = np.unique(np.concatenate(rare_keys), return_inverse=True)
    row = pa.concat_batches(totals).to_pydict() | {
        "n_words": len(words),
        "words": words.tobytes(),
        "uses": word_indices.astype(np.int32).tobytes(),
    }
    return {name: [value] for name, value in row.items()}


def _split_by_hash_bucket(batches: Batches, buckets: int) -> Iterator[Columns]:
    """Split each block's sorted words by bucket. Buckets are hash ranges, so each is one slice."""
    for batch in batches:
        for block, packed in zip(batch["block"], batch["words"]):
            words = np.frombuffer(packed.as_py(), np.int64)
            bucket_ids, starts = np.unique(
                (words >> 32) * buckets >> 32, return_index=True
            )
            chunks = [chunk.tobytes() for chunk in np.split(words, starts)[1:]]
            yield {
                "block": [block.as_py()] * len(chunks),
                "bucket": bucket_ids,
                "words": chunks,
            }


def _look_up_rare_counts(lookups: pa.Table, counts: pa.Table) -> pa.Table:
    packed_words = lookups["words"].to_pylist()
    words = np.frombuffer(b"".join(packed_words), np.int64)
    indices = pd.Index(counts["word"].to_numpy()).get_indexer(words)
    units = _quantize_log_counts(counts["count"].to_numpy())[indices].tobytes()
    offsets = lengths_to_offsets([len(chunk) for chunk in packed_words]).tolist()
    packed_units = pa.array(
        [units[start:end] for start, end in pairwise(offsets)], pa.binary()
    )
    return lookups.select(["block", "bucket"]).append_column("units", packed_units)


def _add_rare_counts(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
    (row,) = block.to_pylist()
    word_units = np.frombuffer(
        b"".join(lookup_results.sort_by("bucket")["units"].to_pylist()), np.int64
    )
    cumulative_units = lengths_to_offsets(
        word_units[np.frombuffer(row["uses"], np.int32)]
    )
    row["units"] = (
        np.diff(cumulative_units[lengths_to_offsets(row["n_rare"])]) + row["units"]
    )
    column_names = "doc_id", "n_tokens", "units"
    return pa.table({name: pa.array(row[name], pa.int64()) for name in column_names})
