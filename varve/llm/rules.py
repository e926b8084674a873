"""Quality filtering by weighted rule votes, rather than requiring every rule to pass.

Each rule checks one ratio of text metrics and votes good, votes bad or abstains. Rule reliability
is learned without labels, from agreement between rules across the corpus: expectation-maximisation
fits a two-class model in which votes are conditionally independent given the class (Dawid and
Skene, 1979). Documents are filtered on their posterior probability of being good, so a single
unreliable rule cannot reject a document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_letters, ascii_uppercase, punctuation, whitespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_text_slices,
    to_utf8_bytes,
)
from varve.llm.words import GOLDEN_RATIO_64, TokenizedTexts
from varve.sources.workspace import materialize

BAD, ABSTAIN, GOOD = 0, 1, 2

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "for",
        "with",
        "was",
        "it",
        "be",
    ),
    *(
        "der",
        "die",
        "das",
        "und",
        "den",
        "von",
        "zu",
        "mit",
        "ist",
        "ein",
        "nicht",
        "für",
    ),
    *("de", "la", "le", "et", "les", "des", "un", "une", "du", "est", "pour", "dans"),
    *("el", "que", "y", "en", "los", "del", "se", "las", "por", "con", "una", "para"),
)

# Byte-count metrics and the byte values each one counts. UTF-8 lead bytes (0xC0 and up) start a
# non-ASCII character, which is treated as a letter; 0x80 to 0xBF are continuation bytes.
UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
COUNTED_BYTES = {
    "word_chars": bytes(range(0x80)).translate(None, whitespace.encode())
    + UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": ascii_letters.encode() + UTF8_LEAD_BYTES,
    "n_capitals": ascii_uppercase.encode(),
}
METRIC_COLUMNS = (
    "n_words",
    *COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_ended_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_marked_words",
)


@dataclass(frozen=True)
class QualityRule:
    """A rule that votes on the ratio of two ``METRIC_COLUMNS``.

    Votes good within the ``good`` range and bad outside both ``good`` and ``tolerated`` (bounds are
    inclusive). Abstains otherwise, or if the denominator is 0.
    """

    name: str
    numerator: str
    denominator: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.try_divide(self.numerator, self.denominator)
        return (
            F.when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=(0, 0.05), tolerated=(0, 0.1)),
    QualityRule(
        "letters", "n_letters", "word_chars", good=(0.92, 1), tolerated=(0.88, 1)
    ),
    QualityRule(
        "capitals", "n_capitals", "n_letters", good=(0, 0.1), tolerated=(0, 0.3)
    ),
    QualityRule(
        "word_length", "word_chars", "n_words", good=(3.5, 7), tolerated=(3, 10)
    ),
    QualityRule(
        "stop_words", "n_stop_words", "n_words", good=(0.08, 0.6), tolerated=(0.04, 0.8)
    ),
    QualityRule(
        "punctuation",
        "n_marked_words",
        "n_words",
        good=(0.03, 0.3),
        tolerated=(0, 0.45),
    ),
    QualityRule(
        "ended_lines", "n_ended_lines", "n_lines", good=(0.8, 1), tolerated=(0.3, 1)
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.15), tolerated=(0, 0.3)
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", good=(0, 0.2), tolerated=(0, 0.4)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and vote likelihoods ``chances[class, rule, vote]``; class 1 is good."""

    rules: Sequence[QualityRule]
    good_share: float
    chances: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        bad, good = (
            self.chances
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = bad[:, BAD] + good[:, GOOD]
        wrong = bad[:, GOOD] + good[:, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + wrong)).tolist(),
            )
        )

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds of being good and log-likelihood ratios per rule and vote."""
        prior = np.log(self.good_share / (1 - self.good_share))
        return float(prior), np.log(self.chances[1] / self.chances[0])

    def posterior(self) -> Column:
        """Return the posterior probability that a row from ``compute_text_metrics`` is good."""
        prior, weights = self.log_odds()
        terms = (
            F.get(F.lit(row.tolist()), rule.vote())
            for rule, row in zip(self.rules, weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(prior))))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    min_posterior: float = 0.5,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the text metrics, ``posterior`` and verdict for each row of ``docs``.

    ``base_failed`` flags texts rejected regardless of votes for being too short or too repetitive,
    including null and empty ones. Other texts are ``kept`` if ``posterior >= min_posterior``.
    ``objections`` lists the rules that voted bad. Duplicate rows and null ids are preserved, other
    columns are dropped, and empty input produces empty output.
    """
    metrics = materialize(compute_text_metrics(docs, stop_words))
    model = fit_label_model(metrics, rules)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    failed_rules = F.array(*(F.when(rule.vote() == BAD, rule.name) for rule in rules))
    return metrics.withColumns(
        {
            "objections": F.array_compact(failed_rules),
            "posterior": model.posterior(),
            "base_failed": base_failed,
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= min_posterior))


def fit_label_model(
    metrics: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    prior_weight: float = 10.0,
    iterations: int = 200,
) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows, using expectation-maximisation.

    Only the count per vote pattern is collected to the driver: at most ``3 ** len(rules)`` rows.
    The prior adds ``prior_weight`` pseudo-counts per class, on which the rules are mostly correct.
    This breaks the symmetry between classes and stabilizes estimates on a small or single-class
    corpus.
    """
    votes = F.array(*(rule.vote() for rule in rules)).alias("votes")
    pattern_rows = sorted(metrics.groupBy(votes).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_rows], np.int64).reshape(
        -1, len(rules)
    )
    counts = np.array([count for _, count in pattern_rows], np.float64)
    one_hot = np.eye(3)[patterns]

    # A bad document usually fails only some of the rules, while a good one fails hardly any.
    vote_priors = np.array([[0.45, 0.15, 0.4], [0.05, 0.15, 0.8]])[:, None, :]
    model = LabelModel(rules, 0.8, np.repeat(vote_priors, len(rules), axis=1))
    for _ in range(iterations):
        prior, weights = model.log_odds()
        posterior = 1 / (1 + np.exp(-prior - np.einsum("prv,rv->p", one_hot, weights)))
        soft_counts = np.stack([1 - posterior, posterior]) * counts
        vote_counts = (
            np.einsum("cp,prv->crv", soft_counts, one_hot) + prior_weight * vote_priors
        )
        totals = soft_counts.sum(axis=1) + prior_weight
        model = LabelModel(
            rules, totals[1] / totals.sum(), vote_counts / totals[:, None, None]
        )
    return model


def compute_text_metrics(
    docs: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the ``METRIC_COLUMNS`` of each full ``text``; all are 0 if it is null.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and blank lines
    are ignored; ``n_dup_lines`` counts duplicates of an earlier line, and ``n_ended_lines`` counts
    lines with terminal punctuation. ``n_repeat_words`` counts words in a trigram that occurs more
    than once in the text, and ``n_marked_words`` counts words that end in punctuation.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    stop_hashes = TokenizedTexts([word.encode() for word in stop_words]).hashes
    schema = ", ".join(f"{name} long" for name in ("doc_id", *METRIC_COLUMNS))
    return map_batches(
        texts, partial(_compute_batch_metrics, stop_hashes=stop_hashes), schema
    )


def _compute_batch_metrics(
    batches: Batches, stop_hashes: np.ndarray
) -> Iterator[Columns]:
    is_punctuation = np.isin(np.arange(256), list(punctuation.encode()))
    for batch, texts in iter_text_slices(batches):
        words = TokenizedTexts(texts)
        byte_counts = np.stack(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )
        n_lines, n_dup_lines, n_ended_lines = zip(*map(_count_lines, texts))
        yield {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            **{
                name: byte_counts[:, list(values)].sum(axis=1)
                for name, values in COUNTED_BYTES.items()
            },
            "n_lines": n_lines,
            "n_dup_lines": n_dup_lines,
            "n_ended_lines": n_ended_lines,
            "n_repeat_words": words.totals(_in_repeated_window(words, 3)),
            "n_stop_words": words.totals(np.isin(words.hashes, stop_hashes)),
            "n_marked_words": words.totals(is_punctuation[words.data[words.ends - 1]]),
        }


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_ended_lines = sum(
        line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines
    )
    return len(lines), len(lines) - len(set(lines)), n_ended_lines


def _in_repeated_window(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in their text."""
    ngram_hashes, is_complete = words.windows(ngram_size)
    starts = np.flatnonzero(is_complete)
    keys = (
        ngram_hashes[starts] + words.owners[starts].astype(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words), bool)
    for offset in range(ngram_size):
        mask[repeated_starts + offset] = True
    return mask
