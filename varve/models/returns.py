"""Logistic regression model that predicts whether users return from their recent activity."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.plans.traffic import USER_LISTS, build_user_datelists

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14

_VISIT_PATTERN_COLUMNS = ("days_active", "days_since_last", "days_since_first")


def predict_return_probability(
    hits: DataFrame, train_at: date, score_at: date
) -> DataFrame:
    """Predict the probability that each recently active user returns within the horizon.

    ``returned`` is the outcome observed in ``hits``. The prediction uses no hits dated after
    ``score_at``, so the training label window must end by then.
    """
    if train_at + timedelta(HORIZON_DAYS) > score_at:
        raise ValueError(f"train at least {HORIZON_DAYS} days before scoring")
    log_odds = _fit_log_odds(_build_examples(hits, train_at))
    return _build_examples(hits, score_at).select(
        F.col("user_id").cast("string"),
        "days_active",
        "returned",
        (1 / (1 + F.exp(-log_odds))).alias("return_probability"),
    )


def _build_examples(hits: DataFrame, cutoff: date) -> DataFrame:
    """Return the visit pattern and label of each user active in the lookback window."""
    first = cutoff - timedelta(LOOKBACK_DAYS - 1)
    last = cutoff + timedelta(HORIZON_DAYS)
    recent_dates = F.col("recent")
    return (
        build_user_datelists(hits, first, last)
        .withColumn("recent", F.filter(USER_LISTS.dates, lambda day: day <= cutoff))
        .filter(F.size(recent_dates) > 0)
        .select(
            "user_id",
            F.size(recent_dates).alias("days_active"),
            F.datediff(F.lit(cutoff), F.array_max(recent_dates)).alias(
                "days_since_last"
            ),
            F.datediff(F.lit(cutoff), F.array_min(recent_dates)).alias(
                "days_since_first"
            ),
            (F.array_max(USER_LISTS.dates) > cutoff).alias("returned"),
        )
    )


def _build_features() -> list[Column]:
    """Build the features: frequency, recency and expected visits since the user's last one."""
    days_active, since_last, since_first = map(F.col, _VISIT_PATTERN_COLUMNS)
    visit_rate = days_active / (since_first - since_last + 7)
    return [F.log(days_active), since_last.cast("double"), visit_rate * since_last]


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log-odds as a column expression.

    Users with the same visit pattern and label are aggregated into one weighted row, so the solver
    iterates over a few thousand rows regardless of user count. One pseudo-observation per class
    acts as a prior that keeps the fit finite when all labels are the same.
    """
    pattern_counts = examples.groupBy(*_VISIT_PATTERN_COLUMNS, "returned").count()
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        *(F.lit(1).alias(name) for name in (*_VISIT_PATTERN_COLUMNS, "count")),
        (F.col("id") == 1).alias("returned"),
    )
    train_df = pattern_counts.unionByName(prior).select(
        array_to_vector(F.array(*_build_features())).alias("features"),
        F.col("returned").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5).fit(train_df)
    terms = (
        feature * float(weight)
        for feature, weight in zip(_build_features(), model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
