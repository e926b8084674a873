"""Seven-day visitor forecasts per host, using one linear model shared by all hosts.

The model is fitted on ``ln(1 + visitors)`` so that large and small hosts carry equal weight. Its
features are a host's trailing averages and its average for the same day of the week.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.regression import fit_least_squares
from varve.sources.workspace import materialize

WEEK = 7
LOOKBACK_DAYS = 28

_LEVEL_WINDOW_DAYS = {"level_3d": 3, "level_7d": WEEK, "level_28d": LOOKBACK_DAYS}
_FEATURES = (*_LEVEL_WINDOW_DAYS, "same_weekday")


def forecast_visitors(
    daily_visitors: DataFrame, first: date, cutoff: date
) -> DataFrame:
    """Forecast the seven days after ``cutoff`` for every host that was active by then.

    The model is trained on weekly forecast windows between ``first`` and the cutoff, so no later
    data leaks into it. Later days in ``daily_visitors`` only populate ``actual_visitors``.
    """
    visitors = F.map_from_entries(F.collect_list(F.struct("day", "visitors"))).alias(
        "visitors"
    )
    series = materialize(
        daily_visitors.groupBy("host").agg(F.min("day").alias("first_day"), visitors)
    )

    # Step back from the cutoff one week at a time, clamping the earliest cutoff to the first day.
    history_days = (cutoff - first).days
    offsets = (
        [*range(WEEK, history_days, WEEK), history_days] if history_days >= WEEK else []
    )
    train_cutoffs = [cutoff - timedelta(days=offset) for offset in offsets]
    train_df = _build_examples(series, train_cutoffs).withColumn(
        "target", F.log1p("actual_visitors")
    )
    model = fit_least_squares(train_df, _FEATURES, "target")
    return _build_examples(series, [cutoff]).select(
        "host",
        "day",
        "actual_visitors",
        "week_before_visitors",
        F.expm1(F.greatest(model.predict(), F.lit(0.0))).alias("forecast_visitors"),
    )


def _build_examples(series: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build one row per host, cutoff and forecast day, with features as of the cutoff."""
    cutoff = F.col("cut_off")
    horizon = F.col("ahead")
    history = F.col("past")

    def visitors_on(day: Column) -> Column:
        return F.zeroifnull(F.try_element_at("visitors", day))

    # Newest first. Exclude days before the host first appeared, since they carry no signal.
    lookback_dates = F.sequence(
        cutoff, F.greatest("first_day", cutoff - (LOOKBACK_DAYS - 1))
    )
    same_weekday = F.filter(
        history, lambda _, days_back: (days_back + horizon) % WEEK == 0
    )
    return (
        series.withColumn(
            "cut_off", F.explode(F.lit(list(cutoffs)).cast("array<date>"))
        )
        .filter(F.col("first_day") <= cutoff)
        .withColumn(
            "past", F.transform(lookback_dates, lambda day: F.log1p(visitors_on(day)))
        )
        .withColumns(
            {
                name: _mean(F.slice(history, 1, days))
                for name, days in _LEVEL_WINDOW_DAYS.items()
            }
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(WEEK))))
        .select(
            "host",
            (cutoff + horizon).alias("day"),
            visitors_on(cutoff + horizon).alias("actual_visitors"),
            visitors_on(cutoff + horizon - WEEK).alias("week_before_visitors"),
            *_LEVEL_WINDOW_DAYS,
            F.coalesce(_mean(same_weekday), "level_7d").alias("same_weekday"),
        )
    )


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.size(values))
