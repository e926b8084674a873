"""Actor model: a cumulative dimension of film credits and its SCD2 histories.

Credits with a null actor ID or year are ignored. Duplicate credits are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.keys import all_not_null
from varve.functions.tiers import TierScale
from varve.operators.cumulative import (
    Dimension,
    cumulate_at,
    cumulate_range,
    cumulate_spans,
    rollup_by_period,
)
from varve.operators.scd import SCD2Spec, collapse_spans

FIRST_YEAR = 1970
LAST_YEAR = 2021

# Yearly mean rating thresholds (exclusive) for the average, good and star tiers.
QUALITY_SCALE = TierScale((6, 7, 8))

FILM_COLUMNS = ("film", "votes", "rating", "filmid")

DIMENSION = Dimension(
    keys=("actorid",),
    period="year",
    history="films",
    descriptive=("actor",),
    state=("quality_class",),
)

STATE_COLUMNS = ("quality_class", "is_active")
STATE_HISTORY = SCD2Spec(DIMENSION.keys, STATE_COLUMNS, "start_date", "end_date")
STATE_HISTORY_WITH_NAME = SCD2Spec(
    DIMENSION.keys, STATE_COLUMNS, "start_date", "end_date", carried=("actor",)
)


def rollup_by_year(credits: DataFrame) -> DataFrame:
    """Aggregate credits per actor and year: name, films, rating statistics and quality class.

    The ``films`` array is only computed if the caller keeps that column.
    """
    valid_credits = credits.filter(all_not_null(["actorid", "year"]))
    totals = {"rating_sum": F.sum("rating"), "rating_count": F.count("rating")}
    return with_quality_class(
        rollup_by_period(valid_credits, DIMENSION, FILM_COLUMNS, totals)
    )


def add_ratings(totals: DataFrame) -> DataFrame:
    """Sum ``rating_sum`` and ``rating_count`` per actor and year."""
    sums = (F.sum(name).alias(name) for name in ("rating_sum", "rating_count"))
    return totals.groupBy("actorid", "year").agg(*sums)


def with_quality_class(totals: DataFrame) -> DataFrame:
    """Add ``avg_rating`` and ``quality_class``.

    The mean is rounded to two decimals before classification, so 8.003 does not exceed 8.
    """
    avg_rating = F.round(F.try_divide("rating_sum", "rating_count"), 2)
    quality_class = QUALITY_SCALE.classify(F.col("avg_rating"))
    return totals.withColumn("avg_rating", avg_rating).withColumn(
        "quality_class", quality_class
    )


def build_yearly_activity(
    credits: DataFrame, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Build the yearly rollups for a dimension that starts in ``first_year``."""
    return rollup_by_year(credits.filter(F.col("year") >= first_year))


def build_snapshots(
    credits: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Build the snapshots for ``first_year`` through ``last_year``."""
    return cumulate_range(
        build_yearly_activity(credits), DIMENSION, first_year, last_year
    )


def build_snapshot(credits: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """Build the snapshot for a single year."""
    return cumulate_at(build_yearly_activity(credits), DIMENSION, year)


def build_state_spans(credits: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Build spans of each actor's name, quality class and active status through ``last_year``."""
    return cumulate_spans(build_yearly_activity(credits), DIMENSION, last_year).drop(
        "films"
    )


def build_state_history(yearly_classes: DataFrame, as_of: int = LAST_YEAR) -> DataFrame:
    """Build the SCD2 history of quality class and active status.

    ``yearly_classes`` has one ``quality_class`` per actor and year.
    """
    state_dimension = Dimension(DIMENSION.keys, DIMENSION.period, state=DIMENSION.state)
    return collapse_spans(
        cumulate_spans(yearly_classes, state_dimension, as_of), STATE_HISTORY
    )
