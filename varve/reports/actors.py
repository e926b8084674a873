"""Reports on actor snapshots and the SCD Type 2 history of quality class and activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.keys import all_not_null
from varve.operators.dedupe import dedupe, top_n_per_key
from varve.operators.scd import lookup_as_of
from varve.operators.spans import START, compute_coverage, explode_spans, ordered_window
from varve.plans.actors import STATE_COLUMNS, STATE_HISTORY


def get_top_rated_films(snapshot: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each actor's ``top_n`` distinct films by rating, breaking ties by votes."""
    sort_order = [
        F.desc("rating"),
        F.desc_nulls_last("votes"),
        F.asc("filmid"),
        F.asc_nulls_last("film"),
    ]
    rated_films = snapshot.select("actorid", F.inline("films")).filter(
        all_not_null(["rating", "filmid"])
    )
    deduped_films = dedupe(rated_films, ["actorid", "filmid"], sort_order)
    top_films = top_n_per_key(deduped_films, ["actorid"], sort_order, top_n, "place")
    return top_films.select("actorid", "place", "filmid", "film", "rating", "votes")


def count_class_transitions(active_years: DataFrame) -> DataFrame:
    """Count active actors per year and quality class transition.

    Classes carry forward through inactive years, so ``from_class`` comes from the last active year.
    """
    previous_class = F.lag("quality_class").over(ordered_window(["actorid"], "year"))
    from_class_window = Window.partitionBy("year", "from_class")
    return (
        active_years.withColumn("from_class", previous_class)
        .filter(F.col("from_class").isNotNull())
        .groupBy("year", "from_class", F.col("quality_class").alias("to_class"))
        .agg(F.count("*").alias("actors"))
        .withColumn("share", F.col("actors") / F.sum("actors").over(from_class_window))
    )


def compute_class_headcount(history: DataFrame) -> DataFrame:
    """Compute actor count, new entrants and mean years in state for each year and state."""
    spans = STATE_HISTORY.spans(history).withColumn("start_years", F.col(START))
    yearly_coverage = explode_spans(
        compute_coverage(spans, STATE_COLUMNS, ["start_years"]).filter(
            F.col("covering") > 0
        ),
        "year",
    )
    year = F.col("year")
    actor_count = F.col("covering")
    return yearly_coverage.select(
        year,
        *STATE_COLUMNS,
        actor_count.alias("actors"),
        F.when(year == F.col(START), F.col("opened")).otherwise(0).alias("entered"),
        (((year + 1) * actor_count - F.col("start_years")) / actor_count).alias(
            "mean_years_in_state"
        ),
    )


def count_cast_by_class(credits: DataFrame, history: DataFrame) -> DataFrame:
    """Count each film's cast members by quality class as of the year before its release."""
    cast_members = (
        credits.select("filmid", "year", "actorid")
        .filter(all_not_null(["filmid", "year", "actorid"]))
        .distinct()
        .withColumn("year_before", F.col("year") - 1)
    )
    quality_class = F.col("quality_class")
    return (
        lookup_as_of(cast_members, history, STATE_HISTORY, "year_before")
        .groupBy("filmid", "year")
        .agg(
            F.count("*").alias("cast_size"),
            F.count_if(quality_class == "star").alias("stars"),
            F.count_if(quality_class == "good").alias("good"),
            F.count_if(quality_class == "average").alias("average"),
            F.count_if(quality_class == "bad").alias("bad"),
            F.count_if(quality_class.isNull()).alias("newcomers"),
        )
    )


def get_longest_star_runs(
    history: DataFrame, as_of: int, top_n: int = 100
) -> DataFrame:
    """Return the longest runs as an active star, breaking ties by earliest start, then lowest id."""
    star_runs = history.filter(
        F.col("is_active") & (F.col("quality_class") == "star")
    ).select(
        "actorid",
        F.col("start_date").alias("start_year"),
        F.col("end_date").alias("end_year"),
        (F.col("end_date") - F.col("start_date") + 1).alias("spell_years"),
        (F.col("end_date") == as_of).alias("is_current"),
    )
    sort_key = F.struct(-F.col("spell_years"), "start_year", "actorid").alias("rank")
    longest_runs = (
        star_runs.select(sort_key, F.struct("*").alias("spell"))
        .orderBy("rank")
        .limit(top_n)
    )
    return (
        longest_runs.agg(
            F.sort_array(F.collect_list(F.struct("rank", "spell"))).alias("ranking")
        )
        .select(F.posexplode("ranking.spell").alias("offset", "spell"))
        .select((F.col("offset") + 1).alias("place"), "spell.*")
    )
