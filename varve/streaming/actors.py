"""Streaming SCD Type 2 history for actors, built from credits that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varve.plans import actors, tables
from varve.sources.ledger import Ledger
from varve.streaming.runner import start_foreach_batch, get_stream_dir


def start_actor_states(
    credits: DataFrame, target_dir: str, as_of: int, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``actor_states``: quality class and activity intervals through the year ``as_of``.

    A late-arriving credit can split, merge or shift intervals. Each batch therefore appends its
    rating totals per actor and year to a journal, then rebuilds the full history of its actors from
    that journal. Other actors are unchanged.
    """
    spark = credits.sparkSession
    table = Ledger(spark, target_dir, tables.ACTOR_STATES)
    table.layers.claim(f"a stream as of {as_of}")
    journal = Ledger(
        spark, get_stream_dir(target_dir, table.spec.name), tables.RATING_JOURNAL
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_range_df = batch_df.filter(F.col("year").between(actors.FIRST_YEAR, as_of))
        journal.append(actors.rollup_by_year(in_range_df), batch_id)
        totals_df = journal.look_up(in_range_df.select("actorid").dropna())
        table.append(
            actors.build_state_history(actors.with_quality_class(totals_df), as_of),
            batch_id,
        )

    return start_foreach_batch(
        credits, target_dir, table.spec.name, process_batch, interval
    )
