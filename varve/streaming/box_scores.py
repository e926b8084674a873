"""Deduplication of a stream of box-score lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from varve.functions.keys import null_safe_join_condition
from varve.operators.dedupe import dedupe
from varve.plans import tables
from varve.plans.box_scores import LINE_KEY
from varve.sources.ledger import Ledger
from varve.streaming.runner import start_foreach_batch


def start_first_lines(
    lines: DataFrame, target_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first line for each game, team and player to ``game_details_first``.

    Corrections can arrive years later, so keys never expire. The target table serves as the
    deduplication state: each batch is deduplicated by key, then anti-joined against the existing
    keys for its games.
    """
    table = Ledger(lines.sparkSession, target_dir, tables.GAME_DETAILS_FIRST)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = dedupe(
            batch_df, LINE_KEY, ["received_at", *batch_df.columns]
        ).alias("first")
        existing_df = table.look_up(batch_df.select("game_id")).alias("known")
        table.append(
            deduped_df.join(
                existing_df,
                null_safe_join_condition("first", "known", LINE_KEY),
                "left_anti",
            ),
            batch_id,
        )

    return start_foreach_batch(
        lines, target_dir, table.spec.name, process_batch, interval
    )
