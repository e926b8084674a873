"""Upsert batches of box-score lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.keys import null_safe_join_condition
from varve.plans import tables
from varve.plans.box_scores import LINE_KEY, get_latest_lines
from varve.sources.ledger import Ledger
from varve.sources.workspace import materialize


def upsert_box_scores(batch_df: DataFrame, target_dir: str) -> Ledger:
    """Upsert into ``game_details_latest``, keeping the last received row per key in full.

    Only the incoming batch is read and written. Existing and incoming rows are deduplicated by the
    same rule, so replayed or out-of-order batches never overwrite newer rows.
    """
    table = Ledger(batch_df.sparkSession, target_dir, tables.GAME_DETAILS_LATEST)
    table.append(get_latest_lines(batch_df))
    return table


def plan_upsert_actions(batch_df: DataFrame, table: Ledger) -> DataFrame:
    """Classify each key in a batch as an insert or an update before the batch is merged.

    The result is materialized so that it remains valid after the merge.
    """
    incoming_keys = batch_df.select(*LINE_KEY).distinct().alias("delivered")
    existing_lines = table.look_up(batch_df.select("game_id"))
    existing_keys = existing_lines.select(
        *LINE_KEY, F.lit("updated").alias("action")
    ).alias("stored")
    return materialize(
        incoming_keys.join(
            existing_keys,
            null_safe_join_condition("delivered", "stored", LINE_KEY),
            "left",
        ).select("delivered.*", F.coalesce("action", F.lit("inserted")).alias("action"))
    )
