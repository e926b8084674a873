"""Markov chain projection of actor counts by quality class and activity status."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.tiers import CLASS_LABELS
from varve.operators.spans import ordered_window
from varve.plans.actors import STATE_COLUMNS

STATES = tuple(product(CLASS_LABELS, (False, True)))


def project_states(history: DataFrame, as_of: int, years: int = 10) -> DataFrame:
    """Project ``expected_actors`` per state for ``years`` after ``as_of``, assuming no new actors.

    Spark aggregates the history into counts per state pair, so at most 72 rows are collected.
    A state with no observed transitions, even to itself, is treated as absorbing.
    """
    state = F.struct(*STATE_COLUMNS)
    counts = (
        history.withColumn(
            "next", F.lead(state).over(ordered_window(["actorid"], "start_date"))
        )
        .groupBy(state.alias("state"), "next")
        .agg(
            F.count("*").alias("intervals"),
            F.sum(F.col("end_date") - F.col("start_date")).alias("stays"),
        )
    )

    transitions, actor_counts = np.zeros((len(STATES), len(STATES))), np.zeros(
        len(STATES)
    )
    for row in counts.collect():
        from_index = STATES.index(tuple(row.state))
        transitions[from_index, from_index] += row.stays
        if row.next is None:
            actor_counts[from_index] += row.intervals
        else:
            transitions[from_index, STATES.index(tuple(row.next))] += row.intervals
    transitions += np.diag(transitions.sum(axis=1) == 0)
    transition_probs = transitions / transitions.sum(axis=1, keepdims=True)

    rows = []
    for year in range(as_of + 1, as_of + years + 1):
        actor_counts = actor_counts @ transition_probs
        rows += [
            {
                "year": year,
                **dict(zip(STATE_COLUMNS, values)),
                "expected_actors": expected,
            }
            for values, expected in zip(STATES, actor_counts)
        ]
    schema = "year int, quality_class string, is_active boolean, expected_actors double"
    return history.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)
