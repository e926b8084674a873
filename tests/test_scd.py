"""Tests for the SCD Type 2 operators: worked examples and cross-operator invariants."""

import random
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df, jan, collect_sorted_rows
from varve.operators import scd
from varve.operators.spans import explode_spans

SCD_SPEC = scd.SCD2Spec(("id",), ("tier", "active"), "start", "end")
SCD_SPEC_WITH_NAME = scd.SCD2Spec(("id",), ("tier",), "start", "end", carried=("name",))
INTERVALS_SCHEMA = "id string, tier string, active boolean, start int, end int"


@pytest.fixture(scope="module")
def snapshots(spark):
    """Generate eight years of snapshots with gaps and null values."""
    rng = random.Random(11)
    rows = [
        (
            f"e{entity}",
            rng.choice(["good", "good", None]),
            rng.random() < 0.8 or None,
            year,
        )
        for entity in range(25)
        for year in range(-2, 6)
        if rng.random() < 0.8
    ]
    return make_df(spark, "id string, tier string, active boolean, year int", rows)


def test_merge_preserves_extends_splits_and_opens_intervals(spark):
    history_rows = [
        ("changed", "good", True, 2002, 2002),
        ("missing", "star", True, 2001, 2002),
        ("nulls", None, None, 2002, 2002),
        ("returning", "bad", True, 2000, 2001),
        ("same", "bad", True, 2000, 2000),
        ("same", "good", True, 2001, 2002),
    ]
    snapshot_rows = [
        ("changed", "good", False),
        ("new", None, None),
        ("nulls", None, None),
        ("returning", "bad", True),
        ("same", "good", True),
    ]
    merged_df = scd.merge_scd2_snapshot(
        make_df(spark, INTERVALS_SCHEMA, history_rows),
        make_df(spark, INTERVALS_SCHEMA, snapshot_rows),
        SCD_SPEC,
        2003,
    )
    assert collect_sorted_rows(merged_df) == [
        ("changed", "good", False, 2003, 2003),
        ("changed", "good", True, 2002, 2002),
        ("missing", "star", True, 2001, 2002),
        ("new", None, None, 2003, 2003),
        ("nulls", None, None, 2002, 2003),
        ("returning", "bad", True, 2000, 2001),
        ("returning", "bad", True, 2003, 2003),
        ("same", "bad", True, 2000, 2000),
        ("same", "good", True, 2001, 2003),
    ]


def test_merge_rejects_snapshot_with_duplicate_keys(spark):
    snapshot_df = make_df(
        spark, INTERVALS_SCHEMA, [("e", "good", True), ("e", "bad", True)]
    )
    with pytest.raises(PySparkException, match="repeated key"):
        scd.merge_scd2_snapshot(
            make_df(spark, INTERVALS_SCHEMA, []), snapshot_df, SCD_SPEC, 2003
        ).collect()


def test_name_change_splits_interval_in_backfill_but_overwrites_in_merge(spark):
    rows = [("e", "Ann", "good", 1), ("e", "Anne", "good", 2)]
    snapshots_df = make_df(spark, "id string, name string, tier string, year int", rows)
    assert collect_sorted_rows(
        scd.backfill(snapshots_df, SCD_SPEC_WITH_NAME, "year", 2)
    ) == [
        ("e", "Ann", "good", 1, 1),
        ("e", "Anne", "good", 2, 2),
    ]
    history_df = scd.backfill(snapshots_df, SCD_SPEC_WITH_NAME, "year", 1)
    merged_df = scd.merge_scd2_snapshot(
        history_df, snapshots_df.filter("year = 2"), SCD_SPEC_WITH_NAME, 2
    )
    assert collect_sorted_rows(merged_df) == [("e", "Anne", "good", 1, 2)]


def test_gaps_close_intervals_unless_bridged(spark):
    rows = [("e", "good", True, jan(day)) for day in (1, 2, 9)]
    snapshots_df = make_df(
        spark, "id string, tier string, active boolean, day date", rows
    )

    def get_interval_bounds(**options):
        intervals_df = scd.backfill(snapshots_df, SCD_SPEC, "day", jan(31), **options)
        return collect_sorted_rows(intervals_df.select("start", "end"))

    assert get_interval_bounds() == [(jan(1), jan(2)), (jan(9), jan(9))]
    assert get_interval_bounds(bridge_gaps=True) == [(jan(1), jan(9))]


def test_incremental_merges_match_backfill(snapshots):
    history_df = scd.backfill(snapshots, SCD_SPEC, "year", 1)
    for year in range(2, 6):
        snapshot_df = snapshots.filter(F.col("year") == year)
        history_df = scd.merge_scd2_snapshot(
            history_df, snapshot_df, SCD_SPEC, year
        ).checkpoint()
        assert collect_sorted_rows(history_df) == collect_sorted_rows(
            scd.backfill(snapshots, SCD_SPEC, "year", year)
        )


def test_exploding_intervals_restores_snapshots(snapshots):
    spans = SCD_SPEC.spans(scd.backfill(snapshots, SCD_SPEC, "year", 5))
    assert collect_sorted_rows(
        explode_spans(spans, "year").select(snapshots.columns)
    ) == collect_sorted_rows(snapshots)


@pytest.mark.parametrize("bin_width", [1, 3, 100])
def test_as_of_lookup_matches_left_join_to_snapshots(spark, snapshots, bin_width):
    ids = ["e0", "e1", "e1", "e7", "unknown", None]
    facts_df = make_df(
        spark, "id string, year int", product(ids, [*range(-4, 8), None])
    )
    intervals_df = scd.backfill(snapshots, SCD_SPEC, "year", 5)
    result_df = scd.lookup_as_of(facts_df, intervals_df, SCD_SPEC, "year", bin_width)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        facts_df.join(snapshots, ["id", "year"], "left")
    )


def test_audit_reports_maximal_gaps_and_overlaps(spark):
    intervals_by_key = {
        "sound": [(1, 2), (3, 9)],
        "broken": [(1, 6), (2, 3), (4, 5), (5, 5), (9, 9)],
    }
    rows = [
        (key, None, None, *bounds)
        for key, intervals in intervals_by_key.items()
        for bounds in intervals
    ]
    assert collect_sorted_rows(
        scd.find_gaps_and_overlaps(make_df(spark, INTERVALS_SCHEMA, rows), SCD_SPEC)
    ) == [
        ("broken", 2, 4, 2, "overlap"),
        ("broken", 5, 5, 3, "overlap"),
        ("broken", 7, 8, 0, "gap"),
    ]
