"""Test deduplication, group totals, connected components and audience overlap."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, jan, collect_sorted_rows
from varve.operators.activity import build_monthly_masks
from varve.operators.components import find_connected_components
from varve.operators.dedupe import dedupe, find_key_violations
from varve.operators.joins import with_group_totals
from varve.operators.overlap import compute_audience_overlap

KEY_COLUMNS = ["game", "player"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = (
        [(1, 1, 10, 1)] * 2
        + [(1, 2, 7, 1), (1, 2, 5, 9), (1, 3, 0, 0)]
        + [(1, None, 3, 1)] * 2
    )
    return make_df(spark, "game int, player int, pts int, reb int", rows)


def test_dedupe_keeps_one_whole_row_per_key_and_is_idempotent(lines):
    deduped_df = dedupe(lines, KEY_COLUMNS)
    assert collect_sorted_rows(deduped_df) == [
        (1, None, 3, 1),
        (1, 1, 10, 1),
        (1, 2, 5, 9),
        (1, 3, 0, 0),
    ]
    assert collect_sorted_rows(dedupe(deduped_df, KEY_COLUMNS)) == collect_sorted_rows(
        deduped_df
    )
    assert dedupe(lines.select(KEY_COLUMNS), KEY_COLUMNS).count() == 4


def test_only_null_keys_are_still_violations_after_dedupe(lines):
    assert collect_sorted_rows(find_key_violations(lines, KEY_COLUMNS)) == [
        (1, None, 2, 1, True),
        (1, 1, 2, 1, False),
        (1, 2, 2, 2, False),
    ]
    assert collect_sorted_rows(
        find_key_violations(dedupe(lines, KEY_COLUMNS), KEY_COLUMNS)
    ) == [(1, None, 1, 1, True)]


def test_salted_totals_match_window_aggregates(spark):
    df = spark.range(300).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 40).alias("key")
    )
    aggregations = {"total": (F.sum, F.col("id")), "least": (F.min, F.col("id"))}
    salted_df = with_group_totals(df, ["key"], aggregations, spread_by="id", salts=8)
    window_exprs = [
        f"{function}(id) over (partition by key)" for function in ("sum", "min")
    ]
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.selectExpr("*", *window_exprs)
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(5)
    chain = rng.sample(range(200), 200)
    edges = [
        (user, index + offset) for index, user in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(user, 5000) for user in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2100), rng.randrange(6000, 6100)) for _ in range(110)
    ]
    edges += [
        (3000, None),
        (3001, None),
        (1000, None),
        (None, 5000),
        (None, 0),
        (1000, 5000),
    ]

    components = []
    for user, device in edges:
        if user is not None:
            users, devices = {user}, {device} - {None}
            for component in [c for c in components if users & c[0] or devices & c[1]]:
                components.remove(component)
                users, devices = users | component[0], devices | component[1]
            components.append((users, devices))
    expected = [
        (user, min(users), len(users), len(devices))
        for users, devices in components
        for user in users
    ]

    result_df = find_connected_components(
        make_df(spark, "user int, device int", edges), "user", "device"
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("tile_size", [1, 4, 256])
def test_overlap_with_high_fan_out_user_is_exact_for_any_tile_size(spark, tile_size):
    rng = random.Random(9)
    audiences = defaultdict(dict)
    for user in range(30):
        for host in rng.sample(range(25), 25 if user == 0 else 3):
            audiences[host][user] = sorted(map(jan, rng.sample(range(1, 9), 2)))

    expected = []
    for host_a, host_b in combinations(sorted(audiences), 2):
        audience_a, audience_b = audiences[host_a], audiences[host_b]
        shared_users = audience_a.keys() & audience_b.keys()
        same_day_count = sum(
            bool(set(audience_a[user]) & set(audience_b[user])) for user in shared_users
        )
        expected.append(
            (
                host_a,
                host_b,
                len(shared_users),
                same_day_count,
                len(shared_users) / len(audience_a | audience_b),
            )
        )

    rows = [
        (host, *entry) for host, users in audiences.items() for entry in users.items()
    ]
    date_lists_df = make_df(spark, "host int, user int, dates array<date>", rows)
    masks_df = build_monthly_masks(
        date_lists_df.withColumn("day", F.explode("dates")), ["host", "user"]
    )
    assert (
        collect_sorted_rows(
            compute_audience_overlap(masks_df, "host", "user", tile_size)
        )
        == expected
    )
