"""Test that every query runs on empty sources."""

import pytest

from varve.cli import QUERIES


@pytest.mark.parametrize("name", QUERIES)
def test_empty_sources_yield_no_rows_or_zero_metrics(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    if name == "actor_class_projection":
        assert [row.expected_actors for row in rows] == [0] * 80
    elif name in ("activity_nightly_run", "activity_user_purge"):
        metrics = [value for row in rows for value in row[row.index(row.day) + 1 :]]
        assert set(metrics) == {0}
    else:
        assert rows == []
