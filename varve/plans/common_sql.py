"""DuckDB SQL fragments shared across models."""


def classify_tier(metric: str, average: int, good: int, star: int) -> str:
    """Return a SQL expression that maps ``metric`` to a tier by how many thresholds it exceeds."""
    tier_index = " + ".join(
        f"({metric} > {threshold})::INT" for threshold in (average, good, star)
    )
    return f"['bad', 'average', 'good', 'star'][1 + coalesce({tier_index}, 0)]"


def collapse_runs(
    source: str, key: str, value_cols: str, period: str, start: str, end: str
) -> str:
    """Return a subquery that merges consecutive periods with equal ``value_cols`` into intervals.

    Uses the gaps-and-islands technique: period minus row number is constant within a run.
    """
    return f"""(
        SELECT {key}, {value_cols}, min({period}) AS {start}, max({period}) AS {end}
        FROM (
            SELECT *, {period} - row_number() OVER (PARTITION BY {key}, {value_cols}
                                                    ORDER BY {period}) AS island
            FROM {source})
        GROUP BY {key}, {value_cols}, island)"""
