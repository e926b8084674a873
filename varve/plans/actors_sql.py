"""DuckDB SQL subqueries for the actor model. Each snapshot is computed from scratch."""

from varve.plans.common_sql import collapse_runs, classify_tier


def rollup_by_year(credits: str = "actor_films") -> str:
    """Return a subquery with one row per actor and year.

    The mean rating is rounded to hundredths directly from the exact sum.
    """
    return f"""(
        SELECT actorid, year, max(actor) AS actor,
               list(struct_pack(film, votes, rating, filmid)
                    ORDER BY film NULLS FIRST, votes NULLS FIRST, rating NULLS FIRST,
                             filmid NULLS FIRST) AS films,
               floor((200 * sum(rating::DOUBLE) + count(rating)) / (2 * count(rating))) / 100
                   AS avg_rating
        FROM {credits}
        WHERE actorid IS NOT NULL AND year IS NOT NULL
        GROUP BY ALL)"""


def build_snapshots(last_year: int = 2021, credits: str = "actor_films") -> str:
    """Return a subquery for the snapshots from 1970 through ``last_year``."""
    return f"""(
        SELECT actorid, arg_max(actor, credited) AS actor,
               flatten(list(films ORDER BY credited)) AS films,
               {classify_tier("last(avg_rating ORDER BY credited)", 6, 7, 8)} AS quality_class,
               max(credited) = year AS is_active, year
        FROM (SELECT * EXCLUDE (year), year AS credited,
                     unnest(range(year, {last_year + 1}))::INT AS year
              FROM {rollup_by_year(credits)})
        WHERE credited >= 1970
        GROUP BY actorid, year)"""


def history(
    last_year: int = 2021,
    value_cols: str = "quality_class, is_active",
    credits: str = "actor_films",
) -> str:
    """Return a subquery for the SCD2 history of ``value_cols`` through ``last_year``."""
    return collapse_runs(
        build_snapshots(last_year, credits),
        "actorid",
        value_cols,
        "year",
        "start_date",
        "end_date",
    )
