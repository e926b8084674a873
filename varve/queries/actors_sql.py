"""Expected results of the actor queries, in DuckDB SQL."""

from varve.plans.actors_sql import history, build_snapshots, rollup_by_year

_HISTORY_WITH_NAME_2020 = history(2020, "actor, quality_class, is_active")
_EARLY_CREDITS = (
    "(SELECT * FROM actor_films WHERE received_at < TIMESTAMP '2021-01-01')"
)

_STATE_TRANSITIONS = f"""(
    WITH states AS {build_snapshots()}
    SELECT later.year, earlier.quality_class AS from_class, earlier.is_active AS from_active,
           later.quality_class AS to_class, later.is_active AS to_active
    FROM states AS earlier
    JOIN states AS later ON later.actorid = earlier.actorid AND later.year = earlier.year + 1)"""

YEAR_ROLLUP = f"SELECT * FROM {rollup_by_year()}"

ALL_SNAPSHOTS = f"SELECT * FROM {build_snapshots()}"

LATEST_SNAPSHOT = f"SELECT * FROM {build_snapshots()} WHERE year = 2021"

HISTORY_WITH_NAME = f"SELECT *, 2020 AS current_year FROM {_HISTORY_WITH_NAME_2020}"

MERGED_HISTORY = f"""
    WITH stored AS {_HISTORY_WITH_NAME_2020},
    fresh AS (SELECT *, 2020 AS end_date FROM ({LATEST_SNAPSHOT}))
    SELECT actorid, if(fresh.year IS NULL, stored.actor, fresh.actor) AS actor,
           stored.quality_class, stored.is_active, start_date,
           if(stored.quality_class = fresh.quality_class AND stored.is_active = fresh.is_active,
              2021, end_date) AS end_date,
           2021 AS current_year
    FROM stored LEFT JOIN fresh USING (actorid, end_date)
    UNION ALL
    SELECT actorid, actor, quality_class, is_active, 2021, 2021, 2021
    FROM fresh ANTI JOIN stored USING (actorid, end_date, quality_class, is_active)"""

RESTATED_INTERVALS = f"""
    WITH before AS {history(2020, credits=_EARLY_CREDITS)}, after AS {history(2020)}
    SELECT *, 'removed' AS action FROM (FROM before EXCEPT FROM after)
    UNION ALL
    SELECT *, 'added' FROM (FROM after EXCEPT FROM before)"""

CLASS_TRANSITIONS = f"""
    SELECT year, from_class, to_class, count(*) AS actors,
           count(*) / sum(count(*)) OVER (PARTITION BY year, from_class) AS share
    FROM {_STATE_TRANSITIONS} WHERE to_active GROUP BY year, from_class, to_class"""

CLASS_HEADCOUNT = f"""
    SELECT year::INT AS year, quality_class, is_active, count(*) AS actors,
           count(*) FILTER (year = start_date) AS entered,
           avg(year - start_date + 1) AS mean_years_in_state
    FROM (SELECT *, unnest(range(start_date, end_date + 1)) AS year FROM {history()})
    GROUP BY ALL"""

CLASS_PROJECTION = f"""
    WITH RECURSIVE
    rates AS (
        SELECT from_class, from_active, to_class, to_active,
               count(*) / sum(count(*)) OVER (PARTITION BY from_class, from_active) AS rate
        FROM {_STATE_TRANSITIONS} GROUP BY from_class, from_active, to_class, to_active),
    mix AS (
        SELECT year, quality_class, is_active, count(*)::DOUBLE AS expected
        FROM ({LATEST_SNAPSHOT}) GROUP BY ALL
        UNION ALL
        SELECT year + 1, coalesce(to_class, quality_class), coalesce(to_active, is_active),
               sum(expected * coalesce(rate, 1))
        FROM mix LEFT JOIN rates ON from_class = quality_class AND from_active = is_active
        WHERE year < 2031 GROUP BY ALL),
    grid AS (
        SELECT (2022 + cell // 8)::INT AS year,
               ['bad', 'average', 'good', 'star'][1 + cell % 4] AS quality_class,
               cell % 8 < 4 AS is_active
        FROM range(80) AS cells(cell))
    SELECT year, quality_class, is_active, coalesce(expected, 0) AS expected_actors
    FROM grid LEFT JOIN mix USING (year, quality_class, is_active)"""

LONGEST_STAR_RUNS = f"""
    SELECT row_number() OVER (ORDER BY start_date - end_date, start_date, actorid)::INT AS place,
           actorid, start_date AS start_year, end_date AS end_year,
           end_date - start_date + 1 AS spell_years, end_date = 2021 AS is_current
    FROM {history()}
    WHERE is_active AND quality_class = 'star'
    QUALIFY place <= 100"""

_FILM_RANK_ORDER = (
    "ORDER BY rating DESC, votes DESC NULLS LAST, filmid, film NULLS LAST"
)

BEST_FILMS = f"""
    SELECT actorid, row_number() OVER (PARTITION BY actorid {_FILM_RANK_ORDER})::INT AS place,
           filmid, film, rating, votes
    FROM (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films
          WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND rating IS NOT NULL
            AND year BETWEEN 1970 AND 2021
          {_FILM_RANK_ORDER})
    QUALIFY place <= 3"""

CAST_CLASSES = f"""
    SELECT filmid, year, count(*) AS cast_size,
           count(*) FILTER (quality_class = 'star') AS stars,
           count(*) FILTER (quality_class = 'good') AS good,
           count(*) FILTER (quality_class = 'average') AS average,
           count(*) FILTER (quality_class = 'bad') AS bad,
           count(*) FILTER (quality_class IS NULL) AS newcomers
    FROM (SELECT DISTINCT filmid, year, actorid FROM actor_films
          WHERE filmid IS NOT NULL AND actorid IS NOT NULL AND year BETWEEN 1970 AND 2021)
    LEFT JOIN (SELECT actorid, year + 1 AS year, quality_class FROM {build_snapshots()})
         USING (actorid, year)
    GROUP BY ALL"""
