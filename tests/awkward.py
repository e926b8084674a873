"""Synthetic source tables covering the edge cases their schemas allow.

Values are sampled from small sets to produce duplicate keys and ranking ties. The data is skewed:
one hot key in each table accounts for about a third of its rows.
"""

import random
from datetime import date, datetime, timedelta

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "～",
    "\U0001f3c0",
    'x,"{y}"',
    "6-10",
]
USER_IDS = [0, -5, 9, 10, 100, 2**63, 10**38 - 1, 10**38 - 2, *range(20, 40)]

_MICROSECOND = timedelta(microseconds=1)
_DAY = timedelta(days=1)
_EXTREME_TIMESTAMP_EVENTS = [
    (9, 2, "a", event_time, datetime(2023, 1, 5))
    for event_time in (datetime.min, datetime.max)
]
_EXTREME_YEARS = (-(2**31), 0, 2**31 - 1)
_EXTREME_YEAR_CREDITS = [
    {"actorid": "a", "year": year, "rating": 9.0, "received_at": datetime(2000, 1, 1)}
    for year in _EXTREME_YEARS
]
_EXTREME_YEAR_SEASONS = [
    {"player_name": f"far{year}", "season": year, "pts": 25.0}
    for year in _EXTREME_YEARS
]


class _RandomDataGenerator(random.Random):
    def pick(self, values, nulls: float = 0.1):
        return None if self.random() < nulls else self.choice(list(values))

    def key(self, values, nulls: float = 0.05):
        return values[0] if self.random() < 1 / 3 else self.pick(values, nulls)

    def rows(self, count: int, row_factory) -> list:
        rows = [row_factory() for _ in range(count)]
        rows += self.choices(rows, k=count // 10)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all six source tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    names = [*EDGE_CASE_STRINGS, *(f"p{i}" for i in range(50))]
    return {
        "web_events": rng.rows(900, lambda: _generate_web_event(rng))
        + _EXTREME_TIMESTAMP_EVENTS,
        "devices": rng.rows(
            70, lambda: (rng.randrange(45), rng.key(EDGE_CASE_STRINGS[:6], nulls=0.15))
        ),
        "actor_films": rng.rows(300, lambda: _generate_actor_film(rng, names))
        + _EXTREME_YEAR_CREDITS,
        "player_seasons": rng.rows(260, lambda: _generate_player_season(rng, names))
        + _EXTREME_YEAR_SEASONS,
        "game_details": rng.rows(300, lambda: _generate_game_detail(rng, names)),
        "games": [_generate_game(rng, game_id) for game_id in range(18)],
    }


def _generate_web_event(rng: _RandomDataGenerator) -> tuple:
    outlier_days = [
        (1969, 12, 31),
        (2000, 2, 29),
        (2022, 12, 31),
        (2023, 3, 1),
        (2031, 7, 31),
    ]
    boundary_days = [
        (2023, 1, 1),
        (2023, 1, 10),
        (2023, 1, 30),
        (2023, 1, 31),
        (2023, 2, 28),
    ]
    day = datetime(2023, 1, 1) + rng.randrange(59) * _DAY
    if rng.random() < 0.2:
        day = datetime(*rng.choice(outlier_days + boundary_days))
    event_time = day + rng.choice([0 * _DAY, _DAY - _MICROSECOND, rng.random() * _DAY])
    delays = [
        _DAY,
        -_DAY,
        _DAY + _MICROSECOND,
        -_DAY - _MICROSECOND,
        _MICROSECOND,
        9 * _DAY,
    ]
    received_at = event_time + (rng.choice(delays) if rng.random() < 0.4 else 0 * _DAY)
    user_id = rng.key(USER_IDS)
    default_device_id = USER_IDS.index(user_id) if user_id is not None else 1
    device_id = (
        rng.pick(range(50), nulls=0.7) if rng.random() < 0.1 else default_device_id
    )
    host = (
        rng.key(EDGE_CASE_STRINGS) if rng.random() < 0.9 else f"rare{rng.randrange(40)}"
    )
    return (
        user_id,
        device_id,
        host,
        rng.pick([event_time], 0.03),
        min(received_at, datetime(2023, 3, 10)),
    )


def _generate_actor_film(rng: _RandomDataGenerator, names: list[str]) -> tuple:
    return (
        rng.key(names),
        rng.pick(EDGE_CASE_STRINGS[:4], nulls=0.4),
        rng.pick(EDGE_CASE_STRINGS),
        rng.key(EDGE_CASE_STRINGS),
        rng.pick([1968, 1969, 1970, 1971, 1999, *range(2015, 2023)]),
        rng.pick([0, 7, 2**31 - 1], nulls=0.3),
        rng.pick([1.0, 6.0, 6.1, 7.0, 7.1, 7.25, 8.0, 8.01, 8.1, 9.9, 10.0], nulls=0.2),
        datetime(2021, 1, 1) - rng.choice([0, 1, 1, 1]) * _MICROSECOND,
    )


def _generate_player_season(rng: _RandomDataGenerator, names: list[str]) -> tuple:
    return (
        rng.key(names),
        *(rng.pick(EDGE_CASE_STRINGS, nulls=0.5) for _ in range(6)),
        rng.pick([1990, 1994, 1995, 1996, 1997, *range(2017, 2024)]),
        rng.pick([1.0, 82.0]),
        rng.pick([0.0, 10.0, 10.1, 15.0, 15.1, 20.0, 20.1]),
        rng.pick([0.0, 3.3, 7.0]),
        rng.pick([0.5, 9.0]),
    )


def _generate_game_detail(rng: _RandomDataGenerator, names: list[str]) -> dict:
    key = rng.randrange(20), rng.pick([1, 1, 2, 2, 2, 3]), rng.pick(range(6))
    game_id, team_id, player_id = rng.choice([(1, 1, 1), key, key])
    return {
        "game_id": game_id,
        "team_id": team_id,
        "player_id": player_id,
        "player_name": rng.pick([*names[:15], "unlisted"]),
        "comment": rng.pick(["", "sat out\nagain"], nulls=0.6),
        "start_position": rng.pick("GFC", nulls=0.5),
        "min": rng.pick(["0:07", "35:60", "12", "", "n/a", "12:"]),
        "pts": rng.pick([0.0, 10.0, 15.0, 20.0, 31.0], nulls=0.2),
        "reb": rng.pick([1.0, 2.0], nulls=0.3),
        "ast": rng.pick([1.0, 2.0], nulls=0.3),
        "plus_minus": rng.pick([-3.0, 4.0]),
        "received_at": datetime(2023, 1, 1)
        + rng.choice([-_DAY, -_MICROSECOND, 0 * _DAY, _DAY]),
    }


def _generate_game(rng: _RandomDataGenerator, game_id: int) -> tuple:
    game_dates = [date(2021, 1, 1) + 40 * i * _DAY for i in range(10)]
    return game_id, rng.pick(game_dates), rng.pick([1995, 2018, 2019, 2021, 2022, 2023])
