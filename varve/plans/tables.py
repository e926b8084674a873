"""Specifications for all stored tables."""

from functools import partial

from varve.functions.tiers import CLASS_LABELS
from varve.operators.datelist import unite_lists
from varve.operators.reduced import greatest_slots
from varve.plans import actors, traffic
from varve.plans.box_scores import LINE_KEY, get_latest_lines
from varve.sources.ledger import LedgerSpec, keep_latest_by_key
from varve.sources.raw import SOURCE_SCHEMAS
from varve.sources.table import TableSpec

# Cumulative dimensions: a full snapshot per period.

PLAYERS = TableSpec(
    name="players",
    columns="""
        player_name string, height string, college string, country string,
        draft_year string, draft_round string, draft_number string,
        seasons array<struct<season:int, gp:float, pts:float, reb:float, ast:float>>,
        scoring_class string, years_since_last_active int, is_active boolean, current_season int
    """,
    partition="current_season",
    key=("player_name", "current_season"),
    labels={"scoring_class": CLASS_LABELS},
)
ACTORS = TableSpec(
    name="actors",
    columns="""
        actorid string, actor string,
        films array<struct<film:string, votes:int, rating:float, filmid:string>>,
        quality_class string, is_active boolean, year int
    """,
    partition="year",
    key=("actorid", "year"),
    labels={"quality_class": CLASS_LABELS},
    # Each yearly snapshot repeats all earlier film titles, so this table is mostly text.
    compression="zstd",
)

# SCD Type 2 tables: a full copy of the history per as-of period.

PLAYERS_SCD = TableSpec(
    name="players_scd",
    columns="""
        player_name string, scoring_class string, is_active boolean,
        start_season int, end_season int, current_season int
    """,
    partition="current_season",
    key=("player_name", "start_season", "current_season"),
    labels={"scoring_class": CLASS_LABELS},
)
PLAYER_PROFILES_SCD = TableSpec(
    name="player_profiles_scd",
    columns="""
        player_name string, height string, college string, country string,
        start_season int, end_season int, current_season int
    """,
    partition="current_season",
    key=("player_name", "start_season", "current_season"),
)
ACTORS_HISTORY_SCD = TableSpec(
    name="actors_history_scd",
    columns="""
        actorid string, actor string, quality_class string, is_active boolean,
        start_date int, end_date int, current_year int
    """,
    partition="current_year",
    key=("actorid", "start_date", "current_year"),
    labels={"quality_class": CLASS_LABELS},
    order_by=("actor", "start_date"),
)

# Date lists: a full snapshot per day.

_DATE_LIST_OPTIONS = {
    "parquet.compression.codec.zstd.level": "1",
    # Files have few rows per user or host, so dictionary encoding is slow and saves little space.
    "parquet.enable.dictionary#host": "false",
    "parquet.enable.dictionary#user_id": "false",
    # These statistics are updated per array element, and Spark does not use them for data skipping.
    "parquet.column.statistics.enabled#device_activity_datelist.list.element": "false",
    "parquet.column.statistics.enabled#host_activity_datelist.list.element": "false",
    "parquet.size.statistics.enabled": "false",
}
USER_DEVICES_CUMULATED = TableSpec(
    name="user_devices_cumulated",
    columns="user_id string, browser_type string, date date, device_activity_datelist array<date>",
    partition="date",
    key=("user_id", "browser_type", "date"),
    compression="zstd",
    options=_DATE_LIST_OPTIONS,
)
HOSTS_CUMULATED = TableSpec(
    name="hosts_cumulated",
    columns="host string, user_id decimal(38,0), host_activity_datelist array<date>, date date",
    partition="date",
    key=("host", "user_id", "date"),
    compression="zstd",
    options=_DATE_LIST_OPTIONS,
)

# Tables that are updated in place.

HOST_ACTIVITY_REDUCED = TableSpec(
    name="host_activity_reduced",
    columns="host string, month date, hit_array array<bigint>, unique_visitors array<bigint>",
    partition="month",
    key=("host", "month"),
)
HOST_VISITOR_SKETCHES = TableSpec(
    name="host_visitor_sketches",
    columns="host string, day date, hits bigint, sketch binary",
    partition="day",
    key=("host", "day"),
)

# Ledger tables: frequent small updates are stored as incremental layers.

HOST_ACTIVITY_STREAMED = LedgerSpec(
    name=HOST_ACTIVITY_REDUCED.name,
    columns=HOST_ACTIVITY_REDUCED.columns,
    key=HOST_ACTIVITY_REDUCED.key,
    fold=partial(greatest_slots, layout=traffic.HOST_ARRAYS),
)
HOST_DAILY_METRICS = LedgerSpec(
    name="host_daily_metrics",
    columns="host string, day date, daily_hits bigint, daily_unique_visitors bigint",
    key=("day", "host"),
    fold=keep_latest_by_key("day", "host"),
)
HOST_CLOSED_DAYS = LedgerSpec(
    name="host_closed_days",
    columns=HOST_DAILY_METRICS.columns,
    key=HOST_DAILY_METRICS.key,
)
HOST_USER_MASKS = LedgerSpec(
    name="host_user_masks",
    columns="host string, user_id string, month date, datelist_int bigint, datelist_bit string",
    key=("month", "host", "user_id"),
    fold=traffic.unite_mask_rows,
)
USER_DEVICES_CURRENT = LedgerSpec(
    name="user_devices_current",
    columns="user_id string, browser_type string, device_activity_datelist array<date>",
    key=("user_id", "browser_type"),
    fold=partial(unite_lists, layout=traffic.BROWSER_LISTS),
)
ACTOR_STATES = LedgerSpec(
    name="actor_states",
    columns="actorid string, quality_class string, is_active boolean, start_date int, end_date int",
    key=("actorid", "start_date"),
    labels={"quality_class": CLASS_LABELS},
    fold=keep_latest_by_key("actorid"),
)
GAME_DETAILS_LATEST = LedgerSpec(
    name="game_details_latest",
    columns=SOURCE_SCHEMAS["game_details"],
    key=LINE_KEY,
    null_keys=True,
    fold=lambda df: get_latest_lines(df.drop("layer")),
)
GAME_DETAILS_FIRST = LedgerSpec(
    name="game_details_first",
    columns=SOURCE_SCHEMAS["game_details"],
    key=LINE_KEY,
    null_keys=True,
)
PURGED_USERS = LedgerSpec(
    name="purged_users", columns="user_id decimal(38,0)", key=("user_id",)
)

# State persisted between micro-batches. Each stream stores its own next to its checkpoint.

VISIT_JOURNAL = LedgerSpec(
    name="visits",
    columns="host string, day date, user_id decimal(38,0), hits bigint",
    key=("day", "host", "user_id"),
    fold=traffic.add_visits,
)
RATING_JOURNAL = LedgerSpec(
    name="ratings",
    columns="actorid string, year int, rating_sum double, rating_count bigint",
    key=("actorid", "year"),
    fold=actors.add_ratings,
)
WATERMARKS = TableSpec(
    name="watermarks", columns="first_open int, batch int", partition="batch"
)

# Raw hits as ingested, including duplicates.

WEB_EVENTS_BY_DAY = TableSpec(
    name="web_events_by_day",
    columns=SOURCE_SCHEMAS["web_events"] + ", day date",
    partition="day",
)
WEB_EVENTS_UNDATED = TableSpec(
    name="web_events_undated",
    columns=SOURCE_SCHEMAS["web_events"],
    partition="received_month",
    derive="trunc(cast(received_at as date), 'month')",
)
WEB_EVENTS_MISTIMED = TableSpec(
    name="web_events_mistimed",
    columns=SOURCE_SCHEMAS["web_events"] + ", batch int",
    partition="batch",
)
WEB_EVENTS_UNCOUNTED = TableSpec(
    name="web_events_uncounted",
    columns=SOURCE_SCHEMAS["web_events"] + ", reason string, batch int",
    partition="batch",
)
WEB_EVENTS_DELIVERED = TableSpec(
    name="web_events_delivered",
    columns=SOURCE_SCHEMAS["web_events"] + ", day date, delivery bigint",
    partition="delivery",
)
