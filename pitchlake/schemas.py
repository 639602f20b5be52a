"""Column lists and types shared by the jobs."""

from __future__ import annotations

SCOPE = ["league", "season"]

# The nineteen typed silver fields, in stored order, with their Spark types.
SILVER_FIELDS = [
    ("fixture_id", "bigint"),
    ("fixture_date_utc", "string"),
    ("league_id", "bigint"),
    ("league_name", "string"),
    ("league_season", "bigint"),
    ("home_team_id", "bigint"),
    ("home_team", "string"),
    ("away_team_id", "bigint"),
    ("away_team", "string"),
    ("status_short", "string"),
    ("status_long", "string"),
    ("status_elapsed", "bigint"),
    ("goals_home", "bigint"),
    ("goals_away", "bigint"),
    ("score_ht_home", "bigint"),
    ("score_ht_away", "bigint"),
    ("venue_name", "string"),
    ("venue_city", "string"),
    ("fixture_ts_utc", "timestamp"),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]

# Stored silver rows: the scope and snapshot date, then the typed fields.
SILVER_TABLE_COLUMNS = ["league", "season", "dt"] + SILVER_COLUMNS

# JSON paths of each field inside one fixture item.
ITEM_PATHS = {
    "fixture_id": "$.fixture.id",
    "fixture_date_utc": "$.fixture.date",
    "league_id": "$.league.id",
    "league_name": "$.league.name",
    "league_season": "$.league.season",
    "home_team_id": "$.teams.home.id",
    "home_team": "$.teams.home.name",
    "away_team_id": "$.teams.away.id",
    "away_team": "$.teams.away.name",
    "status_short": "$.fixture.status.short",
    "status_long": "$.fixture.status.long",
    "status_elapsed": "$.fixture.status.elapsed",
    "goals_home": "$.goals.home",
    "goals_away": "$.goals.away",
    "score_ht_home": "$.score.halftime.home",
    "score_ht_away": "$.score.halftime.away",
    "venue_name": "$.fixture.venue.name",
    "venue_city": "$.fixture.venue.city",
}

INTEGER_FIELDS = [n for n, t in SILVER_FIELDS if t == "bigint"]
TEXT_FIELDS = [n for n, t in SILVER_FIELDS if t == "string"]

# Columns the quality reports require to be present in silver.
REQUIRED_COLUMNS = [
    "fixture_id",
    "league_season",
    "home_team_id",
    "away_team_id",
    "status_short",
    "goals_home",
    "goals_away",
    "fixture_ts_utc",
]

# The eleven per-side form measures, in output order, with their types.
FORM_MEASURES = [
    ("l5_gf_avg", "double"),
    ("l5_ga_avg", "double"),
    ("l5_points_avg", "double"),
    ("l5_win_rate", "double"),
    ("l5_wins", "double"),
    ("l5_draws", "double"),
    ("l5_losses", "double"),
    ("l5_gf_sum", "double"),
    ("l5_ga_sum", "double"),
    ("streak_wins", "bigint"),
    ("streak_unbeaten", "bigint"),
]
FORM_MEASURE_NAMES = [n for n, _ in FORM_MEASURES]

# The 22 pre-match model inputs: both sides' form measures.
PREMATCH_FEATURES = [f"home_{m}" for m in FORM_MEASURE_NAMES] + [
    f"away_{m}" for m in FORM_MEASURE_NAMES
]


def side_columns(side: str) -> list[str]:
    """The block of feature columns one side contributes, in order."""
    return (
        [f"{side}_fixture_ts_utc"]
        + [f"{side}_{m}" for m in FORM_MEASURE_NAMES]
        + [f"{side}_{side}_team_id"]
    )


FEATURE_COLUMNS = (
    ["league", "season"]
    + SILVER_COLUMNS
    + ["label_1x2", "label_ou25"]
    + side_columns("home")
    + side_columns("away")
)

# Declared schemas of the stored input tables (streams never infer them).
API_RESPONSES_SCHEMA = (
    "response_id bigint, league bigint, season bigint, status string, fetched_at timestamp, "
    "http_status int, body string"
)
BRONZE_OBJECTS_SCHEMA = (
    "path string, modification_time timestamp, size_bytes bigint, content binary, "
    "league int, season int, dt date"
)
SILVER_FIXTURES_SCHEMA = (
    ", ".join(f"{n} {t}" for n, t in SILVER_FIELDS) + ", league int, season int, dt date"
)
SCOPE_REQUESTS_SCHEMA = (
    "request_id bigint, target string, league bigint, season bigint, status string, dt date, "
    "requested_at timestamp"
)
