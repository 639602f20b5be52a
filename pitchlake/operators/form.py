"""Pre-match form: rolling windows and streaks over each team's history.

All measures describe the state *before* a match: frames end one row before
the current row, so a row never sees its own result.  Frames count matches,
not days.  Every measure here is a built-in window aggregate over the same
partition and order, which Spark evaluates in one pass after one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.teams import TEAM, team_rows, timeline_order, timeline_window
from pitchlake.schemas import SCOPE

WIN, DRAW, LOSS = 1, 0, -1


def _ratio(total: Column, n: Column) -> Column:
    return F.when(n > 0, total.cast("double") / n)


def rolling_measures(n_matches: int, prefix: str) -> list[Column]:
    """Goal sums, results and rates over the previous ``n_matches`` rows."""
    w = timeline_window().rowsBetween(-n_matches, -1)
    n = F.count(F.lit(1)).over(w)
    gf_sum = F.sum("gf").over(w)
    ga_sum = F.sum("ga").over(w)
    wins = F.count(F.when(F.col("win_int") == WIN, 1)).over(w)
    draws = F.count(F.when(F.col("win_int") == DRAW, 1)).over(w)
    losses = F.count(F.when(F.col("win_int") == LOSS, 1)).over(w)
    return [
        _ratio(gf_sum, n).alias(f"{prefix}_gf_avg"),
        _ratio(ga_sum, n).alias(f"{prefix}_ga_avg"),
        _ratio(wins * 3 + draws, n).alias(f"{prefix}_points_avg"),
        _ratio(wins, n).alias(f"{prefix}_win_rate"),
        wins.cast("double").alias(f"{prefix}_wins"),
        draws.cast("double").alias(f"{prefix}_draws"),
        losses.cast("double").alias(f"{prefix}_losses"),
        gf_sum.cast("double").alias(f"{prefix}_gf_sum"),
        ga_sum.cast("double").alias(f"{prefix}_ga_sum"),
    ]


def run_before(breaks: Column) -> Column:
    """Length of the run of rows directly before this one where ``breaks`` is false.

    With rn the 1-based position, the run is rn - 1 minus the position of the
    latest earlier breaking row (0 when there is none).
    """
    w = timeline_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rn = F.row_number().over(w)
    last_break = F.max(F.when(breaks, rn)).over(before)
    return (rn - 1 - F.coalesce(last_break, F.lit(0))).cast("bigint")


def exact_streaks() -> list[Column]:
    return [
        run_before(F.col("win_int") != WIN).alias("streak_wins"),
        run_before(F.col("win_int") < DRAW).alias("streak_unbeaten"),
    ]


def reported_streaks() -> list[Column]:
    """Streaks as the feature table reports them: a run k > 0 is stored as k + 1.

    The feature table has always counted the breaking match into the run that
    follows it, so 1 never occurs; models trained on it expect that scale.
    ``exact_streaks`` gives the true run lengths.
    """
    wins = run_before(F.col("win_int") != WIN)
    unbeaten = run_before(F.col("win_int") < DRAW)
    return [
        F.when(wins > 0, wins + 1).otherwise(0).cast("bigint").alias("streak_wins"),
        F.when(unbeaten > 0, unbeaten + 1).otherwise(0).cast("bigint").alias("streak_unbeaten"),
    ]


def team_form(fixtures: DataFrame, n_matches: int = 5) -> DataFrame:
    """Each team row with its last-``n_matches`` form and streaks before the match."""
    rows = team_rows(fixtures)
    return rows.select(
        *SCOPE,
        "team_id",
        "fixture_id",
        "is_home",
        F.col("fixture_ts_utc").cast("timestamp_ntz").alias("fixture_ts_utc"),
        *rolling_measures(n_matches, "l5" if n_matches == 5 else f"l{n_matches}"),
        *reported_streaks(),
    )


def rolling_form(fixtures: DataFrame, n_matches: int) -> DataFrame:
    """Rolling measures only, named ``l<n>_*``."""
    rows = team_rows(fixtures)
    return rows.select(
        *SCOPE, "team_id", "fixture_id", "is_home", *rolling_measures(n_matches, f"l{n_matches}")
    )


def streaks_exact(fixtures: DataFrame) -> DataFrame:
    rows = team_rows(fixtures)
    return rows.select(*SCOPE, "team_id", "fixture_id", "is_home", *exact_streaks())


def home_away_split_form(fixtures: DataFrame, n_matches: int = 5) -> DataFrame:
    """Form over the previous matches at the same venue (home or away) only."""
    w = Window.partitionBy(*TEAM, "is_home").orderBy(*timeline_order()).rowsBetween(-n_matches, -1)
    n = F.count(F.lit(1)).over(w)
    wins = F.count(F.when(F.col("win_int") == WIN, 1)).over(w)
    draws = F.count(F.when(F.col("win_int") == DRAW, 1)).over(w)
    rows = team_rows(fixtures)
    return rows.select(
        *SCOPE,
        "team_id",
        "fixture_id",
        "is_home",
        n.cast("bigint").alias("venue_n"),
        _ratio(F.sum("gf").over(w), n).alias("venue_gf_avg"),
        _ratio(F.sum("ga").over(w), n).alias("venue_ga_avg"),
        _ratio(wins * 3 + draws, n).alias("venue_points_avg"),
        _ratio(wins, n).alias("venue_win_rate"),
    )


def rest_days(fixtures: DataFrame, days: int = 30) -> DataFrame:
    """Days since the previous match, and matches in the ``days`` before kickoff."""
    w = timeline_window()
    secs = F.unix_micros("fixture_ts_utc")
    prev = F.lag(secs).over(w)
    rest = (secs - prev).cast("double") / F.lit(86_400_000_000.0)
    # A range frame over kickoff microseconds: rows with time in [t - days, t).
    span = days * 86_400_000_000
    rng = Window.partitionBy(*TEAM).orderBy(F.unix_micros("fixture_ts_utc")).rangeBetween(-span, -1)
    recent = F.count(F.col("fixture_ts_utc")).over(rng)
    rows = team_rows(fixtures)
    return rows.select(
        *SCOPE,
        "team_id",
        "fixture_id",
        "is_home",
        rest.alias("rest_days"),
        F.when(F.col("fixture_ts_utc").isNotNull(), recent).cast("bigint").alias("matches_30d"),
    )


def cumulative_points(fixtures: DataFrame) -> DataFrame:
    """Running season totals after each match: played, points, goals for and against."""
    w = timeline_window().rowsBetween(Window.unboundedPreceding, 0)
    pts = F.when(F.col("win_int") == WIN, 3).when(F.col("win_int") == DRAW, 1).otherwise(0)
    rows = team_rows(fixtures)
    gf = F.sum("gf").over(w)
    ga = F.sum("ga").over(w)
    return rows.select(
        *SCOPE,
        "team_id",
        "fixture_id",
        "is_home",
        F.count(F.lit(1)).over(w).cast("bigint").alias("played"),
        F.sum(pts).over(w).cast("bigint").alias("points"),
        gf.cast("bigint").alias("gf"),
        ga.cast("bigint").alias("ga"),
        (gf - ga).cast("bigint").alias("gd"),
    )


def team_season_summary(fixtures: DataFrame) -> DataFrame:
    """Played, results, goals and points per team and season (a grouped aggregate)."""
    rows = team_rows(fixtures)
    wins = F.count(F.when(F.col("win_int") == WIN, 1))
    draws = F.count(F.when(F.col("win_int") == DRAW, 1))
    return rows.groupBy(*TEAM).agg(
        F.count(F.lit(1)).alias("played"),
        wins.alias("wins"),
        draws.alias("draws"),
        F.count(F.when(F.col("win_int") == LOSS, 1)).alias("losses"),
        F.sum("gf").alias("gf"),
        F.sum("ga").alias("ga"),
    ).select(
        *TEAM,
        "played", "wins", "draws", "losses", "gf", "ga",
        (F.col("gf") - F.col("ga")).alias("gd"),
        (F.col("wins") * 3 + F.col("draws")).alias("points"),
    )


def longest_streaks(fixtures: DataFrame) -> DataFrame:
    """Longest run of wins and of unbeaten matches per team and season.

    A run's length at its last row is that row's run-before plus one; the
    longest run is the greatest such value (0 when the team never qualifies).
    """
    rows = team_rows(fixtures)
    win_run = F.when(F.col("win_int") == WIN, run_before(F.col("win_int") != WIN) + 1).otherwise(0)
    unb_run = F.when(F.col("win_int") >= DRAW, run_before(F.col("win_int") < DRAW) + 1).otherwise(0)
    runs = rows.select(*TEAM, win_run.alias("w"), unb_run.alias("u"))
    return runs.groupBy(*TEAM).agg(
        F.max("w").cast("bigint").alias("longest_wins"),
        F.max("u").cast("bigint").alias("longest_unbeaten"),
    )


def league_table(fixtures: DataFrame) -> DataFrame:
    """Teams ranked by points, then goal difference, then goals; full ties share a rank.

    ``rank()`` over the scope is exactly 1 + the number of teams strictly
    ahead.  The window holds one row per team of the scope, a few dozen rows.
    """
    summary = team_season_summary(fixtures)
    w = Window.partitionBy(*SCOPE).orderBy(
        F.col("points").desc(), F.col("gd").desc(), F.col("gf").desc()
    )
    return summary.select(
        *TEAM,
        F.rank().over(w).cast("bigint").alias("rank"),
        "played",
        "points",
        "gd",
        "gf",
    )


def form_table(fixtures: DataFrame, n_matches: int = 5) -> DataFrame:
    """Each scope's table over every team's last ``n_matches`` finished matches.

    The latest matches are the last rows of the team's history order; teams
    are ranked by points, goal difference and goals as in the season table.
    ``row_number`` from the end of the history keeps the window per team.
    """
    # The history order reversed: unknown kickoffs (last in history) first.
    w_back = Window.partitionBy(*TEAM).orderBy(
        F.col("fixture_ts_utc").desc_nulls_first(), F.col("is_home").asc(), F.col("fixture_id").desc_nulls_first()
    )
    rows = team_rows(fixtures).withColumn("_back", F.row_number().over(w_back)).where(F.col("_back") <= n_matches)
    wins = F.count(F.when(F.col("win_int") == WIN, 1))
    draws = F.count(F.when(F.col("win_int") == DRAW, 1))
    summary = rows.groupBy(*TEAM).agg(
        F.count(F.lit(1)).alias("played"),
        (wins * 3 + draws).alias("points"),
        (F.sum("gf") - F.sum("ga")).alias("gd"),
        F.sum("gf").alias("gf"),
    )
    w = Window.partitionBy(*SCOPE).orderBy(F.col("points").desc(), F.col("gd").desc(), F.col("gf").desc())
    return summary.select(
        *TEAM, F.rank().over(w).cast("bigint").alias("rank"), "played", "points", "gd", "gf"
    )
