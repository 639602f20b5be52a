"""Fixture-level history: head-to-head records and form ahead of upcoming matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.snapshots import at_latest
from pitchlake.schemas import SCOPE


def head_to_head(fixtures: DataFrame, n_meetings: int = 5) -> DataFrame:
    """For each fixture, the previous meetings of the same two teams in the season.

    The pair key is (lower id, higher id), so a meeting counts at either
    venue.  The window is per pair and season: a handful of rows.  Results
    are tallied from the current fixture's point of view by comparing each
    earlier winner's id with this fixture's home and away ids, which needs
    the last meetings' winners in the frame: they are gathered as a bounded
    array of at most ``n_meetings`` entries.
    """
    rows = fixtures.where(
        F.col("goals_home").isNotNull()
        & F.col("goals_away").isNotNull()
        & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
    )
    lo = F.least("home_team_id", "away_team_id")
    hi = F.greatest("home_team_id", "away_team_id")
    winner = (
        F.when(F.col("goals_home") > F.col("goals_away"), F.col("home_team_id"))
        .when(F.col("goals_home") < F.col("goals_away"), F.col("away_team_id"))
    )
    w = (
        Window.partitionBy(*SCOPE, lo, hi)
        .orderBy(F.col("fixture_ts_utc").asc_nulls_last(), F.col("fixture_id").asc_nulls_last())
        .rowsBetween(-n_meetings, -1)
    )
    meetings = F.count(F.lit(1)).over(w)
    winners = F.collect_list(F.coalesce(winner, F.lit(-1))).over(w)
    goals = F.sum(F.col("goals_home") + F.col("goals_away")).over(w)
    out = rows.select(
        *SCOPE,
        "fixture_id",
        "home_team_id",
        "away_team_id",
        meetings.cast("bigint").alias("meetings"),
        winners.alias("_winners"),
        F.when(meetings > 0, goals / meetings).alias("avg_goals"),
    )
    return out.select(
        *SCOPE,
        "fixture_id",
        "meetings",
        F.size(F.filter("_winners", lambda x: x == F.col("home_team_id"))).cast("bigint").alias("home_wins"),
        F.size(F.filter("_winners", lambda x: x == -1)).cast("bigint").alias("draws"),
        F.size(F.filter("_winners", lambda x: x == F.col("away_team_id"))).cast("bigint").alias("away_wins"),
        "avg_goals",
    )


def upcoming_fixtures(current: DataFrame) -> DataFrame:
    """Fixtures of the current snapshot that are not yet played and have a kickoff."""
    return current.where((F.col("status_short") == "NS") & F.col("fixture_ts_utc").isNotNull())


def upcoming_match_features(silver: DataFrame, n_matches: int = 5) -> DataFrame:
    """Both teams' form over their last finished matches before each unplayed fixture."""
    current = at_latest(silver)
    return form_before(upcoming_fixtures(current), current.where(F.col("status_short") == "FT"), n_matches)


def form_before(
    targets: DataFrame,
    finished: DataFrame,
    n_matches: int = 5,
    keep: tuple[str, ...] = (),
    scope: tuple[str, ...] = tuple(SCOPE),
) -> DataFrame:
    """Both teams' form over their last ``finished`` matches that kicked off before each of ``targets``.

    Finished matches and targets of a scope are merged into one per-team
    timeline ordered by kickoff; for a target, the previous ``n_matches``
    finished rows of that team are the ones it needs.  A window over finished
    rows only (ranked per team) lets each target pick them up with a range
    frame, without pairing every target with every match.  A target without a
    kickoff has no earlier matches.  ``keep`` names further columns of
    ``targets`` to carry on.  Rows that differ in a column of ``scope`` don't see
    each other.
    """
    played = finished.where(
        F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull() & F.col("fixture_ts_utc").isNotNull()
    )

    def sides(df: DataFrame, kind: str) -> DataFrame:
        arr = F.array(
            F.struct(F.lit(True).alias("is_home"), F.col("home_team_id").alias("team_id"),
                     F.col("away_team_id").alias("opp_id"),
                     F.col("goals_home").alias("gf"), F.col("goals_away").alias("ga")),
            F.struct(F.lit(False).alias("is_home"), F.col("away_team_id").alias("team_id"),
                     F.col("home_team_id").alias("opp_id"),
                     F.col("goals_away").alias("gf"), F.col("goals_home").alias("ga")),
        )
        out = df.select(*scope, "fixture_id", "fixture_ts_utc", F.inline(arr)).where(
            F.col("team_id").isNotNull()
        )
        if kind == "played":
            # A team listed on both sides played one match, not two.
            out = out.where(F.col("is_home") | ~F.col("team_id").eqNullSafe(F.col("opp_id")))
        return out.drop("opp_id").withColumn("kind", F.lit(kind))

    hist = sides(played, "played")
    tgt = sides(targets.withColumn("goals_home", F.lit(None).cast("bigint")).withColumn("goals_away", F.lit(None).cast("bigint")), "target")
    both = hist.unionByName(tgt)
    # Order: kickoff; at equal kickoff targets come first (history is strictly
    # earlier than t); then larger fixture id first among played rows, so
    # "latest five" breaks ties by the larger id.
    w_rank = Window.partitionBy(*scope, "team_id").orderBy(
        F.col("fixture_ts_utc"), F.when(F.col("kind") == "target", 0).otherwise(1), F.col("fixture_id")
    )
    played_before = F.sum(F.when(F.col("kind") == "played", 1).otherwise(0)).over(
        w_rank.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = both.withColumn("_k", played_before)
    # For played rows _k is their 1-based rank among the team's played rows;
    # for a target it is the number of played rows strictly before it.
    is_p = F.col("kind") == "played"
    # One numeric order key: 2k for the played row of rank k, 2k + 1 for a
    # target preceded by k played rows.  The range [2(k - n + 1), 2k + 1]
    # then holds exactly the target's last n played rows.
    order_key = F.col("_k") * 2 + F.when(is_p, 0).otherwise(1)
    frame = Window.partitionBy(*scope, "team_id").orderBy(order_key).rangeBetween(-(2 * n_matches - 1), 0)
    n = F.count(F.when(is_p, 1)).over(frame)
    gf = F.sum(F.when(is_p, F.col("gf"))).over(frame)
    ga = F.sum(F.when(is_p, F.col("ga"))).over(frame)
    wins = F.count(F.when(is_p & (F.col("gf") > F.col("ga")), 1)).over(frame)
    draws = F.count(F.when(is_p & (F.col("gf") == F.col("ga")), 1)).over(frame)
    measured = ranked.select(
        *scope, "fixture_id", "is_home", "kind", "team_id",
        n.alias("n"), gf.alias("gf"), ga.alias("ga"), wins.alias("wins"), draws.alias("draws"),
    ).where(F.col("kind") == "target")

    def ratio(x):
        return F.when(F.col("n") > 0, F.col(x).cast("double") / F.col("n"))

    per_side = measured.select(
        *scope, "fixture_id", "is_home",
        F.col("n").cast("bigint").alias("l5_n"),
        ratio("gf").alias("l5_gf_avg"),
        ratio("ga").alias("l5_ga_avg"),
        F.when(F.col("n") > 0, (F.col("wins") * 3 + F.col("draws")).cast("double") / F.col("n")).alias("l5_points_avg"),
        ratio("wins").alias("l5_win_rate"),
    )
    stats = ["l5_n", "l5_gf_avg", "l5_ga_avg", "l5_points_avg", "l5_win_rate"]
    # A fixture's two rows rarely meet before the shuffle, so they are dealt out first:
    # else each task would hold an aggregate of all its fixtures beside its sorted rows.
    folded = per_side.repartition(*scope, "fixture_id").groupBy(*scope, "fixture_id").agg(
        *[F.max(F.when(F.col("is_home"), F.col(s))).alias(f"home_{s}") for s in stats],
        *[F.max(F.when(~F.col("is_home"), F.col(s))).alias(f"away_{s}") for s in stats],
    )
    base = targets.select(*scope, "fixture_id", "fixture_ts_utc", "home_team_id", "away_team_id", *keep)
    joined = base.join(folded, [base[c].eqNullSafe(folded[c]) for c in [*scope, "fixture_id"]], "left")
    out = joined.select(
        *[base[c] for c in [*scope, "fixture_id"]],
        "fixture_ts_utc", "home_team_id", "away_team_id",
        *[F.col(f"home_{s}") for s in stats],
        *[F.col(f"away_{s}") for s in stats],
        *keep,
    )
    # A side with an unknown team has no history: n is 0 and the rates null.
    return out.select(
        *scope, "fixture_id", "fixture_ts_utc", "home_team_id", "away_team_id",
        F.coalesce("home_l5_n", F.lit(0)).cast("bigint").alias("home_l5_n"),
        *[F.col(f"home_{s}") for s in stats[1:]],
        F.coalesce("away_l5_n", F.lit(0)).cast("bigint").alias("away_l5_n"),
        *[F.col(f"away_{s}") for s in stats[1:]],
        *keep,
    )
