"""Elo ratings of teams, carried on from season to season."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.schemas import SCOPE

FRAME_ROWS = 10_000


def rated(matches: Iterator[tuple], start: float, step: float) -> Iterator[tuple]:
    """One league's matches with the ratings before them and the home side's expected score.

    ``matches`` are ``(league, moment, season, fixture_id, home, away, score)``
    in order of kickoff.  Matches that kick off together are all judged by the
    ratings before that moment.
    """
    ratings: defaultdict[int, float] = defaultdict(lambda: start)
    for _, together in itertools.groupby(matches, key=itemgetter(1)):
        changes: defaultdict[int, float] = defaultdict(float)
        for league, moment, season, fixture, home, away, score in together:
            own, other = ratings[home], ratings[away]
            expected = 1 / (1 + 10 ** ((other - own) / 400))
            changes[home] += step * (score - expected)
            changes[away] -= step * (score - expected)
            yield league, season, fixture, moment, home, away, own, other, expected
        for team, change in changes.items():
            ratings[team] += change


def decided_matches(fixtures: DataFrame, *columns: Column | str) -> DataFrame:
    """The matches with a score, a kickoff and two different teams, as ``(league, moment, season, fixture_id, home, away)``.

    ``columns`` follow.  Fixture ids are text, since pandas has no integers with nulls.
    """
    complete = (
        (F.col("goals_home") + F.col("goals_away")).isNotNull()
        & F.col("fixture_ts_utc").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
    )
    return fixtures.where(complete).select(
        "league",
        F.unix_micros("fixture_ts_utc").alias("moment"),
        "season",
        F.col("fixture_id").cast("string").alias("fixture_id"),
        "home_team_id",
        "away_team_id",
        *columns,
    )


def team_ratings(fixtures: DataFrame, start: float = 1500.0, step: float = 20.0) -> DataFrame:
    """Both teams' ratings before each of ``fixtures`` and the home side's expected score.

    A rating depends on all earlier results of its league, which no window
    frame can express: each league is one sorted stream, of which a task keeps
    only the current ratings.  Matches without a score, a kickoff or two
    different teams are left out.
    """

    def ratings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = itertools.chain.from_iterable(frame.itertuples(index=False, name=None) for frame in frames)
        leagues = (rated(matches, start, step) for _, matches in itertools.groupby(rows, key=itemgetter(0)))
        for part in itertools.batched(itertools.chain.from_iterable(leagues), FRAME_ROWS):
            yield pd.DataFrame(part)

    score = (F.signum(F.col("goals_home") - F.col("goals_away")) + 1) / 2
    matches = decided_matches(fixtures, score.alias("score"))
    ordered = matches.repartition("league").sortWithinPartitions("league", "moment", "season", "fixture_id")
    schema = (
        "league int, season int, fixture_id string, moment long, home_team_id long, away_team_id long, "
        "home_rating double, away_rating double, home_expected double"
    )
    return ordered.mapInPandas(ratings, schema).select(
        *SCOPE,
        F.col("fixture_id").cast("long").alias("fixture_id"),
        F.timestamp_micros("moment").alias("fixture_ts_utc"),
        "home_team_id",
        "away_team_id",
        "home_rating",
        "away_rating",
        "home_expected",
    )
