"""Teams' places in the table before every match."""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.ratings import FRAME_ROWS, decided_matches
from pitchlake.schemas import SCOPE


def placed(matches: Iterator[tuple]) -> Iterator[tuple]:
    """One season's matches with both sides' matches played, points and rank before them.

    ``matches`` are ``(league, moment, season, fixture_id, home, away, home
    goals, away goals, teams of the season)`` in order of kickoff.
    """
    played: defaultdict[int, int] = defaultdict(int)
    # Points, goal difference and goals, all negative, so that the best team sorts first.
    table: defaultdict[int, tuple[int, int, int]] = defaultdict(lambda: (0, 0, 0))
    for _, together in itertools.groupby(matches, key=itemgetter(1)):
        order, results = None, []
        for league, moment, season, fixture, home, away, own, other, teams in together:
            order = order or sorted([*table.values(), *[(0, 0, 0)] * (teams - len(table))])
            sides = []
            for team in (home, away):
                standing = table.get(team, (0, 0, 0))
                sides += [played.get(team, 0), -standing[0], 1 + bisect_left(order, standing)]
            results += [(home, own, other), (away, other, own)]
            yield league, season, fixture, moment, home, away, *sides
        for team, scored, conceded in results:
            points, difference, goals = table[team]
            won = 3 if scored > conceded else int(scored == conceded)
            table[team] = points - won, difference - scored + conceded, goals - scored
            played[team] += 1


def standings_before_match(fixtures: DataFrame) -> DataFrame:
    """Both teams' matches played, points and rank before each of ``fixtures``.

    The table counts the season's matches with an earlier kickoff and ranks
    all teams that play in any of its matches, by points, goal difference and
    goals; tied teams share a rank.  A rank depends on every other team's
    results, so each season is one sorted stream, of which a task keeps only
    the current table.  Matches without a score, a kickoff or two different
    teams are left out.
    """

    def standings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = itertools.chain.from_iterable(frame.itertuples(index=False, name=None) for frame in frames)
        seasons = (placed(matches) for _, matches in itertools.groupby(rows, key=itemgetter(0, 2)))
        for part in itertools.batched(itertools.chain.from_iterable(seasons), FRAME_ROWS):
            yield pd.DataFrame(part)

    matches = decided_matches(fixtures, "goals_home", "goals_away")
    sides = matches.select(*SCOPE, F.explode(F.array("home_team_id", "away_team_id")).alias("team"))
    teams = sides.distinct().groupBy(*SCOPE).agg(F.count("*").alias("teams"))
    ordered = (
        matches.join(teams, SCOPE)
        .select(*matches.columns, "teams")
        .repartition(*SCOPE)
        .sortWithinPartitions(*SCOPE, "moment", "fixture_id")
    )
    measures = [f"{side}_{m}" for side in ("home", "away") for m in ("played", "points", "rank")]
    schema = "league int, season int, fixture_id string, moment long, home_team_id long, away_team_id long, "
    return ordered.mapInPandas(standings, schema + ", ".join(f"{m} long" for m in measures)).select(
        *SCOPE,
        F.col("fixture_id").cast("long").alias("fixture_id"),
        F.timestamp_micros("moment").alias("fixture_ts_utc"),
        "home_team_id",
        "away_team_id",
        *measures,
    )
