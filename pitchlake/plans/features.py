"""The pre-match feature table: every finished fixture, both sides' form, labels.

Plan shape: the current snapshot is filtered to finished fixtures; fixtures
with a missing score are set aside (quarantined) because their result is
unknown; each remaining fixture becomes two team rows, one hash exchange on
(league, season, team) feeds every form window; the team rows are folded back
to one row per fixture with conditional aggregates (a hash aggregate with
partial aggregation), and a single equi-join on (league, season, fixture_id)
attaches them to the labelled fixtures.  Nothing is broadcast that grows with
the data, and no step gathers a scope into one task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.form import team_form
from pitchlake.operators.labels import with_labels
from pitchlake.operators.teams import finished_fixtures
from pitchlake.schemas import FEATURE_COLUMNS, FORM_MEASURE_NAMES, SCOPE, SILVER_COLUMNS

FIXTURE_KEY = SCOPE + ["fixture_id"]


def missing_score(fixtures: DataFrame) -> DataFrame:
    """Finished fixtures without both goals: their outcome is unknown."""
    return fixtures.where(F.col("goals_home").isNull() | F.col("goals_away").isNull())


def scored(fixtures: DataFrame) -> DataFrame:
    return fixtures.where(F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull())


def window_names(names: list[str], n_matches: int) -> list[str]:
    """Column names with the window's length in place of the usual five matches."""
    return [n.replace("l5_", f"l{n_matches}_") for n in names]


def side_form(form: DataFrame, n_matches: int = 5) -> DataFrame:
    """One row per fixture with the home and the away team's form side by side."""
    aggs = []
    for side, flag in (("home", True), ("away", False)):
        pick = F.col("is_home") == F.lit(flag)
        aggs.append(F.max(F.when(pick, F.col("fixture_ts_utc"))).alias(f"{side}_fixture_ts_utc"))
        for m in window_names(FORM_MEASURE_NAMES, n_matches):
            aggs.append(F.max(F.when(pick, F.col(m))).alias(f"{side}_{m}"))
        aggs.append(F.max(F.when(pick, F.col("team_id"))).alias(f"{side}_{side}_team_id"))
    return form.groupBy(*FIXTURE_KEY).agg(*aggs)


def assemble(fixtures: DataFrame, n_matches: int = 5) -> DataFrame:
    """Feature rows for already-filtered finished fixtures with both goals."""
    form = team_form(fixtures, n_matches)
    sides = side_form(form, n_matches)
    columns = window_names(FEATURE_COLUMNS, n_matches)
    labelled = with_labels(fixtures.select(*SCOPE, *SILVER_COLUMNS))
    joined = labelled.join(
        sides,
        [labelled[c].eqNullSafe(sides[c]) for c in FIXTURE_KEY],
        "left",
    )
    return joined.select(
        *[labelled[c] for c in FIXTURE_KEY],
        *[F.col(c) for c in columns if c not in FIXTURE_KEY],
    ).select(*columns)


def build_features(silver: DataFrame, n_matches: int = 5) -> DataFrame:
    """The feature table from a silver store (all dates; each scope's newest is used)."""
    return assemble(scored(finished_fixtures(silver)), n_matches)


def features_as_of(silver: DataFrame, as_of: datetime.date, n_matches: int = 5) -> DataFrame:
    """The feature table as it was built when ``as_of`` was the newest snapshot date.

    Later snapshots, and corrections that came with them, have no effect;
    scopes stored only later give no rows.
    """
    return build_features(silver.where(F.col("dt") <= F.lit(as_of)), n_matches)


def feature_quarantine(silver: DataFrame) -> DataFrame:
    """Finished fixtures left out of the features because a goal is missing."""
    return missing_score(finished_fixtures(silver)).select(
        *SCOPE, "dt", "fixture_id", F.lit("finished_without_score").alias("reason")
    )
