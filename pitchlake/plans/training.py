"""Tables that models train on: what was known before each finished match, and its labels."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake import session
from pitchlake.operators.form import home_away_split_form, rest_days
from pitchlake.operators.labels import with_labels
from pitchlake.operators.matchups import form_before, head_to_head
from pitchlake.operators.ratings import team_ratings
from pitchlake.operators.snapshots import select_partitions
from pitchlake.operators.standings import standings_before_match
from pitchlake.operators.teams import FINISHED, finished_fixtures
from pitchlake.plans.features import FIXTURE_KEY, assemble, scored
from pitchlake.plans.jobs import Lake
from pitchlake.schemas import PREMATCH_FEATURES, SCOPE
from pitchlake.sources import lake

MATCH = [*FIXTURE_KEY, "fixture_ts_utc", "home_team_id", "away_team_id"]
LABELS = ["label_1x2", "label_ou25"]
SIDE_MEASURES = ["rating", "rest_days", "matches_30d", "venue_points_avg", "played", "points", "rank"]
MEETINGS = ["meetings", "home_wins", "draws", "away_wins", "avg_goals"]


def by_side(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Team rows with their ``measures`` named after the side they belong to."""
    return rows.select(
        *FIXTURE_KEY,
        *(F.when(F.col("is_home"), F.col(m)).alias(f"home_{m}") for m in measures),
        *(F.when(~F.col("is_home"), F.col(m)).alias(f"away_{m}") for m in measures),
    )


def build_training_table(silver: DataFrame) -> DataFrame:
    """Form, ratings, rest, venue form, standings and earlier meetings before every finished fixture, with its labels.

    Nothing in it tells the result but the labels.  A measure that a fixture
    doesn't have, such as a rating without a kickoff, is null.  All measures
    are stacked and folded by fixture in one aggregate, so the features are
    joined once, not once for each kind of measure.
    """
    finished = session.materialize(scored(finished_fixtures(silver)))
    table = standings_before_match(finished).drop("fixture_ts_utc", "home_team_id", "away_team_id")
    ratings = team_ratings(finished).select(*FIXTURE_KEY, "home_rating", "away_rating")
    meetings = head_to_head(finished).select(*FIXTURE_KEY, *(F.col(m).alias(f"h2h_{m}") for m in MEETINGS))
    kinds = [
        ratings,
        by_side(rest_days(finished), ["rest_days", "matches_30d"]),
        by_side(home_away_split_form(finished), ["venue_points_avg"]),
        table,
        meetings,
    ]
    stacked = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
    measures = [f"{side}_{m}" for side in ("home", "away") for m in SIDE_MEASURES] + [f"h2h_{m}" for m in MEETINGS]
    # Rows of one fixture rarely meet before the shuffle, so they are dealt out first:
    # else a large league's task would hold an aggregate of all its fixtures.
    known = stacked.repartition(*FIXTURE_KEY).groupBy(*FIXTURE_KEY).agg(*(F.max(m).alias(m) for m in measures))
    features = assemble(finished)
    joined = features.join(known, [features[c].eqNullSafe(known[c]) for c in FIXTURE_KEY], "left")
    return joined.select(*(features[c] for c in [*MATCH, *PREMATCH_FEATURES]), *measures, *(features[c] for c in LABELS))


def run_build_training_table(spark: SparkSession, silver: DataFrame, lk: Lake) -> DataFrame:
    """Replace the stored training table, by league and season, with one built from ``silver``."""
    session.prepare(spark)
    rows = build_training_table(silver)
    lake.replace_table(rows, lk.training, SCOPE)
    return spark.read.schema(rows.schema).parquet(lk.training).select(*rows.columns)


def last_snapshot_before(fixtures: DataFrame, dates: DataFrame) -> DataFrame:
    """``fixtures`` with ``snapshot_dt``, their scope's last of ``dates`` before the day of kickoff."""
    day = fixtures.withColumns(
        {"day": F.unix_date(F.to_date("fixture_ts_utc")), "snapshot_dt": F.lit(None).cast("date"), "asked": F.lit(True)}
    )
    stored = dates.select(*SCOPE, F.unix_date("dt").alias("day"), F.col("dt").alias("snapshot_dt"))
    earlier = Window.partitionBy(*SCOPE).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    both = day.unionByName(stored, allowMissingColumns=True)
    return both.withColumn("snapshot_dt", F.max("snapshot_dt").over(earlier)).where("asked").drop("day", "asked")


def point_in_time_features(silver: DataFrame) -> DataFrame:
    """Every finished fixture's form as the last snapshot stored before its day told it, with its labels.

    Scores that were corrected on that day or later don't reach the form.  A
    fixture older than its scope's first snapshot has no earlier matches.
    """
    labelled = with_labels(scored(finished_fixtures(silver))).where(F.col("fixture_ts_utc").isNotNull())
    targets = session.materialize(
        last_snapshot_before(labelled.select(*MATCH, *LABELS), silver.select(*SCOPE, "dt").distinct())
    )
    read = targets.where("snapshot_dt IS NOT NULL").select(*SCOPE, F.col("snapshot_dt").alias("dt"))
    history = (
        select_partitions(silver, read)
        .where((F.col("status_short") == FINISHED) & (F.col("home_team_id") != F.col("away_team_id")))
        .withColumnRenamed("dt", "snapshot_dt")
    )
    form = form_before(targets, history, keep=tuple(LABELS), scope=(*SCOPE, "snapshot_dt"))
    return form.select(*MATCH, "snapshot_dt", *(c for c in form.columns if "_l5_" in c), *LABELS)
