"""Named queries over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``silver_fixtures``, ``bronze_objects``, ``api_responses``,
``scope_requests``) and returns a DataFrame; nothing is collected.  The
writing jobs that persist these results live in :mod:`pitchlake.plans.jobs`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from pitchlake import session
from pitchlake.operators import estimates, form, matchups, quality, ratings, sampling, snapshots, standings, teams
from pitchlake.operators.labels import match_labels as _match_labels
from pitchlake.plans import features as feat
from pitchlake.plans import publishing, requests, silver as sil, training
from pitchlake.plans.jobs import first_rows
from pitchlake.sources import bronze as B
from pitchlake.sources import tables as T


def _silver(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.silver(spark, root)


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return T.bronze(spark, root)


def _finished(spark: SparkSession, root: str) -> DataFrame:
    return teams.finished_fixtures(_silver(spark, root))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return feat.build_features(_silver(spark, root))


# Silver snapshots -------------------------------------------------------------

def silver_scan_latest(spark, root):
    return snapshots.silver_scan_latest(_silver(spark, root))


def latest_silver_partition(spark, root):
    return snapshots.latest_silver_partition(_silver(spark, root))


def scope_inventory(spark, root):
    return snapshots.scope_inventory(_silver(spark, root))


def current_fixtures(spark, root):
    return snapshots.current_fixtures(_silver(spark, root))


def fixture_history(spark, root):
    return snapshots.fixture_history(_silver(spark, root))


def snapshot_diff(spark, root):
    return snapshots.snapshot_diff(_silver(spark, root))


def status_transitions(spark, root):
    return snapshots.status_transitions(_silver(spark, root))


def kickoff_reschedules(spark, root):
    return snapshots.kickoff_reschedules(_silver(spark, root))


def score_corrections(spark, root):
    return snapshots.score_corrections(_silver(spark, root))


def late_results(spark, root):
    return snapshots.late_results(_silver(spark, root))


def snapshot_coverage(spark, root):
    return snapshots.snapshot_coverage(_silver(spark, root))


def silver_csv_sample(spark, root, n: int = 50):
    return first_rows(snapshots.silver_scan_latest(_silver(spark, root)), n)


# Finished fixtures, team histories and form ------------------------------------

def finished_fixtures(spark, root):
    return _finished(spark, root)


def team_match_rows(spark, root):
    return teams.team_match_rows(_finished(spark, root))


def match_labels(spark, root):
    return _match_labels(_finished(spark, root))


def team_timeline(spark, root):
    return teams.team_timeline(_finished(spark, root))


def team_form(spark, root):
    return form.team_form(_finished(spark, root))


def streaks_exact(spark, root):
    return form.streaks_exact(_finished(spark, root))


def team_form_last10(spark, root):
    return form.rolling_form(_finished(spark, root), 10)


def home_away_split_form(spark, root):
    return form.home_away_split_form(_finished(spark, root))


def rest_days(spark, root):
    return form.rest_days(_finished(spark, root))


def cumulative_points(spark, root):
    return form.cumulative_points(_finished(spark, root))


def team_season_summary(spark, root):
    return form.team_season_summary(_finished(spark, root))


def longest_streaks(spark, root):
    return form.longest_streaks(_finished(spark, root))


def league_table(spark, root):
    return form.league_table(_finished(spark, root))


def head_to_head_last5(spark, root):
    return matchups.head_to_head(_finished(spark, root))


def upcoming_match_features(spark, root):
    return matchups.upcoming_match_features(_silver(spark, root))


def form_table(spark, root):
    return form.form_table(_finished(spark, root))


def ht_ft_transitions(spark, root):
    return quality.ht_ft_transitions(_finished(spark, root))


def home_advantage(spark, root):
    return quality.home_advantage(_finished(spark, root))


def scoreline_distribution(spark, root):
    return quality.scoreline_distribution(_finished(spark, root))


# Features ---------------------------------------------------------------------

def build_features(spark, root):
    return _features(spark, root)


def features_as_of(spark, root, as_of: datetime.date = datetime.date(2024, 12, 31)):
    return feat.features_as_of(_silver(spark, root), as_of)


def features_csv_sample(spark, root, n: int = 50):
    return first_rows(_features(spark, root), n)


def feature_checks(spark, root):
    return quality.feature_checks(_features(spark, root))


def label_distribution(spark, root):
    return quality.label_distribution(_features(spark, root))


def over25_rate(spark, root):
    return quality.over25_rate(_features(spark, root))


def qa_features_report(spark, root):
    return quality.qa_features_report(_features(spark, root))


def feature_profile(spark, root):
    return quality.feature_profile(_features(spark, root))


def feature_time_split(spark, root):
    return sampling.feature_time_split(_features(spark, root))


def sample_fixtures(spark, root):
    return sampling.stratified_sample(_finished(spark, root))


def outcome_model_1x2(spark, root):
    from pitchlake.operators import models

    return models.outcome_model_1x2(sampling.time_split(_features(spark, root)))


def predict_upcoming(spark, root):
    from pitchlake.plans import predictions

    return predictions.predict_upcoming(_silver(spark, root))


def team_ratings(spark, root):
    return ratings.team_ratings(_finished(spark, root))


def standings_before_match(spark, root):
    return standings.standings_before_match(_finished(spark, root))


def build_training_table(spark, root):
    return training.build_training_table(_silver(spark, root))


def point_in_time_features(spark, root):
    return training.point_in_time_features(_silver(spark, root))


def over25_model(spark, root):
    from pitchlake.operators import models

    return models.over25_model(sampling.time_split(_features(spark, root)))


# Silver quality -----------------------------------------------------------------

def required_columns(spark, root):
    return quality.required_columns(_silver(spark, root))


def row_and_key_counts(spark, root):
    return quality.row_and_key_counts(_silver(spark, root))


def goals_describe(spark, root):
    return quality.goals_describe(_silver(spark, root))


def null_percent(spark, root):
    return quality.null_percent(_silver(spark, root))


def season_status_counts(spark, root):
    return quality.season_status_counts(_silver(spark, root))


def silver_validation_report(spark, root):
    return quality.silver_validation_report(_silver(spark, root))


def league_season_mismatch(spark, root):
    return quality.league_season_mismatch(_silver(spark, root))


def team_name_variants(spark, root):
    return quality.team_name_variants(_silver(spark, root))


def qa_silver_report(spark, root):
    return quality.qa_silver_report(_silver(spark, root))


def qa_run(spark, root):
    from pitchlake.plans import quality_run

    return quality_run.quality_report(_silver(spark, root), _features(spark, root))


def publish_checked_silver(spark, root):
    return publishing.publish_checked_silver(_silver(spark, root))


def fixture_calendar(spark, root):
    return quality.fixture_calendar(_silver(spark, root))


def approx_distinct_counts(spark, root):
    return estimates.approx_distinct_counts(_silver(spark, root))


def approx_goal_quantiles(spark, root):
    return estimates.approx_goal_quantiles(_silver(spark, root))


# Bronze -------------------------------------------------------------------------

def bronze_items(spark, root):
    return B.bronze_items(_bronze(spark, root))


def bronze_document_audit(spark, root):
    return B.document_audit(_bronze(spark, root))


def bronze_quarantine(spark, root):
    return B.quarantine(_bronze(spark, root))


def bronze_key_parts(spark, root):
    return B.key_parts(_bronze(spark, root))


def kickoff_parse(spark, root):
    return B.kickoff_parse(_bronze(spark, root))


def integer_coercion_audit(spark, root):
    return B.integer_coercion_audit(_bronze(spark, root))


def latest_bronze_partition(spark, root):
    return sil.latest_bronze_partition(_bronze(spark, root))


def bronze_partition_inventory(spark, root):
    return sil.bronze_partition_inventory(_bronze(spark, root))


def duplicate_items_report(spark, root):
    return sil.duplicate_items_report(_bronze(spark, root))


def build_silver(spark, root):
    return sil.build_silver(_bronze(spark, root))


def build_silver_backfill(spark, root):
    return sil.build_silver_backfill(_bronze(spark, root))


def refresh_silver_store(spark, root):
    return sil.refresh_silver_store(_silver(spark, root), _bronze(spark, root))


# Requests -------------------------------------------------------------------------

def scope_filter(spark, root):
    return requests.scope_filter(T.scope_requests(spark, root), _silver(spark, root))


def run_requested_scopes(spark, root):
    return requests.run_requested_scopes(T.scope_requests(spark, root), _bronze(spark, root))


def empty_scope_report(spark, root):
    return requests.empty_scope_report(
        T.scope_requests(spark, root), T.api_responses(spark, root), _bronze(spark, root), _silver(spark, root)
    )


# API responses and landing -------------------------------------------------------


# Jobs over the whole pipeline ---------------------------------------------------------

def daily_refresh(spark, root):
    from pitchlake.plans.jobs import daily_refresh as refresh

    return refresh(T.api_responses(spark, root), _bronze(spark, root), _silver(spark, root))


def features_scan_latest(spark, root):
    """Build and store features from the tables, then read the newest partitions back."""
    import datetime as _dt

    from pitchlake.plans import jobs

    lk = jobs.Lake(session.fresh_dir(spark, "features-scan"))
    jobs.run_build_features(spark, _silver(spark, root), lk, _dt.datetime.now(_dt.timezone.utc))
    return jobs.scan_latest_features(spark, lk)
