"""Outcome predictions for fixtures that are not yet played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import session
from pitchlake.operators.labels import with_labels
from pitchlake.operators.matchups import form_before, upcoming_fixtures
from pitchlake.operators.models import KEY, OUTCOME_INDEX, outcome_probabilities
from pitchlake.operators.snapshots import at_latest
from pitchlake.operators.teams import FINISHED
from pitchlake.plans.features import scored

MEASURES = [f"{side}_l5_{m}" for side in ("home", "away") for m in ("n", "gf_avg", "ga_avg", "points_avg", "win_rate")]
#: With fewer labelled matches between teams that both have a history, a target gets the shares of the outcomes.
MIN_MATCHES = 100


def predict_upcoming(silver: DataFrame) -> DataFrame:
    """Home win, draw and away win probabilities of every fixture not yet played.

    Finished fixtures, which the model learns from, and targets get their form
    from one function in one pass, so a measure means the same for both.
    Neither sees a match that kicked off with it or later.
    """
    current = at_latest(silver)
    finished = scored(current.where(F.col("status_short") == FINISHED))
    learned = with_labels(finished).withColumn("split", F.lit("train"))
    asked = upcoming_fixtures(current).withColumns({"label_1x2": F.lit(None).cast("string"), "split": F.lit("test")})
    both = learned.select(*asked.columns).unionByName(asked)
    # The model reads its rows many times.
    rows = session.materialize(form_before(both, finished, keep=("label_1x2", "split")))

    history = F.count(F.when((F.col("home_l5_n") > 0) & (F.col("away_l5_n") > 0), 1))
    known = rows.where("label_1x2 IS NOT NULL").groupBy("label_1x2").agg(F.count("*").alias("n"), history.alias("history"))
    outcomes = {r.label_1x2: r for r in known.collect()}
    if len(outcomes) == len(OUTCOME_INDEX) and sum(r.history for r in outcomes.values()) >= MIN_MATCHES:
        return outcome_probabilities(rows, MEASURES, ("home_team_id", "away_team_id"))
    # One match more for each outcome, so that none is impossible.
    counts = [1 + (outcomes[label].n if label in outcomes else 0) for label in OUTCOME_INDEX]
    shares = [F.lit(n / sum(counts)).alias(p) for n, p in zip(counts, ("p1", "px", "p2"), strict=True)]
    return rows.where("split = 'test'").select(*KEY, "fixture_ts_utc", "home_team_id", "away_team_id", *shares)
