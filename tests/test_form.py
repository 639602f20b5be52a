"""Pre-match form on small invented fixtures, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlake.operators import form, quality, teams
from pitchlake.operators.labels import match_labels
from pitchlake.plans import features as feat
from pitchlake.schemas import SILVER_FIELDS

SILVER_SCHEMA = "league int, season int, dt date, " + ", ".join(f"{n} {t}" for n, t in SILVER_FIELDS)


def fixture(fid, home, away, gh, ga, ts, status="FT", league=9, season=2021, day="2025-01-01", **extra):
    row = dict.fromkeys(["league", "season", "dt"] + [n for n, _ in SILVER_FIELDS])
    row.update(
        league=league, season=season, dt=dt.date.fromisoformat(day), fixture_id=fid,
        home_team_id=home, away_team_id=away, goals_home=gh, goals_away=ga,
        status_short=status, fixture_ts_utc=ts, league_id=league, league_season=season,
    )
    row.update(extra)
    return row


def silver_df(spark, rows):
    cols = ["league", "season", "dt"] + [n for n, _ in SILVER_FIELDS]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SILVER_SCHEMA)


def day(n):
    return dt.datetime(2021, 3, 1) + dt.timedelta(days=n)


# Team 1's eight matches (goals for - against, from team 1's view).
SCORES = [(2, 0), (3, 1), (1, 1), (0, 1), (2, 1), (0, 0), (4, 0), (1, 2)]


def worked_example(spark):
    rows = []
    for i, (gf, ga) in enumerate(SCORES):
        if i % 2 == 0:
            rows.append(fixture(100 + i, 1, 50 + i, gf, ga, day(i)))
        else:
            rows.append(fixture(100 + i, 50 + i, 1, ga, gf, day(i)))
    return silver_df(spark, rows)


def test_worked_example_form_and_streaks(spark):
    fx = teams.finished_fixtures(worked_example(spark))
    got = form.team_form(fx).where("team_id = 1").orderBy("fixture_ts_utc").collect()
    exact = form.streaks_exact(fx).where("team_id = 1").collect()
    exact = {r.fixture_id: (r.streak_wins, r.streak_unbeaten) for r in exact}
    expected = [
        # gf sum, ga sum, W, D, L, points avg, exact (wins, unbeaten), reported (wins, unbeaten)
        (None, None, 0, 0, 0, None, (0, 0), (0, 0)),
        (2, 0, 1, 0, 0, 3.0, (1, 1), (2, 2)),
        (5, 1, 2, 0, 0, 3.0, (2, 2), (3, 3)),
        (6, 2, 2, 1, 0, 7 / 3, (0, 3), (0, 4)),
        (6, 3, 2, 1, 1, 1.75, (0, 0), (0, 0)),
        (8, 4, 3, 1, 1, 2.0, (1, 1), (2, 2)),
        (6, 4, 2, 2, 1, 1.6, (0, 2), (0, 3)),
        (7, 3, 2, 2, 1, 1.6, (1, 3), (2, 4)),
    ]
    assert len(got) == 8
    for r, (gfs, gas, w, d, l, pts, ex, rep) in zip(got, expected):
        assert (r.l5_gf_sum, r.l5_ga_sum) == (gfs, gas)
        assert (r.l5_wins, r.l5_draws, r.l5_losses) == (w, d, l)
        assert r.l5_points_avg == pytest.approx(pts) if pts is not None else r.l5_points_avg is None
        assert exact[r.fixture_id] == ex
        assert (r.streak_wins, r.streak_unbeaten) == rep
    first = got[0]
    assert first.l5_gf_avg is None and first.l5_win_rate is None


def test_later_scores_never_change_earlier_form(spark):
    base = worked_example(spark)
    changed = base.withColumn(
        "goals_home", F.when(F.col("fixture_id") == 105, F.lit(9)).otherwise(F.col("goals_home"))
    )
    a = {r.fixture_id: r for r in form.team_form(teams.finished_fixtures(base)).where("team_id = 1").collect()}
    b = {r.fixture_id: r for r in form.team_form(teams.finished_fixtures(changed)).where("team_id = 1").collect()}
    for fid in range(100, 106):
        assert a[fid] == b[fid]
    assert a[106] != b[106]


def test_results_add_up_to_prior_matches(spark):
    fx = teams.finished_fixtures(worked_example(spark))
    for r in teams.team_timeline(fx).join(form.team_form(fx), ["league", "season", "team_id", "fixture_id", "is_home"]).collect():
        assert r.l5_wins + r.l5_draws + r.l5_losses == min(5, r.match_no - 1)


def test_same_kickoff_puts_home_match_first(spark):
    t = day(0)
    rows = [fixture(2, 7, 8, 1, 0, t), fixture(1, 9, 7, 3, 0, t)]
    timeline = {r.fixture_id: r for r in teams.team_timeline(teams.finished_fixtures(silver_df(spark, rows))).where("team_id = 7").collect()}
    assert timeline[2].match_no == 1 and timeline[2].is_home
    assert timeline[1].match_no == 2 and timeline[1].prev_win_int == 1


def test_history_excludes_unfinished_and_restarts_each_season(spark):
    rows = [
        fixture(1, 1, 2, 1, 0, day(0)),
        fixture(2, 1, 3, None, None, day(1), status="NS"),
        fixture(3, 1, 4, 2, 0, day(2), status="AET"),
        fixture(4, 1, 5, 0, 0, day(3)),
        fixture(5, 1, 2, 0, 0, day(4), season=2022),
    ]
    tl = {(r.season, r.fixture_id): r for r in teams.team_timeline(teams.finished_fixtures(silver_df(spark, rows))).where("team_id = 1").collect()}
    assert set(tl) == {(2021, 1), (2021, 4), (2022, 5)}
    assert tl[(2021, 4)].match_no == 2
    assert tl[(2022, 5)].match_no == 1 and tl[(2022, 5)].prev_gf is None


def test_feature_rows_for_odd_fixtures(spark):
    rows = [
        fixture(1, 1, 2, 1, 1, day(0)),
        fixture(2, None, 2, 2, 1, day(1)),
        fixture(3, 3, 3, 0, 3, day(2)),
        fixture(4, 1, 2, None, 1, day(3)),
        fixture(None, 1, 2, 1, 0, day(4)),
    ]
    silver = silver_df(spark, rows)
    out = {r.fixture_id: r for r in feat.build_features(silver).collect()}
    assert set(out) == {1, 2, 3, None}
    assert out[2].home_l5_gf_avg is None and out[2].home_home_team_id is None
    assert out[2].away_away_team_id == 2 and out[2].away_l5_draws == 1.0
    assert out[3].home_home_team_id == 3 and out[3].away_away_team_id == 3
    assert (out[1].label_1x2, out[1].label_ou25) == ("X", 0)
    assert (out[3].label_1x2, out[3].label_ou25) == ("2", 1)
    assert (out[None].home_l5_wins, out[None].home_l5_draws) == (0.0, 1.0)
    q = feat.feature_quarantine(silver).collect()
    assert [r.fixture_id for r in q] == [4]


def test_label_margins(spark):
    rows = [fixture(i, 1, 2, gh, ga, day(i)) for i, (gh, ga) in enumerate([(100, 0), (101, 0), (0, 99), (0, 100), (2, 1), (0, 3)])]
    got = {r.fixture_id: (r.label_1x2, r.label_ou25) for r in match_labels(teams.finished_fixtures(silver_df(spark, rows))).collect()}
    assert got == {0: ("1", 1), 1: (None, 1), 2: ("2", 1), 3: (None, 1), 4: ("1", 1), 5: ("2", 1)}


def test_scopes_do_not_affect_each_other(spark):
    one = worked_example(spark)
    other = silver_df(spark, [fixture(900, 1, 2, 5, 5, day(0), league=10)])
    alone = feat.build_features(one).collect()
    together = feat.build_features(one.unionByName(other)).where("league = 9").collect()
    assert sorted(map(tuple, alone), key=str) == sorted(map(tuple, together), key=str)


def test_exact_quartiles_and_rounding(spark):
    rows = [fixture(i, 1, 2, g, 0, day(i)) for i, g in enumerate([0, 1, 2, 5])]
    d = {r.column_name: r for r in quality.goals_describe(silver_df(spark, rows)).collect()}
    assert (d["goals_home"].p25, d["goals_home"].p50, d["goals_home"].p75) == (0.75, 1.5, 2.75)
    assert d["goals_home"].n == 4 and d["goals_home"].std == pytest.approx(2.160246899)
    rows = [fixture(i, 1, 2, 1, 0, day(i)) for i in range(31)] + [fixture(99, 1, 2, None, 0, day(40))]
    pct = {r.column_name: r.null_pct for r in quality.null_percent(silver_df(spark, rows)).collect()}
    assert pct["goals_home"] == 3.12 and pct["goals_away"] == 0.0


def test_required_columns_reports_missing(spark):
    df = silver_df(spark, [fixture(1, 1, 2, 1, 0, day(0))]).drop("goals_away")
    got = {r.column_name: r.present for r in quality.required_columns(df).collect()}
    assert got["goals_away"] is False and got["fixture_id"] is True
