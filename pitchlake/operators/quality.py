"""Data-quality reports over silver and feature tables.

Reports are grouped aggregates keyed by scope, so Spark combines them
map-side and only one small row per scope and metric crosses the network.
Exact quartiles use Spark's exact percentile aggregate, which keeps one count
per distinct value and merges those counts across partitions: goal counts
take a handful of values, so no scope's rows are ever collected into one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.columns import normalize_name
from pitchlake.operators.snapshots import at_latest
from pitchlake.schemas import FEATURE_COLUMNS, PREMATCH_FEATURES, REQUIRED_COLUMNS, SCOPE


def row_and_key_counts(silver: DataFrame) -> DataFrame:
    cur = at_latest(silver)
    per_id = cur.groupBy(*SCOPE, "fixture_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(*SCOPE).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("fixture_id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("fixture_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count(F.when(F.col("fixture_id").isNotNull() & (F.col("n") > 1), 1)).alias("repeated_ids"),
    )


def _long_values(df: DataFrame, keys: list[str], cols: list[str], name: str = "column_name") -> DataFrame:
    """Stack ``cols`` into (keys..., name, value) rows in one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*keys, F.inline(pairs))


def exact_describe(values: DataFrame, keys: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per key.

    ``values`` has ``keys`` and a double ``value`` (nulls ignored).  Spark's
    exact ``percentile`` keeps a map from each distinct value to its count
    and merges those maps across partitions, so its memory follows the
    number of distinct values (a handful of goal counts), not of rows, and
    it runs in the same aggregate as the moments.  Quartiles interpolate
    linearly between order statistics.
    """
    v = values.where(F.col("value").isNotNull())
    agg = v.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("value").alias("max"),
    )
    return agg.select(
        *keys, "n", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def goals_describe(silver: DataFrame) -> DataFrame:
    cur = at_latest(silver)
    cols = ["goals_home", "goals_away"]
    vals = _long_values(cur, SCOPE, cols)
    desc = exact_describe(vals, SCOPE + ["column_name"])
    # Every scope reports both columns, with n = 0 when it has no values.
    grid = cur.select(*SCOPE).distinct().select(
        *SCOPE, F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name")
    )
    return grid.join(desc, SCOPE + ["column_name"], "left").select(
        *SCOPE,
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def percent_null(column: str) -> Column:
    """The percentage of nulls with two decimals, exact halves to the even one.

    Decimals hold such halves exactly; doubles would put some of them below.
    """
    nulls = F.count(F.when(F.col(column).isNull(), 1)).cast("decimal(18,0)")
    return F.bround(nulls * 100 / F.count(F.lit(1)).cast("decimal(18,0)"), 2).cast("double")


def null_percent(silver: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cur = at_latest(silver)
    cols = [c for c in (columns or REQUIRED_COLUMNS) if c in cur.columns]
    agg = cur.groupBy(*SCOPE).agg(
        *[percent_null(c).alias(c) for c in cols]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_pct")) for c in cols])
    return agg.select(*SCOPE, F.inline(pairs)).select(
        *SCOPE, "column_name", "null_pct"
    )


def required_columns(silver: DataFrame) -> DataFrame:
    """Which required columns the table carries; a missing one is reported, not raised."""
    present = set(silver.columns)
    spark = silver.sparkSession
    return spark.createDataFrame(
        [(c, c in present) for c in REQUIRED_COLUMNS], "column_name string, present boolean"
    )


def season_status_counts(silver: DataFrame) -> DataFrame:
    cur = at_latest(silver).where(F.col("league_season").isNotNull() & F.col("status_short").isNotNull())
    return cur.groupBy(*SCOPE, "league_season", "status_short").agg(F.count(F.lit(1)).alias("rows"))


def validation_rules() -> list:
    """(rule name, condition) pairs checked on current silver rows."""
    return [
        ("null_fixture_id", F.col("fixture_id").isNull()),
        ("null_team", F.col("home_team_id").isNull() | F.col("away_team_id").isNull()),
        ("self_play", F.col("home_team_id") == F.col("away_team_id")),
        ("ft_null_goals", (F.col("status_short") == "FT") & (F.col("goals_home").isNull() | F.col("goals_away").isNull())),
        ("bad_kickoff", F.col("fixture_ts_utc").isNull()),
        ("league_mismatch", F.col("league_id").isNull() | (F.col("league_id") != F.col("league"))),
        ("season_mismatch", F.col("league_season").isNull() | (F.col("league_season") != F.col("season"))),
        (
            "negative_goals",
            (F.col("goals_home") < 0) | (F.col("goals_away") < 0) | (F.col("score_ht_home") < 0) | (F.col("score_ht_away") < 0),
        ),
        ("ht_above_ft", (F.col("score_ht_home") > F.col("goals_home")) | (F.col("score_ht_away") > F.col("goals_away"))),
    ]


def silver_validation_report(silver: DataFrame) -> DataFrame:
    cur = at_latest(silver)
    agg = cur.groupBy(*SCOPE).agg(
        *[F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).alias(name) for name, cond in validation_rules()]
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n, _ in validation_rules()])
    return agg.select(*SCOPE, F.inline(pairs))


def league_season_mismatch(silver: DataFrame) -> DataFrame:
    bad = (
        F.col("league_id").isNull()
        | (F.col("league_id") != F.col("league"))
        | F.col("league_season").isNull()
        | (F.col("league_season") != F.col("season"))
    )
    return silver.where(bad).select(*SCOPE, "dt", "fixture_id", "league_id", "league_season")


def team_name_variants(silver: DataFrame) -> DataFrame:
    """Teams stored under several spellings, before and after normalising them."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("name")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("name")),
    )
    pairs = (
        silver.select(F.inline(sides))
        .where(F.col("team_id").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )
    # Normalisation runs once per distinct spelling, not once per row.
    named = pairs.withColumn("norm", normalize_name(F.col("name")))
    agg = named.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("raw_variants"),
        F.countDistinct("norm").alias("normalized_variants"),
        F.array_sort(F.collect_list("name")).alias("names"),
    )
    return agg.where(F.col("raw_variants") > 1).select(
        "team_id", "raw_variants", "normalized_variants", "names"
    )


def label_distribution(features: DataFrame) -> DataFrame:
    return features.groupBy(*SCOPE, "label_1x2").agg(F.count(F.lit(1)).alias("rows"))


def over25_rate(features: DataFrame) -> DataFrame:
    return features.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("fixtures"), F.avg("label_ou25").alias("rate")
    )


def feature_column_names(prefix: str, limit: int = 8) -> list[str]:
    """The first ``limit`` feature columns, in table order, starting with ``prefix``."""
    names = [c for c in FEATURE_COLUMNS if c not in SCOPE]
    return [c for c in names if c.startswith(prefix)][:limit]


LABELS = ("1", "X", "2")


def _label_counts_and_totals(features: DataFrame) -> DataFrame:
    """Per scope, in one aggregate: rows, distinct ids, over-2.5 mean and rows per label.

    Labels take the values '1', 'X', '2' or null, so their counts are
    conditional counts of the same pass; the feature plan runs once.
    """
    return features.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("fixture_id").alias("distinct_ids"),
        F.avg("label_ou25").alias("ou25_rate"),
        *[F.count(F.when(F.col("label_1x2") == lab, 1)).alias(f"_n_{lab}") for lab in LABELS],
        F.count(F.when(F.col("label_1x2").isNull(), 1)).alias("_n_null"),
    )


def _present_labels() -> Column:
    """(label, count) entries of the labels that occur, null as 'null'."""
    entries = F.array(
        *[F.struct(F.lit(lab).alias("label"), F.col(f"_n_{lab}").alias("n")) for lab in LABELS],
        F.struct(F.lit("null").alias("label"), F.col("_n_null").alias("n")),
    )
    return F.filter(entries, lambda e: e["n"] > 0)


def feature_checks(features: DataFrame) -> DataFrame:
    """The per-scope checks report stored beside the features."""
    ncols = len([c for c in FEATURE_COLUMNS if c not in SCOPE])
    totals = _label_counts_and_totals(features)
    return totals.select(
        *SCOPE,
        "rows",
        F.lit(ncols).cast("bigint").alias("cols"),
        F.map_from_entries(_present_labels()).alias("label_1x2_counts"),
        "ou25_rate",
        F.array(*[F.lit(c) for c in feature_column_names("home_")]).alias("some_home_cols"),
        F.array(*[F.lit(c) for c in feature_column_names("away_")]).alias("some_away_cols"),
    )


def feature_profile(features: DataFrame) -> DataFrame:
    """Per scope and pre-match column: rows, non-null count, mean, min and max."""
    vals = _long_values(features, SCOPE, PREMATCH_FEATURES)
    return vals.groupBy(*SCOPE, "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("non_null"),
        F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def qa_silver_report(silver: DataFrame, top: int = 10) -> DataFrame:
    """Long-format profile of each scope's newest snapshot (metric, subject, value).

    The current snapshot is resolved once and read by two aggregates: one
    grouped pass for sizes, null shares, goal moments and exact quartiles,
    and status counts for the top pairs.
    """
    cur = at_latest(silver)
    # A required column that is missing is reported by required_columns;
    # here its statistics are simply absent and the report still runs.
    req = [c for c in REQUIRED_COLUMNS if c in cur.columns]
    goals = [c for c in ("goals_home", "goals_away") if c in cur.columns]
    scalars = cur.groupBy(*SCOPE).agg(
        F.max("dt").alias("dt"),
        F.count(F.lit(1)).cast("double").alias("rows"),
        *[percent_null(c).alias(f"_null_{c}") for c in req],
        *[F.count(c).cast("double").alias(f"_count_{c}") for c in goals],
        *[F.avg(c).alias(f"_mean_{c}") for c in goals],
        *[F.stddev_samp(c).alias(f"_std_{c}") for c in goals],
        *[F.min(c).cast("double").alias(f"_min_{c}") for c in goals],
        *[F.percentile(F.col(c).cast("double"), [0.25, 0.5, 0.75]).alias(f"_q_{c}") for c in goals],
        *[F.max(c).cast("double").alias(f"_max_{c}") for c in goals],
    )
    # Distinct ids come from their own two-level aggregate: a distinct
    # aggregate beside the percentile maps would make Spark expand every row
    # once per distinct group and build the maps several times.
    if "fixture_id" in cur.columns:
        ids = (
            cur.where(F.col("fixture_id").isNotNull()).select(*SCOPE, "fixture_id").distinct()
            .groupBy(*SCOPE).agg(F.count(F.lit(1)).cast("double").alias("distinct_ids"))
        )
        scalars = scalars.join(ids, SCOPE, "left").withColumn(
            "distinct_ids", F.coalesce(F.col("distinct_ids"), F.lit(0.0))
        )
    else:
        scalars = scalars.withColumn("distinct_ids", F.lit(None).cast("double"))
    entries = [
        F.struct(F.lit("rows").alias("metric"), F.lit("").alias("subject"), F.col("rows").alias("value")),
        F.struct(F.lit("distinct_ids").alias("metric"), F.lit("").alias("subject"), F.col("distinct_ids").alias("value")),
    ]
    entries += [
        F.struct(F.lit("null_pct").alias("metric"), F.lit(c).alias("subject"), F.col(f"_null_{c}").alias("value"))
        for c in req
    ]
    entries += [
        F.struct(F.lit(m).alias("metric"), F.lit(c).alias("subject"), F.col(f"_{m}_{c}").alias("value"))
        for c in goals
        for m in ("count", "mean", "std", "min", "max")
    ]
    entries += [
        F.struct(F.lit(name).alias("metric"), F.lit(c).alias("subject"), F.col(f"_q_{c}")[i].alias("value"))
        for c in goals
        for i, name in enumerate(("p25", "p50", "p75"))
    ]
    base = scalars.select(*SCOPE, "dt", F.inline(F.array(*entries)))
    dates = scalars.select(*SCOPE, "dt")
    out = base.select(*SCOPE, "dt", "metric", "subject", "value")
    if not {"league_season", "status_short"} <= set(cur.columns):
        return out
    status = cur.where(F.col("league_season").isNotNull() & F.col("status_short").isNotNull()).groupBy(
        *SCOPE, "league_season", "status_short"
    ).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(*SCOPE).orderBy(F.col("rows").desc(), F.col("subject").asc())
    subject = F.concat_ws("|", F.col("league_season").cast("string"), F.col("status_short"))
    ranked = status.select(*SCOPE, subject.alias("subject"), "rows").withColumn("_r", F.row_number().over(w))
    tops = ranked.where(F.col("_r") <= top).select(
        *SCOPE, F.lit("status_count").alias("metric"), "subject", F.col("rows").cast("double").alias("value")
    )
    return out.unionByName(tops.join(dates, SCOPE).select(*SCOPE, "dt", "metric", "subject", "value"))


def qa_features_report(features: DataFrame) -> DataFrame:
    """Long-format profile of the feature table per scope, from one aggregate."""
    ncols = len([c for c in FEATURE_COLUMNS if c not in SCOPE])
    totals = _label_counts_and_totals(features)
    metrics = F.array(
        F.struct(F.lit("rows").alias("metric"), F.lit("").alias("subject"), F.col("rows").cast("double").alias("value")),
        F.struct(F.lit("cols").alias("metric"), F.lit("").alias("subject"), F.lit(float(ncols)).alias("value")),
        F.struct(F.lit("distinct_ids").alias("metric"), F.lit("").alias("subject"), F.col("distinct_ids").cast("double").alias("value")),
        F.struct(F.lit("ou25_rate").alias("metric"), F.lit("").alias("subject"), F.col("ou25_rate").cast("double").alias("value")),
    )
    labels = F.transform(
        _present_labels(),
        lambda e: F.struct(F.lit("label_count").alias("metric"), e["label"].alias("subject"), e["n"].cast("double").alias("value")),
    )
    return totals.select(*SCOPE, F.inline(F.concat(metrics, labels)))


def fixture_calendar(silver: DataFrame) -> DataFrame:
    """Current fixtures per ISO week of kickoff, played and not yet played."""
    cur = at_latest(silver).where(F.col("fixture_ts_utc").isNotNull())
    week = F.date_trunc("week", F.col("fixture_ts_utc")).cast("date")
    return cur.groupBy(*SCOPE, week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count(F.when(F.col("status_short").isin("FT", "AET", "PEN"), 1)).alias("finished"),
        F.count(F.when(F.col("status_short") == "NS", 1)).alias("pending"),
    )


def home_advantage(fixtures: DataFrame) -> DataFrame:
    done = fixtures.where(F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull())
    n = F.count(F.lit(1))
    return done.groupBy(*SCOPE).agg(
        n.alias("fixtures"),
        (F.count(F.when(F.col("goals_home") > F.col("goals_away"), 1)) / n).alias("home_win_share"),
        (F.count(F.when(F.col("goals_home") == F.col("goals_away"), 1)) / n).alias("draw_share"),
        (F.count(F.when(F.col("goals_home") < F.col("goals_away"), 1)) / n).alias("away_win_share"),
        F.avg("goals_home").alias("home_goals_avg"),
        F.avg("goals_away").alias("away_goals_avg"),
    )


def scoreline_distribution(fixtures: DataFrame) -> DataFrame:
    done = fixtures.where(F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull())
    lines = done.groupBy(*SCOPE, "goals_home", "goals_away").agg(F.count(F.lit(1)).alias("fixtures"))
    # The scope total is summed over the aggregated scorelines (a few dozen
    # rows per scope), not over the fixtures again.
    total = F.sum("fixtures").over(Window.partitionBy(*SCOPE))
    return lines.select(
        *SCOPE, "goals_home", "goals_away", "fixtures", (F.col("fixtures") / total).alias("share")
    )


def ht_ft_transitions(fixtures: DataFrame) -> DataFrame:
    """Finished fixtures per half-time result and full-time result ('1', 'X', '2').

    Only fixtures with both half-time and both full-time scores count; the
    share is of the scope's counted fixtures.  A grouped aggregate plus a
    per-scope total.
    """
    def result(h: str, a: str) -> Column:
        return F.when(F.col(h) > F.col(a), "1").when(F.col(h) == F.col(a), "X").otherwise("2")

    done = fixtures.where(
        F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull()
        & F.col("score_ht_home").isNotNull() & F.col("score_ht_away").isNotNull()
    ).select(
        *SCOPE,
        result("score_ht_home", "score_ht_away").alias("ht_result"),
        result("goals_home", "goals_away").alias("ft_result"),
    )
    counts = done.groupBy(*SCOPE, "ht_result", "ft_result").agg(F.count(F.lit(1)).alias("fixtures"))
    total = F.sum("fixtures").over(Window.partitionBy(*SCOPE))
    return counts.select(
        *SCOPE, "ht_result", "ft_result", "fixtures", (F.col("fixtures") / total).alias("share")
    )
