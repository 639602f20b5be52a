"""Choosing and comparing stored snapshot dates.

Every stored layer holds full copies of a scope per snapshot date ``dt``.
The newest date is resolved per (league, season) with a grouped aggregate,
which Spark combines map-side, and joined back.  The per-scope result is one
row per scope, so adaptive execution broadcasts it once it has seen its real
size, and a hot scope never lands in a single window partition.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlake import session
from pitchlake.schemas import SCOPE, SILVER_COLUMNS, SILVER_TABLE_COLUMNS

KEY = SCOPE + ["fixture_id"]


def latest_dates(df: DataFrame) -> DataFrame:
    """(league, season, dt): the greatest snapshot date of each scope."""
    return df.groupBy(*SCOPE).agg(F.max("dt").alias("dt"))


def select_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """Rows of ``df`` in the given (league, season, dt) partitions.

    Stores keep a full copy of a scope per date, so most stored bytes belong
    to superseded dates.  The distinct dates wanted, which are as many as
    there are days in the store's history, become a literal ``dt IN (...)``
    filter that keeps a partitioned store from opening any other date's
    files.  A semi-join with the partitions then selects the rows.
    """
    keys = SCOPE + ["dt"]
    wanted = partitions.select(*keys).distinct()
    if not df.isStreaming:
        dates = [r["dt"] for r in wanted.select("dt").distinct().collect()]
        df = df.where(F.col("dt").isin(sorted(dates)))
    return df.join(wanted, keys, "left_semi")


def at_latest(df: DataFrame) -> DataFrame:
    """Rows of each scope's newest snapshot date only."""
    return select_partitions(df, latest_dates(df))


def silver_scan_latest(silver: DataFrame) -> DataFrame:
    return at_latest(silver).select(*SILVER_TABLE_COLUMNS)


def latest_silver_partition(silver: DataFrame) -> DataFrame:
    """Per scope: newest date, its row count and how many older dates it supersedes."""
    per_date = silver.groupBy(*SCOPE, "dt").agg(F.count(F.lit(1)).alias("rows"))
    return per_date.groupBy(*SCOPE).agg(
        F.max("dt").alias("dt"),
        F.max_by("rows", "dt").alias("rows"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("older_dates"),
    )


def scope_inventory(silver: DataFrame) -> DataFrame:
    """Dates held per scope, and size, finished count and teams at the newest date."""
    dates = silver.groupBy(*SCOPE).agg(
        F.countDistinct("dt").alias("dates"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("latest_dt"),
    )
    latest = at_latest(silver)
    sizes = latest.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status_short") == "FT", 1)).alias("finished"),
    )
    teams = (
        latest.select(*SCOPE, F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        .where(F.col("team_id").isNotNull())
        .groupBy(*SCOPE)
        .agg(F.countDistinct("team_id").alias("teams"))
    )
    return (
        dates.join(sizes, SCOPE, "left")
        .join(teams, SCOPE, "left")
        .select(
            *SCOPE,
            "dates",
            "first_dt",
            "latest_dt",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("finished", F.lit(0)).cast("bigint").alias("finished"),
            F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"),
        )
    )


def keyed_versions(silver: DataFrame) -> DataFrame:
    """All stored versions of fixtures that have an id."""
    return silver.where(F.col("fixture_id").isNotNull())


def current_fixtures(silver: DataFrame) -> DataFrame:
    """One current row per fixture over all dates, the newest date's version winning.

    A fixture dropped from later snapshots keeps its last stored version.
    Windows over one fixture's versions share a single exchange and sort.
    """
    own = Window.partitionBy(*KEY)
    rows = keyed_versions(silver).select(
        *SILVER_TABLE_COLUMNS,
        F.min("dt").over(own).alias("first_dt"),
        F.count(F.lit(1)).over(own).alias("versions"),
        F.row_number().over(own.orderBy(F.col("dt").desc())).alias("_age"),
    )
    return rows.where("_age = 1").drop("_age")


def _same_as_before(versions: WindowSpec) -> Column:
    """Whether a row's values, nulls included, are those of the row before.

    Column by column: a struct of them would be shuffled and sorted beside the columns.
    """
    return functools.reduce(lambda a, b: a & b, (F.lag(c).over(versions).eqNullSafe(F.col(c)) for c in SILVER_COLUMNS))


def fixture_history(silver: DataFrame) -> DataFrame:
    """Every version of a fixture once, with the snapshot dates between which it held.

    A version lasts over successive snapshot dates of its scope with equal
    values, nulls included.  ``valid_to`` is the first date without it, null
    while it still holds.  A fixture that returns after a gap starts a new
    version.  Rows without an id count as one fixture.
    """
    by_date = Window.partitionBy(*SCOPE).orderBy("dt")
    dates = silver.select(*SCOPE, "dt").distinct().select(
        *SCOPE, "dt", F.row_number().over(by_date).alias("_number"), F.lead("dt").over(by_date).alias("_next")
    )
    versions = Window.partitionBy(*KEY).orderBy("dt")
    goes_on = _same_as_before(versions) & (
        F.lag("_number").over(versions) == F.col("_number") - 1
    )
    marked = silver.join(dates, SCOPE + ["dt"]).withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("_version", F.sum("_starts").over(versions))
    return numbered.groupBy(*SCOPE, *SILVER_COLUMNS, "_version").agg(
        F.min("dt").alias("valid_from"), F.max_by("_next", "dt").alias("valid_to")
    ).drop("_version")


def updated_history(history: DataFrame, dates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """:func:`fixture_history` after ``snapshots`` have joined, or replaced, those that ``history`` was made of.

    ``dates`` are the (league, season, dt) of the earlier snapshots.  Nothing
    is unfolded into a row for each date: the stretches of dates that the new
    snapshots leave alone cut the stored versions, the new rows fill the gaps,
    and equal neighbours grow together again.  Only scopes with a new snapshot
    are returned.
    """
    partition = SCOPE + ["dt"]
    new = snapshots.select(*partition).distinct().withColumn("_new", F.lit(1))
    by_date = Window.partitionBy(*SCOPE).orderBy("dt")
    timeline = (
        dates.select(*partition).distinct().join(new.select(*SCOPE).distinct(), SCOPE, "left_semi")
        .join(new, partition, "full")
        .select(
            *partition,
            F.col("_new").isNotNull().alias("_new"),
            F.count("_new").over(by_date).alias("_stretch"),
            F.lead("dt").over(by_date).alias("_next"),
        )
    )
    stretches = timeline.where("NOT _new").groupBy(*SCOPE, "_stretch").agg(
        F.min("dt").alias("_from"), F.max_by("_next", "dt").alias("_to")
    )
    start, end = F.greatest("valid_from", "_from"), F.least("valid_to", "_to")
    kept = history.join(stretches, SCOPE).where(end.isNull() | (start < end))
    fresh = snapshots.join(timeline.where("_new"), partition)
    columns = [*SCOPE, *SILVER_COLUMNS]
    pieces = kept.select(*columns, start.alias("valid_from"), end.alias("valid_to")).unionByName(
        fresh.select(*columns, F.col("dt").alias("valid_from"), F.col("_next").alias("valid_to"))
    )
    versions = Window.partitionBy(*KEY).orderBy("valid_from")
    goes_on = _same_as_before(versions) & (F.lag("valid_to").over(versions) == F.col("valid_from"))
    numbered = pieces.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    numbered = numbered.withColumn("_version", F.sum("_starts").over(versions))
    return numbered.groupBy(*columns, "_version").agg(
        F.max_by("valid_to", "valid_from").alias("valid_to"), F.min("valid_from").alias("valid_from")
    ).select(*columns, "valid_from", "valid_to")


def _version_window():
    return Window.partitionBy(*KEY).orderBy("dt")


def consecutive_pairs(silver: DataFrame, cols: list[str]) -> DataFrame:
    """Each stored version of a fixture next to the version of the date before.

    Adds ``from_dt`` and ``prev_<c>`` for each of ``cols``; the first version
    of a fixture has null ``from_dt``.  The window is per fixture, so it stays
    small whatever the size of a scope.
    """
    w = _version_window()
    rows = keyed_versions(silver)
    return rows.select(
        *KEY,
        "dt",
        F.lag("dt").over(w).alias("from_dt"),
        *[F.col(c) for c in cols],
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
    )


DIFF_FIELDS = [
    "fixture_date_utc",
    "status_short",
    "status_elapsed",
    "goals_home",
    "goals_away",
    "score_ht_home",
    "score_ht_away",
    "home_team_id",
    "away_team_id",
    "fixture_ts_utc",
]


def snapshot_diff(silver: DataFrame) -> DataFrame:
    """Which tracked fields changed between consecutive versions of each fixture."""
    pairs = consecutive_pairs(silver, DIFF_FIELDS).where(F.col("from_dt").isNotNull())
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c))
                for c in DIFF_FIELDS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        pairs.select(*KEY, "from_dt", "dt", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def status_transitions(silver: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(silver, ["status_short"]).where(F.col("from_dt").isNotNull())
    return pairs.groupBy(
        *SCOPE,
        F.col("prev_status_short").alias("from_status"),
        F.col("status_short").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("pairs"))


def kickoff_reschedules(silver: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(silver, ["fixture_ts_utc"]).where(
        F.col("from_dt").isNotNull()
        & F.col("fixture_ts_utc").isNotNull()
        & F.col("prev_fixture_ts_utc").isNotNull()
        & (F.col("fixture_ts_utc") != F.col("prev_fixture_ts_utc"))
    )
    shift = (
        F.unix_micros("fixture_ts_utc") - F.unix_micros("prev_fixture_ts_utc")
    ).cast("double") / F.lit(3_600_000_000.0)
    return pairs.select(
        *KEY,
        "dt",
        F.col("prev_fixture_ts_utc").alias("old_ts"),
        F.col("fixture_ts_utc").alias("new_ts"),
        shift.alias("shift_hours"),
    )


def score_corrections(silver: DataFrame) -> DataFrame:
    """Finished fixtures whose full-time score changed after it was first reported."""
    rows = keyed_versions(silver).where(
        (F.col("status_short") == "FT")
        & F.col("goals_home").isNotNull()
        & F.col("goals_away").isNotNull()
    )
    w = _version_window()
    score = F.concat_ws("-", F.col("goals_home").cast("string"), F.col("goals_away").cast("string"))
    steps = rows.select(
        *KEY,
        "dt",
        score.alias("score"),
        F.lag(score).over(w).alias("prev_score"),
    )
    agg = steps.groupBy(*KEY).agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("final_dt"),
        F.min_by("score", "dt").alias("first_score"),
        F.max_by("score", "dt").alias("final_score"),
        F.count(F.when(F.col("prev_score").isNotNull() & (F.col("prev_score") != F.col("score")), 1)).alias("changes"),
        F.countDistinct("score").alias("_scores"),
    )
    return agg.where(F.col("_scores") > 1).select(
        *KEY, "first_dt", "final_dt", "first_score", "final_score", F.col("changes").cast("bigint")
    )


def late_results(silver: DataFrame) -> DataFrame:
    """Fixtures whose finished result first appears in a snapshot long after kickoff.

    The first finished date is a window aggregate over the fixture's own
    versions, and the grouping that follows uses the same key, so the whole
    history is shuffled once.
    """
    rows = keyed_versions(silver)
    is_ft = F.col("status_short") == "FT"
    per_fixture = Window.partitionBy(*KEY)
    marked = rows.select(
        *KEY, "dt", "status_short", "fixture_ts_utc",
        F.min(F.when(is_ft, F.col("dt"))).over(per_fixture).alias("first_ft_dt"),
    ).where(F.col("first_ft_dt").isNotNull())
    per = marked.groupBy(*KEY, "first_ft_dt").agg(
        F.max(
            F.when(
                (F.col("dt") < F.col("first_ft_dt"))
                & (F.col("status_short").isNull() | (F.col("status_short") != "FT")),
                1,
            )
        ).alias("_pending"),
        F.max(F.when(F.col("dt") == F.col("first_ft_dt"), F.col("fixture_ts_utc"))).alias("kickoff"),
    )
    return per.where((F.col("_pending") == 1) & F.col("kickoff").isNotNull()).select(
        *KEY,
        "kickoff",
        "first_ft_dt",
        F.datediff("first_ft_dt", F.to_date("kickoff")).cast("bigint").alias("delay_days"),
    )


def snapshot_coverage(silver: DataFrame) -> DataFrame:
    """The newest snapshot of each scope against the one before: added, dropped, changed."""
    w = Window.partitionBy(*SCOPE).orderBy(F.col("dt").desc())
    # One row per (scope, date): a small table, ranked per scope.
    newest = silver.select(*SCOPE, "dt").distinct().withColumn("_age", F.row_number().over(w)).where("_age <= 2")
    newest = session.materialize(newest)
    rows = select_partitions(keyed_versions(silver), newest).join(newest, SCOPE + ["dt"])
    # Both snapshots' rows of a fixture meet in one group.
    version = F.struct(*[F.col(c) for c in SILVER_COLUMNS if c != "fixture_id"])
    fixtures = rows.groupBy(*KEY).agg(
        F.max(F.col("_age") == 1).alias("_new"),
        F.max(F.col("_age") == 2).alias("_old"),
        F.min(version).eqNullSafe(F.max(version)).alias("_same"),
    )
    kind = (
        F.when(~F.col("_old"), "added")
        .when(~F.col("_new"), "dropped")
        .when(F.col("_same"), "unchanged")
        .otherwise("changed")
    )
    kinds = ("added", "dropped", "changed", "unchanged")
    counts = fixtures.groupBy(*SCOPE).agg(*[F.count(F.when(kind == k, 1)).alias(k) for k in kinds])
    pairs = newest.groupBy(*SCOPE).agg(F.min("dt").alias("prev_dt"), F.max("dt").alias("dt")).where("prev_dt < dt")
    return pairs.join(counts, SCOPE, "left").select(
        *SCOPE, "prev_dt", "dt", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in kinds]
    )
