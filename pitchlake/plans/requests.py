"""Serving run requests: which scopes and dates a request covers, and which find nothing.

Requests are a small table, but nothing here assumes it: they are matched to
data with equi-joins on league plus a null-tolerant season condition, and the
union over requests is deduplicated by the data's own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import session
from pitchlake.operators.snapshots import latest_dates, select_partitions
from pitchlake.plans.silver import PARTITION, latest_bronze_dates, silver_rows
from pitchlake.sources import bronze as B
from pitchlake.schemas import SILVER_TABLE_COLUMNS


def _requests(requests: DataFrame, targets: list[str], *keep: str) -> DataFrame:
    """What requests of ``targets`` ask for, repeated ones once; ``keep`` names columns that tell them apart."""
    return requests.where(F.col("target").isin(*targets)).select(
        *keep,
        F.col("league").cast("int").alias("r_league"),
        F.col("season").cast("int").alias("r_season"),
        F.col("status").alias("r_status"),
        F.col("dt").alias("r_dt"),
    ).distinct()


def resolve_partitions(req: DataFrame, dates: DataFrame, latest: DataFrame) -> DataFrame:
    """(..., r_status, league, season, dt) for every partition that ``req`` asks for.

    ``dates`` lists the partitions that exist, ``latest`` the newest per scope.
    A request with a date meets that date's partitions only, one without a
    date each covered scope's newest, so no request is paired with a league's
    whole history.
    """
    season = F.col("r_season").isNull() | (F.col("season") == F.col("r_season"))
    league = F.col("league") == F.col("r_league")
    explicit = req.where("r_dt is not null").join(dates, league & (F.col("dt") == F.col("r_dt")) & season)
    newest = req.where("r_dt is null").join(latest, league & season)
    return explicit.unionByName(newest).drop("r_league", "r_season", "r_dt")


def _selected_by(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows of ``rows`` that some resolved request selects, each row once.

    A left semi join keeps a row when at least one request matches its
    partition and status, so overlapping requests never duplicate it and no
    deduplicating shuffle is needed.  The request side is one row per
    (request, partition); adaptive execution broadcasts it when small.
    """
    p = parts.select(
        F.col("league").alias("_l"), F.col("season").alias("_s"), F.col("dt").alias("_d"), "r_status"
    )
    cond = (
        (rows["league"] == p["_l"])
        & (rows["season"] == p["_s"])
        & (rows["dt"] == p["_d"])
        & (p["r_status"].isNull() | (p["r_status"] == rows["status_short"]))
    )
    return rows.join(p, cond, "left_semi")


def scope_filter(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver rows selected by any 'features' or 'qa' request, each once."""
    dates = silver.select(*PARTITION).distinct()
    parts = resolve_partitions(_requests(requests, ["features", "qa"]), dates, latest_dates(silver))
    return _selected_by(silver, parts).select(*SILVER_TABLE_COLUMNS)


def run_requested_scopes(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Silver rows built for every partition that 'silver' requests ask for."""
    files = B.data_objects(objects.select("path", *PARTITION)).select(*PARTITION).distinct()
    parts = resolve_partitions(_requests(requests, ["silver"]), files, latest_bronze_dates(objects))
    built = silver_rows(B.items(select_partitions(objects, parts)))
    return _selected_by(built, parts).select(*SILVER_TABLE_COLUMNS)


def unserved_requests(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """'silver' requests that resolve to no data file or to no item, with the reason."""
    req = _requests(requests, ["silver"], "request_id")
    files = B.data_objects(objects.select("path", *PARTITION)).select(*PARTITION).distinct()
    parts = resolve_partitions(req, files, latest_bronze_dates(objects))
    items = B.items(select_partitions(objects, parts))
    with_rows = items.join(parts, PARTITION).where(
        F.col("r_status").isNull() | (F.col("r_status") == F.col("status_short"))
    ).select("request_id").distinct()
    has_parts = parts.select("request_id").distinct()
    no_object = req.join(has_parts, "request_id", "left_anti").select("request_id", F.lit("no_object").alias("reason"))
    no_item = has_parts.join(with_rows, "request_id", "left_anti").select("request_id", F.lit("no_item").alias("reason"))
    return no_object.unionByName(no_item)


def empty_scope_report(
    requests: DataFrame, responses: DataFrame, objects: DataFrame, silver: DataFrame
) -> DataFrame:
    """Requests whose target layer holds no input for their scope.

    'land' looks for successful API responses, 'silver' for bronze data
    files, 'features' and 'qa' for silver rows; a request date narrows the
    match where the layer has dates.  The reason is 'no_league' when the
    layer lacks the league altogether, else 'no_data'.
    """
    land = responses.where(F.col("http_status") == 200).select(
        F.lit("land").alias("target"), "league", "season", F.lit(None).cast("date").alias("dt")
    ).distinct()
    bronze = B.data_objects(objects.select("path", *PARTITION)).select(F.lit("silver").alias("target"), *PARTITION)
    stored = silver.select(*PARTITION).distinct()
    layers = land.unionByName(bronze.distinct()).unionByName(
        stored.select(F.explode(F.array(F.lit("features"), F.lit("qa"))).alias("target"), *PARTITION)
    )
    # A null stands for "any": each partition is listed under every way to ask
    # for it, so a request is found, or not, by one equality on all four columns.
    anything = F.lit(None)
    covered = layers.select("target", "league", F.explode(F.array("season", anything)).alias("season"), "dt").select(
        "target", "league", "season", F.explode(F.array("dt", anything)).alias("dt")
    )
    covered = session.materialize(covered.distinct())
    asked = requests.select(
        "request_id", "target", "league", "season", F.when(F.col("target") != "land", F.col("dt")).alias("dt")
    ).alias("r")

    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("target", "league", "season", "dt")]
    unserved = asked.join(covered.alias("c"), same, "left_anti")
    leagues = covered.select("target", "league", F.lit(True).alias("known")).distinct()
    return unserved.join(leagues, ["target", "league"], "left").select(
        "request_id", "target", F.when(F.col("known"), "no_data").otherwise("no_league").alias("reason")
    )
