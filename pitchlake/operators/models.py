"""Outcome models trained on pre-match form with Spark ML.

Only measures known before kickoff are inputs (for the feature table its 22
l5_* and streak_* columns); scores and labels never are.  Missing measures (a team's first match)
are imputed with training means.  Training uses the 'train' rows of a time
split only, so test labels cannot influence any prediction.  The
regularisation strength is chosen on the latest slice of the training rows,
by kickoff, against the log loss of the base rates; a very strong setting,
which predicts little more than the base rates, is always among the
candidates.  Fitting is distributed (L-BFGS over partitions) and scoring is a
narrow map over the test rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.schemas import PREMATCH_FEATURES, SCOPE

KEY = SCOPE + ["fixture_id"]
REG_GRID = (0.01, 0.1, 10.0)
OUTCOME_INDEX = {"1": 0, "X": 1, "2": 2}


def _pipeline(reg: float, family: str, measures: list[str]) -> Pipeline:
    filled = [f"_f_{c}" for c in measures]
    return Pipeline(
        stages=[
            Imputer(inputCols=[f"_d_{c}" for c in measures], outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", family=family, regParam=reg,
                elasticNetParam=0.0, maxIter=50, standardization=False,
            ),
        ]
    )


def _inputs(
    df: DataFrame, label: Column, measures: list[str] = PREMATCH_FEATURES, keep: tuple[str, ...] = ()
) -> DataFrame:
    return df.select(
        *KEY,
        *keep,
        "fixture_ts_utc",
        "split",
        label.alias("label"),
        *[F.col(c).cast("double").alias(f"_d_{c}") for c in measures],
    )


def _log_loss(pred: DataFrame, classes: int) -> Column:
    prob = vector_to_array(F.col("probability"))
    picked = F.greatest(F.element_at(prob, F.col("label").cast("int") + 1), F.lit(1e-15))
    return F.avg(-F.log(picked))


def _fit_best(train: DataFrame, family: str, classes: int, measures: list[str] = PREMATCH_FEATURES):
    """Fit on the earlier 80% of training kickoffs, pick the strength, refit on all.

    The training inputs (a few doubles per finished fixture) are persisted for
    the duration of the fits, since every optimiser pass reads them again;
    they are released once the final model is fitted.
    """
    from pyspark import StorageLevel

    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _search(train, family, classes, measures)
    finally:
        train.unpersist()


def _search(train: DataFrame, family: str, classes: int, measures: list[str]):
    cut = train.select(F.percentile_approx(F.unix_micros("fixture_ts_utc"), 0.8, 10_000)).first()[0]
    early = train.where(F.unix_micros("fixture_ts_utc") <= cut)
    late = train.where(F.unix_micros("fixture_ts_utc") > cut)
    best, best_loss = REG_GRID[-1], None
    if early.limit(1).count() and late.limit(1).count():
        for reg in REG_GRID:
            model = _pipeline(reg, family, measures).fit(early)
            loss = model.transform(late).select(_log_loss(F.col("probability"), classes)).first()[0]
            if loss is not None and (best_loss is None or loss < best_loss):
                best, best_loss = reg, loss
    return _pipeline(best, family, measures).fit(train)


def outcome_probabilities(
    data: DataFrame, measures: list[str] = PREMATCH_FEATURES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Home win, draw and away win probabilities for every 'test' row, with its kickoff and columns ``keep``.

    The model learns ``label_1x2`` from the ``measures`` of the 'train' rows.
    """
    label = F.when(F.col("label_1x2") == "1", 0.0).when(F.col("label_1x2") == "X", 1.0).when(
        F.col("label_1x2") == "2", 2.0
    )
    data = _inputs(data, label, measures, keep)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = data.where(F.col("split") == "test")
    model = _fit_best(train, "multinomial", 3, measures)
    prob = vector_to_array(F.col("probability"))
    return model.transform(test).select(
        *KEY,
        "fixture_ts_utc",
        *keep,
        F.element_at(prob, 1).alias("p1"),
        F.element_at(prob, 2).alias("px"),
        F.element_at(prob, 3).alias("p2"),
    )


def outcome_model_1x2(split_features: DataFrame) -> DataFrame:
    """Home win, draw and away win probabilities for every 'test' row."""
    return outcome_probabilities(split_features).drop("fixture_ts_utc")


def over25_model(split_features: DataFrame) -> DataFrame:
    """Probability of three goals or more for every 'test' row."""
    data = _inputs(split_features, F.col("label_ou25").cast("double"))
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = data.where(F.col("split") == "test")
    model = _fit_best(train, "binomial", 2)
    prob = vector_to_array(F.col("probability"))
    return model.transform(test).select(*KEY, F.element_at(prob, 2).alias("p_over"))
