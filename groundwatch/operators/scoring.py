"""Learned risk scoring: predict raised final settlement from a point's early readings.

The rule labels a point by its final maximum (medium from 45 mm).  A model that
sees only the first part of each series can warn earlier.  Features come from
the first ``early_share`` of each point's readings by date; the label is
whether the point's rounded maximum over all readings reaches the medium
threshold.  Points are split into training and held-out sets by a hash of
their name, so the split is stable across runs and partitionings.  The model is
Spark ML logistic regression, fitted with distributed tree aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundwatch.functions import no_nan, round2
from groundwatch.operators.risk import MEDIUM_GE_MM, risk_level_column
from groundwatch.session import checkpoint_root

FEATURES = ["early_readings", "early_max", "early_last", "early_mean_rate", "early_max_rate", "early_slope", "early_days"]


@dataclass
class Scoring:
    """Per-point scores and the held-out quality of the fitted model."""

    scores: DataFrame
    model: object
    holdout_auc: float | None


def point_features(history: DataFrame, early_share: float = 0.5) -> DataFrame:
    """Per point: features of its early readings and the label from all readings."""
    named = history.filter(F.col("point_name").isNotNull() & F.col("obs_date").isNotNull())
    w = Window.partitionBy("point_name").orderBy("obs_date")
    whole = Window.partitionBy("point_name")
    ranked = named.select(
        "point_name",
        "obs_date",
        no_nan(F.col("cumulative_settlement")).alias("cum"),
        no_nan(F.col("settlement_rate")).alias("rate"),
        F.row_number().over(w).alias("_i"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    early = ranked.filter(F.col("_i") <= F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(early_share))))
    first_date = F.min("obs_date")
    last_date = F.max("obs_date")
    feats = early.groupBy("point_name").agg(
        F.count(F.lit(1)).cast("double").alias("early_readings"),
        F.max("cum").alias("early_max"),
        F.max_by("cum", "obs_date").alias("early_last"),
        F.avg("rate").alias("early_mean_rate"),
        F.max("rate").alias("early_max_rate"),
        F.datediff(last_date, first_date).cast("double").alias("early_days"),
        F.min_by("cum", "obs_date").alias("_first"),
    )
    feats = feats.withColumn(
        "early_slope",
        F.coalesce(F.try_divide(F.col("early_last") - F.col("_first"), F.col("early_days")), F.lit(0.0)),
    ).drop("_first")
    label = named.groupBy("point_name").agg(round2(F.max("cumulative_settlement")).alias("max_settlement"))
    out = feats.join(label, "point_name")
    return out.select(
        "point_name",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        "max_settlement",
        (F.coalesce(F.col("max_settlement"), F.lit(0.0)) >= F.lit(float(MEDIUM_GE_MM))).cast("double").alias("label"),
        F.when(F.pmod(F.xxhash64("point_name"), F.lit(5)) == 0, "holdout").otherwise("train").alias("split"),
    )


def learned_risk_scores(points: DataFrame, history: DataFrame, early_share: float = 0.5, threshold: float = 0.5, evaluate: bool = True) -> Scoring:
    """Fit on training points and score every stored point (unobserved points get no score).

    Output columns: point_name, split, risk_score (probability of raised risk),
    predicted_level ('raised' or 'low'), rule_level (the threshold rule).  With
    training points of one class only, every score is the share of raised ones.
    ``evaluate`` measures the model on the held-out points.
    """
    checkpoint_root(history.sparkSession)
    feats = point_features(history, early_share).checkpoint()
    train = feats.filter(F.col("split") == "train")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    auc = None
    if train.select("label").distinct().count() < 2:
        model = None
        scored = feats.withColumn("risk_score", train.select(F.avg("label")).scalar())
    else:
        model = pipeline.fit(train)
        scored = model.transform(feats).withColumn("risk_score", vector_to_array("probability")[1])
        holdout = model.transform(feats.filter(F.col("split") == "holdout"))
        if evaluate and holdout.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(holdout)
    scores = points.select("point_name").join(scored.select("point_name", "split", "risk_score", "max_settlement"), "point_name", "left")
    scores = scores.select(
        "point_name",
        "split",
        "risk_score",
        F.when(F.col("risk_score").isNull(), None)
        .when(F.col("risk_score") >= F.lit(threshold), "raised")
        .otherwise("low")
        .alias("predicted_level"),
        risk_level_column(F.col("max_settlement")).alias("rule_level"),
    )
    return Scoring(scores, model, auc)
