"""Logistic regression and area under the ROC curve."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.ml.features import feature_stages, fitted_layout


def fit_logistic(
    df: DataFrame,
    max_iter: int = 10,
    reg: float = 0.3,
    elastic_net: float = 0.8,
    **params,
) -> LogisticRegressionModel:
    """Fit a binary logistic regression on ``label`` and ``features``.

    The defaults are those of the standard sex model: an elastic-net penalty of 0.3
    with 80% L1 share and at most ten iterations; MLlib adds an intercept
    and standardises features.
    """
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net,
        **params,
    )
    return lr.fit(df)


def area_under_roc(model, df: DataFrame) -> float:
    """Exact area under the ROC curve of ``model`` on ``df``.

    Scores are not binned (the training summary bins them once there are
    many distinct scores); tied scores count one half.
    """
    scored = model.transform(df).select(vector_to_array("probability")[1].alias("score"), "label")
    return rank_auc(scored, "score", "label")


def rank_auc(scored: DataFrame, score: str = "score", label: str = "label") -> float:
    """Share of (positive, negative) pairs whose positive scores higher,
    ties counting one half, computed with MLlib's unbinned evaluator."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double")))


def rank_auc_grouped(groups: DataFrame, score: str, positives: str, negatives: str) -> DataFrame:
    """Exact rank AUC from rows already grouped by score.

    ``groups`` holds one row per group with its score and its positive and
    negative counts (for instance one per category of a saturated model).
    Returns one row: area_under_roc (null when one class is missing),
    positive_rows, negative_rows. The
    input has one row per distinct score group, so it is small.
    """
    by_score = groups.groupBy(score).agg(F.sum(positives).alias("p"), F.sum(negatives).alias("n"))
    below = F.coalesce(
        F.sum("n").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    pairs = by_score.withColumn("below", below)
    return pairs.agg(
        F.try_divide(
            F.sum(F.col("p").cast("double") * (F.col("below").cast("double") + F.col("n").cast("double") / 2)),
            F.sum("p").cast("double") * F.sum("n").cast("double"),
        ).alias("area_under_roc"),
        F.sum("p").cast("bigint").alias("positive_rows"),
        F.sum("n").cast("bigint").alias("negative_rows"),
    )


def _label_counts(frame: DataFrame) -> dict:
    row = frame.agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives")).first()
    positives = int(row["positives"] or 0)
    return {"training_rows": row["rows"], "positive_rows": positives, "negative_rows": row["rows"] - positives}


def fit_classifier(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    **params,
) -> tuple[PipelineModel, dict]:
    """From a raw table to a fitted feature pipeline plus logistic regression
    and its training metrics, as Python values.

    Returns the fitted pipeline (indexers, encoder, assembler, classifier)
    and a dict with positive_class, training_rows, positive_rows,
    negative_rows, feature_width, area_under_roc, nonzero_coefficients and
    intercept. ``coefficient_table`` lists the coefficients.
    """
    stages = feature_stages(categorical, numeric, label)
    features = Pipeline(stages=stages).fit(df)
    frame = features.transform(df).select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_logistic(frame, **params)
        label_model = features.stages[2]
        metrics = {
            "positive_class": label_model.labels[1] if len(label_model.labels) > 1 else None,
            **_label_counts(frame),
            "feature_width": model.numFeatures,
            "area_under_roc": area_under_roc(model, frame),
            "nonzero_coefficients": int(model.coefficients.numNonzeros()),
            "intercept": float(model.intercept),
        }
    finally:
        frame.unpersist()
    return PipelineModel(stages=[*features.stages, model]), metrics


def coefficient_table(model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str]) -> pa.Table:
    """The coefficient of each position of the feature vector: position,
    source_column, category, coefficient."""
    layout = fitted_layout(model.stages[0], categorical, numeric)
    position, column, category = zip(*layout, strict=True)
    return pa.table(
        {
            "position": pa.array(position, pa.int32()),
            "source_column": pa.array(column, pa.string()),
            "category": pa.array(category, pa.string()),
            "coefficient": pa.array(model.stages[-1].coefficients.toArray()[list(position)]),
        }
    )


# Scalar training metrics in the order ``train_classifier`` reports them.
METRICS_SCHEMA = (
    "positive_class string, training_rows bigint, positive_rows bigint, negative_rows bigint, "
    "feature_width int, area_under_roc double, nonzero_coefficients int, intercept double"
)


def train_classifier(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str,
    **params,
) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature pipeline and logistic regression on ``df``; return the
    fitted pipeline and one row of training metrics (``METRICS_SCHEMA``).

    ``params`` go to ``fit_logistic`` (max_iter, reg, elastic_net, ...).
    """
    model, m = fit_classifier(df, categorical, numeric, label, **params)
    names = [field.split()[0] for field in METRICS_SCHEMA.split(", ")]
    row = tuple(m[n] for n in names)
    return model, df.sparkSession.createDataFrame([row], METRICS_SCHEMA)
