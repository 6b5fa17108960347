"""Training, persistence, scoring and evaluation of logistic regression models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.frames import union_all
from visitflow.sinks.stored_table import StoredTable
from visitflow.workspace import materialize

log = logging.getLogger(__name__)

_SCORE_BINS = 10_000


def train_and_save_model(
    examples: DataFrame,
    neutral_example: DataFrame,
    encoder: Transformer,
    label_col: str,
    path: str,
) -> None:
    """Fit a classifier for the boolean ``label_col`` and save it to a new ``<path>/model``.

    ``encoder`` transforms the other columns into ``features``. Duplicate examples are collapsed
    into weighted rows first, so each optimizer iteration scans far fewer rows. ``neutral_example``
    is a single uninformative row, added once per class as a prior so that fitting succeeds and
    predictions stay conservative even with little or no training data.
    """
    prior = neutral_example.withColumn(label_col, F.explode(F.lit([False, True])))
    weighted = union_all([examples, prior]).groupBy(*examples.columns).count()
    training = materialize(
        weighted.withColumn("label", F.col(label_col).cast("double"))
    )
    regression = LogisticRegression(
        weightCol="count", probabilityCol="chances", regParam=1e-3, maxIter=30, tol=1e-4
    )
    PipelineModel([encoder, regression.fit(encoder.transform(training))]).save(
        f"{path}/model"
    )


def score(df: DataFrame, path: str, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and the ``probability`` predicted by the model saved under ``path``."""
    scored = PipelineModel.load(f"{path}/model").transform(df)
    return scored.select(*keep_cols, vector_to_array("chances")[1].alias("probability"))


def evaluate_predictions(scored: DataFrame, label_col: str) -> DataFrame:
    """Summarize labelled predictions in one row: count, positive rate, mean score and ROC AUC.

    AUC is computed from a fixed-size histogram to avoid sorting the predictions.
    """
    histogram = (
        scored.dropna(subset=label_col)
        .withColumns(
            {
                "label": F.lit(label_col),
                "bin": F.floor(F.col("probability") * _SCORE_BINS),
            }
        )
        .groupBy("label", "bin")
        .agg(
            F.count_if(label_col).cast("double").alias("positives"),
            F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
            F.sum("probability").alias("predicted"),
        )
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy("label").orderBy("bin")
    )
    example_count = F.sum("positives") + F.sum("negatives")
    u_statistic = F.sum(F.col("positives") * F.col("outranked"))
    return histogram.withColumn(
        "outranked", cumulative_negatives - F.col("negatives") / 2
    ).agg(
        F.zeroifnull(example_count).cast("bigint").alias("examples"),
        F.try_divide(F.sum("positives"), example_count).alias("true_share"),
        F.try_divide(F.sum("predicted"), example_count).alias("mean_probability"),
        F.try_divide(u_statistic, F.sum("positives") * F.sum("negatives")).alias(
            "area_under_roc"
        ),
    )


def report_metrics(metrics: DataFrame, path: str) -> None:
    """Write a small DataFrame of holdout metrics to ``<path>/quality`` and log each row."""
    table = StoredTable(metrics.sparkSession, f"{path}/quality")
    table.replace(metrics)
    for row in table.read().collect():
        log.info("held-out quality: %s", row.asDict())
