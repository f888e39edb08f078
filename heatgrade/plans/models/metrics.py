"""Model evaluation metrics and reporting."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrade.operators.ordering import total, with_running_aggregates
from heatgrade.sources.editions import Draft

_log = logging.getLogger(__name__)


def area_under_roc(scores_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the positive and negative label counts and the ROC AUC.

    Tied scores count as half. The AUC is null if either class is absent.
    """
    counts_df = scores_df.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    cumulative_df = with_running_aggregates(
        counts_df, [], [score_col], negatives_below=total("negatives")
    )
    return cumulative_df.withColumn(
        "beaten", F.expr("negatives_below + negatives / 2")
    ).selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        "try_divide(try_divide(sum(positives * beaten), sum(positives)), sum(negatives))"
        " AS area_under_roc",
    )


def report_metrics(metrics_df: DataFrame, draft: Draft) -> None:
    """Write a single-row DataFrame as the `metrics` table alongside the model, and log it."""
    stored_df = draft.replace("metrics", metrics_df)
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "metrics of the model of edition %d: %s",
            draft.number,
            stored_df.first().asDict(),
        )
