"""Classifier that predicts whether inspectors flag a reading as requiring attention."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.grading import CRITICAL, EMERGENCY
from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import start_of_day
from heatgrade.operators.readings import get_graded_steps
from heatgrade.parameters import job
from heatgrade.plans.models.classifier import Classifier
from heatgrade.plans.models.features import (
    quantize,
    piecewise_linear_features,
    with_rise_ratios,
)
from heatgrade.plans.models.metrics import area_under_roc, report_metrics
from heatgrade.sources.editions import drafting
from heatgrade.sources.tables import Tables

LABEL = "is_attention_required"


@job
def attention_flag_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date,
    output_dir: str,
) -> DataFrame:
    """Predict the attention flag for readings from `cutoff` on and for earlier unlabelled ones.

    Trains on the labelled readings before `cutoff`, using only temperatures, currents, stickers
    and limits. Publishes `model`, `scores` and `metrics` together, and returns the scores.
    """
    steps_df = with_rise_ratios(
        get_graded_steps(Tables(spark, data_dir)).filter(all_not_null("started_at"))
    )
    is_training_row = (F.col("started_at") < start_of_day(cutoff)) & all_not_null(LABEL)
    with drafting(spark, output_dir) as draft:
        classifier = Classifier(_build_features(), draft.new_folder("model"))
        classifier.train(steps_df.filter(is_training_row), LABEL)
        predictions_df = classifier.score(steps_df.filter(~is_training_row), "score")
        scores_df = draft.replace(
            "scores", predictions_df.select("step_id", LABEL, "score")
        )
        report_metrics(area_under_roc(scores_df, LABEL, "score"), draft)
    return scores_df


def _build_features() -> dict[str, Column]:
    return {
        **piecewise_linear_features("seen", F.col("seen_share"), 0.0, 0.3, 0.7, 1.5),
        **piecewise_linear_features(
            "full_load", F.col("full_load_share"), 0.0, 0.5, 1.0, 1.5, 3.0
        ),
        "no_rise": F.isnull("seen_share"),
        "lead_over_like_unit": quantize(
            F.expr("t_observed - t_similar_unit"), 10.0, 50.0
        ),
        "camera_critical": F.col("criticality_load_numeric") == CRITICAL,
        "camera_emergency": F.col("criticality_load_numeric") == EMERGENCY,
        "camera_sees_unit": F.col("is_test_ready"),
        "sticker_has_number": all_not_null("t_sticker_min"),
        "sticker_share": quantize(F.try_divide("t_sticker_min", "t_max"), 0.25, 1.5),
        "sticker_alarm": F.col("criticality_sticker_numeric") == EMERGENCY,
    }
