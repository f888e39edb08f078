"""Classifier that predicts which healthy units will have a defect at their next reading."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import seconds_to_days, start_of_day, seconds_between
from heatgrade.operators.defects import UNIT_KEY
from heatgrade.operators.ordering import (
    MergeableAggregate,
    highest,
    total,
    with_running_aggregates,
)
from heatgrade.operators.readings import (
    get_active_inspections,
    get_active_steps,
    with_temperature_limits,
)
from heatgrade.parameters import job
from heatgrade.plans.models.classifier import Classifier
from heatgrade.plans.models.features import (
    HEALTHY_RISE_RATIO,
    quantize,
    piecewise_linear_features,
    with_rise_ratios,
)
from heatgrade.plans.models.metrics import area_under_roc, report_metrics
from heatgrade.sources.editions import drafting
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

READING_ORDER = ("started_at", "step_id")

# Assumed days from the cutoff to a unit's next reading, whose date is unknown at scoring time.
DAYS_TO_NEXT_VISIT = 21


@job
def next_visit_defect_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date,
    output_dir: str,
) -> DataFrame:
    """Predict next-reading defect risk for units whose last reading before `cutoff` was healthy.

    Training and features use only readings before `cutoff`. Later readings supply `outcome`,
    which is null for a unit with no later reading. Publishes `model`, `scores` and `metrics`
    together, and returns the scores.
    """
    tables = Tables(spark, data_dir)
    readings_df = materialize(_get_unit_readings(tables))
    is_before_cutoff = F.col("started_at") < start_of_day(cutoff)
    history_df = readings_df.filter(is_before_cutoff)
    history_aggs = _unit_history_aggregates()

    # Each reading supplies the label of one example; features come from the unit's prior readings.
    training_df = with_running_aggregates(
        history_df, UNIT_KEY, READING_ORDER, **history_aggs
    ).filter("NOT last.has_defect")
    cutoff_snapshot_df = (
        history_df.groupBy(*UNIT_KEY)
        .agg(
            *(
                agg.aggregate(agg.value).alias(name)
                for name, agg in history_aggs.items()
            )
        )
        .filter("NOT last.has_defect")
        .withColumn("wait", _days_since_last(start_of_day(cutoff)) + DAYS_TO_NEXT_VISIT)
    )
    outcomes_df = (
        readings_df.filter(~is_before_cutoff)
        .groupBy(*UNIT_KEY)
        .agg(F.min_by("has_defect", F.struct(*READING_ORDER)).alias("outcome"))
    )
    with drafting(spark, output_dir) as draft:
        classifier = Classifier(_build_features(), draft.new_folder("model"))
        classifier.train(
            training_df.withColumn("wait", _days_since_last("started_at")), "has_defect"
        )
        predictions_df = (
            classifier.score(cutoff_snapshot_df, "risk")
            .join(outcomes_df, list(UNIT_KEY), "left")
            .selectExpr(*UNIT_KEY, "last.step_id AS last_step_id", "outcome", "risk")
        )
        scores_df = draft.replace("scores", predictions_df)
        report_metrics(area_under_roc(scores_df, "outcome", "risk"), draft)
    return scores_df


def _get_unit_readings(tables: Tables) -> DataFrame:
    """Return readings with a timestamp and unit key, pruning unused columns before the join."""
    steps_df = with_rise_ratios(
        with_temperature_limits(
            get_active_steps(tables["inspection_step"]), tables, "left"
        )
    )
    inspections_df = get_active_inspections(tables["inspection"]).select(
        "inspection_id", "equipment_id"
    )
    return (
        steps_df.selectExpr(
            "inspection_id",
            "unit_name",
            *READING_ORDER,
            "defect_id IS NOT NULL AS has_defect",
            "full_load_share AS heat",
            "is_attention_required",
        )
        .join(inspections_df, "inspection_id")
        .filter(all_not_null(*UNIT_KEY, "started_at"))
        .drop("inspection_id")
    )


def _unit_history_aggregates() -> dict[str, MergeableAggregate]:
    """Return the aggregates that summarise a unit's reading history, keyed by output column."""
    return {
        "last": highest(
            F.struct(*READING_ORDER, "has_defect", "heat", "is_attention_required")
        ),
        "defect_readings": total(F.col("has_defect").cast("int")),
        "heat_readings": total(all_not_null("heat").cast("int")),
        "heat_sum": total("heat"),
    }


def _days_since_last(timestamp: str | Column) -> Column:
    return seconds_to_days(seconds_between("last.started_at", timestamp))


def _build_features() -> dict[str, Column]:
    last_rise_ratio = F.coalesce("last.heat", F.lit(HEALTHY_RISE_RATIO))
    mean_rise_ratio = F.coalesce(
        F.try_divide("heat_sum", "heat_readings"), F.lit(HEALTHY_RISE_RATIO)
    )
    return {
        **piecewise_linear_features(
            "last_heat", last_rise_ratio, 0.0, 0.25, 0.45, 0.7, 1.2
        ),
        "mean_heat": quantize(mean_rise_ratio, 0.125, 1.0),
        "last_marked": F.col("last.is_attention_required"),
        "had_defect": F.col("defect_readings") > 0,
        "log_wait": quantize(F.log1p("wait"), 0.25, 6.0),
    }
