"""Comparisons of readings over time, between phases and between measurement methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.grading import EMERGENCY
from heatgrade.functions.load import load_band, rise
from heatgrade.functions.predicates import all_not_null
from heatgrade.operators.defects import UNIT_KEY
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import as_of_join_max
from heatgrade.operators.readings import (
    findings,
    get_graded_steps,
    inspected_steps,
    get_active_inspections,
    get_active_steps,
)
from heatgrade.parameters import job
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


@job
def previous_unit_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each finding to its unit's previous camera reading, with or without a defect."""
    tables = Tables(spark, data_dir)
    reading_cols = ["step_id", *UNIT_KEY, "started_at", "t_observed"]
    findings_df = materialize(findings(tables).select(*reading_cols))
    measured_df = (
        inspected_steps(tables).filter(all_not_null("t_observed")).select(*reading_cols)
    )
    history_df = attach(
        measured_df, findings_df.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_semi"
    ).withColumn("previous", F.struct("started_at", "step_id", "t_observed"))
    joined_df = as_of_join_max(
        findings_df,
        history_df,
        UNIT_KEY,
        at="started_at",
        value="previous",
        inclusive=False,
    )
    return joined_df.selectExpr(
        "step_id",
        "previous.step_id AS previous_step_id",
        "previous.started_at AS previous_at",
        "previous.t_observed AS previous_t_observed",
        "t_observed - previous.t_observed AS t_change",
    )


@job
def phase_imbalance(
    spark: SparkSession, data_dir: str, *, max_spread: int = 10
) -> DataFrame:
    """Find inspections where units of one contact type differ by more than `max_spread` degrees.

    A temperature of 0 is treated as missing.
    """
    tables = Tables(spark, data_dir)
    hottest_reading = F.min(
        F.struct(-F.col("t_observed"), "step_id", "unit_name", "defect_id")
    )
    return (
        get_active_steps(tables["inspection_step"])
        .filter(all_not_null("defect_type_id") & (F.col("t_observed") != 0))
        .groupBy("inspection_id", "defect_type_id")
        .agg(
            F.count("*").alias("readings"),
            (F.max("t_observed") - F.min("t_observed")).alias("spread"),
            hottest_reading.alias("hottest"),
        )
        .filter(F.col("spread") > max_spread)
        .join(get_active_inspections(tables["inspection"]), "inspection_id")
        .selectExpr(
            "inspection_id",
            "defect_type_id",
            "equipment_id",
            "readings",
            "spread",
            "hottest.step_id AS hottest_step_id",
            "hottest.unit_name AS hottest_unit",
            "hottest.defect_id IS NOT NULL AS has_defect",
        )
    )


@job
def sticker_camera_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sticker and camera alarms, with agreement rates, per sticker and load band."""
    sticker_alarm = F.col("criticality_sticker_numeric") <= EMERGENCY
    camera_alarm = F.col("criticality_load_numeric") <= EMERGENCY
    return (
        get_graded_steps(Tables(spark, data_dir))
        .filter(all_not_null("t_sticker_min", "t_observed", "t_environment"))
        .groupBy("sticker_name", "load_factor_range")
        .agg(
            F.count_if(sticker_alarm & camera_alarm).alias("both_alarm"),
            F.count_if(sticker_alarm & ~camera_alarm).alias("sticker_only"),
            F.count_if(~sticker_alarm & camera_alarm).alias("camera_only"),
            F.count_if(~sticker_alarm & ~camera_alarm).alias("neither"),
            (F.count_if(sticker_alarm == camera_alarm) / F.count("*")).alias(
                "agreement"
            ),
        )
    )


@job
def approx_rise_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 rises per contact type and load band, to validate the limits."""
    quantiles = F.percentile_approx(
        rise().cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        get_active_steps(Tables(spark, data_dir)["inspection_step"])
        .filter(all_not_null("defect_type_id", "t_observed", "t_environment"))
        .groupBy("defect_type_id", load_band().alias("load_factor_range"))
        .agg(F.count("*").alias("readings"), quantiles.alias("quantiles"))
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )
