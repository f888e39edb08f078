"""Fleet-wide severity metrics and repair prioritisation for findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.grading import counts_by_grade, is_severe
from heatgrade.functions.predicates import DETECTED, all_not_null
from heatgrade.functions.times import month_of
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import top_n_per_group
from heatgrade.operators.readings import (
    findings,
    get_graded_findings,
    get_latest_step_per_defect,
    with_grades,
    with_rounded_excess,
)
from heatgrade.parameters import job
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables


@job
def fleet_severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by grade at fleet (0), plant (1), facility (2) and equipment class (3) level."""
    rollup_cols = ("plant_id", "facility_name", "is_panel")
    # Pre-aggregate per defect, because the rollup and its distinct counts multiply the rows.
    defect_counts_df = (
        get_graded_findings(Tables(spark, data_dir))
        .groupBy(*rollup_cols, "equipment_id", "defect_id")
        .agg(*counts_by_grade())
    )
    grade_cols = ("critical", "emergency", "developing")
    return (
        defect_counts_df.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
            *(F.sum(name).alias(name) for name in grade_cols),
            F.count_distinct("defect_id").alias("defects"),
            F.count_distinct("equipment_id").alias("equipment_count"),
        )
        .select("level", *rollup_cols, *grade_cols, "defects", "equipment_count")
    )


@job
def repair_priorities(
    spark: SparkSession, data_dir: str, *, per_plant: int = 20
) -> DataFrame:
    """Return each plant's highest-priority open severe defects, based on their latest reading.

    Defects are ranked by grade (most severe first), then by descending excess to three decimals.
    """
    open_findings_df = findings(Tables(spark, data_dir)).filter(
        F.col("defect_status") == DETECTED
    )
    severe_df = with_grades(get_latest_step_per_defect(open_findings_df)).filter(
        is_severe() & all_not_null("plant_id")
    )
    order_by = ["criticality_numeric", F.desc("rounded_excess"), "defect_id"]
    rounded_df = with_rounded_excess(severe_df, 3, halves_to_even=False)
    return top_n_per_group(
        rounded_df, ["plant_id"], order_by, per_plant, "priority"
    ).select(
        "plant_id",
        "priority",
        "defect_id",
        "step_id",
        "full_equipment_name",
        "unit_name",
        "criticality",
        "t_over_max_excess",
    )


@job
def monthly_defect_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plant's new, continuing and dropped severe defects month over month."""
    severe_df = get_graded_findings(Tables(spark, data_dir)).filter(
        is_severe() & all_not_null("plant_id", "inspected_at")
    )
    # Emit each finding twice: for its own month, and as the previous-month record of the next.
    monthly_presence_df = (
        severe_df.withColumn("months_ago", F.explode(F.lit([0, 1])))
        .withColumn("month", F.add_months(month_of("inspected_at"), "months_ago"))
        .groupBy("plant_id", "month", "defect_id")
        .agg(
            F.expr("any(months_ago = 0) AS now"),
            F.expr("any(months_ago = 1) AS before"),
        )
    )
    return monthly_presence_df.groupBy("plant_id", "month").agg(
        F.expr("count_if(NOT before) AS new_defects"),
        F.expr("count_if(now AND before) AS continuing"),
        F.expr("count_if(NOT now) AS dropped"),
    )


@job
def finding_review_sample(
    spark: SparkSession, data_dir: str, *, per_stratum: int = 25, draw: str = "review-1"
) -> DataFrame:
    """Sample findings for review, stratified by plant and grade, and add sampling weights.

    Selects the rows with the smallest SHA-256 digests of `<draw>:<step id>`, so an auditor can
    reproduce the sample with any tool. A different `draw` gives an independent sample.
    """
    stratum_cols = ["plant_id", "criticality"]
    population_df = materialize(
        get_graded_findings(Tables(spark, data_dir)).select("step_id", *stratum_cols)
    )
    stratum_sizes_df = population_df.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sample_hash = F.sha2(F.concat(F.lit(f"{draw}:"), "step_id"), 256)
    stratum_size = F.col("stratum_size")
    sample_df = top_n_per_group(
        population_df, stratum_cols, [sample_hash], per_stratum, "draw_no"
    )
    return attach(sample_df, stratum_sizes_df, stratum_cols).withColumn(
        "weight", stratum_size / F.least(stratum_size, F.lit(per_stratum))
    )
