"""What-if regrading of historical findings with different limits or imputed values."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import day_of
from heatgrade.operators.equipment import get_all_equipment
from heatgrade.operators.joins import attach
from heatgrade.operators.quantiles import exact_quantiles
from heatgrade.operators.readings import (
    findings,
    get_active_inspections,
    get_active_steps,
    with_grades,
)
from heatgrade.parameters import job
from heatgrade.sources.schemas import MEASUREMENT_TYPE
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables


@job
def limit_change_impact(
    spark: SparkSession, data_dir: str, *, lower_by: float = 5
) -> DataFrame:
    """Return findings whose grade changes when both limits of every type drop by `lower_by`."""
    limit_reduction = F.lit(Decimal(str(lower_by))).cast(MEASUREMENT_TYPE)
    return (
        findings(Tables(spark, data_dir))
        .transform(_with_prefixed_grade, "old")
        .withColumns(
            {limit: F.col(limit) - limit_reduction for limit in ("t_max", "t_excess")}
        )
        .transform(_with_prefixed_grade, "new")
        .filter("new_grade != old_grade")
        .select(
            "step_id",
            "plant_id",
            "defect_type_id",
            "old_grade",
            "new_grade",
            "old_excess",
            "new_excess",
        )
    )


@job
def ambient_fill_regrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrade findings with a missing ambient temperature, whose severity may be understated.

    The missing value is imputed with the lower median of the ambient temperatures recorded in the
    same facility on the same day; `donors` is the number of those readings.
    """
    tables = Tables(spark, data_dir)
    group_keys = ["facility_id", "day"]
    missing_ambient_df = materialize(
        findings(tables)
        .filter(all_not_null("t_observed") & F.isnull("t_environment"))
        .withColumn("day", day_of("started_at"))
    )
    equipment_df = get_all_equipment(tables).select("equipment_id", "facility_id")
    inspections_df = get_active_inspections(tables["inspection"]).join(
        equipment_df, "equipment_id"
    )
    # Ambient temperature barely varies within an inspection, so pre-aggregating shrinks the join.
    donors_df = (
        get_active_steps(tables["inspection_step"])
        .groupBy("inspection_id", day_of("started_at").alias("day"), "t_environment")
        .agg(F.count("*").alias("steps"))
        .join(inspections_df, "inspection_id")
        .join(
            missing_ambient_df.select(*group_keys).distinct(), group_keys, "left_semi"
        )
    )
    medians_df = exact_quantiles(
        donors_df,
        group_keys,
        "t_environment",
        weight="steps",
        interpolate=False,
        filled_ambient=0.5,
    )
    return (
        attach(missing_ambient_df, medians_df, group_keys)
        .transform(_with_prefixed_grade, "old")
        .withColumns(
            {"t_environment": F.col("filled_ambient"), "donors": F.zeroifnull("size")}
        )
        .transform(_with_prefixed_grade, "new")
        .select("step_id", "donors", "filled_ambient", "old_grade", "new_grade")
    )


def _with_prefixed_grade(readings: DataFrame, prefix: str) -> DataFrame:
    """Add `<prefix>_grade` and `<prefix>_excess`, computed from the current column values."""
    return with_grades(readings).select(
        *readings.columns,
        F.col("criticality_numeric").alias(f"{prefix}_grade"),
        F.col("t_over_max_excess").alias(f"{prefix}_excess"),
    )
