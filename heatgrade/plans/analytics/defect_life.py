"""Defect lifecycle analytics: grade transitions, recurrence, backlog and time to repair."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrade.functions.names import equipment_class
from heatgrade.functions.predicates import all_not_null, is_not_deleted
from heatgrade.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    seconds_to_days,
    start_of_day,
    seconds_between,
)
from heatgrade.operators.defects import UNIT_KEY
from heatgrade.operators.equipment import get_all_equipment, with_plant
from heatgrade.operators.ordering import (
    highest,
    as_of_join_max,
    with_running_aggregates,
)
from heatgrade.operators.quantiles import exact_quantiles
from heatgrade.operators.readings import get_graded_findings
from heatgrade.parameters import job
from heatgrade.period import Period
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables


@job
def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grade transitions between consecutive readings of a defect, per defect type."""
    observations = (
        get_graded_findings(Tables(spark, data_dir))
        .filter(all_not_null("started_at"))
        .select(
            "defect_id",
            "started_at",
            "step_id",
            "defect_type_id",
            "criticality_numeric",
        )
    )
    order_cols = ["started_at", "step_id"]
    previous_reading = highest(F.struct(*order_cols, "criticality_numeric"))
    from_grade_window = Window.partitionBy("defect_type_id", "from_grade")
    return (
        with_running_aggregates(
            observations, ["defect_id"], order_cols, previous=previous_reading
        )
        .filter(all_not_null("previous"))
        .groupBy(
            "defect_type_id",
            F.col("previous.criticality_numeric").alias("from_grade"),
            F.col("criticality_numeric").alias("to_grade"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(
                seconds_to_days(seconds_between("previous.started_at", "started_at"))
            ).alias("mean_days"),
        )
        .withColumn(
            "share", F.col("transitions") / F.sum("transitions").over(from_grade_window)
        )
    )


@job
def recurring_defects(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Find defects detected at most `within_days` after the previous repair on the same unit."""
    defects = Tables(spark, data_dir)["equipment_defect"].filter(
        is_not_deleted() & all_not_null(*UNIT_KEY, "detected_at")
    )
    detections = defects.selectExpr("id AS defect_id", *UNIT_KEY, "detected_at AS at")
    # A repair takes effect strictly after its defect's detection, so a defect cannot match itself.
    repairs = defects.filter(all_not_null("resolved_at")).selectExpr(
        *UNIT_KEY,
        "greatest(resolved_at, detected_at + INTERVAL 1 MICROSECOND) AS at",
        "struct(resolved_at, id) AS repair",
    )
    gap_seconds = seconds_between("repair.resolved_at", "at")
    return (
        as_of_join_max(
            detections, repairs, UNIT_KEY, at="at", value="repair", inclusive=True
        )
        .filter(gap_seconds <= within_days * SECONDS_PER_DAY)
        .select(
            "defect_id",
            *UNIT_KEY,
            F.col("repair.id").alias("previous_defect_id"),
            seconds_to_days(gap_seconds).alias("gap_days"),
        )
    )


@job
def open_defect_backlog(
    spark: SparkSession, data_dir: str, *, period: Period
) -> DataFrame:
    """Count the defects opened, closed and still open per plant for each day of the period.

    Counts are based on timestamps, not status. A defect resolved before it was detected counts as
    closed on the day it opened.
    """
    tables = Tables(spark, data_dir)
    detected_defects = tables["equipment_defect"].filter(
        is_not_deleted() & all_not_null("detected_at")
    )
    defects = with_plant(detected_defects, tables)
    opened_date = day_of("detected_at")
    closed_date = F.when(
        all_not_null("resolved_at"), F.greatest(opened_date, day_of("resolved_at"))
    )
    daily_counts = materialize(
        defects.select(
            "plant_id", opened_date.alias("opened"), closed_date.alias("closed")
        )
        .unpivot("plant_id", ["opened", "closed"], "event", "day")
        .groupBy("plant_id", "day")
        .agg(
            *(
                F.count_if(F.col("event") == name).alias(name)
                for name in ("opened", "closed")
            )
        )
    )
    date_spine = (
        daily_counts.select("plant_id")
        .distinct()
        .withColumn("day", F.explode(period.days()))
    )
    cumulative_window = Window.partitionBy("plant_id").orderBy("day")
    return (
        daily_counts.filter(all_not_null("day"))
        .join(date_spine, ["plant_id", "day"], "full")
        .fillna(0, ["opened", "closed"])
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
        )
        .filter(F.col("day").between(period.first_day, period.last_day))
    )


@job
def repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to repair per plant and equipment class (motors or switchgear)."""
    tables = Tables(spark, data_dir)
    equipment = get_all_equipment(tables).select(
        "equipment_id", "plant_id", equipment_class().alias("is_panel")
    )
    repairs = (
        tables["equipment_defect"]
        .filter(is_not_deleted() & (F.col("resolved_at") >= F.col("detected_at")))
        .withColumn(
            "days", seconds_to_days(seconds_between("detected_at", "resolved_at"))
        )
        .join(equipment, "equipment_id")
    )
    group_cols = ["plant_id", "is_panel"]
    return exact_quantiles(
        repairs, group_cols, "days", median_days=0.5, p90_days=0.9
    ).selectExpr(
        *group_cols, "size AS repairs", "mean AS mean_days", "median_days", "p90_days"
    )


@job
def defect_survival(spark: SparkSession, data_dir: str, *, as_of: date) -> DataFrame:
    """Estimate the fraction of each plant's defects still unrepaired, by age in whole days.

    Uses the Kaplan-Meier estimator. Defects still open at 00:00 on `as_of` are right-censored at
    that time.
    """
    tables = Tables(spark, data_dir)
    cutoff = start_of_day(as_of)
    defects = (
        tables["equipment_defect"]
        .filter(is_not_deleted() & (F.col("detected_at") < cutoff))
        .filter("resolved_at IS NULL OR resolved_at >= detected_at")
    )
    observed_seconds = F.floor(
        seconds_between("detected_at", F.least("resolved_at", cutoff))
    )
    survival_window = Window.partitionBy("plant_id").orderBy("age_days")
    at_risk_window = Window.partitionBy("plant_id").orderBy(F.desc("age_days"))
    return (
        with_plant(defects, tables)
        .groupBy(
            "plant_id",
            F.floor(seconds_to_days(observed_seconds)).cast("int").alias("age_days"),
        )
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("resolved_at") < cutoff).alias("repaired"),
        )
        .select(
            "plant_id",
            "age_days",
            F.sum("leaving").over(at_risk_window).alias("at_risk"),
            "repaired",
        )
        .filter("repaired > 0")
        .withColumn(
            "still_open",
            F.product(F.expr("1 - repaired / at_risk")).over(survival_window),
        )
    )
