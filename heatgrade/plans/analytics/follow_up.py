"""Defect follow-up analytics: repair verification and skipped checks of open defects."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions import load
from heatgrade.functions.grading import DEVELOPING
from heatgrade.functions.predicates import (
    RESOLVED,
    all_not_null,
    is_completed,
    is_not_deleted,
)
from heatgrade.functions.times import seconds_to_days, start_of_day, seconds_between
from heatgrade.operators.defects import UNIT_KEY
from heatgrade.operators.joins import attach, union_all
from heatgrade.operators.ordering import as_of_join, highest, lowest, total
from heatgrade.operators.readings import get_graded_steps, get_active_inspections
from heatgrade.parameters import job
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables


@job
def repair_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each repair against the first subsequent camera reading of the same unit.

    The outcome is `STILL_HOT` if that reading's camera grade is severe, `INCONCLUSIVE` if the
    load was too low to tell, `CONFIRMED` otherwise, and `UNCHECKED` if there is no such reading.
    """
    tables = Tables(spark, data_dir)
    repairs = (
        tables["equipment_defect"]
        .filter(
            is_not_deleted()
            & (F.col("status") == RESOLVED)
            & all_not_null("resolved_at")
        )
        .selectExpr("id AS defect_id", *UNIT_KEY, "resolved_at AS at")
    )
    reading_struct = F.struct(
        "started_at", "step_id", "criticality_load_numeric", "load_factor_range"
    )
    readings = (
        get_graded_steps(tables)
        .filter(all_not_null("t_observed", "t_environment"))
        .withColumns({"at": F.col("started_at"), "seen": reading_struct})
        .join(get_active_inspections(tables["inspection"]), "inspection_id")
        .join(repairs, list(UNIT_KEY), "left_semi")
    )
    repairs_with_checks = as_of_join(
        repairs,
        readings,
        UNIT_KEY,
        at="at",
        inclusive=True,
        looking_ahead=True,
        check=lowest("seen"),
    )
    grade = F.col("check.criticality_load_numeric")
    outcome = (
        F.when(grade.isNull(), "UNCHECKED")
        .when(grade != DEVELOPING, "STILL_HOT")
        .when(F.col("check.load_factor_range") == load.LOW, "INCONCLUSIVE")
        .otherwise("CONFIRMED")
    )
    return repairs_with_checks.select(
        "defect_id",
        "equipment_id",
        F.col("check.step_id").alias("check_step_id"),
        seconds_to_days(seconds_between("at", "check.started_at")).alias(
            "days_to_check"
        ),
        grade.alias("camera_grade"),
        outcome.alias("outcome"),
    )


@job
def skipped_defect_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find defects that were skipped, while open, by completed inspections of their equipment.

    An inspection checks a defect if one of its steps references the defect or its unit. To avoid
    joining each defect to every inspection, the number of inspections between two timestamps is
    computed as the difference of two running counts.
    """
    tables = Tables(spark, data_dir)
    just_before_repair = F.col("resolved_at") - F.expr("INTERVAL 1 MICROSECOND")
    defects = (
        tables["equipment_defect"]
        .filter(is_not_deleted() & all_not_null("equipment_id"))
        .withColumn(
            "due_through", F.coalesce(just_before_repair, start_of_day(date.max))
        )
        .filter("detected_at < due_through")
        .selectExpr("id AS defect_id", *UNIT_KEY, "detected_at", "due_through")
    )
    inspections = tables["inspection"].filter(
        is_completed() & all_not_null("equipment_id", "started_at")
    )
    inspections = inspections.selectExpr(
        "id AS inspection_id", "equipment_id", "started_at AS at"
    )
    defects_with_checks = attach(
        defects,
        _count_checks(defects, inspections, tables["inspection_step"]),
        ["defect_id"],
    )

    running_counts = as_of_join(
        _explode_timestamps(
            defects_with_checks.fillna(0, ["checks"]),
            detection=F.col("detected_at"),
            last_check=F.coalesce("last_checked_at", "detected_at"),
            end=F.col("due_through"),
        ),
        inspections.groupBy("equipment_id", "at").count(),
        ["equipment_id"],
        at="at",
        inclusive=True,
        so_far=total("count"),
    )
    return (
        running_counts.groupBy("defect_id", "equipment_id")
        .agg(
            _count_increase_since("detection").alias("due_visits"),
            (_count_increase_since("detection") - F.max("checks")).alias(
                "skipped_visits"
            ),
            F.max("last_checked_at").alias("last_checked_at"),
            _count_increase_since("last_check").alias("skipped_since"),
        )
        .filter("skipped_visits > 0")
    )


def _count_checks(
    defects: DataFrame, inspections: DataFrame, steps: DataFrame
) -> DataFrame:
    """Return each defect's number of `checks` while it was open, and its `last_checked_at`."""
    readings = materialize(
        steps.filter(is_not_deleted())
        .select("inspection_id", "unit_name", "defect_id")
        .join(inspections.join(defects, "equipment_id", "left_semi"), "inspection_id")
    )
    inspected_units = (
        readings.filter(all_not_null("unit_name"))
        .select("inspection_id", *UNIT_KEY, "at")
        .distinct()
    )

    running_counts = as_of_join(
        _explode_timestamps(
            defects, detection=F.col("detected_at"), end=F.col("due_through")
        ),
        inspected_units.groupBy(*UNIT_KEY, "at").count(),
        UNIT_KEY,
        at="at",
        inclusive=True,
        so_far=total("count"),
        latest=highest("at"),
    )
    checks_by_unit = running_counts.groupBy("defect_id").agg(
        _count_increase_since("detection").alias("checks"),
        F.max(F.when(F.expr("latest > detected_at"), F.col("latest"))).alias("at"),
    )
    checks_by_id_only = (
        readings.filter(all_not_null("defect_id"))
        .select("inspection_id", "equipment_id", "defect_id", "at")
        .distinct()
        .join(defects, ["defect_id", "equipment_id"])
        .filter("at > detected_at AND at <= due_through")
        .join(readings, ["inspection_id", "unit_name"], "left_anti")
        .select("defect_id", F.lit(1).alias("checks"), "at")
    )
    return (
        union_all([checks_by_unit, checks_by_id_only])
        .groupBy("defect_id")
        .agg(F.sum("checks").alias("checks"), F.max("at").alias("last_checked_at"))
    )


def _explode_timestamps(defects: DataFrame, **timestamps: Column) -> DataFrame:
    """Return one row per defect and timestamp, with its label in `instant` and value in `at`."""
    structs = (
        F.struct(F.lit(label).alias("instant"), timestamp.alias("at"))
        for label, timestamp in timestamps.items()
    )
    return defects.select("*", F.inline(F.array(*structs)))


def _count_increase_since(start_label: str) -> Column:
    """Aggregate the increase in the running count `so_far` from `start_label` to `end`."""
    sign = F.when(F.col("instant") == "end", 1).when(
        F.col("instant") == start_label, -1
    )
    return F.sum(sign * F.col("so_far"))
