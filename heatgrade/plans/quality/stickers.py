"""Reconciliation of installed sticker counts between the service act and the work record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import all_not_null, is_installation
from heatgrade.functions.times import day_of
from heatgrade.operators.equipment import get_all_equipment
from heatgrade.operators.joins import attach, union_all
from heatgrade.operators.readings import with_inspector
from heatgrade.operators.work import at_live_points
from heatgrade.parameters import job
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

METRIC_COLUMNS = ("billed", "recorded", "unlogged", "namesake", "elsewhere", "repeated")

_WORKDAY_KEY = ["plant_id", "inspector_id", "day"]


@job
def sticker_work_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stickers `billed` in the act and `recorded` in the work record by plant and month.

    The act bills stickers to the plant of their equipment. The work record credits each shift with
    every sticker installed on its start date, at any plant, by anyone with the same name as the
    shift lead. The difference breaks down as

        recorded = billed - unlogged + namesake + elsewhere + repeated

    where `unlogged` counts stickers whose installer led no shift at that plant that day, `namesake`
    those credited from another inspector with the same name, `elsewhere` those credited from
    another plant, and `repeated` those credited again to additional shifts on the same day.

    Shifts and stickers are aggregated before the join to avoid a many-to-many fan-out.
    """
    tables = Tables(spark, data_dir)
    installations = tables["sticker_installation"].filter(
        is_installation() & all_not_null("installed_at")
    )
    daily_stickers = (
        at_live_points(installations, get_all_equipment(tables), "plant_id")
        .groupBy("plant_id", "inspector_id", day_of("installed_at").alias("day"))
        .agg(F.zeroifnull(F.sum("count")).alias("stickers"))
    )
    daily_stickers = materialize(
        with_inspector(daily_stickers, tables).drop("position")
    )
    daily_shifts = (
        tables["work_log"]
        .groupBy("plant_id", "inspector_id", day_of("started_at").alias("day"))
        .agg(F.count("*").alias("shifts"))
    )

    def with_sticker_total(
        df: DataFrame, keys: list[str], output_col: str, how: str = "left"
    ) -> DataFrame:
        return attach(
            df,
            daily_stickers.groupBy(*keys).agg(F.sum("stickers").alias(output_col)),
            keys,
            how,
        )

    recorded = (
        with_inspector(daily_shifts, tables)
        .filter(all_not_null("full_name"))
        .transform(with_sticker_total, ["full_name", "day"], "of_name", "inner")
        .transform(with_sticker_total, ["inspector_id", "day"], "own")
        .transform(with_sticker_total, _WORKDAY_KEY, "own_here")
        .fillna(0, ["own", "own_here"])
        .selectExpr(
            *_WORKDAY_KEY,
            "shifts * of_name AS recorded",
            "-own_here AS unlogged",
            "shifts * (of_name - own) AS namesake",
            "shifts * (own - own_here) AS elsewhere",
            "(shifts - 1) * own_here AS repeated",
        )
    )
    billed = daily_stickers.selectExpr(
        *_WORKDAY_KEY, "stickers AS billed", "stickers AS unlogged"
    )
    return (
        union_all([billed, recorded])
        .join(tables.lookup("plant").selectExpr("id AS plant_id"), "plant_id")
        .groupBy("plant_id", F.trunc("day", "month").alias("month"))
        .agg(*(F.zeroifnull(F.sum(metric)).alias(metric) for metric in METRIC_COLUMNS))
    )
