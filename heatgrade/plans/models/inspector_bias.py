"""Estimation of each inspector's measurement bias, controlling for the equipment inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.load import rise
from heatgrade.functions.predicates import all_not_null
from heatgrade.operators.joins import attach
from heatgrade.operators.readings import get_active_inspections, get_active_steps
from heatgrade.parameters import job
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

# Rises outside these bounds indicate data entry errors or unregistered defects, not miscalibration.
LOWEST_RISE, HIGHEST_RISE = -20, 100

# Each estimate is shrunk towards 0 by adding this many pseudo-observations with zero offset.
PRIOR_READINGS = 5

ITERATIONS_PER_CHECKPOINT = 2


@job
def inspector_reading_bias(
    spark: SparkSession, data_dir: str, *, sweeps: int = 10
) -> DataFrame:
    """Estimate each inspector's measurement bias in degrees, to detect miscalibrated cameras.

    The rise of a healthy unit is modelled as global mean + equipment effect + inspector bias.
    Each of the `sweeps` backfitting iterations updates the equipment effects, then the biases.
    """
    pair_totals_df = _aggregate_by_inspector_and_equipment(Tables(spark, data_dir))
    global_mean = (
        pair_totals_df.agg(F.sum("rise") / F.sum("readings")).first()[0] or 0.0
    )
    pair_totals_df = pair_totals_df.withColumn(
        "surplus", F.col("rise") - F.col("readings") * global_mean
    )
    biases_df = pair_totals_df.groupBy("inspector_id").agg(
        F.sum("readings").alias("n"), F.lit(0.0).alias("effect")
    )
    for iteration in range(1, sweeps + 1):
        equipment_effects_df = _estimate_effects(
            pair_totals_df, "equipment_id", biases_df, "inspector_id"
        )
        biases_df = _estimate_effects(
            pair_totals_df, "inspector_id", equipment_effects_df, "equipment_id"
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            biases_df = materialize(biases_df)
    return biases_df.selectExpr("inspector_id", "n AS readings", "effect AS bias")


def _aggregate_by_inspector_and_equipment(tables: Tables) -> DataFrame:
    """Return the reading count and total rise for each inspector and equipment pair.

    These are sufficient statistics for the model, so the iterations never rescan the steps.
    """
    inspections_df = get_active_inspections(tables["inspection"]).filter(
        all_not_null("inspector_id", "equipment_id")
    )
    return materialize(
        get_active_steps(tables["inspection_step"])
        .filter(F.isnull("defect_id") & rise().between(LOWEST_RISE, HIGHEST_RISE))
        .groupBy("inspection_id")
        .agg(F.count("*").alias("readings"), F.sum(rise()).alias("rise"))
        .join(inspections_df, "inspection_id")
        .groupBy("inspector_id", "equipment_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("rise").cast("double").alias("rise"),
        )
    )


def _estimate_effects(
    pair_totals_df: DataFrame,
    factor_col: str,
    other_effects_df: DataFrame,
    other_factor_col: str,
) -> DataFrame:
    """Estimate the `effect` per level of `factor_col`, net of the other factor's effects."""
    residual = F.col("surplus") - F.col("readings") * F.col("effect")
    return (
        attach(
            pair_totals_df,
            other_effects_df.select(other_factor_col, "effect"),
            [other_factor_col],
        )
        .groupBy(factor_col)
        .agg(
            F.sum("readings").alias("n"),
            (F.sum(residual) / (F.sum("readings") + PRIOR_READINGS)).alias("effect"),
        )
    )
