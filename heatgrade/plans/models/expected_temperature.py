"""Expected temperature of a healthy contact, given its type, load and ambient temperature.

The model follows the square law: ambient temperature plus load^2 times the type's full-load rise.
That rise is estimated as a median, which is robust to the tenfold and zero outliers in the data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions import load
from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import start_of_day
from heatgrade.operators.quantiles import exact_quantiles
from heatgrade.operators.readings import get_active_steps, with_temperature_limits
from heatgrade.parameters import job
from heatgrade.plans.models.metrics import report_metrics
from heatgrade.sources.editions import drafting
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

# Each type's median is shrunk towards the fleet median, which is weighted as this many readings.
FLEET_PRIOR_WEIGHT = 3


@job
def expected_temperature_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date,
    output_dir: str,
) -> DataFrame:
    """Train on healthy readings before `cutoff` and return the residuals of all later readings.

    Scores with the stored `model` and publishes it together with `metrics`: the mean absolute
    error on later healthy readings, for both the model and a constant median-rise baseline.
    """
    tables = Tables(spark, data_dir)
    valid_df = with_temperature_limits(
        get_active_steps(tables["inspection_step"]), tables
    ).filter(all_not_null("t_observed", "t_environment") & load.has_plausible_load())
    is_before_cutoff = F.col("started_at") < start_of_day(cutoff)
    training_df = valid_df.filter(is_before_cutoff & F.isnull("defect_id"))
    with drafting(spark, output_dir) as draft:
        model_df = draft.replace(
            "model", fit_temperature_rises(training_df, tables["defect_type"])
        )
        predictions_df = with_expected_temperature(
            valid_df.filter(~is_before_cutoff), model_df
        )
        metrics_df = predictions_df.filter("defect_id IS NULL").agg(
            F.count("*").alias("readings"),
            F.avg(F.abs("residual")).alias("model_error"),
            F.avg(F.abs(load.rise() - F.col("median_rise"))).alias("baseline_error"),
        )
        report_metrics(metrics_df, draft)
    return predictions_df.selectExpr(
        "step_id",
        "defect_id IS NOT NULL AS has_defect",
        "t_observed",
        "expected_t",
        "residual",
    )


def fit_temperature_rises(
    training_df: DataFrame, defect_types_df: DataFrame
) -> DataFrame:
    """Estimate `full_load_rise` for every defect type, including types with no training data.

    `median_rise` is the median over all training readings, regardless of load.
    """
    scaled_rise = F.when(load.is_scalable(), load.rise_at_full_load().as_double())
    # Rounding keeps the cardinality low, so exact medians cost little more than a count.
    samples_df = training_df.select(
        "defect_type_id",
        F.round(scaled_rise, 1).alias("scaled"),
        load.rise().cast("double").alias("rise"),
    ).selectExpr(
        """stack(3, 'own', defect_type_id, scaled, 'fleet', NULL, scaled, 'seen', NULL, rise)
           AS (sample, defect_type_id, value)"""
    )
    group_keys = ["sample", "defect_type_id"]
    medians_df = materialize(
        exact_quantiles(samples_df, group_keys, "value", median=0.5)
    )
    global_medians = dict(
        medians_df.filter("sample != 'own'").select("sample", "median").collect()
    )
    fleet_rise = global_medians.get("fleet", 0.0)
    median_rise = global_medians.get("seen", 0.0)
    type_medians_df = medians_df.selectExpr(
        "defect_type_id", "size AS readings", "median AS own_rise"
    )
    weighted_sum = (
        F.col("own_rise") * F.col("readings") + fleet_rise * FLEET_PRIOR_WEIGHT
    )
    return (
        defect_types_df.selectExpr("id AS defect_type_id")
        .join(type_medians_df, "defect_type_id", "left")
        .fillna(0, ["readings", "own_rise"])
        .select(
            "defect_type_id",
            "readings",
            (weighted_sum / (F.col("readings") + FLEET_PRIOR_WEIGHT)).alias(
                "full_load_rise"
            ),
            F.lit(median_rise).alias("median_rise"),
        )
    )


def with_expected_temperature(steps_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add `expected_t` and `residual` to steps with a known load, using a fitted model."""
    expected_rise = F.col("full_load_rise") * F.pow(load.load_factor(), 2)
    return (
        steps_df.join(model_df, "defect_type_id")
        .withColumn("expected_t", F.col("t_environment") + expected_rise)
        .withColumn("residual", F.col("t_observed") - F.col("expected_t"))
    )
