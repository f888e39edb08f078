"""Linear regressions of temperature rise, using SQL aggregates to avoid collecting any group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions import load
from heatgrade.functions.predicates import DETECTED, all_not_null
from heatgrade.functions.times import day_of, seconds_to_days, seconds_between
from heatgrade.operators.joins import attach
from heatgrade.operators.readings import findings, get_active_steps
from heatgrade.parameters import job
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

MIN_READINGS_PER_TYPE = 10
MIN_DAYS_PER_DEFECT = 3

# A defect with a slope of at most this many degrees per day is not expected to reach its limit.
FLAT_SLOPE_THRESHOLD = 0.001
SLOPE_TOLERANCE = 1e-9


@job
def heating_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rise = full_load_rise * load^exponent to the healthy readings of each contact type.

    Grading assumes an exponent of 2. Types with too few readings, or with a constant load or
    rise, are excluded.
    """
    # Integer milliamperes are exact as doubles, so equal loads produce identical quotients.
    measured_ma, nominal_ma = (
        (F.col(name) * 1000).cast("double")
        for name in ("measured_current", "nominal_current")
    )
    points_df = (
        get_active_steps(Tables(spark, data_dir)["inspection_step"])
        .filter(
            F.isnull("defect_id") & all_not_null("defect_type_id") & (load.rise() > 0)
        )
        .filter(load.has_plausible_load() & load.is_scalable())
        .select(
            "defect_type_id",
            F.ln(measured_ma / nominal_ma).alias("x"),
            F.ln(load.rise()).alias("y"),
        )
    )
    has_variance = F.expr("min(x) < max(x) AND min(y) < max(y)")
    return (
        points_df.groupBy("defect_type_id")
        .agg(
            F.count("*").alias("readings"),
            F.when(has_variance, F.regr_slope("y", "x")).alias("exponent"),
            F.when(has_variance, F.exp(F.regr_intercept("y", "x"))).alias(
                "full_load_rise"
            ),
            F.when(has_variance, F.regr_r2("y", "x")).alias("r_squared"),
        )
        .filter((F.col("readings") >= MIN_READINGS_PER_TYPE) & all_not_null("exponent"))
    )


@job
def defect_heating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each open defect's full-load rise and estimate the days to its limit.

    Low-load readings are too noisy to extrapolate and are excluded. `days_to_limit` is measured
    from the latest reading and is negative if the trend line has already crossed the limit.
    """
    points_df = materialize(
        findings(Tables(spark, data_dir))
        .filter((F.col("defect_status") == DETECTED) & load.is_scalable())
        .filter(all_not_null("started_at", "t_observed", "t_environment"))
        .withColumn("rise", load.rise_at_full_load().as_double())
        .select("defect_id", "started_at", "step_id", "t_excess", "rise")
    )
    eligible_defects_df = (
        points_df.groupBy("defect_id")
        .agg(
            F.max(F.struct("started_at", "step_id", "t_excess")).alias("latest"),
            F.count_distinct(day_of("started_at")).alias("days"),
        )
        .filter(F.col("days") >= MIN_DAYS_PER_DEFECT)
    )
    # Time is relative to the latest reading, so the intercept is the fitted rise at that reading.
    day_offset = seconds_to_days(seconds_between("latest.started_at", "started_at"))
    slope = F.col("slope_per_day")
    days_to_limit = (F.col("limit") - F.col("fitted_rise")) / slope
    return (
        attach(points_df, eligible_defects_df, ["defect_id"], "inner")
        .groupBy("defect_id", F.col("latest.t_excess").alias("limit"))
        .agg(
            F.count("*").alias("readings"),
            F.regr_slope("rise", day_offset).alias("slope_per_day"),
            F.regr_intercept("rise", day_offset).alias("fitted_rise"),
        )
        .withColumn(
            "days_to_limit",
            F.when(slope > FLAT_SLOPE_THRESHOLD + SLOPE_TOLERANCE, days_to_limit),
        )
        .drop("limit")
    )
