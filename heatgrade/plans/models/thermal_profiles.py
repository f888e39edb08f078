"""K-means clustering of equipment by load, temperature rise and defect rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions import load
from heatgrade.functions.predicates import all_not_null
from heatgrade.operators.quantiles import exact_medians
from heatgrade.operators.readings import inspected_steps
from heatgrade.parameters import job
from heatgrade.session import run_concurrently
from heatgrade.sources.editions import drafting
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

MIN_READINGS = 5

FEATURE_COLUMNS = ("median_rise", "median_load", "defect_share")

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


@job
def equipment_thermal_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5, output_dir: str
) -> DataFrame:
    """Cluster equipment by rise, load and defect rate, to help set inspection intervals.

    Publishes each cluster's size and centroid, in the original feature units, as `centres`.
    """
    clustered_df = _assign_clusters(
        materialize(_build_profiles(Tables(spark, data_dir))), clusters
    )
    centroids_df = clustered_df.groupBy("cluster").agg(
        *(F.avg(feature).alias(feature) for feature in FEATURE_COLUMNS),
        F.count("*").alias("size")
    )
    with drafting(spark, output_dir) as draft:
        draft.replace("centres", centroids_df)
    return clustered_df


def _build_profiles(tables: Tables) -> DataFrame:
    """Compute the clustering features for equipment with at least `MIN_READINGS` readings."""
    readings_df = materialize(
        inspected_steps(tables)
        .filter(
            all_not_null("equipment_id", "t_observed", "t_environment")
            & load.has_plausible_load()
        )
        .select(
            "equipment_id",
            load.rise().cast("double").alias("rise"),
            load.load_factor().alias("load"),
            all_not_null("defect_id").cast("int").alias("has_defect"),
        )
    )
    defect_rates_df = (
        readings_df.groupBy("equipment_id")
        .agg(F.count("*").alias("readings"), F.avg("has_defect").alias("defect_share"))
        .filter(F.col("readings") >= MIN_READINGS)
    )
    return (
        exact_medians(readings_df, ["equipment_id"], "rise", "load")
        .join(defect_rates_df, "equipment_id")
        .selectExpr(
            "equipment_id", "rise AS median_rise", "load AS median_load", "defect_share"
        )
    )


def _assign_clusters(profiles_df: DataFrame, clusters: int) -> DataFrame:
    """Run k-means on features standardised to mean 0 and variance 1; constant features become 0."""
    feature_stats = profiles_df.agg(
        *(
            F.struct(F.avg(feature), F.stddev_pop(feature)).alias(feature)
            for feature in FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles_df.withColumn("cluster", F.lit(0))
    scaled_features = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(k=clusters, seed=seed, predictionCol="cluster") for seed in SEEDS
    ]
    models = run_concurrently(
        profiles_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
