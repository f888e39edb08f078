"""Publish a report's named results together with its request metadata.

All results are committed atomically as the next edition of the report directory. To read them:

    Edition(spark, report_dir).read("data", plants=["North"])
"""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.operators.access import Scope
from heatgrade.period import Period
from heatgrade.session import run_concurrently
from heatgrade.sources.editions import drafting
from heatgrade.sources.scratch import cleaning_up
from heatgrade.sources.sinks import FileFormat, with_plant_partition

ResultBuilders = Mapping[str, Callable[[], DataFrame]]
RequestMetadata = dict[str, Column]

# Name of the result that stores the request metadata.
REQUEST = "request"

# Results are partitioned by this column if present, otherwise by `plant_name`.
PLANT_PARTITION_COLUMN = "filed_under"


def describe_request(period: Period, **choices: Any) -> RequestMetadata:
    """Build the metadata columns for a request: its period, options and generation timestamp."""
    values = {
        "period_start": period.first_day,
        "period_end": period.last_day,
        **choices,
    }
    return with_generated_at({name: F.lit(value) for name, value in values.items()})


def with_generated_at(metadata: RequestMetadata) -> RequestMetadata:
    """Add the current UTC timestamp as `generated_at`."""
    return metadata | {"generated_at": F.lit(datetime.now(UTC))}


def get_partition_column(df: DataFrame) -> str:
    """Return the name of the column used to partition a result by plant."""
    return (
        PLANT_PARTITION_COLUMN if PLANT_PARTITION_COLUMN in df.columns else "plant_name"
    )


def publish_all(
    spark: SparkSession,
    builders: ResultBuilders,
    metadata: RequestMetadata,
    report_dir: str,
    file_format: FileFormat,
) -> dict[str, DataFrame]:
    """Build all results concurrently, publish them over the previous results, and return them."""
    builders = {
        **builders,
        REQUEST: lambda: spark.sql("SELECT 1").select().withColumns(metadata),
    }

    def write_result(name: str) -> DataFrame:
        return draft.add(name, builders[name](), file_format=file_format)

    with cleaning_up(), drafting(spark, report_dir) as draft:
        draft.withdraw(*draft.results)
        return dict(zip(builders, run_concurrently(spark, write_result, builders)))


def publish_by_plant(
    spark: SparkSession,
    scope: Scope,
    builders: ResultBuilders,
    metadata: RequestMetadata,
    report_dir: str,
    file_format: FileFormat,
) -> dict[str, DataFrame]:
    """Publish like `publish_all`, partitioning the results and request metadata by plant name.

    Successive requests can share a directory: each overwrites only its own plants' partitions.
    """
    metadata = {"requester_id": F.lit(scope.requester_id).cast("long"), **metadata}
    builders = {**builders, REQUEST: lambda: scope.names(spark).withColumns(metadata)}
    plant_names = set(scope.plants.values())

    def write_result(name: str) -> DataFrame:
        result_df = builders[name]()
        partitioned_df = with_plant_partition(
            result_df, get_partition_column(result_df)
        )
        return draft.add(
            name, partitioned_df, file_format=file_format, plants=plant_names
        )

    with cleaning_up(), drafting(spark, report_dir) as draft:
        draft.withdraw(*draft.results, plants=plant_names)
        return dict(zip(builders, run_concurrently(spark, write_result, builders)))
