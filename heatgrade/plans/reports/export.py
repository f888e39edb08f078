"""Export findings in the file formats used by downstream document tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.operators.images import with_image_keys
from heatgrade.operators.joins import union_all
from heatgrade.operators.readings import findings
from heatgrade.parameters import ParameterError, job
from heatgrade.session import run_concurrently
from heatgrade.sources.editions import drafting
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import FORMAT_OPTIONS, FileFormat, write_by_plant
from heatgrade.sources.tables import Tables

# Name of the result that contains the per-format directories in each edition.
EXPORT = "export"

COLUMNS = (
    "step_id",
    "plant_id",
    "inspected_at",
    "full_equipment_name",
    "unit_name",
    "t_sticker",
    "t_observed",
)


@job
def report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    formats: Sequence[FileFormat] = tuple(FORMAT_OPTIONS),
    output_dir: str,
) -> DataFrame:
    """Write all findings as Parquet, JSON and CSV, one directory per format, partitioned by plant.

    The directories are under `Edition.folder(EXPORT)`, and a rerun replaces them all atomically.
    Returns the rows read back from each format so that the formats can be compared.
    """
    if not formats:
        raise ParameterError("name at least one format")
    tables = Tables(spark, data_dir)
    finding_rows = findings(tables).select(*COLUMNS, "image_ids")
    with_images = with_image_keys(finding_rows, tables).drop("visual_image_ids")
    rows = materialize(with_images.hint("rebalance", "plant_id"))

    def export_format(file_format: FileFormat) -> DataFrame:
        written = write_by_plant(rows, export_dir, file_format, "plant_id", file_format)
        return written.select(F.lit(file_format).alias("file_format"), "*")

    with drafting(spark, output_dir) as draft:
        export_dir = draft.new_folder(EXPORT)
        return union_all(run_concurrently(spark, export_format, dict.fromkeys(formats)))
