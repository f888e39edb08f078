"""Print layout of each finding in the graded protocol: section, readings, images and verdict."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions import load
from heatgrade.functions.collation import CODE_POINT, Alphabet
from heatgrade.functions.formatting import format_fixed
from heatgrade.functions.grading import CRITICAL
from heatgrade.functions.predicates import THERMAL, VISUAL
from heatgrade.operators.access import open_authorised_tables
from heatgrade.operators.images import with_image_keys
from heatgrade.operators.ordering import flag_first_rows, with_row_number
from heatgrade.operators.protocols import SEVERITY_ORDER, get_protocol_findings
from heatgrade.operators.readings import (
    findings,
    get_graded_findings,
    with_rounded_excess,
)
from heatgrade.parameters import Role, job
from heatgrade.period import Period
from heatgrade.sources.tables import Tables

NOT_AVAILABLE = "N/A"


@job
def printed_protocol(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    include_developing: bool = False,
    alphabet: Alphabet = CODE_POINT,
) -> DataFrame:
    """Return the print-ready body of each plant's graded protocol, one row per finding.

    Each row includes its row number, section, images, displayed readings and verdict, so the
    document renderer needs no business logic. See `protocol_header` for the header.
    """
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    findings_df = get_protocol_findings(tables, scope, period, include_developing)
    return build_printed_rows(tables, findings_df, alphabet)


def build_printed_rows(
    tables: Tables, findings_df: DataFrame, alphabet: Alphabet
) -> DataFrame:
    """Build the `printed_protocol` rows for the given findings."""
    display_df = findings_df.select(
        "plant_name",
        *SEVERITY_ORDER,
        _section_key(),
        *_reading_display_columns(),
        *_verdict_columns(),
        "image_ids",
    )
    with_images_df = (
        with_image_keys(display_df, tables)
        .withColumn("image_keys", F.concat(*_image_key_columns()))
        .drop("visual_image_ids", "thermal_image_ids")
    )
    numbered_df = _with_section_numbering(with_images_df, ["plant_name"], alphabet)
    return numbered_df.drop("criticality_numeric", "is_panel")


@job
def protocol_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all findings in the fleet by severity and flag the first row of each section.

    A section is a combination of grade and equipment class, such as `CRITICAL_MOTOR`.
    """
    findings_df = get_graded_findings(Tables(spark, data_dir)).select(
        *SEVERITY_ORDER, _section_key()
    )
    return _with_section_numbering(findings_df, []).select(
        "step_id", "row_no", "section", "starts_section"
    )


@job
def finding_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each finding: `REPAIR_NOW`, `REPAIR`, `WITHIN_NORM` or null.

    A verdict requires both a temperature limit and a reading. A finding with no excess is
    `WITHIN_NORM`, even if it is an emergency that is exactly at its threshold.
    """
    return get_graded_findings(Tables(spark, data_dir)).select(
        "step_id", "criticality", *_verdict_columns()
    )


@job
def finding_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finding's readings, rounded for display, with hidden values set to null.

    Sticker fields require a sticker. Camera fields require a unit visible to the camera and a
    non-zero value. A load-scaled rise is shown only for the load band that uses it for grading.
    """
    return get_graded_findings(Tables(spark, data_dir)).select(
        "step_id", *_reading_display_columns()
    )


@job
def finding_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finding's printable images, photos first, or a `no_images` row if it has none."""
    tables = Tables(spark, data_dir)
    steps_df = findings(tables).select("step_id", "image_ids")
    visual_keys, thermal_keys = _image_key_columns()
    images_df = with_image_keys(steps_df, tables).select(
        "step_id",
        F.size(visual_keys).alias("photographs"),
        F.posexplode_outer(F.concat(visual_keys, thermal_keys)).alias(
            "index", "image_key"
        ),
    )
    is_photograph = F.col("index") < F.col("photographs")
    return images_df.select(
        "step_id",
        F.zeroifnull(F.col("index") + 1).alias("image_no"),
        F.when(is_photograph, VISUAL).when(~is_photograph, THERMAL).alias("image_type"),
        "image_key",
        F.isnull("image_key").alias("no_images"),
    )


@job
def grade_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    requester: int | Role,
    plant_names: Sequence[str] | None = None,
    period: Period,
    include_developing: bool = False,
) -> DataFrame:
    """Return 18 field/value pairs per graded protocol row, for verifying its grade manually.

    Values that are null, empty or exactly 0 are shown as `N/A`.
    """
    tables, scope = open_authorised_tables(spark, data_dir, requester, plant_names)
    findings_df = get_protocol_findings(tables, scope, period, include_developing)
    return build_grade_trace(findings_df).drop("plant_name")


def build_grade_trace(findings_df: DataFrame) -> DataFrame:
    """Build the `grade_trace` rows for the given findings, including `plant_name`."""
    string_columns = ("t_sticker", "load_factor_range", "criticality", "is_panel")
    trace_columns = {
        **{name: F.when(F.col(name) != "", F.col(name)) for name in string_columns},
        **{
            name: F.when(_is_entered(name), formatted)
            for name, formatted in _trace_value_columns().items()
        },
        # The printed table includes this field, but equipment classes are sorted by name.
        "panel_sort": F.lit(None),
    }
    display_columns = (
        F.coalesce(value, F.lit(NOT_AVAILABLE)).alias(name)
        for name, value in trace_columns.items()
    )
    return (
        with_rounded_excess(findings_df, 2, halves_to_even=True)
        .select("plant_name", "step_id", *display_columns)
        .unpivot(["plant_name", "step_id"], list(trace_columns), "field", "value")
    )


def _section_key() -> Column:
    return F.concat_ws("_", "criticality", "is_panel").alias("section")


def _with_section_numbering(
    df: DataFrame, partition_columns: Sequence[str], alphabet: Alphabet = CODE_POINT
) -> DataFrame:
    """Add `row_no` and `starts_section` within each protocol, identified by `partition_columns`."""
    numbered_df = with_row_number(df, partition_columns, SEVERITY_ORDER, alphabet)
    return flag_first_rows(
        numbered_df, [*partition_columns, "section"], "starts_section"
    )


def _verdict_columns() -> list[Column]:
    has_required_inputs = _is_entered("t_max") & (
        _is_entered("t_observed") | (F.col("t_sticker") != "")
    )
    has_excess = _is_entered("t_over_max_excess")
    verdict = (
        F.when(~has_excess, "WITHIN_NORM")
        .when(F.col("criticality_numeric") == CRITICAL, "REPAIR_NOW")
        .otherwise("REPAIR")
    )
    return [
        F.when(has_required_inputs, verdict).alias("verdict"),
        F.when(has_required_inputs & has_excess, F.col("t_over_max_excess")).alias(
            "excess"
        ),
    ]


def _reading_display_columns() -> list[Column]:
    load_band = F.col("load_factor_range")
    sticker_columns = {name: F.col(name) for name in ("sticker_name", "t_sticker")}
    camera_columns = {
        **{
            name: F.when(_is_entered(name), F.bround(name, 1).cast("double"))
            for name in ("t_observed", "t_environment", "t_similar_unit")
        },
        **{
            name: F.when(_is_entered(name), F.col(name))
            for name in ("nominal_current", "measured_current")
        },
        "load_factor": load.if_load_known(
            load.exact_load_factor().rounded(2).cast("double")
        ),
        "t_observed_excess": F.when(
            _is_entered("t_observed") & _is_entered("t_environment"),
            F.bround("t_observed_excess", 1).cast("double"),
        ),
        "t_observed_excess_50": F.when(
            (load_band == load.MEDIUM) & _is_entered("t_observed_excess_50"),
            load.rise_at_half_load().rounded(1).cast("double"),
        ),
        "t_observed_excess_100": F.when(
            (load_band == load.HIGH) & _is_entered("t_observed_excess_100"),
            load.rise_at_full_load().rounded(1).cast("double"),
        ),
    }
    return _null_unless("is_sticker_present", sticker_columns) + _null_unless(
        "is_test_ready", camera_columns
    )


def _image_key_columns() -> list[Column]:
    """Return the visual and thermal image key columns, with nulls coalesced to empty arrays."""
    return [
        F.coalesce(name, F.array())
        for name in ("visual_image_ids", "thermal_image_ids")
    ]


def _trace_value_columns() -> dict[str, Column]:
    """Return the numeric trace fields as strings, rounded from their exact values."""
    limits_and_currents = ("t_max", "t_excess", "measured_current", "nominal_current")
    temperatures = (
        "t_environment",
        "t_similar_unit",
        "t_observed",
        "t_observed_excess",
    )
    return {
        "criticality_sort": F.col("criticality_sort").cast("string"),
        **{name: format_fixed(F.col(name), 3) for name in limits_and_currents},
        **{name: format_fixed(F.col(name), 2) for name in temperatures},
        "load_factor": format_fixed(load.exact_load_factor().rounded(4), 4),
        "t_observed_excess_50": format_fixed(load.rise_at_half_load().rounded(2), 2),
        "t_observed_excess_100": format_fixed(load.rise_at_full_load().rounded(2), 2),
        "t_over_max_excess": F.col("rounded_excess.text"),
    }


def _is_entered(column_name: str) -> Column:
    """Check that a numeric column is non-zero; the protocol treats 0 as a missing value."""
    return F.col(column_name) != 0


def _null_unless(flag_column: str, columns: dict[str, Column]) -> list[Column]:
    return [
        F.when(F.col(flag_column), value).alias(name) for name, value in columns.items()
    ]
