"""Data quality checks for invalid, misinterpreted, duplicate and unreported readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions import stickers
from heatgrade.functions.grading import is_severe
from heatgrade.functions.predicates import all_not_null, is_not_deleted
from heatgrade.operators.defects import UNIT_KEY
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import as_of_join_max
from heatgrade.operators.readings import (
    get_graded_steps,
    get_active_inspections,
    with_temperature_limits,
)
from heatgrade.parameters import job
from heatgrade.session import run_concurrently
from heatgrade.sources.corrected import correcting
from heatgrade.sources.editions import drafting
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

# Plausible temperature range for an electrical contact or switch room, in °C.
LOWEST_PLAUSIBLE, HIGHEST_PLAUSIBLE = -60, 400


@job
def reading_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Quarantine active readings that cannot be graded reliably, listing every failed check.

    Publishes the full rows of those steps as `quarantine` together with all other active steps as
    `clean`, and returns the ids and failure reasons of the quarantined steps.
    """
    tables = Tables(spark, data_dir)
    steps = tables["inspection_step"].filter(is_not_deleted())
    steps_with_limits = with_temperature_limits(steps, tables, "left")
    checks = _build_quality_checks()
    reasons = F.array_compact(
        F.array(*(F.when(checks[name], name) for name in sorted(checks)))
    )
    is_invalid = F.greatest(*checks.values(), F.lit(False))
    outputs = {
        "quarantine": steps_with_limits.filter(is_invalid).select(
            *steps.columns, reasons.alias("reasons")
        ),
        "clean": steps_with_limits.filter(~is_invalid).select(*steps.columns),
    }
    with drafting(spark, output_dir) as draft:
        quarantine, _ = run_concurrently(
            spark, lambda name: draft.replace(name, outputs[name]), outputs
        )
    return quarantine.selectExpr("id AS step_id", "inspection_id", "reasons")


@job
def sticker_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each sticker text is parsed and how often its first number masks a reached limit."""
    tables = Tables(spark, data_dir)
    text_counts = (
        tables["inspection_step"]
        .filter(is_not_deleted() & all_not_null("t_sticker"))
        .groupBy("t_sticker", "defect_type_id")
        .agg(F.count("*").alias("steps"))
    )
    is_understated = F.expr("first_number < t_max AND t_max <= largest_number")
    return (
        with_temperature_limits(text_counts, tables, "left")
        .withColumn("first_number", stickers.first_number())
        .withColumn("largest_number", stickers.largest_number())
        .groupBy("t_sticker", "first_number", "largest_number")
        .agg(
            F.sum("steps").alias("step_count"),
            F.sum(F.when(is_understated, F.col("steps")).otherwise(0)).alias(
                "understated_steps"
            ),
        )
    )


@job
def resubmitted_steps(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Deduplicate readings that a device resubmitted under a new id.

    Duplicates are active steps of one inspection that differ only in `id` and `synced_at`; the
    earliest synced is kept. Publishes the list of removed steps as `resubmitted` together with the
    deduplicated `inspection_step`, and returns that list.
    """
    with correcting(spark, data_dir, output_dir) as correction:
        tables, draft = correction
        duplicates = draft.replace(
            "resubmitted", _find_duplicate_steps(tables["inspection_step"])
        )
        duplicate_ids = duplicates.selectExpr("step_id AS id")
        correction.rewrite(
            "inspection_step",
            lambda steps: steps.join(duplicate_ids, "id", "left_anti"),
        )
    return duplicates


@job
def unregistered_hot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return severe readings with no linked defect and no open defect on their unit.

    These readings appear in no protocol. A defect counts as open from `detected_at` until
    `resolved_at`, regardless of its status.
    """
    tables = Tables(spark, data_dir)
    severe_readings = (
        get_graded_steps(tables)
        .filter(F.isnull("defect_id") & all_not_null("started_at") & is_severe())
        .join(
            get_active_inspections(tables["inspection"]).filter(
                all_not_null("equipment_id")
            ),
            "inspection_id",
        )
        .select("step_id", *UNIT_KEY, "started_at", "criticality", "t_over_max_excess")
    )
    interval_end = F.struct(
        F.isnull("resolved_at").alias("is_open_ended"), "resolved_at"
    ).alias("cover")
    defects = tables["equipment_defect"].filter(is_not_deleted())
    defect_intervals = defects.select(
        *UNIT_KEY, F.col("detected_at").alias("started_at"), interval_end
    )
    return (
        as_of_join_max(
            severe_readings,
            defect_intervals,
            UNIT_KEY,
            at="started_at",
            value="cover",
            inclusive=True,
        )
        .filter("(cover.is_open_ended OR cover.resolved_at > started_at) IS NOT TRUE")
        .drop("cover")
    )


@job
def overheated_but_developing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings at or above their maximum temperature that are still graded as developing.

    The camera grade considers only temperature rises, so a missing ambient temperature, a hot room
    or an equally hot similar unit can mask an overheated contact.
    """
    return (
        get_graded_steps(Tables(spark, data_dir))
        .filter(F.expr("t_max > 0 AND t_observed >= t_max") & ~is_severe())
        .select(
            "step_id",
            "inspection_id",
            "defect_id",
            "load_factor_range",
            "t_observed",
            "t_max",
            "t_environment",
            "t_similar_unit",
        )
    )


def _build_quality_checks() -> dict[str, Column]:
    """Map each quarantine reason to its failure condition. A null result counts as a pass."""
    temperature_cols = ("t_observed", "t_environment", "t_similar_unit")
    is_too_cold = F.least(*temperature_cols) < LOWEST_PLAUSIBLE
    is_too_hot = F.greatest(*temperature_cols) > HIGHEST_PLAUSIBLE
    return {
        "IMPLAUSIBLE_TEMPERATURE": is_too_cold | is_too_hot,
        "NEGATIVE_CURRENT": F.least("measured_current", "nominal_current") < 0,
        "NO_AMBIENT": all_not_null("t_observed") & F.isnull("t_environment"),
        "NO_LIMIT": ~all_not_null("t_max", "t_excess"),
        "NO_READING": F.col("is_test_ready") & F.isnull("t_observed"),
        "NO_TIME": F.isnull("started_at"),
    }


def _find_duplicate_steps(steps: DataFrame) -> DataFrame:
    content_cols = [name for name in steps.columns if name not in ("id", "synced_at")]
    hashed_steps = steps.filter(
        is_not_deleted() & all_not_null("inspection_id")
    ).select(
        F.col("id").alias("step_id"),
        "synced_at",
        F.struct(*content_cols).alias("content"),
        F.xxhash64(*content_cols).alias("hash"),
    )
    # Hashes can collide, so they only prefilter; the few steps sharing one are compared in full.
    duplicate_hashes = (
        hashed_steps.groupBy("hash").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        hashed_steps.join(materialize(duplicate_hashes), "hash", "left_semi")
    )
    originals = candidates.groupBy("content").agg(
        F.min(F.struct("synced_at", "step_id"))["step_id"].alias("kept_step_id"),
        F.count("*").alias("copies"),
    )
    return (
        attach(candidates, originals, ["content"])
        .filter("step_id != kept_step_id")
        .select("step_id", "kept_step_id", "content.inspection_id", "copies")
    )
