"""Corrections to the defect register and the equipment hierarchy. Source files are never modified.

`Tables` reads corrected tables from the output directory, which may be the ingested copy itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.functions.predicates import (
    DETECTED,
    RESOLVED,
    all_not_null,
    is_folder,
    is_not_deleted,
    is_open,
)
from heatgrade.operators.defects import (
    UNIT_KEY,
    find_duplicated_defects,
    with_open_defect_count,
)
from heatgrade.operators.equipment import (
    get_all_equipment,
    facilities,
    explode_ancestor_paths,
)
from heatgrade.operators.readings import inspected_steps, get_latest_step_per_defect
from heatgrade.parameters import job
from heatgrade.sources.corrected import correcting
from heatgrade.sources.keyed_table import KeyedTable
from heatgrade.sources.schemas import SCHEMAS
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables


@job
def defect_register_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Merge the latest field readings into a stored copy of the defect register.

    A defect is `CLOSED` if its latest reading is resolved, `REOPENED` if it has an unresolved
    reading after its resolution, `INSERTED` if it appears only in readings, and otherwise
    `UNCHANGED`. The first run copies the source to `register`; every run updates that copy
    atomically. Returns the merged register with the action this run applied to each defect.
    """
    tables = Tables(spark, data_dir)
    path = f"{output_dir}/register"
    register = KeyedTable(spark, path, SCHEMAS["equipment_defect"], ["id"])
    register.commit(0, tables["equipment_defect"])
    latest_steps = get_latest_step_per_defect(
        inspected_steps(tables).filter(all_not_null("is_resolved"))
    )
    changes = materialize(_compute_register_changes(register.read(), latest_steps))
    register.commit(register.next_batch(), changes)
    actions = changes.select("id", "action")
    return register.read().join(actions, "id", "left").fillna({"action": "UNCHANGED"})


@job
def duplicate_defect_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Deduplicate open defects, keeping the first per unit and soft-deleting the rest.

    Readings of deleted defects are reassigned to the survivor. Publishes `retired_defects`, which
    maps the ids deleted by this run to the surviving ids, and the corrected `equipment_defect` and
    `inspection_step`. All three are committed atomically, so a restart reaches the same state.
    Returns every duplicate with its step counts before and after the merge.
    """
    with correcting(spark, data_dir, output_dir) as correction:
        tables, draft = correction
        duplicates = materialize(
            find_duplicated_defects(tables["equipment_defect"])
            .selectExpr("defect_id", "first_defect_id AS survivor_id")
            .withColumn("is_deleted", F.col("defect_id") != F.col("survivor_id"))
        )
        id_mapping = draft.replace(
            "retired_defects", duplicates.filter("is_deleted").drop("is_deleted")
        )
        retired_ids = id_mapping.select("defect_id")
        correction.rewrite(
            "equipment_defect", lambda defects: _mark_deleted(defects, retired_ids)
        )
        corrected_steps = correction.rewrite(
            "inspection_step", lambda steps: _repointed(steps, id_mapping)
        )
    counts_before = _count_steps_per_defect(tables["inspection_step"], "steps_before")
    return (
        duplicates.join(counts_before, "defect_id", "left")
        .join(
            _count_steps_per_defect(corrected_steps, "steps_after"), "defect_id", "left"
        )
        .fillna(0, ["steps_before", "steps_after"])
    )


@job
def deletion_cascade(
    spark: SparkSession, data_dir: str, *, output_dir: str
) -> DataFrame:
    """Cascade soft deletes to active equipment under a deleted `PLANT`, `FACILITY` or `FOLDER`.

    Publishes the corrected `equipment`. Returns the affected equipment with its highest-level cause.
    """
    with correcting(spark, data_dir, output_dir) as correction:
        orphaned = materialize(_find_orphaned_equipment(correction.tables))
        orphaned_ids = orphaned.select("equipment_id")
        correction.rewrite(
            "equipment", lambda equipment: _mark_deleted(equipment, orphaned_ids)
        )
    return with_open_defect_count(orphaned, correction.tables["equipment_defect"])


def _find_orphaned_equipment(tables: Tables) -> DataFrame:
    equipment = get_all_equipment(tables)
    plants = tables.lookup("plant")
    active = equipment.filter(is_not_deleted())
    deleted_folders = equipment.filter(F.col("is_deleted") & is_folder()).selectExpr(
        "facility_id", "equipment_path AS ancestor_path"
    )
    in_deleted_folder = explode_ancestor_paths(active).join(
        deleted_folders, ["facility_id", "ancestor_path"], "left_semi"
    )
    keys_by_cause = {
        "PLANT": plants.filter("is_deleted").selectExpr("id AS plant_id"),
        "FACILITY": facilities(plants).filter("is_deleted").select("facility_id"),
        "FOLDER": in_deleted_folder.select("equipment_id").distinct(),
    }
    for cause, keys in keys_by_cause.items():
        active = active.join(keys.withColumn(cause, F.lit(cause)), keys.columns, "left")
    return active.select(
        "equipment_id", F.coalesce(*keys_by_cause).alias("cause")
    ).filter(all_not_null("cause"))


def _repointed(steps: DataFrame, id_mapping: DataFrame) -> DataFrame:
    # Most steps have no defect. Exclude them from the join to avoid skew on the null key.
    remapped = (
        steps.filter(all_not_null("defect_id"))
        .join(id_mapping, "defect_id", "left")
        .withColumn("defect_id", F.coalesce("survivor_id", "defect_id"))
        .drop("survivor_id")
    )
    return steps.filter("defect_id IS NULL").unionByName(remapped)


def _compute_register_changes(
    register: DataFrame, latest_steps: DataFrame
) -> DataFrame:
    """Return the defects to upsert into the register, with their new values and `action`."""
    observations = latest_steps.select(
        F.col("defect_id").alias("id"),
        F.struct(*UNIT_KEY, "started_at", "is_resolved").alias("seen"),
    )
    observed_at = F.col("seen.started_at")
    is_resolved = F.col("seen.is_resolved")
    is_new = F.isnull("is_registered")
    was_resolved = is_not_deleted() & (F.col("status") == RESOLVED)
    action = (
        F.when(is_new, "INSERTED")
        .when(is_open() & is_resolved, "CLOSED")
        .when(
            was_resolved & ~is_resolved & (observed_at > F.col("resolved_at")),
            "REOPENED",
        )
    )
    insert_values = {name: F.col(f"seen.{name}") for name in UNIT_KEY} | {
        "detected_at": observed_at
    }
    return (
        observations.join(
            register.withColumn("is_registered", F.lit(True)), "id", "left"
        )
        .filter(action.isNotNull())
        .select(
            "id",
            *(
                F.when(is_new, value).otherwise(F.col(name)).alias(name)
                for name, value in insert_values.items()
            ),
            F.when(is_resolved, RESOLVED).otherwise(DETECTED).alias("status"),
            F.when(is_resolved, observed_at).alias("resolved_at"),
            F.lit(False).alias("is_deleted"),
            action.alias("action"),
        )
    )


def _mark_deleted(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Set `is_deleted` on the rows of `df` whose id is in the single-column DataFrame `ids`."""
    delete_flags = ids.toDF("id").withColumn("_marked", F.lit(True))
    flagged = df.join(delete_flags, "id", "left")
    return flagged.withColumn("is_deleted", F.coalesce("_marked", "is_deleted")).drop(
        "_marked"
    )


def _count_steps_per_defect(steps: DataFrame, name: str) -> DataFrame:
    return steps.groupBy("defect_id").agg(F.count("*").alias(name))
