"""Operators for loading and grading readings and building findings from them."""

from collections.abc import Callable, Collection
from functools import cache
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions import grading, load, stickers
from heatgrade.functions.exact import Ratio
from heatgrade.functions.formatting import format_fixed
from heatgrade.functions.names import equipment_class, full_equipment_name
from heatgrade.functions.numerals import numeric_sort_key
from heatgrade.functions.predicates import all_not_null, is_not_deleted
from heatgrade.operators.defects import find_duplicated_defects
from heatgrade.operators.equipment import get_all_equipment
from heatgrade.operators.heavy_keys import join_skewed_lookup
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import top_n_per_group
from heatgrade.period import Period
from heatgrade.sources.scratch import materialize
from heatgrade.sources.tables import Tables

# A function that reads a DataFrame from the given source tables.
Reader = Callable[[Tables], DataFrame]

GRADE_COLUMNS = (
    "t_sticker_min",
    "criticality_sticker_numeric",
    "criticality_load_numeric",
    "t_sticker_excess",
    "t_thermal_excess",
    "t_over_max_excess",
    "criticality_numeric",
    "criticality",
)

_DUPLICATE_FLAG_COLUMN = "is_duplicated"


def get_active_steps(steps: DataFrame) -> DataFrame:
    """Return non-deleted steps, with `id` renamed to `step_id`."""
    return (
        steps.filter(is_not_deleted())
        .drop("is_deleted")
        .withColumnRenamed("id", "step_id")
    )


def get_active_inspections(inspections: DataFrame) -> DataFrame:
    """Return non-deleted inspections, with columns aliased to avoid clashing with step columns."""
    return inspections.filter(is_not_deleted()).selectExpr(
        "id AS inspection_id",
        "equipment_id",
        "inspector_id",
        "started_at AS inspected_at",
        "synced_at AS inspection_synced_at",
    )


def get_active_defects(defects: DataFrame) -> DataFrame:
    """Return non-deleted defects, with columns aliased to avoid clashing with step columns."""
    return defects.filter(is_not_deleted()).selectExpr(
        "id AS defect_id",
        "equipment_id AS defect_equipment_id",
        "unit_name AS defect_unit_name",
        "status AS defect_status",
        "detected_at",
        "resolved_at",
    )


def inspected_steps(tables: Tables) -> DataFrame:
    """Return active steps joined to their active inspections, with or without a defect."""
    return join_inspections(
        tables, lambda subset: get_active_steps(subset["inspection_step"])
    )


def join_inspections(
    tables: Tables, steps: Reader, inspections: Reader = itemgetter("inspection")
) -> DataFrame:
    """Join steps to their active inspections. Ingested (bucketed) tables need no shuffle."""
    return tables.by_inspection(
        lambda subset: steps(subset).join(
            get_active_inspections(inspections(subset)), "inspection_id"
        )
    )


def join_inspections_and_equipment(
    tables: Tables,
    steps: Reader,
    inspections: Reader,
    equipment: DataFrame,
    *,
    selective: bool,
) -> DataFrame:
    """Join steps to their active inspections and the inspected `equipment`.

    Bucketed steps and inspections use a co-located join. Otherwise the two smaller tables are
    joined first. If the query is `selective`, that result is materialized, because Spark cannot
    estimate how few rows remain. With accurate size statistics, it can join a single plant or day
    without shuffling the steps.
    """
    if tables.is_bucketed:
        return join_inspections(tables, steps, inspections).join(
            equipment, "equipment_id"
        )
    equipment_inspections = get_active_inspections(inspections(tables)).join(
        equipment, "equipment_id"
    )
    return steps(tables).join(
        materialize(equipment_inspections) if selective else equipment_inspections,
        "inspection_id",
    )


def with_temperature_limits(
    steps: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add the names and temperature limits of each step's defect type."""
    defect_types = tables.lookup("defect_type").selectExpr(
        "id AS defect_type_id",
        "name AS defect_type_name",
        "short_name AS defect_type_short_name",
        "t_max",
        "t_excess",
    )
    return steps.join(defect_types, "defect_type_id", how)


def with_inspector(df: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add the `full_name` and `position` of each row's inspector, including deleted inspectors.

    If the inspector table is too large to broadcast, a skew-aware join keeps a hot key, such as
    a shared login, from overloading one task.
    """
    inspectors = tables["inspector"].selectExpr(
        "id AS inspector_id", "full_name", "position"
    )
    if tables.is_small("inspector"):
        return df.join(F.broadcast(inspectors), "inspector_id", how)
    return join_skewed_lookup(materialize(df), inspectors, "inspector_id", how)


def findings(tables: Tables) -> DataFrame:
    """Return one row per finding, with its step, inspection, equipment, defect and type columns.

    A finding is an active step of an active inspection that references an active defect, and whose
    defect type and equipment exist. The equipment comes from the inspection, even if the defect
    references different equipment.
    """
    return build_findings(
        tables, itemgetter("inspection"), itemgetter("inspection_step")
    )


def build_findings(tables: Tables, inspections: Reader, steps: Reader) -> DataFrame:
    """Build `findings` from the rows returned by the inspection and step readers."""
    defects = get_active_defects(tables["equipment_defect"])
    return _join_finding_tables(
        tables, steps, inspections, get_all_equipment(tables), defects, selective=False
    )


def build_findings_for_batch(tables: Tables, steps: DataFrame) -> DataFrame:
    """Build `findings` from a batch of active steps that already have temperature limits.

    The left side of each join is materialized so that Spark knows its size and can join a small
    batch without shuffling the other tables.
    """
    steps_with_inspections = materialize(steps).join(
        get_active_inspections(tables["inspection"]), "inspection_id"
    )
    steps_with_equipment = materialize(steps_with_inspections).join(
        _select_equipment_details(get_all_equipment(tables)), "equipment_id"
    )
    return materialize(steps_with_equipment).join(
        get_active_defects(tables["equipment_defect"]), "defect_id"
    )


def get_findings_in_period(
    tables: Tables,
    equipment: DataFrame,
    period: Period,
    period_filter: Callable[[Period, str], Column] = Period.whole_days,
    *,
    only_duplicated: bool = False,
    gathered: DataFrame | None = None,
) -> DataFrame:
    """Return findings on the given equipment whose inspection started in the period.

    `period_filter` defines the period boundaries. `only_duplicated` restricts the result to the
    defects from `find_duplicated_defects`. To avoid repeating the joins, pass the output of
    `materialize_findings` for the same equipment and period as `gathered`.
    """
    if gathered is not None:
        in_period = gathered.filter(period_filter(period, "inspected_at"))
        filtered = (
            in_period.filter(_DUPLICATE_FLAG_COLUMN) if only_duplicated else in_period
        )
        return filtered.drop(_DUPLICATE_FLAG_COLUMN)
    defects = get_active_defects(tables["equipment_defect"])
    if only_duplicated:
        defects = defects.join(
            _get_duplicated_defect_ids(tables), "defect_id", "left_semi"
        )
    return _build_period_findings(tables, equipment, period, period_filter, defects)


def materialize_findings(
    tables: Tables, equipment: DataFrame, period: Period, needed: Collection[str]
) -> DataFrame:
    """Materialize the `needed` columns of a period's findings for reuse across reports.

    The result includes every row that `get_findings_in_period` can return.
    """
    duplicate_flags = (
        _get_duplicated_defect_ids(tables)
        .distinct()
        .withColumn(_DUPLICATE_FLAG_COLUMN, F.lit(True))
    )
    defects = attach(
        get_active_defects(tables["equipment_defect"]), duplicate_flags, ["defect_id"]
    )
    period_findings = _build_period_findings(
        tables, equipment, period, Period.through_next_midnight, defects
    )
    return materialize(
        period_findings.select(
            _DUPLICATE_FLAG_COLUMN, *(c for c in period_findings.columns if c in needed)
        )
    )


def _get_duplicated_defect_ids(tables: Tables) -> DataFrame:
    return find_duplicated_defects(tables["equipment_defect"]).select("defect_id")


def _build_period_findings(
    tables: Tables,
    equipment: DataFrame,
    period: Period,
    period_filter: Callable[[Period, str], Column],
    defects: DataFrame,
) -> DataFrame:
    return _join_finding_tables(
        tables,
        lambda subset: subset.steps_inspected_around(period),
        lambda subset: subset.around("inspection", period).filter(
            period_filter(period, "started_at")
        ),
        equipment,
        defects,
        selective=True,
    )


def arrival() -> Column:
    """Return a finding's arrival time: the later of its step and inspection sync times."""
    return F.greatest("synced_at", "inspection_synced_at")


def get_latest_step_per_defect(steps: DataFrame) -> DataFrame:
    """Return each defect's latest step by the step's `started_at`, breaking ties by highest id."""
    newest_first = [F.desc("started_at"), F.desc("step_id")]
    valid_steps = steps.filter(all_not_null("defect_id", "started_at"))
    return top_n_per_group(valid_steps, ["defect_id"], newest_first, 1, "_age").drop(
        "_age"
    )


@cache
def load_rise_columns() -> dict[str, Column]:
    """Return the load and load-normalized temperature rise expressions, keyed by column name."""
    return {
        "load_factor": load.load_factor(),
        "load_factor_range": load.load_band(),
        "t_observed_excess": load.rise(),
        "t_observed_excess_100": load.if_load_known(
            load.rise_at_full_load().as_double()
        ),
        "t_observed_excess_50": load.if_load_known(
            load.rise_at_half_load().as_double()
        ),
        "t_observed_excess_medium_fallback": load.fallback_rise().as_double(),
    }


def with_grades(readings: DataFrame) -> DataFrame:
    """Add the load and rise columns and `GRADE_COLUMNS` to steps that have temperature limits."""
    per_method_columns = {
        "t_sticker_min": stickers.first_number(),
        "criticality_sticker_numeric": grading.sticker_grade(),
        "criticality_load_numeric": grading.camera_grade(),
        "t_sticker_excess": stickers.sticker_excess(),
        "t_thermal_excess": grading.camera_excess(),
    }
    worst_grade = F.least("criticality_sticker_numeric", "criticality_load_numeric")
    overall_columns = {
        "t_over_max_excess": F.greatest("t_sticker_excess", "t_thermal_excess"),
        "criticality_numeric": worst_grade,
        "criticality": grading.grade_name(worst_grade),
    }
    return readings.withColumns(load_rise_columns() | per_method_columns).withColumns(
        overall_columns
    )


def get_graded_findings(tables: Tables) -> DataFrame:
    """Return all findings with their grades, without a date filter."""
    return with_grades(findings(tables))


def get_graded_steps(tables: Tables) -> DataFrame:
    """Grade all active steps whose defect type exists, whether or not they have a defect."""
    return with_grades(
        with_temperature_limits(get_active_steps(tables["inspection_step"]), tables)
    )


def with_rounded_excess(
    readings: DataFrame, decimal_places: int, *, halves_to_even: bool
) -> DataFrame:
    """Add `rounded_excess`: the exact `t_over_max_excess`, rounded, as a `numeric_sort_key`."""
    margin = grading.camera_margin()
    margin_ratio = Ratio(F.col("_numerator"), F.col("_denominator"))
    camera_excess = F.greatest(
        margin_ratio.rounded(decimal_places, halves_to_even=halves_to_even), F.lit(0)
    )
    sticker_excess = stickers.exact_excess(
        decimal_places, halves_to_even=halves_to_even
    )
    excess = F.greatest(
        numeric_sort_key(format_fixed(camera_excess, decimal_places)),
        numeric_sort_key(sticker_excess),
    )
    return (
        readings.withColumns(
            {"_numerator": margin.numerator, "_denominator": margin.denominator}
        )
        .withColumn("rounded_excess", excess)
        .drop("_numerator", "_denominator")
    )


def _select_equipment_details(equipment: DataFrame) -> DataFrame:
    return equipment.select(
        "equipment_id",
        "plant_id",
        "plant_name",
        "facility_id",
        "facility_name",
        "equipment_type_name",
        full_equipment_name().alias("full_equipment_name"),
        equipment_class().alias("is_panel"),
    )


def _join_finding_tables(
    tables: Tables,
    steps: Reader,
    inspections: Reader,
    equipment: DataFrame,
    defects: DataFrame,
    *,
    selective: bool,
) -> DataFrame:
    # Join the limits first so that a later filter on the grade is pushed down below all shuffles.
    def read_steps_with_limits(subset: Tables) -> DataFrame:
        return with_temperature_limits(
            get_active_steps(steps(subset)).filter(all_not_null("defect_id")), tables
        )

    steps_with_equipment = join_inspections_and_equipment(
        tables,
        read_steps_with_limits,
        inspections,
        _select_equipment_details(equipment),
        selective=selective,
    )
    return attach(steps_with_equipment, defects, ["defect_id"], "inner")
