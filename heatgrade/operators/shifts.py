"""Operators for joining shifts to their crews and inspections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.arrays import collect_distinct_sorted
from heatgrade.functions.predicates import all_not_null
from heatgrade.functions.times import seconds_between
from heatgrade.operators.joins import range_join
from heatgrade.operators.readings import with_inspector
from heatgrade.sources.tables import Tables

# Maps each crew array column to the inspector column it is collected from.
CREW_ARRAYS = {"full_names_minor": "full_name", "positions_minor": "position"}


def work_log_to_shifts(work_log: DataFrame) -> DataFrame:
    """Return the work log with `id` renamed to `work_log_id`. `inspector_id` is the shift lead."""
    return work_log.withColumnRenamed("id", "work_log_id")


def shift_seconds() -> Column:
    """Return the shift duration in seconds: null if open, negative if it ends before it starts."""
    return seconds_between("started_at", "completed_at")


def with_crew(shifts: DataFrame, tables: Tables) -> DataFrame:
    """Add arrays of each crew's distinct names and distinct positions, sorted independently.

    An unknown member appears as a trailing null. A shift without members gets a single null element.
    """
    members = tables["work_log_inspector"].join(shifts, "work_log_id", "left_semi")
    crews = (
        with_inspector(members, tables)
        .groupBy("work_log_id")
        .agg(
            *(
                collect_distinct_sorted(column).alias(name)
                for name, column in CREW_ARRAYS.items()
            )
        )
    )
    default_crew = F.array(F.lit(None).cast("string"))
    return shifts.join(crews, "work_log_id", "left").withColumns(
        {name: F.coalesce(name, default_crew) for name in CREW_ARRAYS}
    )


def explode_participants(shifts: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per shift and participant (lead or crew), identified by `inspector_id`."""
    key_cols = ["work_log_id", "inspector_id"]
    participants = tables["work_log_inspector"].unionByName(shifts.select(*key_cols))
    return (
        participants.filter(all_not_null(*key_cols))
        .distinct()
        .join(shifts.drop("inspector_id"), "work_log_id")
    )


def match_to_shifts(df: DataFrame, key_col: str, shifts: DataFrame) -> DataFrame:
    """Range join each row to every shift that its inspector was leading at `inspected_at`.

    Returns `key_col`, `inspector_id`, `inspected_at` and `work_log_id`. The shift start is
    inclusive and the end is exclusive. Open shifts match no rows.
    """
    return range_join(
        df.select(key_col, "inspector_id", "inspected_at"),
        shifts.select("work_log_id", "inspector_id", "started_at", "completed_at"),
        "inspector_id",
        at="inspected_at",
        start="started_at",
        end="completed_at",
    ).drop("started_at", "completed_at")
