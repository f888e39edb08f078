"""Match equipment to many areas in a single join.

An area is a plant name, a facility and a folder, with the semantics of `in_facility` and
`under_folder`. Testing every folder pattern against every path in its plant would be quadratic.
Instead, each pattern has a shape: the length of its prefix before the first `%` and the positions
of its `_` wildcards. Each path is truncated and masked to every shape used at its facility, then
equi-joined to the patterns on the remaining literal characters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.operators.joins import attach
from heatgrade.parameters import ALL

_FACILITY_KEY = ["plant_name", "_facility"]
_PATTERN_SHAPE_COLUMNS = ["_length", "_blanks"]


def join_areas_to_equipment(areas: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return one row per area and matching `equipment_id`.

    `areas` must have `plant_name`, `facility` and `folder`. A null facility or folder means `ALL`.
    """
    patterns = _with_folder_patterns(areas)
    path = F.coalesce("equipment_path", F.lit(""))
    prefix = F.left(path, F.col("_length"))
    literal_chars = F.filter(
        F.split(prefix, ""), lambda _, i: ~F.array_contains("_blanks", i)
    )
    match_key = F.when(F.size("_blanks") == 0, prefix).otherwise(
        F.array_join(literal_chars, "")
    )
    facilities = F.array_distinct(F.array_compact(F.array("facility_name", F.lit(ALL))))
    keyed_equipment = (
        equipment.withColumn("_facility", F.explode(facilities))
        .transform(
            attach,
            patterns.select(*_FACILITY_KEY, *_PATTERN_SHAPE_COLUMNS).distinct(),
            _FACILITY_KEY,
            "inner",
        )
        .filter(F.length(path) >= F.col("_length"))
        .select(
            *_FACILITY_KEY,
            *_PATTERN_SHAPE_COLUMNS,
            match_key.alias("_letters"),
            "equipment_id",
            "equipment_path",
        )
    )
    return (
        keyed_equipment.join(
            patterns, [*_FACILITY_KEY, *_PATTERN_SHAPE_COLUMNS, "_letters"]
        )
        .filter(F.isnull("_like") | F.like("equipment_path", "_like"))
        .select(*areas.columns, "equipment_id")
    )


def _with_folder_patterns(areas: DataFrame) -> DataFrame:
    """Add each folder's shape, prefix literals (`_letters`) and full LIKE pattern (`_like`)."""
    # Each token (`sign`) is a single character, optionally preceded by an escaping backslash.
    tokens = F.regexp_extract_all(
        F.nullif("folder", F.lit(ALL)), F.lit(r"(?s)\\.|."), 0
    )
    terminated_tokens = F.array_append(F.coalesce("_signs", F.array()), "%")
    prefix = F.slice(
        terminated_tokens, 1, F.array_position(terminated_tokens, "%").cast("int") - 1
    )
    wildcard_positions = F.transform("_head", lambda sign, i: F.when(sign == "_", i))
    literal_chars = F.transform(
        F.array_remove("_head", "_"), lambda sign: F.right(sign, F.lit(1))
    )
    return (
        areas.withColumn("_signs", tokens)
        .withColumn("_head", prefix)
        .select(
            *areas.columns,
            F.coalesce("facility", F.lit(ALL)).alias("_facility"),
            F.size("_head").alias("_length"),
            F.array_compact(wildcard_positions).alias("_blanks"),
            F.array_join(literal_chars, "").alias("_letters"),
            F.concat(
                F.array_join(F.transform("_signs", _escape_for_like), ""), F.lit("%")
            ).alias("_like"),
        )
    )


def _escape_for_like(sign: Column) -> Column:
    """Escape a token for Spark's LIKE, where only wildcards and backslashes may be escaped."""
    character = F.right(sign, F.lit(1))
    needs_escape = character.isin("_", "%", "\\") & ~sign.isin("_", "%")
    return F.when(needs_escape, F.concat(F.lit("\\"), character)).otherwise(character)
