"""Column expressions for equipment and unit names, paths and classes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = " > "

# Equipment types containing this keyword (case-sensitive) are motors; all others are switchgear.
MOTOR_KEYWORD = "двигатель"
MOTOR, PANEL = "MOTOR", "PANEL"

UNIT_PLACEHOLDER = " --- "

# Phase letters may be entered in Cyrillic or Latin, with any kind of whitespace between words.
CYRILLIC_PHASES, LATIN_PHASES = "авс", "abc"
WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"


def full_equipment_name() -> Column:
    """Concatenate the facility name and equipment path; null if either is null."""
    return F.concat("facility_name", F.lit(PATH_SEPARATOR), "equipment_path")


def flat_path() -> Column:
    """Return the full equipment name with each path separator replaced by a space."""
    return F.replace(full_equipment_name(), F.lit(PATH_SEPARATOR), F.lit(" "))


def folder_label() -> Column:
    """Return a device's grouping label: its path without its own name, separated by dashes.

    The name is removed wherever it follows a separator, so `Hall > Bay2 > Bay` becomes `Hall2`.
    """
    parent_path = F.replace(
        "equipment_path", F.concat(F.lit(PATH_SEPARATOR), "name"), F.lit("")
    )
    return F.replace(parent_path, F.lit(" >"), F.lit(" -"))


def equipment_class() -> Column:
    """Classify equipment as `MOTOR` or `PANEL` based on its type name."""
    return F.when(
        F.col("equipment_type_name").contains(MOTOR_KEYWORD), MOTOR
    ).otherwise(PANEL)


def unit_or_placeholder() -> Column:
    """Return the unit name, or `UNIT_PLACEHOLDER` if it is null."""
    return F.coalesce("unit_name", F.lit(UNIT_PLACEHOLDER))


def unit_key() -> Column:
    """Normalize the unit name: lowercase it, remove whitespace and unify phase homoglyphs."""
    return F.translate(
        F.lower("unit_name"), CYRILLIC_PHASES + WHITESPACE_CHARS, LATIN_PHASES
    )
