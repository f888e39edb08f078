"""Filter predicates shared across jobs. A null flag or code never matches."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatgrade.parameters import ALL

# Recognized code values. Matching is exact; any other value passes through unchanged.
COMPLETED = "COMPLETED"
DETECTED, RESOLVED = "DETECTED", "RESOLVED"
INSTALLATION = "INSTALLATION"
REPLACEMENT = "REPLACEMENT"
VISUAL, THERMAL = "VISUAL", "THERMAL"

# Images whose file name contains this marker are excluded from reports.
EXCLUDED_IMAGE_MARKER = "CCD"

TOP_FOLDER_DEPTH = 2


def is_not_deleted() -> Column:
    """True if the row is not soft-deleted."""
    return ~F.col("is_deleted")


def all_not_null(*columns: str) -> Column:
    """True if all of the columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_completed() -> Column:
    """True if the inspection is completed and not deleted."""
    return is_not_deleted() & (F.col("status") == COMPLETED)


def is_open() -> Column:
    """True if the defect is awaiting repair and not deleted."""
    return is_not_deleted() & (F.col("status") == DETECTED)


def is_installation() -> Column:
    """True if the sticker work is a new installation, which is the billable kind."""
    return F.col("kind") == INSTALLATION


def is_device() -> Column:
    """True if the equipment is a leaf node in the hierarchy."""
    return ~F.col("is_container")


def is_folder() -> Column:
    """True if the equipment is a container for other equipment."""
    return F.col("is_container")


def is_top_folder(max_depth: int = TOP_FOLDER_DEPTH) -> Column:
    """True if the equipment is a non-deleted folder with a depth of at most `max_depth`."""
    return is_not_deleted() & is_folder() & (F.col("equipment_depth") <= max_depth)


def is_printable_image() -> Column:
    """True if the image is not deleted and has a file name without `EXCLUDED_IMAGE_MARKER`."""
    return is_not_deleted() & ~F.col("original_file_name").contains(
        EXCLUDED_IMAGE_MARKER
    )


def has_positive_duration() -> Column:
    """True if the shift ended after it started."""
    return F.col("completed_at") > F.col("started_at")


def in_facility(facility: str) -> Column:
    """True if the equipment's facility name equals `facility`. `ALL` matches every row."""
    return F.lit(True) if facility == ALL else F.col("facility_name") == facility


def under_folder(folder: str) -> Column:
    """True if the equipment path starts with the LIKE pattern `folder`. `ALL` matches every row.

    `_` matches one character and `%` matches any sequence. A backslash escapes the next character;
    a trailing backslash is literal. The match does not have to end at a path separator.
    """
    if folder == ALL:
        return F.lit(True)
    pattern = re.sub(r"\\(.?)", _normalize_like_escape, folder, flags=re.DOTALL)
    return F.col("equipment_path").like(pattern + "%")


def _normalize_like_escape(escape: re.Match) -> str:
    """Drop a backslash that precedes an ordinary character, since Spark's LIKE rejects it."""
    character = escape.group(1) or "\\"
    return "\\" + character if character in "_%\\" else character
