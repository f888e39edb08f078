"""Parsing of the free-text indicator sticker readings entered by inspectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatgrade.functions.numerals import subtract_from_digits

# Match ASCII digits only. Signs, commas and decimal points are treated as delimiters.
NUMBER_PATTERN = "[0-9]+"


def _extract_first_number() -> Column:
    return F.regexp_substr("t_sticker", F.lit(NUMBER_PATTERN))


def first_number() -> Column:
    """Parse the first number as the sticker temperature: 100 for `>100`, 70 for `70-90`."""
    return _extract_first_number().cast("double")


def largest_number() -> Column:
    """Return the largest number in the sticker text."""
    numbers = F.regexp_extract_all("t_sticker", F.lit(NUMBER_PATTERN), 0)
    return F.array_max(numbers.cast("array<double>"))


def reached_limit() -> Column:
    """True if the sticker temperature is at or above the maximum permitted temperature."""
    return first_number() >= F.col("t_max")


def sticker_excess() -> Column:
    """Return how far the sticker temperature exceeds the limit; 0 if not, or if either is null."""
    # Both operands are whole numbers of thousandths, so only the division introduces rounding.
    excess_thousandths = first_number() * 1000 - (F.col("t_max") * 1000).cast("double")
    return F.greatest(excess_thousandths / 1000, F.lit(0.0))


def exact_excess(scale: int, *, halves_to_even: bool) -> Column:
    """Return `sticker_excess` as a string with `scale` decimal places, exact at any magnitude.

    The result is null if the limit is not reached.
    """
    excess = subtract_from_digits(
        _extract_first_number(), F.col("t_max"), scale, halves_to_even=halves_to_even
    )
    return F.when(reached_limit(), excess)
