"""Non-negative numbers as text, for those that are too long for a decimal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatgrade.functions.arrays import let

# So many last digits are calculated with. They outweigh any measure, so at most 1 is carried.
_TAIL_DIGITS = 12
_TAIL_UNIT = 10**_TAIL_DIGITS


def numeric_sort_key(text: Column) -> Column:
    """A struct that holds the `text` and compares like its number; a null text is the lowest.

    Texts that are compared must have equally many decimals and no needless zeros in front.
    """
    return let(
        text,
        lambda bound: F.struct(F.length(bound).alias("length"), bound.alias("text")),
    )


def subtract_from_digits(
    digits: Column, measure: Column, places: int, *, halves_to_even: bool
) -> Column:
    """A run of digits minus a measure that is no larger, rounded to `places` > 0 decimals."""
    rounded = F.bround if halves_to_even else F.round

    def difference(padded: Column) -> Column:
        head = F.left(padded, F.length(padded) - _TAIL_DIGITS)
        tail = F.right(padded, F.lit(_TAIL_DIGITS)).cast(f"decimal({_TAIL_DIGITS},0)")
        return let(
            rounded(tail - measure, places),
            lambda low: _join_with_carry(head, low, places),
        )

    text = let(F.concat(F.lit("0" * (_TAIL_DIGITS + 1)), digits), difference)
    return F.regexp_replace(text, "^0+(?=[0-9])", "")


def _join_with_carry(head: Column, tail: Column, places: int) -> Column:
    """The digits of `head`, after any borrow or carry of `tail`, and then those of `tail`."""
    carried = (
        F.when(tail < 0, _increment_digits(head, -1, rolling="0", into="9"))
        .when(tail >= _TAIL_UNIT, _increment_digits(head, 1, rolling="9", into="0"))
        .otherwise(head)
    )
    low = F.pmod(tail, F.lit(_TAIL_UNIT)).cast(
        f"decimal({_TAIL_DIGITS + places},{places})"
    )
    return F.concat(carried, F.lpad(low.cast("string"), _TAIL_DIGITS + 1 + places, "0"))


def _increment_digits(digits: Column, step: int, *, rolling: str, into: str) -> Column:
    """Add `step`, 1 or -1: the `rolling` digits at the end turn over, the one before changes."""
    stem = F.rtrim(digits, F.lit(rolling))
    changed = (F.right(stem, F.lit(1)).cast("int") + step).cast("string")
    turned = F.repeat(F.lit(into), F.length(digits) - F.length(stem))
    return F.concat(F.left(stem, F.length(stem) - 1), changed, turned)
