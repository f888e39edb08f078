"""Exact comparison and rounding of decimal ratios, avoiding lossy division."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Ratio:
    """A ratio of two decimals, `numerator / denominator`, with a positive denominator.

    Readings often fall exactly on a threshold. In floating point, 25.6 / 0.8² is slightly below
    40, and Spark's decimal division also rounds. Cross-multiplication avoids both errors.
    """

    numerator: Column
    denominator: Column

    @classmethod
    def whole(cls, value: Column) -> Ratio:
        """Create a ratio with denominator 1 from a decimal."""
        return cls(value, F.lit(1))

    def __sub__(self, other: Column | Decimal | int) -> Ratio:
        return Ratio(self.numerator - self.denominator * other, self.denominator)

    def __gt__(self, other: Column | Decimal | int) -> Column:
        return self.numerator > self.denominator * other

    def __ge__(self, other: Column | Decimal | int) -> Column:
        return self.numerator >= self.denominator * other

    def as_double(self) -> Column:
        """Convert to a double for display and statistics. Sign and equality to 0 are exact."""
        return F.try_divide(
            self.numerator.cast("double"), self.denominator.cast("double")
        )

    def rounded(self, scale: int, *, halves_to_even: bool = True) -> Column:
        """Round to a decimal with `scale` places. Ties go to even, or toward +inf if disabled."""
        quantum = Decimal(1).scaleb(-scale)
        step = self.denominator * quantum
        # Add half a step and floor to a multiple of two steps to get the even candidate. Use the
        # next odd value if the remainder exceeds one step; exactly one step is a tie.
        shifted = self.numerator + self.denominator * (quantum / 2)
        remainder = F.pmod(shifted, step * 2)
        even_steps = ((shifted - remainder) / step).cast("decimal(28,0)")
        is_odd = remainder > step if halves_to_even else remainder >= step
        return (even_steps + is_odd.cast("tinyint")) * quantum
