"""A date range and the three timestamp filters that reports derive from it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatgrade.functions.times import start_of_day
from heatgrade.parameters import check_type


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first_day` to `last_day`.

    The predicates compare the raw timestamp column with constants to allow predicate pushdown.
    """

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        check_type("first_day", self.first_day, date)
        check_type("last_day", self.last_day, date)

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a range such as `2026-02-01..2026-02-28`."""
        first_day, last_day = map(date.fromisoformat, text.split(".."))
        return cls(first_day, last_day)

    @property
    def start(self) -> Column:
        """The timestamp at 00:00 on `first_day`."""
        return start_of_day(self.first_day)

    @property
    def end(self) -> Column:
        """The timestamp at 00:00 on the day after `last_day`."""
        return start_of_day(F.date_add(F.lit(self.last_day), 1))

    def whole_days(self, timestamp_col: str) -> Column:
        """Match timestamps from `start` (inclusive) to `end` (exclusive)."""
        return (F.col(timestamp_col) >= self.start) & (F.col(timestamp_col) < self.end)

    def through_next_midnight(self, timestamp_col: str) -> Column:
        """Match timestamps from `start` to `end`, both inclusive."""
        return F.col(timestamp_col).between(self.start, self.end)

    def to_last_midnight(self, timestamp_col: str) -> Column:
        """Match timestamps from `start` to 00:00 on `last_day`, both inclusive."""
        return F.col(timestamp_col).between(self.start, start_of_day(self.last_day))

    def days(self) -> Column:
        """Return an array of all dates, or null (explodes to no rows) if the period is reversed."""
        return _date_sequence("DAY", F.lit(self.first_day), F.lit(self.last_day))

    def months(self) -> Column:
        """Return an array with the first day of each month that overlaps the period."""
        first, last = (
            F.lit(day.replace(day=1)) for day in (self.first_day, self.last_day)
        )
        return _date_sequence("MONTH", first, last)


def _date_sequence(unit: str, first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last, F.expr(f"INTERVAL 1 {unit}")))
