"""Null-preserving sort keys and array aggregates. Spark's built-ins drop nulls or put them first."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns in ascending order with nulls last.

    The columns remain accessible as fields, so `min(sort_key(...))` also returns the first row.
    """
    fields = (f"{name} IS NULL AS {name}_is_null, {name}" for name in columns)
    return F.expr(f"struct({', '.join(fields)})")


def collect_distinct_sorted(column: str) -> Column:
    """Collect distinct values in ascending order, keeping one trailing null if any are present."""
    return F.array_sort(F.collect_set(F.struct(column))[column])


def collect_in_order(*columns: str, descending: bool = False) -> Column:
    """Collect rows into an array of structs, sorted by the columns from left to right.

    Each field of the result is an array with one element per row, so the fields stay aligned.
    """
    return F.sort_array(F.collect_list(F.struct(*columns)), asc=not descending)


def null_if_empty(array: Column) -> Column:
    """Return the array, or null if it is empty."""
    return F.when(F.size(array) > 0, array)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]
