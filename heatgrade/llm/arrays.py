"""Array expressions that Spark does not provide."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatgrade.functions.arrays import let

_SUM_BLOCK_SIZE = 256


def literal_array(values: Sequence[int | float], element_type: str) -> Column:
    """Build a constant array that adds a single literal to the query plan, regardless of length."""
    serialized = F.lit(json.dumps(list(values)).strip("[]"))
    return F.array_remove(F.split(serialized, ", "), "").cast(f"array<{element_type}>")


def positions(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1; empty if `count` is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def append_block(sums: Column, block: Column) -> Column:
        running_total = F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))
        block_sums = F.aggregate(
            block,
            F.array(running_total),
            lambda acc, x: F.array_append(acc, _last_element(acc) + x),
        )
        return F.concat(sums, F.slice(block_sums, 2, _SUM_BLOCK_SIZE))

    def split_into_blocks(array: Column) -> Column:
        block_indices = positions(F.ceil(F.size(array) / _SUM_BLOCK_SIZE).cast("int"))
        return F.transform(
            block_indices,
            lambda i: F.slice(array, i * _SUM_BLOCK_SIZE + 1, _SUM_BLOCK_SIZE),
        )

    return F.aggregate(
        let(values, split_into_blocks), F.array().cast("array<int>"), append_block
    )


def _last_element(values: Column) -> Column:
    return F.element_at(values, -1)
