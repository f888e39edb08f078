"""Detect hot keys that would skew a shuffle, and join their rows separately.

Adaptive query execution splits a skewed partition only in some plans, and only after all its rows
have been shuffled. Here, rows with a hot key are not shuffled at all.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.operators.ordering import hash_bucket, find_hot_buckets


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the exact values of `key`, including null, that are too frequent for one task.

    Only rows in the buckets from `find_hot_buckets` are counted by key, so a table without skew
    is scanned once with minimal shuffle. There are at most four hot keys per shuffle partition, or
    one per five million rows. `df` is scanned up to twice, so it should be materialized.
    """
    hot_buckets, max_group_rows = find_hot_buckets(df, [key])
    if not hot_buckets:
        return []
    key_counts = (
        df.filter(hash_bucket(df, [key]).isin(hot_buckets)).groupBy(key).count()
    )
    return [
        row[key]
        for row in key_counts.filter(F.col("count") > max_group_rows)
        .orderBy(key)
        .collect()
    ]


def null_safe_isin(key: str, values: list[Any]) -> Column:
    """Test whether column `key` is in `values`, which may include null. Never evaluates to null."""
    return F.coalesce(
        F.col(key).isin(*(v for v in values if v is not None)), F.lit(False)
    ) | (F.isnull(key) & F.lit(None in values))


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join a materialized `df` to a lookup table of any size, unique on `key`.

    The few `lookup` rows with hot keys are broadcast, so their matches in `df` are not shuffled.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup, key, how)
    is_hot = null_safe_isin(key, hot_keys)
    hot_joined_df = df.filter(is_hot).join(F.broadcast(lookup.filter(is_hot)), key, how)
    return df.filter(~is_hot).join(lookup, key, how).unionByName(hot_joined_df)
