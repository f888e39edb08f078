"""Collations for sorting strings."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In code point order, Ё sorts before А and uppercase before lowercase. In the Russian
# collation, ё sorts with е and case is only a tiebreaker.
Alphabet = Literal["code_point", "russian"]
CODE_POINT, RUSSIAN = get_args(Alphabet)


def collation_sort_keys(
    df: DataFrame, sort_columns: Sequence[str], alphabet: Alphabet
) -> list[Column]:
    """Return sort keys that order `df` by `sort_columns` using the `alphabet` collation.

    Collation ties are broken by code point, so distinct strings are never interleaved.
    """
    dtypes, sort_keys = dict(df.dtypes), []
    for name in sort_columns:
        if alphabet == RUSSIAN and dtypes[name] == "string":
            sort_keys.append(F.collate(name, "ru"))
        sort_keys.append(F.col(name))
    return sort_keys
