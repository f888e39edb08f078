"""Line-level deduplication of repeated text such as menus, footers and mirrored paragraphs.

Every sliding window of consecutive lines is hashed. The first occurrence of a window in the corpus
is kept, and lines covered by any later occurrence are removed. Only hashes and line numbers are
shuffled to find duplicates, and frequent windows are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.arrays import let
from heatgrade.llm.arrays import positions
from heatgrade.llm.corpus import DOC_KEY, annotate_documents, doc_key_columns, require
from heatgrade.operators.joins import attach
from heatgrade.sources.scratch import materialize

WINDOW_LINES = 3

# Use two 64-bit hashes, because a single one would collide across billions of windows.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate line windows from `text`, and add `n_lines` and `n_removed_lines`.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by document id, then
    line number, and duplicates are detected on the original input. All-blank windows never count as
    duplicates, and text shorter than a window is unchanged. Null text stays null and has zero
    lines; text with every line removed becomes empty. Duplicate rows all get the same result. Other
    columns are preserved, cost is proportional to text length, and empty input gives empty output.
    """
    counts = {"n_lines": _line_count(), "n_removed_lines": F.array_size("covered")}
    count_columns = {
        name: F.coalesce(count, F.lit(0)).cast("long") for name, count in counts.items()
    }
    return annotate_documents(
        docs,
        find_duplicate_lines(docs, window),
        {"text": _remaining_text(), **count_columns},
    )


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Like `remove_repeated_lines`, but omit the counts and drop documents with every line removed."""
    has_remaining_lines = F.isnull("covered") | (F.size("covered") < _line_count())
    return annotate_documents(
        docs,
        find_duplicate_lines(docs, window),
        {"text": _remaining_text()},
        has_remaining_lines,
    )


def find_duplicate_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Return the zero-based line numbers `covered` by duplicate windows, per affected document."""
    require(window >= 1, "a window needs at least one line")
    windows = materialize(_windows(docs, window))
    location = F.struct(*DOC_KEY, "line")
    duplicate_windows = (
        windows.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(location).alias("first"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    window_line_numbers = F.sequence(F.col("line"), F.col("line") + window - 1)
    return (
        attach(windows, duplicate_windows, _DIGEST_COLUMNS, "inner")
        .filter(location != F.col("first"))
        .select(*DOC_KEY, F.explode(window_line_numbers).alias("line"))
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("line").alias("covered"))
    )


def _windows(docs: DataFrame, window: int) -> DataFrame:
    window_lines = [F.col("lines")[F.col("line") + offset] for offset in range(window)]
    digests = [
        F.xxhash64(F.lit(salt), *window_lines).alias(name)
        for salt, name in enumerate(_DIGEST_COLUMNS)
    ]
    return (
        docs.select(*doc_key_columns(), F.split("text", "\n").alias("lines"))
        .withColumn("line", F.explode(positions(F.size("lines") - window + 1)))
        .filter(F.concat(*window_lines).rlike(r"\S"))
        .select(*DOC_KEY, "line", *digests)
    )


def _line_count() -> Column:
    return F.array_size(F.split("doc.text", "\n"))


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(positions(F.size(lines)), "covered")
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    deduplicated_text = F.when(
        F.isnotnull("covered"), let(F.split("doc.text", "\n"), join_remaining_lines)
    )
    return deduplicated_text.otherwise(F.col("doc.text"))
