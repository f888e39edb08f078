"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

Repeats appear as ties in a suffix array, which `prefix_doubling` builds to the required depth.
Two lossless prefilters exclude most of the corpus: only the first of identical texts is ranked, and
only spans whose minimizer occurs more than once, since no other span can be a repeat.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatgrade.functions.arrays import let
from heatgrade.llm.corpus import DOC_KEY, annotate_documents, doc_key_columns, require
from heatgrade.llm.minimizers import iter_window_runs
from heatgrade.llm.prefix_doubling import (
    BLOCK_POSITIONS,
    INITIAL_DEPTH,
    block_index,
    find_tied_suffixes,
)
from heatgrade.operators.joins import attach
from heatgrade.operators.ordering import with_row_number
from heatgrade.session import overridden
from heatgrade.sources.scratch import distil, materialize

MIN_REPEAT_LENGTH = 100

# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_substrings(
    docs: DataFrame, shortest: int = MIN_REPEAT_LENGTH, first_depth: int = INITIAL_DEPTH
) -> DataFrame:
    """Add or replace `removed`, the maximal spans of repeated bytes, and `kept`, all other bytes.

    A byte is removed if it is part of a substring of `shortest` UTF-8 bytes that also starts
    earlier, either in a document with a smaller id or in the same document. Substrings are matched
    against the original input, may overlap, and never cross document boundaries. A span has a
    0-based `start` and an exclusive `end`, and may split a multi-byte character. Null text is
    treated as empty, and duplicate rows all get the same result. Long text is searched in full, in
    overlapping blocks, and empty input gives empty output.
    """
    require(
        1 <= shortest <= BLOCK_POSITIONS // 2,
        "shortest must lie between 1 and half a block",
    )
    require(first_depth >= 1, "first_depth must be at least 1")
    with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        doc_spans = distil(
            docs.sparkSession, lambda: _find_repeated_spans(docs, shortest, first_depth)
        )
    removed = F.coalesce("spans", F.array())
    content = F.coalesce("doc.text", F.lit("")).cast("binary")
    return annotate_documents(
        docs, doc_spans, {"removed": removed, "kept": _remove_spans(content, removed)}
    )


def _find_repeated_spans(docs: DataFrame, shortest: int, first_depth: int) -> DataFrame:
    flagged_docs = _flag_exact_duplicates(
        docs.filter(F.octet_length("text") >= shortest)
    )
    # Blocks overlap by `shortest` - 1 bytes, so each window of that length fits in exactly one.
    offsets = F.sequence(
        F.lit(0), F.col("size") - shortest, F.lit(BLOCK_POSITIONS - shortest)
    )
    block_offsets = flagged_docs.filter("NOT is_copy").select(
        *DOC_KEY, F.explode(offsets).alias("offset")
    )
    blocks = materialize(
        with_row_number(
            block_offsets.withColumn("order", F.struct("*")), [], ["order"]
        ).select(*block_offsets.columns, F.col("row_no").alias("block"))
    )
    candidates = distil(
        docs.sparkSession, lambda: _find_candidate_spans(docs, blocks, shortest)
    )
    tied_spans = _runs_to_byte_spans(
        find_tied_suffixes(candidates, shortest, first_depth), shortest
    )

    global_to_doc_offset = F.col("offset") - F.col("block") * BLOCK_POSITIONS
    spans = tied_spans.join(blocks, "block").select(
        *DOC_KEY,
        *(
            (F.col(name) + global_to_doc_offset).alias(name)
            for name in ("start", "end")
        ),
    )
    duplicate_spans = flagged_docs.filter("is_copy").selectExpr(
        *DOC_KEY, "0L AS start", "bigint(size) AS end"
    )
    return (
        _merge_spans(spans.unionByName(duplicate_spans), DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _flag_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each `DOC_KEY` with its `size` and `is_copy`, true if an earlier text is identical."""
    metadata_cols = [
        F.octet_length("text").alias("size"),
        F.sha2("text", 256).alias("digest"),
    ]
    digests = materialize(docs.select(*doc_key_columns(), *metadata_cols).distinct())
    first_docs = digests.groupBy("digest").agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    is_copy = (F.struct(*DOC_KEY) != F.col("first")).alias("is_copy")
    return materialize(
        attach(digests, first_docs, ["digest"]).select(*DOC_KEY, "size", is_copy)
    )


def _find_candidate_spans(
    docs: DataFrame, blocks: DataFrame, shortest: int
) -> DataFrame:
    """Return the spans (`start`, `bytes`) whose windows have a minimizer seen more than once."""

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compute_minimizer_runs(batch, shortest) for batch in batches if len(batch)
        )

    doc_bytes = docs.select(
        *doc_key_columns(), F.col("text").cast("binary").alias("bytes")
    )
    block_bytes = materialize(
        attach(doc_bytes, blocks, DOC_KEY, "inner").selectExpr(
            f"block * {BLOCK_POSITIONS} AS start",
            f"substring(bytes, offset + 1, {BLOCK_POSITIONS - 1}) AS bytes",
        )
    )
    repeated_runs = (
        block_bytes.mapInArrow(
            compute_runs, "key long, start long, length long, recurs boolean"
        )
        .withColumn("holders", F.count("*").over(Window.partitionBy("key")))
        .filter("recurs OR holders > 1")
    )
    return (
        block_bytes.select(block_index("start"), "bytes")
        .join(materialize(_runs_to_byte_spans(repeated_runs, shortest)), "block")
        .withColumn("within", F.col("start") % BLOCK_POSITIONS)
        .selectExpr("start", "substring(bytes, within + 1, end - start) AS bytes")
    )


def _compute_minimizer_runs(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the batch's window runs, each with a shuffle `key` for matching across batches.

    Only the first run of each minimizer in a batch is keyed by that minimizer. The others are known
    repeats and are keyed by position, so a frequent passage does not become a hot key.
    """
    parts = [
        (r.minimizer, r.start, r.length, r.recurs)
        for r in iter_window_runs(batch, width)
    ]
    minimizer, start, length, is_repeat = map(np.concatenate, zip(*parts))
    distinct = np.unique_all(minimizer)
    key = start.copy()
    key[distinct.indices] = distinct.values
    is_repeat |= distinct.counts[distinct.inverse_indices] > 1
    return pa.record_batch(
        {"key": key, "start": start, "length": length, "recurs": is_repeat}
    )


def _runs_to_byte_spans(runs: DataFrame, width: int) -> DataFrame:
    """Return the merged byte spans covered by the windows that start in `runs`, per `block`."""
    end = (F.col("start") + F.col("length") + width - 1).alias("end")
    return _merge_spans(runs.select(block_index("start"), "start", end), ["block"])


def _merge_spans(spans: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans within each `group_cols` group."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(window))
        .groupBy(*group_cols, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of `content` outside `spans`, which must be sorted."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        parts = F.zip_with(
            starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
        )
        # `array_join` only accepts strings; the casts leave the bytes unchanged.
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    return let(content, concat_gaps)
