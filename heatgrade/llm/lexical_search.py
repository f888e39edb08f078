"""Exact top-k search using integer BM25 scores, pruned with hashed max-sketches.

The index is partitioned by document rather than by term, so frequent terms and duplicate documents
cannot cause skew. Each task computes score upper bounds for a batch of documents from their
sketches, then computes exact scores in descending bound order until no bound reaches the query's
k-th best score. Only each task's top k rows per query are shuffled.

Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
N is the number of documents with at least one term and L is their total term count. A term with
document frequency df has weight floor(1000 ln((2N + 2) / (2 df + 1))). If it occurs tf times in a
document of n terms, its impact is 10^9 tf div (1000 tf + k1 m), with m = 100 - b + (b n N div L).
A score is the sum of weight times impact over the query's terms, including repeated terms.
"""

import heapq
import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.llm.buffers import (
    lengths_to_offsets,
    pack_strings,
    find_runs,
    split_batch,
    unpack_strings,
)
from heatgrade.llm.corpus import require, text_or_empty
from heatgrade.llm.max_sketch import (
    CELL_UNIT,
    hash_terms,
    build_sketches,
    lookup_upper_bounds,
)
from heatgrade.operators.joins import attach, union_all
from heatgrade.operators.ordering import top_n_per_group, total, with_running_aggregates
from heatgrade.sources.scratch import materialize
from heatgrade.sources.sinks import create_empty_df

# Target size of a query block sent to the tasks, in bytes of terms. Its last query may exceed this.
BLOCK_BYTES = 1 << 20

RESULT_SCHEMA = "query_id long, rank int, doc_id long, score long"

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maps each byte to its normalised form, or to 0 if it is a term separator.
_BYTE_NORMALISATION_TABLE = np.array(
    [
        bytes([code]).lower()[0] * (code > 127 or chr(code).isalnum())
        for code in range(256)
    ],
    np.uint8,
)

_MAX_BATCH_BYTES = 4 << 20
_MAX_BATCH_LOOKUPS = 16 << 20
_TASKS_PER_MERGE = 1_000


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: saturation `k1` in tenths and length normalisation `b` in hundredths."""

    k1: int = 8
    b: int = 75

    def __post_init__(self) -> None:
        require(
            self.k1 >= 0 and 0 <= self.b <= 100,
            "k1 must not be negative, and b is 0 to 100",
        )


class SketchIndex(NamedTuple):
    """A search index of two materialized tables, reusable across searches.

    `documents` holds each `doc_id` with its distinct space-separated `terms`, their `impacts` as
    32-bit integers and its `sketch`. `weights` holds the IDF `weight` of each `term`.
    """

    documents: DataFrame
    weights: DataFrame


class Query(NamedTuple):
    """A query's distinct `terms`, with `weights` multiplied by each term's count in the query."""

    query_id: int | None
    text_hash: int
    terms: list[bytes]
    weights: list[int]


def build_index(docs: DataFrame, scoring: BM25Params = BM25Params()) -> SketchIndex:
    """Index the full `text` of every row by `doc_id`; other columns are ignored.

    Duplicate rows are indexed as separate documents. Null or empty text has no terms and never
    matches. Each text becomes a single index row, so memory use is proportional to its length.
    """
    texts = docs.select(F.col("doc_id").cast("long"), _valid_text().alias("text"))
    doc_lengths = texts.select(F.arrow_udf(_count_terms, "long")("text").alias("n"))
    num_docs, total_terms = doc_lengths.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()

    def length_norm(doc_length: int) -> int:
        return scoring.k1 * (
            100 - scoring.b + scoring.b * doc_length * num_docs // (total_terms or 1)
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_index_entries(chunk, length_norm)
                for chunk in split_batch(batch, "text", _MAX_BATCH_BYTES)
            )

    indexed_docs = materialize(
        texts.mapInArrow(
            index_partition, "doc_id long, terms string, impacts binary, sketch binary"
        )
    )
    grouped_by_term = indexed_docs.select(
        F.explode(F.split("terms", " ")).alias("term")
    ).groupBy("term")
    idf_weight = F.floor(1000 * F.log((2.0 * num_docs + 2) / (2.0 * F.count("*") + 1)))
    return SketchIndex(
        indexed_docs, materialize(grouped_by_term.agg(idf_weight.alias("weight")))
    )


def search(
    index: SketchIndex, queries: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the top `k` documents with a positive score for each `query_id` and `text` in `queries`.

    The result follows `RESULT_SCHEMA`. Ranks start at 1, and ties are broken by ascending `doc_id`,
    nulls first. Queries are deduplicated, and different texts with the same id (including null) are
    ranked separately. A query with no indexed terms returns no rows, as does an empty index or
    query table. The index is scanned once per query block.
    """
    require(k >= 1 and block_bytes >= 1, "k and block_bytes must be positive")
    blocks = materialize(
        _assign_query_blocks(_weight_query_terms(queries, index.weights), block_bytes),
        "block",
    )
    results = [create_empty_df(queries.sparkSession, RESULT_SCHEMA)]
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        block = (
            blocks.filter(F.col("block") == block_id).select(*Query._fields).toArrow()
        )
        task_results = top_k_per_task(
            index, [Query(**row) for row in block.to_pylist()], k
        )
        results.append(materialize(_merge_top_k(task_results, k)))
    return union_all(results)


def top_k_per_task(index: SketchIndex, query_block: list[Query], k: int) -> DataFrame:
    """Return each task's top `k` documents per query, with the number of documents it `rescored`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sorted({term for query in query_block for term in query.terms})
        term_hashes = hash_terms(vocabulary)
        term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}
        collectors = [
            _TopKCollector(query, [term_to_id[term] for term in query.terms], k)
            for query in query_block
        ]
        for batch in batches:
            for chunk in split_batch(
                batch, "terms", _MAX_BATCH_BYTES, _MAX_BATCH_LOOKUPS // len(term_to_id)
            ):
                impact_bounds = lookup_upper_bounds(chunk["sketch"], term_hashes)
                read_entry = _make_entry_reader(chunk)
                for collector in collectors:
                    collector.offer(impact_bounds, read_entry)
        rows = [row for collector in collectors for row in collector.rows()]
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema(dict.fromkeys(columns, pa.int64()))
        )

    columns = ("query_id", "text_hash", "doc_id", "score", "rescored")
    return index.documents.mapInArrow(
        search_partition, ", ".join(f"{name} long" for name in columns)
    )


class _TopKCollector:
    """Collects the top k documents for one query within one task."""

    def __init__(self, query: Query, term_ids: list[int], k: int):
        self._query = query
        self._term_numbers = np.array(term_ids)
        self._cell_weights = np.array(query.weights) * CELL_UNIT
        # Min-heap of (score, tie-breaker, doc_id). A score of 0 never replaces a placeholder.
        self._best = [(0, math.inf, None)] * k
        self._rescored = 0

    def offer(
        self, impact_bounds: np.ndarray, read_entry: Callable[[int], tuple]
    ) -> None:
        """Rescore a batch in descending bound order, stopping once bounds fall below the k-th score."""
        score_bounds = np.einsum(
            "t,td->d", self._cell_weights, impact_bounds[self._term_numbers]
        )
        candidates = np.flatnonzero(score_bounds >= max(self._best[0][0], 1))
        for row in candidates[np.argsort(-score_bounds[candidates])].tolist():
            if score_bounds[row] < self._best[0][0]:
                break
            doc_id, impacts = read_entry(row)
            term_weights = zip(self._query.terms, self._query.weights)
            score = sum(
                weight * impacts[term]
                for term, weight in term_weights
                if term in impacts
            )
            sort_key = score, math.inf if doc_id is None else -doc_id
            if sort_key > self._best[0][:2]:
                heapq.heapreplace(self._best, (*sort_key, doc_id))
            self._rescored += 1

    def rows(self) -> list[dict]:
        """Return the collected documents as unordered result rows."""
        query_key = {
            "query_id": self._query.query_id,
            "text_hash": self._query.text_hash,
        }
        return [
            {**query_key, "doc_id": doc_id, "score": score, "rescored": self._rescored}
            for score, _, doc_id in self._best
            if score
        ]


def _make_entry_reader(entries: pa.RecordBatch) -> Callable[[int], tuple]:
    """Return a cached reader that lazily decodes a row into its `doc_id` and impacts by term."""

    @cache
    def read_entry(row: int) -> tuple[int | None, dict[bytes, int]]:
        terms = entries["terms"][row].as_buffer().to_pybytes().split(b" ")
        impacts = np.frombuffer(entries["impacts"][row].as_buffer(), "<u4")
        return entries["doc_id"][row].as_py(), dict(zip(terms, impacts.tolist()))

    return read_entry


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _count_terms(texts: pa.Array) -> pa.Array:
    counts = [np.empty(0, np.int64)]
    for chunk in split_batch(
        pa.record_batch({"text": texts}), "text", _MAX_BATCH_BYTES
    ):
        data, text_offsets = unpack_strings(chunk["text"])
        starts, _ = find_runs(_BYTE_NORMALISATION_TABLE[data] > 0, text_offsets)
        counts.append(np.diff(np.searchsorted(starts, text_offsets)))
    return pa.array(np.concatenate(counts))


def _build_index_entries(
    texts: pa.RecordBatch, length_norm: Callable[[int], int]
) -> pa.RecordBatch:
    """Build the index rows for a batch of documents, dropping documents with no terms."""
    data, text_offsets = unpack_strings(texts["text"])
    normalised = _BYTE_NORMALISATION_TABLE[data]
    starts, ends = find_runs(normalised > 0, text_offsets)
    doc_lengths = np.diff(np.searchsorted(starts, text_offsets))
    tokens = pack_strings(
        normalised[normalised > 0], lengths_to_offsets(ends - starts)
    ).dictionary_encode()

    doc_term_keys = (
        np.arange(len(texts)).repeat(doc_lengths) << 32 | tokens.indices.to_numpy()
    )
    unique_keys, tf = np.unique(doc_term_keys, return_counts=True)
    doc_indices = unique_keys >> 32
    term_ids = unique_keys & 0xFFFFFFFF
    impacts = (
        10**9
        * tf
        // (
            1000 * tf + np.array([*map(length_norm, doc_lengths.tolist())])[doc_indices]
        )
    )

    distinct_term_counts = np.bincount(doc_indices, minlength=len(texts))
    offsets = lengths_to_offsets(distinct_term_counts)
    term_lists = pa.LargeListArray.from_arrays(
        offsets, tokens.dictionary.take(term_ids)
    )
    term_hashes = hash_terms(tokens.dictionary.to_numpy(zero_copy_only=False))[
        :, term_ids
    ]
    entries = {
        "doc_id": texts["doc_id"],
        "terms": pc.binary_join(term_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        ),
        "impacts": pack_strings(impacts.astype("<u4"), offsets).cast(pa.binary()),
        "sketch": build_sketches(distinct_term_counts, term_hashes, impacts).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(entries).filter(distinct_term_counts > 0)


def _weight_query_terms(queries: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the `Query` fields and size in bytes of each query, dropping unknown and zero-weight terms."""
    query_key = ["query_id", "text_hash"]
    lowercase_text = F.translate(
        _valid_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    term_counts = (
        queries.select(F.col("query_id").cast("long"), "text")
        .distinct()
        .withColumn("text_hash", F.xxhash64("text"))
        .select(
            *query_key,
            F.explode(
                F.regexp_extract_all(lowercase_text, F.lit(_TERM_PATTERN), 0)
            ).alias("term"),
        )
        .groupBy(*query_key, "term")
        .count()
    )
    term = F.col("term").cast("binary")
    weight = F.col("weight") * F.col("count")
    return (
        attach(term_counts, weights.filter("weight > 0"), ["term"], "inner")
        .groupBy(*query_key)
        .agg(
            F.collect_list(
                F.struct(term.alias("terms"), weight.alias("weights"))
            ).alias("entries"),
            F.sum(F.length(term) + 8).alias("bytes"),
        )
        .select(*query_key, "entries.terms", "entries.weights", "bytes")
    )


def _assign_query_blocks(weighted_queries: DataFrame, block_bytes: int) -> DataFrame:
    with_offsets = with_running_aggregates(
        weighted_queries, [], ["query_id", "text_hash"], before=total("bytes")
    )
    return with_offsets.withColumn("block", F.expr(f"before DIV {block_bytes}"))


def _merge_top_k(task_results: DataFrame, k: int) -> DataFrame:
    """Merge the per-task top `k` in two stages, so no single task reads rows from all the others."""
    query_key = ["query_id", "text_hash"]
    order_by = [F.desc("score"), F.asc_nulls_first("doc_id")]
    bucketed = task_results.withColumn(
        "heat", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    partial_top_k = top_n_per_group(
        bucketed, [*query_key, "heat"], order_by, k, "place"
    )
    return top_n_per_group(partial_top_k, query_key, order_by, k, "rank").select(
        "query_id", "rank", "doc_id", "score"
    )
