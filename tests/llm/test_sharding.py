"""Tests for size-balanced sharding using histogram sort."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from heatgrade.llm import queries
from heatgrade.llm.sharding import (
    find_splitters,
    shard_documents,
    shard_rows,
    write_shards,
)
from tests.llm.support import (
    assert_preserves_input_columns,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import get_physical_plan, collect_tuples
from tests.support.tables import create_df


def assert_sorted_and_contiguous(sharded):
    assignments = collect_tuples(sharded, "shard", "slot", "sort_key")
    assert [key for *_, key in assignments] == sorted(key for *_, key in assignments)
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def get_shard_sizes(sharded):
    sizes = Counter()
    for shard, size in collect_tuples(sharded, "shard", "size"):
        sizes[shard] += size
    return sizes


@pytest.mark.parametrize("spread", [2**63, 5000, 40])
def test_splitters_have_exact_counts_and_are_within_tolerance_or_optimal(spark, spread):
    rng = random.Random(spread)
    rows = [(rng.randrange(-spread, spread), rng.randint(1, 50)) for _ in range(3000)]
    splitters = find_splitters(
        create_df(spark, "sort_key long, size long", rows), 7, 0.01
    )
    target_size = sum(size for _, size in rows) / 7
    candidate_offsets = [
        sum(size for key, size in rows if key < bound)
        for bound in {key for key, _ in rows}
    ]
    assert len(splitters) == 6
    for shard, splitter in enumerate(splitters, start=1):
        sizes_below = [size for key, size in rows if key < splitter.key]
        assert (splitter.bytes_below, splitter.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        min_error = min(
            abs(offset - shard * target_size) for offset in candidate_offsets
        )
        assert abs(splitter.bytes_below - shard * target_size) <= max(
            0.01 * target_size, min_error
        )


def test_balances_skewed_duplicates_with_single_shuffle(spark):
    rows = [(n, generate_text(n if n % 3 else 0, 5)) for n in range(3000)]
    sharded = shard_documents(create_df(spark, "doc_id long, text string", rows), 5)
    assert get_physical_plan(sharded).count("Exchange") == 1
    sharded = sharded.toArrow()
    sizes = get_shard_sizes(sharded)
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert max(sizes.values()) / min(sizes.values()) < 1.01
    assert_sorted_and_contiguous(sharded)


def reference_sharding(rows, n_shards):
    """Sort all rows in memory and split at the valid boundaries closest to the target offsets."""

    def hash64(data):
        return int.from_bytes(xxh64_digest(data, 42), signed=True)

    def sort_key(row):
        text_hash = hash64(row[1].encode()) % 2**40
        return (text_hash + 2**39) % 2**40, hash64(row[0].to_bytes(8, "little")) % 2**24

    ids, texts = zip(*sorted(rows, key=sort_key))
    sizes = [len(text.encode()) + 16 for text in texts]
    text_counts = Counter(texts)
    offsets = [0, *accumulate(sizes)]
    valid_boundaries = [
        i
        for i in range(1, len(ids))
        if texts[i - 1] != texts[i] or text_counts[texts[i]] * sizes[i] > max(sizes)
    ]
    targets = (offsets[-1] * shard / n_shards for shard in range(1, n_shards))
    boundaries = [
        0,
        *(
            min(valid_boundaries, key=lambda i: abs(offsets[i] - target))
            for target in targets
        ),
        len(ids),
    ]
    return sorted(
        (doc_id, shard, slot)
        for shard in range(n_shards)
        for slot, doc_id in enumerate(ids[boundaries[shard] : boundaries[shard + 1]])
    )


@pytest.mark.parametrize("shards", [3, 13])
def test_splits_only_skewed_groups_and_matches_reference_sort(spark, shards):
    hot_text = generate_text(0, 8)
    texts = [
        generate_text(1, 200),
        *[hot_text] * 500,
        *(generate_text(2 + n // 6, 9) for n in range(900)),
    ]
    rows = list(enumerate(texts))
    sharded = shard_documents(
        create_corpus_df(spark, rows), shards, tolerance=0
    ).toArrow()
    assert collect_tuples(sharded, "doc_id", "shard", "slot") == reference_sharding(
        rows, shards
    )
    shards_per_text = Counter(
        text for text, _ in set(collect_tuples(sharded, "text", "shard"))
    )
    assert {text for text, count in shards_per_text.items() if count > 1} <= {hot_text}


def test_written_shards_read_back_in_slot_order(spark, out):
    write_shards(shard_rows(spark.range(300), -F.col("id"), F.lit(1), 3), out)
    files = sorted(Path(out).glob("shard=*/*.parquet"))
    assert len(files) > 3
    ids = [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert ids == list(reversed(range(300)))


def test_assigns_slots_to_all_edge_case_rows(spark):
    docs_df = create_corpus_df(spark, make_edge_case_rows())
    sharded = shard_documents(docs_df.withColumn("shard", F.lit("stale")), 4).toArrow()
    assert collect_tuples(sharded, "doc_id", "text") == collect_tuples(
        docs_df, "doc_id", "text"
    )
    for text, size in collect_tuples(sharded, "text", "size"):
        assert size == len((text or "").encode()) + 16
    assert_sorted_and_contiguous(sharded)
    assert_preserves_input_columns(sharded)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(create_corpus_df(spark, []), 4).isEmpty()


def test_balanced_shards_query_balances_40_shards_within_one_document(
    spark, sample_dir
):
    sharded = queries.balanced_shards(spark, sample_dir).toArrow()
    sizes = get_shard_sizes(sharded)
    max_doc_size = max(sharded["size"].to_pylist())
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sizes.total() / 40) <= max_doc_size for size in sizes.values()
    )
    assert_sorted_and_contiguous(sharded)


def test_slots_for_duplicate_sort_keys_are_independent_of_input_order(spark):
    def shard_duplicates(*range_args):
        duplicates_df = spark.range(*range_args, numPartitions=1).selectExpr(
            "id AS doc_id", "'same' AS text"
        )
        return shard_documents(duplicates_df, 4).toArrow()

    ascending = shard_duplicates(0, 20_000, 1)
    descending = shard_duplicates(19_999, -1, -1)
    assert len(ascending["sort_key"].unique()) < len(ascending)
    assert ascending.sort_by("doc_id").equals(descending.sort_by("doc_id"))
