"""Tests for exact nearest-neighbour search over binary codes by Hamming distance."""

import math
import random
from unittest import mock

from pyspark.sql import functions as F

from heatgrade.llm import hamming_search, queries
from heatgrade.llm.hamming_search import find_nearest_codes, sign_code
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.tables import create_df

CODE_SCHEMA = "id long, code long"


def brute_force_top_k(query_rows, item_rows, k):
    return [
        (query_id, rank, item_id, distance)
        for query_id, query_code in sorted(query_rows)
        for rank, (distance, item_id) in enumerate(
            sorted(
                (((query_code ^ code) % 2**64).bit_count(), code_id)
                for code_id, code in item_rows
            )[:k],
            start=1,
        )
    ]


def test_sign_code_folds_long_vectors_and_ignores_null_and_nan(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0],
        [None, math.nan, 1.0],
        [],
        None,
        [1.0] * 64 + [-2.0],
    ]
    vectors_df = create_df(
        spark, "id int, vector array<float>", list(enumerate(vectors))
    )
    codes_df = vectors_df.select("id", sign_code(F.col("vector")).alias("code"))
    assert collect_by_key(codes_df, "id", "code") == {
        0: 0b1001,
        1: 0b100,
        2: 0,
        3: None,
        4: -2,
    }


def test_matches_brute_force_with_clusters_ties_and_hot_key(spread_spark):
    rng = random.Random(2)
    centroids = [rng.getrandbits(64) for _ in range(12)]
    bit_flips = [rng.sample(range(64), rng.randint(0, 6)) for _ in range(300)]
    codes = [
        rng.choice(centroids) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    codes += [centroids[0]] * 150
    rng.shuffle(codes)
    item_rows = [(item_id, code - 2**63) for item_id, code in enumerate(codes)]
    query_rows = [*item_rows[::15], (999, 0)]
    result_df = find_nearest_codes(
        create_df(spread_spark, CODE_SCHEMA, query_rows),
        create_df(spread_spark, CODE_SCHEMA, item_rows),
        5,
    )
    assert collect_tuples(result_df) == brute_force_top_k(query_rows, item_rows, 5)


def test_segments_exclude_constant_bits_and_skewed_buckets_are_split(
    spark, monkeypatch
):
    rng = random.Random(3)
    varying_bits_mask = 0x00FF_0F0F_FFFF_0000
    item_rows = [
        (item_id, rng.getrandbits(56 if item_id % 3 else 30) & varying_bits_mask | 5)
        for item_id in range(600)
    ]
    query_rows = [*item_rows[::60], (999, -1)]
    monkeypatch.setattr(hamming_search, "HARMLESS_GROUP_ROWS", 20)
    with mock.patch.object(
        hamming_search, "_verified", wraps=hamming_search._verified
    ) as verify_spy:
        with mock.patch.object(hamming_search, "distil", lambda _, build: build()):
            result_df = find_nearest_codes(
                create_df(spark, CODE_SCHEMA, query_rows),
                create_df(spark, CODE_SCHEMA, item_rows),
                4,
            )
    assert collect_tuples(result_df) == brute_force_top_k(query_rows, item_rows, 4)
    index_df = verify_spy.call_args.args[1]
    assert max(
        collect_tuples(index_df.groupBy("segment", "bucket", "part").count(), "count")
    ) < (40,)


def test_returns_all_valid_items_when_fewer_than_k(spark):
    items_df = create_df(
        spark, CODE_SCHEMA, [(1, 0), (1, 0), (2, -1), (3, None), (None, 0)]
    )
    items_df = items_df.withColumns(
        dict.fromkeys(["distance", "rank", "query_code"], F.lit("own"))
    )
    queries_df = create_df(spark, CODE_SCHEMA, [(7, 0), (7, 0), (8, None)])
    assert collect_tuples(find_nearest_codes(queries_df, items_df, 3)) == [
        (7, 1, 1, 0),
        (7, 2, 2, 64),
    ]


def test_empty_queries_or_items_return_no_rows(spark):
    empty_df = create_df(spark, CODE_SCHEMA, [])
    single_row_df = create_df(spark, CODE_SCHEMA, [(1, 5)])
    assert find_nearest_codes(empty_df, single_row_df, 3).isEmpty()
    assert find_nearest_codes(single_row_df, empty_df, 3).isEmpty()
