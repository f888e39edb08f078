"""Tests for SimHash fingerprinting and near-duplicate grouping."""

import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from heatgrade.llm import queries
from heatgrade.llm.corpus import read_table
from heatgrade.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    assert_preserves_input_columns,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.tables import create_df

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = (2 * column.count("1") > len(column) for column in zip(*hash_bits))
    return int("0" + "".join("01"[bit] for bit in majority_bits), 2)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference_implementation(spark):
    texts = ["one", "One TWO", "a b c d", "É é É\x0bé\xa0x\x1cy", "x " * 70_000 + "y z"]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_tuples(
        near_duplicate_groups(create_corpus_df(spark, rows)), "doc_id", "fingerprint"
    )
    expected = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    assert sorted(
        ((doc_id, fingerprint % 2**64) for doc_id, fingerprint in actual), key=str
    ) == sorted(expected, key=str)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_hamming_edges_yield_same_components_as_all_pairs_comparison(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(40):
        centroid = rng.getrandbits(64)
        for n_flips in (0, 1, 2, 3, 3, 4, 4, 5):
            fingerprints.add(
                (centroid ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)))
                - 2**63
            )
    edges = collect_tuples(
        find_hamming_edges(
            create_df(spark, "node long", [(node,) for node in fingerprints]),
            max_distance,
        )
    )
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert all(0 < distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_pairs
    )


def test_keeps_one_row_per_near_duplicate_group(spread_spark):
    long_text = generate_text(1, 3000)
    duplicates = [
        (7, long_text),
        (3, long_text.upper()),
        (None, long_text),
        (9, long_text + " postscript"),
    ]
    deduplicated = drop_near_duplicates(
        create_corpus_df(spread_spark, [*duplicates, *make_edge_case_rows()])
    ).toArrow()
    assert [doc_id for (doc_id,) in collect_tuples(deduplicated, "doc_id")] == [
        3,
        901,
        904,
        906,
        907,
        907,
        None,
    ]
    assert_preserves_input_columns(deduplicated)


def test_heavily_duplicated_row_is_kept_once_or_dropped_entirely(spread_spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = (
        [(1, text)] * 300
        + [(2, text)] * 300
        + [(None, other_text)] * 300
        + [(3, generate_text(3, 50))]
    )
    deduplicated_df = drop_near_duplicates(create_corpus_df(spread_spark, rows))
    assert collect_tuples(deduplicated_df, "doc_id") == [(1,), (3,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    texts = collect_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, near_pairs
        ).items()
    }
    result_df = queries.simhash_groups(spark, sample_dir)
    assert (
        collect_by_key(result_df, "doc_id", "fingerprint", "component_id") == expected
    )
