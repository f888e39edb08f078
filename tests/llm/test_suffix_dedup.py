"""Tests for substring deduplication using prefix doubling."""

import hashlib
import random
import re

import pytest

from heatgrade.llm import prefix_doubling, queries
from heatgrade.llm.corpus import read_table
from heatgrade.llm.prefix_doubling import BLOCK_POSITIONS
from heatgrade.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import (
    assert_preserves_input_columns,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_by_key, collect_tuples


def brute_force_dedup(rows, min_length):
    """Return the removed spans and the remaining bytes for each distinct row."""
    seen, result = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        result[doc_id, text] = spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )
    return result


def assert_matches_brute_force(result, rows, min_length):
    expected = brute_force_dedup(rows, min_length)
    actual = collect_tuples(result, "doc_id", "text", "removed", "kept")
    assert len(actual) == len(rows)
    assert {row[:2]: row[2:] for row in actual} == expected
    assert any(spans for spans, _ in expected.values())


def generate_overlapping_texts(seed):
    """Generate small-alphabet texts from random strings, repeats and slices of earlier texts."""
    rng, texts = random.Random(seed), ["abé"]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            random_text = "".join(rng.choices("abé", k=rng.randint(1, 12)))
            source = rng.choice(texts)
            copied = source[rng.randrange(len(source)) :][: rng.randint(1, 90)]
            parts.append(
                rng.choice(
                    [random_text, random_text[:3] * rng.randint(2, 12), copied, copied]
                )
            )
        texts.append("".join(parts))
    return list(zip(rng.sample(range(1000), len(texts) + 5), texts + texts[-5:]))


@pytest.mark.parametrize(("shortest", "first_depth"), [(23, 3), (40, 32), (1, 32)])
def test_matches_brute_force(spread_spark, shortest, first_depth):
    rows = generate_overlapping_texts(shortest)
    result = remove_repeated_substrings(
        create_corpus_df(spread_spark, rows), shortest, first_depth
    )
    assert_matches_brute_force(result, rows, shortest)


def test_matches_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(prefix_doubling, "PILE_SUFFIXES", 500)
    monkeypatch.setattr(prefix_doubling, "CROWDED_PILE_SUFFIXES", 600)
    rows = generate_overlapping_texts(7)
    assert_matches_brute_force(
        remove_repeated_substrings(create_corpus_df(spark, rows), 24, 12), rows, 24
    )


def test_handles_edge_case_rows_and_repeats_at_threshold_and_across_blocks(spark):
    long_text = generate_text(1, 20_000)
    near_boundary = BLOCK_POSITIONS - 150
    rows = [
        (1, long_text),
        (2, f"<{long_text[near_boundary : near_boundary + 300]}>"),
        (3, f"<{long_text[:99]}> <{long_text[500:600]}>"),
        (4, generate_text(2, 9_000)[: near_boundary + 20] + long_text[1000:1200]),
        (5, "-" * 60),
        (6, "-" * 60),
        (7, "=" * 250),
        *make_edge_case_rows(),
    ]
    result = remove_repeated_substrings(create_corpus_df(spark, rows)).toArrow()
    assert_matches_brute_force(result, rows, 100)
    assert_preserves_input_columns(result)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_substrings(create_corpus_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = {}
    for (doc_id, text), (spans, kept_bytes) in brute_force_dedup(rows, 100).items():
        size = len(text.encode())
        expected[doc_id] = (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    result_df = queries.deduplicated_substrings(spark, sample_dir)
    assert collect_by_key(result_df, *result_df.columns) == expected
