"""Tests for document tokenization and sequence packing."""

import heapq
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heatgrade import ParameterError
from heatgrade.llm import queries
from heatgrade.llm.corpus import read_table
from heatgrade.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from heatgrade.llm.tokens import BatchEncoder, tokenize_into_chunks
from tests.llm.support import create_corpus_df, make_edge_case_rows
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.tables import create_df

CHUNK_SCHEMA = "doc_id long, start long, length long"

# Fragments that exercise edge cases in a byte-level tokenizer's word splitting.
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "é",
    "語",
    "7",
]
FRAGMENTS += ["!", "€", "😀", "<|endoftext|>"]


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_contiguous(packed, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    encoder = BatchEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5))
    def check(texts):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    check()


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_shortest_pack_first_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_lengths and pack_lengths[0] + length <= 20
        heapq.heappush(
            pack_lengths, (heapq.heappop(pack_lengths) if fits else 0) + length
        )
    patterns = shortest_pack_first(histogram, 20)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(length * count for length, count in pattern.contents)
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.contents}
        )
    assert sorted(p.used for p in patterns for _ in range(p.packs)) == sorted(
        pack_lengths
    )
    assert packed_counts == Counter(histogram)


def test_sequences_contain_each_token_of_edge_case_rows_exactly_once(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = make_edge_case_rows()
    packed_df = pack_pieces(
        tokenize_into_chunks(
            create_corpus_df(spark, rows), get_tokenizer_path(), 1, 64
        ),
        64,
    )
    assert_contiguous(packed_df, 64)
    sequences = collect_by_key(
        assemble_sequences(packed_df, 64, pad_id=7), "sequence_id", "ids", "lengths"
    )
    actual = Counter()
    for doc_id, start, length, sequence_id, offset in collect_tuples(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        ids, lengths = (
            np.frombuffer(sequences[sequence_id][0], "<u4"),
            sequences[sequence_id][1],
        )
        assert ids[sum(lengths) :].tolist() == [7] * (64 - sum(lengths))
        actual.update(
            (doc_id, *indexed_token)
            for indexed_token in enumerate(ids[offset:][:length].tolist(), start)
        )
    encoded = (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )


def test_preserves_extra_columns_that_conflict_with_internal_names(spark):
    conflicting_cols = dict.fromkeys(
        ["row_no", "piece", "per_pack", "offset"], F.lit("own")
    )
    packed_df = pack_pieces(
        create_df(spark, CHUNK_SCHEMA, [(1, 0, 3), (2, 0, 5)]).withColumns(
            conflicting_cols
        ),
        8,
    )
    assert collect_tuples(packed_df) == [
        (1, 0, 3, *["own"] * 3, 0, 5),
        (2, 0, 5, *["own"] * 3, 0, 0),
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ParameterError, match="1 to 8"):
        pack_pieces(create_df(spark, CHUNK_SCHEMA, [(1, 0, length)]), 8)


def test_empty_input_returns_no_rows(spark):
    assert queries.sequence_layout(create_corpus_df(spark, [])).isEmpty()


def test_packed_sequences_query_covers_all_documents_with_little_padding(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    packed = queries.packed_sequences(spark, sample_dir).toArrow()
    assert (
        collect_tuples(packed, "doc_id", "start", "length", "ids_crc32", "doc_tokens")
        == expected
    )
    sequence_lengths = assert_contiguous(packed, 2048)
    assert sum(sequence_lengths.values()) / (2048 * len(sequence_lengths)) > 0.98
