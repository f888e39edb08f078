"""End-to-end tests for the corpus pipeline stages."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from heatgrade.llm.corpus import read_table
from heatgrade.llm.packing import assemble_sequences
from heatgrade.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_NAME
from heatgrade.sources.scratch import materialize
from tests.llm.support import (
    assert_preserves_input_columns,
    create_corpus_df,
    make_edge_case_rows,
)
from tests.support.compare import collect_by_key, collect_tuples

JUNK, COPY, PARTIAL_COPY, NEAR_COPY, LEAK = range(10_000, 10_005)


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    """Return the sample texts by doc_id, plus a synthetic document per issue a stage must catch."""
    texts = collect_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    high_quality_ids = collect_tuples(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    first, second, *_ = (
        texts[doc_id] for (doc_id,) in high_quality_ids if texts[doc_id].count("\n") > 5
    )
    (benchmark_text,), *_ = collect_tuples(
        read_table(spark, sample_dir, "benchmark"), "text"
    )
    return texts | {
        JUNK: first.replace(" ", "$$$ "),
        COPY: first,
        PARTIAL_COPY: f"{' '.join(first.split()[::-1])}\n{first}",
        NEAR_COPY: " ".join(first.split()),
        LEAK: f"{' '.join(second.split()[::-1])} {' '.join(benchmark_text.split())}",
    }


@pytest.fixture(scope="module")
def outputs(spark, sample_dir, planted):
    """Return each stage's output for the `planted` corpus plus edge-case rows and extra columns."""
    edge_case_rows = [
        (None if doc_id is None else -doc_id, text)
        for doc_id, text in make_edge_case_rows()
    ]
    df = create_corpus_df(spark, [*planted.items(), *edge_case_rows]).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    results = {"input": df.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, sample_dir))
        results[name] = df.toArrow()
    return results


def test_each_stage_drops_expected_synthetic_documents(outputs):
    ids_by_stage = [
        set(table["doc_id"].to_pylist()) & set(range(JUNK, LEAK + 1))
        for table in outputs.values()
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{JUNK}, {COPY}, {NEAR_COPY}, {LEAK}, set()]


def test_rewritten_text_propagates_with_updated_n_chars(outputs, planted):
    unique_line = planted[PARTIAL_COPY].split("\n")[0]
    retained_rows = collect_tuples(
        outputs["benchmark_decontamination"], "doc_id", "text", "n_chars"
    )
    assert (PARTIAL_COPY, unique_line, len(unique_line)) in retained_rows
    assert len(retained_rows) > 0.7 * len(planted)


def test_stages_before_packing_preserve_input_columns(outputs):
    *tables, chunks = outputs.values()
    for table in tables:
        assert table.column_names == outputs["input"].column_names
        assert_preserves_input_columns(table)
    first_chunk_counts = Counter(
        doc_id
        for doc_id, start in collect_tuples(chunks, "doc_id", "start")
        if start == 0
    )
    assert first_chunk_counts == Counter(tables[-1]["doc_id"].to_pylist())


def test_packed_output_reconstructs_tokens_of_all_retained_documents(spark, outputs):
    chunks = outputs["packing"]
    sequences = collect_by_key(
        assemble_sequences(spark.createDataFrame(chunks)), "sequence_id", "ids"
    )
    actual = Counter()
    placements = collect_tuples(
        chunks, "doc_id", "start", "length", "sequence_id", "offset"
    )
    for doc_id, start, length, sequence_id, offset in placements:
        ids = np.frombuffer(sequences[sequence_id], "<u4")[offset:][:length]
        actual.update(
            (doc_id, *indexed_token) for indexed_token in enumerate(ids.tolist(), start)
        )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    expected = Counter()
    for doc_id, text in collect_tuples(
        outputs["benchmark_decontamination"], "doc_id", "text"
    ):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        expected.update((doc_id, *indexed_token) for indexed_token in enumerate(ids))
    assert actual == expected


def test_empty_corpus_returns_no_rows(spark, sample_dir, out):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{out}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, out).isEmpty()


def test_filters_unlabelled_batch_with_model_trained_on_labelled_documents(
    spark, sample_dir, planted
):
    batch_df = create_corpus_df(
        spark, [(doc_id, planted[doc_id]) for doc_id in (JUNK, COPY)]
    )
    assert collect_tuples(
        corpus_pipeline.filter_quality(spark, batch_df, sample_dir), "doc_id"
    ) == [(COPY,)]


def test_does_not_add_n_chars_when_missing_from_input(spark, sample_dir):
    docs_df = create_corpus_df(spark, [(1, "one line")])
    assert (
        corpus_pipeline.deduplicate_lines(spark, docs_df, sample_dir).columns
        == docs_df.columns
    )
