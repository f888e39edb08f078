"""Tests for BM25 search with max-sketch pruning, checked against brute-force scoring."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatgrade.llm.lexical_search import (
    RESULT_SCHEMA,
    Query,
    BM25Params,
    top_k_per_task,
    build_index,
    search,
)
from heatgrade.llm.max_sketch import (
    CELL_UNIT,
    hash_terms,
    build_sketches,
    lookup_upper_bounds,
)
from heatgrade.llm.queries import ranked_documents
from tests.llm.support import (
    create_corpus_df,
    generate_megabyte_text,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_df

QUERY_SCHEMA = "query_id long, text string"


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_search(rows, queries, k, k1=8, b=75):
    documents = [
        (doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))
    ]
    n_docs = len(documents)
    total_length = sum(terms.total() for _, terms in documents)
    doc_freqs = Counter(term for _, terms in documents for term in terms)

    def score(query, terms):
        length_norm = 100 - b + b * terms.total() * n_docs // total_length
        return sum(
            query_tf
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm))
            for term, query_tf in query.items()
            if term in terms
        )

    results = []
    for query_id, text in set(queries):
        query = count_terms(text)
        scored = [(doc_id, score(query, terms)) for doc_id, terms in documents]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0]))
        results += [
            (query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1) if hit[1]
        ]
    return results


@given(
    st.lists(st.dictionaries(st.binary(max_size=2), st.integers(0, 10**6)), min_size=1)
)
def test_sketch_is_upper_bound_on_term_impact(documents):
    terms = [term for doc in documents for term in doc]
    impacts = np.array(
        [impact for doc in documents for impact in doc.values()], np.int64
    )
    sizes = np.array([len(doc) for doc in documents])
    upper_bounds = lookup_upper_bounds(
        build_sketches(sizes, hash_terms(terms), impacts), hash_terms(terms)
    ).astype(int)
    impact_bounds = upper_bounds[
        np.arange(len(terms)), np.arange(len(documents)).repeat(sizes)
    ]
    assert (impact_bounds * CELL_UNIT >= impacts).all()


@pytest.mark.parametrize(
    ("k", "block_bytes", "scoring"), [(10, 2**20, (8, 75)), (3, 400, (12, 100))]
)
def test_ranking_matches_brute_force_on_edge_case_rows(
    spread_spark, k, block_bytes, scoring
):
    rows = (
        [(n, generate_text(n, 5 + n)) for n in range(150)]
        + make_edge_case_rows()
        + [(-4, generate_megabyte_text(1))]
    )
    rows += [(n, "The SAME copy; ÉCOLE école_2\x00x") for n in (None, *range(300, 380))]
    queries = [(n, generate_text(n * 7, 12)) for n in range(5)] + [
        (5, "same same COPY École 2"),
        (6, "ŻÓŁĆ żółć 😀"),
        (6, generate_text(906, 4)),
        (6, generate_text(906, 4)),
        (7, None),
        (8, "?!"),
        (9, "unheard"),
        (None, generate_text(3, 3000)),
    ]
    conflicting_cols = dict.fromkeys(["score", "rank", "terms"], F.lit(1))
    docs_df = create_corpus_df(spread_spark, rows).withColumns(conflicting_cols)
    index = build_index(docs_df, BM25Params(*scoring))
    result_df = search(
        index, create_df(spread_spark, QUERY_SCHEMA, queries), k, block_bytes
    )
    expected = reference_bm25_search(rows, queries, k, *scoring)
    assert_same_rows(result_df, create_df(spread_spark, RESULT_SCHEMA, expected))


def test_upper_bounds_prune_most_documents_before_rescoring(spark):
    rows = [(n, f"common {generate_text(n, 60)}") for n in range(2000)]
    index = build_index(create_corpus_df(spark, rows).coalesce(1))
    terms = [b"common", *count_terms(generate_text(5, 20))]
    result_df = top_k_per_task(index, [Query(1, 0, terms, [1000] * len(terms))], 5)
    ((n_rescored,),) = set(collect_tuples(result_df, "rescored"))
    assert (5,) in collect_tuples(result_df, "doc_id") and n_rescored < len(rows) / 10


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, " ")], [(1, "a")])],
)
def test_empty_index_or_queries_return_no_rows(spark, rows, queries):
    result_df = search(
        build_index(create_corpus_df(spark, rows)),
        create_df(spark, QUERY_SCHEMA, queries),
        3,
    )
    assert_same_rows(result_df, create_df(spark, RESULT_SCHEMA, []))
