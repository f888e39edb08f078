"""Tests for benchmark contamination detection using spaced seeds."""

import random
import re
from itertools import combinations

import pytest

from heatgrade import ParameterError
from heatgrade.llm import decontamination, queries
from heatgrade.llm.corpus import read_table
from heatgrade.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.llm.support import (
    assert_preserves_input_columns,
    assert_no_python_udfs,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.tables import create_df


def create_benchmark_df(spark, *texts):
    return create_df(spark, "item_id long, text string", list(enumerate(texts)))


def brute_force_overlap(text, items):
    words = dict(enumerate(text.split()))
    overlap_positions = set()
    item_ids = set()
    for item_id, item in enumerate(map(str.split, items)):
        for shift in range(-len(item), len(words)):
            match_positions = [
                pos for pos, word in enumerate(item, shift) if words.get(pos) == word
            ]
            for start in match_positions:
                window = [pos for pos in match_positions if start <= pos < start + 13]
                if len(window) >= 11:
                    overlap_positions.update(window)
                    item_ids.add(item_id)
    return sorted(item_ids), len(overlap_positions)


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13).split()
    substitutions = [*combinations(range(13), 2), (0, 6, 12), (3, 4, 5)]
    texts = [
        " ".join("other" if pos in replaced else word for pos, word in enumerate(item))
        for replaced in substitutions
    ]
    docs_df = create_corpus_df(spark, list(enumerate(texts)))
    flagged_df = flag_contamination(docs_df, create_benchmark_df(spark, " ".join(item)))
    expected = {
        doc_id: len(replaced) == 2 for doc_id, replaced in enumerate(substitutions)
    }
    assert collect_by_key(flagged_df, "doc_id", "contaminated") == expected


@pytest.mark.parametrize("seeds_per_block", [10**6, 70])
def test_matches_brute_force_on_small_vocabulary(
    spread_spark, monkeypatch, seeds_per_block
):
    monkeypatch.setattr(decontamination, "SEEDS_PER_BLOCK", seeds_per_block)
    rng = random.Random(5)
    items, texts = (
        [" ".join(rng.choices("ab", k=16)) for _ in range(n)] for n in (6, 80)
    )
    docs_df = create_corpus_df(spread_spark, list(enumerate(texts)))
    flagged_df = flag_contamination(docs_df, create_benchmark_df(spread_spark, *items))
    expected = {
        doc_id: brute_force_overlap(text, items) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_key(flagged_df, "doc_id", "item_ids", "n_overlap_tokens") == expected
    )
    assert 0 < sum(n_tokens > 0 for _, n_tokens in expected.values()) < len(texts)


def test_shared_instruction_keeps_all_matches_without_quadratic_growth(spark):
    instruction = generate_text(1, 17).split()
    rng = random.Random(6)

    def make_prompts(count, n_shared_words):
        return [
            " ".join(instruction[-n_shared_words:] + rng.choices("abcde", k=6))
            for _ in range(count)
        ]

    def run_find_overlaps(texts, items):
        return find_overlaps(
            create_corpus_df(spark, list(enumerate(texts))),
            create_benchmark_df(spark, *items),
        )

    items = make_prompts(200, 17)
    texts = make_prompts(5, 17) + make_prompts(15, 8)
    matches_df, members_df = run_find_overlaps(texts, items)
    pairs_df = matches_df.select("doc_id", "group").distinct().join(members_df, "group")
    expected = [brute_force_overlap(text, items) for text in texts]
    assert set(collect_tuples(pairs_df, "doc_id", "item_id")) == {
        (doc_id, item_id)
        for doc_id, (matched_ids, _) in enumerate(expected)
        for item_id in matched_ids
    }
    report_df = contamination_report(
        create_corpus_df(spark, [(0, texts[0])]), create_benchmark_df(spark, *items)
    )
    ((n_tokens, item_ids, item_groups),) = collect_tuples(
        report_df, "n_overlap_tokens", "item_ids", "item_groups"
    )
    assert n_tokens == expected[0][1] and len(item_ids) < 100 and item_groups
    assert (
        run_find_overlaps(texts * 2, items * 2).matches.count()
        == 2 * matches_df.count()
    )


def test_matches_items_regardless_of_formatting_length_or_script(spark):
    long_item = generate_text(1, 20)
    short_item = generate_text(2, 9)
    question = "who wrote the novel pride and prejudice"
    chinese = "下列哪一项不是光合作用所必需的条件"
    texts = [
        long_item.upper().replace(" ", ",\n"),
        f"so {short_item}!",
        short_item.replace(" ", " x", 1),
    ]
    texts += [
        f"{question}?",
        f"第三题{chinese.replace('一', '几')}请回答",
        "a lone Zyzzyva",
        "who wrote",
    ]
    flagged_df = flag_contamination(
        create_corpus_df(spark, list(enumerate(texts))),
        create_benchmark_df(spark, long_item, short_item, question, chinese, "zyzzyva"),
    )
    expected = [[0], [1], [], [2], [3], [4], []]
    assert collect_by_key(flagged_df, "doc_id", "item_ids") == dict(enumerate(expected))


def test_keeps_edge_case_rows_unless_contaminated(spark):
    long_text_suffix = " ".join(generate_text(9079, 300).split()[-15:])
    leaked_items = [
        long_text_suffix,
        generate_text(905, 30),
        generate_text(907, 30),
        generate_text(907, 30),
    ]
    result = drop_contaminated(
        create_corpus_df(spark, make_edge_case_rows()),
        create_benchmark_df(spark, None, "", *leaked_items),
    )
    assert_no_python_udfs(result)
    result = result.toArrow()
    assert [doc_id for (doc_id,) in collect_tuples(result, "doc_id")] == [
        901,
        902,
        903,
        906,
        906,
        907,
        None,
    ]
    assert_preserves_input_columns(result)


def test_empty_corpus_or_benchmark_flags_nothing(spark):
    assert flag_contamination(
        create_corpus_df(spark, []), create_benchmark_df(spark, generate_text(1, 20))
    ).isEmpty()
    flagged_df = flag_contamination(
        create_corpus_df(spark, [(1, generate_text(1, 20))]), create_benchmark_df(spark)
    )
    assert collect_tuples(
        flagged_df, "contaminated", "item_ids", "n_overlap_tokens"
    ) == [(False, [], 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ParameterError, match="miss"):
        OverlapRule(masks=("1111111",))


def test_benchmark_overlaps_query_flags_documents_containing_an_item(spark, sample_dir):
    def load_normalized_texts(table, key_col):
        texts = collect_by_key(read_table(spark, sample_dir, table), key_col, "text")
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in texts.items()
        }

    docs = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in docs.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(
            queries.benchmark_overlaps(spark, sample_dir), "doc_id", "item_ids"
        )
        == expected
    )
