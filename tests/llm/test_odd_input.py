"""Test each operator with a 1 MB text and input columns that conflict with its output columns."""

import pytest
from pyspark.sql import functions as F

from heatgrade.llm.convnet import ByteConvNet
from heatgrade.llm.decontamination import flag_contamination
from heatgrade.llm.line_dedup import remove_repeated_lines
from heatgrade.llm.markov import RandomnessModel
from heatgrade.llm.quality import score_quality
from heatgrade.llm.secret_scan import find_secrets
from heatgrade.llm.simhash import near_duplicate_groups
from heatgrade.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import create_corpus_df, generate_megabyte_text
from tests.support.compare import collect_by_key
from tests.support.tables import create_df

# The long text ends with a fake secret key. Its near-duplicate has one extra leading line.
LONG_TEXT = f"{generate_megabyte_text(3)} {'0f' * 12}"
ROWS = [(1, LONG_TEXT), (2, f"x\n{LONG_TEXT}"), (3, None)]

RESULT_COLUMNS = (
    """score contaminated item_ids n_overlap_tokens kept removed secrets n_lines
    n_removed_lines fingerprint component_id""".split()
)


def undecided_scores(docs):
    return score_quality(docs, ByteConvNet.fit([], [], steps=0))


def leaks_of_the_last_line(docs):
    benchmark_df = create_df(
        docs.sparkSession, "item_id long, text string", [(7, LONG_TEXT.split("\n")[-1])]
    )
    return flag_contamination(docs, benchmark_df)


def secrets_by_rule(docs):
    empty_samples_df = create_df(
        docs.sparkSession, "sample string, is_random boolean", []
    )
    return find_secrets(docs, RandomnessModel.fit(empty_samples_df))


@pytest.mark.parametrize(
    ("operator", "value", "expected"),
    [
        (undecided_scores, "score", [0.5, 0.5, 0.5]),
        (leaks_of_the_last_line, "n_overlap_tokens", [151, 151, 0]),
        (secrets_by_rule, "secrets.end", [[len(LONG_TEXT)], [len(LONG_TEXT) + 2], []]),
        (remove_repeated_lines, "n_removed_lines", [0, 1000, 0]),
        (remove_repeated_substrings, "length(kept)", [len(LONG_TEXT), 2, 0]),
        (near_duplicate_groups, "component_id", [1, 1, 3]),
    ],
)
def test_processes_long_text_without_truncation_and_overwrites_conflicting_columns(
    spark, operator, value, expected
):
    docs = create_corpus_df(spark, ROWS).withColumns(
        dict.fromkeys(RESULT_COLUMNS, F.lit("own"))
    )
    result_df = operator(docs).selectExpr("doc_id", f"{value} AS value")
    assert collect_by_key(result_df, "doc_id", "value") == dict(enumerate(expected, 1))
