"""Tests for license detection and inheritance from parent directories. All files are synthetic."""

import math
import random
import textwrap
from collections import Counter
from itertools import cycle, pairwise

import pytest
from pyspark.sql import functions as F

from heatgrade.llm.license_scan import UNKNOWN_LICENSE, match_templates, scan_licenses
from heatgrade.llm.license_templates import PROPRIETARY_LICENSE, TEMPLATES
from tests.llm.support import assert_no_python_udfs, generate_text
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.tables import create_df

FILE_SCHEMA = "doc_id long, path string, text string"


def make_license_header(text):
    return "\n".join(
        f"# {line.strip()}"
        for line in f"Copyright 2021 Example Ltd\n{text}".split("\n")
    )


def reference_cosine_similarity(*passages):
    """Return the cosine similarity of two word lists, assuming all terms have the same IDF."""
    term_counts = (Counter([*words, *pairwise(words)]) for words in passages)
    left, right = (
        {term: 1 + math.log(tf) for term, tf in counts.items()}
        for counts in term_counts
    )
    dot_product = sum(weight * right.get(term, 0) for term, weight in left.items())
    return dot_product and round(
        dot_product / math.hypot(*left.values()) / math.hypot(*right.values()), 6
    )


def run_license_scan(spark, texts, **options):
    files_df = create_df(
        spark, FILE_SCHEMA, [(i, f"file{i}", text) for i, text in enumerate(texts)]
    )
    results = collect_by_key(
        scan_licenses(files_df, **options), "doc_id", "license", "similarity"
    )
    return [results[i] for i in range(len(texts))]


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    templates_df = create_df(
        spark, "license string, text string", [("R", "red fox"), ("B", "blue fox")]
    )
    passages_df = create_df(spark, "passage int, text string", [(1, "Red fox, fox")])
    rare_idf = 1 + math.log(3 / 2)
    repeated_tf = 1 + math.log(2)
    norm_product = math.hypot(rare_idf, repeated_tf, rare_idf, 1) * math.hypot(
        rare_idf, 1, rare_idf
    )
    assert collect_by_key(
        match_templates(passages_df, templates_df), "license", "similarity"
    ) == {
        "R": pytest.approx((2 * rare_idf**2 + repeated_tf) / norm_product, abs=1e-6),
        "B": pytest.approx(repeated_tf / norm_product, abs=1e-6),
    }


def test_detects_headers_and_short_notices_anywhere_in_text(spark):
    notices = {
        make_license_header(texts[-1]): name for name, texts in TEMPLATES.items()
    } | {
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: MIT": "MIT",
        "This project is distributed under the terms of the ISC licence.": "ISC",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under the GNU General Public License v2": "GPL-2.0",
        "Copyright (c) 2020 Example Ltd. All rights reserved.": PROPRIETARY_LICENSE,
        "All rights reserved.\nReleased under the MIT License.": "MIT",
        "She lost her driving licence on the way to the general meeting.": None,
        "The public may apply for a license.": None,
    }
    prefixes = cycle(["", generate_text(1, 2000)])
    texts = [
        f"{next(prefixes)}\n\n{notice}\n{generate_text(2, 40)}" for notice in notices
    ]
    files_df = create_df(
        spark, FILE_SCHEMA, [(i, f"file{i}", text) for i, text in enumerate(texts)]
    )
    actual = collect_by_key(scan_licenses(files_df), "doc_id", "license")
    assert {notice: actual[i] for i, notice in enumerate(notices)} == notices


def test_detects_notices_without_legal_keywords_and_ignores_ordinary_words(spark):
    notices = {
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "Content is available under CC-BY-SA 4.0": "CC-BY-SA-4.0",
        "Released under the GNU GPL v3": "GPL-3.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "Released under MIT": "MIT",
        "license: mit": "MIT",
        "MIT": "MIT",
        "cc-by-nd": "CC-BY-ND-4.0",
        "Mit freundlichen Grüßen": None,
        "Kommst du mit?": None,
        "KOMM MIT!": None,
        "divide by nd": None,
    }
    texts = [
        f"{generate_text(1, 40)}\n{notice}\n{generate_text(2, 40)}"
        for notice in notices
    ]
    assert [name for name, _ in run_license_scan(spark, texts)] == list(
        notices.values()
    )


def test_license_name_requires_distinctive_terms_and_near_miss_is_unknown(spark):
    lines = {
        "Version 2.0": "GPL-3.0",
        "Version 3": "GPL-3.0",
        "Apache Spark 2.0": "GPL-3.0",
        "The general public": "GPL-3.0",
        "They studied at MIT": "GPL-3.0",
        "Eclipse Public License, Version 2.0": "EPL-2.0",
        "CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Example Public License, Version 2.0": UNKNOWN_LICENSE,
        "Apache License, Version 1.1": UNKNOWN_LICENSE,
        "Licensed under CC BY-SA 3.0": UNKNOWN_LICENSE,
    }
    texts = [
        f"{generate_text(1, 40)}\n{line}\n{generate_text(2, 40)}" for line in lines
    ]
    rows = [(i, f"repo/{i}", text) for i, text in enumerate(texts)]
    files_df = create_df(
        spark, FILE_SCHEMA, [*rows, (-1, "repo/COPYING", TEMPLATES["GPL-3.0"][-1])]
    )
    actual = collect_by_key(scan_licenses(files_df), "doc_id", "license", "origin")
    assert {line: actual[i] for i, line in enumerate(lines)} == {
        line: (name, "inherited" if name == "GPL-3.0" else "own")
        for line, name in lines.items()
    }


def test_custom_templates_match_at_exact_similarity_threshold(spark):
    templates_df = create_df(
        spark, "license string, text string", [("R", "red fox"), ("B", "blue fox")]
    )
    passages_df = create_df(spark, "passage int, text string", [(1, "red red hen")])
    ((threshold,),) = collect_tuples(
        match_templates(passages_df, templates_df), "similarity"
    )
    texts = ["red red hen", "red red hen house"]
    actual = run_license_scan(
        spark, texts, templates=templates_df, least_similarity=threshold
    )
    assert actual == [("R", threshold), (None, None)]


def test_line_wrapped_header_matches_in_full_in_any_comment_style(spark):
    styles = ["{}", '"""\n{}\n"""', "<!--\n{}\n-->", "/*\n{}\n*/"]
    expected_by_text = {}
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"):
        paragraphs = " ".join(TEMPLATES[name][-1].split()).split(": ")
        for style, width in zip(styles, [80, 80, 60, 20]):
            wrapped = ":\n\n".join(
                textwrap.fill(paragraph, width) for paragraph in paragraphs
            )
            header = style.format(
                f"Copyright 2021 Example Ltd\nAll rights reserved.\n\n{wrapped}"
            )
            expected_by_text[
                f"{generate_text(1, 300)}\n{header}\n{generate_text(2, 300)}"
            ] = (name, 1.0)
    assert run_license_scan(spark, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_scan_finds_best_matching_line_window(spark):
    words = "red fox runs over green hills".split()
    templates_df = create_df(
        spark, "license string, text string", [("R", " ".join(words))]
    )
    rng = random.Random(1)
    vocabulary = [*words, *generate_text(1, 8).split()]
    files = [
        [rng.choices(vocabulary, k=rng.randint(0, 4)) for _ in range(9)]
        for _ in range(60)
    ]
    windows = [
        (doc_id, " ".join(sum(lines[first : last + 1], [])))
        for doc_id, lines in enumerate(files)
        for first in range(9)
        for last in range(first, 9)
        if sum(map(len, lines[first + 1 : last])) < len(words)
    ]
    best_scores = [None] * len(files)
    for doc_id, text in windows:
        if (similarity := reference_cosine_similarity(text.split(), words)) >= 0.5:
            best_scores[doc_id] = max(similarity, best_scores[doc_id] or 0)
    assert 10 < best_scores.count(None) < 50
    texts = ["\n".join(map(" ".join, lines)) for lines in files]
    assert [
        similarity
        for _, similarity in run_license_scan(spark, texts, templates=templates_df)
    ] == best_scores


def test_file_inherits_from_nearest_license_file(spread_spark):
    file_tree = {
        "repo/LICENSE": TEMPLATES["MIT"][-1],
        "repo/a/b/c/deep.py": "print()",
        "repo/a/own.py": make_license_header(
            "Licensed under the Apache License, Version 2.0"
        ),
        "repo/a/license_check.py": "print()",
        "repo/vendor/COPYING.txt": TEMPLATES["GPL-3.0"][-1],
        "repo/vendor/x/lib.c": "",
        "repo/vendors/lib.c": None,
        "repo/closed/licence.md": "Ask us first.",
        "repo/closed/tool.py": "print()",
        "other/main.py": "print()",
    }
    files_df = create_df(
        spread_spark,
        FILE_SCHEMA,
        [(i, *file) for i, file in enumerate(file_tree.items())],
    )
    scanned_df = scan_licenses(files_df)
    assert_no_python_udfs(scanned_df)
    inherited_from_root = ("MIT", "inherited", "repo/LICENSE")
    assert collect_by_key(scanned_df, "path", "license", "origin", "license_path") == {
        "repo/LICENSE": ("MIT", "own", "repo/LICENSE"),
        "repo/a/b/c/deep.py": inherited_from_root,
        "repo/a/own.py": ("Apache-2.0", "own", "repo/a/own.py"),
        "repo/a/license_check.py": inherited_from_root,
        "repo/vendor/COPYING.txt": ("GPL-3.0", "own", "repo/vendor/COPYING.txt"),
        "repo/vendor/x/lib.c": ("GPL-3.0", "inherited", "repo/vendor/COPYING.txt"),
        "repo/vendors/lib.c": inherited_from_root,
        "repo/closed/licence.md": (UNKNOWN_LICENSE, "own", "repo/closed/licence.md"),
        "repo/closed/tool.py": (UNKNOWN_LICENSE, "inherited", "repo/closed/licence.md"),
        "other/main.py": (None, None, None),
    }


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "LICENSE-MIT", "MIT License"),
        (2, "LICENSE-ISC", "ISC License"),
        (3, "/absolute//file", generate_text(3, 50_000)),
        (4, None, None),
        (None, None, "MIT License"),
        *[(5, "file", "")] * 2,
    ]
    conflicting_cols = dict.fromkeys(
        ["license", "folder", "passage", "own", "text_hash"], F.lit("other")
    )
    scanned_df = scan_licenses(
        create_df(spark, FILE_SCHEMA, rows).withColumns(conflicting_cols)
    )
    expected = [
        (1, "MIT"),
        (2, "ISC"),
        (3, "ISC"),
        (4, None),
        *[(5, "ISC")] * 2,
        (None, "MIT"),
    ]
    assert collect_tuples(scanned_df, "doc_id", "license") == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, FILE_SCHEMA, [])).isEmpty()
