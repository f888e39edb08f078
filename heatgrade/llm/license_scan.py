"""Licence detection for the files of a source tree.

Passages are compared with templates by the cosine similarity of sparse TF-IDF vectors, computed as
a join on terms. A file containing nearly all terms of a standard header is first compared at the
span aligned with that header. If that is inconclusive, every span of consecutive lines is compared,
using running sums from each start line. A span is pruned only when an upper bound on its cosine
similarity rules out a match.

A file with no notice of its own inherits from the licence file in its nearest enclosing folder that
has one, computed as a join on path prefixes.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatgrade.functions.arrays import let
from heatgrade.llm.arrays import positions, prefix_sums
from heatgrade.llm.corpus import (
    BROADCAST_LIMIT_ROWS,
    DOC_KEY,
    broadcast_if_small,
    doc_key_columns,
)
from heatgrade.llm.license_templates import PROPRIETARY_LICENSE, load_standard_templates
from heatgrade.operators.joins import attach
from heatgrade.sources.scratch import materialize

MIN_SIMILARITY = 0.5

# Extra similarity required of name templates, because short texts easily match by chance.
NAME_MARGIN = 0.15

# A standard header at this similarity determines a file's licence, regardless of other mentions.
CONCLUSIVE_SIMILARITY = 0.9

# Assigned to licence files that match no template, and to notices that nearly match a licence name.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
_COMMENT_BLOCK_END_PATTERN = r"\n(?![ \t]*(#|//|\*|--|;))"

# Boilerplate words that appear in notices but do not identify the licence.
_STOP_WORDS = (
    """a an and available c code content copyright distributed file identifier is it of
    project released spdx terms the this under v work""".split()
)

# Abbreviations that are also ordinary words, like the German "mit". A passage that shares no other
# terms with a template counts as a notice only if they are written as abbreviations.
_AMBIGUOUS_ABBREVIATIONS = ["mit", "by", "nd", "by nd"]

# Similarities are rounded, so an upper bound may be this far below an accepted similarity.
_ROUNDING_TOLERANCE = 1e-6

# With more shared terms than this, computing the cosine is cheaper than bounding it first.
_FEW_TERMS_THRESHOLD = 8

_FILE_KEY = [*DOC_KEY, "path"]


class _TemplateIndex(NamedTuple):
    """Each term's `idf`, its `expected` weight in each template, and per-template profiles of both."""

    vocabulary: DataFrame
    expected: DataFrame
    profiles: DataFrame


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    least_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each row of `files`, given `doc_id`, `text` and a slash-separated `path`.

    Returns one row per input row with `doc_id`, `path`, `license`, its `similarity`, the `origin`
    ("own" or "inherited") and the `license_path` of the declaring file; the last four are null if
    no licence applies. Other columns are ignored. When a file has several notices, or a folder has
    several licence files, a recognised licence takes precedence over `UNKNOWN_LICENSE`, which takes
    precedence over `PROPRIETARY_LICENSE`; ties are broken by highest similarity, then by name. Null
    or empty text has no notice, long text is scanned in full, a file with a null path inherits
    nothing, and empty input gives empty output.

    `templates` has `license` and `text`. A template with phrases in the optional `needs` array is a
    name template: it matches only passages with all those phrases and no conflicting version number.
    """
    templates = (
        load_standard_templates(files.sparkSession) if templates is None else templates
    )
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    index = _build_template_index(templates)
    prune_threshold = least_similarity - _ROUNDING_TOLERANCE
    candidates = materialize(_find_candidates(files, index, prune_threshold))

    conclusive_threshold = max(CONCLUSIVE_SIMILARITY, least_similarity)
    header_candidates = candidates.filter(
        (F.col("needed") == 0) & (F.col("coverage") >= conclusive_threshold)
    )
    header_notices = materialize(
        _detect_notices(
            _align_to_templates(_join_candidate_texts(files, header_candidates), index),
            index,
            conclusive_threshold,
        )
    )
    unresolved_files = _join_candidate_texts(
        files, attach(candidates, header_notices, DOC_KEY, "left_anti")
    )
    spans = _find_candidate_spans(
        unresolved_files, is_license_file, index, prune_threshold
    )
    notices = header_notices.unionByName(
        _detect_notices(spans, index, least_similarity)
    )

    unknown_declaration = F.when(
        is_license_file, _license_declaration(F.lit(UNKNOWN_LICENSE), F.lit(0.0))
    )
    declarations = materialize(
        attach(files.select(*doc_key_columns(), "path"), notices, _FILE_KEY)
        .withColumns(
            {"folder": _folder(), "own": F.coalesce("own", unknown_declaration)}
        )
        .select("doc_id", "path", "folder", "own")
    )

    effective_license = F.coalesce("own", "inherited")
    origin = F.when(F.isnotnull("own"), "own").when(
        F.isnotnull("inherited"), "inherited"
    )
    return attach(
        declarations,
        _resolve_inherited_licenses(declarations, is_license_file),
        ["folder"],
    ).select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        origin.alias("origin"),
        effective_license["path"].alias("license_path"),
    )


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the cosine `similarity` of each distinct `passage` to each template sharing a term.

    Terms are word unigrams and bigrams. IDF is computed over the licences, so a file's result does
    not depend on the other files; out-of-vocabulary terms have an IDF of 1.
    """
    index = _build_template_index(templates)
    term_counts = _count_terms(
        passages.select("passage", _tokenise(F.col("text")).alias("words"))
    )
    return (
        _build_unit_vectors(term_counts, index.vocabulary, "seen")
        .join(index.expected, "term")
        .groupBy("passage", "license", "template")
        .agg(F.round(F.sum(F.col("seen") * F.col("expected")), 6).alias("similarity"))
        .drop("template")
    )


def _build_template_index(templates: DataFrame) -> _TemplateIndex:
    phrases = F.col("needs") if "needs" in templates.columns else F.lit(None)
    phrases = F.coalesce(phrases.cast("array<string>"), F.array())
    required_terms = F.flatten(
        F.transform(phrases, lambda phrase: _unigrams_and_bigrams(_tokenise(phrase)))
    )
    tokenised = materialize(
        templates.dropna(subset=["license", "text"])
        .dropDuplicates(["license", "text"])
        .select(
            "license",
            F.xxhash64("license", "text").alias("template"),
            _tokenise(F.col("text")).alias("words"),
            F.array_distinct(required_terms).alias("needs"),
        )
    )
    term_counts = materialize(
        _count_terms(tokenised.withColumn("length", F.size("words")))
    )
    num_licenses = term_counts.select("license").distinct().count()
    idf = 1 + F.log((1 + num_licenses) / (1 + F.count_distinct("license")))
    vocabulary = broadcast_if_small(
        materialize(term_counts.groupBy("term").agg(idf.alias("idf")))
    )
    template_vectors = materialize(
        _build_unit_vectors(term_counts, vocabulary, "expected")
        .withColumn("is_needed", F.array_contains("needs", F.col("term")))
        .withColumn("needed", F.size("needs"))
        .drop("needs")
    )
    weights = F.map_from_entries(
        F.collect_list(F.struct("term", F.struct("idf", "expected")))
    )
    squared_weights = F.sort_array(F.collect_list(F.col("expected") ** 2), asc=False)
    cumulative_squares = F.transform(
        "masses", lambda _, i: _total(F.slice("masses", 1, i + 1), lambda x: x)
    )
    profiles = materialize(
        template_vectors.groupBy("template", "needed")
        .agg(
            weights.alias("weights"),
            squared_weights.alias("masses"),
            F.count_if(_is_number()).alias("numbers"),
        )
        .withColumn("masses", cumulative_squares)
        .join(
            tokenised.withColumn("pairs", _pairs(F.col("words"))).drop(
                "words", "needs"
            ),
            "template",
        )
    )
    if template_vectors.count() <= BROADCAST_LIMIT_ROWS:
        template_vectors = F.broadcast(template_vectors)
        profiles = F.broadcast(profiles)
    return _TemplateIndex(vocabulary, template_vectors.drop("idf"), profiles)


def _build_unit_vectors(
    term_counts: DataFrame, vocabulary: DataFrame, output_col: str
) -> DataFrame:
    keys = term_counts.drop("term", "count").columns
    weight = _tf_idf_weight(F.col("count"), F.coalesce("idf", F.lit(1.0)))
    weighted = term_counts.join(vocabulary, "term", "left").withColumn("weight", weight)
    # Collect only in-vocabulary terms, so the array size is bounded by the templates.
    shared_terms = F.collect_list(
        F.when(F.isnotnull("idf"), F.struct("term", "idf", "weight"))
    )
    return (
        weighted.groupBy(*keys)
        .agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            shared_terms.alias("shared"),
        )
        .select(*keys, "norm", F.inline("shared"))
        .select(
            *keys, "term", "idf", (F.col("weight") / F.col("norm")).alias(output_col)
        )
    )


def _find_candidates(
    files: DataFrame, index: _TemplateIndex, threshold: float
) -> DataFrame:
    """Pair each text with every `template` whose `coverage` by the full text is at least `threshold`."""
    terms = F.array_distinct(_unigrams_and_bigrams(_tokenise(F.col("text"))))
    return (
        files.select(*doc_key_columns(), "text")
        .select(*DOC_KEY, F.explode(terms).alias("term"))
        .join(index.expected, "term")
        .groupBy(*DOC_KEY, "template", "length", "needed")
        .agg(F.sqrt(F.sum(F.col("expected") ** 2)).alias("coverage"))
        .filter(F.col("coverage") >= threshold)
    )


def _join_candidate_texts(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the files that have candidates, with their `text` and candidate `templates`."""
    templates = F.collect_list(F.struct("template", "length")).alias("templates")
    templates_by_doc = materialize(candidates.groupBy(*DOC_KEY).agg(templates))
    (num_candidates,) = templates_by_doc.agg(
        F.zeroifnull(F.sum(F.size("templates")))
    ).first()
    if num_candidates <= BROADCAST_LIMIT_ROWS:
        templates_by_doc = F.broadcast(templates_by_doc)
    return attach(
        files.select(*doc_key_columns(), "path", "text"),
        templates_by_doc,
        DOC_KEY,
        "inner",
    )


def _align_to_templates(texts: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Extract one template-length span per `template`, aligned on the middle shared bigram."""

    def extract_aligned_span(shared_bigrams: Column) -> Column:
        anchor = F.get(shared_bigrams, F.shiftright(F.size(shared_bigrams), 1))
        offset = F.array_position("own_pairs", anchor) - F.array_position(
            "pairs", anchor
        )
        return F.slice(
            "words", F.greatest(offset, F.lit(0)).cast("int") + 1, F.col("length")
        )

    words = let(F.array_intersect("own_pairs", "pairs"), extract_aligned_span).alias(
        "words"
    )
    return (
        texts.select(*_FILE_KEY, "templates", _tokenise(F.col("text")).alias("words"))
        .withColumn("own_pairs", _pairs(F.col("words")))
        .select("*", F.inline("templates"))
        .join(index.profiles, "template")
        .withColumn(
            "parts", F.array(F.struct(words, F.lit(False).alias("abbreviates")))
        )
        .select(*_FILE_KEY, "template", "parts")
    )


def _find_candidate_spans(
    texts: DataFrame, is_license_file: Column, index: _TemplateIndex, threshold: float
) -> DataFrame:
    """Find the spans of each file that could match a `template`, as arrays of `parts`.

    A span starts at every line and includes the following lines within the template's length.
    Each comment block and each whole licence file, regardless of length, is also a single-part span.
    """

    def to_part(text: Column) -> Column:
        return F.struct(
            _tokenise(text).alias("words"),
            _uses_abbreviations(text).alias("abbreviates"),
        )

    def to_non_empty_parts(segments: Column) -> Column:
        return F.filter(
            F.transform(segments, to_part), lambda part: F.size(part["words"]) > 0
        )

    text = F.col("text")
    comments = F.filter(
        F.split(text, _COMMENT_BLOCK_END_PATTERN), lambda block: block.contains("\n")
    )
    blocks = to_non_empty_parts(
        F.array_append(comments, F.when(is_license_file, text))
    ).alias("blocks")
    lines = to_non_empty_parts(F.split(text, "\n")).alias("lines")
    line_windows = _line_windows(F.col("lines"), F.col("length"))
    spans = F.concat(line_windows, F.transform("blocks", lambda block: F.array(block)))
    return (
        texts.select(*_FILE_KEY, "templates", lines, blocks)
        .select(*_FILE_KEY, "lines", "blocks", F.inline("templates"))
        .select(*_FILE_KEY, "template", F.explode(spans).alias("parts"))
        .join(index.profiles, "template")
        .filter(
            _template_coverage(_unigrams_and_bigrams(F.flatten("parts.words")))
            >= threshold
        )
        .filter(
            F.exists(_part_prefixes(), lambda prefix: _could_match(prefix, threshold))
        )
        .select(*_FILE_KEY, "template", "parts")
    )


def _line_windows(lines: Column, num_words: Column) -> Column:
    """Build one window per line: that line plus the lines containing the next `num_words` words."""

    def build_windows(end_offsets: Column) -> Column:
        def build_window(end_offset: Column, start: Column) -> Column:
            # Look lines up by index, because slicing would copy the whole array for every line.
            candidate_indices = F.sequence(
                start, F.least(start + num_words, F.size(end_offsets) - 1)
            )
            window_indices = F.filter(
                candidate_indices,
                lambda i: end_offsets[F.greatest(i - 1, start)] - end_offset
                < num_words,
            )
            return F.transform(window_indices, lambda i: lines[i])

        return F.transform(end_offsets, build_window)

    return let(
        prefix_sums(F.transform(lines, lambda line: F.size(line["words"]))),
        build_windows,
    )


def _detect_notices(
    spans: DataFrame, index: _TemplateIndex, least_similarity: float
) -> DataFrame:
    """Return each file's highest-precedence declaration across all its span prefixes, as `own`."""
    span_hash = F.md5(F.to_json(F.struct("template", "parts")))
    spans = materialize(spans.withColumn("stretch", span_hash))
    distinct_spans = spans.select("stretch", "template", "parts").dropDuplicates(
        ["stretch"]
    )

    is_name_template = F.col("needed") > 0
    similarity = F.col("similarity")
    is_match = (
        (
            similarity
            >= F.when(
                is_name_template, min(least_similarity + NAME_MARGIN, 1)
            ).otherwise(0)
        )
        & F.expr(
            "needed_terms = needed AND (own_numbers = numbers OR other_numbers * needed = 0)"
        )
        & F.expr("abbreviations + telling_terms > 0")
    )
    is_near_miss = (
        is_name_template
        & (F.col("license") != PROPRIETARY_LICENSE)
        & (F.col("license_words") > 0)
    )
    matches = (
        _compute_prefix_cosines(distinct_spans, index)
        .filter(similarity >= least_similarity)
        .join(index.profiles, "template")
        .filter(is_match | is_near_miss)
        .withColumn(
            "license", F.when(is_match, F.col("license")).otherwise(UNKNOWN_LICENSE)
        )
        .groupBy("stretch", "license")
        .agg(F.max(similarity).alias("similarity"))
    )
    return (
        attach(spans.select(*_FILE_KEY, "stretch"), matches, ["stretch"], "inner")
        .groupBy(*_FILE_KEY)
        .agg(F.min(_license_declaration(F.col("license"), similarity)).alias("own"))
    )


def _compute_prefix_cosines(spans: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Compute the template `similarity` and term counts of every span prefix, one row per part.

    Each term occurrence contributes an increment to the dot product and the squared norm, so one
    pass over a span covers all its prefixes. A bigram belongs to the part of its second word.
    """
    word_part_indices = F.transform(
        "parts", lambda part, i: F.array_repeat(i, F.size(part["words"]))
    )
    term_part_indices = let(
        F.flatten(word_part_indices),
        lambda indices: F.concat(indices, F.slice(indices, 2, F.size(indices))),
    )
    terms = F.arrays_zip(
        _unigrams_and_bigrams(F.flatten("parts.words")).alias("term"),
        term_part_indices.alias("part"),
    )
    first_abbreviation_pos = F.array_position("parts.abbreviates", True).alias(
        "first_abbreviating"
    )

    count = F.col("count")
    idf = F.coalesce("idf", F.lit(1.0))
    is_shared = F.isnotnull("expected")
    weight = _tf_idf_weight(count, idf)
    prev_weight = F.zeroifnull(_tf_idf_weight(count - 1, idf))
    increments = {
        "product": F.sum((weight - prev_weight) * F.col("expected")),
        "square": F.sum(weight**2 - prev_weight**2),
        "needed_terms": F.count_if(F.col("is_needed") & (count == 1)),
        "own_numbers": F.count_if(_is_number() & is_shared & (count == 1)),
        "other_numbers": F.count_if(_is_number() & ~is_shared),
        "telling_terms": F.count_if(
            is_shared & ~F.col("term").isin(_AMBIGUOUS_ABBREVIATIONS)
        ),
        "abbreviations": F.count_if(F.col("part") + 1 == F.col("first_abbreviating")),
        "license_words": F.count_if(F.col("term") == "license"),
    }
    running_window = Window.partitionBy("stretch").orderBy("part")
    return (
        spans.select("stretch", "template", "parts", first_abbreviation_pos)
        .select("stretch", "template", "first_abbreviating", F.inline(terms))
        .withColumn(
            "count", F.row_number().over(running_window.partitionBy("stretch", "term"))
        )
        .join(index.vocabulary, "term", "left")
        .join(index.expected, ["template", "term"], "left")
        .groupBy("stretch", "template", "part")
        .agg(*(increment.alias(name) for name, increment in increments.items()))
        .withColumns({name: F.sum(name).over(running_window) for name in increments})
        .withColumn("similarity", F.round(F.col("product") / F.sqrt("square"), 6))
    )


def _is_number() -> Column:
    return F.col("term").rlike(r"^[\d.]+$")


def _part_prefixes() -> Column:
    return F.transform("parts", lambda _, i: F.slice("parts", 1, i + 1))


def _could_match(parts: Column, threshold: float) -> Column:
    return (
        let(_unigrams_and_bigrams(F.flatten(parts["words"])), _cosine_upper_bound)
        >= threshold
    )


def _template_coverage(terms: Column) -> Column:
    """Return the norm of the template's `weights` restricted to `terms`, or an upper bound on it.

    With many shared terms, the same number of the template's largest weights is used instead. By
    the Cauchy-Schwarz inequality, no passage made of a subset of `terms` has a higher cosine.
    """

    def squared_norm(shared_terms: Column) -> Column:
        exact = _total(
            shared_terms, lambda term: F.col("weights")[term]["expected"] ** 2
        )
        upper_bound = F.get("masses", F.size(shared_terms) - 1)
        return F.when(F.size(shared_terms) <= _FEW_TERMS_THRESHOLD, exact).otherwise(
            upper_bound
        )

    return F.sqrt(let(F.array_intersect(terms, F.map_keys("weights")), squared_norm))


def _cosine_upper_bound(terms: Column) -> Column:
    """Bound the cosine with the template's `weights` by giving other terms the minimum weight, 1."""

    def term_weights(term: Column) -> Column:
        template_entry = F.col("weights")[term]
        count = F.size(terms) - F.size(F.array_remove(terms, term))
        passage_weight = _tf_idf_weight(count, template_entry["idf"])
        return F.struct(
            passage_weight.alias("seen"), template_entry["expected"].alias("expected")
        )

    def cosine(shared_weights: Column) -> Column:
        num_other_terms = F.size(F.array_distinct(terms)) - F.size(shared_weights)
        norm = F.sqrt(
            num_other_terms + _total(shared_weights, lambda term: term["seen"] ** 2)
        )
        return F.try_divide(
            _total(shared_weights, lambda term: term["seen"] * term["expected"]), norm
        )

    def upper_bound(shared_terms: Column) -> Column:
        has_few_terms = F.size(shared_terms) <= _FEW_TERMS_THRESHOLD
        return F.when(
            has_few_terms, let(F.transform(shared_terms, term_weights), cosine)
        ).otherwise(1.0)

    return let(F.array_intersect(terms, F.map_keys("weights")), upper_bound)


def _total(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda acc, item: acc + value_fn(item))


def _tf_idf_weight(count: Column, idf: Column) -> Column:
    return (1 + F.log(count)) * idf


def _tokenise(text: Column) -> Column:
    # Word-boundary checks are slow, so both patterns test literal characters first.
    normalised = F.regexp_replace(F.lower(text), r"licen(?<=\blicen)[sc]\w*", "license")
    without_years = F.regexp_replace(
        normalised, r"(?=[12.])(\b(19|20)\d\d\b|(?<=\d)\.0\b)", " "
    )
    tokens = F.regexp_extract_all(without_years, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    return F.filter(tokens, lambda token: ~token.isin(_STOP_WORDS))


def _uses_abbreviations(text: Column) -> Column:
    """Check whether `_AMBIGUOUS_ABBREVIATIONS` are written as abbreviations.

    Upper case is not sufficient evidence when the surrounding text is also all upper case.
    """
    is_upper_in_mixed_case = text.rlike(r"\b(MIT|ND)\b") & text.rlike(r"\p{Ll}")
    return (
        is_upper_in_mixed_case
        | text.rlike(r"^\s*MIT\s*$")
        | F.lower(text).contains("by-nd")
    )


def _pairs(words: Column) -> Column:
    starts = positions(F.size(words) - 1)
    return F.transform(starts, lambda i: F.concat_ws(" ", words[i], words[i + 1]))


def _unigrams_and_bigrams(words: Column) -> Column:
    return let(words, lambda unigrams: F.concat(unigrams, _pairs(unigrams)))


def _count_terms(tokenised: DataFrame) -> DataFrame:
    keys = tokenised.drop("words").columns
    terms = F.explode(_unigrams_and_bigrams(F.col("words"))).alias("term")
    return tokenised.select(*keys, terms).groupBy(*keys, "term").count()


def _license_declaration(license_name: Column, similarity: Column) -> Column:
    """Build a file's licence declaration as a sortable struct; the minimum takes precedence."""
    precedence_rank = F.array_position(
        F.lit([UNKNOWN_LICENSE, PROPRIETARY_LICENSE]), license_name
    )
    return F.struct(
        precedence_rank.alias("weakness"),
        (1 - similarity).alias("doubt"),
        license_name.alias("license"),
        similarity.alias("similarity"),
        "path",
    )


def _folder() -> Column:
    """Return the folder of `path` with a trailing slash, or "" for a top-level relative path."""
    return F.left(
        "path", F.length("path") - F.length(F.substring_index("path", "/", -1))
    )


def _resolve_inherited_licenses(
    declarations: DataFrame, is_license_file: Column
) -> DataFrame:
    """Return the declaration each `folder` has `inherited` from the nearest licence file at or above it."""
    folder_licenses = (
        declarations.filter(is_license_file)
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min("own").alias("declared"))
    )
    depth = F.col("depth")
    ancestor = F.concat(F.expr("substring_index(folder, '/', depth)"), F.lit("/"))
    folder_ancestors = (
        declarations.select("folder")
        .distinct()
        .withColumn("depth", F.explode(positions(F.size(F.split("folder", "/")))))
        .withColumn("ancestor", F.when(depth > 0, ancestor).otherwise(""))
    )
    nearest_declaration = F.max_by("declared", depth).alias("inherited")
    return (
        attach(folder_ancestors, folder_licenses, ["ancestor"], "inner")
        .groupBy("folder")
        .agg(nearest_declaration)
    )
