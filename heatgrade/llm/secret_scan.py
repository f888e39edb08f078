"""Detect and redact credentials in text.

Regex rules match well-known formats. In addition, a `RandomnessModel` scores every run of key
characters to detect keys in unknown formats. The scan is a single projection, so it needs no
shuffle and processes each row independently.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.functions.arrays import let
from heatgrade.llm.arrays import prefix_sums
from heatgrade.llm.corpus import text_or_empty
from heatgrade.llm.markov import ALPHABET, RandomnessModel


class SecretRule(NamedTuple):
    """A rule that flags `pattern` matches whose `group` has at least `shortest` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0

    def accepts(self, match: Column) -> Column:
        """Return whether the capture group of `match` meets the minimum length."""
        return (
            F.length(F.regexp_extract(match, self.pattern, self.group)) >= self.shortest
        )


SECRET_RULES = (
    SecretRule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

RANDOM_KIND = "random"
# Log-likelihood ratio: flag a run that is about 3,000x more likely random than an identifier.
MIN_EVIDENCE = 8.0


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE
) -> DataFrame:
    """Add or replace `secrets`, an array of structs with `kind`, `start` and `end`.

    Offsets are 0-based code point positions, and `end` is exclusive. Spans of the same kind never
    overlap; spans of different kinds may. They are sorted by start, then by kind in `SECRET_RULES`
    order with `RANDOM_KIND` last. Null or empty text has no spans, long text is scanned in full,
    and empty input gives empty output.
    """
    detectors = [(rule.kind, rule.pattern, rule.accepts) for rule in SECRET_RULES]
    detectors.append(
        (
            RANDOM_KIND,
            f"[{re.escape(ALPHABET)}]{{{model.shortest_reaching(min_evidence)},}}",
            lambda match: model.evidence(match) >= min_evidence,
        )
    )
    spans = [
        _find_match_spans(priority, *detector)
        for priority, detector in enumerate(detectors)
    ]
    ordered = F.sort_array(F.concat(*spans))
    return docs.withColumn(
        "secrets", F.transform(ordered, lambda s: s.dropFields("precedence"))
    )


def redact_secrets(scanned_docs: DataFrame, mask: str = "*") -> DataFrame:
    """Replace each character of `text` covered by a span in `secrets` with `mask`."""
    positions = F.transform(
        "secrets", lambda span: F.sequence(span["start"], span["end"] - 1)
    )

    def apply_mask(chars: Column) -> Column:
        masked = F.array_distinct(F.flatten(positions))
        unmasked = F.array_except(F.sequence(F.lit(0), F.size(chars) - 1), masked)
        merged = F.concat(
            F.transform(
                unmasked, lambda i: F.struct(i.alias("at"), chars[i].alias("sign"))
            ),
            F.transform(
                masked, lambda i: F.struct(i.alias("at"), F.lit(mask).alias("sign"))
            ),
        )
        return F.array_join(F.sort_array(merged)["sign"], "")

    redacted = F.when(F.size("secrets") > 0, let(F.split("text", ""), apply_mask))
    return scanned_docs.withColumn("text", redacted.otherwise(F.col("text")))


def _find_match_spans(
    priority: int, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans for the leftmost non-overlapping `pattern` matches that satisfy `predicate`.

    Spark returns matches without their offsets, so these are computed as prefix sums of the
    lengths of the matches and the gaps between them.
    """
    text = text_or_empty()

    def to_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "precedence": F.lit(priority),
            "end": end,
            "kind": F.lit(kind),
        }
        return F.when(
            predicate(match), F.struct(*(v.alias(name) for name, v in fields.items()))
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(F.zip_with(matches, prefix_sums(lengths), to_span))
        return F.when(
            F.exists(matches, lambda match: predicate(match)), spans
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
