"""Detect benchmark text in training documents, tolerating a few word substitutions.

A spaced seed hashes the tokens at the 1 positions of a fixed mask and ignores those at the 0s
(Ma, Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on their seeds,
and each hit is then verified by comparing the surrounding tokens.

The corpus is never shuffled for this. Its seeds are generated on the fly and joined to broadcast
blocks of benchmark seeds, and only the hits are kept, with a few tokens of context.

Items often share an instruction, and comparing a hit there with every item would be too costly.
Identical contexts are therefore deduplicated and compared once per group of items. A hot seed, one
with many distinct contexts, is extended in both directions to every set of positions that could
form an overlap, so that each extended key has a single context.
"""

import math
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.llm.arrays import literal_array, positions
from heatgrade.llm.corpus import (
    DOC_KEY,
    annotate_documents,
    broadcast_if_small,
    doc_key_columns,
    require,
    exclude_documents,
)
from heatgrade.operators.joins import attach, union_all
from heatgrade.sources.scratch import materialize

# Larger benchmarks are processed in sequential blocks, with one corpus scan per block.
SEEDS_PER_BLOCK = 4_000_000

# Seeds with more contexts than this are extended; groups with more items are reported by group id.
MAX_LISTED_ITEMS = 16

# Scripts that put no spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{323AF}"
_TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap where `window` consecutive tokens have at most `substitutions` mismatches.

    The `masks` must be lossless: for any placement of the substitutions, some mask avoids them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "111110011", "11010010111")

    def __post_init__(self) -> None:
        require(self.lead + self.window < 64, "the window is too long for these masks")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            is_detected = any(seed.isdisjoint(replaced) for seed in placements)
            require(
                is_detected,
                f"the masks miss an overlap with substitutions at {replaced}",
            )

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def needed(self) -> int:
        """Minimum number of matching tokens in a window."""
        return self.window - self.substitutions

    def extensions(self, mask: str) -> list[int]:
        """Return each set of `needed` window positions containing the seed, as a context bitmask."""
        seed = {self.lead + offset for offset in _mask_offsets(mask)}
        windows = (
            set(range(start, start + self.window)) for start in range(self.lead + 1)
        )
        return sorted(
            {
                sum(1 << position for position in window.difference(replaced))
                for window in windows
                if seed <= window
                for replaced in combinations(window - seed, self.substitutions)
            }
        )


class Overlaps(NamedTuple):
    """All document-to-item matches, linked through groups of items that share a passage.

    `matches` has the `DOC_KEY`, a `group`, its item count `items`, and the positions of the
    matching `tokens`; it may contain duplicates. `members` maps each `group` to its `item_id`s.
    """

    matches: DataFrame
    members: DataFrame


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> Overlaps:
    """Match the full text of every document against every `benchmark` item (`item_id`, `text`).

    Tokens are lower-cased runs of letters and digits, so case, punctuation and line breaks are
    ignored. In scripts without spaces, each character is a token. An item shorter than
    `rule.needed` tokens, even a single token, must match in full. Null and empty texts never match,
    and an empty table on either side yields no matches. The cost is linear in text length.
    """
    items = materialize(benchmark.select("item_id", _token_hashes()))
    length = F.size("tokens")
    short_lengths = (
        items.filter(length.between(1, rule.needed - 1))
        .select(length)
        .distinct()
        .collect()
    )
    masks = [*rule.masks, *("1" * size for (size,) in sorted(short_lengths))]
    seeds, contexts, members = _build_benchmark_index(items, masks, rule)

    doc_seeds = _extract_seeds(docs.select(*doc_key_columns(), _token_hashes()), masks)
    num_blocks = max(math.ceil(seeds.count() / SEEDS_PER_BLOCK), 1)

    def match_block(block: int) -> DataFrame:
        hits = doc_seeds.join(
            F.broadcast(seeds.filter(F.pmod("seed", num_blocks) == block)), "seed"
        )
        with_context = hits.withColumn("context", _context_tokens(rule)).drop("tokens")
        probes = _add_probe_keys(with_context, rule).select(
            *DOC_KEY, "at", "probe", "context"
        )
        return materialize(
            _verified(attach(probes, contexts, ["probe"], "inner"), rule)
        )

    return Overlaps(union_all(map(match_block, range(num_blocks))), members)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add or replace the `contamination_report` columns on every row, preserving other columns."""
    return annotate_documents(
        docs,
        _aggregate_by_document(find_overlaps(docs, benchmark, rule)),
        _contamination_columns(),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and `n_overlap_tokens` for every input row.

    Duplicate rows are preserved. A passage shared by more than `MAX_LISTED_ITEMS` items is reported
    by group id in `item_groups` instead of item by item; `find_overlaps` returns the group members.
    No text is shuffled.
    """
    doc_overlaps = _aggregate_by_document(find_overlaps(docs, benchmark, rule))
    report_columns = (
        column.alias(name) for name, column in _contamination_columns().items()
    )
    return attach(docs.select(*doc_key_columns()), doc_overlaps, DOC_KEY).select(
        "doc_id", *report_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that overlap no benchmark item, unchanged; see `find_overlaps`."""
    contaminated_keys = (
        find_overlaps(docs, benchmark, rule).matches.select(*DOC_KEY).distinct()
    )
    return exclude_documents(docs, broadcast_if_small(materialize(contaminated_keys)))


def _build_benchmark_index(
    items: DataFrame, masks: list[str], rule: OverlapRule
) -> tuple[DataFrame, ...]:
    """Return the benchmark's distinct seeds, distinct contexts per probe key, and group members."""
    length = F.size("tokens")
    is_spaced = F.col("mask") < len(rule.masks)
    mask_applies = F.when(
        length < rule.needed, ~is_spaced & (F.col("span") == length)
    ).otherwise(is_spaced)
    item_seeds = materialize(
        _extract_seeds(items, masks)
        .filter(mask_applies & (F.col("at") + F.col("span") <= length))
        .withColumns(
            {
                "needed": F.least(length, F.lit(rule.needed)),
                "context": _context_tokens(rule),
            }
        )
        .select("item_id", "mask", "seed", "needed", "context")
    )
    is_hot_seed = (F.count_distinct("context") > MAX_LISTED_ITEMS).alias("is_crowded")
    seeds = materialize(item_seeds.groupBy("seed").agg(is_hot_seed))

    context_key = ["probe", "needed", "expected"]
    probes = _add_probe_keys(
        attach(item_seeds, seeds, ["seed"]), rule
    ).withColumnRenamed("context", "expected")
    probes = probes.select(*context_key, "item_id").distinct()
    group_id = F.bit_xor(F.xxhash64("item_id")).alias("group")
    contexts = materialize(
        probes.groupBy(*context_key).agg(group_id, F.count("*").alias("items"))
    )
    return (
        seeds,
        contexts,
        attach(probes, contexts, context_key).select("group", "item_id").distinct(),
    )


def _add_probe_keys(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add the join key `probe`: the seed, or for a hot seed one key and context per extension."""
    extensions_by_mask = F.array(
        *(literal_array(rule.extensions(mask), "long") for mask in rule.masks)
    )
    all_positions = F.array(F.lit(-1))
    bitmasks = F.when(F.col("is_crowded"), extensions_by_mask[F.col("mask")]).otherwise(
        all_positions
    )
    masked_context = F.transform(
        "context", lambda token, i: F.when(F.bit_get("places", i) == 1, token)
    )
    extended_key = F.when(F.col("is_crowded"), F.xxhash64("seed", "places", "context"))
    return (
        seeds.withColumn("places", F.explode(bitmasks))
        .withColumn("context", masked_context)
        .withColumn("probe", F.coalesce(extended_key, "seed"))
    )


def _verified(candidates: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep candidates whose `context` overlaps `expected`, with the positions of shared `tokens`."""
    matching_offsets = F.filter(
        positions(F.size("context")),
        lambda i: F.col("context")[i] == F.col("expected")[i],
    )

    def find_overlap_positions(offsets: Column) -> Column:
        windows = F.transform(
            positions(F.lit(rule.lead + 1)),
            lambda start: F.filter(
                offsets, lambda i: i.between(start, start + rule.window - 1)
            ),
        )
        matched_windows = F.filter(
            windows, lambda window: F.size(window) >= F.col("needed")
        )
        return F.transform(
            F.array_distinct(F.flatten(matched_windows)),
            lambda i: F.col("at") - rule.lead + i,
        )

    non_empty_overlaps = F.filter(
        F.transform(F.array(matching_offsets), find_overlap_positions),
        lambda x: F.size(x) > 0,
    )
    return candidates.select(
        *DOC_KEY, "group", "items", F.explode(non_empty_overlaps).alias("tokens")
    )


def _aggregate_by_document(overlaps: Overlaps) -> DataFrame:
    groups = overlaps.matches.select(*DOC_KEY, "group", "items").distinct()
    is_small_group = F.col("items") <= MAX_LISTED_ITEMS
    match_dfs = [
        overlaps.matches.select(
            *DOC_KEY, F.explode("tokens").alias("token")
        ).distinct(),
        attach(
            groups.filter(is_small_group), overlaps.members, ["group"], "inner"
        ).drop("group"),
        groups.filter(~is_small_group),
    ]
    return (
        union_all(match_dfs)
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_set("item_id").alias("items"),
            F.collect_set("group").alias("groups"),
            F.count("token").alias("tokens"),
        )
    )


def _contamination_columns() -> dict[str, Column]:
    return {
        "contaminated": F.col("tokens").isNotNull(),
        "item_ids": F.array_sort(F.coalesce("items", F.array())),
        "n_overlap_tokens": F.zeroifnull("tokens"),
        "item_groups": F.array_sort(F.coalesce("groups", F.array())),
    }


def _token_hashes() -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word)).alias("tokens")


def _token_at_offset(offset: int) -> Column:
    """Return the token at position `at` + `offset`, or null if out of bounds."""
    return F.get("tokens", F.col("at") + offset)


def _extract_seeds(tokenised: DataFrame, masks: list[str]) -> DataFrame:
    """Explode to one row per token position `at` and `mask` index, with its `span` and `seed`."""
    seeds = (
        F.struct(
            F.lit(mask_index).alias("mask"),
            F.lit(len(mask)).alias("span"),
            F.xxhash64(
                F.lit(mask_index), *map(_token_at_offset, _mask_offsets(mask))
            ).alias("seed"),
        )
        for mask_index, mask in enumerate(masks)
    )
    exploded = tokenised.withColumn("at", F.explode(positions(F.size("tokens"))))
    return exploded.select("*", F.inline(F.array(*seeds)))


def _context_tokens(rule: OverlapRule) -> Column:
    """Return the tokens spanned by all windows that can contain a seed starting at `at`."""
    return F.array(*map(_token_at_offset, range(-rule.lead, rule.window)))
