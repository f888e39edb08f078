"""Group near-duplicate documents using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most d bits if and only if some variant is within floor(d / 2) bit
flips of one and ceil(d / 2) of the other. Each distinct fingerprint therefore emits all variants
within half the distance, a shuffle co-locates equal variants, and collisions become graph edges.

A Hamming ball has thousands of variants, so it is expanded only after the shuffle. A variant's
bucket is the XOR fold of its bits. Folding is linear, so the few buckets that a ball covers are
known in advance; the fingerprint is sent once to each, and that bucket's variants are generated
there. Exact duplicates share one fingerprint and every bit affects the bucket, so large groups do
not cause skew.
"""

import math
from collections import defaultdict
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.llm.arrays import literal_array
from heatgrade.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    select_distinct_documents,
    require,
    text_or_empty,
)
from heatgrade.operators.graphs import connected_components
from heatgrade.operators.joins import attach
from heatgrade.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS = 64
_VOTE_BATCH_SIZE = 50_000
_VARIANTS_PER_BUCKET = 1_000_000
_MIN_BUCKET_BITS = 10


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `DOC_KEY`, `fingerprint`, `component_id` and `is_first` for each row of `docs`.

    A group is a connected component of fingerprints at most `max_distance` bits apart. Its
    `component_id` is its smallest document id, and `is_first` flags that document; a null id is
    used only if the group has no other. Null texts and texts without words get fingerprint 0, which
    is matched like any other. Other columns are ignored, cost is linear in text length, and empty
    input gives empty output.
    """
    require(shingle_words >= 1, "a shingle needs at least one word")
    require(0 <= max_distance <= 6, "max_distance must lie between 0 and 6")
    fingerprints = materialize(
        docs.select(
            *doc_key_columns(),
            fingerprint(text_or_empty(), shingle_words).alias("node"),
        )
    )
    nodes = materialize(fingerprints.select("node").distinct())
    components = connected_components(nodes, find_hamming_edges(nodes, max_distance))
    members = materialize(attach(fingerprints, components, ["node"]))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY)
    first_docs = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    return attach(members, first_docs, ["component"]).select(
        *DOC_KEY,
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified row for the first document of each group in `near_duplicate_groups`."""
    return select_distinct_documents(
        docs, near_duplicate_groups(docs, shingle_words, max_distance), "is_first"
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of non-null text: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count
    each time, and a text with fewer than `shingle_words` words is a single shingle.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return F.arrow_udf(simhash_batch, "long")(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def find_hamming_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (`a`, `b`) connecting all fingerprints within `max_distance` bits.

    `nodes` is a materialized table of distinct fingerprints in `node`. Fingerprints that collide on
    a variant are linked in a star, which gives the same connected components as linking all pairs.
    """
    flip_masks = _build_flip_masks(math.ceil(max_distance / 2))
    num_buckets = nodes.count() * len(flip_masks) // _VARIANTS_PER_BUCKET
    bucket_bits = max(num_buckets.bit_length(), _MIN_BUCKET_BITS)
    masks_by_delta = defaultdict(list)
    for mask in flip_masks:
        masks_by_delta[_xor_fold(mask, bucket_bits)].append(mask)
    ball_masks = {
        delta: np.array(masks, np.uint64) for delta, masks in masks_by_delta.items()
    }

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        fingerprints = bucket["node"].to_numpy().view(np.uint64)
        edges = _build_bucket_star_edges(
            fingerprints, bucket["move"].to_numpy(), ball_masks, max_distance // 2
        )
        return pa.table(list(edges.view(np.int64)), names=["a", "b"])

    return (
        nodes.withColumn("move", F.explode(literal_array(list(ball_masks), "long")))
        .withColumn(
            "bucket", _xor_fold_column("node", bucket_bits).bitwiseXOR(F.col("move"))
        )
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, "a long, b long")
        .distinct()
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def _build_flip_masks(radius: int) -> list[int]:
    bit_masks = [1 << bit for bit in range(_BITS)]
    return [
        sum(bits)
        for count in range(radius + 1)
        for bits in combinations(bit_masks, count)
    ]


def _xor_fold(value: int, bits: int) -> int:
    return reduce(xor, (value >> start for start in range(0, _BITS, bits))) % (
        1 << bits
    )


def _xor_fold_column(column: str, bits: int) -> Column:
    shifted = map(partial(F.shiftrightunsigned, column), range(0, _BITS, bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), shifted).bitwiseAND(
        (1 << bits) - 1
    )


def _build_bucket_star_edges(
    fingerprints: np.ndarray,
    deltas: np.ndarray,
    ball_masks: dict[int, np.ndarray],
    inner_radius: int,
) -> np.ndarray:
    """Return the distinct edges of one bucket as a 2 x N array.

    The hub of each variant's star is the smallest fingerprint within `inner_radius` of the variant.
    """
    groups = [
        (fingerprints[deltas == delta], ball_masks[delta])
        for delta in np.unique(deltas)
    ]
    inner = [
        (nodes, masks[np.bitwise_count(masks) <= inner_radius])
        for nodes, masks in groups
    ]
    variants = np.concatenate([np.bitwise_xor.outer(*group).ravel() for group in inner])
    sources = np.concatenate([nodes.repeat(len(masks)) for nodes, masks in inner])
    edges = [np.empty((2, 0), np.uint64)]
    if not len(variants):
        return edges[0]
    order = np.lexsort((sources, variants))
    variants, hubs = variants[order], sources[order]
    for nodes, masks in groups:
        for batch in np.array_split(
            nodes, len(nodes) * len(masks) // _VARIANTS_PER_BUCKET + 1
        ):
            probes = np.bitwise_xor.outer(batch, masks)
            idx = np.searchsorted(variants, probes).clip(max=len(variants) - 1)
            row, column = np.nonzero(
                (variants[idx] == probes) & (hubs[idx] != batch[:, None])
            )
            edges.append(np.sort([batch[row], hubs[idx[row, column]]], axis=0))
    return np.unique(np.concatenate(edges, axis=1), axis=1)
