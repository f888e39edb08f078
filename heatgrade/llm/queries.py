"""Queries that run each operator on the full tables of a corpus directory with production settings.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id,
text) and `embeddings` (vec_id, embedding). Most queries return hashes instead of the rewritten or
encoded text, which is enough to compare two runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.llm.clustering import cluster_vectors, quantise_embedding
from heatgrade.llm.convnet import ByteConvNet
from heatgrade.llm.corpus import read_table, require, text_or_empty
from heatgrade.llm.decontamination import contamination_report
from heatgrade.llm.hamming_search import find_nearest_codes, sign_code
from heatgrade.llm.lexical_search import build_index, search
from heatgrade.llm.line_dedup import remove_repeated_lines
from heatgrade.llm.linear_grouping import fit_pieces
from heatgrade.llm.markov import RandomnessModel, bootstrap_samples
from heatgrade.llm.packing import SEQUENCE_TOKENS, pack_pieces
from heatgrade.llm.quality import MIN_QUALITY_SCORE, score_quality, train_quality_model
from heatgrade.llm.secret_scan import SECRET_RULES, find_secrets
from heatgrade.llm.sharding import shard_documents
from heatgrade.llm.simhash import near_duplicate_groups
from heatgrade.llm.suffix_dedup import remove_repeated_substrings
from heatgrade.llm.tokens import tokenize_into_chunks

NUM_FOLDS = 5
NUM_NEIGHBORS = 10
QUERY_SAMPLE_INTERVAL = 20
NUM_SHARDS = 40
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
WORD_TOKENIZER_NAME = "word_bpe_49k.json"
LONG_SEQUENCE_TOKENS = 4096
SEARCH_TOP_K = 10
EMBEDDING_SCALE = 1024
CLUSTERING_PARAMS = {"dimensions": 64, "k": 8, "rounds": 10, "seed": 3}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    return score_quality(
        _read_texts(spark, data_dir), quality_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of every 20th embedding by Hamming distance of sign bits."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(
        codes.filter(F.col("id") % QUERY_SAMPLE_INTERVAL == 0), codes, NUM_NEIGHBORS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size."""
    checksum = F.crc32(text_or_empty().cast("binary"))
    docs = _read_texts(spark, data_dir).withColumn("text_crc32", checksum)
    return shard_documents(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "sort_key",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's token chunks in the packed training sequences."""
    return sequence_layout(_read_texts(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, matched items and token count."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return contamination_report(_read_texts(spark, data_dir), benchmark)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes; return per-document counts and a hash of the remaining text."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of the rule-based ones."""
    docs = _read_texts(spark, data_dir)
    rule_kinds = [rule.kind for rule in SECRET_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(docs, RandomnessModel.fit(bootstrap_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return near_duplicate_groups(_read_texts(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to 8 clusters; include distance, cluster inertia and centroid hash."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        quantise_embedding(F.col("embedding"), EMBEDDING_SCALE).alias("vector"),
    )
    assignments, clusters = cluster_vectors(vectors, **CLUSTERING_PARAMS)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    cluster_stats = clusters.withColumn("centroid_sha256", digest)
    return assignments.join(F.broadcast(cluster_stats), "cluster", "left").selectExpr(
        "id AS vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item by lexical search."""
    queries = read_table(spark, data_dir, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    results = search(build_index(_read_texts(spark, data_dir)), queries, SEARCH_TOP_K)
    return results.withColumnRenamed("query_id", "item_id")


def fitted_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into long sequences, splitting only those longer than a sequence."""
    tokenizer_path = _resolve_tokenizer_path(WORD_TOKENIZER_NAME)
    capacity = LONG_SEQUENCE_TOKENS
    chunks = tokenize_into_chunks(
        _read_texts(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID, capacity
    )
    chunk_index = (F.col("start") / capacity).cast("int").alias("piece")
    checksum = F.crc32("ids").alias("ids_crc32")
    return fit_pieces(
        chunks.select("doc_id", chunk_index, "start", "length", checksum), capacity
    )


def quality_model(spark: SparkSession, data_dir: str) -> ByteConvNet:
    """Train the quality model on the labelled documents, holding out one fold."""
    labels = read_table(spark, data_dir, "labels")
    return train_quality_model(
        _read_texts(spark, data_dir), labels.filter(~_is_held_out())
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed chunks of `docs`, with a checksum instead of their token ids.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR env variable.
    """
    return pack_pieces(_tokenize_into_pieces(docs, tokenizer_dir).drop("ids"))


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `sequence_layout` plus each chunk's `ids`, ready for `assemble_sequences`."""
    return pack_pieces(_tokenize_into_pieces(docs, tokenizer_dir))


def _tokenize_into_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = _resolve_tokenizer_path(TOKENIZER_NAME, tokenizer_dir)
    chunks = tokenize_into_chunks(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require(bool(tokenizer_dir), f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
