"""Score document quality with a byte-level convolutional network trained on labelled documents."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrade.llm.convnet import (
    CHUNK_BYTES,
    CHUNKS_PER_SAMPLE,
    ByteConvNet,
    sample_training_chunks,
)
from heatgrade.llm.corpus import sample_by_hash, text_or_empty
from heatgrade.sources.scratch import materialize

MIN_QUALITY_SCORE = 0.3

TRAINING_DOCUMENTS = 5_000
TRAINING_STEPS = 600


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    steps: int = TRAINING_STEPS,
) -> ByteConvNet:
    """Train the network on `labels_df`, which has `doc_id` and a `quality` of 0 or 1.

    Uses at most `max_documents` labelled rows, sampled by a hash of the id. Labels that are null,
    invalid or have no matching document are skipped. The text is the model's only input. Training
    runs in an executor task, so only the weights are collected to the driver.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        shape = -1, CHUNKS_PER_SAMPLE, CHUNK_BYTES
        examples = [
            np.frombuffer(row["chunks"], np.int16).reshape(shape) for row in rows
        ]
        buffer = io.BytesIO()
        np.savez(
            buffer, *ByteConvNet.fit(examples, [row["quality"] for row in rows], steps)
        )
        yield pa.record_batch({"weights": [buffer.getvalue()]})

    sample_df = build_training_sample(docs_df, labels_df, max_documents, steps)
    weight_rows = (
        sample_df.coalesce(1).mapInArrow(fit_partition, "weights binary").collect()
    )
    if not weight_rows:
        return ByteConvNet.fit([], [], steps)
    return ByteConvNet(*np.load(io.BytesIO(weight_rows[0].weights)).values())


def build_training_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int, steps: int
) -> DataFrame:
    """Return training rows in deterministic order, with only the sampled `chunks` of each text."""
    valid_labels_df = (
        labels_df.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    matched_labels_df = valid_labels_df.join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = materialize(sample_by_hash(matched_labels_df, max_documents))
    sample_size = sampled_labels_df.count()

    def sample_chunks(texts: pa.Array) -> pa.Array:
        sampled_chunks = (
            sample_training_chunks(text.as_py(), sample_size, steps) for text in texts
        )
        return pa.array([chunks.tobytes() for chunks in sampled_chunks], pa.binary())

    examples_df = materialize(
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            "doc_id",
            "quality",
            F.arrow_udf(sample_chunks, "binary")(_text_bytes()).alias("chunks"),
        )
    )
    return sample_by_hash(examples_df, max_documents)


def quality_score(model: ByteConvNet) -> Column:
    """Return the probability that the entire `text` is high quality, treating null as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text.as_py()) for text in texts], pa.float64()
        )

    return F.arrow_udf(score_batch, "double")(_text_bytes())


def score_quality(docs_df: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add or replace `score`; see `quality_score`. Empty input returns an empty DataFrame.

    Rows are scored independently and identical texts get the same score. Runtime grows with text
    length.
    """
    return docs_df.withColumn("score", quality_score(model))


def drop_low_quality(
    docs_df: DataFrame, model: ByteConvNet, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows that score at least `min_score`, leaving their columns unchanged."""
    return docs_df.filter(quality_score(model) >= min_score)


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")
