"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory, from which it
may read the labels or the benchmark. All stages except the last preserve the input schema.
Empty input produces empty output in every stage, and no stage truncates text, regardless of its
length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrade.llm.corpus import read_table
from heatgrade.llm.decontamination import drop_contaminated
from heatgrade.llm.line_dedup import drop_repeated_lines
from heatgrade.llm.quality import drop_low_quality
from heatgrade.llm.queries import packed_tokens, quality_model
from heatgrade.llm.simhash import drop_near_duplicates
from heatgrade.sources.scratch import distil


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is treated as empty.

    The classifier is trained on the documents in `sf_dir`, so `docs` does not need labels.
    Rows with identical text, including duplicate rows, are all kept or all dropped.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line windows, drop emptied documents, and recompute `n_chars` if present.

    Each window is kept in the document with the smallest id. Null and empty texts are unchanged.
    """
    deduped_df = drop_repeated_lines(docs)
    text_length = F.length("text").cast("long")
    return (
        deduped_df.withColumn("n_chars", text_length)
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows that overlap the benchmark, including duplicates; keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token `ids` into training sequences, returning one row per segment.

    Null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet.

    A stage's intermediate data is released as soon as the next stage has written its output.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return distil(spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))
