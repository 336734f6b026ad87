"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the
full output of the previous stage. All stages but the last preserve the input columns and keep `n_chars`
in sync with the text. IDs and other columns may contain nulls or duplicates, extra columns of any name
pass through, texts are never truncated on read, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.decontamination import drop_contaminated
from civiclake.llm.near_duplicates import drop_near_duplicates
from civiclake.llm.packing import pack_documents
from civiclake.llm.quality_rules import drop_low_quality
from civiclake.llm.queries import read_documents, read_table
from civiclake.llm.repeated_spans import remove_repeats
from civiclake.llm.rows import WORD_PATTERN
from civiclake.storage.scratch import materialize_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and blank texts."""
    return _recompute_n_chars(drop_low_quality(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a similarity threshold of 0.8 over five-word shingles, keeping each cluster's lowest-ID row.

    Null and blank texts are never treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of at least 50 words, then drop documents with no words left.

    Fifty words of prose are well over the search's minimum match length of 200 bytes.
    """
    return _recompute_n_chars(
        remove_repeats(docs, length=200, min_words=50).where(
            F.col("text").rlike(WORD_PATTERN)
        )
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the documents that hold at least half of a benchmark item. Null and blank texts stay."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs, packed into 4,096-token sequences. Null text is treated as empty."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written as Parquet to the shared checkpoint directory, read back, and deleted
    once the next stage's output is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_documents(spark, sf_dir)
        *upstream_stages, (name, stage) = stages
        return materialize_result(
            lambda: stage(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
