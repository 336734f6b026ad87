"""Predefined jobs over a directory containing the `documents`, `labels`, `benchmark` and `pages` tables.

Each job applies one operator to a full table and reports digests instead of raw text and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.decontamination import mark_contamination
from civiclake.llm.html_extraction import extract_main_text
from civiclake.llm.licenses import scan_licenses
from civiclake.llm.lm_scoring import score_documents
from civiclake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from civiclake.llm.packing import pack_documents
from civiclake.llm.quality_classifier import fit_quality_model, score_quality
from civiclake.llm.quality_rules import clean_lines
from civiclake.llm.repeated_spans import PassageConfig, mark_repeats
from civiclake.llm.rows import text_or_empty
from civiclake.llm.token_counts import UnigramVocabulary, count_tokens
from civiclake.sources.tables import get_table_path, repartition_if_small


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(spark, data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the bytes covered by repeated 400-byte substrings.

    Repeated passages of at least 50 words are also reported, since they are often shorter than 400 bytes.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    passage_bytes = F.aggregate(
        "repeated_passages", F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    marked_df = mark_repeats(
        read_documents(spark, data_dir),
        length=400,
        passages=PassageConfig(length=200, min_words=50),
    )
    return marked_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("repeated_passages") > 0).alias("has_repeated_passage"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using the 32,000-token SentencePiece vocabulary."""
    return count_tokens(
        read_documents(spark, data_dir), UnigramVocabulary.from_sentencepiece()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        read_documents(spark, data_dir),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under language models trained on six of seven folds."""
    return score_documents(read_documents(spark, data_dir), held_out=_in_fold(2, of=7))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses referenced or quoted in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a classifier trained on four of five folds, predicting good quality at score >= 0.3."""
    is_held_out = _in_fold(0, of=5)
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)
    prediction = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scored_df = score_quality(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, whether benchmark items have leaked into it, and the best covered of them."""
    marked_df = mark_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    top_leak = F.get("leaks", 0)
    return marked_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        F.zeroifnull(top_leak["coverage"]).alias("coverage"),
        top_leak["item_id"].alias("item_id"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    pieces_df = pack_documents(read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line metrics and whether it passes line-level quality filtering."""
    return clean_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_punctuation_lines",
            "n_boilerplate_lines",
            "lost_share",
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(repartition_if_small(read_table(spark, data_dir, "pages")))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of doc_id modulo `of` equals `fold`. Rows with a null doc_id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
