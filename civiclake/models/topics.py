"""Topic modeling to find recurring outcomes in agencies' resolution notes."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.text import words
from civiclake.models.kmeans import fit_weighted
from civiclake.operators.joins import null_safe_join
from civiclake.operators.ranking import most_frequent, get_top_k_per_group
from civiclake.reports.filters import filter_not_null
from civiclake.storage.scratch import materialize

# Default stop words that are kept because they change a note's meaning.
_NEGATIONS = ("no", "nor", "not", "cannot")
_AGENCY_PLACEHOLDER = "agency"
_HASHED_FEATURES = 1 << 15
_NUM_TOP_TERMS = 5


def resolution_topics(requests: DataFrame, k: int = 14) -> DataFrame:
    """Return each agency's note count and share per topic, with the topic's top terms and most frequent note.

    Topics are k-means clusters of whole notes as L2-normalized TF-IDF vectors, numbered by descending
    size. Feature hashing avoids a vocabulary limit. Agency names are masked so that notes cluster by
    outcome rather than author. Notes are mostly boilerplate, so they are deduplicated and weighted by
    count. Notes that are empty after stop word removal form one extra topic with no terms.
    """
    notes = (
        filter_not_null(requests, "resolution_description")
        .groupBy("agency_name", "resolution_description")
        .count()
    )
    tokenized_notes = materialize(
        _with_terms(_mask_agency_names(materialize(notes, "notes"))), "wordings"
    )
    assignments = materialize(_assign_clusters(tokenized_notes, k), "topics")

    # An unpartitioned window is safe here because there is only one row per topic.
    size_window = Window.orderBy(F.desc("size"), "typical_note")
    topics = (
        assignments.groupBy("cluster", "note")
        .agg(F.sum("count").alias("count"))
        .groupBy("cluster")
        .agg(F.sum("count").alias("size"), most_frequent("note").alias("typical_note"))
        .withColumn("topic_id", F.row_number().over(size_window) - 1)
    )
    counts = assignments.groupBy("agency_name", "cluster").agg(
        F.sum("count").alias("count")
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("agency_name"))
    return null_safe_join(
        counts,
        null_safe_join(topics, _extract_topic_terms(assignments), ["cluster"], "left"),
        ["cluster"],
    ).select(
        "agency_name",
        "topic_id",
        "topic_terms",
        "typical_note",
        "count",
        share.alias("share"),
    )


def _assign_clusters(tokenized_notes: DataFrame, k: int) -> DataFrame:
    """Add `cluster`, which is null for notes with no terms."""
    has_terms = F.size("terms") > 0
    if tokenized_notes.where(has_terms).isEmpty():
        return tokenized_notes.withColumn("cluster", F.lit(None).cast("int"))

    stages = [
        HashingTF(inputCol="terms", outputCol="present", numFeatures=_HASHED_FEATURES),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    vectors = Pipeline(stages=stages).fit(tokenized_notes).transform(tokenized_notes)
    model = fit_weighted(vectors.where(has_terms), k, tolerance=1e-3)
    return model.transform(vectors).select(
        *tokenized_notes.columns,
        F.when(has_terms, F.col("prediction")).alias("cluster")
    )


def _extract_topic_terms(assignments: DataFrame) -> DataFrame:
    """Return `topic_terms` per cluster: the terms that are frequent in it and rare in other clusters."""
    note_terms = assignments.select(
        "cluster", F.explode("terms").alias("term"), "count"
    )
    term_counts = note_terms.groupBy("cluster", "term").agg(
        F.sum("count").alias("notes")
    )
    # Each window partition has at most one row per topic.
    weight = F.col("notes") * (
        F.col("notes") / F.sum("notes").over(Window.partitionBy("term"))
    )
    top_terms = get_top_k_per_group(
        term_counts.withColumn("count", weight), "cluster", "term", _NUM_TOP_TERMS
    )
    ranked_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy("cluster").agg(
        F.array_join(ranked_terms, ", ").alias("topic_terms")
    )


def _mask_agency_names(notes: DataFrame) -> DataFrame:
    """Mask all agency names in every note, using each name's rarest word as a blocking key to limit candidates."""

    def explode_words(text_col: str) -> Column:
        return F.explode(
            F.array_distinct(F.regexp_extract_all(text_col, F.lit(r"[\p{L}\p{N}]+"), 0))
        ).alias("word")

    def mask_name(note: Column, name: Column) -> Column:
        escaped_name = F.regexp_replace(name, r"\p{Punct}", r"\\$0")
        whole_word_pattern = F.concat(
            F.lit(r"(?<![\p{L}\p{N}])"), escaped_name, F.lit(r"(?![\p{L}\p{N}])")
        )
        return F.regexp_replace(note, whole_word_pattern, F.lit(_AGENCY_PLACEHOLDER))

    name_words = (
        notes.select(F.trim("agency_name").alias("name"))
        .distinct()
        .select("name", explode_words("name"))
    )
    name_word_counts = null_safe_join(
        name_words, name_words.groupBy("word").count(), ["word"]
    )
    rarest_words = name_word_counts.groupBy("name").agg(
        F.min(F.struct("count", "word"))["word"].alias("word")
    )

    notes = notes.withColumn(
        "digest", F.xxhash64("agency_name", "resolution_description")
    )
    names_longest_first = F.sort_array(
        F.collect_set(F.struct(-F.length("name"), "name"))
    )["name"]
    candidates = null_safe_join(
        notes.select("digest", explode_words("resolution_description")),
        rarest_words,
        ["word"],
    )
    joined_df = notes.join(
        candidates.groupBy("digest").agg(names_longest_first.alias("names")),
        "digest",
        "left",
    )
    masked_note = F.coalesce(
        F.aggregate("names", "resolution_description", mask_name),
        "resolution_description",
    )
    return joined_df.select("agency_name", masked_note.alias("note"), "count")


def _with_terms(notes: DataFrame) -> DataFrame:
    stop_words = {
        *StopWordsRemover.loadDefaultStopWords("english"),
        _AGENCY_PLACEHOLDER,
    }.difference(_NEGATIONS)
    terms = F.array_except(
        words(F.col("note")), F.split(F.lit(" ".join(sorted(stop_words))), " ")
    )
    return notes.withColumn("terms", terms)
