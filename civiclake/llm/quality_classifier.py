"""Document quality classifier based on a small ensemble of interpretable rules over text features.

The model is trained on a bounded sample of labeled documents. Features and rules are column expressions,
so scoring a corpus takes a single scan with no shuffle or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.rows import (
    let,
    ngrams,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from civiclake.llm.rule_ensemble import RuleEnsemble

MAX_TRAINING_ROWS = 20_000

# Character classes whose relative frequency in the text is used as a feature.
_CHARACTER_CLASSES = {
    "capital": r"\p{Lu}",
    "digit": "[0-9]",
    "symbol": "[#*$%&<>{}@=_~^]",
    "separator": "[|•·»]",
    "exclamation": "[!?]",
    "pause": "[.,;:]",
}


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a model to predict `labels.quality` (0 or 1) on up to `max_rows` documents, sampled by doc_id hash.

    Labels with a null value or doc_id are ignored, and multiple labels for one doc_id are averaged.
    With no labels, every score is 0.5; with a single class, it is the smoothed positive rate.
    """
    avg_labels_df = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    # Downsample first so that the limit only has to merge on the order of max_rows rows.
    sampled_labels_df = (
        avg_labels_df.where(sample_key <= 2 * max_rows / max(avg_labels_df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )
    training_df = with_text_features(
        documents.select("doc_id", "text").join(
            F.broadcast(sampled_labels_df), "doc_id"
        )
    ).drop("text")
    sample = (
        training_df.orderBy(sample_key, *training_df.columns)
        .limit(max_rows)
        .drop("doc_id")
        .toArrow()
    )
    features = {
        name: sample[name].to_numpy() for name in sample.column_names if name != "label"
    }
    return RuleEnsemble.fit(features, sample["label"].to_numpy())


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or overwrite `score`, the predicted probability that a document is of good quality.

    The score depends only on the full text, so duplicate rows score the same. Null text is treated as empty.
    """
    features_df = with_text_features(
        documents.select("text", F.struct("*").alias("row"))
    )
    return features_df.select(
        F.col("row").withField("score", model.probability()).alias("row")
    ).select("row.*")


def with_text_features(documents: DataFrame) -> DataFrame:
    """Add the model's feature columns. Ratios with a zero denominator default to 0."""
    text = text_or_empty()

    def distinct_ratio(items: Column) -> Column:
        return let(
            items,
            lambda values: F.try_divide(
                F.size(F.array_distinct(values)), F.size(values)
            ),
        )

    def build_features(words: Column, n_chars: Column) -> Column:
        feature_exprs = {
            "words": F.size(words),
            "characters_per_word": F.try_divide(n_chars, F.size(words)),
            "words_per_line": F.size(words) / F.size(F.split(text, "\n")),
            "distinct_word_share": distinct_ratio(words),
            "distinct_run_share": distinct_ratio(ngrams(words, 3)),
            "distinct_line_share": distinct_ratio(F.split(text, "\n")),
        }
        for char_class, pattern in _CHARACTER_CLASSES.items():
            feature_exprs[f"{char_class}_share"] = F.try_divide(
                F.regexp_count(text, F.lit(pattern)), n_chars
            )
        return F.struct(
            *(
                F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name)
                for name, expr in feature_exprs.items()
            )
        )

    features = let(
        split_words(text),
        lambda words: let(
            F.length(text), lambda n_chars: build_features(words, n_chars)
        ),
    )
    return with_struct_fields(documents, features)
