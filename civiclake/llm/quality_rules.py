"""Line-level quality filtering: remove lines that fail the rules, then reject documents that lose too many words.

All rules are per-row column expressions, so the job needs no shuffle or Python UDFs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.rows import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*"""
_MENU_SEPARATOR_PATTERN = r"[|•·›→]|\s[»>/]\s"
# Cheap prefilter: most lines contain none of the characters that the more expensive patterns match.
_SPECIAL_CHARACTER_PATTERN = r"[#*$%&|<>!?/•·›→»]"
# Matches lines that consist of a single site navigation link.
_MENU_LINE_PATTERN = (
    r"(?i)^\W*(home|menu|search|log ?in|sign (in|up)|register|contact( us)?|about( us)?|next|previous"
    r"|read more|back to top|skip to (main )?content|share( this)?)\W*$"
)
# Boilerplate phrases from site notices and placeholder text.
_BOILERPLATE_PATTERN = (
    r"(?i)lorem ipsum|(enable|requires?) javascript|uses? cookies|(cookie|privacy) policy|terms of (use|service)"
    r"|all rights reserved|subscribe to our|click here|follow us on"
)


class QualityRules(NamedTuple):
    """Thresholds for the quality rules. Line-level ratios are relative to the line's word count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    # Lines of up to this many words need terminal punctuation and are dropped if they contain a boilerplate phrase.
    short_line_words: int = 20
    max_separator_share: float = 0.2
    max_symbol_share: float = 0.5
    max_exclaimed_share: float = 0.3


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the cleaned text, quality metrics and pass/fail flags, overwriting columns with the same names.

    Text is split on line feeds, and each removed line is attributed to the first rule it fails:

    - navigation: it has too many menu separators, or is a standalone link such as "Read more";
    - punctuation: it lacks terminal punctuation (for long lines, has no sentence terminator anywhere),
      or has too many symbols or repeated exclamation or question marks;
    - boilerplate: it is short and contains a boilerplate phrase, or duplicates an earlier line.

    Output columns, all computed over the full input text:

    - n_words, word_chars (code points in words), n_symbols, n_dup_lines, and n_repeat_words (words in
      trigrams that occur more than once);
    - base_failed: too few words, or too many words in repeated trigrams;
    - n_navigation_lines, n_punctuation_lines, n_boilerplate_lines and clean_text;
    - lost_share: fraction of words removed, over distinct lines. Dropped duplicate lines do not count;
    - kept: base_failed is false and lost_share is within its threshold.

    Rows are evaluated independently, so duplicates get identical results. Null or blank text has zero
    counts and is rejected.
    """
    metrics_expr = let(
        let(
            F.split(text_or_empty(), "\n"), lambda lines: _evaluate_lines(lines, rules)
        ),
        _quality_metrics,
    )
    return with_struct_fields(
        documents, let(metrics_expr, lambda metrics: _with_verdict(metrics, rules))
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `clean_lines`, with `text` cleaned and all other columns unchanged."""
    valid_df = clean_lines(
        documents.select("text", F.struct("*").alias("row")), rules
    ).where("kept")
    return valid_df.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _evaluate_lines(lines: Column, rules: QualityRules) -> Column:
    """Return a struct per line, in order: place, line, is_copy, words, unusual, symbols and fault (null if kept)."""

    def annotate_line(sorted_lines: Column, entry: Column, i: Column) -> Column:
        line = entry["item"]
        return F.struct(
            entry["place"].alias("place"),
            line.alias("line"),
            (
                line.eqNullSafe(F.get(sorted_lines, i - 1)["item"])
                & line.rlike(WORD_PATTERN)
            ).alias("is_copy"),
            split_words(line).alias("words"),
            line.rlike(_SPECIAL_CHARACTER_PATTERN).alias("unusual"),
        )

    def apply_rules(line: Column) -> Column:
        return line.withField(
            "symbols", _count_matches(line, _SYMBOL_PATTERN)
        ).withField("fault", _line_rejection_reason(line, rules))

    indexed_lines = F.transform(
        lines, lambda line, i: F.struct(line.alias("item"), i.alias("place"))
    )
    annotated_lines = let(
        F.sort_array(indexed_lines),
        lambda sorted_lines: F.transform(
            sorted_lines, lambda x, i: annotate_line(sorted_lines, x, i)
        ),
    )
    return F.transform(F.sort_array(annotated_lines), apply_rules)


def _count_matches(line: Column, pattern: str) -> Column:
    return F.when(
        line["unusual"], F.regexp_count(line["line"], F.lit(pattern))
    ).otherwise(0)


def _line_rejection_reason(line: Column, rules: QualityRules) -> Column:
    text = line["line"]
    n_words = F.size(line["words"])

    def exceeds_ratio(pattern: str, max_ratio: float) -> Column:
        return _count_matches(line, pattern) > F.greatest(n_words * max_ratio, F.lit(1))

    is_short = n_words <= rules.short_line_words
    has_sentence_end = F.when(
        is_short, text.rlike(rf"({_SENTENCE_END_PATTERN}|:)\s*$")
    ).otherwise(text.rlike(_SENTENCE_END_PATTERN))
    has_excess_punctuation = exceeds_ratio(
        _SYMBOL_PATTERN, rules.max_symbol_share
    ) | exceeds_ratio("[!?]{2,}", rules.max_exclaimed_share)
    return (
        F.when(n_words == 0, None)
        .when(
            exceeds_ratio(_MENU_SEPARATOR_PATTERN, rules.max_separator_share)
            | is_short & text.rlike(_MENU_LINE_PATTERN),
            "navigation",
        )
        .when(~has_sentence_end | has_excess_punctuation, "punctuation")
        .when(
            line["is_copy"] | is_short & text.rlike(_BOILERPLATE_PATTERN), "boilerplate"
        )
    )


def _quality_metrics(lines: Column) -> Column:
    def array_sum(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)

    def count_rejected_lines(reason: str) -> Column:
        return F.size(
            F.filter(lines["fault"], lambda line_reason: line_reason == reason)
        )

    def count_words(selected_lines: Column) -> Column:
        return array_sum(F.transform(selected_lines["words"], F.size))

    counts = {
        "n_words": count_words(lines),
        "word_chars": F.length(F.concat_ws("", F.flatten(lines["words"]))),
        "n_symbols": array_sum(lines["symbols"]),
        "n_dup_lines": F.size(F.array_remove(lines["is_copy"], False)),
        "n_repeat_words": let(F.flatten(lines["words"]), _count_repeated_words),
        **{
            f"n_{reason}_lines": count_rejected_lines(reason)
            for reason in ("navigation", "punctuation", "boilerplate")
        },
    }
    valid_lines = F.filter(lines, lambda line: line["fault"].isNull())
    distinct_lines = F.filter(lines, lambda line: ~line["is_copy"])
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.coalesce(
            1 - F.try_divide(count_words(valid_lines), count_words(distinct_lines)),
            F.lit(0.0),
        ).alias("lost_share"),
        F.array_join(valid_lines["line"], "\n").alias("clean_text"),
    )


def _with_verdict(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (metrics["lost_share"] <= rules.max_lost_share)
    return metrics.withField("base_failed", base_failed).withField("kept", is_kept)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to find duplicates in O(n log n).

    Each trigram is packed into a long for sorting, with its hash in the high bits and its position in
    the low bits. Only trigrams with equal hashes are compared as strings.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def unpack_trigram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("item"), pos.alias("place")
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    packed_keys = F.transform(
        start_words,
        lambda _, pos: F.shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos,
    )
    candidates = F.transform(
        _items_with_duplicate_keys(
            packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
        ),
        unpack_trigram,
    )
    positions = _items_with_duplicate_keys(candidates, lambda trigram: trigram["item"])[
        "place"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(positions, lambda pos: F.array(pos, pos + 1, pos + 2))
            )
        )
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. The key must be a prefix of the items' sort order."""

    def is_duplicate(sorted_items: Column, item: Column, i: Column) -> Column:
        return (key(item) == key(F.get(sorted_items, i - 1))) | (
            key(item) == key(F.get(sorted_items, i + 1))
        )

    return let(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda item, i: is_duplicate(sorted_items, item, i)
        ),
    )
