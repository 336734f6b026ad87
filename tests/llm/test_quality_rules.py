import random
from collections import Counter

import numpy as np

from civiclake.llm import queries
from civiclake.llm.quality_rules import clean_lines, drop_low_quality
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    uses_python_workers,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force_on_edge_case_rows_with_conflicting_columns(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b\n", "A\t", "\n", " ", "#", "😀\r\n"], k=n))
        for n in range(200)
    ]
    rows = make_edge_case_rows() + list(enumerate(random_texts))
    actual = (
        clean_lines(with_conflicting_columns(create_documents_df(spark, rows)))
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        compute_base_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    first = generate_prose(1, 60)
    second = generate_prose(2, 60)
    # The website navigation and boilerplate lines are synthetic.
    navigation = ["Home | News | Sport | Contact.", "Read more..."]
    punctuation = [
        "a caption without an end",
        "BUY!! NOW!! TODAY!!",
        "cheap$$$ pills### here.",
        "word " * 30,
    ]
    boilerplate = ["This site uses cookies.", first]
    text = "\n".join(
        [*navigation, first, "", *punctuation, "He said “stop.”", *boilerplate, second]
    )
    row = clean_lines(create_documents_df(spark, [(1, text)])).first()
    assert row.clean_text == "\n".join([first, "", "He said “stop.”", second])
    assert (
        row.n_navigation_lines,
        row.n_punctuation_lines,
        row.n_boilerplate_lines,
    ) == (2, 4, 2)


def test_drops_documents_that_are_too_short_or_lose_too_many_words(spark):
    def make_noisy_text(num_noise_words):
        return f"{generate_prose(1, 61)}\n{' '.join(f'junk{n}' for n in range(num_noise_words))}"

    rows = [
        (1, make_noisy_text(40)),
        (2, make_noisy_text(41)),
        (3, generate_prose(3, 50)),
        (4, generate_prose(4, 49)),
        (5, None),
    ]
    df = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert sorted(row[:2] for row in filtered_df.collect()) == [
        (1, generate_prose(1, 61)),
        rows[2],
    ]
    assert set(filtered_df.first()[2:]) == {"extra"}


def test_empty_table(spark):
    assert clean_lines(create_documents_df(spark, [])).collect() == []


def test_sample_verdicts_match_labels_without_python_workers(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    actual = verdicts_df.collect()
    labels = dict(read_sample_rows(sample_dir, "labels", ("doc_id", "quality")))
    assert sorted(row[:7] for row in actual) == sorted(
        compute_base_metrics(*row) for row in read_sample_rows(sample_dir)
    )
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in actual
                if row.doc_id in labels and row.n_words >= 50
            ]
        )
        > 0.95
    )
    assert not uses_python_workers(verdicts_df)
