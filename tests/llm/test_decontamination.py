import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import decontamination, queries
from civiclake.llm.decontamination import drop_contaminated, mark_contamination
from civiclake.llm.tiling import greedy_tiles
from civiclake.session import create_local_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return create_local_df(spark, list(rows), "item_id long, text string")


def split_normalized_words(text):
    return [
        normalized
        for word in split_words(text)
        if (normalized := re.sub(r"[\W_]", "", word.lower()))
    ]


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(p, t):
        n = 0
        while (
            p + n < len(pattern)
            and t + n < len(text)
            and pattern[p + n] == text[t + n] is not None
        ):
            n += 1
        return n

    while True:
        matches = (
            (p, t, get_match_length(p, t))
            for p, t in product(range(len(pattern)), range(len(text)))
        )
        p, t, n = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if n < min_match:
            return tiles
        pattern[p : p + n] = text[t : t + n] = [None] * n
        tiles.append((p, t, n))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, -(2**63)]), max_size=40),
    st.lists(st.sampled_from([1, 1, -(2**63), -(2**63), None]), max_size=60),
    st.integers(1, 5),
)
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


@pytest.mark.parametrize("filter_bits", [1 << 28, 64])
def test_leaks_match_brute_force_with_common_phrases_and_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)
    items = [
        (
            n,
            f"Which of the following is true of {generate_prose(n, rng.randint(3, 20))}",
        )
        for n in range(15)
    ]

    def sample_item_fragments():
        words = rng.choice(items)[1].split()
        starts = [rng.randrange(len(words)) for _ in range(rng.randint(1, 4))]
        return rng.choice([" ", " or "]).join(
            " ".join(words[start : start + rng.randint(3, 12)]) for start in starts
        )

    rows = [(n, sample_item_fragments()) for n in range(80)]
    expected = set()
    for (doc_id, text), (item_id, item) in product(rows, items):
        tiles = brute_force_tiles(
            split_normalized_words(item), split_normalized_words(text), 4
        )
        if (
            coverage := sum(n for *_, n in tiles) / len(split_normalized_words(item))
        ) >= 0.5:
            expected.add((doc_id, coverage, item_id, len(tiles)))
    actual = mark_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert {(row.doc_id, *leak) for row in actual for leak in row.leaks} == expected
    assert 10 < sum(row.contaminated for row in actual) < 70


def test_coverage_includes_reordered_fragments_and_counts_repeats_once(spark):
    fragments = [generate_prose(n, 5) for n in range(6)]
    rows = [
        (1, " and so ".join(reversed(fragments)).upper().replace(".", "!")),
        (2, " ".join(fragments[:1] * 20)),
    ]
    result_df = mark_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(9, " ".join(fragments))]),
    )
    assert sorted(result_df.drop("text").collect()) == [
        (1, True, [(1.0, 9, 6)]),
        (2, False, []),
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    leaked_texts = [
        generate_prose("long 299", 100),
        generate_prose("twice", 40),
        generate_prose("second of eight", 30),
        generate_prose("no id", 80),
    ]
    benchmark_df = create_benchmark_df(
        spark,
        [
            *zip([1, None, 2, 2], leaked_texts),
            (1, leaked_texts[0]),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    expected_clean = Counter(
        row
        for row in make_edge_case_rows()
        if not any(item[:-1] in (row[1] or "") for item in leaked_texts)
    )
    actual = mark_contamination(docs_df, benchmark_df).collect()
    assert Counter(row[:2] for row in actual if not row.contaminated) == expected_clean
    assert [len(row.leaks) for row in actual if row.contaminated] == [1] * 5
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and Counter(row[:2] for row in clean_df.collect()) == expected_clean
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_prose(1, 30))]
    assert (
        mark_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).collect()
        == rows
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(split_normalized_words(text))
        for _, text in read_sample_rows(sample_dir, "benchmark", ("item_id", "text"))
    ]
    texts = {
        doc_id: " ".join(split_normalized_words(text))
        for doc_id, text in read_sample_rows(sample_dir)
    }
    actual = dict(
        queries.benchmark_leaks(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())
