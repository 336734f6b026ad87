import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civiclake.llm import near_duplicates, queries
from civiclake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from civiclake.llm.shingles import fast_sketches, spanning_edges
from civiclake.llm.words import mix64, lengths_to_offsets
from civiclake.operators import joins
from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force_clusters(rows, shingle_words=3, threshold_percent=85):
    words_per_doc = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words, 0) + 1)
            if words
        }
        for words in words_per_doc
    ]
    clusters = [{n} for n in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b):
            merged = clusters[i] | clusters[j]
            for n in merged:
                clusters[n] = merged
    min_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}-{n}" if n in positions else word
        for n, word in enumerate(text.split())
    )


def wrap_with_no_text_check(func):
    def wrapper(texts_df, *args):
        assert texts_df.isEmpty()
        return func(texts_df, *args)

    return wrapper


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    trials, third = 200, size // 3
    elements = mix64(np.arange(trials * size, dtype=np.uint64)).reshape(trials, size)
    offsets = np.arange(trials + 1) * 2 * third
    a, b = (
        fast_sketches(subset.reshape(-1), offsets, 128)
        for subset in (elements[:, third:], elements[:, :-third])
    )
    estimates = (a == b).mean(axis=1)
    assert a.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() <= 1.1 * np.sqrt(2 / 9 / 128)


@pytest.mark.parametrize("block_shingles", [500_000, 4_000])
def test_large_clusters_transitive_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 30)
    rng = random.Random(1)
    base_text = generate_prose("crowd", 120)
    chain_text = generate_prose("chain", 200)
    texts = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 4)), n)
        for n in range(70)
    ]
    texts += [replace_words(text, [rng.randrange(120)], "again") for text in texts[:40]]
    texts += [replace_words(chain_text, range(n), "chain") for n in range(0, 200, 10)]
    texts += [f"{base_text} {generate_prose(n, 10 + n)}" for n in range(30)] + [
        generate_prose("copy", 30)
    ] * 80
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert Counter(
        near_duplicate_groups(
            create_documents_df(spark, rows), STRICT_SIMILARITY, block_shingles
        ).collect()
    ) == brute_force_clusters(rows)


def test_copies_linked_only_through_original_need_no_cross_block_pass(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "_linkable", wrap_with_no_text_check(near_duplicates._linkable)
    )
    rng = random.Random(2)
    original = generate_prose("original", 400)
    texts = [
        replace_words(original, rng.sample(range(2, 398, 3), 9), n) for n in range(300)
    ]
    texts.insert(170, original)
    clusters_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)),
        STRICT_SIMILARITY,
        block_shingles=8_000,
    )
    assert Counter(row.component_id for row in clusters_df.collect()) == {0: 301}


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=9),
    st.integers(4, 10),
)
@settings(deadline=None, max_examples=400, database=None)
def test_spanning_edges_form_spanning_forest_of_similarity_graph(
    sets, threshold_tenths
):
    def is_similar(a, b):
        return 10 * len(sets[a] & sets[b]) >= threshold_tenths * len(sets[a] | sets[b])

    def label_components(pairs):
        labels = list(range(len(sets)))
        for pair in pairs:
            low, high = sorted(labels[n] for n in pair)
            labels = [low if label == high else label for label in labels]
        return labels

    shingle_ids = np.concatenate([sorted(shingles) for shingles in sets])
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    edges = list(
        spanning_edges(
            shingle_ids, offsets, np.arange(len(sets)), Fraction(threshold_tenths, 10)
        )
    )
    expected = label_components(
        pair for pair in combinations(range(len(sets)), 2) if is_similar(*pair)
    )
    assert all(is_similar(*edge) for edge in edges)
    assert label_components(edges) == expected
    assert len(edges) == len(sets) - len(set(expected))


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = [f"w{n}" for n in range(300)]
    texts = [
        " ".join(words[start:end])
        for start, end in ((0, 102), (0, 87), (150, 252), (150, 236))
    ]
    rows = list(enumerate([*texts, "A b", "a\tB\n", "b a", "a", "a b a", "É", "é"]))
    actual = near_duplicate_groups(
        create_documents_df(spark, rows), STRICT_SIMILARITY
    ).collect()
    assert Counter(actual) == brute_force_clusters(rows)
    assert sorted(row.doc_id for row in actual if not row.kept) == [1, 5]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    assert Counter(near_duplicate_groups(df).collect()) == brute_force_clusters(
        make_edge_case_rows(), 5, 80
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    rows = [
        (5, text),
        (3, text.title()),
        (3, text),
        (3, text),
        (None, other_text),
        (None, other_text + " more"),
    ]
    rows += [(8, ""), (9, "")]
    df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, None, 8, 9]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, small_dir):
    assert Counter(
        queries.near_duplicates(spark, small_dir).collect()
    ) == brute_force_clusters(read_sample_rows(small_dir))
