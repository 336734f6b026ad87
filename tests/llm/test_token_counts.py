from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from civiclake.llm import queries
from civiclake.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def build_reference_tokenizer(vocabulary):
    min_score = min(vocabulary.scores.values())
    special_tokens = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    return Tokenizer(
        Unigram(
            [*special_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )


def compute_expected_counts(rows, vocabulary):
    tokenizer = build_reference_tokenizer(vocabulary)
    return Counter(
        (
            (
                doc_id,
                len(text.encode()),
                len(tokenizer.encode(f" {text}".replace(" ", "▁"))),
            )
            if text
            else (doc_id, 0, 0)
        )
        for doc_id, text in rows
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=14,
    ),
    st.booleans(),
    st.text("aabbé😀", max_size=25),
)
def test_counts_match_reference_tokenizer_with_tied_scores(scores, byte_fallback, word):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert PieceCounter(vocabulary).count(word) == len(
        build_reference_tokenizer(vocabulary).encode(word)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert PieceCounter(UnigramVocabulary(scores)).count("abcd") == 3


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "  runs   of ▁ spaces" + " " * 40),
        (21, "x" * 20_000),
    ]
    vocabulary = UnigramVocabulary.from_sentencepiece()
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, rows)), vocabulary
    )
    assert Counter(counts_df.collect()) == compute_expected_counts(rows, vocabulary)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert count_tokens(
        create_documents_df(spark, rows), UnigramVocabulary({"a": -1.0})
    ).collect() == [(1, 0, 0)] * len(rows)


def test_rejects_pieces_that_span_word_boundaries(spark):
    with pytest.raises(ValueError, match="spans two words"):
        count_tokens(
            create_documents_df(spark, []), UnigramVocabulary({"of▁the": -1.0})
        )


def test_sample_counts_match_reference_tokenizer(spark, small_dir):
    expected = compute_expected_counts(
        read_sample_rows(small_dir), UnigramVocabulary.from_sentencepiece()
    )
    assert Counter(queries.token_counts(spark, small_dir).collect()) == expected
