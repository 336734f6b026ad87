import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.llm import queries
from civiclake.llm.attention import (
    AttentionModel,
    ModelShape,
    RmsProp,
    context_windows,
    count_bigrams,
    assign_embedding_rows,
)
from civiclake.llm.lm_scoring import score_documents
from civiclake.llm.subwords import read_word_tokenizer
from civiclake.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)

TINY_SHAPE = ModelShape(width=4, context=6, stride=4, classes=5, embeddings=8)


def make_random_model(shape=TINY_SHAPE):
    model = AttentionModel.untrained(np.arange(12.0) ** 2, 11, shape)
    return model.with_flat_weights(
        np.random.RandomState(1).normal(0, 0.5, len(model.flat_weights()))
    )


def log_probabilities(model, *texts):
    return model.log_probabilities(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )


def assert_base_columns(actual, rows, is_held_out):
    tokens_per_doc = [[*split_words(lower_ascii(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokens_per_doc)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total, expected = counts.total(), []
    for (doc_id, _), tokens in zip(rows, tokens_per_doc):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )
    sorted_results = (
        sorted(results, key=lambda row: (str(row[:5]), row[5]))
        for results in (actual, expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:6] == (
            *expected_row[:5],
            pytest.approx(expected_row[5], rel=1e-9, abs=1e-9),
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("context, stride", [(32, 24), (8, 1), (8, 8)])
def test_context_windows_score_each_token_once_within_document_boundaries(
    context, stride
):
    offsets = lengths_to_offsets(np.arange(1, 90))
    positions, score_mask = context_windows(offsets, context, stride)
    assert positions[score_mask].tolist() == list(range(offsets[-1]))
    doc_indices = np.searchsorted(offsets, positions, "right")
    assert (doc_indices == doc_indices[:, :1]).all()


def test_next_token_probabilities_sum_to_one():
    log_probs = [
        log_probabilities(make_random_model(), [3, 9, 10, 1, 7, 7, 2, token])[-1]
        for token in range(12)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_token_probability_depends_only_on_earlier_tokens_in_same_document():
    model = make_random_model()
    text = [3, 9, 10, 1, 7, 8, 2, 10, 9]
    baseline = log_probabilities(model, text)
    assert log_probabilities(model, [5, 10], [*text, 4, 4], [1])[2:11] == pytest.approx(
        baseline, rel=1e-5
    )
    assert log_probabilities(model, [10, *text[1:]])[4] != pytest.approx(
        baseline[4], rel=1e-5
    )


def test_gradients_match_finite_differences():
    model = make_random_model(TINY_SHAPE._replace(stride=6))
    model = model._replace(
        weights={
            name: values.astype(np.float64) for name, values in model.weights.items()
        }
    )
    ids = np.random.RandomState(2).randint(0, 12, 20)
    offsets = np.array([0, 9, 20])
    (gradients,) = model.training_steps(ids, offsets)
    baseline = model.log_probabilities(ids, offsets).sum()
    for name, values in model.weights.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            numerical_gradient = (
                baseline - model.log_probabilities(ids, offsets).sum()
            ) / 1e-6
            values[index] -= 1e-6
            assert gradients[name][index] == pytest.approx(numerical_gradient, abs=1e-3)


def test_tokens_with_same_predecessors_share_a_class():
    rng = np.random.RandomState(5)
    shape = ModelShape(classes=2, embeddings=16)
    # Each document alternates between a token in 0-2 and a token in 3-5.
    token_columns = rng.choice([0, 1, 2], 4_000, p=[0.7, 0.2, 0.1]), rng.choice(
        [3, 4, 5], 4_000, p=[0.4, 0.32, 0.28]
    )
    ids = np.column_stack(token_columns).reshape(-1)
    counts = np.bincount(ids, minlength=7)
    bigram_counts = count_bigrams(
        ids, np.arange(0, 8_001, 20), 6, assign_embedding_rows(counts, shape), shape
    )
    classes = AttentionModel.untrained(counts, 6, shape, bigram_counts).classes
    assert bigram_counts.sum() == len(ids)
    assert (
        classes[0] == classes[1] == classes[2] != classes[3] == classes[4] == classes[5]
    )


def test_attention_learns_to_copy_from_three_tokens_back():
    texts = np.tile(np.random.RandomState(3).randint(0, 8, (60_000, 3)), 2)
    model = AttentionModel.untrained(np.ones(9), 8, ModelShape(context=6, stride=6))
    optimizer = RmsProp(model.weights, 0.01)
    for gradients in model.training_steps(
        texts[100:].reshape(-1), np.arange(len(texts) - 99) * 6
    ):
        optimizer.step(gradients)
    held_out_probs = np.exp(log_probabilities(model, *texts[:100])).reshape(100, 6)
    assert held_out_probs[:, :3].mean() < 0.15 and held_out_probs[:, 3:].mean() > 0.8


@pytest.mark.parametrize("head_words", [0, 50, 1_000_000])
def test_handles_edge_case_rows_and_conflicting_columns_for_any_head_size(
    spark, head_words
):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    actual = score_documents(df, F.col("doc_id") == 8, head_words=head_words).collect()
    assert_base_columns(actual, make_edge_case_rows(), lambda doc_id: doc_id == 8)


@pytest.mark.parametrize("rows", [[], [(1, "nothing to learn from")]])
def test_no_training_rows(spark, rows):
    assert_base_columns(
        score_documents(create_documents_df(spark, rows), F.lit(True)).collect(),
        rows,
        lambda _: True,
    )


def test_learns_word_order_from_training_rows_only(spark):
    rng = random.Random(4)
    cycle = "red green blue black white brown pink gold".split() * 40
    training_rows = [(n, " ".join(cycle[rng.randrange(8) :])) for n in range(600)]
    held_out_rows = [(1000, " ".join(cycle))] + [(1001, " ".join(cycle[::-1]))] * 900
    scored_df = score_documents(
        create_documents_df(spark, training_rows + held_out_rows),
        F.col("doc_id") >= 1000,
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[1000] > scores[1001] / 2


def test_model_beats_unigram_baseline_on_held_out_sample_documents(spark, sample_dir):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = read_sample_rows(sample_dir)
    tokenizer = read_word_tokenizer(None)
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert_base_columns(actual, rows, is_held_out)

    ids_by_doc = {
        doc_id: [*tokenizer.encode(lower_ascii(text)).ids, None]
        for doc_id, text in rows
    }
    counts = Counter(
        token
        for doc_id, token_ids in ids_by_doc.items()
        if not is_held_out(doc_id)
        for token in token_ids
    )
    total = counts.total() + tokenizer.get_vocab_size() + 1
    unigram_score = sum(
        math.log10((counts[token] + 1) / total)
        for row in actual
        if row.held_out
        for token in ids_by_doc[row.doc_id]
    )
    assert all(row.n_subwords == len(ids_by_doc[row.doc_id]) for row in actual)
    assert sum(row.score for row in actual if row.held_out) > 0.9 * unigram_score
