import zlib

import numpy as np
import pyarrow as pa
import pytest

from civiclake.llm import queries
from civiclake.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_text_features,
)
from civiclake.llm.rule_ensemble import RuleEnsemble, lasso_logistic
from civiclake.session import create_local_df
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.RandomState(1)
    design_matrix = rng.rand(3000, 30) < 0.4
    labels = (
        rng.rand(3000)
        < 1 / (1 + np.exp(1 - 2 * design_matrix[:, 0] + 3 * design_matrix[:, 1]))
    ).astype(float)
    intercept, weights = lasso_logistic(design_matrix, labels, 25, 0.0)
    residuals = 1 / (1 + np.exp(-intercept - design_matrix @ weights)) - labels
    gradients = residuals @ design_matrix
    is_active = weights != 0
    assert residuals.sum() == pytest.approx(0, abs=0.1)
    assert gradients[is_active] == pytest.approx(
        -25 * np.sign(weights[is_active]), abs=0.1
    )
    assert (
        (np.abs(gradients[~is_active]) <= 25.1).all()
        and is_active[:2].all()
        and is_active.sum() < 6
    )


def test_compiled_rules_capture_a_conjunction(spark):
    features = dict(zip("abcd", np.random.RandomState(2).rand(4, 4000)))
    labels = (features["a"] > 0.4) & (features["b"] <= 0.6) | (features["c"] > 0.9)
    model = RuleEnsemble.fit(
        {name: values[:3000] for name, values in features.items()},
        labels[:3000].astype(float),
    )
    held_out_df = spark.createDataFrame(pa.table(features).slice(3000))
    scores = np.array(held_out_df.select(model.probability()).collect())[:, 0]
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.99
    assert len(model.weights) < 25 and any(len(rule) > 1 for rule in model.weights)


def test_computes_text_features(spark):
    row = with_text_features(
        create_documents_df(spark, [(1, "A b 7!\nA b 7!")])
    ).first()
    assert (
        row.words,
        row.words_per_line,
        row.distinct_line_share,
        row.distinct_run_share,
    ) == (6, 3, 0.5, 0.75)
    assert row.capital_share == row.digit_share == row.exclamation_share == 2 / 13


def test_handles_edge_case_rows_and_labels_with_conflicting_columns(spark):
    # The low-quality examples are synthetic.
    examples = [
        (100 + n, generate_prose(n, 60).replace(" ", " " if n % 2 else "$$$ "))
        for n in range(60)
    ]
    labels = [(100 + n, n % 2) for n in range(60)] + [
        (None, 0),
        (1, None),
        (7, 1),
        (7, 1),
        (999, 0),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, examples + make_edge_case_rows())
    )
    scored_df = score_quality(
        df, fit_quality_model(df, create_labels_df(spark, labels))
    )
    actual = scored_df.collect()
    assert scored_df.columns == df.columns and len(actual) == len(
        examples + make_edge_case_rows()
    )
    assert all(0 < row.score < 1 for row in actual)
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in actual
        if row.doc_id in range(100, 160)
    )
    assert len({row.score for row in actual if not row.text}) == 1


@pytest.mark.parametrize(
    "marks, max_rows, score", [([], 10, 0.5), ([1] * 9, 10, 0.95), ([1] * 90, 9, 0.95)]
)
def test_empty_or_single_class_labels_yield_smoothed_prior_of_capped_sample(
    spark, marks, max_rows, score
):
    df = create_documents_df(spark, [(n, generate_prose(n, 5 + n)) for n in range(90)])
    model = fit_quality_model(
        df, create_labels_df(spark, list(enumerate(marks))), max_rows
    )
    assert [row.score for row in score_quality(df, model).collect()] == pytest.approx(
        [score] * 90
    )


def test_empty_table(spark):
    df = create_documents_df(spark, [])
    assert (
        score_quality(
            df, fit_quality_model(df, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir)
    actual = scored_df.collect()
    labels = dict(read_sample_rows(sample_dir, "labels", ("doc_id", "quality")))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in actual
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.93
    )
    assert len(actual) == len(read_sample_rows(sample_dir)) and not uses_python_workers(
        scored_df
    )
