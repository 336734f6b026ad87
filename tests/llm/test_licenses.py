import re

import pytest

from civiclake.llm import licenses, queries
from civiclake.llm.license_notices import NOTICES
from civiclake.llm.licenses import LshConfig, scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    uses_python_workers,
    read_sample_rows,
    with_conflicting_columns,
)


def make_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_matches(rows, templates=NOTICES):
    best_scores = {}
    for doc_id, doc_shingles in (
        (doc_id, make_shingles(text)) for doc_id, text in rows
    ):
        for name, template_shingles in (
            (name, make_shingles(template_text)) for name, template_text in templates
        ):
            if template_shingles and (
                containment := len(doc_shingles & template_shingles)
                / len(template_shingles)
            ) >= max(0.8, best_scores.get((doc_id, name), 0)):
                best_scores[doc_id, name] = containment
    return best_scores


def collect_matches(matches_df):
    return {
        (doc_id, name): containment
        for doc_id, name, containment in matches_df.collect()
    }


@pytest.mark.parametrize("rows", [1, 2, 3])
def test_band_count_bounds_false_negative_rate_at_min_similarity(rows):
    assert (1 - 0.25**rows) ** LshConfig(rows).bands <= 1e-5


@pytest.mark.parametrize("banding", [LshConfig(), LshConfig(rows=2)])
def test_detects_every_notice_at_every_offset(spark, banding):
    texts = [
        f"{'filler ' * prefix_length}{template_text.upper()}\n{generate_prose(prefix_length, suffix_length) if suffix_length else ''}"
        for _, template_text in NOTICES
        for prefix_length in range(7)
        for suffix_length in (0, 1, 20)
    ]
    rows = list(enumerate(texts))
    matches = collect_matches(
        scan_licenses(create_documents_df(spark, rows), banding=banding)
    )
    assert matches == brute_force_matches(rows)
    assert {doc_id for doc_id, _ in matches} == set(range(len(rows)))


@pytest.mark.parametrize("broadcast_characters", [0, 500_000])
def test_edited_templates_match_at_or_above_containment_threshold(
    spark, monkeypatch, broadcast_characters
):
    monkeypatch.setattr(licenses, "_BROADCAST_CHARACTERS", broadcast_characters)
    words = generate_prose("made-up terms", 102).split()
    templates = [
        ("Made-Up", " ".join(words)),
        ("Too-Short", "two words"),
        ("Missing", None),
    ]
    rows = [
        (step, " ".join("x" if n % step == 5 else word for n, word in enumerate(words)))
        for step in range(6, 40)
    ]
    rows += [
        (
            100 + num_words,
            f"{generate_prose(num_words, 300)} two words {' '.join(words[:num_words])}",
        )
        for num_words in range(78, 86)
    ]
    matches = collect_matches(
        scan_licenses(create_documents_df(spark, rows), templates)
    )
    assert matches == brute_force_matches(rows, templates)
    assert matches[182, "Made-Up"] == 0.8 and (181, "Made-Up") not in matches


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = make_edge_case_rows() + [
        (doc_id, f"{text} Released under the MIT License.")
        for doc_id, text in make_edge_case_rows()[4:]
    ]
    assert collect_matches(
        scan_licenses(with_conflicting_columns(create_documents_df(spark, rows)))
    ) == brute_force_matches(rows)


def test_handles_empty_documents_or_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    assert (
        scan_licenses(
            create_documents_df(spark, [(1, "All rights reserved")]), []
        ).collect()
        == []
    )


def test_sample_results_match_brute_force_without_python_workers(spark, sample_dir):
    matches_df = queries.license_matches(spark, sample_dir)
    assert (
        collect_matches(matches_df)
        == brute_force_matches(read_sample_rows(sample_dir))
        != {}
    )
    assert not uses_python_workers(matches_df)
