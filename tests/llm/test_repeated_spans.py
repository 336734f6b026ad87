import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiclake.llm import anchors, queries, repeated_spans, suffix_runs
from civiclake.llm.anchors import AnchorStrategy
from civiclake.llm.repeated_spans import PassageConfig, mark_repeats, remove_repeats
from civiclake.llm.suffix_runs import front_encode, merge_runs, read_run
from civiclake.llm.words import flatten_bytes
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)


def brute_force_spans(rows, length):
    """Yield (doc_id, repeated spans, kept bytes) for each row by counting every window of `length` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(data[start : start + length])
        for data in texts
        for start in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def compute_passage_sizes(rows):
    """Yield, for each row, the byte lengths of spans of repeated 200-byte windows with at least 50 words."""
    for (_, text), (_, spans, _) in zip(rows, brute_force_spans(rows, 200)):
        passages = [
            text.encode()[start:end].decode(errors="ignore").encode()
            for start, end in spans
        ]
        yield tuple(len(passage) for passage in passages if len(passage.split()) >= 50)


def collect_marked_spans(df, length, **options):
    rows = mark_repeats(df, length, **options).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.repeated_spans)), bytes(row.kept_bytes))
        for row in rows
    )


def get_max_group_size(strategy, texts):
    """Return the largest number of distinct suffixes that share a seed."""
    anchored_suffixes = strategy.anchored(*flatten_bytes(pa.array(texts)))
    distinct_suffixes = {
        (suffix[:seed_length], left_context, suffix)
        for *_, seed_length, left_context, suffix in anchored_suffixes
    }
    return max(Counter(seed for seed, *_ in distinct_suffixes).values())


def make_shuffled_boilerplate(count):
    rng = random.Random(5)
    lines = [generate_prose(f"stock line {n}", 7) for n in range(8)]
    return ["\n".join(rng.choices(lines, k=14)) for _ in range(count)]


def build_sorted_runs(string_lists):
    return [
        read_run(front_encode((string, b"of " + string) for string in sorted(strings)))
        for strings in string_lists
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40).map(str.encode), max_size=12), max_size=9
    )
)
def test_merge_returns_sorted_strings_with_common_prefix_lengths(string_lists):
    sorted_strings = sorted(string for strings in string_lists for string in strings)
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert list(merge_runs(build_sorted_runs(string_lists))) == [
        (n, string, b"of " + string)
        for n, string in zip(prefix_lengths, sorted_strings)
    ]


def test_merge_does_not_rescan_known_prefixes(monkeypatch):
    rng = random.Random(1)
    bytes_compared = []
    original_common_prefix = suffix_runs.common_prefix
    runs = build_sorted_runs(
        [[b"p" * 1000 + rng.randbytes(4) for _ in range(100)] for _ in range(8)]
    )

    def common_prefix_spy(a, b, known=0):
        bytes_compared.append(original_common_prefix(a, b, known) - known)
        return known + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(runs))) == 800
    assert sum(bytes_compared) <= 7 * 1000 + 800 * 4


@pytest.mark.parametrize(
    "length, buffer_bytes", [(1, 1 << 20), (12, 20_000), (40, 1 << 20), (400, 30_000)]
)
def test_spans_match_brute_force_on_spliced_texts(spark, length, buffer_bytes):
    rng = random.Random(length)
    sources = ["".join(rng.choices("abé", k=6 * length + 60)) for _ in range(40)] + [
        "xy" * 2 * length
    ]

    def sample_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(0, 2 * length)]

    rows = [
        (n, "".join(sample_substring() for _ in range(rng.randint(0, 4))))
        for n in range(120)
    ]
    assert collect_marked_spans(
        create_documents_df(spark, rows), length, sort_buffer_bytes=buffer_bytes
    ) == Counter(brute_force_spans(rows, length))


def test_repeat_must_meet_min_length_within_one_document(spark):
    rng = random.Random(2)
    too_short, long_enough, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (399, 400, 600)
    )
    rows = list(
        enumerate(
            [
                f"1{too_short}2",
                f"3{too_short}4",
                f"5{long_enough}6",
                long_enough,
                split_text[:300],
                split_text[300:],
                split_text,
            ]
        )
    )
    actual = {
        doc_id: spans
        for doc_id, spans, _ in collect_marked_spans(
            create_documents_df(spark, rows, partitions=1), 400
        )
        if spans
    }
    assert actual == {2: ((1, 401),), 3: ((0, 400),)}


def test_spans_match_brute_force_on_many_near_duplicates(spark):
    rng = random.Random(3)
    base_text = generate_prose("crowd", 150)
    edits = [(rng.randrange(len(base_text)), chr(0x400 + n)) for n in range(300)]
    rows = list(
        enumerate(
            base_text[:pos] + letter + base_text[pos + 1 :] for pos, letter in edits
        )
    )
    assert collect_marked_spans(create_documents_df(spark, rows), 400) == Counter(
        brute_force_spans(rows, 400)
    )


def test_near_duplicates_emit_few_suffixes_per_seed():
    rng = random.Random(4)
    base_text = generate_prose("crowd", 300)
    positions = [rng.randrange(len(base_text)) for _ in range(1500)]
    texts = pa.array(
        [
            f"{base_text[:pos]}{chr(0x400 + n)}{base_text[pos + 1 :]}".encode()
            for n, pos in enumerate(positions)
        ]
    )
    strategy = AnchorStrategy.avoiding_frequent_seeds(400, flatten_bytes(texts)[0])
    batch = pa.record_batch(
        {"key": [rng.randbytes(16) for _ in positions], "text": texts}
    )
    (output_batch,) = repeated_spans._build_sorted_runs(
        repeated_spans._SuffixPartitioning(strategy, [], 1), 1 << 30, [batch]
    )
    seed_counts = Counter(
        suffix[: strategy.seed_length]
        for _, suffix, _ in read_run(output_batch["run"][0].as_py())
    )
    assert max(seed_counts.values()) < 20


def test_frequent_lines_do_not_cause_seed_skew():
    lines = [generate_prose(f"boilerplate {n}", 30) for n in range(5)]
    data, offsets = flatten_bytes(
        pa.array(
            [
                f"{generate_prose(n, 80)}\n{lines[n % 5]}\n{generate_prose(n + 1000, 80)}"
                for n in range(500)
            ]
        )
    )
    strategy = AnchorStrategy.avoiding_frequent_seeds(400, data)
    seed_counts = Counter(
        suffix[: strategy.seed_length]
        for *_, suffix in strategy.anchored(data, offsets)
    )
    assert max(seed_counts.values()) < 10


def test_frequent_line_missed_by_sampling_does_not_cause_seed_skew(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_SAMPLE_TEXTS", 0)
    monkeypatch.setattr(anchors, "_PROBE_STRIDE", 16)
    texts = [
        f"{generate_prose(n, 80)}\n{generate_prose('boilerplate', 45)}\n{generate_prose(n + 1000, 80)}"
        for n in range(500)
    ]
    df = create_documents_df(spark, enumerate(texts)).select(
        F.col("text").cast("binary")
    )
    assert (
        get_max_group_size(
            AnchorStrategy.avoiding_frequent_seeds(400, np.zeros(0, np.uint8)), texts
        )
        > 100
    )
    assert (
        get_max_group_size(
            repeated_spans._SuffixPartitioning.of(df, 400).anchoring, texts
        )
        < 100
    )


def test_boilerplate_only_texts_are_distributed_across_long_seeds():
    texts = make_shuffled_boilerplate(4000)
    strategy = AnchorStrategy.avoiding_frequent_seeds(
        400, flatten_bytes(pa.array(texts))[0]
    )
    assert get_max_group_size(strategy, texts) < 20


@pytest.mark.parametrize("length", [200, 400])
def test_spans_match_brute_force_with_mixed_seed_lengths(spark, monkeypatch, length):
    monkeypatch.setattr(anchors, "_PROBE_STRIDE", 16)
    boilerplate = make_shuffled_boilerplate(600)
    rows = [
        (
            n,
            f"{text}{generate_prose(n % 200, n % 3 * 30)}{boilerplate[n // 2][n % 90 :]}",
        )
        for n, text in enumerate(boilerplate)
    ]
    assert collect_marked_spans(
        create_documents_df(spark, rows), length, sort_buffer_bytes=200_000
    ) == Counter(brute_force_spans(rows, length))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    assert collect_marked_spans(df, 400) == Counter(
        brute_force_spans(make_edge_case_rows(), 400)
    )
    assert mark_repeats(df).columns == [*df.columns, "kept_bytes"]


def test_empty_table(spark):
    assert collect_marked_spans(create_documents_df(spark, []), 400) == Counter()


def test_removal_preserves_multibyte_characters_and_short_passages(spark):
    passage = generate_prose("passage", 60)
    short_passage = generate_prose("motto", 40)
    # The characters adjacent to the passage differ between rows but share a UTF-8 byte.
    rows = [
        (1, f"é{passage}à"),
        (2, f"©{passage}á"),
        (3, f"a {short_passage}"),
        (4, f"b {short_passage}"),
        (5, None),
    ]
    cleaned_df = remove_repeats(
        create_documents_df(spark, rows), length=200, min_words=50
    )
    assert sorted(cleaned_df.collect()) == [(1, "éà"), (2, "©á"), *rows[2:]]


def test_sample_digests_match_brute_force(spark, small_dir):
    rows = read_sample_rows(small_dir)
    doc_sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            doc_sizes[doc_id],
            doc_sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (bool(passage_sizes), sum(passage_sizes))
        for (doc_id, spans, kept_bytes), passage_sizes in zip(
            brute_force_spans(rows, 400), compute_passage_sizes(rows)
        )
    )


def test_reports_passage_that_meets_min_words_but_is_too_short_to_remove(
    spark, tmp_path
):
    short_passage, too_few_words, long_passage = (
        " ".join(f"{prefix}{n:03d}" for n in range(num_words))
        for prefix, num_words in zip("abc", (51, 49, 90))
    )
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (short_passage, too_few_words, long_passage)
        for delimiter in "<>"
    ]
    create_documents_df(spark, enumerate([*texts, None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.repeated_passages(spark, str(tmp_path)).collect()
    expected = (
        [(0, True, 254)] * 2
        + [(0, False, 0)] * 2
        + [(449, True, 449)] * 2
        + [(0, False, 0)]
    )
    assert [
        (row.n_removed, row.has_repeated_passage, row.n_passage_bytes)
        for row in sorted(actual)
    ] == expected


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_passage_detection_does_not_change_spans(spark, rows):
    df = with_conflicting_columns(create_documents_df(spark, rows))
    assert collect_marked_spans(df, 400, passages=PassageConfig(200, 50)) == Counter(
        brute_force_spans(rows, 400)
    )
    with pytest.raises(ValueError, match="must not be greater"):
        mark_repeats(df, 100, passages=PassageConfig(200, 50))
