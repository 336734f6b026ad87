import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from civiclake.llm import queries
from civiclake.llm.hilbert import hilbert_keys
from civiclake.llm.packing import assemble_sequences, pack_documents
from civiclake.llm.subwords import read_word_tokenizer, tokenizer_file
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)


def encode_rows(rows):
    tokenizer = read_word_tokenizer(None)
    return [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in rows
    ]


def sort_and_check_pieces(pieces_df, sequence_length):
    """Return the sorted pieces, asserting that they are contiguous and do not cross sequence boundaries."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("sequence_length", [7, 4096])
def test_packing_round_trips_edge_case_rows_with_conflicting_columns(
    spark, configure, sequence_length
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*make_edge_case_rows(), (20, "it's <|endoftext|>x ́ ΟΔΟΣ 12　b")]
    pieces_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), sequence_length
    )
    reconstructed = []
    for piece in sort_and_check_pieces(pieces_df, sequence_length):
        if piece.start == 0:
            reconstructed.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][1]),
        )
        reconstructed[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in reconstructed) == Counter(
        encode_rows(rows)
    )


def test_clusters_documents_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(1)
    topics = [generate_prose(topic, 6).split() for topic in range(6)]
    rows = [(n, " ".join(rng.choices(topics[n % 6], k=150))) for n in range(300)]
    first, second = (
        sort_and_check_pieces(
            pack_documents(create_documents_df(spark, rows, num_partitions)), 4096
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    assert np.mean([a.doc_id % 6 == b.doc_id % 6 for a, b in pairwise(first)]) > 0.85


@pytest.mark.parametrize("words, last_size", [(18, 16), (19, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, last_size):
    rows = [(1, "cat " * words)]
    sequences = sorted(
        assemble_sequences(
            pack_documents(create_documents_df(spark, rows), 16), 16, pad_id=300
        ).collect()
    )
    ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert ids == [*encode_rows(rows)[0][1], *[300] * (15 + last_size - words)]
    assert [row[:4] for row in sequences] == [
        (0, [1], [0], 16),
        (1, [1], [0], words - 15),
    ]


def test_empty_table(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        read_word_tokenizer(tokenizer_file("byte_bpe_50k.json"))


def test_sample_checksums_match_reference(spark, small_dir):
    ids_by_doc = dict(encode_rows(read_sample_rows(small_dir)))
    packed_counts = defaultdict(int)
    for piece in sort_and_check_pieces(queries.packed_pieces(spark, small_dir), 4096):
        token_ids = ids_by_doc[piece.doc_id]
        checksum = zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            len(token_ids),
            checksum,
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
