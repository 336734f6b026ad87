"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed bag of tokens is projected into a low-dimensional space. Documents are range-sorted
by their Hilbert curve index in that space, concatenated and split into fixed-length sequences.
Texts are tokenized once, the sort shuffles only keys and lengths, and token ids are shuffled once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.hilbert import hilbert_keys
from civiclake.llm.rows import text_or_empty
from civiclake.llm.subwords import SubwordEncoder, read_word_tokenizer
from civiclake.llm.words import Words, binary_array, slice_batches
from civiclake.operators.ordering import with_running_total
from civiclake.storage.scratch import materialize

_FEATURE_BITS = 10
_DIMENSIONS = 6
_CELL_BITS = 10


def pack_documents(
    documents: DataFrame,
    sequence_length: int = 4096,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split documents into pieces that fill fixed-length sequences. Only the last sequence may be shorter.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens,
    sequence_id, offset (in the sequence), curve_key and ids (little-endian uint32).

    Every input row is packed, including duplicates and rows with a null doc_id. Each document is encoded
    as its token ids followed by `end_id`, so null or empty text yields only `end_id`. Long documents span
    multiple sequences. Ties on curve_key are broken by doc_id, then by text hash. Other input columns
    are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    definition = read_word_tokenizer(tokenizer_path).to_str()
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("tie"),
        text_or_empty().alias("text"),
    )
    encoded_df = texts_df.mapInArrow(
        partial(_encode, definition, end_id),
        "doc_id long, tie long, curve_key long, doc_tokens long, ids binary",
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id()), "tokens"
    )
    sort_keys = ["curve_key", "doc_id", "tie", "row"]
    positions_df = with_running_total(
        encoded_df.drop("ids"), sort_keys, F.col("doc_tokens"), "position"
    )

    doc_start = F.col("position")
    sequence_start = F.col("sequence_id") * sequence_length
    doc_end = doc_start + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    piece_start = F.greatest(doc_start, sequence_start)
    start = piece_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - piece_start
    return (
        encoded_df.join(positions_df.select("row", "position"), "row")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            "curve_key",
            F.substring(
                "ids", (4 * start + 1).cast("int"), (4 * length).cast("int")
            ).alias("ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns sequence_id, the doc_ids and offsets of its pieces, n_tokens (before padding) and ids.
    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    parts = F.col("parts")
    n_tokens = F.col("n_tokens")
    token_ids = F.array_join(parts["ids"].cast("array<string>"), "").cast("binary")
    padded_ids = F.rpad(
        token_ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            n_tokens,
            F.when(F.bit_count(n_tokens) == 1, token_ids)
            .otherwise(padded_ids)
            .alias("ids"),
        )
    )


def _encode(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = SubwordEncoder(definition)
    for batch in slice_batches(batches):
        token_ids, offsets = encoder.encode(Words.split(batch["text"]), end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "tie": batch["tie"],
                "curve_key": _compute_hilbert_keys(token_ids, offsets),
                "doc_tokens": np.diff(offsets),
                "ids": binary_array(token_ids.astype("<u4"), offsets),
            }
        )


def _compute_hilbert_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    features = (token_ids.astype(np.uint32) * np.uint32(0x9E3779B1)) >> (
        32 - _FEATURE_BITS
    )
    flat_indices = (
        np.repeat(np.arange(len(lengths)) << _FEATURE_BITS, lengths) + features
    )
    counts = np.bincount(flat_indices, minlength=len(lengths) << _FEATURE_BITS).reshape(
        len(lengths), -1
    )
    # Square roots of relative frequencies form unit vectors, whose Gaussian projections are standard normal.
    projection_matrix = np.random.RandomState(0).standard_normal(
        (1 << _FEATURE_BITS, _DIMENSIONS)
    )
    points = np.sqrt(counts / lengths[:, None]) @ projection_matrix
    cells = np.rint((np.tanh(0.85 * points) + 1) / 2 * ((1 << _CELL_BITS) - 1))
    return hilbert_keys(cells, _CELL_BITS)
