"""Count tokens with a unigram vocabulary without materializing the tokens.

An Aho-Corasick automaton yields vocabulary matches ordered by end position, and a Viterbi pass
tracks only the best score and its token count. Pieces never cross word boundaries, so each task
processes a distinct word once and caches the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from math import inf
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from civiclake.llm.rows import text_or_empty
from civiclake.llm.subwords import tokenizer_file
from civiclake.llm.words import flatten_bytes, slice_batches, segment_sums

SPACE_MARK = "▁"

_UNKNOWN_PENALTY = 10.0
_REMEMBERED_WORDS = 600_000


class UnigramVocabulary(NamedTuple):
    """Subword pieces and their scores.

    With `byte_fallback`, an unknown character counts as one token per byte. Without it, consecutive
    unknown characters count as a single token.
    """

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> UnigramVocabulary:
        """Load the non-special pieces of a SentencePiece model, treating their scores as log-probabilities."""
        model = SentencePieceProcessor(
            model_file=path or tokenizer_file("piece_bpe_32k.model")
        )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each input row.

    Spaces are replaced with the U+2581 marker, and one more marker is prepended. Segmentation follows
    the Unigram model in `tokenizers`: the highest total score wins, ties go to the longer final piece,
    and an out-of-vocabulary character scores 10 below the lowest-scoring piece.

    Null and empty texts have zero tokens, and long texts are not truncated. Duplicate rows and null
    ids get no special treatment. Other input columns are ignored.
    """
    if not vocabulary.scores or any(
        re.search(f"[^{SPACE_MARK}]{SPACE_MARK}| ", piece)
        for piece in vocabulary.scores
    ):
        raise ValueError(
            "the vocabulary must have pieces, and none that spans two words"
        )
    text = text_or_empty()
    # Represent the marker as a single-byte space so that NumPy can find word boundaries.
    normalized = F.when(text == "", "").otherwise(
        F.concat(F.lit(" "), F.replace(text, F.lit(SPACE_MARK), F.lit(" ")))
    )
    n_bytes = F.octet_length(text).cast("long").alias("n_bytes")
    texts = documents.select(
        F.col("doc_id").cast("long"), n_bytes, normalized.alias("text")
    )
    return texts.mapInArrow(
        partial(_count_batch_tokens, vocabulary),
        "doc_id long, n_bytes long, n_tokens long",
    )


class PieceCounter:
    """Counts tokens with a Viterbi pass. Input text must use a space in place of `SPACE_MARK`."""

    def __init__(self, vocabulary: UnigramVocabulary):
        pieces = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in vocabulary.scores.items()
        }
        self._alphabet = {piece for piece in pieces if len(piece) == 1}
        self._unknown = (1, min(pieces.values()) - _UNKNOWN_PENALTY, False)
        self._byte_fallback = vocabulary.byte_fallback
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()

    def count(self, word: str) -> int:
        # Matches ending at the same position arrive longest first, so keeping the first breaks ties correctly.
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            unknown_matches = [
                (pos, self._unknown)
                for pos, char in enumerate(word)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))

        best_scores = [0.0] + [-inf] * len(word)
        token_counts = [0] * (len(word) + 1)
        unknown_end = None
        for pos, (length, score, is_known) in matches:
            end = pos + 1
            total_score = best_scores[end - length] + score
            if total_score > best_scores[end]:
                best_scores[end] = total_score
                if is_known:
                    token_counts[end] = token_counts[end - length] + 1
                else:
                    added_tokens = (
                        len(word[pos].encode())
                        if self._byte_fallback
                        else unknown_end != pos
                    )
                    token_counts[end], unknown_end = (
                        token_counts[pos] + added_tokens,
                        end,
                    )
        return token_counts[-1]


def _count_batch_tokens(
    vocabulary: UnigramVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_count = lru_cache(_REMEMBERED_WORDS)(PieceCounter(vocabulary).count)
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        counts = np.fromiter(
            map(cached_count, words.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        totals = segment_sums(
            counts[words.indices.to_numpy()], np.searchsorted(boundaries, offsets)
        )
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(totals))
