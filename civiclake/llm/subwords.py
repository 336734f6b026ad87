"""Subword tokenization of whole texts, with a cache so each distinct word is encoded once."""

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import repeat
from operator import itemgetter

import numpy as np
from tokenizers import Tokenizer

from civiclake.llm.merges import PlainWordBpe
from civiclake.llm.words import Words, lengths_to_offsets, ranges, segment_sums

WORD_BPE = "word_bpe_49k.json"

# A task clears its word cache once it exceeds this many entries.
_REMEMBERED_WORDS = 700_000
_WORDS_PER_CALL = 200
_PLAIN_WORDS_PER_CALL = 5_000


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_word_tokenizer(path: str | None) -> Tokenizer:
    """Load a `tokenizers` file. The tokenizer must drop whitespace so that words can be encoded independently."""
    tokenizer = Tokenizer.from_file(path or tokenizer_file(WORD_BPE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = "One  two,\nthree\tfour 5"
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [probe, *probe.split()], add_special_tokens=False
    )
    if text_encoding.ids != [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]:
        raise ValueError(
            "this tokenizer encodes white space; one that drops it is needed"
        )
    return tokenizer


class SubwordEncoder:
    """Encodes the batches of one task, caching token IDs by word."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._plain = PlainWordBpe(tokenizer_json)
        self._forget()

    def encode(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts, with `end_id` appended to each text, and the per-text offsets."""
        ids, lengths = self.encode_words(words)
        offsets = lengths_to_offsets(segment_sums(lengths, words.offsets))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words, and the token count of each word."""
        if len(self._slots) > _REMEMBERED_WORDS:
            self._forget()
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        slots = np.fromiter(
            map(self._slots.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(slots < 0)
        is_plain = self._plain.accepts(words.distinct.take(cache_misses))
        for indices, encode, batch_size in (
            (cache_misses[is_plain], self._plain.encode, _PLAIN_WORDS_PER_CALL),
            (cache_misses[~is_plain], self._encode_together, _WORDS_PER_CALL),
        ):
            encoded = [
                encode(distinct_words[indices[start : start + batch_size]])
                for start in range(0, len(indices), batch_size)
            ]
            slots[indices] = self._remember(distinct_words[indices], encoded)
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[words.codes]
        return self._ids[ranges(starts[words.codes], lengths)], lengths

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _remember(
        self, words: Sequence[str], encoded: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        slots = range(len(self._slots), len(self._slots) + len(words))
        if slots:
            ids, lengths = zip(*encoded)
            self._ids = np.concatenate([self._ids, *ids])
            self._offsets = np.concatenate(
                [self._offsets, self._offsets[-1] + np.cumsum(np.concatenate(lengths))]
            )
            self._slots.update(zip(words, slots))
        return np.arange(slots.start, slots.stop)

    def _encode_together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string, at half the cost of encoding them separately, and split the tokens by offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        word_starts = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        return np.array(encoding.ids, np.int32), np.diff(
            np.searchsorted(token_starts, word_starts)
        )

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)
