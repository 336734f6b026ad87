"""Vectorized byte-pair encoding (BPE) of plain words, several times faster than a tokenizer call per word."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Short, printable Latin-1 words, for which normalization is just lowercasing in every Unicode version.
_PLAIN_WORD_PATTERN = "^[!-~¡-ÿ]{1,40}$"
_SUPPORTED_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel", "BPE"]
# Sentinel rank that doubles as a bit mask, mapping the -1 from a failed lookup to _NO_MERGE.
_NO_MERGE = (1 << 30) - 1


class PlainWordBpe:
    """Encode plain words with a lowercasing byte-level BPE. Rejects all words for any other tokenizer type."""

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        normalizers = (tokenizer["normalizer"] or {}).get("normalizers", [])
        pre_tokenizers = (tokenizer["pre_tokenizer"] or {}).get("pretokenizers", [])
        model = tokenizer["model"]
        self._usable = [
            step["type"] for step in (*normalizers, *pre_tokenizers, model)
        ] == _SUPPORTED_STEPS
        self._special = [token["content"] for token in tokenizer["added_tokens"]]
        if not self._usable:
            return

        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"] or "")
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pieces = regex.compile(f"{pre_tokenizers[0]['pattern']['Regex']}| ")
        self._byte_ids = np.array(
            [
                [vocab[char + suffix] for char in _byte_level_alphabet()]
                for suffix in suffixes
            ]
        )
        self._ranks = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._products = np.array([vocab[left + right] for left, right in pairs])

    def accepts(self, words: pa.Array) -> np.ndarray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        for token in self._special:
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        return is_plain.to_numpy(zero_copy_only=False) & self._usable

    def encode(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word token counts. All words must pass `accepts`."""
        # Delimit pre-tokenized pieces with newlines and words with spaces.
        text = "\n".join(self._pieces.findall(" ".join(words).lower() + " "))
        text_bytes = np.frombuffer(text.encode(), np.uint8)
        positions = np.flatnonzero(text_bytes > ord(" "))
        is_piece_end = text_bytes[positions + 1] == ord("\n")
        ids = self._merged(
            self._byte_ids[is_piece_end.astype(int), text_bytes[positions]],
            is_piece_end,
        )
        word_indices = np.cumsum(text_bytes == ord(" "))[positions[ids >= 0]]
        return ids[ids >= 0].astype(np.int32), np.bincount(
            word_indices, minlength=len(words)
        )

    def _merged(self, ids: np.ndarray, is_piece_end: np.ndarray) -> np.ndarray:
        """Apply each piece's best-ranked merge (leftmost on ties) until none remain. Consumed positions become -1."""
        positions = np.arange(len(ids))
        while len(positions):
            active_ids = ids[positions]
            piece_ends = np.flatnonzero(is_piece_end[positions])
            ranks = (
                np.append(
                    self._ranks.get_indexer(active_ids[:-1] << 32 | active_ids[1:]), -1
                )
                & _NO_MERGE
            )
            ranks[piece_ends] = _NO_MERGE
            piece_lengths = np.diff(piece_ends, prepend=-1)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), piece_ends + 1 - piece_lengths
            )
            has_merge = best_merges >> 32 < _NO_MERGE
            left_indices = best_merges[has_merge] & 0xFFFFFFFF
            ids[positions[left_indices]], ids[positions[left_indices + 1]] = (
                -1,
                self._products[ranks[left_indices]],
            )
            active_mask = np.repeat(has_merge, piece_lengths)
            active_mask[left_indices] = False
            positions = positions.compress(active_mask)
        return ids


def _byte_level_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from 256."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte)) if byte in remapped_bytes else chr(byte)
        for byte in range(256)
    ]
