import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from civiclake.llm import subwords
from civiclake.llm.subwords import SubwordEncoder, read_word_tokenizer
from civiclake.llm.words import Words

ALPHABETS = {
    "repeats": [*"aaaaeh!.1", "'s", "'ll", "the", "ING"],
    "latin": [*map(chr, range(256))],
    "unusual": [*"aJİßΣ̌́가Å 😀\0", "<|endoftext|>"],
}


def assert_same_ids(tokenizer, texts):
    encoder = SubwordEncoder(tokenizer.to_str())
    for batch in (texts[::2], texts[::3], texts):
        ids, offsets = encoder.encode(Words.split(pa.array(batch)), end_id=2)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in batch
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_ids_match_tokenizer_across_cache_hits_and_evictions(monkeypatch, alphabet):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 3_000)
    rng, symbols = random.Random(alphabet), ALPHABETS[alphabet]
    symbols = symbols + [" "] * (len(symbols) // 8)
    assert_same_ids(
        read_word_tokenizer(None),
        ["".join(rng.choices(symbols, k=n % 60)) for n in range(1500)],
    )


def test_supports_word_level_tokenizer():
    tokenizer = Tokenizer(WordLevel({"?": 0, "a": 1, "b": 3, ".": 4}, unk_token="?"))
    tokenizer.pre_tokenizer = Whitespace()
    assert_same_ids(tokenizer, ["a b.", "", "A c.a"])
