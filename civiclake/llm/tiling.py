"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return matches of at least `min_match` tokens that overlap in neither sequence, longest first regardless of position.

    Ties are broken by earliest position in the pattern, then in the text. None in the text never matches.
    """
    # A token is marked by replacing it with None.
    pattern, text = list(pattern), list(text)
    tiles: list[Tile] = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        queue = sorted(
            (-match.length, match)
            for match in _maximal_matches(pattern, text, search_length)
        )
        while queue:
            p, t, length = match = heapq.heappop(queue)[1]
            parts = list(_unmarked_parts(pattern, text, match))
            if parts == [match]:
                pattern[p : p + length] = text[t : t + length] = [None] * length
                tiles.append(match)
                continue
            for part in parts:
                if part.length >= search_length:
                    heapq.heappush(queue, (-part.length, part))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _maximal_matches(
    pattern: list[int | None], text: list[int | None], search_length: int
) -> Iterator[Tile]:
    """Yield maximal matches of at least `search_length` unmarked tokens. Hash matches are verified token by token."""
    starts_by_hash = defaultdict(list)
    for p, hash_value in _rolling_hashes(pattern, search_length):
        starts_by_hash[hash_value].append(p)
    for t, hash_value in _rolling_hashes(text, search_length) if starts_by_hash else ():
        for p in starts_by_hash.get(hash_value, ()):
            if p and t and pattern[p - 1] is not None and pattern[p - 1] == text[t - 1]:
                continue
            length = 0
            max_length = min(len(pattern) - p, len(text) - t)
            while (
                length < max_length
                and pattern[p + length] is not None
                and pattern[p + length] == text[t + length]
            ):
                length += 1
            if length >= search_length:
                yield Tile(p, t, length)


def _rolling_hashes(tokens: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of `length` unmarked tokens."""
    base_power = pow(_HASH_BASE, length, _HASH_MODULUS)
    hash_value = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _HASH_BASE
            + token
            - (base_power * tokens[end - length] if run_length > length else 0)
        ) % _HASH_MODULUS
        if run_length >= length:
            yield end - length + 1, hash_value


def _unmarked_parts(
    pattern: list[int | None], text: list[int | None], match: Tile
) -> Iterator[Tile]:
    p, t, length = match
    for is_unmarked, run in groupby(
        range(length), lambda i: pattern[p + i] is not None and text[t + i] is not None
    ):
        if is_unmarked:
            offsets = list(run)
            yield Tile(p + offsets[0], t + offsets[0], len(offsets))
