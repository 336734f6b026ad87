"""Front coding and longest common prefix (LCP) aware merging of sorted string runs.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (IPDPS 2020).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, bytes]

_EXHAUSTED = (-1, b"", b"")


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix. The first `known` bytes are assumed equal and skipped."""
    end = min(len(a), len(b))
    # Most strings diverge within a few bytes, so compare those first.
    for stop in (min(known + 16, end), end):
        left, right = a[known:stop], b[known:stop]
        if left != right:
            return (
                stop
                - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8
            )
        known = stop
    return end


def front_encode(pairs: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Serialize (string, payload) pairs sorted by string, omitting the prefix each shares with the previous string."""
    sizes, parts, prev_string = [], [], b""
    for string, payload in pairs:
        lcp = common_prefix(prev_string, string)
        sizes += lcp, len(string) - lcp, len(payload)
        parts += string[lcp:], payload
        prev_string = string
    header = np.array([len(sizes), *sizes], "<u4").tobytes()
    return zstandard.compress(b"".join([header, *parts]), 3)


def read_run(run: bytes) -> Iterator[Entry]:
    """Decode the entries of a front-coded run. The stored prefix lengths are the LCP values the merge needs."""
    data = zstandard.decompress(run)
    count = int.from_bytes(data[:4], "little")
    offset, string = 4 + 4 * count, b""
    for lcp, suffix_length, payload_length in zip(
        *np.frombuffer(data, "<u4", count, 4).reshape(-1, 3).T.tolist()
    ):
        string = string[:lcp] + data[offset : offset + suffix_length]
        offset += suffix_length + payload_length
        yield lcp, string, data[offset - payload_length : offset]


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with a loser tree, yielding each entry with its LCP relative to the previous string.

    Each node stores the loser of its comparison, and `lcps` holds that loser's LCP with the winner.
    Along the path of the last emitted string, all LCPs are relative to that string. The longer LCP
    therefore wins without comparing bytes, and only ties are compared, starting at that offset.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps = [head[0] for head in heads]

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        """Return the (winner, loser) run indices, updating the loser's LCP if needed."""
        known = lcps[a]
        if known != lcps[b] or known < 0:
            return (a, b) if known > lcps[b] else (b, a)
        left, right = heads[a][1], heads[b][1]
        lcp = common_prefix(left, right, known)
        if left[lcp : lcp + 1] > right[lcp : lcp + 1]:
            a, b = b, a
        lcps[b] = lcp
        return a, b

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner][1], heads[winner][2]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][0]
        node = (num_runs + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
