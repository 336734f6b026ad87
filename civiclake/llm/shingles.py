"""Word shingling for a batch of texts: similarity sketches and exact Jaccard matching of shingle sets."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from civiclake.llm.words import Words, mix64, lengths_to_offsets, ranges, segment_sums

_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
    columns, offsets = _shingle_columns(words.hashes(), words, width)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = mix64(hashes + column)
    return _distinct_per_segment(hashes, offsets)


def shingle_ids(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingle_hashes`, but return collision-free IDs numbered from zero."""
    columns, offsets = _shingle_columns(words.codes.astype(np.int64) + 1, words, width)
    ids = next(columns)
    for column in columns:
        ids = np.unique(ids * (len(words.distinct) + 1) + column, return_inverse=True)[
            1
        ]
    return _distinct_per_segment(ids, offsets)


def fast_sketches(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Sketch each set as `size` coordinates, each matching between two sets with probability equal to their Jaccard similarity.

    See Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017). In each of the first `size`
    passes, every element is hashed to a bin, and each bin keeps the minimum value from the earliest pass
    that hit it. The next `size` passes assign all elements to each bin in turn, so no bin stays
    empty. A sketch is complete once all bins are filled, after O(n + size log size) expected updates, and
    the number of matching coordinates satisfies Chernoff bounds.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_BIN)
    lengths = np.diff(offsets)
    pending = np.flatnonzero(lengths)
    for pass_index, salt in enumerate(
        mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        if not len(pending):
            break
        salted_hashes = mix64(hashes[ranges(offsets[pending], lengths[pending])] ^ salt)
        bins = (
            ((salted_hashes >> 44) * size >> 20).astype(np.int64)
            if pass_index < size
            else pass_index - size
        )
        values = np.uint64(pass_index << 44) | (salted_hashes & ((1 << 44) - 1))
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(pending * size, lengths[pending]) + bins,
            values,
        )
        pending = pending[(sketches[pending] == _EMPTY_BIN).any(axis=1)]
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one 64-bit key per LSH band of each sketch."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys) + coordinates
    return mix64(keys).view(np.int64)


def spanning_edges(
    ids: np.ndarray, offsets: np.ndarray, components: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges between components, enough to connect all sets with Jaccard similarity of at least `threshold`.

    Sets in the same component are already known to be connected. The graph traversal stops once
    every set has been reached, so a cluster of near-duplicates takes a single pass.
    """
    sizes = np.diff(offsets)
    doc_freqs = np.bincount(ids)
    # Prune sets that have too many unshared shingles to reach the threshold.
    unvisited = np.flatnonzero(
        segment_sums(doc_freqs[ids] > 1, offsets) * threshold.denominator
        >= sizes * threshold.numerator
    )
    if len(unvisited) < 2:
        return
    diff_index = _ShingleDiffIndex(ids, sizes, doc_freqs)
    frontier: list[int] = []
    while len(unvisited):
        if frontier:
            current = frontier.pop()
            distances = diff_index.distances(current)[unvisited]
            size_sums = sizes[unvisited] + sizes[current]
            # Jaccard test, using twice the intersection size and twice the union size.
            is_similar = (size_sums - distances) * threshold.denominator >= (
                size_sums + distances
            ) * threshold.numerator
            new_components = np.unique(components[unvisited[is_similar]])
            yield from (
                (int(components[current]), other) for other in new_components.tolist()
            )
        else:
            new_components = components[unvisited[:1]]
        if len(new_components):
            is_reached = np.isin(components[unvisited], new_components)
            frontier += unvisited[is_reached].tolist()
            unvisited = unvisited[~is_reached]


class _ShingleDiffIndex:
    """An inverted index of each set's diff from the majority: missing common shingles and additional uncommon ones.

    The symmetric difference of two sets equals that of their diffs. Text shared across a cluster is therefore
    never compared, and the cost of computing a set's distances depends on its edits.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, doc_freqs: np.ndarray):
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        is_common = 2 * doc_freqs > len(sizes)
        common_ids = np.flatnonzero(is_common)
        common_mask = is_common[ids]
        # Common shingles occur in most sets, so this matrix has fewer than two cells per input shingle.
        is_missing = np.ones((len(sizes), len(common_ids)), bool)
        is_missing[
            set_ids[common_mask], (np.cumsum(is_common) - 1)[ids[common_mask]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        sets = np.append(set_ids[~common_mask], missing_rows)
        shingles = np.append(ids[~common_mask], common_ids[missing_cols])

        self._per_set = np.bincount(sets, minlength=len(sizes))
        self._per_shingle = np.bincount(shingles)
        self._set_offsets, self._shingle_offsets = lengths_to_offsets(
            self._per_set
        ), lengths_to_offsets(self._per_shingle)
        self._shingles = shingles[np.argsort(sets, kind="stable")]
        self._sets = sets[np.argsort(shingles)]

    def distances(self, set_id: int) -> np.ndarray:
        """Return the size of each set's symmetric difference with set `set_id`."""
        diff_shingles = self._shingles[
            self._set_offsets[set_id] : self._set_offsets[set_id + 1]
        ]
        postings = self._sets[
            ranges(
                self._shingle_offsets[diff_shingles], self._per_shingle[diff_shingles]
            )
        ]
        return (
            self._per_set
            + len(diff_shingles)
            - 2 * np.bincount(postings, minlength=len(self._per_set))
        )


def _shingle_columns(
    values: np.ndarray, words: Words, width: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one array per word position in a shingle, and per-text offsets. A short text gets one zero-padded shingle."""
    lengths = words.lengths()
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(values, np.repeat(words.offsets[1:], padding), 0)
    starts = ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    return (padded[shift:][starts] for shift in range(width)), lengths_to_offsets(
        counts
    )


def _distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)
