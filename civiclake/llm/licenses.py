"""License notices in text: MinHash bands retrieve templates, and exact shingle containment verifies them.

Texts are cut into windows of six words, one every three words; templates are indexed at every word.
Where a text has four fifths of a template's three-word shingles in place, some window of each has a
Jaccard similarity of at least 1/4 to the other. The worst case is a template of a single shingle. The
number of bands follows from that bound. All of it is built-in functions, and only hits are shuffled.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.license_notices import NOTICES
from civiclake.llm.rows import ngrams, text_or_empty
from civiclake.session import create_local_df

_SHINGLE_WORDS = 3
_WINDOW_SHINGLES = 4
_WINDOW_WORDS = _WINDOW_SHINGLES + _SHINGLE_WORDS - 1
_STRIDE = 3

# The index is broadcast if the templates have no more characters than this, and joined by shuffle otherwise.
_BROADCAST_CHARACTERS = 500_000


class LshConfig(NamedTuple):
    """Bands of `rows` minima each, enough of them that the least similar true match is missed this seldom."""

    rows: int = 1
    miss_probability: float = 1e-5

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability) / math.log(1 - _WINDOW_SHINGLES**-self.rows)
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """One row per doc_id and `license` found, from templates given as (license, wording).

    `containment` is the largest share of one template's distinct shingles that occur together in one
    stretch of the text. Case, punctuation and line breaks are ignored, and texts are scanned whole.
    Null, empty and unlicensed texts give no row, nor does a template of under three words. Rows with
    the same id, null included, are reported together. Other input columns are ignored.
    """
    numbered = [(number, *template) for number, template in enumerate(templates)]
    wordings = create_local_df(
        documents.sparkSession, numbered, "template int, license string, text string"
    )
    wordings = wordings.withColumn("words", _normalized_words()).withColumn(
        "length", F.size("words")
    )

    def lookup(side: DataFrame) -> DataFrame:
        return (
            F.broadcast(side)
            if sum(len(text or "") for _, text in templates) <= _BROADCAST_CHARACTERS
            else side
        )

    last_full = F.greatest(F.col("length") - _WINDOW_WORDS, F.lit(0))
    indexed = _band_keys(
        wordings.where(F.col("length") >= _SHINGLE_WORDS),
        F.sequence(F.lit(0), last_full),
        banding,
    )
    index = indexed.select("band_key", "template", "length").distinct()
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - _SHINGLE_WORDS, F.lit(0)), F.lit(_STRIDE)
    )
    windows = _band_keys(
        documents.select("doc_id", _normalized_words().alias("words")), starts, banding
    )

    # Hits close to each other share one stretch, which reaches a template's length beyond them on both sides.
    reach = F.col("length") + _WINDOW_WORDS
    first = F.greatest(F.col("start") - F.col("start") % reach - reach, F.lit(0))
    stretch = F.slice("words", first + 1, 3 * reach).alias("stretch")
    hits = (
        windows.join(lookup(index), "band_key")
        .select("doc_id", "template", stretch)
        .distinct()
    )

    shingles = F.array_distinct(ngrams(F.col("words"), _SHINGLE_WORDS)).alias(
        "shingles"
    )
    contained = F.size(
        F.array_intersect("shingles", ngrams(F.col("stretch"), _SHINGLE_WORDS))
    )
    return (
        hits.join(lookup(wordings.select("template", "license", shingles)), "template")
        .groupBy("doc_id", "license")
        .agg(F.max(contained / F.size("shingles")).alias("containment"))
        .where(F.col("containment") >= min_containment)
    )


def _normalized_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)


def _band_keys(texts: DataFrame, starts: Column, banding: LshConfig) -> DataFrame:
    """One row per window and band. Bands are rows, not columns, which keeps the generated loop small and compiled."""

    def shingle(shift: int) -> Column:
        # A window that runs past the end repeats the last shingle, which leaves its set unchanged.
        first = F.least(F.col("start") + shift, F.size("words") - _SHINGLE_WORDS)
        return F.xxhash64(
            *(F.get("words", first + word) for word in range(_SHINGLE_WORDS))
        )

    names = [f"shingle_{shift}" for shift in range(_WINDOW_SHINGLES)]
    hashed = F.struct(*(shingle(shift).alias(name) for shift, name in enumerate(names)))
    salts = [F.col("band") * banding.rows + row for row in range(banding.rows)]
    minima = [
        F.least(*(F.xxhash64(F.col(name).bitwiseXOR(salt)) for name in names))
        for salt in salts
    ]
    return (
        texts.withColumn("start", F.explode(starts))
        .select("*", F.inline(F.array(hashed)))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(banding.bands - 1))))
        .withColumn("band_key", F.xxhash64(*minima))
    )
