"""Score documents with a causal self-attention model and a word unigram baseline, both trained on the corpus.

Texts are tokenized once. Training runs one epoch, split into a few rounds of federated averaging (McMahan
et al., AISTATS 2017): each task starts from the same weights and runs gradient descent on its partition,
and Spark averages the results. Tasks are pure functions of materialized rows, so they are safe to retry.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.llm.attention import (
    AttentionModel,
    ModelShape,
    RmsProp,
    count_bigrams,
    assign_embedding_rows,
)
from civiclake.llm.rows import text_or_empty
from civiclake.llm.subwords import SubwordEncoder, read_word_tokenizer
from civiclake.llm.word_counts import HEAD_WORDS, WordCounts, append_end_tokens
from civiclake.llm.words import (
    Words,
    binary_array,
    flatten_bytes,
    slice_batches,
    list_array,
    segment_sums,
)
from civiclake.operators.joins import HotKeys
from civiclake.storage.scratch import materialize

# Documents are hashed into 16 buckets (`lot`), and each round trains on those between consecutive bounds. The
# first is a short warm-up: averaging only works once weights have moved the same way from random initialization.
_TRAINING_ROUND_BOUNDS = (0, 1, 4, 16)
_LEARNING_RATES = (0.02, 0.01, 0.004)
_SLICE_BYTES = 1 << 20
_VECTOR_SCHEMA = "place int, value double"


def score_documents(
    documents: DataFrame,
    held_out: Column,
    shape: ModelShape = ModelShape(),
    tokenizer_path: str | None = None,
    head_words: int = HEAD_WORDS,
) -> DataFrame:
    """Train on documents where `held_out` is false or null, then score all. Returns one row per input row with:

    - doc_id and held_out;
    - n_tokens (ASCII-lowercased words plus an end token), n_known (those seen in training) and train_tokens;
    - base_score: their log10 probability under the unigram model with add-one smoothing;
    - score: the attention model's log10 probability of the text's n_subwords ids, including the end token.

    Null or blank texts consist of only the end token, and long texts are not truncated. Duplicate rows all
    count in training. With no training rows, both models are uniform. Other input columns are ignored.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = documents.select(
        F.col("doc_id").cast("long"), is_held_out, text_or_empty().alias("text")
    )
    counts = WordCounts.of(texts.where(~F.col("held_out")), head_words)
    tokenizer = read_word_tokenizer(tokenizer_path)
    end_id = tokenizer.get_vocab_size()

    head = documents.sparkSession.sparkContext.broadcast(counts.head)
    encoded = texts.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id", "text"), F.lit(_TRAINING_ROUND_BOUNDS[-1]))
    ).mapInArrow(
        partial(_encode_batches, tokenizer.to_str(), end_id, head),
        "doc_id long, held_out boolean, lot long, n_tokens long, head_known long, head_logs double, "
        "tail array<string>, ids binary",
    )
    encoded = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "subwords"
    )
    head.destroy()

    model = _train(encoded.where(~F.col("held_out")), end_id, shape)
    scoring_input = encoded.drop("lot", "tail")
    scored = scoring_input.mapInArrow(
        partial(_score_batches, model),
        f"{scoring_input.drop('ids').schema.toDDL()}, n_subwords long, score double",
    )
    tail_words = encoded.select("row", F.explode("tail").alias("word"))
    matched = HotKeys.counted(counts.tail, ["word"], "count").join(
        tail_words, counts.tail, ["word"], spread="row"
    )
    tail_stats = matched.groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
    )
    log_normalizer = F.col("n_tokens") * math.log10(counts.tokens + counts.distinct + 1)
    return scored.join(tail_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("head_known") + F.zeroifnull("known")).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("head_logs") + F.zeroifnull("logs") - log_normalizer).alias(
            "base_score"
        ),
        "score",
        "n_subwords",
    )


def _train(encoded: DataFrame, end_id: int, shape: ModelShape) -> AttentionModel:
    """Train the model. The driver collects only totals per token id, bigram and weight, regardless of task count."""
    ids = encoded.select("ids")
    token_counts = _vector_sum(
        ids.mapInArrow(partial(_count_token_ids, end_id), _VECTOR_SCHEMA), end_id + 1
    )
    bigram_counts = ids.mapInArrow(
        partial(
            _count_partition_bigrams,
            end_id,
            assign_embedding_rows(token_counts, shape),
            shape,
        ),
        _VECTOR_SCHEMA,
    )
    model = AttentionModel.untrained(
        token_counts, end_id, shape, _vector_sum(bigram_counts, shape.embeddings**2)
    )
    for (start_bucket, end_bucket), rate in zip(
        pairwise(_TRAINING_ROUND_BOUNDS), _LEARNING_RATES
    ):
        round_input = encoded.where(
            F.col("lot").between(start_bucket, end_bucket - 1)
        ).select("ids")
        partition_weights = round_input.mapInArrow(
            partial(_train_partition, model, rate), _VECTOR_SCHEMA
        )
        totals = _vector_sum(partition_weights, len(model.flat_weights()) + 1)
        if totals[-1]:
            model = model.with_flat_weights(totals[:-1] / totals[-1])
    return model


def _vector_sum(vectors: DataFrame, size: int) -> np.ndarray:
    totals = vectors.groupBy("place").agg(F.sum("value").alias("total")).toArrow()
    return np.bincount(totals["place"].to_numpy(), totals["total"].to_numpy(), size)


def _encode_batches(
    definition: str, end_id: int, head: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = SubwordEncoder(definition)
    head_counts = dict(
        zip(head.value["word"].to_numpy(), head.value["count"].to_numpy().tolist())
    )
    for batch in slice_batches(batches):
        words = Words.lower_cased(batch["text"])
        ids, offsets = encoder.encode(words, end_id)
        tokens = append_end_tokens(words)
        counts = np.fromiter(
            map(
                head_counts.get,
                tokens.distinct.to_numpy(zero_copy_only=False),
                repeat(0),
            ),
            np.int64,
        )
        tail = tokens.where(counts == 0)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "held_out", "lot")},
                "n_tokens": tokens.lengths(),
                "head_known": tokens.lengths() - tail.lengths(),
                "head_logs": segment_sums(
                    np.log10(counts + 1)[tokens.codes], tokens.offsets
                ),
                "tail": list_array(tail.distinct.take(tail.codes), tail.offsets),
                "ids": binary_array(ids.astype(np.min_scalar_type(end_id)), offsets),
            }
        )


def _count_token_ids(
    end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(end_id + 1)
    for batch in slice_batches(batches, "ids"):
        counts += np.bincount(_unpack_token_ids(batch, end_id)[0], minlength=end_id + 1)
    yield _vector_to_batch(counts)


def _count_partition_bigrams(
    end_id: int, rows: np.ndarray, shape: ModelShape, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(shape.embeddings**2)
    for batch in slice_batches(batches, "ids"):
        counts += count_bigrams(*_unpack_token_ids(batch, end_id), end_id, rows, shape)
    yield _vector_to_batch(counts)


def _train_partition(
    start: AttentionModel, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train for one pass over a partition and yield the weights scaled by its token count, followed by that count."""
    model = start.with_flat_weights(start.flat_weights())
    optimizer = RmsProp(model.weights, rate)
    token_count = 0
    for batch in slice_batches(batches, "ids", _SLICE_BYTES):
        ids, offsets = _unpack_token_ids(batch, model.start_id)
        for gradients in model.training_steps(ids, offsets, token_count):
            optimizer.step(gradients)
        token_count += len(ids)
    yield _vector_to_batch(
        token_count * np.append(model.flat_weights().astype(np.float64), 1)
    )


def _score_batches(
    model: AttentionModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ids", _SLICE_BYTES):
        ids, offsets = _unpack_token_ids(batch, model.start_id)
        scores = segment_sums(
            model.log_probabilities(ids, offsets), offsets
        ) / math.log(10)
        with_counts = batch.drop_columns("ids").append_column(
            "n_subwords", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("score", pa.array(scores))


def _unpack_token_ids(
    batch: pa.RecordBatch, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["ids"])
    ids = data.view(np.min_scalar_type(end_id))
    return ids.astype(np.int64), offsets // ids.itemsize


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"place": indices.astype(np.int32), "value": vector[indices]}
    )
