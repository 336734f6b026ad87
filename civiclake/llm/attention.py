"""A small causal self-attention language model in NumPy.

One attention layer with a residual connection is applied to token and position embeddings. The softmax
is class-factored (Goodman, ICASSP 2001): the network predicts the next token's class, and corpus counts
give P(token | class). That probability is context-independent, so tokens are clustered into classes by
the tokens that precede them. Probabilities sum to one over the whole vocabulary, and the untrained network
is equivalent to the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from civiclake.llm.words import ranges

Weights = dict[str, np.ndarray]

# Clip logits to keep exp() finite without computing an expensive per-row maximum.
_LOGIT_CAP = np.float32(30)
_FIRST_STEP_TOKENS = 200
_STEP_GROWTH = 100
_TOKENS_PER_STEP = 3_000
_CLUSTERING_PASSES = 20
_BIGRAM_SMOOTHING = 0.1


class ModelShape(NamedTuple):
    """Model dimensions. Scoring windows advance by `stride`; overlapping tokens are used only as context."""

    width: int = 16
    context: int = 16
    stride: int = 12
    classes: int = 32
    embeddings: int = 1_024


class AttentionModel(NamedTuple):
    """Model weights and lookup tables from token ID to embedding row, class and log P(token | class)."""

    shape: ModelShape
    start_id: int
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls,
        token_counts: np.ndarray,
        start_id: int,
        shape: ModelShape = ModelShape(),
        bigram_counts: np.ndarray | None = None,
    ) -> AttentionModel:
        """Initialize a model. Classes are learned from `bigram_counts` (see `count_bigrams`), else round-robin."""
        if not 0 < shape.stride <= shape.context:
            raise ValueError(
                "the stride must be positive and no longer than the context"
            )
        unigram_probs = (token_counts + 1) / (token_counts + 1).sum()
        rows = assign_embedding_rows(token_counts, shape)
        row_classes = np.arange(shape.embeddings) % shape.classes
        if bigram_counts is not None:
            row_classes = _reassign_classes(
                row_classes, bigram_counts.reshape(shape.embeddings, -1)
            )
        classes = np.unique(row_classes[rows], return_inverse=True)[1]
        class_priors = np.bincount(classes, unigram_probs)

        normal = np.random.RandomState(0).standard_normal
        weights = {
            "tokens": 0.3 * normal((shape.embeddings, shape.width)),
            "positions": 0.3 * normal((shape.context, shape.width)),
            "query_key": 0.25
            * normal((shape.width, shape.width))
            / np.sqrt(shape.width),
            "value": 0.5 * normal((shape.width, shape.width)) / np.sqrt(shape.width),
            "output": np.zeros((len(class_priors), shape.width)),
            "bias": np.log(class_priors),
        }
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        return cls(
            shape,
            start_id,
            rows,
            classes,
            np.log(unigram_probs / class_priors[classes]),
            weights,
        )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability given the preceding tokens in the same text and window."""
        inputs = self._inputs(ids, offsets)
        targets = self.classes[ids]
        log_probs = self.log_shares[ids]
        batch_slice = slice(0, 0)
        windows = context_windows(offsets, self.shape.context, self.shape.stride)
        for indices, target_mask in zip(
            *(np.array_split(arr, arr.size // _TOKENS_PER_STEP + 1) for arr in windows)
        ):
            batch_slice = slice(
                batch_slice.stop, batch_slice.stop + np.count_nonzero(target_mask)
            )
            hidden = self._attend(inputs[indices])[-1]
            odds = self._class_odds(hidden.compress(target_mask.reshape(-1), axis=0))
            log_probs[batch_slice] += np.log(
                odds.take(_flat_class_indices(targets[batch_slice])) / odds.sum(axis=0)
            )
        return log_probs

    def training_steps(
        self, ids: np.ndarray, offsets: np.ndarray, tokens_seen: int = 0
    ) -> Iterator[Weights]:
        """Yield gradients for each mini-batch of windows using the current weights. Every token is a target once.

        Batch size grows with `tokens_seen`: small batches learn quickly, and large ones are cheaper and less noisy.
        """
        inputs = self._inputs(ids, offsets)
        targets = self.classes[ids]
        context = self.shape.context
        indices, target_mask = context_windows(offsets, context, context)
        pending = np.random.RandomState(0).permutation(len(indices))
        while len(pending):
            size = (
                min(_FIRST_STEP_TOKENS + tokens_seen // _STEP_GROWTH, _TOKENS_PER_STEP)
                // context
                + 1
            )
            batch_indices = indices[pending[:size]]
            loss_mask = target_mask[pending[:size]]
            pending = pending[size:]
            yield self._gradients(
                inputs[batch_indices],
                targets[batch_indices].reshape(-1),
                loss_mask.reshape(-1),
            )
            tokens_seen += batch_indices.size

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([values.reshape(-1) for values in self.weights.values()])

    def with_flat_weights(self, flat: np.ndarray) -> AttentionModel:
        parts = np.split(
            flat.astype(np.float32),
            np.cumsum([values.size for values in self.weights.values()]),
        )
        weights = {
            name: part.reshape(self.weights[name].shape)
            for name, part in zip(self.weights, parts)
        }
        return self._replace(weights=weights)

    def _inputs(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.rows[_previous_token_ids(ids, offsets, self.start_id)]

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply causal attention to a batch of windows. Return activations for backprop, then the hidden state.

        With one head, the query and key projections act only through their product, which is learned directly.
        """
        embedded = self.weights["tokens"].take(inputs, axis=0)
        embedded += self.weights["positions"]
        flat = embedded.reshape(-1, self.shape.width)
        queries = (flat @ self.weights["query_key"]).reshape(embedded.shape)
        attention = _capped_exp(queries @ embedded.mT)
        attention *= np.tri(self.shape.context, dtype=np.float32)
        attention *= 1 / _row_sums(attention)[..., None]
        attn_output = (attention @ embedded).reshape(flat.shape)
        return (
            embedded,
            queries,
            attention,
            attn_output,
            flat + attn_output @ self.weights["value"],
        )

    def _class_odds(self, hidden: np.ndarray) -> np.ndarray:
        """Return unnormalized class probabilities, shaped (classes, tokens) to keep NumPy's inner loops long."""
        logits = self.weights["output"] @ hidden.T
        logits += self.weights["bias"][:, None]
        return _capped_exp(logits)

    def _gradients(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> Weights:
        """Backpropagate the cross-entropy loss summed over the targets selected by `loss_mask`."""
        embedded, queries, attention, attn_output, hidden = self._attend(inputs)
        d_logits = self._class_odds(hidden)
        d_logits *= loss_mask / d_logits.sum(axis=0)
        d_logits.reshape(-1)[_flat_class_indices(targets)] -= loss_mask
        d_hidden = d_logits.T @ self.weights["output"]

        d_attn_output = (d_hidden @ self.weights["value"].T).reshape(embedded.shape)
        d_scores = d_attn_output @ embedded.mT
        d_scores -= _row_sums(d_attn_output * attn_output.reshape(embedded.shape))[
            ..., None
        ]
        d_scores *= attention
        d_queries = (d_scores @ embedded).reshape(hidden.shape)
        d_embedded = attention.mT @ d_attn_output + d_scores.mT @ queries
        d_embedded += (d_hidden + d_queries @ self.weights["query_key"].T).reshape(
            embedded.shape
        )

        d_features = d_embedded.reshape(hidden.shape).T
        d_tokens = [
            np.bincount(inputs.reshape(-1), d_feature, self.shape.embeddings)
            for d_feature in d_features
        ]
        return {
            "tokens": np.stack(d_tokens, axis=1, dtype=hidden.dtype),
            "positions": d_embedded.sum(axis=0),
            "query_key": embedded.reshape(hidden.shape).T @ d_queries,
            "value": attn_output.T @ d_hidden,
            "output": d_logits @ hidden,
            "bias": d_logits.sum(axis=1),
        }


class RmsProp:
    """RMSProp optimizer that updates weights in place, dividing each gradient by its running RMS."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._squares = {name: np.ones_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        ema_weight = max(1 / self._steps, 0.01)
        for name, gradient in gradients.items():
            mean_square = self._squares[name]
            # Adding 1 damps updates for rare tokens, whose gradients are mostly noise.
            mean_square += ema_weight * (gradient * gradient + 1 - mean_square)
            self._weights[name] -= self._rate * gradient / np.sqrt(mean_square)


def assign_embedding_rows(token_counts: np.ndarray, shape: ModelShape) -> np.ndarray:
    """Map token IDs to embedding rows. Frequent tokens get dedicated rows; the rest share the table's second half."""
    ranks = np.argsort(np.argsort(-token_counts, kind="stable"))
    num_dedicated = shape.embeddings // 2
    return np.where(ranks < num_dedicated, ranks, num_dedicated + ranks % num_dedicated)


def count_bigrams(
    ids: np.ndarray,
    offsets: np.ndarray,
    start_id: int,
    rows: np.ndarray,
    shape: ModelShape,
) -> np.ndarray:
    """Return a flattened square matrix of bigram counts, indexed by (current, previous) embedding row."""
    flat_indices = (
        rows[ids] * shape.embeddings + rows[_previous_token_ids(ids, offsets, start_id)]
    )
    return np.bincount(flat_indices, minlength=shape.embeddings**2)


def context_windows(
    offsets: np.ndarray, context: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices and target mask of each window. Each token is scored in exactly one window."""
    overlap = context - stride
    counts = np.maximum(-((overlap - np.diff(offsets)) // stride), 1)
    window_indices = ranges(np.zeros_like(counts), counts)[:, None]
    starts = np.repeat(offsets[:-1], counts)[:, None]
    ends = np.repeat(offsets[1:], counts)[:, None]
    token_indices = starts + window_indices * stride + np.arange(context)
    target_mask = (token_indices < ends) & (
        (window_indices == 0) | (np.arange(context) >= overlap)
    )
    return np.minimum(token_indices, ends - 1), target_mask


def _previous_token_ids(
    ids: np.ndarray, offsets: np.ndarray, start_id: int
) -> np.ndarray:
    previous_ids = np.roll(ids, 1)
    previous_ids[offsets[:-1]] = start_id
    return previous_ids


def _reassign_classes(classes: np.ndarray, bigram_counts: np.ndarray) -> np.ndarray:
    """Iteratively reassign each embedding row to the class that maximizes the likelihood of its predecessor counts."""
    for _ in range(_CLUSTERING_PASSES):
        class_counts = (
            classes == np.arange(classes.max() + 1)[:, None]
        ) @ bigram_counts + _BIGRAM_SMOOTHING
        classes = (
            bigram_counts
            @ np.log(class_counts / class_counts.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
    return classes


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    """Return the index of each token's class in a flattened (classes, tokens) matrix."""
    return classes * len(classes) + np.arange(len(classes))


def _capped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_CAP, _LOGIT_CAP, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis via a dot product with ones, which is several times faster than `sum` for short rows."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        values.shape[:-1]
    )
