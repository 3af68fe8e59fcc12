"""NumPy forward and backward passes for a small causal self-attention model over subword ids.

One attention head with a learned relative position bias feeds one ReLU layer. With a single head, the
key and value projections can be absorbed into adjacent matrices, so the embeddings serve as both. A
hierarchical softmax (Morin and Bengio, 2005) predicts the next token's class, and corpus counts give
the token's probability within that class, so the cost per token is independent of vocabulary size.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.buffers import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

# Clip logits to this magnitude so that exponentials do not overflow float32.
_LOGIT_LIMIT = 30
_SMOOTHING = 0.5
_TOKENS_PER_CHUNK = 1 << 15
_WINDOWS_IN_CACHE = 256


@dataclass(frozen=True)
class ModelShape:
    width: int = 16
    hidden: int = 16
    # A window reads ``window`` tokens and scores the last ``stride``; the rest is overlap.
    window: int = 16
    stride: int = 12
    # There are 2 ** depth classes. The most frequent tokens each get their own class.
    depth: int = 8

    def __post_init__(self):
        if not (
            1 <= self.stride <= self.window
            and min(self.width, self.hidden - 1, self.depth) >= 1
        ):
            raise ValueError(
                "Sizes must be positive, hidden at least 2, and the stride within the window"
            )

    def parts(self, weights: np.ndarray) -> "Parts":
        """Split a flat weight vector into per-parameter views. The embeddings use the remainder."""
        shapes = self.fixed_parts()
        segments = np.split(weights, np.cumsum([np.prod(shape) for shape in shapes]))
        return Parts(
            *(
                segment.reshape(shape)
                for segment, shape in zip(segments, [*shapes, (-1, self.width)])
            )
        )

    def fixed_parts(self) -> list[tuple[int, ...]]:
        projection = (self.width, self.hidden)
        return [
            (self.width, self.width),
            (self.window,),
            projection,
            projection,
            (1 << self.depth, self.hidden),
        ]


class Parts(NamedTuple):
    query: np.ndarray
    distance_bias: np.ndarray
    from_token: np.ndarray
    from_context: np.ndarray
    decisions: np.ndarray
    embeddings: np.ndarray


@dataclass(frozen=True, eq=False)
class AttentionModel:
    """Model weights and token lookup tables. Each table ends with a padding entry, which is never scored."""

    shape: ModelShape
    embedding_rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, shape: ModelShape, seed: int
    ) -> "AttentionModel":
        """Initialize an untrained model that predicts the smoothed unigram distribution."""
        class_count = 1 << shape.depth
        mass = counts + _SMOOTHING
        classes = _assign_frequency_classes(mass, class_count)
        class_mass = np.bincount(classes, mass, class_count)
        # Embedding row 0 is for padding; row 1 is shared by all tokens unseen in training.
        rows = np.append(np.where(counts > 0, np.cumsum(counts > 0) + 1, 1), 0)
        size = sum(map(np.prod, shape.fixed_parts())) + (rows.max() + 1) * shape.width
        weights = (
            np.random.default_rng(seed)
            .normal(0, shape.width**-0.5, size)
            .astype(np.float32)
        )

        params = shape.parts(weights)
        params.distance_bias[:] = -np.abs(np.arange(shape.window) - 1) / 2
        params.decisions[:] = 0
        for level in range(shape.depth):
            child_mass = class_mass.reshape(1 << level, 2, -1).sum(axis=2) + 1e-12
            params.decisions[1 << level : 2 << level, -1] = np.log(
                child_mass[:, 1] / child_mass[:, 0]
            )
        return cls(
            shape,
            rows.astype(np.min_scalar_type(rows.max())),
            np.append(classes, class_count).astype(np.min_scalar_type(class_count)),
            np.append(np.log(mass / class_mass[classes]), 0),
            weights,
        )

    def windows(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows, each with an extra token as its last target, and their text indices.

        Every token is a target exactly once, and padding prevents attention across text boundaries.
        """
        stride = self.shape.stride
        left_pad = self.shape.window - self.shape.stride + 1
        window_counts = -(-(texts.lengths + left_pad) // stride)
        starts = lengths_to_offsets(window_counts) * stride + left_pad
        pad_id = len(self.classes) - 1
        stream = np.full(starts[-1], pad_id, np.min_scalar_type(pad_id))
        stream[concat_ranges(starts[:-1], texts.lengths)] = texts.values
        windows = sliding_window_view(stream, self.shape.window + 1)[::stride]
        return windows, np.repeat(np.arange(len(window_counts)), window_counts)

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the natural log probability of each text."""
        windows, text_idx = self.windows(texts)
        batch_size = max(1, _TOKENS_PER_CHUNK // self.shape.stride)
        batches = (
            windows[start : start + batch_size]
            for start in range(0, len(windows), batch_size)
        )
        log_probs = [
            ForwardPass(self, batch, learning=False).log_probabilities()
            for batch in batches
        ]
        return np.bincount(text_idx, np.concatenate(log_probs))


def _assign_frequency_classes(mass: np.ndarray, count: int) -> np.ndarray:
    """Bin tokens by descending frequency, giving each class an equal share of the remaining mass."""
    order = np.argsort(-mass, kind="stable")
    cumulative = np.append(0, np.cumsum(mass[order]))
    classes, start = np.zeros(len(mass), np.int64), 0
    for class_id in range(count):
        classes[order[start:]] = class_id
        target_mass = (cumulative[-1] - cumulative[start]) / (count - class_id)
        start = min(
            max(
                start + 1,
                np.searchsorted(cumulative, cumulative[start] + target_mass) - 1,
            ),
            len(mass),
        )
    return classes


class _Attention:
    """Embedding, attention and projection layers for a block of windows that fits in the CPU cache."""

    def __init__(
        self, params: Parts, rows: np.ndarray, mask: np.ndarray, hidden: np.ndarray
    ):
        """Write the hidden layer's pre-activations into ``hidden``, indexed by window and scored position."""
        self.parts = params
        stride, width = len(mask), len(params.query)
        self.inputs = params.embeddings.take(rows, axis=0)
        self.keys = self.inputs.transpose(0, 2, 1).copy()
        self.current = self.inputs[:, -stride:].reshape(-1, width)
        self.queries = (self.current @ params.query).reshape(len(rows), stride, width)
        self.weights = _exp_in_place(self.queries @ self.keys)
        self.weights *= mask
        self.weights /= _expanded_row_sums(self.weights)
        self.context = (self.weights @ self.inputs).reshape(-1, width)
        token_projection = self.current @ params.from_token
        np.add(
            token_projection,
            self.context @ params.from_context,
            out=hidden.reshape(token_projection.shape),
        )

    def backward(
        self, d_hidden: np.ndarray, grads: Parts, d_inputs: np.ndarray
    ) -> np.ndarray:
        """Accumulate weight gradients in ``grads``, fill ``d_inputs``, and return the log-mask gradient."""
        params, shape = self.parts, self.queries.shape
        d_context = (d_hidden @ params.from_context.T.copy()).reshape(shape)
        d_scores = d_context @ self.keys
        d_scores -= _expanded_row_sums(d_scores * self.weights)
        d_scores *= self.weights
        d_queries = (d_scores @ self.inputs).reshape(self.current.shape)
        grads.from_token[:] += self.current.T @ d_hidden
        grads.from_context[:] += self.context.T @ d_hidden
        grads.query[:] += self.current.T @ d_queries

        np.matmul(self.weights.transpose(0, 2, 1), d_context, out=d_inputs)
        d_inputs += d_scores.transpose(0, 2, 1) @ self.queries
        d_current = d_hidden @ params.from_token.T.copy()
        d_current += d_queries @ params.query.T.copy()
        d_inputs[:, -shape[1] :] += d_current.reshape(shape)
        return d_scores.sum(axis=0)


class ForwardPass:
    """Forward pass over a batch of windows. Caches activations for backpropagation if ``learning`` is set."""

    def __init__(
        self, model: AttentionModel, windows: np.ndarray, learning: bool = True
    ):
        self.model = model
        shape = model.shape
        params = shape.parts(model.weights)
        self.rows = model.embedding_rows.take(windows[:, :-1])
        self.targets = windows[:, -shape.stride :].ravel()

        # The causal mask zeroes future positions and applies the relative position bias to the rest.
        self.distances = np.arange(shape.window)[-shape.stride :, None] - np.arange(
            shape.window
        )
        mask = np.where(
            self.distances >= 0, np.exp(params.distance_bias)[self.distances], 0
        )
        hidden = np.empty(
            (len(windows), shape.stride, shape.hidden), model.weights.dtype
        )
        self.blocks = []
        for start in range(0, len(windows), _WINDOWS_IN_CACHE):
            block = slice(start, start + _WINDOWS_IN_CACHE)
            self.blocks.append(
                (block, _Attention(params, self.rows[block], mask, hidden[block]))
            )
            if not learning:
                self.blocks.clear()
        hidden = np.maximum(hidden, 0, out=hidden).reshape(-1, shape.hidden)
        hidden[:, -1] = 1

        # Sort by class so that tokens with the same tree path share one matrix multiplication.
        classes = model.classes.take(self.targets)
        self.order = np.argsort(classes, kind="stable")
        self.hidden = hidden.take(self.order, axis=0)
        offsets = lengths_to_offsets(
            np.bincount(classes, minlength=1 << shape.depth)[: 1 << shape.depth]
        ).tolist()
        self.groups = [
            (class_id, slice(*span))
            for class_id, span in enumerate(zip(offsets, offsets[1:]))
            if span[0] < span[1]
        ]
        self.scored = offsets[-1]
        path_nodes = (
            np.arange(1 << shape.depth, 2 << shape.depth)[:, None]
        ) >> np.arange(shape.depth)
        self.nodes = path_nodes >> 1
        self.signs = (1 - 2 * (path_nodes & 1)).astype(hidden.dtype)[..., None]
        self.ways = params.decisions[self.nodes] * self.signs
        # Odds against each branch on the path to the target class.
        self.odds = np.empty((self.scored, shape.depth), hidden.dtype)
        path_weights = list(self.ways.transpose(0, 2, 1))
        for class_id, group in self.groups:
            self.hidden[group].dot(path_weights[class_id], out=self.odds[group])
        _exp_in_place(self.odds)

    def log_probabilities(self) -> np.ndarray:
        """Return the sum of the target log probabilities for each window."""
        log_probs = self.model.log_shares.take(self.targets)
        losses = np.zeros(len(log_probs), self.odds.dtype)
        losses[self.order[: self.scored]] = _row_sums(np.log(self.odds + 1))
        log_probs -= losses
        return _row_sums(log_probs.reshape(len(self.rows), -1))

    def gradient(self) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood, in the same layout as the weights."""
        shape = self.model.shape
        gradient = np.zeros_like(self.model.weights)
        grads = shape.parts(gradient)

        d_logits = self.odds + 1
        np.divide(self.odds, d_logits, out=d_logits)
        d_sorted, d_path_weights = np.zeros_like(self.hidden), np.zeros_like(self.ways)
        for class_id, group in self.groups:
            d_group_logits = d_logits[group]
            d_group_logits.dot(self.ways[class_id], out=d_sorted[group])
            d_group_logits.T.dot(self.hidden[group], out=d_path_weights[class_id])
        _scatter_add_rows(grads.decisions, self.nodes, d_path_weights * self.signs)
        d_sorted *= self.hidden > 0
        d_sorted[:, -1] = 0
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        inverse_order = inverse_order.reshape(-1, shape.stride)

        d_inputs = np.empty((*self.rows.shape, shape.width), gradient.dtype)
        d_mask = sum(
            attention.backward(
                d_sorted.take(inverse_order[block].ravel(), axis=0),
                grads,
                d_inputs[block],
            )
            for block, attention in self.blocks
        )
        unmasked = self.distances >= 0
        grads.distance_bias[:] = np.bincount(
            self.distances[unmasked], d_mask[unmasked], shape.window
        )
        _scatter_add_rows(grads.embeddings, self.rows, d_inputs)
        return gradient


def _exp_in_place(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(initial=0), -logits.min(initial=0)) > _LOGIT_LIMIT:
        np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp(logits, out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis using a matrix product, which is several times faster than ``sum``."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        values.shape[:-1]
    )


def _expanded_row_sums(values: np.ndarray) -> np.ndarray:
    """Return row sums expanded to the input shape, which is faster than broadcasting along a short axis."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones((size, size), values.dtype)).reshape(
        values.shape
    )


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    order = np.argsort(rows.ravel(), kind="stable")
    rows = rows.ravel()[order]
    starts = find_run_starts(rows)
    table[rows[starts]] += np.add.reduceat(
        values.reshape(len(rows), -1).take(order, axis=0), starts
    )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a flat weight vector in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.weights -= step_size * self.mean / (np.sqrt(self.square) + 1e-2)
