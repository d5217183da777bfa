"""A causal self-attention model in NumPy, with forward and backward passes.

The model is a single transformer block: embeddings, masked attention with a linear distance bias instead of positional
embeddings (ALiBi; Press et al., 2022), and a feed-forward layer. The next token is predicted by hierarchical softmax
over a Huffman tree, which gives normalised probabilities from a few dozen logits instead of one per vocabulary entry.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from giftloom.llm import buffers

BRANCHING_FACTOR = 8

# The batch size starts small and grows by 25% per batch, so even a small corpus yields many training steps.
FIRST_BATCH_TOKENS = 2**10
MAX_BATCH_TOKENS = 2**15

# Logits and distance biases are clipped to these bounds to prevent overflow and underflow when exponentiated.
MAX_LOGIT = 30
MAX_BIAS = 50

# Multiplying a float32 by e increases its bit pattern, read as an integer, by approximately this amount.
BITS_PER_NAT = 2**23 / math.log(2)
# The bit pattern of 1.0, adjusted downward to balance positive and negative approximation errors.
BITS_OF_ONE = (127 - 0.0437) * 2**23

ALL_ROWS = slice(None)


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters. Consecutive scoring windows of ``context`` tokens share ``overlap`` tokens.

    The defaults are small enough to train on every token of a corpus using commodity CPUs.
    """

    width: int = 8
    hidden: int = 16
    context: int = 16
    overlap: int = 4
    distance_penalty: float = 0.5


class Weights(NamedTuple):
    """Per-layer weight arrays. ``tree`` holds one matrix per node, with the bias in the last column.

    With a single attention head, the key projection is folded into ``query``.
    """

    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    expand: np.ndarray
    reduce: np.ndarray
    tree: np.ndarray


class Batch(NamedTuple):
    """Windows of token ids, plus each target's position in the flattened windows, token id and document index."""

    windows: np.ndarray
    places: np.ndarray
    targets: np.ndarray
    documents: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations cached for the backward pass. ``ids[slots]`` reconstructs the input windows."""

    ids: np.ndarray
    slots: np.ndarray
    inputs: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    norms: np.ndarray
    attended: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    outputs: np.ndarray


class _TreeDecisions(NamedTuple):
    """Branch decisions on each target's path. ``order`` sorts targets by leaf, so each node's targets are contiguous.

    ``states`` holds the output preceding each target, with its last element set to 1 for the bias. ``odds`` has one
    column of unnormalised probabilities per decision, and ``chosen`` holds the flat indices of the branches taken.
    ``spans`` maps each visited node to its rows in ``states`` and its columns in ``odds``.
    """

    order: np.ndarray
    states: np.ndarray
    odds: np.ndarray
    chosen: np.ndarray
    spans: dict[int, tuple[slice, slice]]


@dataclass(frozen=True)
class Model:
    """Language model. ``leaves`` maps token ids to left-to-right leaf indices; ``forks`` holds each node's split points."""

    shape: ModelConfig
    leaves: np.ndarray
    forks: np.ndarray
    weights: Weights

    @classmethod
    def from_counts(cls, counts: np.ndarray, config: ModelConfig, seed: int) -> "Model":
        """Create an untrained model that predicts the smoothed unigram distribution of ``counts``."""
        leaves, split_points, branch_probs = _build_huffman_tree(counts + 0.1)
        rng = np.random.default_rng(seed)
        width = config.width
        layer_shapes = [
            (width, width),
            (width, width),
            (width, config.hidden),
            (config.hidden, width),
        ]
        tree = np.zeros((len(branch_probs), BRANCHING_FACTOR, width))
        tree[:, :, -1] = _inverse_fast_exp(np.maximum(branch_probs, np.exp(-MAX_LOGIT)))
        projections = [
            rng.normal(0, 0.5 / np.sqrt(layer_shape[0]), layer_shape)
            for layer_shape in layer_shapes
        ]
        layers = rng.normal(0, 0.3, (len(counts), width)), *projections, tree
        return cls(
            config,
            leaves,
            split_points,
            Weights(*[layer.astype(np.float32) for layer in layers]),
        )

    def log_probabilities(self, batch: Batch) -> np.ndarray:
        """Return the natural log probability of each target given the preceding tokens in its window."""
        order, _, odds, chosen, spans = self._decide(
            self._forward(batch.windows), batch
        )
        branch_log_probs = np.log(odds.take(chosen) / odds.sum(axis=0))
        path_log_probs = np.zeros(len(order), odds.dtype)
        for rows, columns in spans.values():
            path_log_probs[rows] += branch_log_probs[columns]
        log_probs = np.empty(len(order))
        log_probs[order] = path_log_probs
        return log_probs

    def gradients(
        self, batch: Batch
    ) -> list[tuple[str, np.ndarray | slice, np.ndarray]]:
        """Return the gradients of the batch's negative log likelihood as (layer name, row indices, gradient) tuples."""
        weights = self.weights
        cache = self._forward(batch.windows)
        order, states, odds, chosen, spans = self._decide(cache, batch)
        odds *= 1 / odds.sum(axis=0)
        odds.ravel()[chosen] -= 1
        grad_state = np.zeros((len(states) + 1, states.shape[1]), states.dtype)
        nodes = np.array(list(spans))
        matrices = weights.tree.take(nodes, 0)
        grad_tree = np.empty_like(matrices)
        for matrix, grad_matrix, (rows, columns) in zip(
            matrices, grad_tree, spans.values()
        ):
            errors = odds[:, columns]
            grad_node_state = grad_state[rows]
            grad_node_state += errors.T @ matrix
            np.matmul(errors, states[rows], out=grad_matrix)
        grads = [("tree", nodes, grad_tree)]

        # Positions without a target map to the extra all-zero row.
        state_indices = np.full(len(cache.outputs), len(states))
        state_indices[batch.places.take(order)] = np.arange(len(states))
        grad_output = grad_state.take(state_indices, 0)
        grad_output[:, -1] = 0
        grad_hidden = grad_output @ weights.reduce.T
        grad_hidden *= cache.hidden > 0
        grad_residual = grad_hidden @ weights.expand.T
        grad_residual += grad_output
        grads += [
            ("reduce", ALL_ROWS, cache.hidden.T @ grad_output),
            ("expand", ALL_ROWS, cache.mixed.T @ grad_hidden),
        ]

        grad_weighted_sum = grad_residual.reshape(cache.values.shape) / cache.norms
        grad_logit = grad_weighted_sum @ cache.values.mT
        grad_logit -= _sum_last_axis(grad_weighted_sum * cache.attended)
        grad_logit *= cache.attention
        grad_query, grad_value, inputs = map(
            _flatten_to_2d,
            (
                grad_logit @ cache.inputs,
                cache.attention.mT @ grad_weighted_sum,
                cache.inputs,
            ),
        )
        grads += [
            ("query", ALL_ROWS, inputs.T @ grad_query),
            ("value", ALL_ROWS, inputs.T @ grad_value),
        ]

        grad_input = _flatten_to_2d(grad_logit.mT @ cache.queries)
        grad_input += (
            grad_query @ weights.query.T + grad_value @ weights.value.T + grad_residual
        )
        return [
            *grads,
            (
                "embedding",
                cache.ids,
                _segment_sum(cache.slots.ravel(), grad_input, len(cache.ids)),
            ),
        ]

    def _forward(self, windows: np.ndarray) -> _ForwardCache:
        weights = self.weights
        # Queries and values depend only on the token id, so project each distinct id once.
        unique_ids, inverse_indices = _unique_with_inverse(windows)
        embedded = weights.embedding.take(unique_ids, 0)
        projected = embedded, embedded @ weights.query, embedded @ weights.value
        inputs, queries, values = (
            table.take(inverse_indices, 0) for table in projected
        )
        distances = np.subtract.outer(
            *[np.arange(windows.shape[1], dtype=inputs.dtype)] * 2
        )
        attention = _masked_exp(
            queries @ inputs.mT,
            -self.shape.distance_penalty * distances,
            distances >= 0,
        )
        norms = _sum_last_axis(attention)
        attended = attention @ values
        attended /= norms
        residual = _flatten_to_2d(inputs + attended)
        hidden = residual @ weights.expand
        outputs = np.clip(hidden, 0, np.inf, out=hidden) @ weights.reduce
        outputs += residual
        return _ForwardCache(
            unique_ids,
            inverse_indices,
            inputs,
            queries,
            values,
            attention,
            norms,
            attended,
            residual,
            hidden,
            outputs,
        )

    def _decide(self, cache: _ForwardCache, batch: Batch) -> _TreeDecisions:
        leaves = self.leaves.take(batch.targets)
        order = np.argsort(leaves, kind="stable")
        states = cache.outputs.take(batch.places.take(order), 0)
        states[:, -1] = 1
        leaf_offsets = buffers.lengths_to_offsets(
            np.bincount(leaves, minlength=self.forks[-1, -1])
        )
        nodes = np.flatnonzero(
            leaf_offsets[self.forks[:, -1]] > leaf_offsets[self.forks[:, 0]]
        )
        branch_bounds = leaf_offsets[self.forks[nodes]]
        offsets = buffers.lengths_to_offsets(
            branch_bounds[:, -1] - branch_bounds[:, 0]
        ).tolist()
        slices = map(
            slice, branch_bounds[:, 0].tolist(), branch_bounds[:, -1].tolist()
        ), map(slice, offsets, offsets[1:])
        spans = dict(zip(nodes.tolist(), zip(*slices)))
        logits = np.empty((BRANCHING_FACTOR, offsets[-1]), states.dtype)
        for matrix, (rows, columns) in zip(
            self.weights.tree.take(nodes, 0), spans.values()
        ):
            np.matmul(matrix, states[rows].T, out=logits[:, columns])
        branch_offsets = np.repeat(
            np.tile(np.arange(BRANCHING_FACTOR) * offsets[-1], len(nodes)),
            np.diff(branch_bounds).ravel(),
        )
        return _TreeDecisions(
            order,
            states,
            _masked_exp(logits),
            branch_offsets + np.arange(offsets[-1]),
            spans,
        )


def iter_batches(
    token_ids: np.ndarray,
    offsets: np.ndarray,
    context_length: int,
    overlap: int,
    draw: np.random.Generator | None = None,
) -> Iterator[Batch]:
    """Yield batches of sliding windows over the documents delimited by ``offsets``.

    Every token except a document's first is a target exactly once. The first ``overlap`` positions of a window are
    context only, except in a document's first window. If given, the random generator ``draw`` shuffles the windows.
    """
    stride = context_length - overlap
    target_counts = np.diff(offsets) - 1
    window_counts = np.where(
        target_counts > 0, 1 + np.maximum(target_counts - overlap - 1, 0) // stride, 0
    )
    doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    window_indices = buffers.ranges(0, window_counts)
    order = (
        np.arange(len(doc_indices))
        if draw is None
        else draw.permutation(len(doc_indices))
    )
    window_starts = offsets[doc_indices] + window_indices * stride
    target_starts = np.where(window_indices > 0, overlap, 0)
    target_ends = np.minimum(
        target_counts[doc_indices] - window_indices * stride, context_length
    )
    # A document's last window may extend past its end; the causal mask hides those tokens from its targets.
    all_windows = sliding_window_view(
        np.pad(token_ids, (0, context_length + 1)), context_length + 1
    )
    batch_tokens = FIRST_BATCH_TOKENS
    while len(order):
        batch_indices, order = np.split(order, [max(1, batch_tokens // context_length)])
        windows = all_windows[window_starts[batch_indices]]
        target_lengths = target_ends[batch_indices] - target_starts[batch_indices]
        positions = buffers.ranges(
            context_length * np.arange(len(batch_indices))
            + target_starts[batch_indices],
            target_lengths,
        )
        yield Batch(
            windows[:, :-1].astype(np.intp),
            positions,
            windows[:, 1:].take(positions),
            doc_indices[batch_indices].repeat(target_lengths),
        )
        batch_tokens = min(batch_tokens * 5 // 4, MAX_BATCH_TOKENS)


def _flatten_to_2d(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1, array.shape[-1])


def _sum_last_axis(array: np.ndarray) -> np.ndarray:
    """Sum over the last axis. For short rows, a matrix-vector product is several times faster than a reduction."""
    return (_flatten_to_2d(array) @ np.ones(array.shape[-1], array.dtype)).reshape(
        *array.shape[:-1], 1
    )


def _masked_exp(
    logits: np.ndarray, bias: np.ndarray | float = 0.0, mask: np.ndarray | bool = True
) -> np.ndarray:
    """Return ``exp(logits + bias)`` where ``mask`` is true and 0 elsewhere. Modifies ``logits`` in place.

    For float32, the result's bit pattern is constructed directly (Schraudolph, 1999). This approximation is accurate
    to within 3% and several times faster. Callers always normalise the results, so probabilities still sum to 1.
    """
    np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits)
    bias = np.clip(bias, -MAX_BIAS, MAX_BIAS)
    if logits.dtype != np.float32:
        return np.exp(logits + bias) * mask
    logits *= np.float32(mask * BITS_PER_NAT)
    logits += np.float32(mask * (bias * BITS_PER_NAT + BITS_OF_ONE))
    return logits.astype(np.int32).view(np.float32)


def _inverse_fast_exp(probs: np.ndarray) -> np.ndarray:
    """Return the logits that the float32 approximation in ``_masked_exp`` maps to ``probs``."""
    return (probs.astype(np.float32).view(np.int32) - BITS_OF_ONE) / BITS_PER_NAT


def _unique_with_inverse(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``ids`` in ascending order and the inverse indices, without sorting."""
    lookup = np.bincount(ids.ravel())
    unique_ids = np.flatnonzero(lookup > 0)
    lookup[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, lookup.take(ids)


def _segment_sum(
    segment_ids: np.ndarray, rows: np.ndarray, num_segments: int
) -> np.ndarray:
    sums = np.zeros((rows.shape[1], num_segments), rows.dtype)
    for column_sums, column in zip(sums, rows.T):
        np.add.at(column_sums, segment_ids, column)
    return sums.T.copy()


def _build_huffman_tree(
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's leaf index, and each node's split points and branch probabilities (root node last)."""
    num_leaves = len(counts) + (1 - len(counts)) % (BRANCHING_FACTOR - 1)
    heap = sorted(
        zip(np.pad(counts, (0, num_leaves - len(counts))).tolist(), range(num_leaves))
    )
    branch_weights = []
    children = []
    subtree_sizes = [1] * num_leaves
    while len(heap) > 1:
        weights, child_ids = zip(
            *[heapq.heappop(heap) for _ in range(BRANCHING_FACTOR)]
        )
        heapq.heappush(heap, (sum(weights), len(subtree_sizes)))
        branch_weights.append(weights)
        children.append(child_ids)
        subtree_sizes.append(sum(subtree_sizes[child_id] for child_id in child_ids))

    split_points = np.pad(
        np.take(subtree_sizes, children).cumsum(axis=1), ((0, 0), (1, 0))
    )
    leftmost_leaves = np.zeros(len(subtree_sizes), np.min_scalar_type(num_leaves))
    for node in reversed(range(len(children))):
        split_points[node] += leftmost_leaves[num_leaves + node]
        leftmost_leaves.put(children[node], split_points[node, :-1].tolist())
    return (
        leftmost_leaves[: len(counts)],
        split_points,
        branch_weights / np.sum(branch_weights, axis=1, keepdims=True),
    )
