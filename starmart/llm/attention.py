"""A small causal self-attention language model over subword ids, with backpropagation, in NumPy.

One attention layer with a learned relative position bias and one hidden layer feed a hierarchical softmax over the
full vocabulary. Each text is split into blocks of ``STRIDE`` tokens. Each block is scored in a window that also
includes the previous block, so windows overlap by half and every token is scored exactly once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

EMBEDDING_DIM = 16
STRIDE = 16
WINDOW_SIZE = 2 * STRIDE
BRANCHING_FACTOR = 32
BATCH_BLOCKS = 512

# The small dense matrices shared by all tokens use lower learning rates than the sparsely updated rows.
LEARNING_RATES = {
    "embedding": 0.3,
    "projections": 0.03,
    "distance_bias": 0.3,
    "hidden": 0.08,
    "output": 0.3,
}

# Logits are in base 2, since exp2 is the cheapest exponential. The bounds guard against underflow and overflow.
BITS_PER_NAT = math.log2(math.e)
LEAST_ODDS, MOST_ODDS = 1e-20, 1e15

# BLAS multiplies matrices of up to this many rows without copying; larger ones are copied first.
PRODUCT_ROWS = 1024

# Query position (in a window's last block) minus key position; negative values are future tokens.
RELATIVE_POSITIONS = STRIDE + np.arange(STRIDE)[:, None] - np.arange(WINDOW_SIZE)
CAUSAL_MASK = (RELATIVE_POSITIONS >= 0).astype(np.float32)


class TokenBlocks(NamedTuple):
    """A batch of consecutive token blocks. ``inputs`` starts one block early, as context for the first window."""

    inputs: np.ndarray
    opens_text: np.ndarray
    places: np.ndarray
    targets: np.ndarray


class SoftmaxTree:
    """A Huffman tree for hierarchical softmax, with ``BRANCHING_FACTOR`` children per node.

    A token's probability is the product of the branch probabilities on its path. Frequent tokens are near the root,
    so a token needs two or three small softmaxes instead of one over the full vocabulary. The tree is canonical:
    every node covers one range of frequency ``ranks``, and deeper tokens rank later.
    """

    def __init__(self, counts: np.ndarray):
        self.n_tokens = len(counts)
        self.n_nodes = max(1, math.ceil((self.n_tokens - 1) / (BRANCHING_FACTOR - 1)))
        ids_by_frequency = np.argsort(-counts, kind="stable")
        self.ranks = np.argsort(ids_by_frequency).astype(
            np.min_scalar_type(self.n_tokens)
        )
        # Additive smoothing gives unseen tokens a small probability; padding leaves get a negligible one.
        n_padding = self.n_nodes * (BRANCHING_FACTOR - 1) + 1 - self.n_tokens
        leaf_weights = np.pad(
            counts[ids_by_frequency] + 0.01, (0, n_padding), constant_values=1e-12
        )

        # Branches are numbered in level order, with leaves before internal nodes within each level.
        leaf_counts = np.bincount(_huffman_depths(leaf_weights))[1:]
        level_offsets = [0, 1]
        for n_leaves in leaf_counts:
            level_offsets.append(
                level_offsets[-1]
                + (level_offsets[-1] - level_offsets[-2]) * BRANCHING_FACTOR
                - n_leaves
            )
        self._levels = []
        local_ids = np.empty(0, np.int64)
        branch_weights = np.zeros(self.n_nodes * BRANCHING_FACTOR)
        for level in reversed(range(len(leaf_counts))):
            local_ids = np.concatenate(
                [
                    np.arange(leaf_counts[level]),
                    leaf_counts[level] + local_ids // BRANCHING_FACTOR,
                ]
            )
            first_rank = len(leaf_weights) - len(local_ids)
            branch_ids = level_offsets[level] * BRANCHING_FACTOR + local_ids
            self._levels.insert(
                0, (first_rank, np.pad(branch_ids, (first_rank, 0)).astype(np.int32))
            )
            np.add.at(branch_weights, branch_ids, leaf_weights[first_rank:])
        weights_by_node = branch_weights.reshape(-1, BRANCHING_FACTOR)
        self.log_priors = np.log(
            weights_by_node / weights_by_node.sum(axis=1, keepdims=True)
        ).astype(np.float32)

    def choices(
        self, ranks: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(start, nodes, branches)`` for each tree level, given ``ranks`` in ascending order.

        ``ranks[start:]`` are the tokens that reach the level; ``nodes`` and ``branches`` give their path through it.
        """
        for first_rank, branch_ids in self._levels:
            if first_rank <= ranks.item(-1):
                start = ranks.searchsorted(ranks.dtype.type(first_rank))
                selected = branch_ids.take(ranks[start:])
                yield start, (
                    nodes := selected // BRANCHING_FACTOR
                ), selected - nodes * BRANCHING_FACTOR


def _huffman_depths(leaf_weights: np.ndarray) -> np.ndarray:
    """Compute the depth of each leaf by repeatedly merging the ``BRANCHING_FACTOR`` lowest-weight nodes."""
    heap = sorted(zip(leaf_weights.tolist(), range(len(leaf_weights)), strict=True))
    internal_nodes = []
    while len(heap) > 1:
        weights, children = zip(
            *(heapq.heappop(heap) for _ in range(BRANCHING_FACTOR)), strict=True
        )
        heapq.heappush(heap, (sum(weights), len(leaf_weights) + len(internal_nodes)))
        internal_nodes.append(list(children))
    depths = np.zeros(len(leaf_weights) + len(internal_nodes), np.int64)
    for node in reversed(range(len(internal_nodes))):
        depths[internal_nodes[node]] = depths[len(leaf_weights) + node] + 1
    return depths[: len(leaf_weights)]


class AttentionPass:
    """Forward and backward pass of one batch through masked attention and the hidden layer. The output is ``hidden``.

    With one head, the key and value projections can be folded into the weight matrices instead of applied per token.
    """

    def __init__(self, weights: dict[str, np.ndarray], blocks: TokenBlocks):
        (w_query, w_key, w_value), (w_token, w_attn_out) = (
            weights["projections"],
            weights["hidden"],
        )
        self._weights = weights
        self._inputs = blocks.inputs
        self._matching = w_query @ w_key.T
        self._from_context = w_value @ w_attn_out
        embedded = weights["embedding"].take(blocks.inputs, axis=0)
        self._current = embedded[STRIDE:]
        self._windows = _windows(embedded)
        self._turned_windows = _windows(np.asfortranarray(embedded)).swapaxes(1, 2)
        self._queries = _blocked_matmul(
            self._current, self._matching * BITS_PER_NAT
        ).reshape(-1, STRIDE, EMBEDDING_DIM)

        self._attention = _exp2_in_place(self._queries @ self._turned_windows)
        self._attention *= (
            np.exp(weights["distance_bias"][RELATIVE_POSITIONS, 0]) * CAUSAL_MASK
        )
        self._attention[blocks.opens_text, :, :STRIDE] = 0
        self._scale = (1 / _safe_row_sums(self._attention.reshape(-1, WINDOW_SIZE)))[
            :, None
        ]
        self._context = (self._attention @ self._windows).reshape(-1, EMBEDDING_DIM)
        self._context *= self._scale

        self.hidden = _blocked_matmul(self._current, w_token)
        self.hidden += _blocked_matmul(self._context, self._from_context)
        np.tanh(self.hidden, out=self.hidden)
        # Fix unit 0 at 1, so that the first row of each node's weights acts as its bias.
        self.hidden[:, 0] = 1

    def gradients(self, d_hidden: np.ndarray) -> dict[str, tuple]:
        """Return row indices and gradients for each weight before the softmax. Overwrites the forward pass's arrays."""
        (w_query, w_key, w_value), (w_token, w_attn_out) = (
            self._weights["projections"],
            self._weights["hidden"],
        )
        d_hidden *= np.subtract(
            1, np.square(self.hidden, out=self.hidden), out=self.hidden
        )
        d_w_token = _sum_outer_products(self._current, d_hidden)
        d_w_context = _sum_outer_products(self._context, d_hidden)
        d_embedded = np.empty((len(self._inputs), EMBEDDING_DIM), d_hidden.dtype)
        d_embedded[:STRIDE] = 0
        _blocked_matmul(d_hidden, w_token.T, out=d_embedded[STRIDE:])

        d_hidden *= self._scale
        d_context = _blocked_matmul(d_hidden, self._from_context.T, out=self.hidden)
        d_context_blocks = d_context.reshape(-1, STRIDE, EMBEDDING_DIM)
        d_windows = self._attention.swapaxes(1, 2) @ d_context_blocks
        d_context /= BITS_PER_NAT
        d_logits = d_context_blocks @ self._turned_windows
        d_logits -= _row_sums(
            np.multiply(d_context, self._context, out=d_context)
        ).reshape(-1, STRIDE, 1)
        d_logits *= self._attention
        d_bias = (
            _row_sums(d_logits.reshape(-1, RELATIVE_POSITIONS.size).T) * BITS_PER_NAT
        )
        d_queries = np.matmul(d_logits, self._windows, out=d_context_blocks).reshape(
            -1, EMBEDDING_DIM
        )
        d_w_qk = _sum_outer_products(self._current, d_queries) * BITS_PER_NAT

        d_embedded[STRIDE:] += _blocked_matmul(
            d_queries, self._matching.T * BITS_PER_NAT, out=d_hidden
        )
        d_windows += np.matmul(
            d_logits.swapaxes(1, 2),
            self._queries,
            out=self._attention.reshape(d_windows.shape),
        )
        d_blocks = d_embedded.reshape(-1, STRIDE, EMBEDDING_DIM)
        d_blocks[:-1] += d_windows[:, :STRIDE]
        d_blocks[1:] += d_windows[:, STRIDE:]
        d_projections = [d_w_qk @ w_key, d_w_qk.T @ w_query, d_w_context @ w_attn_out.T]
        return {
            "embedding": _sum_by_key(self._inputs, d_embedded),
            "projections": (..., np.stack(d_projections)),
            "distance_bias": (
                ...,
                np.bincount(RELATIVE_POSITIONS.clip(0).ravel(), d_bias)[:, None],
            ),
            "hidden": (..., np.stack([d_w_token, w_value.T @ d_w_context])),
        }


class AttentionModel:
    """A language model over a tree's vocabulary, whose last id is both the BOS and the EOS token.

    All weights and their Adagrad accumulators are views of the flat ``state``, so that models can be averaged.
    Without a state, the model is initialized to the unigram distribution of the tree's counts.
    """

    def __init__(self, tree: SoftmaxTree, state: np.ndarray | None = None):
        shapes = {
            "embedding": (tree.n_tokens, EMBEDDING_DIM),
            "projections": (3, EMBEDDING_DIM, EMBEDDING_DIM),
            "distance_bias": (WINDOW_SIZE, 1),
            "hidden": (2, EMBEDDING_DIM, EMBEDDING_DIM),
            "output": (tree.n_nodes, EMBEDDING_DIM, BRANCHING_FACTOR),
        }
        sizes = np.array(
            [size for shape in shapes.values() for size in (math.prod(shape), shape[0])]
        )
        self.tree = tree
        self.state = np.zeros(sizes.sum(), np.float32) if state is None else state
        views = np.split(self.state, np.cumsum(sizes)[:-1])
        self.weights = {
            name: view.reshape(shapes[name])
            for name, view in zip(shapes, views[::2], strict=True)
        }
        self._squares = dict(zip(shapes, views[1::2], strict=True))
        if state is None:
            rng = np.random.default_rng(0)
            for name, std in (
                ("embedding", 0.3),
                ("projections", 0.15),
                ("hidden", 0.25),
            ):
                self.weights[name][:] = rng.normal(0, std, shapes[name])
            self.weights["distance_bias"][:, 0] = -1.5 * np.log1p(
                np.abs(np.arange(WINDOW_SIZE) - 1)
            )
            self.weights["output"][:, 0] = tree.log_priors

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token, including the EOS token after each text."""
        return np.concatenate(
            [self.evaluate(blocks)[0] for blocks in self.batches(ids, offsets)]
        )

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, including its EOS token."""
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        return np.add.reduceat(
            self.token_log_probabilities(ids, offsets), starts, dtype=np.float64
        ) / math.log(10)

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch with row-wise Adagrad, which keeps one step size per row of weights."""
        for blocks in self.batches(ids, offsets):
            for name, (rows, gradient) in self.evaluate(blocks, with_gradients=True)[
                1
            ].items():
                flat = gradient.reshape(len(gradient), -1)
                self._squares[name][rows] = sum_sq = (
                    self._squares[name][rows] + _row_sums(flat * flat) / flat.shape[1]
                )
                flat *= (LEARNING_RATES[name] / np.sqrt(sum_sq + 1))[:, None]
                self.weights[name][rows] -= gradient

    def batches(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[TokenBlocks]:
        """Yield batches of token blocks. Each text starts a new block, so its windows do not depend on other texts."""
        eos_id = self.tree.n_tokens - 1
        lengths = np.diff(offsets) + 1
        block_offsets = lengths_to_offsets(-(-lengths // STRIDE))
        positions = concat_ranges(block_offsets[:-1] * STRIDE, lengths)
        targets = np.insert(ids.astype(np.min_scalar_type(eos_id)), offsets[1:], eos_id)
        inputs = np.full((block_offsets[-1] + 1) * STRIDE + 1, eos_id, targets.dtype)
        inputs[STRIDE + 1 :][positions] = targets
        is_text_start = np.zeros(block_offsets[-1], bool)
        is_text_start[block_offsets[:-1]] = True
        for block in range(0, len(is_text_start), BATCH_BLOCKS):
            start_mask = is_text_start[block : block + BATCH_BLOCKS]
            start = block * STRIDE
            end = (block + len(start_mask)) * STRIDE
            span = slice(*np.searchsorted(positions, [start, end]))
            yield TokenBlocks(
                inputs[start : end + STRIDE],
                start_mask,
                positions[span] - start,
                targets[span],
            )

    @np.errstate(over="ignore", invalid="ignore")
    def evaluate(
        self, blocks: TokenBlocks, with_gradients: bool = False
    ) -> tuple[np.ndarray, dict[str, tuple]]:
        """Return the target log probabilities and, optionally, the row indices and loss gradient for each weight."""
        forward = AttentionPass(self.weights, blocks)
        ranks = self.tree.ranks.take(blocks.targets)
        order = np.argsort(ranks, kind="stable")
        positions = blocks.places.take(order)
        sorted_log_probs, d_output, d_states = self._predict(
            forward.hidden.take(positions, axis=0), ranks.take(order), with_gradients
        )
        inverse_order = np.full(len(forward.hidden), len(order))
        inverse_order[positions] = np.arange(len(order))
        log_probs = sorted_log_probs.take(inverse_order.take(blocks.places))
        if not with_gradients:
            return log_probs, {}
        return log_probs, forward.gradients(d_states.take(inverse_order, axis=0)) | {
            "output": d_output
        }

    def _predict(
        self, states: np.ndarray, ranks: np.ndarray, with_gradients: bool
    ) -> tuple:
        """Compute the hierarchical softmax. Targets are sorted by rank, so each node needs one matrix product."""
        log_probs = np.zeros(len(ranks), states.dtype)
        buffer = np.empty((len(ranks), BRANCHING_FACTOR), states.dtype)
        # The extra row stays zero and is used for the padding positions in a text's last block.
        d_states = np.zeros(
            (len(ranks) * with_gradients + 1, EMBEDDING_DIM), states.dtype
        )
        row_starts = np.arange(0, buffer.size, BRANCHING_FACTOR)
        all_visited = []
        d_output = []
        for start, nodes, branches in self.tree.choices(ranks):
            is_span_start = np.empty(len(nodes), bool)
            np.not_equal(nodes[1:], nodes[:-1], out=is_span_start[1:])
            is_span_start[::PRODUCT_ROWS] = True
            span_starts = is_span_start.nonzero()[0]
            spans = list(
                map(slice, span_starts.tolist(), [*span_starts[1:].tolist(), None])
            )
            scores, output = buffer[: len(nodes)], self.weights["output"].take(
                visited := nodes.take(span_starts), axis=0
            )
            node_states = list(map(states[start:].__getitem__, spans))
            node_scores = list(map(scores.__getitem__, spans))
            _batched_matmul(node_states, output * BITS_PER_NAT, node_scores)
            totals = _safe_row_sums(_exp2_in_place(scores))
            target_indices = row_starts[: len(nodes)] + branches
            probs = (scores.take(target_indices) + LEAST_ODDS) / totals
            log_probs[start:] += np.log(probs)
            if with_gradients:
                scores *= (1 / totals)[:, None]
                scores.ravel()[target_indices] = probs - 1
                d_level = np.empty((len(nodes), EMBEDDING_DIM), states.dtype)
                _batched_matmul(
                    node_scores,
                    output.swapaxes(1, 2).copy(),
                    map(d_level.__getitem__, spans),
                )
                _batched_matmul(
                    map(np.ndarray.transpose, node_states), node_scores, output
                )
                d_states[start:-1] += d_level
                all_visited.append(visited)
                d_output.append(output)
        if not with_gradients:
            return log_probs, None, None
        return (
            log_probs,
            _sum_by_sorted_key(np.concatenate(all_visited), np.concatenate(d_output)),
            d_states,
        )


def _windows(rows: np.ndarray) -> np.ndarray:
    """Return a sliding-window view of per-token rows, with one window for each block except the first."""
    shape = (len(rows) // STRIDE - 1, WINDOW_SIZE, EMBEDDING_DIM)
    return np.ndarray(
        shape, rows.dtype, rows, strides=(STRIDE * rows.strides[0], *rows.strides)
    )


def _exp2_in_place(logits: np.ndarray) -> np.ndarray:
    return np.exp2(logits, out=logits)


def _safe_row_sums(scores: np.ndarray) -> np.ndarray:
    """Return row sums plus an epsilon to avoid zeros. Only on overflow are ``scores`` clipped in place and resummed."""
    totals = _row_sums(scores)
    if not totals.max() <= MOST_ODDS:
        totals = _row_sums(
            np.nan_to_num(scores, copy=False).clip(max=MOST_ODDS, out=scores)
        )
    return totals + scores.shape[1] * LEAST_ODDS


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum each row using a matrix product, which is several times faster than ``sum`` for short rows."""
    return rows.dot(_ones(rows.shape[1]))


@cache
def _ones(length: int) -> np.ndarray:
    return np.ones(length, np.float32)


def _reshape_to_blocks(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, math.gcd(len(rows), PRODUCT_ROWS), rows.shape[1])


def _blocked_matmul(
    rows: np.ndarray, square_matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``rows @ square_matrix`` in blocks of at most ``PRODUCT_ROWS`` rows."""
    out = np.empty_like(rows) if out is None else out
    np.matmul(
        _reshape_to_blocks(rows),
        np.ascontiguousarray(square_matrix),
        out=_reshape_to_blocks(out),
    )
    return out


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` as a sum of per-block products."""
    return (_reshape_to_blocks(left).swapaxes(1, 2) @ _reshape_to_blocks(right)).sum(
        axis=0
    )


def _batched_matmul(
    lefts: Iterable[np.ndarray],
    rights: Iterable[np.ndarray],
    outs: Iterable[np.ndarray],
) -> None:
    for left, right, out in zip(lefts, rights, outs, strict=True):
        left.dot(right, out)


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of rows per key. A complex-number view adds two columns at a time."""
    order = np.argsort(keys, kind="stable")
    group_starts = run_offsets(sorted_keys := keys.take(order))[:-1]
    column_pairs = rows.take(order, axis=0).view(np.result_type(rows, 1j))
    return sorted_keys[group_starts].astype(np.intp), np.add.reduceat(
        column_pairs, group_starts
    ).view(rows.dtype)


def _sum_by_sorted_key(
    keys: np.ndarray, matrices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of matrices per key, for ascending keys with few duplicates."""
    is_duplicate = np.append(keys[:-1] == keys[1:], False)
    for index in is_duplicate.nonzero()[0].tolist():
        matrices[index + 1] += matrices[index]
    return keys[~is_duplicate], matrices[~is_duplicate]
