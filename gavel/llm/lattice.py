"""A unigram model over an existing subword vocabulary, marginalized over all segmentations of a word (Kudo, 2018).

A word's lattice has a node at each byte boundary, and an edge wherever a piece matches the bytes between two nodes.
Every single byte is a piece, so every word has a path. Computation is vectorized across a batch of words, in log space.
A very long word would stall its batch, so its edges are processed sequentially instead, with the same result.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from math import exp, log1p

import numpy as np
import pandas as pd
import pyarrow as pa

from gavel.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    utf8_bytes,
    wrap_strings,
)

IN_STEP_BYTES = 512
EDGE_SLICE_BYTES = 16 * 1024

_SLICE_BYTES = 256 * 1024


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces stored in a trie. ``steps[i]`` encodes the transition into node i + 1 as ``256 * parent + byte``.

    ``log_probabilities`` holds each node's natural log probability, or -inf where no piece ends. The root, node 0,
    represents the end-of-text token.
    """

    steps: pd.Index
    log_probabilities: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "PieceModel":
        """Build a model by normalizing ``weights``. Missing single bytes and end-of-text get the minimum weight."""
        nodes, transitions = {b"": 0}, []
        weights = dict.fromkeys(
            [b"", *(bytes([byte]) for byte in range(256))], min(weights.values())
        ) | dict(weights)
        for piece in weights:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    nodes[piece[:length]] = len(nodes)
                    transitions.append(
                        256 * nodes[piece[: length - 1]] + piece[length - 1]
                    )
        node_weights = np.zeros(len(nodes))
        node_weights[[nodes[piece] for piece in weights]] = list(weights.values())
        return cls(pd.Index(transitions), _log_normalize(node_weights))

    @property
    def log_end(self) -> float:
        """Log probability of the end-of-text token."""
        return float(self.log_probabilities[0])

    def reestimated(self, uses: np.ndarray, prior_count: float) -> "PieceModel":
        """Re-estimate from the counts in ``uses`` (M-step), adding ``prior_count`` pseudocounts from this model."""
        return replace(
            self,
            log_probabilities=_log_normalize(
                uses + prior_count * np.exp(self.log_probabilities)
            ),
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood, including its leading space, marginalized over all segmentations."""
        scores = np.zeros(len(words))
        encoded = utf8_bytes(wrap_strings(words, " ", ""))
        for word_indices, data, offsets in _iter_short_word_batches(*encoded):
            scores[word_indices] = _forward_pass(
                self._edge_weights(self._lattice(data, offsets)), offsets
            )[offsets[1:] - 1]
        for word_idx, data in _iter_long_words(*encoded):
            scores[word_idx] = self._forward_alone(data)[-1]
        return scores

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward over ``words``, weighted by their ``counts``."""
        expected_counts = np.zeros(len(self.log_probabilities))
        encoded = utf8_bytes(wrap_strings(words, " ", ""))
        for word_idx, data in _iter_long_words(*encoded):
            for pieces, posteriors in self._edge_shares(data):
                np.add.at(expected_counts, pieces, counts[word_idx] * posteriors)
        for word_indices, data, offsets in _iter_short_word_batches(*encoded):
            lattice = self._lattice(data, offsets)
            weights = self._edge_weights(lattice)
            forward = _forward_pass(weights, offsets)
            outgoing_weights = np.stack(
                [np.roll(row, -length) for length, row in enumerate(weights, 1)]
            )
            backward = _forward_pass(
                outgoing_weights[:, ::-1], offsets[-1] - offsets[::-1]
            )[::-1]
            scaled_backward = (
                backward
                + (np.log(counts[word_indices]) - forward[offsets[1:] - 1])[
                    offsets_to_row_indices(offsets)
                ]
            )
            row, end = np.nonzero(weights > -np.inf)
            np.add.at(
                expected_counts,
                lattice[row, end],
                np.exp(
                    forward[end - row - 1] + weights[row, end] + scaled_backward[end]
                ),
            )
        return expected_counts

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a matrix whose row n - 1 holds the trie node of the n bytes before each lattice node, or 0 if none."""
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        positions = np.flatnonzero(~is_last)
        nodes = np.zeros(len(positions), np.int64)
        rows = []
        while len(positions):
            nodes = self.steps.get_indexer(256 * nodes + data[positions]) + 1
            positions = positions + 1
            rows.append(np.zeros(len(data), np.int32))
            rows[-1][positions] = nodes
            is_active = (nodes > 0) & ~is_last[positions]
            positions = positions[is_active]
            nodes = nodes[is_active]
        return np.stack(rows)

    def _edge_weights(self, trie_nodes: np.ndarray) -> np.ndarray:
        weights = self.log_probabilities[trie_nodes]
        weights[trie_nodes == 0] = -np.inf
        return weights

    def _edges(self, word: np.ndarray, slice_start: int) -> np.ndarray:
        """Return the starts, ends and pieces of edges starting in the slice at ``slice_start``, sorted by start."""
        starts = np.arange(slice_start, min(slice_start + EDGE_SLICE_BYTES, len(word)))
        ends = starts
        nodes = np.zeros(len(starts), np.int64)
        edge_batches = []
        while len(starts):
            nodes = self.steps.get_indexer(256 * nodes + word[ends]) + 1
            ends = ends + 1
            edge_batches.append(
                np.stack([starts, ends, nodes])[:, self._edge_weights(nodes) > -np.inf]
            )
            is_active = (nodes > 0) & (ends < len(word))
            starts = starts[is_active]
            ends = ends[is_active]
            nodes = nodes[is_active]
        edges = np.hstack(edge_batches)
        return edges[:, np.argsort(edges[0], kind="stable")]

    def _forward_alone(self, word: np.ndarray) -> np.ndarray:
        """Compute the :func:`_forward_pass` result for one word, holding one lattice slice in memory at a time."""
        forward = np.append(0, np.full(len(word), -np.inf))
        for slice_start in range(0, len(word), EDGE_SLICE_BYTES):
            starts, ends, pieces = self._edges(word, slice_start)
            _accumulate_path_weights(
                forward, starts, ends, self.log_probabilities[pieces]
            )
        return forward

    def _edge_shares(self, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece and posterior probability of each edge in one word's lattice, one slice at a time."""
        forward = self._forward_alone(word)
        backward = np.append(np.full(len(word), -np.inf), 0)
        for slice_start in reversed(range(0, len(word), EDGE_SLICE_BYTES)):
            starts, ends, pieces = self._edges(word, slice_start)[:, ::-1]
            weights = self.log_probabilities[pieces]
            _accumulate_path_weights(backward, ends, starts, weights)
            yield pieces, np.exp(
                forward[starts] + weights + backward[ends] - forward[-1]
            )


def _iter_short_word_batches(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (word indices, bytes, offsets) batches of short words, each padded by one byte for its final node."""
    short_indices = np.flatnonzero(np.diff(offsets) <= IN_STEP_BYTES)
    n_nodes = np.diff(offsets)[short_indices] + 1
    boundaries = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(n_nodes)[:-1] // _SLICE_BYTES)
        ),
        len(short_indices),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        word_indices = short_indices[start:end]
        lengths = n_nodes[start:end]
        yield word_indices, data.take(
            concat_ranges(offsets[word_indices], lengths), mode="clip"
        ), lengths_to_offsets(lengths)


def _iter_long_words(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for word_idx in np.flatnonzero(np.diff(offsets) > IN_STEP_BYTES):
        yield word_idx, data[offsets[word_idx] : offsets[word_idx + 1]]


def _accumulate_path_weights(
    path_weights: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add the weight of the paths through each edge to its target in ``path_weights``, in place and in log space."""
    view = memoryview(path_weights)
    for source, target, weight in zip(
        sources.tolist(), targets.tolist(), weights.tolist()
    ):
        new, old = view[source] + weight, view[target]
        view[target] = (
            new + log1p(exp(old - new)) if new > old else old + log1p(exp(new - old))
        )


def _log_normalize(weights: np.ndarray) -> np.ndarray:
    return np.log(
        weights / weights.sum(), out=np.full(len(weights), -np.inf), where=weights > 0
    )


def _forward_pass(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the log total weight of paths from a word's start to each node, given incoming edge weights by length."""
    lengths = np.diff(offsets)
    order = np.argsort(lengths)
    starts, lengths = offsets[order], lengths[order]
    forward = np.zeros(offsets[-1])
    edge_lengths = np.arange(1, len(weights) + 1)[:, None]
    for depth in range(1, lengths[-1]):
        nodes = starts[np.searchsorted(lengths, depth, "right") :] + depth
        path_weights = forward[nodes - edge_lengths[:depth]] + weights[:depth, nodes]
        max_weights = path_weights.max(axis=0)
        forward[nodes] = max_weights + np.log(
            np.exp(path_weights - max_weights).sum(axis=0)
        )
    return forward
