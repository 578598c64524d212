"""Locality-sensitive hashing for edit distance, using the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016).

A random walk emits the current symbol, then stays or advances based on a random function of the step and that symbol.
Walks over two strings diverge at an edit and soon realign, so strings with few edits have embeddings that agree at
most positions. Each LSH key samples a few positions of one embedding (Zhang and Zhang, 2017), and using many keys
reduces false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gavel.llm.arrays import extend_hashes

POSITIONS_PER_KEY = 4
KEYS_PER_WALK = 16

_TRIALS = 2_000
_WALK_BATCH_SIZE = 8
_MAX_WALKS = 4_096
_TOP_BIT = np.uint64(63)


@dataclass(frozen=True)
class WalkFamily:
    """LSH parameters for each walk: per-step multipliers (``coins``), per-key positions (``places``) and key salts."""

    coins: np.ndarray
    places: np.ndarray
    salts: np.ndarray

    @classmethod
    def random(
        cls, length: int, n_walks: int, rng: np.random.Generator
    ) -> "WalkFamily":
        """Generate walks that cover ``length`` symbols on average, with key positions stratified across each walk."""
        n_steps = 2 * length
        strata = np.arange(POSITIONS_PER_KEY) + rng.random(
            (n_walks, KEYS_PER_WALK, POSITIONS_PER_KEY)
        )
        positions = (strata * n_steps / POSITIONS_PER_KEY).astype(np.int64)
        return cls(
            _random_symbols(rng, n_walks, n_steps) | np.uint64(1),
            positions,
            _random_symbols(rng, n_walks, KEYS_PER_WALK),
        )

    @classmethod
    def for_recall(
        cls, length: int, n_edits: int, recall: float, rng: np.random.Generator
    ) -> "WalkFamily":
        """Add walks until simulated windows with ``n_edits`` edits match their originals at the target ``recall``."""
        originals = _random_symbols(rng, _TRIALS, length)
        edited = _apply_random_edits(originals, n_edits, rng)
        batches = []
        while len(originals) > (1 - recall) * _TRIALS:
            if len(batches) * _WALK_BATCH_SIZE >= _MAX_WALKS:
                raise ValueError(
                    f"A recall of {recall} is out of reach for {n_edits} edits in {length} words."
                )
            batches.append(cls.random(length, _WALK_BATCH_SIZE, rng))
            (original_keys,), (edited_keys,) = batches[-1].keys(originals), batches[
                -1
            ].keys(edited)
            unmatched = (original_keys != edited_keys).all(axis=0)
            originals = originals[unmatched]
            edited = edited[unmatched]
        return cls(
            *map(
                np.concatenate,
                zip(*((batch.coins, batch.places, batch.salts) for batch in batches)),
            )
        )

    def keys(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a matrix of LSH keys for each batch of walks, with one column per row of ``windows``."""
        n_windows, length = windows.shape
        padded = np.pad(windows, ((0, 0), (0, length + 1))).ravel()
        for batch_start in range(0, len(self.coins), _WALK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WALK_BATCH_SIZE)
            multipliers = self.coins[batch]
            positions = self.places[batch]
            keys = self.salts[batch, :, None]
            cursors = np.tile(
                np.arange(n_windows) * (2 * length + 1), (len(multipliers), 1)
            )
            embeddings = np.empty((2 * length, len(multipliers), n_windows), np.uint64)
            for step_symbols, multiplier in zip(embeddings, multipliers.T):
                step_symbols[:] = padded[cursors]
                cursors += (step_symbols * multiplier[:, None] >> _TOP_BIT).view(
                    np.int64
                )
            for position in np.moveaxis(positions, 2, 0):
                keys = extend_hashes(
                    keys, embeddings[position, np.arange(len(multipliers))[:, None]]
                )
            yield keys.reshape(-1, n_windows)


def _random_symbols(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64)


def _apply_random_edits(
    windows: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random deletions, substitutions and insertions to each window, right-padding with random symbols."""
    n_windows, length = windows.shape
    columns = np.arange(length)
    for _ in range(n_edits):
        edit_pos = rng.integers(length, size=(n_windows, 1))
        shift = rng.integers(-1, 2, size=(n_windows, 1))
        source_indices = np.where(
            (columns == edit_pos) & (shift <= 0),
            length,
            columns + shift * (columns >= edit_pos),
        )
        windows = np.take_along_axis(
            np.hstack([windows, _random_symbols(rng, n_windows, 1)]),
            source_indices,
            axis=1,
        )
    return windows


def find_closest_passage(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return (distance, start, end) for the first passage of ``text`` with the minimum edit distance to ``pattern``.

    Computes Sellers' (1980) dynamic programming table row by row. Each cell packs distance and start into one integer.
    """
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for symbol in pattern:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + edit_cost * (text != symbol))
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int((row // edit_cost).argmin())
    return *divmod(int(row[end]), edit_cost), end
