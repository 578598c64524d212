"""Vectorized shingling, MinHash signatures, and candidate pair pruning and verification."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from gavel.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
    splitmix64_mix,
    sorted_distinct,
    utf8_bytes,
)
from gavel.llm.words import Words

BATCH = 32
SIGNATURE_DTYPE = np.dtype(np.uint16)
SKETCH_TYPE = pa.struct(
    [("size", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())]
)
PROFILE_TYPE = pa.struct(
    [("signature", pa.binary()), ("shingles", pa.list_(pa.int64()))]
)

# Use the longest LSH bands for which a pair at the threshold still collides in one band out of four.
_BAND_AGREEMENT = 0.25
_MAX_BAND_SIZE = 16
_INITIAL_ATTEMPTS = 4


@dataclass(frozen=True)
class MinHash:
    """Finds pairs whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``miss_probability`` bounds the false negative rate for pairs exactly at the threshold, and is split evenly between
    LSH banding and pruning. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"{self} is out of range.")

    @property
    def threshold(self) -> float:
        """The minimum Jaccard similarity of a near-duplicate pair."""
        return self.percent / 100

    @property
    def band_size(self) -> int:
        """The number of signature values per band."""
        return min(
            max(int(math.log(_BAND_AGREEMENT, self.threshold)), 1), _MAX_BAND_SIZE
        )

    @property
    def band_bytes(self) -> int:
        """The number of bytes per band in a serialized signature."""
        return self.band_size * SIGNATURE_DTYPE.itemsize

    @property
    def n_bands(self) -> int:
        """The number of bands required to meet ``miss_probability``."""
        return math.ceil(
            math.log(self.miss_probability / 2, 1 - self.threshold**self.band_size)
        )

    @property
    def n_values(self) -> int:
        """The signature length, rounded up to a multiple of ``BATCH``."""
        return BATCH * math.ceil(self.n_bands * self.band_size / BATCH)

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """The minimum number of matches needed to pass pruning, keyed by the number of values compared.

        This follows Satuluri and Parthasarathy (2012). After m matches out of n, a uniform prior gives the similarity
        the posterior Beta(m + 1, n - m + 1), whose mass above the threshold t is P(Binomial(n + 1, t) <= m). The
        probability that a pair at the threshold has m or fewer matches is at most 1 / (1 - t) times that mass, which
        determines the posterior cutoff at each checkpoint.
        """
        t = Fraction(self.percent, 100)
        checkpoints = range(BATCH, self.n_values + 1, BATCH)
        cutoff = self.miss_probability / 2 * (1 - t) / len(checkpoints)
        pmf = {
            n: [math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)]
            for n in checkpoints
        }
        return {
            n: sum(mass < cutoff for mass in accumulate(pmf[n])) for n in checkpoints
        }

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and signature of each text's shingle set."""
        sets = self._sets(texts)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return pa.StructArray.from_arrays(
            [list(map(len, sets)), digests, self._signatures(sets)], type=SKETCH_TYPE
        )

    def profiles(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's signature and its full shingle set as sorted 64-bit hashes."""
        sets = self._sets(texts)
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sets))).astype(np.int32),
            np.concatenate(sets),
        )
        return pa.StructArray.from_arrays(
            [self._signatures(sets), shingles], type=PROFILE_TYPE
        )

    def as_matrix(self, signatures: pa.Array) -> np.ndarray:
        """Return serialized signatures as a matrix with one signature per row."""
        return (
            utf8_bytes(signatures)[0].view(SIGNATURE_DTYPE).reshape(-1, self.n_values)
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that pass pruning, ordered by ``left`` and then by descending match count.

        Signatures are compared batch by batch, stopping early for pruned pairs.
        """
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for n_compared, min_matches in self.fewest_matches.items():
            batch = signatures[:, n_compared - BATCH : n_compared]
            matches += (batch[left[active]] == batch[right[active]]).sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return active[np.lexsort((-matches, left[active]))]

    def spanning_links(
        self,
        profiles: pa.Table,
        groups: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a spanning forest of the similar pairs across ``groups``, as pairs of row indices into ``profiles``.

        A pair that passes pruning is verified on its full shingle sets, unless its rows are already connected. Each row
        checks its most likely candidates first, so most pairs among close duplicates skip verification.
        """
        active = self.survivors(
            self.as_matrix(profiles["signature"].combine_chunks()), left, right
        )
        left = left[active]
        right = right[active]
        sets = profiles["shingles"].combine_chunks()
        values = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy().astype(np.int64)
        groups = groups.copy()
        edges = []
        boundaries = [*np.flatnonzero(run_start_mask(left)), len(left)]
        for start, end in zip(boundaries, boundaries[1:]):
            row = left[start]
            pending = right[start:end]
            batch_size = _INITIAL_ATTEMPTS
            while len(pending := pending[groups[pending] != groups[row]]):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
                for neighbour in batch[self._similar(values, offsets, row, batch)]:
                    if groups[neighbour] != groups[row]:
                        groups[groups == groups[neighbour]] = groups[row]
                        edges.append((row, neighbour))
        return np.array(edges, np.int64).reshape(-1, 2)

    def reaches(self, overlap, left_size, right_size):
        """Check whether two sets sharing ``overlap`` elements meet the threshold. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (left_size + right_size)

    def _similar(
        self, values: np.ndarray, offsets: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        shingles = values[offsets[row] : offsets[row + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        candidate_shingles = values[concat_ranges(offsets[candidates], sizes)]
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        return self.reaches(
            row_sums(is_shared, lengths_to_offsets(sizes)), len(shingles), sizes
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.between_spaces(texts)
        hashes, n = words.hashes(), self.shingle_words
        shingles = splitmix64_mix(hash_ngrams(hashes, n)).view(np.int64)
        return [
            (
                sorted_distinct(shingles[start : end - n + 1])
                if end - start >= n
                else splitmix64_mix(
                    hash_ngrams(hashes[start:end], max(end - start, 1))
                ).view(np.int64)
            )
            for start, end in zip(words.offsets, words.offsets[1:])
        ]

    def _signatures(self, sets: list[np.ndarray]) -> list[bytes]:
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.zeros((self.n_values, len(sets)), np.uint64)
        permuted = np.empty_like(values)
        hash_params = np.random.default_rng(self.seed).integers(
            2**32, size=(self.n_values, 2), dtype=np.uint32
        )
        for row, (mask, multiplier) in zip(min_hashes, hash_params):
            np.multiply(
                np.bitwise_xor(values, mask, out=permuted), multiplier | 1, out=permuted
            )
            row[sizes > 0] = np.minimum.reduceat(permuted, starts)
        return [
            row.tobytes()
            for row in splitmix64_mix(min_hashes).astype(SIGNATURE_DTYPE).T
        ]
