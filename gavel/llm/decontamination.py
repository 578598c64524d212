"""Benchmark decontamination: find documents that contain a benchmark item within a word-level edit distance.

Items are indexed by the hash keys of their CGK embeddings. Item-sized windows slide over every document. A window that
shares a key with an item is a candidate, which is verified by exact edit distance to the whole item. Case, punctuation
and whitespace are ignored.

Item lengths are rounded down to a few window sizes. Long items are indexed in segments: by the pigeonhole principle, at
least one segment has no more than its proportional share of the edits. A lossless n-gram count filter (Ukkonen, 1992)
skips embedding windows that share too few bigrams and trigrams with the items to match any of them.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, xxhash64

from gavel.llm.arrays import (
    extend_hashes,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64_mix,
    sorted_distinct,
)
from gavel.llm.cgk import WalkFamily, find_closest_passage
from gavel.llm.membership import filter_by_keys
from gavel.llm.words import Words, map_text_slices, to_valid_utf8
from gavel.session import materialize_as_parquet

WINDOW_SIZES = (1, 2, 3, 4, 5, 7, 10, 12, 15, 20, 25, 30, 40, 50)
MAX_PIECE_WORDS = 59
# An index is about 100x the size of its items, and every task holds a copy in memory.
BLOCK_BYTES = 512 * 1024

_NGRAM_SIZES = (2, 3)
_NGRAM_BUCKETS = np.uint64(2**20)
_WINDOW_BATCH_SIZE = 2_048
_MATCH_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("item", "item_words", "edits", "first_word", "end_word")
    ]
)


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds: a passage matches if at most ``edit_percent`` percent of the item's words need editing.

    ``recall`` is the fraction of passages the index finds at that many random edits. Recall is higher with fewer edits,
    and exact matches are always found. Items shorter than ``min_words``, such as "Yes", are skipped because matching
    them is not evidence of contamination.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5
    seed: int = 0

    def edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``n_words`` words."""
        return n_words * self.edit_percent // 100


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index of same-size item segments: ``keys[i]`` maps to ``pieces[offsets[i]:offsets[i + 1]]``."""

    size: int
    edits: int
    family: WalkFamily
    keys: pd.Index
    offsets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def build(
        cls,
        symbols: np.ndarray,
        starts: np.ndarray,
        size: int,
        max_edits: int,
        tolerance: MatchTolerance,
    ):
        family = WalkFamily.for_recall(
            size,
            max_edits,
            tolerance.recall,
            np.random.default_rng([tolerance.seed, size]),
        )
        keys = np.concatenate(
            list(family.keys(symbols[starts[:, None] + np.arange(size)]))
        ).ravel()
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        offsets = np.append(run_starts, len(keys)).astype(np.int32)
        segment_starts = starts[order % len(starts)].astype(np.int32)
        return cls(
            size,
            max_edits,
            family,
            pd.Index(keys[order[run_starts]]),
            offsets,
            segment_starts,
        )

    def worth_embedding(
        self, ngram_hits: dict[int, np.ndarray], n_words: int
    ) -> np.ndarray:
        """Return the starts of windows that pass the n-gram count filter. Each edit changes at most n n-grams."""
        n_windows = max(n_words - self.size + 1, 0)
        is_candidate = np.ones(n_windows, bool)
        for n, flags in ngram_hits.items():
            n_ngrams = self.size - n + 1
            if n_ngrams > 0 and is_candidate.any():
                counts = lengths_to_offsets(flags)
                is_candidate &= (
                    counts[n_ngrams : n_ngrams + n_windows] - counts[:n_windows]
                    >= n_ngrams - n * self.edits
                )
        return np.flatnonzero(is_candidate)

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of window and segment pairs that share a key. Duplicate windows are embedded only once."""
        windows = symbols[starts[:, None] + np.arange(self.size)]
        window_hashes = reduce(extend_hashes, windows.T)
        order = np.argsort(window_hashes)
        run_starts = np.flatnonzero(run_start_mask(window_hashes[order]))
        pair_batches = []
        for keys in self.family.keys(windows[order[run_starts]]):
            key_indices = self.keys.get_indexer(keys.ravel())
            hits = np.flatnonzero(key_indices >= 0)
            begin = self.offsets[key_indices[hits]]
            end = self.offsets[key_indices[hits] + 1]
            pairs = (
                np.repeat(hits % len(run_starts), end - begin) << 32
                | self.pieces[concat_ranges(begin, end - begin)]
            )
            pair_batches.append(sorted_distinct(pairs))
        window_indices, segment_starts = np.divmod(
            sorted_distinct(np.concatenate(pair_batches)), 2**32
        )
        counts = np.diff(np.append(run_starts, len(starts)))[window_indices]
        return starts[
            order[concat_ranges(run_starts[window_indices], counts)]
        ], np.repeat(segment_starts, counts)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark word hashes, an index per window size, and bitmasks of the sizes that use each n-gram bucket."""

    symbols: np.ndarray
    offsets: np.ndarray
    windows: list[_WindowIndex]
    known_grams: dict[int, np.ndarray]
    tolerance: MatchTolerance

    @classmethod
    def build(
        cls, items: pa.Array, tolerance: MatchTolerance = MatchTolerance()
    ) -> "BenchmarkIndex":
        """Build an index over ``items``. Matches identify each item by its position in the array."""
        words = Words.normalized(items.fill_null(""))
        symbols = words.hashes()
        starts = defaultdict(list)
        max_edits = defaultdict(int)
        for offset, length in zip(words.offsets, words.lengths):
            if length >= max(tolerance.min_words, 1):
                n_segments = math.ceil(length / MAX_PIECE_WORDS)
                size = max(
                    size for size in WINDOW_SIZES if size <= length // n_segments
                )
                starts[size].extend(offset + size * np.arange(n_segments))
                max_edits[size] = max(
                    max_edits[size], tolerance.edits(length) // n_segments
                )
        windows = [
            _WindowIndex.build(
                symbols, np.array(starts[size]), size, max_edits[size], tolerance
            )
            for size in starts
        ]
        ngram_bitmasks = {n: np.zeros(_NGRAM_BUCKETS, np.uint16) for n in _NGRAM_SIZES}
        for n, table in ngram_bitmasks.items():
            buckets = _ngram_buckets(symbols, n)
            for bit, (size, segment_starts) in enumerate(starts.items()):
                table[
                    buckets[np.add.outer(segment_starts, np.arange(size - n + 1))]
                ] |= (1 << bit)
        return cls(symbols, words.offsets, windows, ngram_bitmasks, tolerance)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the closest passage for every benchmark item it matches."""
        words = Words.normalized(texts)
        symbols = words.hashes()
        matches_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), candidate_starts in sorted(
            self._candidates(symbols, words.offsets).items()
        ):
            pattern = self.symbols[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            text_symbols = symbols[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            margin = 2 * len(pattern)
            search_start = max(min(candidate_starts) - margin, 0)
            edits, start, end = find_closest_passage(
                pattern,
                text_symbols[
                    search_start : max(candidate_starts) + len(pattern) + margin
                ],
            )
            if edits <= self.tolerance.edits(len(pattern)):
                matches_by_text[text_idx].append(
                    (
                        item_idx,
                        len(pattern),
                        edits,
                        search_start + start,
                        search_start + end,
                    )
                )
        return pa.array(matches_by_text, pa.list_(_MATCH_TYPE))

    def _candidates(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[int]]:
        """Map each (text, item) pair to the item's candidate start positions, inferred from window collisions.

        Windows may extend past the end of a text, because a passage with deletions is shorter than its item.
        """
        padded = np.pad(symbols, (0, max(WINDOW_SIZES)))
        ngram_bitmasks = {
            n: table[_ngram_buckets(padded, n)] for n, table in self.known_grams.items()
        }
        candidates = defaultdict(list)
        for bit, index in enumerate(self.windows):
            starts = index.worth_embedding(
                {n: bits >> bit & 1 for n, bits in ngram_bitmasks.items()}, len(padded)
            )
            starts = starts[starts < len(symbols)]
            for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
                window_starts, segment_starts = index.collisions(
                    padded, starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                )
                text_indices = np.searchsorted(offsets, window_starts, "right") - 1
                item_indices = (
                    np.searchsorted(self.offsets, segment_starts, "right") - 1
                )
                candidate_starts = (window_starts - offsets[text_indices]) - (
                    segment_starts - self.offsets[item_indices]
                )
                for text_idx, item_idx, start in zip(
                    text_indices.tolist(),
                    item_indices.tolist(),
                    candidate_starts.tolist(),
                ):
                    candidates[text_idx, item_idx].append(start)
        return candidates


def _ngram_buckets(symbols: np.ndarray, n: int) -> np.ndarray:
    return (
        splitmix64_mix(hash_ngrams(symbols, n)) & (_NGRAM_BUCKETS - np.uint64(1))
    ).view(np.int64)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the distinct ``benchmark`` texts into blocks of about ``block_bytes``, with the text hash as ``item``."""
    texts_df = (
        benchmark.where("text != ''")
        .select(xxhash64("text").alias("item"), "text")
        .distinct()
    )
    n_blocks = max(
        math.ceil(
            (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
        ),
        1,
    )
    return [
        texts_df.where(pmod("item", lit(n_blocks)) == block_idx)
        for block_idx in range(n_blocks)
    ]


def _find_block_matches(
    text: Column, block: DataFrame, tolerance: MatchTolerance
) -> Column:
    """Match ``text`` against one benchmark block, identifying matched items by their text hash."""
    items = (
        block.select("item", to_valid_utf8(col("text")).alias("text"))
        .toArrow()
        .sort_by("item")
    )
    index = BenchmarkIndex.build(items["text"].combine_chunks(), tolerance)
    item_hashes = items["item"].combine_chunks()

    def match_batch(texts: pa.Array) -> pa.Array:
        matches = index.matches(texts)
        item_indices, *passage_fields = matches.values.flatten()
        keyed_matches = pa.StructArray.from_arrays(
            [item_hashes.take(item_indices), *passage_fields], type=_MATCH_TYPE
        )
        return pa.ListArray.from_arrays(matches.offsets, keyed_matches)

    return map_text_slices(match_batch, text, pa.list_(_MATCH_TYPE))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching pair of a ``docs`` row and a ``benchmark`` item (item_id, text).

    The output has the id, ``text_hash``, ``item_id``, ``item_words``, ``edits``, and the zero-based span of the closest
    passage, from ``first_word`` to ``end_word`` (exclusive). Ties go to the earliest passage. Null, empty and too-short
    texts on either side never match, and duplicate benchmark rows count once. The benchmark is indexed in blocks of
    about ``block_bytes``. Each block requires one scan of the documents, and document text is never shuffled.
    """
    key_columns = col(id_column), xxhash64(text_column).alias("text_hash")
    match_columns = (
        _find_block_matches(col(text_column), block, tolerance)
        for block in _split_benchmark(benchmark, block_bytes)
    )
    matches_df = reduce(
        DataFrame.union,
        (
            materialize_as_parquet(docs.select(*key_columns, inline(matches)))
            for matches in match_columns
        ),
    )
    joined_df = matches_df.join(
        benchmark.select(xxhash64("text").alias("item"), "item_id").distinct(), "item"
    )
    return joined_df.select(id_column, "text_hash", "item_id", *_MATCH_TYPE.names[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`. With one block, this is a plain filter."""
    first_block, *remaining_blocks = _split_benchmark(benchmark, block_bytes)
    if not remaining_blocks:
        return docs.where(
            F.size(_find_block_matches(col(text_column), first_block, tolerance)) == 0
        )
    matches_df = find_contamination(
        docs, benchmark, tolerance, block_bytes, id_column, text_column
    )
    contaminated_keys_df = materialize_as_parquet(
        matches_df.select(id_column, "text_hash").distinct()
    )
    return filter_by_keys(
        docs,
        contaminated_keys_df,
        {id_column: col(id_column), "text_hash": xxhash64(text_column)},
        "anti",
    )
