"""Utilities for ragged arrays, stored as flat values plus row offsets, and 64-bit hashing of their values."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning zero for empty rows."""
    non_empty = offsets[:-1] < offsets[1:]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any of ``columns`` changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``; faster than the hash table in ``np.unique`` when most values are distinct."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that spreads unsigned 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's polynomial hash with one more value."""
    return hashes * _ODD_MULTIPLIER + values


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Hash every full sliding window of ``n`` values."""
    count = max(len(values) - n + 1, 0)
    hashes = values[:count]
    for shift in range(1, n):
        hashes = extend_hashes(hashes, values[shift : shift + count])
    return hashes


def ngram_starts(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of n-grams that fit within one row, and the row offsets into those positions."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``strings``, which must not contain nulls."""
    _, offsets_buffer, data_buffer = strings.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_strings(strings: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add ``prefix`` and ``suffix`` to each string."""
    return pc.binary_join_element_wise(prefix, strings.cast(pa.string()), suffix, "")


def hash_char_ngrams(
    strings: pa.Array, ngram_sizes: range, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every character n-gram of ``<string>``, for each n in ``ngram_sizes``."""
    wrapped = wrap_strings(strings, "<", ">")
    text = utf8_bytes(wrapped)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    offsets = lengths_to_offsets(pc.utf8_length(wrapped).to_numpy())
    row_indices, bucket_ids = [], []
    for n in ngram_sizes:
        starts, ngram_offsets = ngram_starts(offsets, n)
        row_indices.append(offsets_to_row_indices(ngram_offsets).astype(np.int32))
        bucket_ids.append(
            (
                splitmix64_mix(hash_ngrams(code_points, n)[starts])
                % np.uint64(n_buckets)
            ).astype(np.int32)
        )
    return np.concatenate(row_indices), np.concatenate(bucket_ids)
