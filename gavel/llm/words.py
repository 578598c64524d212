"""Dictionary-encoded batches of tokenized text, so string operations run once per distinct word."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from gavel.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

SLICE_BYTES = 2 * 1024 * 1024

_BYTES_PER_ROW = 64
_WORD_SEPARATOR = r"[^\pL\pM\pN]+"
# Scripts that are written without spaces, in which every character counts as a word.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where ``codes[offsets[i]:offsets[i + 1]]`` indexes ``vocabulary`` for text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        strings = word_lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.filter(pa.array(non_empty)).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase, NFKC-normalized alphanumeric words."""
        return cls.between_spaces(texts).respelled(_split_alphanumeric)

    def respelled(self, transform: Callable[[pa.Array], pa.ListArray]) -> "Words":
        """Replace each word with the zero or more words that ``transform`` returns for it."""
        parts = Words.of_lists(transform(self.vocabulary))
        counts = parts.lengths[self.codes]
        codes = parts.codes[concat_ranges(parts.offsets[self.codes], counts)]
        return Words(parts.vocabulary, codes, lengths_to_offsets(counts)[self.offsets])

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit word hash for each code. Hashes are stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def _split_alphanumeric(words: pa.Array) -> pa.ListArray:
    """Normalize and split words into alphanumeric tokens, running expensive steps only on the few that need them."""
    words = pc.ascii_trim(words, string.punctuation)
    non_ascii = pc.invert(pc.string_is_ascii(words))
    words = pc.replace_with_mask(
        words,
        non_ascii,
        pc.utf8_lower(pc.utf8_normalize(words.filter(non_ascii), "NFKC")),
    )
    split_pattern = f"({_UNSPACED_SCRIPTS})|{_WORD_SEPARATOR}"
    needs_split = pc.match_substring_regex(words, split_pattern)
    spaced = pc.replace_substring_regex(
        words.filter(needs_split), split_pattern, r" \1 "
    )
    return pc.ascii_split_whitespace(pc.replace_with_mask(words, needs_split, spaced))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about ``slice_bytes`` to bound task memory. Nulls become empty strings."""
    texts = texts.fill_null("")
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)[
        :-1
    ]
    boundaries = [*np.flatnonzero(run_start_mask(starts // slice_bytes)), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield pa.concat_arrays([texts[start:end]])


def to_valid_utf8(text: Column) -> Column:
    """Cast ``text`` to an Arrow-compatible string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text.cast("string"))


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to slices of the ``text`` column in an Arrow UDF. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(text_slice).cast(return_type) for text_slice in iter_text_slices(texts)
        ]
        # Workers are reused across tasks, so Arrow would otherwise hold this memory through all later stages.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([pa.array([], return_type), *results])

    return arrow_udf(process_batch, from_arrow_type(return_type))(to_valid_utf8(text))
