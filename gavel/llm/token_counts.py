"""Token counts under a byte-level BPE vocabulary, by merging all pre-tokens of a batch in step.

The distinct pre-tokens lie in one ragged array of symbols. In each round every one of them merges its own pair of the
lowest rank, and those with no pair left drop out with their number of symbols. No token list is ever built.
"""

import base64
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from gavel.llm.arrays import lengths_to_offsets, row_sums, run_start_mask, utf8_bytes
from gavel.llm.words import Words, map_text_slices

# How byte-level vocabularies cut a text into pre-tokens, which no merge crosses.
PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_RECENT_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\pC]"
_NO_MERGE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class BytePairVocabulary:
    """The symbol of each byte; by rank, each pair and what it merges into; and a pattern of the added tokens."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    added_tokens: str

    @classmethod
    def load(cls, path: str) -> "BytePairVocabulary":
        """Read a JSON file of the ``tokenizers`` library. Anything but plain byte-level BPE is a ``ValueError``."""
        described = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(described):
            raise ValueError(
                f"{path} does not describe a plain byte-level BPE tokenizer."
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in described["model"]["merges"]
        ]
        added = [token["content"] for token in described["added_tokens"]]
        return cls._of(described["model"]["vocab"], _byte_characters(), merges, added)

    @classmethod
    def load_ranks(cls, path: str) -> "BytePairVocabulary":
        """Read a ``tiktoken`` rank file that goes with :data:`PRE_TOKEN`. It has no added tokens.

        Such a file lists no pairs: any two tokens that spell a third merge into it, at that one's rank.
        """
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        symbols = {base64.b64decode(token): int(rank) for token, rank in entries}
        cuts = (
            (token[:at], token[at:])
            for token in sorted(symbols, key=symbols.get)
            for at in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in cuts
            if left in symbols and right in symbols
        ]
        return cls._of(symbols, [bytes([byte]) for byte in range(256)], merges, [])

    @classmethod
    def _of(
        cls, symbols: dict, single_bytes: list, merges: list, added: list[str]
    ) -> "BytePairVocabulary":
        return cls(
            np.array([symbols[byte] for byte in single_bytes]),
            pd.Index(
                [symbols[left] << 32 | symbols[right] for left, right in merges],
                dtype=np.int64,
            ),
            np.array([symbols[left + right] for left, right in merges], np.int64),
            "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) or "(?!)",
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each text, where the string of an added token counts as one."""
        pieces = list(map(regex.compile(self.added_tokens).split, texts.to_pylist()))
        offsets = lengths_to_offsets([len(own) for own in pieces])
        recent = pc.match_substring_regex(texts, _RECENT_CHARACTER).to_pylist()
        cut = [
            _pre_tokenize(piece, has_recent)
            for own, has_recent in zip(pieces, recent)
            for piece in own
        ]
        pre_tokens = Words.of_lists(pa.array(cut, pa.list_(pa.string())))
        per_piece = row_sums(
            self._surviving_symbols(pre_tokens.vocabulary)[pre_tokens.codes],
            pre_tokens.offsets,
        )
        return row_sums(per_piece, offsets) + np.diff(offsets) - 1

    def n_tokens(self, text: Column) -> Column:
        """:meth:`count` as a column."""
        return map_text_slices(
            lambda texts: pa.array(self.count(texts)), text, pa.int64()
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.uint32)

    def _surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(pre_tokens)
        symbols = self.byte_symbols[data]
        counts = np.diff(offsets)
        active = np.arange(len(pre_tokens))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            lengths = counts[active]
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            lowest = np.minimum.reduceat(ranks, offsets[:-1])
            wanted = np.repeat(lowest, lengths)
            staying = wanted != _NO_MERGE
            at = _leftmost_without_overlap(np.flatnonzero(staying & (ranks == wanted)))
            symbols[at] = self.merged[ranks[at]]
            fresh = np.zeros(len(symbols), bool)
            fresh[at], staying[at + 1] = True, False
            counts[active] -= row_sums(fresh, offsets)
            symbols = symbols[staying]
            ranks = ranks[staying]
            at = np.flatnonzero(fresh[staying])
            ranks[at - 1] = self._ranks(symbols[at - 1], symbols[at])
            ranks[at] = self._ranks(
                symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)]
            )
            active = active[lowest != _NO_MERGE]
        return counts


def _pre_tokenize(text: str, has_recent_character: bool) -> list[str]:
    """Regex engines differ on which of Unicode's latest additions are letters, so there the slower library cuts."""
    if has_recent_character:
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]
    return PRE_TOKEN_PATTERN.findall(text)


def _leftmost_without_overlap(positions: np.ndarray) -> np.ndarray:
    """Of pairs at consecutive positions, as in ``aaaa``, every other one."""
    order = np.arange(len(positions))
    run_began = np.maximum.accumulate(
        np.where(run_start_mask(positions - order), order, 0)
    )
    return positions[(order - run_began) % 2 == 0]


def _byte_characters() -> list[str]:
    """How the file spells each byte: a visible Latin-1 character as itself, and the others from U+0100 on."""
    hidden = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + hidden.index(byte)) if byte in hidden else chr(byte)
        for byte in range(256)
    ]


def _is_plain_byte_level_bpe(described: dict) -> bool:
    model = described["model"]
    cutter = described["pre_tokenizer"] or {}
    extras = [
        described["normalizer"],
        cutter.get("add_prefix_space"),
        not cutter.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in described["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and cutter.get("type") == "ByteLevel"
        and not any(extras)
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: its id, and the ``n_bytes`` and ``n_tokens`` of its whole text, with no begin or end token.

    Both are 0 for a null or empty text. Nothing is shuffled.
    """
    text = coalesce(col(text_column), lit(""))
    n_bytes = octet_length(text).cast("long")
    return docs.select(
        id_column, n_bytes.alias("n_bytes"), vocabulary.n_tokens(text).alias("n_tokens")
    )
