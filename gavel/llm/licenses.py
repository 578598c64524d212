"""License detection: find passages whose word bigrams have a high Dice coefficient with a license template.

A notice is usually a small part of a document, so passages are compared rather than whole texts. A candidate span is a
run of bigrams found in any template, allowing short gaps for names and years. Sets with a Dice coefficient of d differ
in size by a factor of at most (2 - d) / d. This prunes most templates for a span and bounds the passage length for the
rest.
"""

import re
import tomllib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gavel.llm.arrays import (
    hash_ngrams,
    ngram_starts,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    sorted_distinct,
)
from gavel.llm.words import Words, map_text_slices

MIN_DICE = 0.85
MAX_GAP = 20

# Map wording that commonly varies between notices to a canonical form.
WORD_REPLACEMENTS = {
    r"^(?:the|a|an|version|v)$": "",
    r"^(?:licenced|released|distributed|published|available|provided)$": "licensed",
    r"^licence$": "license",
    r"^https$": "http",
    r"^([al]?gpl)?v?([0-9]+)$": r"\1 \2",
}

_EPSILON = 1e-9
_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("family", pa.string()),
        ("dice", pa.float64()),
        ("first_word", pa.int64()),
        ("end_word", pa.int64()),
    ]
)


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a license."""

    license: str
    family: str
    text: str


class _Passage(NamedTuple):
    template: int
    common: int
    dice: float
    first: int
    end: int


def get_default_templates() -> list[LicenseTemplate]:
    """Load templates for common licenses: full texts or standard headers, one-line notices and SPDX tags."""
    catalog = tomllib.loads(
        resources.files("gavel.llm")
        .joinpath("data/licenses.toml")
        .read_text(encoding="utf-8")
    )
    templates = []
    for identifier, entry in catalog.items():
        names = entry.get("names", [])
        aliases = dict.fromkeys(
            [*names, *(re.sub(" License$", "", name) for name in names)]
        )
        notices = [
            f"Licensed under {terms}{name}"
            for name in aliases
            for terms in ("", "the terms of ")
        ]
        tags = [f"SPDX-License-Identifier: {identifier}"] if names else []
        variants = *entry.get("texts", []), *notices, *tags
        templates += [
            LicenseTemplate(identifier, entry["family"], text) for text in variants
        ]
    return templates


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize ``texts``, normalizing case and equivalent words and removing punctuation and articles."""

    def apply_replacements(words: pa.Array) -> pa.ListArray:
        for pattern, replacement in WORD_REPLACEMENTS.items():
            words = pc.replace_substring_regex(words, pattern, replacement)
        return pc.ascii_split_whitespace(words)

    return Words.normalized(texts).respelled(apply_replacements)


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = normalize_words(texts)
    starts, offsets = ngram_starts(words.offsets, 2)
    return hash_ngrams(words.hashes(), 2)[starts], offsets


@dataclass(frozen=True)
class LicenseMatcher:
    """Inverted index from bigrams to templates: ``bigrams[i]`` maps to ``holders[offsets[i]:offsets[i + 1]]``."""

    templates: Sequence[LicenseTemplate]
    sequences: Sequence[np.ndarray]
    sizes: np.ndarray
    bigrams: pd.Index
    offsets: np.ndarray
    holders: np.ndarray
    min_dice: float

    @classmethod
    def build(
        cls, templates: Sequence[LicenseTemplate], min_dice: float = MIN_DICE
    ) -> "LicenseMatcher":
        """Build an index over ``templates``. Templates with fewer than two words never match."""
        hashes, offsets = _hash_bigrams(
            pa.array([template.text for template in templates], pa.string())
        )
        bigrams, codes = np.unique(hashes, return_inverse=True)
        codes, postings = np.divmod(
            sorted_distinct(codes << 32 | offsets_to_row_indices(offsets)), 2**32
        )
        sizes = np.bincount(postings, minlength=len(templates))
        sequences = np.split(hashes, offsets[1:-1])
        return cls(
            templates,
            sequences,
            sizes,
            pd.Index(bigrams),
            lengths_to_offsets(np.bincount(codes)),
            postings,
            min_dice,
        )

    @property
    def size_ratio(self) -> float:
        """Maximum size ratio between two matching bigram sets."""
        return (2 - self.min_dice) / self.min_dice + _EPSILON

    def findings(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's best passage per license, best first. Where passages overlap, only the best is kept."""
        hashes, offsets = _hash_bigrams(texts)
        passages_by_text = [[] for _ in range(len(texts))]
        for template_idx, start, end in zip(*self._candidates(hashes, offsets)):
            text_idx = np.searchsorted(offsets, start, "right") - 1
            matches = self._passages(
                hashes[start:end], template_idx, start - offsets[text_idx]
            )
            passages_by_text[text_idx] += _drop_overlapping_passages(
                sorted(matches, key=lambda passage: -passage.dice)
            )
        return pa.array(
            [self._best_of(passages) for passages in passages_by_text],
            pa.list_(_MATCH_TYPE),
        )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (template indices, span starts, span ends) for template and span pairs that share enough bigrams."""
        codes = self.bigrams.get_indexer(hashes)
        hits = np.flatnonzero(codes >= 0)
        is_span_start = run_start_mask(np.searchsorted(offsets, hits, "right")) | (
            np.diff(hits, prepend=0) > MAX_GAP
        )
        starts = hits[is_span_start]
        ends = hits[np.roll(is_span_start, -1)] + 1
        span_indices, span_codes = np.divmod(
            sorted_distinct((np.cumsum(is_span_start) - 1) << 32 | codes[hits]), 2**32
        )
        max_sizes = np.bincount(span_indices) * self.size_ratio
        counts = np.diff(self.offsets)[span_codes]
        span_indices = np.repeat(span_indices, counts)
        template_indices = self.holders[concat_ranges(self.offsets[span_codes], counts)]
        within_limit = self.sizes[template_indices] <= max_sizes[span_indices]
        pairs, shared_counts = np.unique(
            span_indices[within_limit] << 32 | template_indices[within_limit],
            return_counts=True,
        )
        span_indices, template_indices = np.divmod(pairs, 2**32)
        is_candidate = self.sizes[template_indices] <= shared_counts * self.size_ratio
        return (
            template_indices[is_candidate],
            starts[span_indices[is_candidate]],
            ends[span_indices[is_candidate]],
        )

    def _passages(
        self, span: np.ndarray, template_idx: int, span_offset: int
    ) -> Iterator[_Passage]:
        """Yield the best passage from each start of a run of template bigrams, if it reaches ``min_dice``."""
        template_bigrams = self.sequences[template_idx]
        is_shared = np.isin(span, template_bigrams)
        order = np.argsort(span, kind="stable")
        previous_occurrence = np.full(len(span), -1)
        previous_occurrence[order] = np.where(
            run_start_mask(span[order]), -1, np.roll(order, 1)
        )
        for start in np.flatnonzero(
            is_shared & (run_start_mask(is_shared) | (span == template_bigrams[0]))
        ):
            window = slice(start, start + int(len(template_bigrams) * self.size_ratio))
            is_first_occurrence = previous_occurrence[window] < start
            shared_counts = np.cumsum(is_first_occurrence & is_shared[window])
            dice = (
                2
                * shared_counts
                / (np.cumsum(is_first_occurrence) + self.sizes[template_idx])
            )
            if dice[best := dice.argmax()] >= self.min_dice:
                yield _Passage(
                    template_idx,
                    shared_counts[best],
                    dice[best],
                    span_offset + start,
                    span_offset + start + best + 2,
                )

    def _best_of(self, passages: list[_Passage]) -> list[tuple]:
        best_by_license = {}
        for passage in _drop_overlapping_passages(
            sorted(passages, key=lambda p: (-p.common * p.dice, p.first, p.template))
        ):
            template = self.templates[passage.template]
            best_by_license.setdefault(
                template.license,
                (template.family, passage.dice, passage.first, passage.end),
            )
        return [(name, *finding) for name, finding in best_by_license.items()]


def _drop_overlapping_passages(passages: Iterable[_Passage]) -> Iterator[_Passage]:
    covered_positions = set()
    for passage in passages:
        if covered_positions.isdisjoint(range(passage.first, passage.end)):
            covered_positions.update(range(passage.first, passage.end))
            yield passage


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and its detected ``licenses`` as (license, family, dice, first_word, end_word).

    Positions are offsets into the normalized words. The license with the most evidence comes first, with ties broken by
    passage position and then template order. Null or empty text has no licenses. Templates default to
    :func:`get_default_templates`. No shuffle is required.
    """
    matcher = LicenseMatcher.build(
        get_default_templates() if templates is None else templates, min_dice
    )
    return docs.select(
        id_column,
        map_text_slices(
            matcher.findings, col(text_column), pa.list_(_MATCH_TYPE)
        ).alias("licenses"),
    )
