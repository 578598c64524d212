"""Shared Spark SQL expression builders for text and array columns."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import crc32

from gavel.functions.sql import literal

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")

_SCAN_BLOCK = 128


def split_words(text: str) -> str:
    """Return SQL that splits ``text`` on ASCII whitespace. Null input gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases A-Z in ``text`` and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def let(body: str, **bindings: str) -> str:
    """Return SQL that evaluates ``body`` with ``bindings``. Each is computed once and may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def total(values: str, term: str) -> str:
    """Return SQL that sums ``term``, an expression of element ``x`` and index ``i``, over the array ``values``."""
    return f"aggregate(transform({values}, (x, i) -> double({term})), 0D, (so_far, x) -> so_far + x)"


def prefix_scan(values: str, step: str) -> str:
    """Return SQL for a prefix scan over the integer array ``values``, including the initial zero.

    ``step`` is an expression of the accumulator ``so_far`` and the element ``x``. Appending to an array copies it, so
    the scan runs in blocks to limit the cost on long arrays.
    """

    def build_scan(elements: str, initial: str, update: str) -> str:
        append_expr = (
            f"array_append(folded, {let(update, so_far='element_at(folded, -1)')})"
        )
        return f"aggregate({elements}, array({initial}), (folded, x) -> {append_expr})"

    block_scan = f"slice({build_scan('block', 'openings[b]', step)}, 2, {_SCAN_BLOCK})"
    return let(
        f"array_prepend(flatten(transform(blocks, (block, b) -> {block_scan})), 0)",
        scanned=values,
        blocks=f"transform(sequence(0, size(scanned), {_SCAN_BLOCK}), b -> slice(scanned, b + 1, {_SCAN_BLOCK}))",
        openings=build_scan(
            "blocks", "0", f"aggregate(x, so_far, (so_far, x) -> {step})"
        ),
    )


def is_held_out(key: Column, n_folds: int) -> Column:
    """Return whether ``key`` hashes to the one fold of ``n_folds`` held out from training. False for null keys."""
    return (crc32(key.cast("string")) % n_folds).eqNullSafe(1)
