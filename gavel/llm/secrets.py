"""Secret scans in SQL functions only: fixed patterns, and a battery of randomness tests for keys of unknown form.

A candidate is a long run of key characters. Its encoding is the narrowest that spells it, and it is tested against
being drawn uniformly from that encoding: chi-squared tests on its symbols and on their classes, a test for too few runs
of classes, and the serial correlation of the symbols. Fisher's method makes one p-value of these.

Within a document, the weighted Benjamini-Hochberg procedure (Genovese et al., 2006) then discovers the candidates that
are patterned, such as words, identifiers and paths, and the others are secrets. So real keys make up about
``false_discovery_rate`` of what is dismissed, at most. Short candidates, on which the tests have least power, get the
larger weights.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from gavel.functions.sql import literal, matches
from gavel.llm.expressions import let, prefix_scan, total

FALSE_DISCOVERY_RATE = 0.01


@dataclass(frozen=True)
class SecretPattern:
    """A whole match of ``regex`` is a span of this ``kind``, if its value has ``min_length`` characters.

    The value is the ``group`` that ends the match, and the only part that has to be hidden.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Assignments to telling names, access key ids, and long hexadecimal numbers.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, group=2, min_length=8),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{20,}")

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# Encodings from the narrowest on, each as its classes of symbols. Two classes must both occur: words are no base 36.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper hex": (_DIGITS, "ABCDEF"),
    "base32": ("234567", _UPPER),
    "base36": (_DIGITS, _LOWER),
    "upper base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_DIGITS, _UPPER, _LOWER, "+/"),
    "base64url": (_DIGITS, _UPPER, _LOWER, "-_"),
    "mixed": (_DIGITS, _UPPER, _LOWER, "+/-_"),
}

_SPAN_TYPE = "struct<start: int, place: int, end: int, kind: string, value: string>"


def _find_spans(text: str, pattern: SecretPattern, place: int) -> str:
    """The leftmost matches of ``pattern`` that do not overlap, whose offsets follow from the gaps between them."""
    regex = literal(pattern.regex)
    value = f"regexp_extract(m, {literal(pattern.regex)}, {pattern.group})"
    span = f"struct(ends[i + 1] - length(m), {place}, ends[i + 1], '{pattern.kind}', {value})"
    located = let(
        f"filter(transform(found, (m, i) -> CAST({span} AS {_SPAN_TYPE})), s -> length(s.value) >= {pattern.min_length})",
        gaps=f"split({text}, {regex})",
        ends=prefix_scan(
            "transform(found, (m, i) -> length(gaps[i]) + length(m))", "so_far + x"
        ),
    )
    return let(
        f"if(size(found) = 0, array(), {located})",
        found=f"regexp_extract_all({text}, {regex}, 0)",
    )


def _detect_encoding(token: str) -> str:
    """The classes of symbols of the narrowest encoding that spells ``token``."""
    branches = []
    for classes in ENCODINGS.values():
        one_of = [f"[{symbols.replace('-', r'\-')}]" for symbols in classes]
        present = (
            "".join(f"(?=.*{symbols})" for symbols in one_of)
            if len(classes) == 2
            else ""
        )
        fits = matches(token, f"{present}[{''.join(one_of)}]+")
        branches.append(f"WHEN {fits} THEN array({', '.join(map(literal, classes))})")
    return f"CASE {' '.join(branches)} END"


def _normal_tail(z: str) -> str:
    """P(Z > z) for a standard normal, by the logistic approximation of Page (1977)."""
    return let("1 / (1 + exp(least(1.5976D * z + 0.070566D * z * z * z, 700D)))", z=z)


def _chi_squared_tail(statistic: str, freedom: str) -> str:
    """The upper tail of the chi-squared distribution, by the cube root of Wilson and Hilferty (1931)."""
    return let(
        _normal_tail(
            f"(cbrt(({statistic}) / df) - 1 + 2 / (9 * df)) / sqrt(2 / (9 * df))"
        ),
        df=freedom,
    )


def randomness_tests(token: str) -> str:
    """The p-values of ``token`` under uniform chance: ``symbols``, ``classes``, ``runs`` and ``serial``."""
    squared_counts = total(
        "split(alphabet, '')", "pow(n - length(replace(tested, x, '')), 2)"
    )
    class_fit = total(
        "shares", "pow(size(filter(kinds, kind -> kind = i)) - n * x, 2) / (n * x)"
    )
    repeats = total("kinds", "i > 0 AND x = get(kinds, i - 1)")
    repeats_variance = (
        "(n - 1) * twice * (1 - twice) + 2 * (n - 2) * (thrice - twice * twice)"
    )
    covariance = total("centred", "x * zeroifnull(get(centred, i - 1))")
    p_values = {
        "symbols": _chi_squared_tail(f"k / n * {squared_counts} - n", "k - 1"),
        "classes": _chi_squared_tail(class_fit, "size(shares) - 1"),
        "runs": _normal_tail(
            f"({repeats} - (n - 1) * twice) / sqrt({repeats_variance})"
        ),
        "serial": "2 * "
        + _normal_tail(f"abs({covariance}) / ((k * k - 1) / 12 * sqrt(n - 1))"),
    }
    return let(
        f"named_struct({', '.join(f'{literal(name)}, {p}' for name, p in p_values.items())})",
        tested=token,
        encoding=_detect_encoding("tested"),
        alphabet="array_join(encoding, '')",
        n="double(length(tested))",
        k="double(length(alphabet))",
        shares="transform(encoding, symbols -> length(symbols) / k)",
        twice=total("shares", "x * x"),
        thrice=total("shares", "x * x * x"),
        characters="split(tested, '')",
        kinds="transform(characters, c -> array_position(transform(encoding, s -> contains(s, c)), true) - 1)",
        centred="transform(characters, c -> instr(alphabet, c) - (k + 1) / 2)",
    )


def _fisher_combined_p_value(tests: str) -> str:
    """One p-value from the four of :func:`randomness_tests`."""
    halved = f"-ln({tests}.symbols) - ln({tests}.classes) - ln({tests}.runs) - ln({tests}.serial)"
    return let("exp(-h) * (1 + h + h * h / 2 + h * h * h / 6)", h=halved)


def _filter_random_candidates(false_discovery_rate: float) -> str:
    """The ``candidates`` that their ``tests`` do not discover to be patterned."""
    below_line = f"filter(sort_array(weighted), (q, i) -> q <= {false_discovery_rate}D * (i + 1) / size(weighted))"
    return let(
        "filter(candidates, (s, i) -> weighted[i] > cutoff)",
        mean_weight=f"{total('candidates', '1 / length(x.value)')} / greatest(size(candidates), 1)",
        weighted=f"transform(tests, (t, i) -> {_fisher_combined_p_value('t')} * length(candidates[i].value) * mean_weight)",
        cutoff=f"coalesce(array_max({below_line}), -1D)",
    )


def _with_secrets(
    docs: DataFrame, text_column: str, false_discovery_rate: float
) -> DataFrame:
    """Each whole ``row`` with its ``secrets``. A random span is left out where a span before it covers it."""
    fixed = [
        _find_spans("text", pattern, place) for place, pattern in enumerate(PATTERNS)
    ]
    news = f"filter(ordered, (s, i) -> s.kind != '{CANDIDATE_PATTERN.kind}' OR s.end > covered[i])"
    listed = let(news, covered=prefix_scan("ordered.end", "greatest(so_far, x)"))
    return (
        docs.select(
            struct("*").alias("row"), coalesce(text_column, lit("")).alias("text")
        )
        .selectExpr(
            "*",
            f"{_find_spans('text', CANDIDATE_PATTERN, len(PATTERNS))} AS candidates",
        )
        .selectExpr(
            "*",
            f"transform(candidates, candidate -> {randomness_tests('candidate.value')}) AS tests",
        )
        .selectExpr(
            "row",
            f"sort_array(concat({', '.join(fixed)}, {_filter_random_candidates(false_discovery_rate)})) AS ordered",
        )
        .selectExpr("row", f"if(size(ordered) = 0, array(), {listed}) AS secrets")
    )


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: its id and the ``secrets`` of its whole text as (kind, start, end), by start and then by kind as listed.

    Offsets count code points from 0, and the end is excluded. An assignment starts at its name. A null or empty text
    has no secrets. No secret's value is copied into the result, and nothing is shuffled.
    """
    scanned = _with_secrets(
        docs.select(id_column, text_column), text_column, false_discovery_rate
    )
    spans = expr(
        "transform(secrets, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end))"
    )
    return scanned.select(
        scanned["row"][id_column].alias(id_column), spans.alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    text_column: str = "text",
) -> DataFrame:
    """Every row of ``docs``, with one ``mask`` in place of each secret or run of overlapping ones; null stays null.

    An assignment keeps its name and loses its value.
    """
    text = f"row.`{text_column}`"
    value_start = "s.end - length(s.value)"
    up_to_mask = f"concat(substring({text}, masked[i] + 1, {value_start} - masked[i]), {literal(mask)})"
    masks = f"array_join(transform(secrets, (s, i) -> if({value_start} >= masked[i], {up_to_mask}, '')), '')"
    redacted = let(
        f"concat({masks}, substring({text}, element_at(masked, -1) + 1))",
        masked=prefix_scan("secrets.end", "greatest(so_far, x)"),
    )
    scanned = _with_secrets(docs, text_column, false_discovery_rate)
    columns = {name: scanned["row"][name] for name in docs.columns}
    columns[text_column] = expr(f"if(size(secrets) = 0, {text}, {redacted})")
    return scanned.select(*(column.alias(name) for name, column in columns.items()))
