"""Strict, lossless extraction of JSON object fields inside the JVM.

``from_json`` with string fields is fast, but it ignores trailing content, reformats fractional numbers, and cannot
distinguish ``true`` from ``"true"`` or an object from a string containing one. The object is therefore parsed inside
an envelope with a checksum. The rare row with an ambiguous value is parsed again with a marker prefixed to its strings
and numbers, which identifies their type and preserves their original text.
"""

from collections.abc import Collection

from gavel.functions.sql import is_one_of, literal, matches

IS_OBJECT = "_plain IS NOT NULL"

_BOOLEANS = ("true", "false")
_SCALAR_MARKER = "="
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:\d[\d.eE+-]*+|Infinity)|NaN"
# Match from the end of the previous match to the next string or numeric field value, skipping whole strings.
_NEXT_SCALAR = rf'\G((?:"{_STRING_BODY}"|[^":]++|:(?!\s*+(?:"|{_NUMBER})))*+:\s*+)(?:"({_STRING_BODY})"|({_NUMBER}))'
_MARKED_SCALAR = f'$1"{_SCALAR_MARKER}$2$3"'
_UNLIMITED_PARSER_OPTIONS = ", ".join(
    f"'{limit}', '{2**31 - 1}'"
    for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")
)
_OPTIONS = f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken', {_UNLIMITED_PARSER_OPTIONS})"
# The parser's key length limit of 50,000 is not configurable, so long keys are truncated before parsing.
_MAX_KEY_LENGTH = 12_000
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY = rf'"{_CHARACTER}{{{_MAX_KEY_LENGTH + 1},}}+"\s*+:'
_NEXT_LONG_KEY = rf'\G((?:[^"]++|(?!{_LONG_KEY})"{_STRING_BODY}")*+"{_CHARACTER}{{{_MAX_KEY_LENGTH}}}+){_CHARACTER}++("\s*+:)'


def _truncate_long_keys(json: str) -> str:
    return f"if(octet_length({json}) > 50000, regexp_replace({json}, {literal(_NEXT_LONG_KEY)}, '$1$2'), {json})"


def object_keys(json: str) -> str:
    """Return the keys of the object ``json``, including those with null values."""
    return f"map_keys(from_json({_truncate_long_keys(json)}, 'MAP<STRING, STRING>', map({_UNLIMITED_PARSER_OPTIONS})))"


def build_field_projections(
    json: str, keys: Collection[str], verbatim_keys: Collection[str] = ()
) -> list[dict[str, str]]:
    """Build the projections to apply, in order, before the expressions below can read ``keys`` from ``json``.

    Duplicate keys keep their last value. Numbers keep their original text for ``verbatim_keys``, and otherwise only
    their value.
    """
    schema = "STRUCT<" + ", ".join(f"`{key}`: STRING" for key in keys) + ">"
    checksum = f"xxhash64({json})"
    envelope = f"""concat('{{"items":[', {_truncate_long_keys(json)}, '],"seal":', {checksum}, '}}')"""
    parsed_envelope = f"from_json({envelope}, 'items ARRAY<{schema}>, seal BIGINT, broken STRING', {_OPTIONS})"
    is_valid = f"_envelope.broken IS NULL AND _envelope.seal = {checksum} AND size(_envelope.items) = 1"

    ambiguity_checks = []
    for key in keys:
        value = f"_plain.`{key}`"
        ambiguity_checks += [
            _starts_with_any(value, '{["'),
            is_one_of(value, _BOOLEANS),
        ]
        if key in verbatim_keys:
            ambiguity_checks.append(
                f"contains({value}, '.') AND {matches(value, _NUMBER)}"
            )
    marked_json = f"regexp_replace({_truncate_long_keys(json)}, {literal(_NEXT_SCALAR)}, {literal(_MARKED_SCALAR)})"
    return [
        {"_envelope": parsed_envelope},
        {"_plain": f"if({is_valid}, get(_envelope.items, 0), NULL)"},
        {
            "_marked": f"if({' OR '.join(ambiguity_checks)}, from_json({marked_json}, '{schema}', {_OPTIONS}), NULL)"
        },
    ]


def text(key: str) -> str:
    """Return a string field unchanged and any other field as JSON text; null if the field is missing or null."""
    return f"if(startswith(_marked.`{key}`, '{_SCALAR_MARKER}'), substr(_marked.`{key}`, 2), _plain.`{key}`)"


def is_nested(key: str) -> str:
    """Check whether the field is an object or an array."""
    return "(" + _starts_with_any(f"_marked.`{key}`", "{[") + ") IS TRUE"


def _starts_with_any(value: str, prefixes: str) -> str:
    return " OR ".join(f"startswith({value}, {literal(prefix)})" for prefix in prefixes)
