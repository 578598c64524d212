"""Unicode-aware trimming and casing. Spark's built-in ``trim`` and ``initcap`` only recognize the ASCII space."""

import re
import string

from gavel.functions.sql import literal, matches

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java matches an enumerated class of Latin-1 characters with one table lookup, but checks ranges sequentially.
_SPACE = r"\p{IsWhite_Space}"
_PUNCTUATION = re.escape(string.punctuation.replace("'", ""))
_CAPITALS_AND_DIGITS = "".join(
    char for char in map(chr, range(256)) if char.isupper() or char.isdecimal()
)

# Match a word and its trailing separators. Whitespace at either end of the text is never matched, so it is trimmed.
_WORD = (
    rf"(?!{_SPACE})[^{_PUNCTUATION}{_SPACE}]*+[{_PUNCTUATION}]*+(?:{_SPACE}++(?!\z))?"
)
_ALREADY_TITLE_CASE = rf"(?:[{_CAPITALS_AND_DIGITS}][{_CAPITALS_AND_DIGITS.lower()}']*(?:[ &.,/-]+|\z))++(?<! )"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def upper_case(text: str) -> str:
    """Trim ``text`` and convert it to upper case."""
    return f"upper({trim(text)})"


def title_case(text: str) -> str:
    """Trim and title-case ``text``, splitting words on whitespace and ASCII punctuation other than the apostrophe.

    Most values are already in title case, and detecting that is several times cheaper than converting word by word.
    """
    words = f"regexp_extract_all({text}, {literal(_WORD)}, 0)"
    title_cased = f"array_join(transform({words}, word -> concat(upper(left(word, 1)), lower(substr(word, 2)))), '')"
    return f"if({matches(text, _ALREADY_TITLE_CASE)}, {text}, {title_cased})"
