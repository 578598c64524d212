"""Helpers for building Spark SQL fragments."""

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the strings in ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the Java regular expression ``pattern``."""
    anchored = rf"^(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def map_lookup(key: str, mapping: Mapping[str, str]) -> str:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    entries = ", ".join(
        f"{literal(source)}, {literal(target)}" for source, target in mapping.items()
    )
    return f"try_element_at(map({entries}), {key})"


def build_select_list(
    columns: Iterable[str], column_exprs: Mapping[str, str]
) -> list[str]:
    """Build a select list of ``columns``, replacing or adding those defined in ``column_exprs``."""
    select_exprs = {name: f"`{name}`" for name in columns}
    select_exprs.update(
        (name, f"{expr} AS `{name}`") for name, expr in column_exprs.items()
    )
    return list(select_exprs.values())


def build_select_list_no_pushdown(
    columns: Iterable[str], column_exprs: Mapping[str, str]
) -> list[str]:
    """Like :func:`build_select_list`, but block predicate pushdown for expensive expressions, whose columns come last.

    Spark pushes a filter below a projection by copying the projected expression into each predicate, which would
    parse a value three times. A filter cannot be pushed below the generator that produces its columns, here a
    single-row ``inline``.
    """
    passthrough_cols = [f"`{name}`" for name in columns if name not in column_exprs]
    return [
        *passthrough_cols,
        f"inline(array(struct({', '.join(build_select_list([], column_exprs))})))",
    ]
