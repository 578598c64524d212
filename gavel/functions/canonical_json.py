"""JSON parsing and canonical serialization in Python, with no limit on nesting depth or number length."""

import json
import sys
from collections.abc import Callable

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENCODER = json.JSONEncoder(sort_keys=True, ensure_ascii=False, check_circular=False)


def parse(text: str):
    """Parse ``text`` as a single JSON value, raising ``ValueError`` if it is invalid."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        raise
    except (RecursionError, ValueError):
        decoder = json.JSONDecoder()
        decoder.scan_once = json.scanner.py_make_scanner(decoder)
        return _call_without_limits(decoder.decode, text)


def write(value) -> str:
    """Serialize ``value`` with recursively sorted keys, fixed spacing and the shortest representation of each float."""
    try:
        return _ENCODER.encode(value)
    except (RecursionError, ValueError):
        return _call_without_limits(_encode_iteratively, value)


def _encode_iteratively(value) -> str:
    if isinstance(value, list):
        return (
            "[" + ", ".join([_encode_iteratively(element) for element in value]) + "]"
        )
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                [
                    f"{write(key)}: {_encode_iteratively(value[key])}"
                    for key in sorted(value)
                ]
            )
            + "}"
        )
    return _ENCODER.encode(value)


def _call_without_limits(func: Callable, arg):
    """Call ``func`` with the recursion and integer digit limits temporarily lifted.

    Only the json module's C code has a fixed depth limit; pure Python code can be allowed any depth.
    """
    recursion_limit = sys.getrecursionlimit()
    max_digits = sys.get_int_max_str_digits()
    sys.setrecursionlimit(2**30)
    sys.set_int_max_str_digits(0)
    try:
        return func(arg)
    finally:
        sys.setrecursionlimit(recursion_limit)
        sys.set_int_max_str_digits(max_digits)
