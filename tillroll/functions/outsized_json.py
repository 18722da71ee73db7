"""Handle valid JSON that exceeds Spark's parser limits: deep nesting, or very long keys, strings or numbers.

Such bodies are rare. A cheap check detects them, and only those are parsed in Python, with a non-recursive parser.
"""

import json
import re
import sys
from collections.abc import Iterator
from decimal import Context, Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Conservative limits within which Spark's parser and VARIANT type lose no data.
_MAX_DEPTH = 200
_MAX_KEY_LENGTH = 20_000
_MAX_STRING_LENGTH = 4_000_000
_MAX_DIGITS = 38

_TYPICAL_DEPTH = 8
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_TOKEN_PATTERN = re.compile(
    rf"{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[^ \t\r\n]"
)


def is_oversized(text: Column) -> Column:
    """Check whether the text may exceed a parser limit. Can return false positives, but no false negatives."""
    # Strip everything but brackets, then remove the innermost pairs level by level, so that a long but
    # shallow ticket reduces to an empty string.
    brackets = regexp_replace(text, rf'{_STRING_PATTERN}|[^"\[\]{{}}]++', "")
    for _ in range(_TYPICAL_DEPTH):
        brackets = regexp_replace(brackets, r"\[\]|\{\}", "")
    n_bytes = octet_length(text)
    n_open_brackets = n_bytes - octet_length(replace(replace(text, lit("{")), lit("[")))
    too_deep = (n_open_brackets > _MAX_DEPTH) & (length(brackets) > _MAX_DEPTH)
    has_long_key = (n_bytes > _MAX_KEY_LENGTH) & text.rlike(
        rf'(?<!\\)"(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH},}}+"\s*:'
    )
    return coalesce(
        (n_bytes > _MAX_STRING_LENGTH)
        | too_deep
        | has_long_key
        | text.rlike(rf"\d{{{_MAX_DIGITS}}}"),
        lit(False),
    )


def sanitize_json(text: Column) -> Column:
    """Rewrite valid but oversized JSON to fit Spark's limits, leaving any other text unchanged.

    Oversized integers become quoted digit strings. Other values over the limits become null, and
    entries with oversized keys are dropped.
    """

    def sanitize(body: str | None) -> str | None:
        try:
            return body and json.dumps(_enforce_limits(load(body), _MAX_DEPTH))
        except ValueError:
            return None

    @arrow_udf("string")
    def sanitize_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(sanitize, bodies.to_numpy(zero_copy_only=False)), pa.string()
        )

    return coalesce(sanitize_udf(when(is_oversized(text), text)), text)


def extract_oversized_values(text: Column) -> Column:
    """Return a map of the full strings and numbers that `sanitize_json` nulls, keyed by JSON Pointer (e.g. /a/0/b)."""

    def extract(body: str | None) -> list[tuple[str, str]]:
        try:
            value = body and load(body)
        except ValueError:
            return []
        return list(_find_nulled_values(value, _enforce_limits(value, _MAX_DEPTH), ""))

    @arrow_udf("map<string, string>")
    def extract_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(extract, bodies.to_numpy(zero_copy_only=False)),
            pa.map_(pa.string(), pa.string()),
        )

    return extract_udf(text)


def load(text: str) -> object:
    """Parse JSON of any depth, returning numbers as decimals. Raise ValueError if the text is invalid."""
    # Each open array or object collects its tokens, with values wrapped in tuples, and is validated when it closes.
    stack = [[]]
    decimal_context = Context(prec=len(text) + 1, traps=[])
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append([token])
        elif token in ("]", "}") and len(stack) > 1:
            open_bracket, *tokens = stack.pop()
            stack[-1].append((_build_container(open_bracket + token, tokens),))
        elif token in (",", ":"):
            stack[-1].append(token)
        else:
            stack[-1].append(
                (
                    json.loads(
                        token,
                        parse_int=decimal_context.create_decimal,
                        parse_float=decimal_context.create_decimal,
                    ),
                )
            )
    match stack:
        case [[tuple((value,))]]:
            return value
    raise ValueError("The text is not one JSON value.")


def _build_container(brackets: str, tokens: list) -> list | dict:
    token_types = "".join(
        token if isinstance(token, str) else "s" if isinstance(token[0], str) else "v"
        for token in tokens
    )
    if brackets == "[]" and re.fullmatch("|[sv](?:,[sv])*+", token_types):
        return [value for (value,) in tokens[::2]]
    if brackets == "{}" and re.fullmatch("|s:[sv](?:,s:[sv])*+", token_types):
        return {key: value for (key,), (value,) in zip(tokens[::4], tokens[2::4])}
    raise ValueError("A list or object is malformed.")


def walk_json(
    root: dict, key_prefix: str, element_marker: str
) -> Iterator[tuple[str, object]]:
    """Yield (path, value) for every value nested in an object.

    In a path, `key_prefix` precedes each key and `element_marker` denotes an array element.
    """
    stack = [("", root)]
    while stack:
        path, value = stack.pop()
        if path:
            yield path, value
        if isinstance(value, dict):
            stack.extend(
                (path + key_prefix + key, child) for key, child in value.items()
            )
        elif isinstance(value, list):
            element_path = path + element_marker
            stack.extend((element_path, child) for child in value)


def _find_nulled_values(
    original: object, sanitized: object, pointer: str
) -> Iterator[tuple[str, str]]:
    match sanitized:
        case dict():
            for key, child in sanitized.items():
                yield from _find_nulled_values(
                    original[key],
                    child,
                    f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}",
                )
        case list():
            for index, child in enumerate(sanitized):
                yield from _find_nulled_values(
                    original[index], child, f"{pointer}/{index}"
                )
        case None if isinstance(original, str | Decimal):
            # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
            yield tuple(
                part.encode(errors="replace").decode()
                for part in (pointer, str(original))
            )


def _enforce_limits(value: object, max_depth: int) -> object:
    match value:
        case dict() if max_depth:
            return {
                key: _enforce_limits(child, max_depth - 1)
                for key, child in value.items()
                if len(key) < _MAX_KEY_LENGTH
            }
        case list() if max_depth:
            return [_enforce_limits(child, max_depth - 1) for child in value]
        case Decimal() if value.is_finite() and value == value.to_integral_value():
            return int(value) if value.adjusted() < _MAX_DIGITS else f"{value:.0f}"
        case Decimal() if value.copy_abs() < sys.float_info.max:
            return float(value)
        case str() if len(value) <= _MAX_STRING_LENGTH:
            return value
        case bool():
            return value
    return None
