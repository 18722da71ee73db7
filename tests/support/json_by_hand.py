"""Pure Python reference implementation of the JSON feed parsing rules, applied one message at a time."""

import json
import re
from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StructType

from tillroll.schema import TICKET_SCHEMA

BAD_JSON = object()

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def parse(body: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return BAD_JSON


def parse_status_and_ticket(body: str | None) -> tuple[str, dict | None]:
    root = parse(body)
    if root is BAD_JSON:
        return "bad_json", None
    if not isinstance(root, dict) or not isinstance(root.get("trans"), dict):
        return "no_trans", None
    return "loaded", _cast_value(root["trans"], TICKET_SCHEMA)


def _cast_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, StructType):
        is_object = isinstance(value, dict)
        return (
            {
                field.name: _cast_value(value.get(field.name), field.dataType)
                for field in data_type
            }
            if is_object
            else None
        )
    if isinstance(data_type, ArrayType):
        elements = [value] if isinstance(value, dict) else value
        return (
            [_cast_value(element, data_type.elementType) for element in elements]
            if isinstance(elements, list)
            else None
        )
    if not isinstance(data_type, DoubleType | LongType):
        is_integral = type(value) is int or (
            type(value) is float and value.is_integer()
        )
        return (
            str(int(value))
            if is_integral
            else value if isinstance(value, str) else None
        )
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        value = float(value) if "." in value else int(value)
    if type(value) not in (int, float):
        return None
    if isinstance(data_type, DoubleType):
        return float(value)
    return int(value) if value == int(value) and abs(value) < 2**63 else None


def walk_json(value: object, path: str | None = None) -> Iterator[tuple[str, str]]:
    """Recursively yield the path and JSON type of every nested value."""
    if isinstance(value, dict):
        children = [
            (name if path is None else f"{path}.{name}", child)
            for name, child in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    for child_path, child in children:
        yield child_path, _JSON_TYPES.get(type(child), "null")
        yield from walk_json(child, child_path)
