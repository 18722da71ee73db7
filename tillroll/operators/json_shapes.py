"""Count the paths and types that occur in JSON messages.

Built-in functions expand each message level by level within its row, so only counts are shuffled.
The rare messages that are too deep or too large for this fall back to Python, which produces the same counts.
"""

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    instr,
    lit,
    map_entries,
    map_from_arrays,
    schema_of_variant,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from tillroll.functions.outsized_json import load, walk_json
from tillroll.runtime import materialize

# Pickle the Python fallback by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NATIVE_DEPTH = 12

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
}


@dataclass(frozen=True)
class PathNotation:
    """The member prefix and array suffix used in paths, and whether integers are reported as a separate type."""

    member: str = "."
    element: str = "[]"
    integers: bool = False


def count_path_types(messages: DataFrame, notation: PathNotation) -> DataFrame:
    """Return the value count, message count and earliest `received_at` per non-root `path` and `json_type`.

    Each message is read from the text in `unparsed` if that is not null, otherwise from the parsed `value`.
    Only messages whose root is an object are counted.
    """
    null_items = lit(None).cast("array<variant>").alias("items")
    root = struct(lit("").alias("path"), _cast_to_members(col("value")), null_items)
    expanded = messages.select("*", array(root).alias("level_0"))
    levels = [f"level_{depth + 1}" for depth in range(MAX_NATIVE_DEPTH)]
    for level in levels:
        expanded = expanded.select(
            "*", _expand_child_nodes(col(expanded.columns[-1]), notation).alias(level)
        )

    # A shape is a "<type> <path>" string. It is emitted once per value and once more per message.
    fallback_json = coalesce("unparsed", when(size(levels[-1]) > 0, to_json("value")))
    shapes = transform(
        concat(*levels), lambda node: concat_ws(" ", node["type"], node["path"])
    )
    exploded = expanded.select(
        "received_at", fallback_json.alias("unusual"), shapes.alias("shapes")
    ).selectExpr(
        "received_at",
        "unusual",
        "size(shapes) AS n_shapes",
        "posexplode_outer(CASE WHEN unusual IS NULL THEN concat(shapes, array_distinct(shapes)) END) AS (at, shape)",
    )
    is_value = expr("(at < n_shapes) IS TRUE")
    counts = materialize(
        exploded.groupBy("shape", "unusual").agg(
            count_if(is_value).alias("n_values"),
            count_if(~is_value).alias("n_messages"),
            F.min("received_at").alias("first_received"),
        )
    )
    stats = counts.filter("shape IS NOT NULL").drop("unusual")
    fallback_df = counts.filter("unusual IS NOT NULL")
    if not fallback_df.isEmpty():
        stats = stats.union(
            fallback_df.mapInArrow(
                lambda batches: _walk(batches, notation), stats.schema
            )
        )
    path = substr("shape", instr("shape", " ") + 1 + len(notation.member))
    return stats.groupBy(
        path.alias("path"), substring_index("shape", " ", 1).alias("json_type")
    ).agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_messages").alias("n_messages"),
        F.min("first_received").alias("first_received"),
    )


def _cast_to_members(value: Column) -> Column:
    return value.try_cast("map<string, variant>").alias("members")


def _expand_child_nodes(nodes: Column, notation: PathNotation) -> Column:
    """Return the children of `nodes`, each with its path, type, and own object members or array elements."""

    def get_children(node: Column) -> Column:
        def build_child(segment: Column, value: Column) -> Column:
            items = value.try_cast("array<variant>").alias("items")
            return struct(
                concat(node["path"], segment).alias("path"),
                value.alias("value"),
                _cast_to_members(value),
                items,
            )

        entries = map_entries(node["members"])
        member_prefix = lit(notation.member)
        return coalesce(
            transform(
                entries,
                lambda entry: build_child(
                    concat(member_prefix, entry["key"]), entry["value"]
                ),
            ),
            transform(
                node["items"], lambda item: build_child(lit(notation.element), item)
            ),
            array(),
        )

    def add_json_type(node: Column) -> Column:
        scalar_types = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
        scalar_types |= {"BIGINT": "integer"} if notation.integers else {}
        type_map = map_from_arrays(
            lit(list(scalar_types)), lit(list(scalar_types.values()))
        )
        scalar_type = coalesce(
            try_element_at(type_map, schema_of_variant(node["value"])), lit("number")
        )
        json_type = (
            when(node["members"].isNotNull(), "object")
            .when(node["items"].isNotNull(), "array")
            .otherwise(scalar_type)
        )
        return struct(
            *(node[name].alias(name) for name in ("path", "members", "items")),
            json_type.alias("type"),
        )

    return transform(flatten(transform(nodes, get_children)), add_json_type)


def _walk(
    batches: Iterator[pa.RecordBatch], notation: PathNotation
) -> Iterator[pa.RecordBatch]:
    for message in (
        message for batch in batches for message in batch.to_struct_array()
    ):
        n_messages, shape_counts = message["n_messages"].as_py(), iter(
            _parse_path_types(message["unusual"].as_py(), notation).items()
        )
        while chunk := dict(islice(shape_counts, 256)):
            yield pa.record_batch(
                {
                    "shape": [
                        shape.encode(errors="replace").decode() for shape in chunk
                    ],
                    "n_values": [count * n_messages for count in chunk.values()],
                    **{
                        name: pa.repeat(message[name], len(chunk))
                        for name in ("n_messages", "first_received")
                    },
                }
            )


def _parse_path_types(body: str, notation: PathNotation) -> Counter[str]:
    def get_json_type(value: object) -> str:
        is_integer = (
            isinstance(value, Decimal)
            and value.as_tuple().exponent == 0
            and value.copy_abs() < 2**63
        )
        return (
            "integer" if is_integer and notation.integers else _TYPE_NAMES[type(value)]
        )

    try:
        root = load(body)
    except ValueError:
        return Counter()
    values = (
        walk_json(root, notation.member, notation.element)
        if isinstance(root, dict)
        else ()
    )
    return Counter(f"{get_json_type(value)} {path}" for path, value in values)
