"""JSON values under a typed layout that loses nothing.

Every struct has one more field, `_rest`, a map with the members that have no field or do not fit theirs.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    is_variant_null,
    isnull,
    lit,
    map_filter,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType, VariantType

REST_FIELD = "_rest"


def apply_layout(value: Column, layout: DataType) -> Column:
    """A VARIANT under the layout, or null if it does not fit. A lone object fits a list, as its only element."""
    match layout:
        case StructType():
            return _let(
                value.try_cast("map<string, variant>"),
                lambda members: _apply_struct_layout(members, layout),
            )
        case ArrayType():
            lone = when(
                value.try_cast("map<string, variant>").isNotNull(), array(value)
            )
            return _let(
                coalesce(value.try_cast("array<variant>"), lone),
                lambda items: _apply_array_layout(items, layout),
            )
        case VariantType():
            return when(~is_variant_null(value), value)
        case DoubleType():
            kind = schema_of_variant(value)
            number = value.try_cast(layout)
            exact = "decimal(38, 20)"
            keeps_digits = kind.rlike("^(BIGINT|DECIMAL)") & (
                number.try_cast(exact) == value.try_cast(exact)
            )
            return when((kind == "DOUBLE") | keeps_digits, number)
    return when(
        schema_of_variant(value) == layout.simpleString().upper(),
        value.try_cast(layout),
    )


def layout_to_json(value: Column, layout: DataType) -> Column:
    """The JSON text of a result of `laid_out`, with the members of each `_rest` back in their places."""
    match layout:
        case StructType():
            fields = [
                concat(
                    lit(f"{json.dumps(f.name)}:"),
                    layout_to_json(value[f.name], f.dataType),
                )
                for f in layout
            ]
            rest = when(
                size(value[REST_FIELD]) > 0,
                regexp_replace(to_json(value[REST_FIELD]), r"\A\{|\}\z", ""),
            )
            return when(
                value.isNotNull(),
                concat(lit("{"), concat_ws(",", *fields, rest), lit("}")),
            )
        case ArrayType():
            items = transform(
                value, lambda item: layout_to_json(item, layout.elementType)
            )
            return concat(lit("["), array_join(items, ",", "null"), lit("]"))
    return to_json(value.cast("variant"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once, however often it is used."""
    return get(transform(array(value), use), 0)


def _apply_struct_layout(members: Column, layout: StructType) -> Column:
    def with_rest(fields: Column) -> Column:
        filled = array(*(when(fields[name].isNotNull(), name) for name in layout.names))
        rest = _let(
            filled,
            lambda names: map_filter(
                members, lambda name, _: array_position(names, name) == 0
            ),
        )
        return struct(
            *(fields[name].alias(name) for name in layout.names), rest.alias(REST_FIELD)
        )

    fields = struct(
        *(
            apply_layout(members[field.name], field.dataType).alias(field.name)
            for field in layout
        )
    )
    return when(
        members.isNotNull(),
        _let(fields, with_rest) if layout.names else struct(members.alias(REST_FIELD)),
    )


def _apply_array_layout(items: Column, layout: ArrayType) -> Column:
    def if_all_fit(typed: Column) -> Column:
        return when(
            size(F.filter(typed, isnull)) == size(F.filter(items, is_variant_null)),
            typed,
        )

    return _let(
        transform(items, lambda item: apply_layout(item, layout.elementType)),
        if_all_fit,
    )
