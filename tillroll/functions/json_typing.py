"""Strict JSON parsing and lenient type casting, built on Spark's VARIANT type so that it runs in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    regexp_substr,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

# Must be set while parsing executes. Duplicate keys in an object are valid, and the last value is kept.
# Shredding is disabled because keys that differ only in case cannot become Parquet columns.
JSON_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.variant.writeShredding.enabled": "false",
}

INTEGER_PATTERN = r"^-?\d+\z"
DECIMAL_PATTERN = r"^-?\d+(?:\.\d+)?\z"
_INTEGER_PART_PATTERN = r"^-?\d+(?=(?:\.0+)?\z)"


def parse_wrapped_json(text: Column) -> Column:
    """Wrap the text in a JSON array, `[text, checksum]`, and parse it as a VARIANT.

    Spark's parser stops after the first value and ignores trailing content. The parser only reaches
    the checksum if the text is exactly one JSON value, which is what `is_valid_json` checks.
    """
    wrapped = concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    return try_parse_json(wrapped)


def is_valid_json(parsed: Column, text: Column) -> Column:
    """Check whether `text` is valid JSON, given its `parse_wrapped_json` result. If so, its value is at `$[0]`."""
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a VARIANT, returning null unless it is exactly one JSON value."""

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(is_valid_json(parsed, text), variant_get(parsed, "$[0]", "variant"))

    return get(transform(array(parse_wrapped_json(text)), unwrap_if_valid), 0)


def extract_shallow_value(parsed: Column, target_type: DataType) -> Column:
    """Extract the value from a `parse_wrapped_json` result, cast to the type that `conform_to_schema` expects."""
    return variant_get(parsed, "$[0]", "variant").try_cast(shallow_schema(target_type))


def shallow_schema(target_type: DataType) -> DataType:
    """Return the target type with nested structs preserved and every array and scalar replaced by VARIANT."""
    if isinstance(target_type, StructType):
        return StructType(
            [
                StructField(field.name, shallow_schema(field.dataType))
                for field in target_type
            ]
        )
    return VariantType()


def cast_scalar(value: Column, target_type: DataType) -> Column:
    """Cast a VARIANT scalar to the target type, returning null if it is incompatible.

    Numeric types also accept quoted plain decimals, and the string type also accepts whole numbers.
    """
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    # A number with an exponent is parsed as a double, which may cast to a string in scientific notation.
    double_digits = when(
        value.try_cast("double") % 1 == 0,
        format_string("%.0f", value.try_cast("double")),
    )
    digits = when(variant_type == "DOUBLE", double_digits).otherwise(
        regexp_substr(text, lit(_INTEGER_PART_PATTERN))
    )
    match target_type:
        case StringType():
            return when(variant_type == "STRING", text).otherwise(digits)
        case LongType():
            return digits.try_cast(target_type)
        case DoubleType():
            return when(
                ~variant_type.isin("STRING", "BOOLEAN") | text.rlike(DECIMAL_PATTERN),
                value.try_cast(target_type),
            )
        case BooleanType():
            return when(variant_type == "BOOLEAN", value.try_cast(target_type))
        case TimestampNTZType():
            return when(variant_type == "STRING", text.try_cast(target_type))
    raise TypeError(f"JSON cannot be typed as {target_type.simpleString()}")


def conform_to_schema(value: Column, target_type: DataType) -> Column:
    """Recursively cast a value of type `shallow_schema(target_type)` to the target type.

    A single object in place of an array is treated as a one-element array. An incompatible value
    becomes null without affecting other values.
    """
    if isinstance(target_type, StructType):
        fields = [
            conform_to_schema(value[field.name], field.dataType).alias(field.name)
            for field in target_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(target_type, ArrayType):
        element_type = target_type.elementType
        return transform(
            _coerce_to_array(value, element_type),
            lambda item: conform_to_schema(item, element_type),
        )
    return cast_scalar(value, target_type)


def _coerce_to_array(value: Column, element_type: DataType) -> Column:
    items = value.try_cast(ArrayType(shallow_schema(element_type)))
    if not isinstance(element_type, StructType):
        return items
    single_object = value.try_cast(shallow_schema(element_type))
    return coalesce(items, when(single_object.isNotNull(), array(single_object)))
