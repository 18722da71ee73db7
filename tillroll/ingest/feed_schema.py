"""Profile the sites' feed and infer its schema, so that it can be loaded or queried without a declared one."""

import re
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tillroll.functions.json_layout import REST_FIELD, layout_to_json, apply_layout
from tillroll.functions.json_typing import JSON_SETTINGS, parse_strict_json
from tillroll.functions.outsized_json import is_oversized, sanitize_json
from tillroll.ingest.raw_feed import deduplicate_messages
from tillroll.operators.json_shapes import (
    MAX_NATIVE_DEPTH,
    PathNotation,
    count_path_types,
)
from tillroll.runtime import materialize, new_scratch_path, session_defaults
from tillroll.sources.tables import read_raw_feed

# Control characters delimit path steps because field names can contain dots and brackets.
_PATH_NOTATION = PathNotation(member="\x1f", element="\x1e", integers=True)
_PATH_STEP_PATTERN = re.compile("\x1e|\x1f[^\x1e\x1f]*")
_SCALAR_TYPES = {
    ("string",): "string",
    ("boolean",): "boolean",
    ("integer",): "bigint",
    ("number",): "double",
    ("integer", "number"): "double",
}
_ENVELOPE_COLUMNS = ("msg_id", "site_id", "received_at")


class TypeObservation(NamedTuple):
    """The number of occurrences of a JSON type at a relative path."""

    steps: list[str]
    json_type: str
    n_values: int


def profile_fields(feed_df: DataFrame) -> DataFrame:
    """Return counts and the first-seen time for each field path and JSON type in the messages."""
    messages_df = deduplicate_messages(feed_df).withColumn(
        "unparsed", when(is_oversized(col("body")), col("body"))
    )
    with session_defaults(feed_df.sparkSession, JSON_SETTINGS):
        value = when(isnull("unparsed"), parse_strict_json(col("body")))
        path_types_df = count_path_types(
            messages_df.select("received_at", "unparsed", value.alias("value")),
            PathNotation(),
        )
    n_non_null_types = count_if(col("json_type") != "null").over(
        Window.partitionBy("path")
    )
    return path_types_df.withColumn("conflicting", n_non_null_types > 1)


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each `body` once into the VARIANT column `value` (null for invalid JSON) and materialize the result.

    `body` is retained only where the value is not an object or may be missing data that exceeded Spark's limits.
    """
    body = col("body")
    needs_raw_body = col("value").try_cast(
        "map<string, variant>"
    ).isNull() | is_oversized(body)
    with session_defaults(messages_df.sparkSession, JSON_SETTINGS):
        parsed_df = messages_df.withColumn("value", sanitize_json(body)).withColumn(
            "value", parse_strict_json(col("value"))
        )
        return materialize(parsed_df.withColumn("body", when(needs_raw_body, body)))


def infer_schema(parsed_df: DataFrame, max_paths: int = 300) -> StructType:
    """Infer a schema from all objects in `value`, without sampling.

    Spark's built-in inference falls back to string on a type conflict, so a single {"trans": "pending"} would turn
    every ticket into a string. Here each field takes its most frequent shape, and mixed-type scalars become VARIANT.
    Only the `max_paths` most frequent paths become fields, in case a sender uses data values as keys. These choices
    only determine whether a value is stored in its own field or in the sibling `_rest` field.
    """
    messages_df = parsed_df.selectExpr(
        "value",
        "string(NULL) AS unparsed",
        "CAST(NULL AS timestamp_ntz) AS received_at",
    )
    shallow_paths_df = count_path_types(messages_df, _PATH_NOTATION).filter(
        regexp_count("path", lit("[\x1e\x1f]")) < MAX_NATIVE_DEPTH
    )
    top_paths = shallow_paths_df.orderBy(desc("n_messages"), "path").take(max_paths)
    return _infer_struct(
        [
            TypeObservation(
                _PATH_STEP_PATTERN.findall(_PATH_NOTATION.member + path), json_type, n
            )
            for path, json_type, n, *_ in top_paths
        ]
    )


def _infer_type(observations: list[TypeObservation]) -> DataType:
    """Infer a value's type from the JSON types observed at its own path (no steps) and at nested paths."""
    type_counts = Counter()
    for steps, json_type, n_values in observations:
        if not steps and json_type != "null":
            type_counts[json_type] += n_values
    n_arrays = type_counts.pop("array", 0)
    n_objects = type_counts.pop("object", 0)
    if type_counts.total() > n_arrays + n_objects or not n_arrays + n_objects:
        return DataType.fromDDL(
            _SCALAR_TYPES.get(tuple(sorted(type_counts)), "variant")
        )
    if n_objects > n_arrays:
        return _infer_struct(observations)
    element_obs = [
        obs._replace(steps=obs.steps[1:])
        for obs in observations
        if obs.steps[:1] == [_PATH_NOTATION.element]
    ]
    object_field_obs = [
        obs
        for obs in observations
        if obs.steps[:1] not in ([], [_PATH_NOTATION.element])
    ]
    return ArrayType(
        _infer_type(
            [*element_obs, TypeObservation([], "object", n_objects), *object_field_obs]
        )
    )


def _infer_struct(observations: list[TypeObservation]) -> StructType:
    obs_by_field = defaultdict(list)
    for obs in observations:
        if obs.steps and obs.steps[0] != _PATH_NOTATION.element:
            obs_by_field[obs.steps[0].removeprefix(_PATH_NOTATION.member)].append(
                obs._replace(steps=obs.steps[1:])
            )
    # Spark field names are case-insensitive, so use the most frequent casing of each name.
    canonical_names = {
        name.lower(): name
        for name in reversed(obs_by_field)
        if name.lower() not in ("", REST_FIELD)
    }
    struct = StructType()
    for name in sorted(canonical_names.values()):
        struct.add(name, _infer_type(obs_by_field[name]))
    return struct


def load_with_inferred_schema(feed_df: DataFrame, target: str) -> DataFrame:
    """Deduplicate the messages, write each as a `document` with the inferred schema, and return the table.

    `is_json` flags valid bodies. `body` is stored only where the document cannot fully represent it. The
    returned table also has a `json` column with the text of each valid message, reconstructed from the stored data.
    """
    spark = feed_df.sparkSession
    parsed_df = parse_messages(deduplicate_messages(feed_df))
    schema = infer_schema(parsed_df)
    document = apply_layout(col("value"), schema).alias("document")
    output_df = parsed_df.select(
        *_ENVELOPE_COLUMNS, isnotnull("value").alias("is_json"), document, "body"
    )
    with session_defaults(spark, JSON_SETTINGS):
        output_df.write.parquet(target)
    json_text = when(
        col("is_json"), coalesce("body", layout_to_json(col("document"), schema))
    )
    return (
        spark.read.schema(output_df.schema)
        .parquet(target)
        .withColumn("json", json_text)
    )


def raw_feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's observed schema: the JSON types at each path, their counts and any type conflicts."""
    return profile_fields(read_raw_feed(spark, data_dir))


def raw_feed_inferred_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed with an inferred schema, print the schema, and return each stored document as JSON."""
    stored_df = load_with_inferred_schema(
        read_raw_feed(spark, data_dir), target or new_scratch_path(spark, "inferred")
    )
    stored_df.drop("json").printSchema()
    return stored_df.select(*_ENVELOPE_COLUMNS, col("json").alias("document"))
