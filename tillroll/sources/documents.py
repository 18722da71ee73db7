"""Readers for transaction documents from any Spark source: Parquet, a JSON export, or a database connector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillroll.functions.json_typing import (
    conform_to_schema,
    is_valid_json,
    extract_shallow_value,
    parse_wrapped_json,
)
from tillroll.schema import DOCUMENT_SCHEMA


def read_documents(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    site: str | None = None,
) -> DataFrame:
    """Read documents with `DOCUMENT_SCHEMA`, optionally filtered to one site."""
    return scope_to_site(
        load_with_schema(
            spark.read.options(**(options or {})), path, source_format, DOCUMENT_SCHEMA
        ),
        site,
    )


def load_with_schema(
    reader: DataFrameReader | DataStreamReader,
    path: str | None,
    source_format: str,
    schema: StructType,
) -> DataFrame:
    """Load a batch or stream with an explicit schema. 'json' means JSON Lines; a malformed line raises an error."""
    if source_format == "json":
        return _parse_json_lines(reader.text(path), schema)
    return reader.load(path, source_format, schema)


def scope_to_site(documents: DataFrame, site: str | None) -> DataFrame:
    """Filter documents to `site`. If it is None, keep all sites and require a non-null `site_id`.

    A null `site_id` defaults to the given site, because a source with one collection per site does
    not repeat the site in each document.
    """
    if site is None:
        missing_site_error = raise_error(
            "A document has no site_id; say which site the source belongs to."
        )
        return documents.withColumn("site_id", coalesce("site_id", missing_site_error))
    matches_site = col("site_id").isNull() | (col("site_id") == site)
    return documents.filter(matches_site).withColumn("site_id", lit(site))


def _parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON Lines. Spark's JSON reader would silently drop quoted numbers and unwrapped single-element arrays."""
    line, parsed = col("value"), col("parsed")
    parse_error = raise_error(concat(lit("A line is not valid JSON in "), "file"))
    shallow_value = when(
        is_valid_json(parsed, line), extract_shallow_value(parsed, schema)
    ).otherwise(parse_error)
    return (
        lines.filter(trim(line) != "")
        .select(
            line,
            parse_wrapped_json(line).alias("parsed"),
            col("_metadata.file_path").alias("file"),
        )
        .select(shallow_value.alias("document"))
        .select(inline(array(conform_to_schema(col("document"), schema))))
    )
