"""Parse CSV files exported from spreadsheets into typed demand observations."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, isnull, posexplode, split, when
from pyspark.sql.types import DoubleType, StringType, StructField

from tillroll.functions.json_typing import DECIMAL_PATTERN, INTEGER_PATTERN
from tillroll.runtime import new_scratch_path
from tillroll.schema import OBSERVATION_SCHEMA
from tillroll.sources.partitions import read_partitions_or_empty, write_partitioned
from tillroll.sources.tables import read_demand_sheets

ACCEPTED = "accepted"

# Spark's CSV parser silently pads short lines and closes unterminated quotes, so validate each line's format first.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(OBSERVATION_SCHEMA) - 1}}}\z"
)
_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}


def split_sheet_lines(sheets_df: DataFrame) -> DataFrame:
    """Explode sheets into non-empty lines, skipping headers, and rebalance to avoid skew from large sheets."""
    lines_df = sheets_df.select(
        "sheet_id",
        "site_id",
        posexplode(split("csv_text", r"\r?\n")).alias("at", "line"),
    )
    return (
        lines_df.filter("at > 0 AND line != ''")
        .selectExpr("sheet_id", "at + 1 AS line_no", "site_id", "line")
        .hint("rebalance", "sheet_id", "line_no")
    )


def parse_sheets(sheets_df: DataFrame) -> DataFrame:
    """Return one row per line with its `status`, plus the typed values if 'accepted' or the raw `line` otherwise.

    Rejection reasons are checked in this order: 'field_count', 'missing' (an empty value), 'bad_number'.
    """
    string_schema = ", ".join(f"{name} string" for name in OBSERVATION_SCHEMA.names)
    fields, line = col("fields"), col("line")
    typed_df = (
        split_sheet_lines(sheets_df)
        .withColumn(
            "fields",
            when(
                line.rlike(_VALID_LINE_PATTERN),
                from_csv(line, string_schema, _CSV_OPTIONS),
            ),
        )
        .withColumns(
            {
                field.name: _cast_field(fields[field.name], field)
                for field in OBSERVATION_SCHEMA
            }
        )
    )
    status = (
        when(fields.isNull(), "field_count")
        .when(
            reduce(
                operator.or_,
                (fields[name].isNull() for name in OBSERVATION_SCHEMA.names),
            ),
            "missing",
        )
        .when(reduce(operator.or_, map(isnull, OBSERVATION_SCHEMA.names)), "bad_number")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("status") == ACCEPTED
    return typed_df.withColumn("status", status).select(
        "sheet_id",
        "line_no",
        "site_id",
        "status",
        *(
            when(is_accepted, col(name)).alias(name)
            for name in OBSERVATION_SCHEMA.names
        ),
        when(~is_accepted, line).alias("line"),
    )


def _cast_field(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return text
    number_pattern = (
        DECIMAL_PATTERN if field.dataType == DoubleType() else INTEGER_PATTERN
    )
    return when(text.rlike(number_pattern), text.try_cast(field.dataType))


def load_sheets(sheets_df: DataFrame, target: str) -> DataFrame:
    """Store each line in `table=observations` or `table=quarantine`, in one pass, and return both tables."""
    typed_df = parse_sheets(sheets_df)
    table = when(col("status") == ACCEPTED, "observations").otherwise("quarantine")
    write_partitioned(typed_df, target, {"table": table}, shuffle=False)
    return read_partitions_or_empty(
        sheets_df.sparkSession, target, "table=*", typed_df.schema
    )


def demand_sheets_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CSV sheets as typed observations, quarantine invalid lines, and return each line's outcome."""
    return load_sheets(
        read_demand_sheets(spark, data_dir), target or new_scratch_path(spark, "sheets")
    ).drop("line")
