"""Readers for the five input tables in a data directory, and for observations in CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.schema import (
    DEMAND_HISTORY_SCHEMA,
    DEMAND_SHEET_SCHEMA,
    DOCUMENT_SCHEMA,
    OBSERVATION_SCHEMA,
    RAW_FEED_SCHEMA,
    REVISION_SCHEMA,
)


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def read_transactions(
    spark: SparkSession, data_dir: str, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Read the transaction documents for all sites."""
    return _read_table(spark, data_dir, "pos_transactions", schema)


def read_revisions(
    spark: SparkSession, data_dir: str, schema: StructType = REVISION_SCHEMA
) -> DataFrame:
    """Read document revisions (updates and deletes)."""
    return _read_table(spark, data_dir, "pos_revisions", schema)


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON tickets sent by the sites, which may include duplicate deliveries."""
    return _read_table(spark, data_dir, "pos_raw_feed", RAW_FEED_SCHEMA)


def read_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed observations for the quantity model."""
    return _read_table(spark, data_dir, "demand_history", DEMAND_HISTORY_SCHEMA)


def read_demand_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw observations for the quantity model, with one CSV file's contents per row."""
    return _read_table(spark, data_dir, "demand_sheets", DEMAND_SHEET_SCHEMA)


def read_observation_files(spark: SparkSession, path: str) -> DataFrame:
    """Read observation CSVs of any size that share a header. Columns resolve by name; invalid numbers become null."""
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, escape='"')
    return raw_df.select(
        *(
            name if name == "Day" else col(name).try_cast("double")
            for name in OBSERVATION_SCHEMA.names
        )
    )
