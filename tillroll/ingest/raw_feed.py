"""Parse the sites' JSON messages into typed transaction documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_variant_get, when
from pyspark.sql.types import StructType

from tillroll.functions.amounts import array_sum
from tillroll.functions.json_typing import (
    JSON_SETTINGS,
    conform_to_schema,
    is_valid_json,
    shallow_schema,
    parse_wrapped_json,
)
from tillroll.functions.outsized_json import sanitize_json
from tillroll.operators.lines import (
    discount_amounts,
    item_count,
    line_field_array,
    payment_count,
    select_ticket_fields,
)
from tillroll.runtime import new_scratch_path, session_defaults
from tillroll.schema import RAW_FEED_SCHEMA, TICKET_SCHEMA
from tillroll.sources.partitions import (
    read_partitions_or_empty,
    site_partition,
    write_partitioned,
)
from tillroll.sources.tables import read_raw_feed

LOADED = "loaded"


def deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate messages by `msg_id`. Redeliveries are identical, so it does not matter which one is kept."""
    return feed_df.dropDuplicates(["msg_id"])


def parse_typed_messages(
    feed_df: DataFrame, ticket_schema: StructType = TICKET_SCHEMA
) -> DataFrame:
    """Add `status` and the typed `trans` to each message; `body` is kept only where there is no ticket.

    The status is 'loaded', 'bad_json', or 'no_trans' for valid JSON without a ticket object. Supports
    batch and streaming DataFrames, and must be executed with `JSON_SETTINGS` applied.
    """
    body, text, parsed, ticket = map(col, ("body", "text", "parsed", "ticket"))
    parsed_df = (
        feed_df.withColumn("text", sanitize_json(body))
        .withColumn("parsed", parse_wrapped_json(text))
        .withColumn(
            "ticket",
            try_variant_get(
                parsed, "$[0].trans", shallow_schema(ticket_schema).simpleString()
            ),
        )
    )
    status = (
        when(~is_valid_json(parsed, text), "bad_json")
        .when(ticket.isNull(), "no_trans")
        .otherwise(LOADED)
    )
    is_loaded = col("status") == LOADED
    return parsed_df.withColumn("status", status).select(
        "msg_id",
        "site_id",
        "received_at",
        "status",
        when(is_loaded, conform_to_schema(ticket, ticket_schema)).alias("trans"),
        when(~is_loaded, body).alias("body"),
    )


def typed_schema(ticket_schema: StructType = TICKET_SCHEMA) -> StructType:
    """Return a schema with the output columns of `parse_typed_messages`."""
    return (
        StructType([*RAW_FEED_SCHEMA])
        .add("status", "string")
        .add("trans", ticket_schema)
    )


def destination_table() -> Column:
    """Return the destination table name for a typed message, based on its status."""
    return when(col("status") == LOADED, "documents").otherwise("quarantine")


def load_feed(
    feed_df: DataFrame, target: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write deduplicated messages to `table=documents` or `table=quarantine` and return the rows of both.

    Both tables are partitioned by site and populated by a single write, so each body is parsed only once.
    """
    spark = feed_df.sparkSession
    with session_defaults(spark, JSON_SETTINGS):
        typed_df = parse_typed_messages(deduplicate_messages(feed_df))
        write_partitioned(
            typed_df,
            target,
            {"table": destination_table(), "site": site_partition()},
            mode,
        )
    return read_loaded_feed(spark, target)


def read_loaded_feed(spark: SparkSession, target: str) -> DataFrame:
    """Read the documents and quarantined messages written by `load_feed`."""
    return read_partitions_or_empty(spark, target, "table=*/site=*", typed_schema())


def as_documents(typed_df: DataFrame) -> DataFrame:
    """Project loaded messages to the stored document schema, so that any report can run on them."""
    loaded_df = typed_df.filter(col("status") == LOADED)
    return loaded_df.selectExpr(
        "msg_id AS doc_id", "site_id", "received_at AS loaded_at", "trans"
    )


def raw_feed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the JSON feed as typed documents, quarantine invalid messages, and return each message's outcome."""
    stored_df = load_feed(
        read_raw_feed(spark, data_dir), target or new_scratch_path(spark, "feed")
    )
    is_loaded = col("status") == LOADED
    return select_ticket_fields(stored_df).select(
        *[
            "msg_id",
            "site_id",
            "status",
            "tranType",
            "Date",
            "TxnNum",
            "CashierName",
            "WaitTime",
            "Total",
        ],
        when(is_loaded, item_count()).alias("n_lines"),
        when(is_loaded, payment_count()).alias("n_paylines"),
        array_sum(line_field_array("Qty")).alias("Qty"),
        array_sum(discount_amounts()).alias("DiscAmount"),
    )
