"""Query any field of any document with SQL, without declaring a schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_variant_get

from tillroll.functions.outsized_json import extract_oversized_values
from tillroll.ingest.feed_schema import infer_schema, parse_messages
from tillroll.ingest.raw_feed import deduplicate_messages
from tillroll.reports.run import PREVIEW_ROWS, show_preview
from tillroll.sources.tables import read_raw_feed

VIEW_NAME = "sourceDocuments"

TRAFFIC_BY_LANE_SQL = rf"""
WITH found AS (
    SELECT
        site_id,
        trans:trHeader.register.lane AS lane,
        lower(try_cast(trans:trHeader.register.selfService AS string)) AS self_service,
        trans:receiptNote AS note,
        trans:trHeader.duration AS duration,
        long_values['/trans/trHeader/register/lane'] AS long_lane,
        long_values['/trans/receiptNote'] AS long_note,
        long_values['/trans/trHeader/duration'] AS long_duration
    FROM {VIEW_NAME}
),
typed AS (
    SELECT
        site_id,
        CASE
            WHEN long_lane IS NOT NULL THEN try_cast(regexp_extract(long_lane, r'^(-?\d+)(\.0+)?\z') AS bigint)
            WHEN schema_of_variant(lane) != 'DOUBLE'
                THEN try_cast(regexp_extract(try_cast(lane AS string), r'^(-?\d+)(\.0+)?\z') AS bigint)
            WHEN try_cast(lane AS double) % 1 = 0 THEN try_cast(lane AS bigint)
        END AS lane,
        CASE self_service WHEN 'true' THEN true WHEN 'false' THEN false END AS self_service,
        long_note IS NOT NULL OR (note IS NOT NULL AND NOT is_variant_null(note)) AS has_note,
        CASE
            WHEN long_duration RLIKE r'^-?\d+(\.\d+)?\z' THEN try_cast(long_duration AS double)
            WHEN schema_of_variant(duration) NOT IN ('STRING', 'BOOLEAN')
                OR try_cast(duration AS string) RLIKE r'^-?\d+(\.\d+)?\z'
            THEN try_cast(duration AS double)
        END AS duration
    FROM found
)
SELECT site_id, lane, self_service, count(*) AS n_docs, count_if(has_note) AS n_notes, avg(duration) AS AvgWaitTime
FROM typed
GROUP BY site_id, lane, self_service
"""


def register_undeclared(messages_df: DataFrame, preview: bool = False) -> None:
    """Register messages containing a ticket as the temp view `VIEW_NAME`, with `document` and `trans` as VARIANT.

    Strings and numbers too long for a VARIANT are nulled and exposed in the `long_values` map, under keys such as
    /trans/receiptNote. `body` holds the raw message wherever the VARIANT may be missing data, including deeply
    nested values, and is null in all other rows.

    If `preview` is set, print the inferred schema and the first few documents.
    """
    ticket = try_variant_get("value", "$.trans", "variant")
    documents_df = parse_messages(messages_df).withColumn("trans", ticket)
    documents_df = documents_df.filter(
        col("trans").try_cast("map<string, variant>").isNotNull()
    )
    view_df = documents_df.withColumnRenamed("value", "document").withColumn(
        "long_values", extract_oversized_values(col("body"))
    )
    view_df.createOrReplaceTempView(VIEW_NAME)
    if preview:
        print(infer_schema(documents_df).treeString())
        documents_df.drop("value").show(PREVIEW_ROWS, truncate=100)


def register_source(
    spark: SparkSession,
    path: str | None,
    source_format: str,
    options: Mapping[str, str],
    preview: bool = False,
) -> None:
    """Register a document source as the temp view `VIEW_NAME`.

    JSON Lines input goes through `register_undeclared`; other formats keep their own schema.
    """
    reader = spark.read.options(**options)
    if source_format == "json":
        register_undeclared(
            reader.text(path).withColumnRenamed("value", "body"), preview
        )
        return
    documents_df = reader.load(path, source_format)
    documents_df.createOrReplaceTempView(VIEW_NAME)
    if preview:
        show_preview(VIEW_NAME, documents_df)


def sql_undeclared_fields(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Read the feed without a schema and query undeclared fields with SQL for traffic and wait times by lane."""
    register_undeclared(deduplicate_messages(read_raw_feed(spark, data_dir)), preview)
    return spark.sql(TRAFFIC_BY_LANE_SQL)
