"""Streaming fuel sales report built from the sites' raw JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.json_typing import JSON_SETTINGS
from tillroll.ingest.raw_feed import (
    LOADED,
    as_documents,
    deduplicate_messages,
    parse_typed_messages,
)
from tillroll.operators.lines import LineTables
from tillroll.plans.catalog import REPORTS
from tillroll.plans.options import DEFAULT_OPTIONS
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.runtime import cached
from tillroll.schema import RAW_FEED_SCHEMA
from tillroll.sources.change_table import ChangeTable
from tillroll.sources.partitions import day_bucket
from tillroll.sources.tables import read_raw_feed
from tillroll.streaming.job import StreamJob, project_document_schema

_REPORT = REPORTS["salesByFuelProduct"]
_KEYS = [*SITE_DAY_KEYS, *_REPORT.by]
_FUEL_TICKET_SCHEMA = project_document_schema(
    "date_text", "line_type", "LineTot", "FuelProductDesc", "Volume"
)["trans"].dataType
_QUARANTINE_SCHEMA = "msg_id bigint, site_id string, received_at timestamp_ntz, body string, status string"


class FuelFromFeed(StreamJob):
    """Aggregate fuel amount and volume per site, day and product, and quarantine invalid messages.

    A duplicate message can arrive at any time, but it carries the original `received_at`. Processed message IDs are
    therefore partitioned by day and sorted by that timestamp, so each batch scans only its own time range. Unlike
    Spark's stateful deduplication, this avoids unbounded state and reduces bursts of duplicates before the shuffle.
    """

    input_schema = RAW_FEED_SCHEMA
    arrival_time = "received_at"
    settings = JSON_SETTINGS

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"messages": stream.writeStream.foreachBatch(self._store)}

    def read(self) -> DataFrame:
        return _REPORT.from_summary(self._table().read())

    def quarantine(self) -> DataFrame:
        """Return the deduplicated messages that contained no ticket, with their status and body."""
        return self._quarantine().read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_table = self._counted()
        with cached(deduplicate_messages(batch_df)) as messages:
            time_range = messages.agg(
                F.min("received_at").cast("string"), F.max("received_at").cast("string")
            ).first()
            in_range = col("received_at").between(
                *(lit(bound).cast("timestamp_ntz") for bound in time_range)
            )
            seen_ids = (
                processed_table.changes(near=messages)
                .filter(in_range)
                .join(messages.select("msg_id"), "msg_id", "left_semi")
            )
            with cached(
                parse_typed_messages(
                    messages.join(seen_ids, "msg_id", "left_anti"), _FUEL_TICKET_SCHEMA
                )
            ) as new_messages:
                fuel_sales = _REPORT.summary(
                    LineTables.of(as_documents(new_messages)),
                    _REPORT.by,
                    DEFAULT_OPTIONS,
                )
                self._table().append(fuel_sales, batch_id).tidy()
                self._quarantine().append(
                    new_messages.filter(col("status") != LOADED), batch_id
                ).tidy()
                # Write the IDs last, so a batch retried after a failure treats the same messages as new.
                processed_table.append(new_messages, batch_id).tidy()

    def _counted(self) -> ChangeTable:
        schema = "msg_id bigint, received_at timestamp_ntz"
        day_partition = day_bucket(col("received_at"))
        return ChangeTable(
            self.spark,
            f"{self.target}/counted",
            schema,
            part=day_partition,
            order=["received_at"],
        )

    def _quarantine(self) -> ChangeTable:
        return ChangeTable(self.spark, f"{self.target}/quarantine", _QUARANTINE_SCHEMA)

    def _table(self) -> ChangeTable:
        return ChangeTable(
            self.spark,
            f"{self.target}/{_REPORT.collection}",
            _REPORT.schema,
            _sum_measures,
        )


def _sum_measures(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_KEYS).agg(
        *(F.sum(name).alias(name) for name in _REPORT.measures)
    )


def stream_raw_fuel_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the JSON feed, with restarts, to build the fuel report, counting each message exactly once."""
    return FuelFromFeed(spark, target).replay(read_raw_feed(spark, data_dir))
