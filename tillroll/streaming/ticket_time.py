"""Event-time streaming jobs: sliding windows of wait times and session windows of customer visits.

Event time is the timestamp on the ticket. Both jobs expect documents in load order and exclude those that
arrive more than a day late.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    session_window,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.functions.amounts import round_to_cents
from tillroll.functions.dates import parse_instant, to_utc_ntz
from tillroll.operators.lines import customer_account, headers, select_ticket_fields
from tillroll.operators.timing import with_event_time
from tillroll.runtime import create_small_dataframe
from tillroll.sources.change_table import ChangeTable, upsert_by
from tillroll.sources.files import Folder
from tillroll.sources.tables import read_transactions
from tillroll.streaming.job import StreamJob, project_document_schema

ALLOWED_LATENESS = "24 hours"
# Spark drops rows exactly on the watermark and closes sessions exactly at the gap duration. Both bounds
# should be inclusive. Ticket times are whole seconds, so a small margin is enough.
_WATERMARK_DELAY = f"{ALLOWED_LATENESS} 1 second"
_VISIT_GAP = "30 minutes 1 millisecond"
# Evict expired state in the next micro-batch with data instead of running an empty micro-batch.
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# Merge sessions within each partition first, so a hot key such as a house account does not overload one task.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# State for a day of open visits grows with ticket volume, so keep it on executor disk with changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_VISIT_SCHEMA = (
    "site_id string, CustCardNumber string, first_time timestamp_ntz, last_time timestamp_ntz, "
    "n_docs bigint, Spend double"
)


def _is_late() -> Column:
    return col("loaded_at") > to_utc_ntz(col("time")) + expr(
        f"INTERVAL {ALLOWED_LATENESS}"
    )


def filter_and_watermark(df: DataFrame, *columns: str) -> DataFrame:
    """Return the on-time rows with the given columns and a watermarked `time` column.

    A till whose clock runs ahead would push the watermark into the future and cause every other site's tickets
    to be dropped. Tickets with an event time after their load time are therefore kept but bypass the watermark.
    """
    on_time = with_event_time(df).filter(~_is_late())
    is_future_dated = to_utc_ntz(col("time")) > col("loaded_at")
    watermarked = (
        on_time.filter(~is_future_dated)
        .select("time", *columns)
        .withWatermark("time", _WATERMARK_DELAY)
    )
    return watermarked.union(on_time.filter(is_future_dated).select("time", *columns))


class WaitWindows(StreamJob):
    """Aggregate wait times per site over 60-minute windows that slide every 15 minutes.

    Windows are upserted on every change, so the latest results are visible immediately. The watermark only
    evicts state for windows that can no longer receive documents.
    """

    input_schema = project_document_schema("doc_id", "date_text", "WaitTime")
    settings = _NO_EMPTY_BATCHES_CONF

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        windows = (
            filter_and_watermark(
                headers(stream).filter("WaitTime IS NOT NULL"), "site_id", "WaitTime"
            )
            .groupBy("site_id", window("time", "60 minutes", "15 minutes"))
            .agg(
                count("*").alias("n_docs"),
                avg("WaitTime").alias("avg_wait"),
                F.max("WaitTime").alias("max_wait"),
            )
            .withColumn("window_start", to_utc_ntz(col("window.start")))
            .drop("window")
        )
        reason = when(isnull("time"), "no_usable_time").otherwise("late")
        rejected = (
            headers(stream)
            .withColumn("time", parse_instant(col("date_text")))
            .filter(coalesce(_is_late(), lit(True)))
            .select(
                "doc_id",
                "site_id",
                "loaded_at",
                "date_text",
                "WaitTime",
                reason.alias("reason"),
            )
        )
        return {
            "windows": windows.writeStream.outputMode("update").foreachBatch(
                self._store
            ),
            "set_aside": rejected.writeStream.format("parquet").option(
                "path", f"{self.target}/setAside"
            ),
        }

    def read(self) -> DataFrame:
        return self._table().read()

    def set_aside(self) -> DataFrame:
        """Return the documents rejected for their event time, with a `reason` of 'late' or 'no_usable_time'."""
        return self.spark.read.parquet(f"{self.target}/setAside")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Omit `mark` so a retried batch is rewritten. The upsert is idempotent, and the write lets Spark commit state.
        self._table().append(batch_df).tidy()

    def _table(self) -> ChangeTable:
        schema = "site_id string, window_start timestamp_ntz, n_docs bigint, avg_wait double, max_wait double"
        return ChangeTable(
            self.spark,
            f"{self.target}/waitWindows",
            schema,
            upsert_by("site_id", "window_start"),
        )


class CardVisits(StreamJob):
    """Sessionize each customer's tickets at a site into visits, with at most 30 minutes between tickets.

    A visit is appended to `closedVisits` once no ticket can extend it. Until then it is held in the state store,
    which is snapshotted to `openVisits` when the job has caught up. The two tables then contain every visit.
    """

    input_schema = project_document_schema(
        "date_text", "Total", "MopName", "CustCardNumber"
    )
    settings = _ROCKSDB_STATE_CONF | _NO_EMPTY_BATCHES_CONF | _LOCAL_SESSION_MERGE_CONF

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        card_tickets = (
            select_ticket_fields(stream)
            .withColumn("CustCardNumber", customer_account())
            .filter("CustCardNumber IS NOT NULL")
        )
        sessions = (
            filter_and_watermark(card_tickets, "site_id", "CustCardNumber", "Total")
            .groupBy("site_id", "CustCardNumber", session_window("time", _VISIT_GAP))
            .agg(
                F.min("time").alias("min"),
                F.max("time").alias("max"),
                count("*").alias("count"),
                F.sum("Total").alias("sum"),
            )
        )
        closed_writer = (
            _sessions_to_visits(sessions)
            .writeStream.format("parquet")
            .option("path", f"{self.target}/closedVisits")
        )
        return {"visits": closed_writer}

    def start(self, stream: DataFrame, **trigger_options) -> list[StreamingQuery]:
        # Clear the snapshot of open visits, or they would appear in both tables once the job closes them.
        if Folder(self.spark, self.target).holds("openVisits"):
            self._store_open(create_small_dataframe(self.spark, [], _VISIT_SCHEMA))
        return super().start(stream, **trigger_options)

    def settle(self) -> None:
        checkpoint = self.checkpoint("visits")
        if Folder(self.spark, checkpoint).holds("commits/[0-9]*"):
            self._store_open(
                _sessions_to_visits(
                    self.spark.read.format("statestore")
                    .load(checkpoint)
                    .select("value.*")
                )
            )

    def read(self) -> DataFrame:
        table_names = filter(
            Folder(self.spark, self.target).holds, ("closedVisits", "openVisits")
        )
        tables = (
            self.spark.read.schema(_VISIT_SCHEMA).parquet(f"{self.target}/{name}")
            for name in table_names
        )
        return reduce(
            DataFrame.union,
            tables,
            create_small_dataframe(self.spark, [], _VISIT_SCHEMA),
        )

    def _store_open(self, visits: DataFrame) -> None:
        visits.write.mode("overwrite").parquet(f"{self.target}/openVisits")


def _sessions_to_visits(sessions: DataFrame) -> DataFrame:
    """Convert session aggregates to the visit schema. Input column names must match those in the state store."""
    return sessions.select(
        "site_id",
        "CustCardNumber",
        to_utc_ntz(col("min")).alias("first_time"),
        to_utc_ntz(col("max")).alias("last_time"),
        col("count").alias("n_docs"),
        round_to_cents(coalesce("sum", lit(0.0))).alias("Spend"),
    )


def stream_wait_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay documents, with restarts, into hourly sliding windows of wait times per site, rejecting late arrivals."""
    return WaitWindows(spark, target).replay(
        read_transactions(spark, data_dir, WaitWindows.input_schema)
    )


def stream_card_visits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay documents, with restarts, and sessionize them into customer visits, e.g. a fuel sale then a shop sale."""
    return CardVisits(spark, target).replay(
        read_transactions(spark, data_dir, CardVisits.input_schema)
    )
