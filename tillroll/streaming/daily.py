"""Daily reports updated incrementally from the document stream.

Late documents are never dropped, so no watermark could evict state from Spark's state store. These jobs are
therefore stateless: each micro-batch appends its partial aggregates to the stored tables exactly once.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.dates import parse_business_date
from tillroll.operators.lines import LineTables
from tillroll.operators.ranking import rank_top_n
from tillroll.plans import summaries
from tillroll.plans.catalog import PAYMENT_REPORTS, PRODUCT_KEYS, Report
from tillroll.plans.options import CORRECTED_OPTIONS, DEFAULT_OPTIONS
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.runtime import cached, run_in_parallel
from tillroll.sources.change_table import ChangeTable, upsert_by
from tillroll.sources.partitions import day_bucket
from tillroll.sources.tables import read_transactions
from tillroll.streaming.job import StreamJob, project_document_schema
from tillroll.upkeep.refresh import add_up_days, compute_contributions, open_daily_table


class DailyTotals(StreamJob):
    """Maintain the transaction count, average amount and average wait time per site and day."""

    input_schema = project_document_schema("date_text", "tranType", "Total", "WaitTime")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": compute_contributions(stream).writeStream.foreachBatch(
                self._store
            )
        }

    def read(self) -> DataFrame:
        return (
            self._table()
            .read()
            .select(
                *SITE_DAY_KEYS, "TxnCount", "AvgAmount", "AvgWaitTime", "last_loaded"
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().append(add_up_days(batch_df), batch_id).tidy()

    def _table(self) -> ChangeTable:
        return open_daily_table(self.spark, f"{self.target}/dailyTotals")


class PaymentReports(StreamJob):
    """Maintain the payment method, card brand and entry method collections from one aggregation per micro-batch."""

    input_schema = project_document_schema(
        "date_text", "MopName", "CardType", "EntryMethod"
    )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": stream.writeStream.foreachBatch(self._store)}

    def read(self) -> DataFrame:
        collections = [
            self._table(report)
            .read()
            .selectExpr(
                f"'{report.collection}' AS collection",
                *SITE_DAY_KEYS,
                f"{report.by[0]} AS label",
                "Count",
            )
            for report in PAYMENT_REPORTS
        ]
        return reduce(DataFrame.unionByName, collections)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_report(report: Report) -> None:
            self._table(report).append(report.from_summary(counts), batch_id).tidy()

        label_cols = [report.by[0] for report in PAYMENT_REPORTS]
        with cached(
            summaries.payment_counts(
                LineTables.of(batch_df), label_cols, DEFAULT_OPTIONS
            )
        ) as counts:
            run_in_parallel(self.spark, write_report, PAYMENT_REPORTS)

    def _table(self, report: Report) -> ChangeTable:
        return ChangeTable(
            self.spark,
            f"{self.target}/{report.collection}",
            report.schema,
            report.from_summary,
        )


class TopProducts(StreamJob):
    """Maintain the ten best-selling products per site and day, excluding refunds and voids.

    Late data can move any product into the top ten, so totals for all products are stored, bucketed by day. Each
    micro-batch appends its partial sums exactly once, then re-aggregates and re-ranks only the affected site-days.
    """

    input_schema = project_document_schema(
        "date_text", "tranType", "line_type", "UPCNum", "UPCDesc", "Qty"
    )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"products": stream.writeStream.foreachBatch(self._store)}

    def read(self) -> DataFrame:
        return self._ranking().read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            summaries.product_quantities(
                LineTables.of(batch_df), PRODUCT_KEYS, CORRECTED_OPTIONS
            )
        ) as counts:
            sums_table = self._sums().append(counts, batch_id)
            affected_df = sums_table.changes(near=counts).join(
                counts.select(*SITE_DAY_KEYS).distinct(),
                list(SITE_DAY_KEYS),
                "left_semi",
            )
            top_products = rank_top_n(
                _sum_product_counts(affected_df),
                SITE_DAY_KEYS,
                [desc_nulls_last("Count"), *PRODUCT_KEYS],
            )
            self._ranking().append(top_products, batch_id).tidy()
        sums_table.tidy()

    def _sums(self) -> ChangeTable:
        schema = (
            "site_id string, Date string, UPCNum string, UPCDesc string, Count double"
        )
        bucket = day_bucket(parse_business_date(col("Date")))
        return ChangeTable(
            self.spark,
            f"{self.target}/productSums",
            schema,
            _sum_product_counts,
            bucket,
        )

    def _ranking(self) -> ChangeTable:
        schema = "site_id string, Date string, place int, UPCNum string, UPCDesc string, Count double"
        return ChangeTable(
            self.spark, f"{self.target}/topProducts", schema, upsert_by(*SITE_DAY_KEYS)
        )


def _sum_product_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SITE_DAY_KEYS, *PRODUCT_KEYS).agg(
        F.sum("Count").alias("Count")
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay documents as a stream, with restarts, into each site's daily count, average amount and average wait."""
    return DailyTotals(spark, target).replay(
        read_transactions(spark, data_dir, DailyTotals.input_schema)
    )


def stream_payment_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay documents as a stream, with restarts, into the payment method, card brand and entry method reports."""
    return PaymentReports(spark, target).replay(
        read_transactions(spark, data_dir, PaymentReports.input_schema)
    )


def stream_upc_top(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay documents as a stream, with restarts, into each site's daily top ten; late data updates past days."""
    return TopProducts(spark, target).replay(
        read_transactions(spark, data_dir, TopProducts.input_schema)
    )
