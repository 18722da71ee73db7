"""Report exports for downstream consumers: a chain-wide table, or sorted JSON per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last, lit, try_divide

from tillroll.operators.joins import null_safe_join
from tillroll.operators.lines import LineTables
from tillroll.operators.running import with_running_totals
from tillroll.plans.catalog import REPORTS
from tillroll.reports.run import get_sites
from tillroll.runtime import new_scratch_path
from tillroll.sources.partitions import read_partitions_or_empty, site_partition
from tillroll.sources.results import FolderStore
from tillroll.sources.tables import read_transactions


def with_chain_shares(fuel_report_df: DataFrame) -> DataFrame:
    """Add the chain-wide site count and volume per fuel product and day, and each site's share of that volume."""
    join_keys = ["Date", "FuelProductDesc"]
    chain_totals_df = fuel_report_df.groupBy(*join_keys).agg(
        count("*").alias("n_sites"), F.sum("Volume").alias("chain_volume")
    )
    joined_df = null_safe_join(fuel_report_df, chain_totals_df, join_keys)
    return joined_df.withColumn("volume_share", try_divide("Volume", "chain_volume"))


def combine_site_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each site's fuel report, then combine them into a chain-wide table with each site's volume share.

    Both steps overwrite the output of previous runs.
    """
    target = target or new_scratch_path(spark, "chain-fuel")
    report = REPORTS["salesByFuelProduct"]
    lines = LineTables.of(read_transactions(spark, data_dir))
    store = FolderStore(spark, f"{target}/sites")
    store.overwrite({report.collection: report.build(lines)}, get_sites(lines))
    combined_df = with_chain_shares(store.read(report.collection, report.schema))
    combined_df.write.parquet(f"{target}/chain", mode="overwrite")
    return spark.read.schema(combined_df.schema).parquet(f"{target}/chain")


def export_wait_report(wait_report_df: DataFrame, target: str) -> DataFrame:
    """Write the report as JSON Lines partitioned by site, then read back and return the exported rows.

    Rows are sorted by cashier, then date, both descending. A large site spans several files, whose
    names sort in row order.
    """
    sort_order = [desc_nulls_last("CashierName"), desc_nulls_last("Date")]
    numbered_df = with_running_totals(
        wait_report_df, ["site_id"], sort_order, {"rows": lit(1)}
    ).selectExpr(
        "site_id", "running_rows AS row_no", "Date", "CashierName", "AvgWaitTime"
    )
    sorted_df = numbered_df.withColumn("site", site_partition()).orderBy(
        "site", "row_no"
    )
    sorted_df.write.partitionBy("site").json(target, ignoreNullFields=False)
    return read_partitions_or_empty(
        wait_report_df.sparkSession, target, "site=*", numbered_df.schema, "json"
    )


def wait_report_sorted_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export each site's wait time report as JSON documents in display order, for viewing or database import."""
    report_df = REPORTS["averageWaitTimeByCashier"].build(
        LineTables.of(read_transactions(spark, data_dir))
    )
    return export_wait_report(
        report_df, target or new_scratch_path(spark, "wait-export")
    )
