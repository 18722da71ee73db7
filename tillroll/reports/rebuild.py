"""Recompute the stored reports for one business date, e.g. after late-arriving or corrected tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tillroll.operators.lines import HEADER_FIELDS, LineTables
from tillroll.plans.batch import build_reports
from tillroll.plans.catalog import (
    CATEGORY_KEYS,
    DAILY_RANKINGS,
    DEPARTMENT_KEYS,
    PRODUCT_KEYS,
    Report,
)
from tillroll.plans.options import DEFAULT_OPTIONS, ReportOptions
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.runtime import new_scratch_path
from tillroll.sources.results import FolderStore, ResultsStore
from tillroll.sources.tables import read_transactions


def rebuild_date(
    documents_df: DataFrame,
    store: ResultsStore,
    business_date: str,
    reports: Sequence[Report] = DAILY_RANKINGS,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> None:
    """Recompute and overwrite the daily reports' rows for `business_date`, for the sites the store covers."""
    date_text = col(HEADER_FIELDS["date_text"])
    # The prefix filter can be pushed down to Parquet, which uses statistics to skip row groups for other dates.
    filtered_df = documents_df.filter(
        date_text.startswith(business_date) & (date_text.substr(1, 10) == business_date)
    )
    store.replace_date(
        build_reports(LineTables.of(filtered_df), reports, options), business_date
    )


def business_date_rebuild(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    business_date: str = "2024-03-15",
) -> DataFrame:
    """Recompute the six rankings for one business date, overwrite that date in the store and return its rows."""
    store = FolderStore(spark, target or new_scratch_path(spark, "results"))
    rebuild_date(read_transactions(spark, data_dir), store, business_date)

    number_cols, description_cols = zip(PRODUCT_KEYS, CATEGORY_KEYS, DEPARTMENT_KEYS)
    key_schema = ", ".join(
        f"{name} string" for name in (*SITE_DAY_KEYS, *number_cols, *description_cols)
    )
    collections = [report.collection for report in DAILY_RANKINGS]
    return store.read_replaced(
        collections, f"{key_schema}, Count double", business_date
    ).select(
        "collection",
        *SITE_DAY_KEYS,
        coalesce(*number_cols).alias("item_num"),
        coalesce(*description_cols).alias("item_desc"),
        "Count",
    )
