"""Entry points for scheduled jobs: the reports with the quantity model, and the nightly restatement."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillroll.ingest.raw_feed import LOADED, as_documents, load_feed
from tillroll.models.quantity import predict_from_sheets
from tillroll.operators.lines import LineTables
from tillroll.plans.batch import compute_reports
from tillroll.plans.catalog import ALL_REPORTS
from tillroll.reports.run import (
    PREVIEW_ROWS,
    filter_by_site,
    site_reports_run,
    compute_store_control_totals,
)
from tillroll.runtime import materialize, new_scratch_path
from tillroll.sources.partitions import site_glob
from tillroll.sources.results import FolderStore
from tillroll.sources.tables import (
    read_demand_sheets,
    read_raw_feed,
    read_revisions,
    read_transactions,
)
from tillroll.upkeep.resends import deduplicate_tickets
from tillroll.upkeep.revisions import select_join_ids, latest_versions


class ModelFitError(RuntimeError):
    """Raised when the quantity model cannot be fitted. The run's reports have already been written in full."""


def get_latest_tickets(
    documents_df: DataFrame, revisions_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Return the latest record for each ticket across the revised documents and parsed messages.

    `loaded_at` is when that record was saved and `n_copies` is the record count before deduplication. Ties prefer
    documents, then the highest ID. `is_document` indicates whether `doc_id` identifies a document or a message.
    """
    latest_revisions_df = materialize(latest_versions(revisions_df))
    upserts_df = latest_revisions_df.filter("NOT is_deleted").selectExpr(
        "doc_id", "site_id", "revised_at AS loaded_at", "trans"
    )
    unrevised_df = documents_df.join(
        select_join_ids(latest_revisions_df), "doc_id", "left_anti"
    )
    merged_df = unrevised_df.unionByName(upserts_df).withColumn(
        "is_document", lit(True)
    )
    all_tickets_df = merged_df.unionByName(
        as_documents(messages_df).withColumn("is_document", lit(False))
    )
    return deduplicate_tickets(
        all_tickets_df, ["loaded_at", "is_document", "doc_id"]
    ).drop("first_loaded", "differs")


def restate_reports(
    documents_df: DataFrame,
    revisions_df: DataFrame,
    feed_df: DataFrame,
    target: str,
    site: str | None = None,
) -> DataFrame:
    """Recompute and overwrite the reports for one or all sites from the latest tickets, and return control totals.

    The parsed feed, including quarantined messages, and the deduplicated tickets are written to
    `<target>/current/<all or site>/`.
    """
    spark = documents_df.sparkSession
    documents_df, revisions_df, feed_df = (
        filter_by_site(df, site) for df in (documents_df, revisions_df, feed_df)
    )
    output_dir = (
        f"{target}/current/{'all' if site is None else 'site-' + site_glob(site)}"
    )
    messages_df = load_feed(feed_df, f"{output_dir}/feed", mode="overwrite")
    tickets_df = get_latest_tickets(documents_df, revisions_df, messages_df)
    tickets_df.write.parquet(f"{output_dir}/tickets", mode="overwrite")
    tickets_df = spark.read.schema(tickets_df.schema).parquet(f"{output_dir}/tickets")

    count_dfs = [
        tickets_df.selectExpr(
            "site_id",
            "1L AS n_tickets",
            "n_copies - 1 AS n_resent",
            "0L AS n_quarantined",
        ),
        messages_df.selectExpr("site_id", "0L", "0L", f"bigint(status != '{LOADED}')"),
        *(
            df.selectExpr("site_id", "0L", "0L", "0L")
            for df in (documents_df, revisions_df)
        ),
    ]
    sum_exprs = (F.sum(name).alias(name) for name in count_dfs[0].columns[1:])
    site_counts_df = materialize(
        reduce(DataFrame.union, count_dfs).groupBy("site_id").agg(*sum_exprs)
    )
    store = FolderStore(spark, target, site)
    store.overwrite(
        compute_reports(LineTables.of(tickets_df), ALL_REPORTS),
        site_counts_df.select("site_id"),
    )
    return (
        compute_store_control_totals(store, site_counts_df)
        .drop("results_db")
        .join(site_counts_df, "site_id")
    )


def current_reports_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    site: str | None = None,
) -> DataFrame:
    """Run the nightly job: merge documents, revisions and the feed, deduplicate tickets and overwrite all reports."""
    source_dfs = (
        read_fn(spark, data_dir)
        for read_fn in (read_transactions, read_revisions, read_raw_feed)
    )
    return restate_reports(
        *source_dfs, target or new_scratch_path(spark, "current"), site
    )


def site_analysis_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    site: str | None = None,
    sheets_dir: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Write the fifteen reports, then fit the quantity model on all sites' demand sheets and score the holdout set."""
    control_totals_df = site_reports_run(
        spark, data_dir, target, site, preview
    ).withColumnRenamed("collection", "step")
    try:
        predictions_df = predict_from_sheets(
            read_demand_sheets(spark, sheets_dir or data_dir),
            new_scratch_path(spark, "sheets"),
        )
    except Exception as error:
        raise ModelFitError(
            "The reports are stored, but the quantity model could not be fitted."
        ) from error
    predictions_df = filter_by_site(predictions_df, site).withColumn(
        "step", lit("linearRegression")
    )
    if preview:
        predictions_df.filter("held_out").select(
            "label", "prediction", "features"
        ).show(PREVIEW_ROWS, truncate=False)
    return control_totals_df.unionByName(
        predictions_df, allowMissingColumns=True
    ).select(
        "step",
        "site_id",
        "sheet_id",
        "line_no",
        "n_rows",
        "measure_sum",
        "label",
        "held_out",
        "prediction",
    )
