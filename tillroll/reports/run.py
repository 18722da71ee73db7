"""The main job: compute the site reports from transaction documents and store them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, desc, explode, lit

from tillroll.operators.lines import LineTables
from tillroll.plans.batch import compute_reports
from tillroll.plans.catalog import ALL_REPORTS, REPORTS, Report
from tillroll.plans.options import DEFAULT_OPTIONS, ReportOptions
from tillroll.runtime import cached, run_in_parallel, new_scratch_path
from tillroll.sources.results import (
    RESULTS_DB_SUFFIX,
    Collections,
    FolderStore,
    ResultsStore,
)
from tillroll.sources.tables import read_transactions

WRITE_MODES = ("append", "overwrite")
PREVIEW_ROWS = 20


def get_sites(lines: LineTables) -> DataFrame:
    """Return the distinct IDs of sites that have documents."""
    return lines.table("headers").select("site_id").distinct()


def filter_by_site(df: DataFrame, site: str | None) -> DataFrame:
    """Filter to the given site, or return all rows if `site` is None."""
    return df if site is None else df.filter(col("site_id") == site)


def _save(
    store: ResultsStore, collections: Collections, sites_df: DataFrame, mode: str
) -> None:
    if mode == "append":
        store.append(collections)
    else:
        store.overwrite(collections, sites_df)


def show_preview(title: str, df: DataFrame) -> None:
    """Print the schema and the first rows."""
    print(title)
    df.printSchema()
    df.show(PREVIEW_ROWS)


def run_reports(
    lines: LineTables,
    store: ResultsStore,
    reports: Sequence[Report] = ALL_REPORTS,
    options: ReportOptions = DEFAULT_OPTIONS,
    mode: str = "append",
    preview: bool = False,
) -> Collections:
    """Compute the reports for every site in `lines`, write them once all have succeeded, and return them.

    Mode 'append' keeps existing results; 'overwrite' replaces them for the sites in this run.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"The write mode must be one of {WRITE_MODES}, not {mode!r}.")
    collections = compute_reports(lines, reports, options)
    if preview:
        for report in reports:
            show_preview(
                report.collection,
                collections[report.collection].orderBy(desc(report.display_order)),
            )
    _save(store, collections, get_sites(lines), mode)
    return collections


def compute_store_control_totals(
    store: ResultsStore, sites_df: DataFrame, reports: Sequence[Report] = ALL_REPORTS
) -> DataFrame:
    """Compute control totals per site and collection: the stored row count and the sum of the last column."""
    collections = [report.collection for report in reports]
    measure_cols = list(dict.fromkeys(report.columns[-1] for report in reports))
    totals_df = (
        store.read_together(
            collections,
            ", ".join(["site_id string", *(f"{name} double" for name in measure_cols)]),
        )
        .groupBy("site_id", "collection")
        .agg(
            count("*").alias("n_rows"),
            F.sum(coalesce(*measure_cols)).alias("measure_sum"),
        )
    )
    expected_df = sites_df.select(
        "site_id",
        explode(lit(collections)).alias("collection"),
        concat("site_id", lit(RESULTS_DB_SUFFIX)).alias("results_db"),
    )
    return expected_df.join(totals_df, ["site_id", "collection"], "left").fillna(
        {"n_rows": 0}
    )


def site_reports_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    site: str | None = None,
    preview: bool = False,
) -> DataFrame:
    """Append all fifteen reports for one or all sites, and return the store's control totals."""
    documents_df = filter_by_site(read_transactions(spark, data_dir), site)
    if preview:
        show_preview("documents", documents_df)
    store = FolderStore(spark, target or new_scratch_path(spark, "results"), site)
    collections = run_reports(LineTables.of(documents_df), store, preview=preview)
    # Every site with documents appears in dailySalesCount, so reading site IDs from it avoids another source scan.
    return compute_store_control_totals(
        store, collections["dailySalesCount"].select("site_id").distinct()
    )


def report_rerun_modes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Demonstrate rerun behavior in each write mode: write the payment report twice and count each row's copies."""
    target = target or new_scratch_path(spark, "reruns")
    report = REPORTS["salesByMOP"]
    lines = LineTables.of(read_transactions(spark, data_dir))

    def write_twice(mode: str) -> DataFrame:
        store = FolderStore(spark, f"{target}/{mode}")
        for _ in range(2):
            _save(store, {report.collection: report_df}, get_sites(lines), mode)
        return store.read(report.collection, report.schema).withColumn(
            "write_mode", lit(mode)
        )

    with cached(report.build(lines)) as report_df:
        stored_df = reduce(
            DataFrame.unionByName, run_in_parallel(spark, write_twice, WRITE_MODES)
        )
    return stored_df.groupBy("write_mode", *report.columns).agg(
        count("*").alias("copies")
    )
