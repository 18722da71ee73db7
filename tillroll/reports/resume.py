"""Resumable report runs that checkpoint their progress, so a restart skips completed reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lines import LineTables
from tillroll.plans.batch import build_reports, group_reports_by_summary
from tillroll.plans.catalog import ALL_REPORTS, Report
from tillroll.plans.options import DEFAULT_OPTIONS, ReportOptions
from tillroll.reports.run import get_sites, compute_store_control_totals
from tillroll.runtime import create_small_dataframe
from tillroll.sources.files import Folder
from tillroll.sources.results import ResultsStore


class ReportError(RuntimeError):
    """Raised when a report cannot be computed or written. Completed reports are preserved; rerun to resume."""


class RunLog:
    """Per-report status for a named run, persisted to a JSON file that survives application restarts."""

    def __init__(self, spark: SparkSession, folder: str, run_name: str = "reports"):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._note = f"_run-{run_name}.json"

    def entries(self) -> dict[str, dict]:
        """Return `status` ('finished' or 'failed'), `attempt` and `error` for each attempted collection."""
        return self._folder.read_note(self._note)

    def record(
        self, collections: Sequence[str], attempt: int, error: Exception | None = None
    ) -> None:
        entry = {
            "status": "failed" if error else "finished",
            "attempt": attempt,
            "error": error and str(error),
        }
        self._folder.write_note(
            self._note, self.entries() | dict.fromkeys(collections, entry)
        )

    def table(self) -> DataFrame:
        rows = [
            (name, entry["status"], entry["attempt"], entry["error"])
            for name, entry in self.entries().items()
        ]
        return create_small_dataframe(
            self._spark,
            rows,
            "collection string, status string, attempt int, error string",
        )


def resume_reports(
    lines: LineTables,
    store: ResultsStore,
    run_log: RunLog,
    reports: Sequence[Report] = ALL_REPORTS,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> None:
    """Write the reports not marked as finished in the run log, in order, stopping at the first failure.

    Reports that share a scan succeed or fail together. Overwriting rather than appending makes retries
    idempotent: it replaces partial output from a failed write, as well as a report that was fully written
    just before the application crashed without logging it.
    """
    entries = run_log.entries()
    attempt = 1 + max((entry["attempt"] for entry in entries.values()), default=0)
    finished_collections = {
        collection
        for collection, entry in entries.items()
        if entry["status"] == "finished"
    }
    pending_reports = [
        report for report in reports if report.collection not in finished_collections
    ]
    sites_df = get_sites(lines)
    for report_group in group_reports_by_summary(pending_reports):
        collections = [report.collection for report in report_group]
        try:
            store.overwrite(build_reports(lines, report_group, options), sites_df)
        except Exception as error:
            run_log.record(collections, attempt, error)
            raise ReportError(
                f"Attempt {attempt} failed at {', '.join(collections)}"
            ) from error
        run_log.record(collections, attempt)


def summarize_run(
    lines: LineTables,
    store: ResultsStore,
    run_log: RunLog,
    reports: Sequence[Report] = ALL_REPORTS,
) -> DataFrame:
    """Return the store's control totals with the attempt that finished each collection (null if unfinished)."""
    finished_df = run_log.table().filter("status = 'finished'")
    return (
        compute_store_control_totals(store, get_sites(lines), reports)
        .join(finished_df, "collection", "left")
        .select("site_id", "collection", "attempt", "n_rows", "measure_sum")
    )
