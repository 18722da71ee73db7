"""Plan multiple reports together so that each shared summary is computed once."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.operators.lines import LineTables
from tillroll.plans.catalog import Report
from tillroll.plans.options import DEFAULT_OPTIONS, ReportOptions
from tillroll.runtime import run_in_parallel, materialize, enable_shuffle_reuse


def group_reports_by_summary(reports: Sequence[Report]) -> list[list[Report]]:
    """Group reports by their source summary, in order of first appearance."""
    by_summary = {}
    for report in reports:
        by_summary.setdefault(report.summary, []).append(report)
    return list(by_summary.values())


def build_reports(
    lines: LineTables,
    reports: Sequence[Report],
    options: ReportOptions = DEFAULT_OPTIONS,
) -> dict[str, DataFrame]:
    """Build report DataFrames keyed by collection. In one query, reports sharing a summary scan and shuffle once."""
    report_dfs = {}
    for group in group_reports_by_summary(reports):
        keys = list(dict.fromkeys(name for report in group for name in report.by))
        summary = group[0].summary(lines, keys, options)
        if len(group) > 1:
            summary = enable_shuffle_reuse(summary)
        report_dfs |= {
            report.collection: report.from_summary(summary, options) for report in group
        }
    return report_dfs


def compute_reports(
    lines: LineTables,
    reports: Sequence[Report],
    options: ReportOptions = DEFAULT_OPTIONS,
) -> dict[str, DataFrame]:
    """Like `build_reports`, but eagerly materialize the results in the shared directory, with one query per summary.

    Spark replans a query after each stage, so small concurrent queries finish sooner than one large query.
    """

    def compute_group(group: list[Report]) -> dict[str, DataFrame]:
        report_dfs = build_reports(lines, group, options)
        tagged_dfs = [
            df.withColumn("collection", lit(name)) for name, df in report_dfs.items()
        ]
        combined = materialize(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
        )
        return {
            name: combined.filter(col("collection") == name).select(df.columns)
            for name, df in report_dfs.items()
        }

    results = run_in_parallel(
        lines.spark, compute_group, group_reports_by_summary(reports)
    )
    return {name: df for group_result in results for name, df in group_result.items()}
