"""Command-line interface for site reports, SQL queries, quantity predictions, streaming and batch jobs."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tillroll.ingest.raw_feed import as_documents, read_loaded_feed
from tillroll.ingest.undeclared import VIEW_NAME, register_source
from tillroll.jobs import JOB_GROUPS, JOBS, STREAMS
from tillroll.models.observations import DEFAULT_SEED, drop_incomplete
from tillroll.models.quantity import predict_holdout
from tillroll.operators.lines import LineTables
from tillroll.plans.catalog import REPORTS
from tillroll.plans.options import DEFAULT_OPTIONS, ReportOptions
from tillroll.reports.rebuild import rebuild_date
from tillroll.reports.resume import RunLog, resume_reports
from tillroll.reports.run import PREVIEW_ROWS, WRITE_MODES, run_reports, show_preview
from tillroll.reports.views import VIEWS, register_views
from tillroll.runtime import build_session, materialize
from tillroll.sources.documents import load_with_schema, scope_to_site, read_documents
from tillroll.sources.files import Folder
from tillroll.sources.results import DatabaseStore, FolderStore
from tillroll.sources.tables import read_observation_files
from tillroll.streaming.revised import RevisedTotals
from tillroll.upkeep.revisions import DocumentTable
from tillroll.upkeep.staging import read_staged_lines

# Maps each internal table format to the job that writes it.
_INTERNAL_FORMATS = {
    "feed": "raw_feed_load",
    "merged": "revisions_merge",
    "staged": "line_tables_staging",
}
# These formats support column pruning, so each report reads them directly. Other sources are materialized once.
_COLUMNAR_FORMATS = ("parquet", "orc", *_INTERNAL_FORMATS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler can detect a failed run."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _store_reports(arguments: argparse.Namespace) -> None:
    if arguments.connector and not arguments.site:
        raise SystemExit(
            "--connector writes to the database of one site; name it with --site."
        )
    if not arguments.target and (arguments.resume or not arguments.connector):
        raise SystemExit(
            "--target must name a folder for the results, or for the log of --resume."
        )

    spark = build_session(arguments.master)
    if arguments.connector:
        store = DatabaseStore(
            spark, arguments.site, arguments.connector, dict(arguments.connector_option)
        )
    else:
        store = FolderStore(spark, arguments.target, arguments.site)
    reports = [REPORTS[name] for name in arguments.only or REPORTS]
    options = ReportOptions(
        **{
            option.name: getattr(arguments, option.name)
            for option in fields(ReportOptions)
        }
    )

    if arguments.date:
        daily_reports = [report for report in reports if "Date" in report.scope]
        if not daily_reports:
            raise SystemExit(
                "--date applies only to reports that have a row per business date."
            )
        rebuild_date(
            _load_documents(spark, arguments),
            store,
            arguments.date,
            daily_reports,
            options,
        )
    elif arguments.resume:
        run_log = RunLog(spark, arguments.target, arguments.resume)
        resume_reports(
            _load_line_tables(spark, arguments), store, run_log, reports, options
        )
    else:
        run_reports(
            _load_line_tables(spark, arguments),
            store,
            reports,
            options,
            arguments.mode,
            arguments.preview,
        )


def _resolve_internal_source(spark: SparkSession, arguments: argparse.Namespace) -> str:
    if not arguments.source or not Folder(spark, arguments.source).holds("*"):
        raise SystemExit(
            f"--source must name a folder that {_INTERNAL_FORMATS[arguments.format]} has written."
        )
    return arguments.source


def _load_documents(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    match arguments.format:
        case "feed":
            return scope_to_site(
                as_documents(
                    read_loaded_feed(spark, _resolve_internal_source(spark, arguments))
                ),
                arguments.site,
            )
        case "merged":
            return scope_to_site(
                DocumentTable(spark, _resolve_internal_source(spark, arguments)).read(),
                arguments.site,
            )
        case "staged":
            raise SystemExit(
                "Staged tables hold no documents; they serve report runs for all sites and dates."
            )
    return read_documents(
        spark,
        arguments.source,
        arguments.format,
        dict(arguments.option),
        arguments.site,
    )


def _load_line_tables(spark: SparkSession, arguments: argparse.Namespace) -> LineTables:
    if arguments.format == "staged" and not arguments.site:
        return read_staged_lines(spark, _resolve_internal_source(spark, arguments))
    documents = _load_documents(spark, arguments)
    if arguments.format not in _COLUMNAR_FORMATS:
        documents = materialize(documents)
    if arguments.preview:
        show_preview("documents", documents)
    return LineTables.of(documents)


def _answer_sql(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    if arguments.undeclared:
        register_source(
            spark,
            arguments.source,
            arguments.format,
            dict(arguments.option),
            arguments.preview,
        )
    else:
        register_views(_load_documents(spark, arguments))
    _write_or_show(spark.sql(arguments.query), arguments)


def _predict(arguments: argparse.Namespace) -> None:
    lines = read_observation_files(build_session(arguments.master), arguments.sheets)
    lines = materialize(lines.withColumn("row_id", monotonically_increasing_id()))
    complete_lines = drop_incomplete(lines)
    print(
        f"{complete_lines.count()} of {lines.count()} lines have every value and are used."
    )

    holdout = predict_holdout(complete_lines, ["row_id"], arguments.seed).filter(
        "held_out"
    )
    predictions = holdout.select("label", "prediction", "features")
    predictions.write.parquet(f"{arguments.target}/predictions")
    predictions.show(PREVIEW_ROWS, truncate=False)


def _follow_stream(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    job = STREAMS[arguments.name](spark, arguments.target)
    if isinstance(job, RevisedTotals):
        if not arguments.documents:
            raise SystemExit(
                "--documents must name the documents that the revisions apply to."
            )
        job.open_books(read_documents(spark, arguments.documents, arguments.format))

    reader = spark.readStream.options(**dict(arguments.option))
    stream = load_with_schema(
        reader, arguments.source, arguments.format, job.input_schema
    )
    if arguments.every:
        job.start(stream, processingTime=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream)


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    _, _, *parameters = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    settings = {}
    for name, raw_value in arguments.set:
        if name not in defaults:
            raise SystemExit(
                f"{arguments.name} has no setting {name}; it has: {', '.join(defaults) or 'none'}."
            )
        settings[name] = _parse_setting(defaults[name], raw_value)

    _write_or_show(
        job(build_session(arguments.master), arguments.tables, **settings), arguments
    )


def _write_or_show(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.save(arguments.output, arguments.output_format)
    else:
        result.show(PREVIEW_ROWS)


def _parse_setting(default: object, raw_value: str) -> object:
    if isinstance(default, bool):
        return raw_value.lower() == "true"
    return int(raw_value) if isinstance(default, int) else raw_value


def _list_jobs(arguments: argparse.Namespace) -> None:
    for title, jobs in JOB_GROUPS.items():
        print(title)
        for job in jobs:
            print(f"  {job.__name__:33}{inspect.getdoc(job).splitlines()[0]}")


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Point-of-sale analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of the Spark configuration"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_reports_args(
        commands.add_parser("reports", help="compute the site reports and store them")
    )
    _add_sql_args(
        commands.add_parser(
            "sql", help="answer a SQL query over the documents' flat lines"
        )
    )
    _add_predict_args(
        commands.add_parser(
            "predict", help="fit the quantity model on CSV files and test it"
        )
    )
    _add_stream_args(
        commands.add_parser(
            "stream", help="keep tables current from a folder that receives files"
        )
    )
    _add_run_args(
        commands.add_parser("run", help="run a job by name on a folder of input tables")
    )
    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", help="path of the documents; not needed for a database"
    )
    internal_formats_help = ", ".join(
        f"'{name}' for the target of {job}" for name, job in _INTERNAL_FORMATS.items()
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help=f"a Spark format or connector, or {internal_formats_help}",
    )
    _add_key_value_option(parser, "--option", "option of the source")
    parser.add_argument(
        "--site", help="only this site; documents that name no site belong to it"
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result here instead of printing its first rows"
    )
    parser.add_argument(
        "--output-format", default="parquet", help="Spark format of the output"
    )


def _add_reports_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_store_reports)
    _add_source_args(parser)
    parser.add_argument("--target", help="folder of the results")
    parser.add_argument(
        "--connector",
        help="store in <site>ResultsDB through this connector, such as mongodb",
    )
    _add_key_value_option(parser, "--connector-option", "option of the connector")
    parser.add_argument(
        "--only",
        nargs="+",
        choices=REPORTS,
        metavar="COLLECTION",
        help="only these reports",
    )
    parser.add_argument(
        "--preview", action="store_true", help="print schemas and first rows"
    )

    write_group = parser.add_mutually_exclusive_group()
    write_group.add_argument(
        "--mode",
        choices=WRITE_MODES,
        default="append",
        help="keep or replace earlier runs",
    )
    write_group.add_argument(
        "--resume",
        metavar="RUN",
        help="log progress under this name; do only what is left",
    )
    write_group.add_argument(
        "--date",
        metavar="YYYY-MM-DD",
        help="replace just this date in the daily reports",
    )

    parser.add_argument(
        "--places",
        type=int,
        default=DEFAULT_OPTIONS.places,
        help="length of each ranking",
    )
    parser.add_argument(
        "--corrected-rankings",
        action="store_true",
        help="rank true sales, one place per item",
    )
    parser.add_argument(
        "--sales-only",
        action="store_true",
        help="leave refunds and voids out of daily figures",
    )
    parser.add_argument(
        "--min-card-uses",
        type=int,
        default=DEFAULT_OPTIONS.min_card_uses,
        help="to count as recurring",
    )
    parser.add_argument(
        "--mask-accounts",
        action="store_true",
        help="store hashes in place of card accounts",
    )


def _add_sql_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_answer_sql)
    parser.add_argument("query", help=f"Spark SQL over the views {', '.join(VIEWS)}")
    parser.add_argument(
        "--undeclared",
        action="store_true",
        help=f"offer every field of the source instead, as {VIEW_NAME}",
    )
    parser.add_argument(
        "--preview",
        action="store_true",
        help="with --undeclared: print the source's own schema",
    )
    _add_source_args(parser)
    _add_output_args(parser)


def _add_predict_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_predict)
    parser.add_argument("sheets", help="a CSV file, or a folder of them")
    parser.add_argument("target", help="new folder for the predictions")
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="chooses the held-out tenth"
    )


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_follow_stream)
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument("source", help="folder in which new files appear")
    parser.add_argument("target", help="folder of the job's tables and checkpoints")
    parser.add_argument("--format", default="parquet", help="format of the files")
    _add_key_value_option(
        parser, "--option", "option of the source, such as maxBytesPerTrigger=100g"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; else catch up and stop",
    )
    parser.add_argument(
        "--documents",
        help="for revised-totals: path of the documents before any revision",
    )


def _add_run_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run_job)
    parser.add_argument(
        "name",
        choices=JOBS,
        metavar="JOB",
        help="one of those that `tillroll jobs` lists",
    )
    parser.add_argument("tables", help="folder of the input tables")
    _add_key_value_option(
        parser, "--set", "argument of the job, such as target=/results"
    )
    _add_output_args(parser)
