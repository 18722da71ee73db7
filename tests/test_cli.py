"""Tests for the CLI, run against the shared test SparkSession."""

import json
from pathlib import Path

import pytest

from tests.support.builders import (
    LOADED_AT,
    make_document,
    make_df,
    make_item_line,
    make_revision,
    make_ticket,
)
from tests.support.compare import assert_same_rows
from tillroll import cli
from tillroll.ingest.raw_feed import load_feed
from tillroll.jobs import JOBS
from tillroll.plans.catalog import REPORTS
from tillroll.schema import RAW_FEED_SCHEMA
from tillroll.sources.results import FolderStore
from tillroll.sources.tables import read_observation_files
from tillroll.streaming.daily import DailyTotals
from tillroll.streaming.revised import RevisedTotals
from tillroll.upkeep.revisions import DocumentTable
from tillroll.upkeep.staging import stage_lines

DAY = "2024-03-01"


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.fixture
def export(tmp_path) -> list[str]:
    """Write a single-site JSON export whose documents have no site_id, and return the CLI arguments to read it."""
    tickets = [
        make_ticket(items=[make_item_line("A")]),
        make_ticket(kind="void", items=[make_item_line("B", 5.0)]),
    ]
    path = tmp_path / "export.json"
    path.write_text(
        "\n".join(
            json.dumps({"_id": {"$oid": "0"}, "trans": ticket}) for ticket in tickets
        )
    )
    return ["--source", str(path), "--format", "json"]


def _stored(spark, target, collection):
    return FolderStore(spark, target).read(collection, REPORTS[collection].schema)


def test_reports_for_one_site_with_options_and_preview(spark, export, target, capsys):
    report_args = ["--only", "salesByUpcTop", "--corrected-rankings", "--preview"]

    cli.main(["reports", *export, "--site", "site1", "--target", target, *report_args])

    assert_same_rows(
        _stored(spark, target, "salesByUpcTop"), [("site1", DAY, "A", "dA", 1.0)]
    )
    assert [folder.name for folder in Path(target).glob("*/*")] == [
        "collection=salesByUpcTop"
    ]
    preview = capsys.readouterr().out
    assert "|-- trans: struct" in preview
    assert "|UPCDesc|" in preview


@pytest.mark.parametrize(
    "rerun", [["--mode", "overwrite"], ["--resume", "nightly"], ["--date", DAY]]
)
def test_reruns_are_idempotent(spark, export, target, rerun):
    for _ in range(2):
        cli.main(
            [
                "reports",
                *export,
                "--site",
                "site1",
                "--target",
                target,
                "--only",
                "dailySalesCount",
                *rerun,
            ]
        )

    assert_same_rows(_stored(spark, target, "dailySalesCount"), [("site1", DAY, 2)])


def test_rejects_documents_without_site_id(export, target):
    with pytest.raises(Exception, match="no site_id"):
        cli.main(["reports", *export, "--target", target])


def test_export_coerces_single_objects_to_arrays_and_casts_quoted_numbers(
    spark, tmp_path, target
):
    export_path = tmp_path / "export.json"
    export_path.write_text(
        '{"loaded_at": "2024-03-01T12:05:00", "trans": {"trLines": {"trLine": {"trlQty": "2.5"}}}}\n\n'
    )
    source_args = ["--source", str(export_path), "--format", "json", "--site", "site1"]

    cli.main(
        [
            "sql",
            "SELECT site_id, loaded_at, Qty FROM itemlines",
            *source_args,
            "--output",
            target,
        ]
    )

    assert_same_rows(spark.read.parquet(target), [("site1", LOADED_AT, 2.5)])


def test_sql_queries_export_without_declared_schema(spark, export, target, capsys):
    query = "SELECT document:_id['$oid']::string AS id, trans:type::string AS type FROM sourceDocuments"

    cli.main(["sql", query, *export, "--undeclared", "--preview", "--output", target])

    assert "|-- $oid: string" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(target), [("0", "sale"), ("0", "void")])


def test_rejects_truncated_export(tmp_path):
    # Synthetic data, intentionally truncated.
    export_path = tmp_path / "export.json"
    export_path.write_text('{"trans": {"type": "sale"}}\n{"trans": {"ty')

    with pytest.raises(Exception, match="not valid JSON in .*export.json"):
        cli.main(
            [
                "sql",
                "SELECT * FROM transactions",
                "--source",
                str(export_path),
                "--format",
                "json",
                "--site",
                "site1",
            ]
        )


@pytest.mark.parametrize("own_format", ["feed", "merged", "staged"])
def test_reports_read_tables_written_by_upstream_jobs(
    spark, tmp_path, target, own_format
):
    source = str(tmp_path / "source")
    documents = make_df(spark, [make_document()])
    message = {
        "msg_id": 1,
        "site_id": "east",
        "received_at": LOADED_AT,
        "body": json.dumps({"trans": make_ticket()}),
    }
    writers = {
        "feed": lambda: load_feed(make_df(spark, [message], RAW_FEED_SCHEMA), source),
        "merged": lambda: DocumentTable(spark, source).create(documents),
        "staged": lambda: stage_lines(documents, source),
    }
    command = [
        "reports",
        "--source",
        source,
        "--format",
        own_format,
        "--target",
        target,
        "--only",
        "dailySalesCount",
    ]

    with pytest.raises(SystemExit, match="has written"):
        cli.main(command)
    writers[own_format]()
    cli.main(command)

    assert_same_rows(_stored(spark, target, "dailySalesCount"), [("east", DAY, 1)])


def test_observation_files_are_read_by_column_name(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text(
        "Day,Note,IndoorCustCount,TotCustCount,Discount,QtySold\nMonday,rain,3,N/A,5,1.25\n"
    )

    assert_same_rows(
        read_observation_files(spark, str(csv_path)), [(1.25, 5.0, None, "Monday", 3.0)]
    )


def test_predict_from_csv_file(spark, tmp_path, target):
    lines = [
        f"{3 * n + 2 * (n % 5)},{n % 5},{n},{('Monday', 'Sunday')[n % 2]},{n % 7}"
        for n in range(200)
    ]
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_bytes(
        "\r\n".join(
            ["\N{BOM}QtySold,Discount,TotCustCount,Day,IndoorCustCount", *lines]
        ).encode()
    )

    cli.main(["predict", str(csv_path), target])

    predictions = spark.read.parquet(f"{target}/predictions").toPandas()
    assert 0 < len(predictions) < 50
    assert predictions.prediction.to_numpy() == pytest.approx(
        predictions.label.to_numpy(), abs=1e-6
    )


def test_stream_processes_available_files(spark, tmp_path, target):
    input_dir = str(tmp_path / "inbox")
    make_df(spark, [make_document(), make_document()]).write.parquet(input_dir)

    cli.main(["stream", "daily-totals", input_dir, target])

    assert_same_rows(
        DailyTotals(spark, target).read().select("Date", "TxnCount"), [(DAY, 2)]
    )


def test_json_revision_stream_uses_same_type_coercion_as_export(
    spark, tmp_path, target
):
    documents = [
        {"doc_id": doc_id, "site_id": "east", "trans": make_ticket()}
        for doc_id in (1, 2)
    ]
    revisions = [
        make_revision(1, LOADED_AT.isoformat(), make_ticket(total="2.50")),
        make_revision(2, LOADED_AT.isoformat(), None),
    ]
    for name, records in {"documents": documents, "inbox": revisions}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.json").write_text("\n".join(map(json.dumps, records)))
    source_args = ["--format", "json", "--documents", str(tmp_path / "documents")]

    cli.main(
        ["stream", "revised-totals", str(tmp_path / "inbox"), target, *source_args]
    )

    assert_same_rows(RevisedTotals(spark, target).read(), [("east", DAY, 1, 1, 2.5)])


def test_run_passes_settings_and_writes_the_result(spark, data_dir, target):
    cli.main(
        ["run", "demand_training_set", data_dir, "--set", "seed=3", "--output", target]
    )

    expected = JOBS["demand_training_set"](spark, data_dir, seed=3)
    assert_same_rows(spark.read.parquet(target), expected)


def test_run_rejects_unknown_setting_and_lists_valid_settings(data_dir):
    with pytest.raises(SystemExit, match="it has: seed"):
        cli.main(["run", "demand_training_set", data_dir, "--set", "places=3"])


def test_lists_every_job_with_its_description(capsys):
    cli.main(["jobs"])

    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, description in listed_jobs] == list(JOBS)
