"""Tests for report storage: appending, overwriting, rebuilding a date, and resuming a failed run."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support.builders import (
    make_document,
    make_df,
    make_fuel_line,
    make_item_line,
    make_payment,
)
from tests.support.compare import assert_same_rows
from tillroll.operators.lines import LineTables
from tillroll.plans.catalog import REPORTS
from tillroll.reports.exports import combine_site_reports, export_wait_report
from tillroll.reports.rebuild import rebuild_date
from tillroll.reports.resume import ReportError, RunLog, resume_reports, summarize_run
from tillroll.reports.run import run_reports
from tillroll.runtime import create_small_dataframe
from tillroll.sources.results import DatabaseStore, FolderStore

DAY, NEXT_DAY = "2024-03-01", "2024-03-02"
COUNT, FUEL, TOP = (
    REPORTS[name] for name in ("dailySalesCount", "salesByFuelProduct", "salesByUpcTop")
)


def _make_line_tables(spark, *documents):
    return LineTables.of(make_df(spark, list(documents)))


def _stored(store, report):
    return store.read(report.collection, report.schema)


def _files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def test_writes_one_database_per_site_and_appends_on_rerun(spark, target):
    store = FolderStore(spark, target)
    lines = _make_line_tables(
        spark, make_document(site="east"), make_document(site="west")
    )

    for _ in range(2):
        run_reports(lines, store, [COUNT])

    assert_same_rows(_stored(store, COUNT), 2 * [("east", DAY, 1), ("west", DAY, 1)])
    west_files = _files(f"{target}/results_db=westResultsDB/collection=dailySalesCount")
    assert [json.loads(file.read_text()) for file in west_files] == 2 * [
        {"site_id": "west", "Date": DAY, "TxnCount": 1}
    ]


def test_overwrite_preserves_other_sites_and_collections(spark, target):
    store = FolderStore(spark, target)
    fuel_lines = [make_fuel_line("UNL", 2.0, 6.0)]
    run_reports(
        _make_line_tables(
            spark,
            make_document(items=fuel_lines),
            make_document(site="west", items=fuel_lines),
        ),
        store,
        [COUNT, FUEL],
    )

    run_reports(
        _make_line_tables(spark, make_document(NEXT_DAY)),
        store,
        [FUEL],
        mode="overwrite",
    )

    assert_same_rows(_stored(store, FUEL), [("west", DAY, "UNL", 6, 2)])
    assert_same_rows(_stored(store, COUNT), [("east", DAY, 1), ("west", DAY, 1)])


def test_rejects_unknown_write_mode(spark, target):
    with pytest.raises(ValueError, match="write mode"):
        run_reports(
            _make_line_tables(spark, make_document()),
            FolderStore(spark, target),
            [COUNT],
            mode="merge",
        )


def test_rebuild_date_preserves_other_dates_and_sites(spark, target):
    store = FolderStore(spark, target)
    sites_and_days = [
        ("east", DAY),
        ("east", NEXT_DAY),
        ("gone", DAY),
        ("west", NEXT_DAY),
    ]
    original_documents = [
        make_document(day, site=site, items=[make_item_line("old")])
        for site, day in sites_and_days
    ]
    run_reports(_make_line_tables(spark, *original_documents), store, [TOP])
    original_files = _files(target)
    updated_df = make_df(
        spark,
        [make_document(day, items=[make_item_line("new")]) for day in (DAY, NEXT_DAY)],
    )

    for _ in range(2):
        rebuild_date(updated_df, store, DAY, [TOP])

    expected = [
        ("east", DAY, "new"),
        ("east", NEXT_DAY, "old"),
        ("west", NEXT_DAY, "old"),
    ]
    assert_same_rows(_stored(store, TOP).select("site_id", "Date", "UPCNum"), expected)
    assert original_files < _files(target)
    assert [
        json.loads(file.read_text())["UPCNum"]
        for file in _files(target) - original_files
    ] == ["new"]


@pytest.mark.parametrize("day", [DAY, "03/01/2024"])
def test_rebuilt_date_supports_later_appends_overwrites_and_rebuilds(
    spark, target, day
):
    store = FolderStore(spark, target)
    lines = _make_line_tables(spark, make_document(day))
    run_reports(lines, store, [COUNT])
    rebuild_date(
        make_df(spark, [make_document(day), make_document(day)]), store, day, [COUNT]
    )

    run_reports(lines, store, [COUNT])
    assert_same_rows(_stored(store, COUNT), [("east", day, 2), ("east", day, 1)])
    run_reports(
        _make_line_tables(spark, make_document(None), make_document(day, site="west")),
        store,
        [COUNT],
        mode="overwrite",
    )
    assert_same_rows(_stored(store, COUNT), [("east", None, 1), ("west", day, 1)])
    rebuild_date(make_df(spark, []), store, day, [COUNT])
    assert_same_rows(_stored(store, COUNT), [("east", None, 1)])


def test_site_scoped_store_reads_only_its_own_files(spark, target):
    site = "Süd *~/1"
    run_reports(
        _make_line_tables(spark, make_document(site=site), make_document()),
        FolderStore(spark, target),
        [COUNT],
    )

    stored_df = _stored(FolderStore(spark, target, site), COUNT)

    assert len(stored_df.inputFiles()) == 1
    assert_same_rows(stored_df, [(site, DAY, 1)])


def test_combine_site_reports_is_idempotent(spark, tmp_path, target):
    make_df(
        spark, [make_document(items=[make_fuel_line("UNL", 2.0, 6.0)])]
    ).write.parquet(f"{tmp_path}/pos_transactions.parquet")

    for _ in range(2):
        assert_same_rows(
            combine_site_reports(spark, str(tmp_path), target),
            [("east", DAY, "UNL", 6, 2, 1, 2, 1)],
        )


def test_site_scoped_rebuild_preserves_other_sites(spark, target):
    store = FolderStore(spark, target)
    run_reports(
        _make_line_tables(
            spark, make_document(site="east"), make_document(site="west")
        ),
        store,
        [COUNT],
    )

    rebuild_date(
        make_df(spark, [make_document(), make_document()]),
        FolderStore(spark, target, "east"),
        DAY,
        [COUNT],
    )

    assert_same_rows(_stored(store, COUNT), [("east", DAY, 2), ("west", DAY, 1)])


def test_failed_run_is_logged_and_completes_on_resume(spark, target):
    reports = [COUNT, FUEL, REPORTS["salesByMOP"]]
    lines = _make_line_tables(
        spark,
        make_document(
            items=[make_fuel_line("UNL", 2.0, 6.0)], pays=[make_payment("CASH")]
        ),
    )
    store = FolderStore(spark, target)
    log = RunLog(spark, target)

    def load_with_failing_item_lines(name):
        return lines.table(name).filter(
            raise_error("disk lost").isNull() if name == "item_lines" else lit(True)
        )

    with pytest.raises(ReportError, match="salesByFuelProduct"):
        resume_reports(
            LineTables(spark, load_with_failing_item_lines), store, log, reports
        )
    assert "disk lost" in log.entries()["salesByFuelProduct"]["error"]
    files_after_failure = _files(target)

    resume_reports(lines, store, RunLog(spark, target), reports)
    files_after_resume = _files(target)
    resume_reports(lines, store, RunLog(spark, target), reports)

    assert files_after_failure < files_after_resume == _files(target)
    assert_same_rows(
        summarize_run(lines, store, log, reports).drop("site_id"),
        [
            ("dailySalesCount", 1, 1, 1),
            ("salesByFuelProduct", 2, 1, 2),
            ("salesByMOP", 2, 1, 1),
        ],
    )


def test_export_writes_each_site_in_display_order(spark, target):
    rows = [
        (site, f"day {day:02}", name, 1.0)
        for site in "ab"
        for day in range(40)
        for name in (None, "", "Ann")
    ]

    export_wait_report(
        create_small_dataframe(spark, rows, REPORTS["averageWaitTimeByCashier"].schema),
        target,
    )

    files = sorted(_files(f"{target}/site=b"))
    exported = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [row["row_no"] for row in exported] == list(range(1, 121))
    assert [(row["CashierName"], row["Date"]) for row in exported] == [
        (name, f"day {day:02}")
        for name in ("Ann", "", None)
        for day in reversed(range(40))
    ]


def _make_file_connector() -> type[DataSource]:
    """Return a fake database connector that stores each collection in a `<database>.<collection>` file."""

    class Collection(DataSourceReader, DataSourceWriter):
        def __init__(self, options, overwrite=False):
            self.file = Path(
                options["folder"],
                ".".join(options[key] for key in ("database", "collection")),
            )
            self.write_concern = options["writeConcern.w"]
            self.overwrite = overwrite

        def read(self, partition):
            return (
                tuple(json.loads(line)) for line in self.file.read_text().splitlines()
            )

        def write(self, iterator):
            message = WriterCommitMessage()
            message.lines = [json.dumps(list(row)) + "\n" for row in iterator]
            return message

        def commit(self, messages):
            assert self.write_concern == "majority"
            with self.file.open("w" if self.overwrite else "a") as file:
                file.writelines(line for message in messages for line in message.lines)

    class FileConnector(DataSource):
        def reader(self, schema):
            return Collection(self.options)

        def writer(self, schema, overwrite):
            return Collection(self.options, overwrite)

    return FileConnector


def test_connector_writes_only_site_rows_to_site_database(spark, tmp_path):
    spark.dataSource.register(_make_file_connector())
    store = DatabaseStore(spark, "east", "FileConnector", {"folder": str(tmp_path)})
    lines = _make_line_tables(
        spark, make_document(site="east"), make_document(site="west")
    )

    for mode in ("append", "overwrite", "append"):
        run_reports(lines, store, [COUNT], mode=mode)

    assert [file.name for file in tmp_path.iterdir()] == [
        "eastResultsDB.dailySalesCount"
    ]
    assert_same_rows(_stored(store, COUNT), 2 * [("east", DAY, 1)])

    for day in (NEXT_DAY, DAY):
        rebuild_date(make_df(spark, [make_document(day)]), store, day, [COUNT])
    assert_same_rows(_stored(store, COUNT), [("east", DAY, 1), ("east", NEXT_DAY, 1)])
