"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    make_document,
    make_df,
    make_item_line,
    make_payment,
    make_revision,
    make_revisions_df,
    make_ticket,
)
from tests.support.compare import assert_same_rows
from tillroll.schema import RAW_FEED_SCHEMA
from tillroll.sources.change_table import ChangeTable
from tillroll.streaming.daily import DailyTotals, PaymentReports, TopProducts
from tillroll.streaming.feed import FuelFromFeed
from tillroll.streaming.revised import RevisedTotals
from tillroll.streaming.ticket_time import CardVisits, WaitWindows

DAY = "2024-03-01"
NOON = datetime(2024, 3, 1, 12)


def _minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def _make_sale(minute: float, loaded_at_minute: float, **fields) -> dict:
    return make_document(
        f"{_minutes_after_noon(minute).isoformat()}Z",
        loaded=_minutes_after_noon(loaded_at_minute),
        **fields,
    )


def _corrupt_files(files) -> None:
    """Overwrite files in the test's target directory with invalid bytes so that reading them fails."""
    assert (files := list(files))
    for file in files:
        file.write_bytes(b"junk" * 10)


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a helper that appends any given rows to the source and runs a new job instance on the pending input."""

    def deliver(job_cls, batch_df=None):
        input_path = str(tmp_path / "inbox")
        job = job_cls(spark, target)
        if batch_df is not None:
            batch_df.write.mode("append").parquet(input_path)
        job.catch_up(spark.readStream.schema(job.input_schema).parquet(input_path))
        return job

    return deliver


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Like `deliver`, but fail between the table commit and the checkpoint so that Spark replays the batch."""
    original_commit = ChangeTable._commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("lost before the checkpoint")

    def deliver_with_crash(job_cls, batch_df):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before"
        ):
            patch.setattr(ChangeTable, "_commit", commit_then_fail)
            deliver(job_cls, batch_df)
        return deliver(job_cls)

    return deliver_with_crash


def test_daily_totals_are_idempotent_on_batch_replay(
    spark, deliver, deliver_with_crash
):
    deliver(DailyTotals, make_df(spark, [_make_sale(0, 1, total=2.0)]))

    job = deliver_with_crash(
        DailyTotals, make_df(spark, [_make_sale(5, 60_000, total=4.0, wait=None)])
    )

    assert_same_rows(
        job.read(), [("east", DAY, 2, 3.0, 10.0, _minutes_after_noon(60_000))]
    )


@pytest.mark.parametrize("deliveries", [1, 4])
def test_backfill_counts_each_row_once_and_rejects_rerun(spark, target, deliveries):
    documents = make_df(
        spark, [_make_sale(0, minute) for minute in (1, 1, 1, 1, 1, 2, 3)]
    )

    totals = DailyTotals(spark, target).replay(documents, deliveries)

    assert_same_rows(totals.select("TxnCount"), [(7,)])
    with pytest.raises(FileExistsError):
        DailyTotals(spark, target).replay(documents)


def test_payment_reports_are_consistent_after_failure_between_commits(
    spark, deliver, monkeypatch
):
    original_commit = ChangeTable._commit

    def fail_card_type_commit(table, *args, **kwargs):
        if table.path.endswith("salesByCardType"):
            raise OSError("lost between two tables")
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost between"
    ):
        patch.setattr(ChangeTable, "_commit", fail_card_type_commit)
        deliver(
            PaymentReports,
            make_df(
                spark,
                [
                    make_document(
                        pays=[make_payment("DEBIT", "card"), make_payment("Change")]
                    )
                ],
            ),
        )

    assert_same_rows(
        deliver(PaymentReports).read().select("label", "Count"),
        [("DEBIT", 1), ("VISA", 1), ("chip", 1)],
    )


def test_product_enters_top_n_with_full_running_total(
    spark, deliver, deliver_with_crash
):
    top_items = [make_item_line(f"leader {n}", 5.0) for n in range(10)]
    job = deliver(
        TopProducts,
        make_df(
            spark, [make_document(items=[*top_items, make_item_line("slow", 4.0)])]
        ),
    )
    assert job.read().filter("UPCNum = 'slow'").isEmpty()

    job = deliver_with_crash(
        TopProducts,
        make_df(
            spark,
            [
                make_document(
                    items=[
                        make_item_line("slow", 2.0),
                        make_item_line("leader 0", -3.0),
                    ]
                )
            ],
        ),
    )

    expected = [(1, "slow", 6.0), *((n + 1, f"leader {n}", 5.0) for n in range(1, 10))]
    assert_same_rows(job.read().select("place", "UPCNum", "Count"), expected)


def test_messages_are_deduplicated_across_batches(spark, deliver, deliver_with_crash):
    fuel_payload = (
        '{"trans": {"trLines": {"trLine": {"type": "postFuel", "trlLineTot": "-8"}}}}'
    )

    def make_messages_df(*bodies):
        rows = [
            {"msg_id": msg_id, "site_id": "east", "received_at": NOON, "body": body}
            for msg_id, body in enumerate(bodies)
        ]
        return make_df(spark, rows, RAW_FEED_SCHEMA)

    deliver(FuelFromFeed, make_messages_df(fuel_payload, "cut {"))
    job = deliver_with_crash(
        FuelFromFeed, make_messages_df(fuel_payload, "cut {", fuel_payload, "{}")
    )

    assert_same_rows(job.read(), [("east", None, None, 16.0, None)])
    assert_same_rows(
        job.quarantine().select("msg_id", "status"), [(1, "bad_json"), (3, "no_trans")]
    )


def test_revisions_apply_by_timestamp_not_arrival_order(
    spark, target, deliver, deliver_with_crash
):
    initial_documents = [
        make_document(doc_id=1, total=10.0),
        make_document("2024-01-01", doc_id=2),
        make_document(doc_id=3, total=0.1),
    ]
    RevisedTotals(spark, target).open_books(make_df(spark, initial_documents))
    date_update = make_revision(
        1, _minutes_after_noon(2), make_ticket("2024-05-05", total=7.0)
    )

    deliver(
        RevisedTotals,
        make_revisions_df(
            spark, [date_update, make_revision(2, _minutes_after_noon(2), None)]
        ),
    )
    stale_revisions = [
        make_revision(1, _minutes_after_noon(1), None),
        make_revision(2, _minutes_after_noon(1), make_ticket()),
    ]
    insert = make_revision(4, _minutes_after_noon(1), make_ticket(kind=None, total=0.2))
    job = deliver_with_crash(
        RevisedTotals, make_revisions_df(spark, [date_update, *stale_revisions, insert])
    )

    assert_same_rows(
        job.read(), [("east", "2024-05-05", 1, 1, 7.0), ("east", DAY, 2, 1, 0.3)]
    )


def test_late_ticket_writes_only_affected_site_day(spark, target, deliver):
    deliver(
        TopProducts,
        make_df(
            spark,
            [
                make_document(
                    site=site, items=[make_item_line("A"), make_item_line("B")]
                )
                for site in ("east", "west")
            ],
        ),
    )
    initial_files = set(Path(target).rglob("*.parquet"))

    job = deliver(
        TopProducts, make_df(spark, [make_document(items=[make_item_line("B")])])
    )

    written_rows = spark.read.schema("site_id string").parquet(
        *map(str, set(Path(target).rglob("*.parquet")) - initial_files)
    )
    assert_same_rows(written_rows, 3 * [("east",)])
    assert_same_rows(
        job.read().filter("place = 1").select("site_id", "UPCNum"),
        [("east", "B"), ("west", "A")],
    )


def test_message_deduplication_reads_only_ids_for_batch_date(spark, target, deliver):
    def make_messages_df(*days):
        rows = [
            {
                "msg_id": day,
                "site_id": "east",
                "received_at": NOON + timedelta(day),
                "body": "{}",
            }
            for day in days
        ]
        return make_df(spark, rows, RAW_FEED_SCHEMA)

    deliver(FuelFromFeed, make_messages_df(*range(5)))
    _corrupt_files(sorted(Path(target, "counted").rglob("*.parquet"))[1:])

    assert deliver(FuelFromFeed, make_messages_df(0)).quarantine().count() == 5


def test_revision_batch_reads_only_affected_partitions(spark, target, deliver):
    initial_documents = make_df(
        spark, [make_document(doc_id=doc_id) for doc_id in range(50)]
    )
    RevisedTotals(spark, target).open_books(initial_documents, block_documents=10)
    _corrupt_files(Path(target, "ledger").glob("*/part=[123]/*.parquet"))

    job = deliver(
        RevisedTotals,
        make_revisions_df(
            spark, [make_revision(doc_id, NOON, None) for doc_id in (0, 49)]
        ),
    )

    assert_same_rows(job.read(), [("east", DAY, 48, 48, 48.0)])


def test_large_totals_are_added_and_retracted_without_precision_loss(
    spark, target, deliver
):
    job = RevisedTotals(spark, target)
    job.open_books(
        make_df(
            spark,
            [
                make_document(doc_id=doc_id, total=total)
                for doc_id, total in enumerate([2.0, 1e20, 1e300])
            ],
        )
    )

    deliver(RevisedTotals, make_revisions_df(spark, [make_revision(2, NOON, None)]))
    assert job.read().first().Takings == 1e20
    deliver(RevisedTotals, make_revisions_df(spark, [make_revision(1, NOON, None)]))
    assert job.read().first().Takings == 2.0


def test_windows_accept_tickets_up_to_one_day_late_despite_clock_skew(spark, deliver):
    day_minutes = 24 * 60
    deliver(
        WaitWindows,
        make_df(
            spark,
            [
                _make_sale(0, 1),
                _make_sale(day_minutes, day_minutes, site="west"),
                _make_sale(9 * day_minutes, day_minutes, site="west"),
            ],
        ),
    )

    too_late_sale = _make_sale(0, day_minutes + 1)
    date_only_sale = make_document(DAY)
    job = deliver(
        WaitWindows,
        make_df(
            spark,
            [_make_sale(0, day_minutes, wait=30.0), too_late_sale, date_only_sale],
        ),
    )

    expected = [
        ("east", _minutes_after_noon(start), 2, 20.0, 30.0)
        for start in (-45, -30, -15, 0)
    ]
    assert_same_rows(job.read().filter("site_id = 'east'"), expected)
    assert_same_rows(
        job.set_aside().select("doc_id", "reason"),
        [
            (too_late_sale["doc_id"], "late"),
            (date_only_sale["doc_id"], "no_usable_time"),
        ],
    )


def test_late_ticket_merges_visits_and_output_includes_open_visits(spark, deliver):
    def make_card_sale(minute, loaded_at_minute):
        return _make_sale(
            minute, loaded_at_minute, pays=[make_payment("DEBIT", "card")]
        )

    day_minutes = 24 * 60
    deliver(
        CardVisits,
        make_df(
            spark,
            [
                make_card_sale(0, 1),
                make_card_sale(60, 61),
                make_card_sale(90 + 1 / 60, 91),
            ],
        ),
    )
    deliver(
        CardVisits, make_df(spark, [make_card_sale(day_minutes + 30, day_minutes + 30)])
    )
    deliver(
        CardVisits,
        make_df(
            spark,
            [
                make_card_sale(30, day_minutes + 30),
                make_card_sale(3 * day_minutes, 3 * day_minutes),
            ],
        ),
    )
    job = deliver(
        CardVisits,
        make_df(spark, [make_card_sale(3 * day_minutes + 5, 3 * day_minutes + 5)]),
    )

    expected_visits = [
        (0, 60, 3),
        (90 + 1 / 60, 90 + 1 / 60, 1),
        (day_minutes + 30, day_minutes + 30, 1),
        (3 * day_minutes, 3 * day_minutes + 5, 2),
    ]
    assert_same_rows(
        job.read(),
        [
            ("east", "card", _minutes_after_noon(start), _minutes_after_noon(end), n, n)
            for start, end, n in expected_visits
        ],
    )
    assert spark.read.parquet(f"{job.target}/closedVisits").count() == 3


def test_running_job_does_not_report_visit_as_both_open_and_closed(
    spark, tmp_path, deliver
):
    def make_card_sale_df(minute):
        return make_df(
            spark, [_make_sale(minute, minute, pays=[make_payment("DEBIT", "card")])]
        )

    job = deliver(CardVisits, make_card_sale_df(0))
    input_path = str(tmp_path / "inbox")

    (query,) = job.start(
        spark.readStream.schema(job.input_schema).parquet(input_path),
        processingTime="0 seconds",
    )
    for minute in (5_000, 5_001):
        make_card_sale_df(minute).write.mode("append").parquet(input_path)
        query.processAllAvailable()
    query.stop()

    assert_same_rows(job.read().select("first_time", "n_docs"), [(NOON, 1)])
