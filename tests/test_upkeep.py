"""Tests for the output and idempotency of table maintenance jobs."""

import hashlib
from datetime import datetime
from pathlib import Path

import pytest

from tests.support.builders import (
    make_document,
    make_df,
    make_fuel_line,
    make_item_line,
    make_payment,
    make_revision,
    make_revisions_df,
    make_ticket,
)
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import DOCUMENTS as ODD_DOCUMENTS
from tillroll.operators.lines import LineTables, headers
from tillroll.plans.catalog import REPORTS
from tillroll.upkeep.audit import audit_documents
from tillroll.upkeep.history import build_version_history
from tillroll.upkeep.masking import mask_documents
from tillroll.upkeep.refresh import open_daily_table, refresh_daily
from tillroll.upkeep.resends import deduplicate_tickets
from tillroll.upkeep.restatement import summarize_load_delays, find_restatements
from tillroll.upkeep.revisions import DocumentTable
from tillroll.upkeep.staging import stage_lines, read_staged_lines

EARLY, LATER, LATEST = (datetime(2024, 3, day) for day in (2, 20, 21))


def _files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_refresh_is_incremental_and_idempotent(spark, target):
    initial_load = [
        make_document("2024-02-01", loaded=EARLY),
        make_document(loaded=EARLY, total=2.0),
        make_document(site="west"),
    ]
    refresh_daily(make_df(spark, initial_load), open_daily_table(spark, target))
    initial_files = _files(target)
    all_documents = make_df(
        spark,
        [
            *initial_load,
            make_document(loaded=LATER, total=6.0),
            make_document(None, loaded=LATER),
        ],
    )

    refresh_daily(all_documents, open_daily_table(spark, target))
    files_after_refresh = _files(target)
    refresh_daily(all_documents, open_daily_table(spark, target))

    daily_totals = (
        open_daily_table(spark, target).read().select("Date", "TxnCount", "AvgAmount")
    )
    assert_same_rows(
        daily_totals,
        [
            ("2024-02-01", 1, 1.0),
            ("2024-03-01", 2, 4.0),
            ("2024-03-01", 1, 1.0),
            (None, 1, 1.0),
        ],
    )
    written_rows = spark.read.parquet(
        *map(str, files_after_refresh - initial_files)
    ).select("site_id", "Date")
    assert_same_rows(written_rows, [("east", "2024-03-01"), ("east", None)])
    assert initial_files < files_after_refresh
    assert _files(target) == files_after_refresh


@pytest.mark.parametrize("broadcast_ids", [0, 10], ids=["shuffled", "in place"])
def test_merge_preserves_full_tickets_and_is_idempotent_in_any_order(
    spark, target, broadcast_ids
):
    table = DocumentTable(spark, target, broadcast_ids)
    table.create(make_df(spark, [make_document(doc_id=doc_id) for doc_id in (1, 2, 3)]))
    replacement = make_ticket(
        items=[make_item_line("A"), None, make_fuel_line("UNL", 2.0, 6.0)],
        pays=[make_payment("CASH")],
        total=7.0,
    )
    newer_revisions = make_revisions_df(
        spark, [make_revision(1, LATEST, replacement), make_revision(2, LATEST, None)]
    )
    older_revisions = make_revisions_df(
        spark,
        [make_revision(doc_id, LATER, make_ticket(total=5.0)) for doc_id in (1, 2, 4)],
    )

    table.merge(newer_revisions)
    table.merge(older_revisions)
    files_after_merge = _files(target)
    DocumentTable(spark, target).merge(newer_revisions.union(older_revisions))

    assert _files(target) == files_after_merge
    assert_same_rows(
        headers(table.read()).select("doc_id", "Total"), [(1, 7.0), (3, 1.0), (4, 5.0)]
    )
    assert (
        table.read().filter("doc_id = 1").first().trans == newer_revisions.first().trans
    )


def test_merge_writes_only_deltas_and_compaction_preserves_documents(spark, target):
    table = DocumentTable(spark, target)
    table.create(make_df(spark, [make_document(doc_id=doc_id) for doc_id in (1, 2, 3)]))
    base_files = _files(target)

    table.merge(
        make_revisions_df(
            spark,
            [
                make_revision(2, LATEST, None),
                make_revision(4, LATEST, make_ticket(total=9.0)),
            ],
        )
    )
    assert_same_rows(
        spark.read.parquet(*map(str, _files(target) - base_files)).select("doc_id"),
        [(2,), (4,)],
    )

    before_compaction = table.read()
    table.compact()
    table.merge(
        make_revisions_df(
            spark,
            [make_revision(doc_id, LATER, make_ticket(total=5.0)) for doc_id in (2, 4)],
        )
    )
    assert_same_rows(DocumentTable(spark, target).read(), before_compaction)
    with pytest.raises(FileExistsError):
        table.create(make_df(spark, []))


def test_history_records_change_type_for_each_version(spark):
    versions = [
        make_ticket(),
        make_ticket(total=2.0),
        None,
        None,
        make_ticket(total=2.0),
    ]
    revisions = [
        make_revision(1, LATER, trans, revision_id=revision_id)
        for revision_id, trans in enumerate(versions)
    ]
    orphan_revisions = [
        make_revision(3, EARLY, None),
        make_revision(3, LATER, make_ticket()),
        make_revision(3, LATEST, None),
    ]
    documents = make_df(
        spark, [make_document(doc_id=1, loaded=LATEST), make_document(doc_id=2)]
    )

    history = build_version_history(
        documents, make_revisions_df(spark, [*revisions, *revisions, *orphan_revisions])
    )

    assert_same_rows(
        history.select("doc_id", "version_no", "change", "valid_to", "is_current"),
        [
            *(
                (1, version_no, change, LATER, False)
                for version_no, change in enumerate(["created", "resaved", "edited"], 1)
            ),
            *((1, version_no, "deleted", LATER, False) for version_no in (4, 5)),
            (1, 6, "restored", None, True),
            (2, 1, "created", None, True),
            *[
                (3, 1, "deleted", LATER, False),
                (3, 2, "created", LATEST, False),
                (3, 3, "deleted", None, False),
            ],
        ],
    )


def test_masking_changes_only_names_and_accounts(spark):
    def make_documents_df(name, account):
        payments = [
            make_payment("Change", account),
            make_payment("DEBIT", ""),
            make_payment("CASH"),
            None,
        ]
        empty_documents = [
            {"doc_id": 2, "site_id": "east", "loaded_at": EARLY, "trans": trans}
            for trans in (None, {})
        ]
        blank_cashier_document = make_document(doc_id=3, cashier="", pays=[])
        return make_df(
            spark,
            [
                make_document(doc_id=1, cashier=name, pays=payments),
                blank_cashier_document,
                *empty_documents,
            ],
        )

    # The secret is a dummy value for this test.
    expected_hashes = (
        hashlib.sha256(f"hush{text}".encode()).hexdigest() for text in ("René", "card")
    )

    assert_same_rows(
        mask_documents(make_documents_df("René", "card"), "hush"),
        make_documents_df(*expected_hashes),
    )


def test_load_delays_are_measured_from_event_time(spark):
    event_times = [
        "2024-03-01T18:00:00-05:00",
        "2024-03-01T22:59:59Z",
        "2024-02-01T00:00:00Z",
        "2024-03-02T00:00:01Z",
        "",
    ]

    delays = summarize_load_delays(
        make_df(
            spark,
            [make_document(event_time, loaded=EARLY) for event_time in event_times],
        )
    )

    assert_same_rows(delays, [("east", 5, 1, 1, 0.5, 0.75, 0.75)])


def test_restates_only_days_changed_by_revisions_or_duplicates(spark):
    duplicates = [
        make_document("2024-03-01", seq=7, total=5.0),
        make_document("2024-03-01", seq=7, total=6.0, loaded=LATER),
    ]
    documents = make_df(
        spark,
        [
            *duplicates,
            make_document("2024-03-02", doc_id=1, total=3.0),
            make_document("2024-03-04"),
        ],
    )

    restatements = find_restatements(
        documents,
        make_revisions_df(
            spark, [make_revision(1, LATER, make_ticket("2024-03-03", total=4.0))]
        ),
    )

    expected = [
        ("2024-03-01", 2, 1, 11.0, 6.0),
        ("2024-03-02", 1, 0, 3.0, 0.0),
        ("2024-03-03", 0, 1, 0.0, 4.0),
    ]
    assert_same_rows(restatements.drop("site_id"), expected)


def test_deduplication_flags_array_order_and_null_differences(spark):
    a, b = make_item_line("A"), make_item_line("B")
    versions_by_seq = {
        1: ([a, b], [a, b]),
        2: ([a, b], [b, a]),
        3: (None, []),
        4: ([None, a], [a, None]),
        None: ([a], [a]),
    }
    documents = [
        make_document(seq=seq, items=items)
        for seq, versions in versions_by_seq.items()
        for items in versions
    ]

    deduplicated = headers(deduplicate_tickets(make_df(spark, documents)))

    expected = [
        (1, 2, False),
        (2, 2, True),
        (3, 2, True),
        (4, 2, True),
        (None, 1, False),
        (None, 1, False),
    ]
    assert_same_rows(deduplicated.select("TxnNum", "n_copies", "differs"), expected)


def test_audit_writes_one_finding_per_document_and_rule(spark, target):
    valid_document = make_document(doc_id=1, seq=1, items=[], pays=None)
    invalid_document = make_document(
        "2024-02-30",
        doc_id=2,
        seq=2,
        items=[make_item_line("A", None), make_item_line("B", None)],
    )

    audit_documents(make_df(spark, [valid_document, invalid_document]), target)

    assert_same_rows(
        spark.read.parquet(target).select("doc_id", "rule"),
        [(2, "bad_date"), (2, "no_quantity")],
    )


def test_staging_overwrites_existing_tables_and_preserves_report_results(spark, target):
    documents = make_df(spark, ODD_DOCUMENTS)
    stage_lines(
        make_df(spark, [make_document("2019-01-01", items=[make_item_line("stale")])]),
        target,
    )

    staged_tables = stage_lines(documents, target)

    for report in REPORTS.values():
        assert_same_rows(
            report.build(staged_tables), report.build(LineTables.of(documents))
        )


def test_staged_tables_can_be_filtered_by_date_glob(spark, target):
    stage_lines(
        make_df(
            spark,
            [make_document(day) for day in ("2024-02-29", "2024-03-01", "2024-03-32")],
        ),
        target,
    )

    march_tables = read_staged_lines(spark, target, days="2024-03-*")

    assert_same_rows(
        REPORTS["dailySalesCount"].build(march_tables), [("east", "2024-03-01", 1)]
    )
