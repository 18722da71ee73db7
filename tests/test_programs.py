"""Tests for pipelines that run multiple jobs in sequence."""

import json
from datetime import datetime

import pytest

from tests.support.builders import (
    LOADED_AT,
    make_document,
    make_df,
    make_revision,
    make_revisions_df,
    make_ticket,
)
from tests.support.compare import assert_same_rows
from tillroll.plans.catalog import REPORTS
from tillroll.reports.programs import ModelFitError, restate_reports, site_analysis_run
from tillroll.reports.views import ticket_headers_view
from tillroll.runtime import create_small_dataframe
from tillroll.schema import RAW_FEED_SCHEMA
from tillroll.sources.results import FolderStore

COUNT_REPORT = REPORTS["dailySalesCount"]
LATER = datetime(2024, 3, 9)


def test_nightly_job_reports_latest_version_of_each_ticket(spark, target):
    def make_message(msg_id, received_at, site="east", **fields):
        body = (
            json.dumps({"trans": make_ticket(**fields)})
            if fields
            else "made up, and no JSON"
        )
        return {
            "msg_id": msg_id,
            "site_id": site,
            "received_at": received_at,
            "body": body,
        }

    existing_rows = [make_document(doc_id=seq, seq=seq, total=1.0) for seq in (1, 2, 3)]
    documents = make_df(
        spark,
        [
            *existing_rows,
            make_document(doc_id=4, total=4.0),
            make_document(doc_id=5, site="closed"),
        ],
    )
    revisions = [
        make_revision(3, LATER, make_ticket(seq=3, total=30.0)),
        make_revision(5, LATER, None, site="closed"),
    ]
    messages = [
        make_message(91, LOADED_AT, seq=1, total=99.0),
        make_message(92, LATER, seq=2, total=20.0),
    ]
    messages += [
        make_message(93, LATER, seq=3, total=99.0),
        make_message(4, LOADED_AT, total=5.0),
        *2 * [make_message(95, LATER, "new")],
    ]
    FolderStore(spark, target).append(
        {
            COUNT_REPORT.collection: create_small_dataframe(
                spark, [("closed", "old", 1)], COUNT_REPORT.schema
            )
        }
    )

    for _ in range(2):
        totals_df = restate_reports(
            documents,
            make_revisions_df(spark, revisions),
            make_df(spark, messages, RAW_FEED_SCHEMA),
            target,
        )

    assert totals_df.count() == 3 * len(REPORTS)
    assert_same_rows(
        totals_df.filter(
            "collection IN ('dailySalesCount', 'averageTransactionAmount')"
        ).drop("collection"),
        [
            ("east", 1, 5.0, 5, 3, 0),
            ("east", 1, (1 + 20 + 30 + 4 + 5) / 5, 5, 3, 0),
            *2 * [("closed", 0, None, 0, 0, 0), ("new", 0, None, 0, 0, 1)],
        ],
    )


def test_reports_are_persisted_when_model_fit_fails(spark, tmp_path, target):
    make_df(spark, [make_document()]).write.parquet(
        f"{tmp_path}/pos_transactions.parquet"
    )

    with pytest.raises(ModelFitError):
        site_analysis_run(spark, str(tmp_path), target)

    assert_same_rows(
        FolderStore(spark, target).read(COUNT_REPORT.collection, COUNT_REPORT.schema),
        [("east", "2024-03-01", 1)],
    )


def test_header_view_includes_documents_with_null_ticket(spark, tmp_path):
    documents = [
        make_document("2024-02-30T10", doc_id=1, seq=7, kind="void"),
        make_document(doc_id=2) | {"trans": None},
    ]
    make_df(spark, documents).write.parquet(f"{tmp_path}/pos_transactions.parquet")

    expected = [
        (1, "east", "2024-02-30", 7, "void", "Ann", 10.0, 1.0),
        (2, "east", *6 * [None]),
    ]
    assert_same_rows(ticket_headers_view(spark, str(tmp_path)), expected)
