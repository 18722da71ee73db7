"""Tests for the change table used by refreshes, merges and streaming jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows
from tillroll.functions.dates import parse_business_date
from tillroll.runtime import create_small_dataframe
from tillroll.sources import change_table
from tillroll.sources.change_table import ChangeTable, upsert_by
from tillroll.sources.files import Folder
from tillroll.sources.partitions import day_bucket

SCHEMA = "site_id string, Date string, n bigint"
FIRST, SECOND = "2024-03-01", "2024-03-02"
INITIAL_ROWS = [("a", FIRST, 1), ("a", SECOND, 2), ("a", None, 3), ("a", "", 4)]


def _sum_counts(parts):
    return parts.groupBy("site_id", "Date").agg(F.sum("n").alias("n")).filter("n != 0")


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(spark, target, rows):
    """Seed the table and return a factory that reopens it on every call, simulating a job restart."""

    def open_table(merge_fn=_sum_counts):
        return ChangeTable(
            spark,
            target,
            SCHEMA,
            merge_fn,
            day_bucket(parse_business_date(col("Date"))),
        )

    open_table().replace(rows(*INITIAL_ROWS), mark=0)
    return open_table


def test_upsert_matches_null_keys_and_existing_reader_keeps_its_snapshot(
    table, rows, target
):
    upsert = upsert_by("site_id", "Date")
    snapshot_df = table(upsert).read()

    for n in (10, 20, 30):
        table(upsert).append(rows(("a", None, n), ("b", FIRST, n)))

    expected = [
        ("a", FIRST, 1),
        ("b", FIRST, 30),
        ("a", SECOND, 2),
        ("a", None, 30),
        ("a", "", 4),
    ]
    assert_same_rows(table(upsert).read(), expected)
    assert table(upsert).changes().count() == len(INITIAL_ROWS) + 3 * 2
    table(upsert).replace(table(upsert).read())
    assert_same_rows(snapshot_df, INITIAL_ROWS)


def test_append_is_idempotent_per_watermark_and_reads_prune_partitions(table, rows):
    for watermark in (1, 1, 0, 2):
        table().append(rows(("a", FIRST, 10)), watermark)

    pruned_df = table().changes(near=rows(("b", FIRST, 0)))

    assert_same_rows(_sum_counts(pruned_df), [("a", FIRST, 21)])
    assert (table().mark, len(pruned_df.inputFiles())) == (2, 3)
    assert table().changes(near=rows()).isEmpty()


def test_key_with_zero_count_is_removed_and_can_be_reinserted(table, rows):
    assert_same_rows(table().append(rows(("a", FIRST, -1)), 1).read(), INITIAL_ROWS[1:])
    assert_same_rows(
        table().append(rows(("a", FIRST, 5)), 2).read(),
        [("a", FIRST, 5), *INITIAL_ROWS[1:]],
    )


def test_append_that_fails_before_commit_is_not_visible_and_can_be_retried(
    table, rows, monkeypatch
):
    def fail_commit(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_note", fail_commit)
        table().append(rows(("a", FIRST, 10)), 1)
    assert_same_rows(table().read(), INITIAL_ROWS)

    table().append(rows(("a", FIRST, 10)), 1)
    assert_same_rows(table().read(), [("a", FIRST, 11), *INITIAL_ROWS[1:]])


def test_compaction_merges_small_changes_without_rewriting_base_files(
    table, rows, target, monkeypatch
):
    monkeypatch.setattr(change_table, "MERGED_AT_ONCE", 2)
    base_files = set(table().changes().inputFiles())

    for watermark in range(1, 6):
        table().append(rows(("a", FIRST, 10)), watermark).tidy()

    assert_same_rows(table().read(), [("a", FIRST, 51), *INITIAL_ROWS[1:]])
    assert_same_rows(table().changes().filter("n >= 10").select("n"), [(40,), (10,)])
    assert base_files < set(table().changes().inputFiles())
    assert len(table().superseded()) == len(list(Path(target).glob("change=*"))) - 3
