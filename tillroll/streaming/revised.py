"""Maintain daily totals as previously counted documents are updated, moved to another site or day, or deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, percentile_approx, struct
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.amounts import sum_or_zero, round_to_cents
from tillroll.operators.lines import headers
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.runtime import cached, materialize
from tillroll.sources.change_table import ChangeTable
from tillroll.sources.files import Folder
from tillroll.sources.tables import read_revisions, read_transactions
from tillroll.streaming.job import StreamJob, project_revision_schema
from tillroll.upkeep.revisions import (
    latest_versions,
    to_base_versions,
    version_sort_key,
)

DOCUMENTS_PER_BLOCK = 10_000_000

_INITIAL_BATCH_ID = -1
_BLOCK_PARTITIONS = 1 << 17
_LEDGER_METADATA_FILE = "_ledger.json"
_MEASURES = ("n_docs", "TxnCount", "takings")
_TOTALS_SCHEMA = "site_id string, Date string, outsized double, n_docs bigint, TxnCount bigint, takings decimal(38, 8)"
_LEDGER_SCHEMA = (
    "doc_id bigint, revised_at timestamp_ntz, revision_id bigint, site_id string, Date string, "
    "n_docs bigint, TxnCount bigint, takings double"
)


class RevisedTotals(StreamJob):
    """Maintain document counts, typed ticket counts and takings per site and day from a stream of revisions.

    A narrow ledger table, partitioned into sorted `doc_id` blocks, records each document version's contribution to
    the totals. Each batch reads only the blocks containing its IDs, retracts the superseded entries and appends the
    net delta to the totals.

    Takings are summed as decimals so that retractions leave no rounding error. A ticket total that overflows the
    decimal type is stored in `outsized` on a separate row, along with the number of documents that have that total.
    """

    input_schema = project_revision_schema("date_text", "tranType", "Total")
    arrival_time = "revised_at"

    def open_books(
        self, documents: DataFrame, block_documents: int = DOCUMENTS_PER_BLOCK
    ) -> None:
        """Initialize the ledger and totals from the unrevised documents. Does nothing if already initialized.

        The ID range of each ledger block is sized to hold about `block_documents` of these documents.
        """
        if self._totals().exists:
            return
        entries = materialize(_to_ledger_entries(to_base_versions(documents)))
        count, quartiles = entries.agg(
            F.count("*"), percentile_approx("doc_id", [0.25, 0.75])
        ).first()
        id_spacing = max(2 * (quartiles[1] - quartiles[0]) // count, 1) if count else 1
        Folder(self.spark, self.target).write_note(
            _LEDGER_METADATA_FILE,
            {"block_ids": min(id_spacing * block_documents, 2**62)},
        )
        self._ledger().replace(entries, _INITIAL_BATCH_ID)
        self._totals().replace(
            _sum_deltas(_to_signed_deltas(entries, 1)), _INITIAL_BATCH_ID
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "revisions": _to_ledger_entries(stream).writeStream.foreachBatch(
                self._apply
            )
        }

    def read(self) -> DataFrame:
        takings = round_to_cents(F.sum("takings")).cast("double") + sum_or_zero(
            col("outsized") * col("n_docs")
        )
        counts = (F.sum(name).alias(name) for name in ("n_docs", "TxnCount"))
        return (
            self._totals()
            .read()
            .groupBy(*SITE_DAY_KEYS)
            .agg(*counts, takings.alias("Takings"))
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self._ledger()
        with cached(latest_versions(batch_df)) as incoming:
            min_id, max_id = incoming.agg(F.min("doc_id"), F.max("doc_id")).first()
            candidates = ledger.changes(near=incoming).filter(
                col("doc_id").between(min_id, max_id)
            )
            existing = latest_versions(
                candidates.join(incoming, "doc_id", "left_semi")
            ).select(
                "doc_id",
                version_sort_key().alias("counted_version"),
                struct(*SITE_DAY_KEYS, *_MEASURES).alias("counted"),
            )
            is_newer = isnull("counted_version") | (
                version_sort_key() > col("counted_version")
            )
            with cached(
                incoming.join(existing, "doc_id", "left").filter(is_newer)
            ) as accepted:
                retractions = _to_signed_deltas(
                    accepted.filter("counted IS NOT NULL").select("counted.*"), -1
                )
                self._totals().append(
                    _sum_deltas(_to_signed_deltas(accepted, 1).union(retractions)),
                    batch_id,
                ).tidy()
                # Write the ledger last, so a batch retried after a failure accepts the same revisions.
                ledger.append(accepted, batch_id).tidy()

    def _ledger(self) -> ChangeTable:
        ids_per_block = (
            Folder(self.spark, self.target)
            .read_note(_LEDGER_METADATA_FILE)
            .get("block_ids", DOCUMENTS_PER_BLOCK)
        )
        block_partition = expr(f"pmod(doc_id DIV {ids_per_block}, {_BLOCK_PARTITIONS})")
        return ChangeTable(
            self.spark,
            f"{self.target}/ledger",
            _LEDGER_SCHEMA,
            latest_versions,
            block_partition,
            ["doc_id"],
        )

    def _totals(self) -> ChangeTable:
        return ChangeTable(
            self.spark, f"{self.target}/dailyTotals", _TOTALS_SCHEMA, _sum_deltas
        )


def _to_ledger_entries(versions: DataFrame) -> DataFrame:
    """Compute each version's contribution to its site's daily totals. Deletions contribute nothing."""
    return headers(versions).selectExpr(
        "doc_id",
        "revised_at",
        "revision_id",
        *SITE_DAY_KEYS,
        "bigint(NOT is_deleted) AS n_docs",
        "bigint(NOT is_deleted AND tranType IS NOT NULL) AS TxnCount",
        "CASE WHEN NOT is_deleted THEN Total END AS takings",
    )


def _to_signed_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return entries.withColumn(
        "exact", col("takings").try_cast("decimal(28, 8)")
    ).selectExpr(
        *SITE_DAY_KEYS,
        "CASE WHEN exact IS NULL THEN takings END AS outsized",
        f"{sign} * n_docs AS n_docs",
        f"{sign} * TxnCount AS TxnCount",
        f"{sign} * coalesce(exact, 0) AS takings",
    )


def _sum_deltas(parts: DataFrame) -> DataFrame:
    sums = parts.groupBy(*SITE_DAY_KEYS, "outsized").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    return sums.filter(" OR ".join(f"{name} != 0" for name in _MEASURES))


def stream_revised_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate the stored documents per site and day, then replay revisions, with restarts, to update the totals."""
    job = RevisedTotals(spark, target)
    job.open_books(read_transactions(spark, data_dir))
    return job.replay(read_revisions(spark, data_dir, RevisedTotals.input_schema))
