"""Merge revisions (upserts and deletes) into the stored documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillroll.operators.lines import item_count, select_ticket_fields
from tillroll.operators.ranking import rank_top_n
from tillroll.runtime import cached, new_scratch_path
from tillroll.schema import DOCUMENT_SCHEMA, REVISION_SCHEMA
from tillroll.sources.change_table import ChangeTable
from tillroll.sources.tables import read_revisions, read_transactions

# Broadcast the IDs and versions of up to this many pending revisions, so reads avoid shuffling the base table.
MAX_BROADCAST_IDS = 2_000_000

_REVISION_FIELDS = [
    REVISION_SCHEMA[name] for name in ("revised_at", "revision_id", "is_deleted")
]
_STORED_SCHEMA = StructType([*DOCUMENT_SCHEMA, *_REVISION_FIELDS]).add(
    "is_inserted", "boolean"
)


def version_sort_key() -> Column:
    """Return a key that sorts a document's versions by `revised_at`, then `revision_id`, with the original first."""
    return struct("revised_at", "revision_id")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each document, regardless of arrival order or duplicate delivery."""
    newest_first = [desc_nulls_last("revised_at"), desc_nulls_last("revision_id")]
    return rank_top_n(versions, ["doc_id"], newest_first, places=1).drop("place")


def to_base_versions(documents: DataFrame) -> DataFrame:
    """Convert documents to base versions, which any revision supersedes."""
    return documents.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS revised_at",
        "CAST(NULL AS bigint) AS revision_id",
        "false AS is_deleted",
    )


def select_join_ids(df: DataFrame) -> DataFrame:
    """Select `doc_id` from materialized rows, with a broadcast hint if small enough, to avoid shuffling documents."""
    ids = df.select("doc_id")
    return broadcast(ids) if df.count() <= MAX_BROADCAST_IDS else ids


class DocumentTable:
    """Merge-on-read table of current document versions, stored as a base table plus pending revisions.

    `merge` neither reads nor rewrites the base. Revisions are applied at read time until `compact` writes a new base.
    Deleting a document leaves a tombstone, which prevents an older, late-arriving upsert from restoring it.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_broadcast_ids: int = MAX_BROADCAST_IDS
    ):
        # Open the revisions first, so a reader racing with compaction sees a revision twice instead of missing it.
        self._pending = ChangeTable(
            spark, f"{path}/revisions", REVISION_SCHEMA, latest_versions
        )
        self._base = ChangeTable(spark, f"{path}/base", _STORED_SCHEMA)
        self._broadcast_ids = max_broadcast_ids

    @property
    def exists(self) -> bool:
        return self._base.exists

    def create(self, documents: DataFrame) -> None:
        """Create the table from unrevised documents."""
        if self.exists:
            raise FileExistsError(f"There is a table in {self._base.path} already.")
        self._base.replace(
            to_base_versions(documents).withColumn("is_inserted", lit(False))
        )

    def merge(self, revisions: DataFrame) -> None:
        """Append each document's latest revision, unless the same or a newer one is already pending. Idempotent."""
        pending = self._pending.changes().select(
            col("doc_id").alias("known_id"), version_sort_key().alias("known")
        )
        is_stale = (col("doc_id") == col("known_id")) & (
            version_sort_key() <= col("known")
        )
        with cached(
            latest_versions(revisions).join(pending, is_stale, "left_anti")
        ) as new_revisions:
            if new_revisions.count():
                self._pending.append(new_revisions).tidy()

    def read(self) -> DataFrame:
        """Return the current version of each non-deleted document, with its revision metadata, if any."""
        return self._resolved().filter("NOT is_deleted").drop("is_deleted")

    def compact(self) -> None:
        """Rewrite the base with all pending revisions applied. Worth running once they exceed the broadcast limit."""
        self._base.replace(self._resolved())
        self._pending.replace(self._pending.changes().limit(0))

    def _resolved(self) -> DataFrame:
        base = self._base.read()
        pending = self._pending.changes()
        n_pending = pending.count()
        if not n_pending:
            return base
        incoming = self._pending.read().select(
            "doc_id", version_sort_key().alias("offered")
        )
        joined = base.join(
            broadcast(incoming) if n_pending <= self._broadcast_ids else incoming,
            "doc_id",
            "left",
        )
        matched = joined.filter("offered IS NOT NULL")
        revised = (
            self._pending.read()
            .join(
                matched.select(
                    "doc_id",
                    "loaded_at",
                    "is_inserted",
                    version_sort_key().alias("held"),
                ),
                "doc_id",
                "left",
            )
            .filter(isnull("held") | (version_sort_key() > col("held")))
            .withColumn("loaded_at", coalesce("loaded_at", "revised_at"))
            .fillna({"is_inserted": True})
        )
        unchanged = joined.filter(
            isnull("offered") | (col("offered") <= version_sort_key())
        )
        return unchanged.drop("offered").unionByName(revised.drop("held"))


def revisions_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the document table if needed, merge the revisions and return a summary row per remaining document."""
    table = DocumentTable(spark, target or new_scratch_path(spark, "documents"))
    if not table.exists:
        table.create(read_transactions(spark, data_dir))
    table.merge(read_revisions(spark, data_dir))

    outcome = (
        when(isnull("revision_id"), "unchanged")
        .when(col("is_inserted"), "inserted")
        .otherwise("replaced")
    )
    return select_ticket_fields(table.read()).select(
        "doc_id",
        "site_id",
        outcome.alias("outcome"),
        "revision_id",
        "tranType",
        "Date",
        "Total",
        item_count().alias("n_lines"),
    )
