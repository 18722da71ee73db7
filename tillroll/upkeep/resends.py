"""Deduplicate tickets that a site sent more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.joins import salt_key
from tillroll.operators.lines import HEADER_FIELDS, select_ticket_fields
from tillroll.runtime import materialize, new_scratch_path
from tillroll.sources.tables import read_transactions


def deduplicate_tickets(
    documents: DataFrame, order_by: Sequence[str] = ("loaded_at", "doc_id")
) -> DataFrame:
    """Return the latest record per ticket, with `n_copies`, `first_loaded` and a `differs` flag for content mismatches.

    Duplicates share a site, date text and ticket number. A document with no date or number is treated as unique.
    The latest record is the greatest by the `order_by` columns, which must include `loaded_at` and `doc_id` and are
    all kept in the output.

    A first pass over key hashes finds the few candidate duplicates. Only those are selected, with a salted join,
    and compared in full, with partial aggregation, so a heavily duplicated ticket does not overload a single task.
    """
    date_text, txn_number = (
        col(HEADER_FIELDS[name]) for name in ("date_text", "TxnNum")
    )
    dedup_keys = [
        "site_id",
        date_text,
        txn_number,
        when(date_text.isNull() | txn_number.isNull(), struct(*order_by)),
    ]
    join_keys = {"ticket_hash": xxhash64(*dedup_keys), "salt": salt_key("doc_id")}
    columns = list(dict.fromkeys(["doc_id", "site_id", *order_by, "trans"]))
    keyed = documents.select(columns).withColumns(join_keys)
    duplicate_hashes = materialize(
        keyed.groupBy("ticket_hash")
        .agg(count("*").alias("n"), collect_set("salt").alias("salts"))
        .filter("n > 1")
        .select("ticket_hash", explode("salts").alias("salt"))
    )

    # Both joins use the same columns, so they share one shuffle if `duplicate_hashes` is too large to broadcast.
    unique_tickets = keyed.join(
        duplicate_hashes, list(join_keys), "left_anti"
    ).selectExpr(
        *columns, "1L AS n_copies", "loaded_at AS first_loaded", "false AS differs"
    )
    # Wrap the ticket in a struct so that min and max compare null tickets instead of skipping them.
    content = struct("trans")
    deduplicated = (
        keyed.join(duplicate_hashes, list(join_keys), "left_semi")
        .groupBy(*dedup_keys)
        .agg(
            F.max(struct(*order_by, "trans")).alias("latest"),
            count("*").alias("n_copies"),
            F.min("loaded_at").alias("first_loaded"),
            (F.min(content) != F.max(content)).alias("differs"),
        )
        .select("site_id", "latest.*", "n_copies", "first_loaded", "differs")
    )
    return unique_tickets.unionByName(deduplicated)


def resent_tickets_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents without resent duplicates, which inflate every report, and return a summary row for each."""
    target = target or new_scratch_path(spark, "deduplicated")
    deduplicated = deduplicate_tickets(read_transactions(spark, data_dir))
    deduplicated.write.parquet(target)
    stored_tickets = select_ticket_fields(
        spark.read.schema(deduplicated.schema).parquet(target)
    )
    return stored_tickets.select(
        "doc_id", "site_id", "TxnNum", "Total", "n_copies", "first_loaded", "differs"
    )
