"""Build an SCD Type 2 audit trail of every document version and its validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillroll.operators.lines import headers
from tillroll.operators.running import with_running_totals
from tillroll.runtime import materialize, new_scratch_path
from tillroll.sources.tables import read_revisions, read_transactions
from tillroll.upkeep.revisions import select_join_ids, to_base_versions


def build_version_history(documents: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per stored document and per revision, with its version number and full ticket.

    `change` is 'created', 'edited', 'resaved' (content unchanged), 'deleted' or 'restored' (saved after a deletion).
    Only revised documents are sorted. Their versions are numbered with running totals and self-joined on that number
    to find the previous and next version, so a heavily revised document does not overload a single task.
    """
    changes = materialize(revisions.dropDuplicates(["revision_id"])).withColumns(
        {
            "valid_from": col("revised_at"),
            "trans": when(~col("is_deleted"), col("trans")),
        }
    )
    originals = to_base_versions(documents).withColumnRenamed("loaded_at", "valid_from")
    revised_ids = select_join_ids(changes)
    versions = originals.join(revised_ids, "doc_id", "left_semi").unionByName(changes)
    counts = {"versions": lit(1), "saves": (~col("is_deleted")).cast("int")}
    numbered = with_running_totals(
        versions, ["doc_id"], ["revised_at", "revision_id"], counts
    )
    numbered = materialize(
        numbered.withColumn("version_no", col("running_versions").cast("int"))
    )

    prev_versions = numbered.selectExpr(
        "doc_id",
        "version_no + 1 AS version_no",
        "trans AS old",
        "is_deleted AS was_deleted",
    )
    next_versions = numbered.selectExpr(
        "doc_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    change_type = (
        when(col("is_deleted"), "deleted")
        .when(col("running_saves") == 1, "created")
        .when(col("was_deleted"), "restored")
        .when(col("trans").eqNullSafe(col("old")), "resaved")
        .otherwise("edited")
    )
    revised = (
        numbered.join(prev_versions, ["doc_id", "version_no"], "left")
        .join(next_versions, ["doc_id", "version_no"], "left")
        .withColumn("change", change_type)
    )
    unrevised = originals.join(revised_ids, "doc_id", "left_anti")
    unrevised = unrevised.selectExpr("*", "1 AS version_no", "'created' AS change")
    return revised.unionByName(unrevised, allowMissingColumns=True).selectExpr(
        *[
            "doc_id",
            "version_no",
            "site_id",
            "revision_id",
            "valid_from",
            "valid_to",
            "change",
            "trans",
        ],
        "valid_to IS NULL AND NOT is_deleted AS is_current",
    )


def document_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the full version history, showing which tickets were voided, edited or deleted after the sale."""
    target = target or new_scratch_path(spark, "history")
    history = build_version_history(
        read_transactions(spark, data_dir), read_revisions(spark, data_dir)
    )
    history.write.parquet(target)
    stored_history = headers(spark.read.schema(history.schema).parquet(target))
    version_columns = [
        "doc_id",
        "version_no",
        "site_id",
        "revision_id",
        "valid_from",
        "valid_to",
        "change",
    ]
    return stored_history.select(*version_columns, "tranType", "Total", "is_current")
