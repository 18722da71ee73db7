"""Export documents for external analysts with PII (card accounts and cashier names) masked."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat, lit, sha2, transform, when

from tillroll.operators.lines import line_field_array, select_ticket_fields
from tillroll.runtime import new_scratch_path
from tillroll.sources.documents import read_documents
from tillroll.sources.tables import read_transactions


def mask_documents(documents: DataFrame, secret: str) -> DataFrame:
    """Replace each card account and cashier name with the SHA-256 hash of `secret` followed by the value.

    Masking is deterministic, so report metrics are unaffected. Nulls, empty strings and all other fields are unchanged.
    """

    def mask_value(value: Column) -> Column:
        return when(value != "", sha2(concat(lit(secret), value), 256)).otherwise(value)

    def mask_payment(line: Column) -> Column:
        return line.withField(
            "trpCardInfo.trpcAccount", mask_value(line["trpCardInfo"]["trpcAccount"])
        )

    masked_ticket = (
        col("trans")
        .withField(
            "trHeader.cashier.value", mask_value(col("trans.trHeader.cashier.value"))
        )
        .withField(
            "trPaylines.trPayline",
            transform("trans.trPaylines.trPayline", mask_payment),
        )
    )
    return documents.withColumn("trans", masked_ticket)


def masked_documents_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    secret: str = "example-secret",
) -> DataFrame:
    """Write the documents with card accounts and cashier names masked, and return a summary row for each.

    The default secret is public and offers no protection; pass your own.
    """
    target = target or new_scratch_path(spark, "masked")
    mask_documents(read_transactions(spark, data_dir), secret).write.parquet(target)
    return select_ticket_fields(read_documents(spark, target)).select(
        *["doc_id", "site_id", "loaded_at", "CashierName"],
        line_field_array("CustCardNumber").alias("accounts"),
        "Total",
        array_size(line_field_array("line_type")).alias("n_lines"),
    )
