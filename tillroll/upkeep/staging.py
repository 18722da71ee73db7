"""Stage documents as four flat tables partitioned by business day, to avoid rescanning slow sources."""

from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillroll.functions.amounts import round_to_cents
from tillroll.operators.lines import FLATTENERS, ITEM_FIELDS, PAYMENT_FIELDS, LineTables
from tillroll.runtime import run_in_parallel, new_scratch_path, create_small_dataframe
from tillroll.schema import DOCUMENT_SCHEMA
from tillroll.sources.partitions import (
    business_day_partition,
    read_partitions_or_empty,
    write_partitioned,
)
from tillroll.sources.tables import read_transactions

_TICKET_COLUMNS = ["doc_id", "site_id", "Date", "TxnNum", "tranType"]
_COLUMNS_BY_TABLE = {
    "headers": ["loaded_at", "date_text", "CashierName", "WaitTime", "Total"],
    "item_lines": ["line_no", *(name for name in ITEM_FIELDS if name != "discounts")],
    "payment_lines": ["pay_no", *PAYMENT_FIELDS],
    "loyalty_lines": [
        "line_no",
        "disc_no",
        "FuelProductDesc",
        "Volume",
        "LoyaltyProgram",
        "DiscAmount",
    ],
}
_AMOUNT_EXPRESSIONS = {
    "headers": "Total",
    "item_lines": "LineTot",
    "payment_lines": "NULL",
    "loyalty_lines": "DiscAmount",
}
# In the two largest tables, counting exactly one row per document avoids the shuffle of a distinct count on doc_id.
_DOCUMENT_COUNT_EXPRESSIONS = {
    "headers": "count(*)",
    "item_lines": "count_if(line_no = 1)",
}


def _flatten_table(documents: DataFrame, table_name: str) -> DataFrame:
    return FLATTENERS[table_name](documents).select(
        *_TICKET_COLUMNS, *_COLUMNS_BY_TABLE[table_name]
    )


def stage_lines(documents: DataFrame, target: str) -> LineTables:
    """Write the four tables to `<target>/<table>/day=<day>/`, overwriting existing data, and read them back."""

    def write_table(table_name: str) -> None:
        write_partitioned(
            _flatten_table(documents, table_name),
            f"{target}/{table_name}",
            {"day": business_day_partition()},
            "overwrite",
        )

    run_in_parallel(documents.sparkSession, write_table, FLATTENERS)
    return read_staged_lines(documents.sparkSession, target)


def read_staged_lines(spark: SparkSession, target: str, days: str = "*") -> LineTables:
    """Read the tables written by `stage_lines`. Any report can use them in place of the source documents.

    `days` is a glob pattern such as '2024-03-*'; non-matching partitions are pruned before file listing.
    """
    empty_documents = create_small_dataframe(spark, [], DOCUMENT_SCHEMA)

    @cache
    def read_table(table_name: str) -> DataFrame:
        return read_partitions_or_empty(
            spark,
            f"{target}/{table_name}",
            f"day={days}",
            _flatten_table(empty_documents, table_name).schema,
        )

    return LineTables(spark, read_table)


def compute_control_totals(lines: LineTables) -> DataFrame:
    """Compute the row count, document count and total amount per table, site and business date.

    Use these totals to reconcile staged tables with their source.
    """
    totals = [
        lines.table(table_name)
        .groupBy(lit(table_name).alias("table_name"), "site_id", "Date")
        .agg(
            count("*").alias("n_rows"),
            expr(
                _DOCUMENT_COUNT_EXPRESSIONS.get(table_name, "count(DISTINCT doc_id)")
            ).alias("n_docs"),
            round_to_cents(expr(f"sum(double({amount_expr}))")).alias("amount"),
        )
        for table_name, amount_expr in _AMOUNT_EXPRESSIONS.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def line_tables_staging(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage header, item, payment and loyalty tables partitioned by business day, and return their control totals."""
    staged_tables = stage_lines(
        read_transactions(spark, data_dir), target or new_scratch_path(spark, "lines")
    )
    return compute_control_totals(staged_tables)
