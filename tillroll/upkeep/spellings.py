"""Detect inconsistent spellings of codes and names in point-of-sale data."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    collate,
    count,
    desc,
    explode,
    first,
    lit,
    stack,
    trim,
)

from tillroll.operators.lines import discounts, line_field_array, select_ticket_fields
from tillroll.sources.tables import read_transactions

_TICKET_LABELS = ("tranType", "CashierName")
_LINE_LABELS = ("line_type", "FuelProductDesc", "MopName", "CardType", "EntryMethod")


def find_spelling_variants(documents: DataFrame) -> DataFrame:
    """Return the spelling variants in each field, paired with their most frequent spelling.

    Variants differ only in case, leading or trailing spaces, or Unicode form. Reports use exact string
    matching, so a variant such as 'VOID' creates a separate group or is missed by a filter.
    """
    label_arrays = {
        **{name: array(name) for name in _TICKET_LABELS},
        **{name: line_field_array(name) for name in _LINE_LABELS},
        "LoyaltyProgram": discounts()["programID"],
    }
    unpivot_expr = stack(
        lit(len(label_arrays)),
        *chain.from_iterable(
            (lit(name), values) for name, values in label_arrays.items()
        )
    )
    spelling_counts = (
        select_ticket_fields(documents)
        .select(unpivot_expr.alias("field", "spellings"))
        .select("field", explode("spellings").alias("spelling"))
        .filter("spelling IS NOT NULL")
        .groupBy("field", "spelling")
        .agg(count("*").alias("n_values"))
    )
    variant_window = Window.partitionBy(
        "field", collate(trim("spelling"), "UNICODE_CI")
    )
    frequency_window = variant_window.orderBy(desc("n_values"), "spelling")
    return spelling_counts.select(
        "*",
        first("spelling").over(frequency_window).alias("usual_spelling"),
        first("n_values").over(frequency_window).alias("n_usual"),
    ).filter("spelling != usual_spelling")


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variants of types, codes and names to their most frequent spelling, for use in data cleaning."""
    return find_spelling_variants(read_transactions(spark, data_dir))
