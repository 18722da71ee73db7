"""Flatten nested ticket documents into header, item, payment and loyalty lines.

Each function returns every column whose source field exists in the document schema. Select only what you need,
and column pruning skips the rest. With `nested`, lines also include their structs and the full array element.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    lit,
    when,
)

from tillroll.functions.tickets import is_payment
from tillroll.schema import has_path

_ITEMS = "trans.trLines.trLine"
_PAYMENTS = "trans.trPaylines.trPayline"

# Flat column names mapped to their source paths, for headers, item lines and payment lines.
HEADER_FIELDS = {
    "date_text": "trans.trHeader.date",
    "TxnNum": "trans.trHeader.trTickNum.trSeq",
    "tranType": "trans.type",
    "CashierName": "trans.trHeader.cashier.value",
    "WaitTime": "trans.trHeader.duration",
    "Total": "trans.trValue.trTotWTax",
}
ITEM_FIELDS = {
    "line_type": f"{_ITEMS}.type",
    "UPCNum": f"{_ITEMS}.trlUPC",
    "UPCDesc": f"{_ITEMS}.trlDesc",
    "has_dept": f"{_ITEMS}.trlDept",
    "DeptNum": f"{_ITEMS}.trlDept.number",
    "DeptDesc": f"{_ITEMS}.trlDept.value",
    "has_cat": f"{_ITEMS}.trlCat",
    "CategoryNum": f"{_ITEMS}.trlCat.number",
    "CategoryDesc": f"{_ITEMS}.trlCat.value",
    "Qty": f"{_ITEMS}.trlQty",
    "LineTot": f"{_ITEMS}.trlLineTot",
    "FuelProductDesc": f"{_ITEMS}.trlFuel.fuelProd.value",
    "Volume": f"{_ITEMS}.trlFuel.fuelVolume",
    "discounts": f"{_ITEMS}.trloPPGDisc",
}
PAYMENT_FIELDS = {
    "MopName": f"{_PAYMENTS}.trpPayCode.value",
    "CardType": f"{_PAYMENTS}.trpCardInfo.trpcCCName.value",
    "EntryMethod": f"{_PAYMENTS}.trpCardInfo.trpcEntryMeth",
    "CustCardNumber": f"{_PAYMENTS}.trpCardInfo.trpcAccount",
}
FIELD_PATHS = HEADER_FIELDS | ITEM_FIELDS | PAYMENT_FIELDS
# Full structs that SQL views expose alongside the flat columns.
NESTED_ITEM_FIELDS = {
    "Dept": f"{_ITEMS}.trlDept",
    "Cat": f"{_ITEMS}.trlCat",
    "trLines": _ITEMS,
}
NESTED_PAYMENT_FIELDS = {"trPaylines": _PAYMENTS}
# These columns only flag whether their struct is present, even if all its fields are null.
_PRESENCE_FLAGS = ("has_dept", "has_cat")


def headers(documents: DataFrame) -> DataFrame:
    """Return one flat header row per document.

    `Date`, the business date, is the first ten characters of the date string and is not validated.
    """
    return _select_headers_with(documents, {})


def select_ticket_fields(documents: DataFrame) -> DataFrame:
    """Select the header columns plus one array column per line field, for use with the array helpers below."""
    return _select_headers_with(documents, ITEM_FIELDS | PAYMENT_FIELDS)


def item_lines(documents: DataFrame, nested: bool = False) -> DataFrame:
    """Return one row per element of a ticket's item array, including null elements, numbered by `line_no`."""
    return _explode_fields(
        documents, ITEM_FIELDS | (NESTED_ITEM_FIELDS if nested else {}), "line_no"
    )


def payment_lines(documents: DataFrame, nested: bool = False) -> DataFrame:
    """Return one row per payment, excluding change lines; `pay_no` is the position in the unfiltered array."""
    fields = PAYMENT_FIELDS | (NESTED_PAYMENT_FIELDS if nested else {})
    return _explode_fields(documents, fields, "pay_no").filter(
        is_payment(col("MopName"))
    )


def loyalty_lines(documents: DataFrame, nested: bool = False) -> DataFrame:
    """Return one row per loyalty discount on an item line, numbered by `disc_no`, with the fuel product and volume."""
    fields = {
        name: ITEM_FIELDS[name] for name in ("discounts", "FuelProductDesc", "Volume")
    }
    lines = _explode_fields(documents, fields, "line_no")
    return lines.selectExpr(
        "*", "posexplode(discounts) AS (position, discount)"
    ).selectExpr(
        "* EXCEPT (discounts, position, discount)",
        "position + 1 AS disc_no",
        "discount.programID AS LoyaltyProgram",
        "discount.PPGTotDisc AS DiscAmount",
        *(["discount AS trLoyLines"] if nested else []),
    )


def with_first_payment(documents: DataFrame) -> DataFrame:
    """Add `FirstMopName`, the ticket's first payment method, which propagates to its flattened lines."""
    if not has_path(documents.schema, PAYMENT_FIELDS["MopName"]):
        return documents
    return documents.withColumn(
        "FirstMopName", get(F.filter(PAYMENT_FIELDS["MopName"], is_payment), 0)
    )


def _filter_existing_fields(
    documents: DataFrame, fields: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: path for name, path in fields.items() if has_path(documents.schema, path)
    }


def _select_headers_with(
    documents: DataFrame, array_fields: Mapping[str, str]
) -> DataFrame:
    # Drop `trans` here: any step that passed the whole struct through would prevent nested column pruning.
    return documents.selectExpr(
        "* EXCEPT (trans)",
        f"substring({HEADER_FIELDS['date_text']}, 1, 10) AS Date",
        *(
            f"{path} AS {name}"
            for name, path in _filter_existing_fields(documents, HEADER_FIELDS).items()
        ),
        *(
            f"{path} AS {name}_list"
            for name, path in _filter_existing_fields(documents, array_fields).items()
        ),
    )


def _explode_fields(
    documents: DataFrame, fields: Mapping[str, str], position_col: str
) -> DataFrame:
    """Return one row per array element, with the header columns and the element's fields.

    Exploding an array of structs makes Spark read every field of the struct. Selecting each field as a
    separate array and indexing it by position lets Catalyst prune the unused fields.
    """
    names = list(_filter_existing_fields(documents, fields))
    # posexplode_outer avoids the non-empty filter Spark would add before posexplode, which costs two more array copies.
    exploded = _select_headers_with(documents, fields).selectExpr(
        "*", f"posexplode_outer({names[0]}_list) AS (at, element)"
    )
    return exploded.filter("at IS NOT NULL").selectExpr(
        f"* EXCEPT (at, element, {', '.join(f'{name}_list' for name in names)})",
        f"at + 1 AS {position_col}",
        *(
            f"{name}_list[at] {'IS NOT NULL ' if name in _PRESENCE_FLAGS else ''}AS {name}"
            for name in names
        ),
    )


def line_field_array(name: str) -> Column:
    """Return an array of one field's values across a ticket's item or payment lines."""
    return col(f"{name}_list")


def line_struct_array(*names: str) -> Column:
    """Return a ticket's item or payment lines as an array of structs containing only the named fields."""
    return arrays_zip(*(line_field_array(name).alias(name) for name in names))


def item_count() -> Column:
    """Return the size of a ticket's item array, or 0 if the array is null."""
    return coalesce(array_size(line_field_array("line_type")), lit(0))


def payment_count() -> Column:
    """Return the size of a ticket's payment array, including change lines, or 0 if the array is null."""
    return coalesce(array_size(line_field_array("MopName")), lit(0))


def discounts() -> Column:
    """Return the loyalty discounts from all of a ticket's item lines as a single array."""
    return flatten(array_compact(line_field_array("discounts")))


def discount_amounts() -> Column:
    """Return the amounts of all loyalty discounts on a ticket as a single array."""
    return discounts()["PPGTotDisc"]


def customer_account() -> Column:
    """Return the first non-null card account among a ticket's payments, which identifies the customer."""
    accounts = line_field_array("CustCardNumber")
    card_payments = F.filter(
        line_struct_array("MopName", "CustCardNumber"),
        lambda line: line["CustCardNumber"].isNotNull() & is_payment(line["MopName"]),
    )
    # Spark lambdas run without codegen, so search only if the first line does not match and the array has an account.
    return coalesce(
        when(is_payment(get(line_field_array("MopName"), 0)), get(accounts, 0)),
        when(array_max(accounts).isNotNull(), get(card_payments, 0)["CustCardNumber"]),
    )


def get_source_paths(columns: Sequence[str]) -> list[str]:
    """Map flat column names to their source paths in a document."""
    return [FIELD_PATHS.get(name, name) for name in columns]


FLATTENERS = {
    "headers": headers,
    "item_lines": item_lines,
    "payment_lines": payment_lines,
    "loyalty_lines": loyalty_lines,
}


@dataclass(frozen=True)
class LineTables:
    """The four flat tables that all reports are built from, loaded lazily by name."""

    spark: SparkSession
    table: Callable[[str], DataFrame]

    @classmethod
    def of(cls, documents: DataFrame) -> Self:
        """Flatten the documents on demand."""
        return cls(
            documents.sparkSession, cache(lambda name: FLATTENERS[name](documents))
        )
