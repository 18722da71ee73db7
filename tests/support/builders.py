"""Builders for small ticket documents. All names, codes and card accounts are synthetic."""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.runtime import create_small_dataframe
from tillroll.schema import DOCUMENT_SCHEMA, REVISION_SCHEMA

NOON = "2024-03-01T12:00:00Z"
LOADED_AT = datetime(2024, 3, 1, 12, 5)

_ids = count(9_000_000_001)


def make_item_line(
    upc,
    qty=1.0,
    total=1.0,
    dept=("1", "Food"),
    cat=("9", "Drinks"),
    kind="plu",
    desc=None,
    discounts=None,
):
    """Build an item line. `dept` and `cat` are (number, name) pairs; `discounts` holds (program, amount) pairs."""
    return {
        "type": kind,
        "trlUPC": upc,
        "trlDesc": desc or (upc and f"d{upc}"),
        "trlDept": dept and {"number": dept[0], "value": dept[1]},
        "trlCat": cat and {"number": cat[0], "value": cat[1]},
        "trlQty": qty,
        "trlLineTot": total,
        "trloPPGDisc": discounts
        and [
            discount and {"programID": discount[0], "PPGTotDisc": discount[1]}
            for discount in discounts
        ],
    }


def make_fuel_line(product, volume, total, discounts=None):
    """Build an item line for dispensed fuel."""
    line = make_item_line(
        None, total=total, dept=None, cat=None, kind="postFuel", discounts=discounts
    )
    return line | {"trlFuel": {"fuelProd": {"value": product}, "fuelVolume": volume}}


def make_payment(code, account=None, brand="VISA", entry="chip"):
    """Build a payment line, including card details if `account` is given."""
    card = {
        "trpcCCName": {"value": brand},
        "trpcEntryMeth": entry,
        "trpcAccount": account,
    }
    return {
        "trpPayCode": {"value": code},
        "trpCardInfo": None if account is None else card,
    }


def make_ticket(
    date=NOON,
    kind="sale",
    items=None,
    pays=None,
    total=1.0,
    wait=10.0,
    cashier="Ann",
    seq=None,
):
    return {
        "type": kind,
        "trHeader": {
            "date": date,
            "duration": wait,
            "cashier": {"value": cashier},
            "trTickNum": {"trSeq": seq},
        },
        "trValue": {"trTotWTax": total},
        "trLines": {"trLine": items},
        "trPaylines": {"trPayline": pays},
    }


def make_document(
    date=NOON, *, site="east", doc_id=None, loaded=LOADED_AT, **ticket_kwargs
):
    """Build a stored document. Extra keyword arguments are passed to `make_ticket`."""
    doc_id = next(_ids) if doc_id is None else doc_id
    return {
        "doc_id": doc_id,
        "site_id": site,
        "loaded_at": loaded,
        "trans": make_ticket(date, **ticket_kwargs),
    }


def make_revision(doc_id, revised_at, trans, revision_id=None, site="east"):
    """Build a revision that upserts the ticket, or deletes it if `trans` is None."""
    return {
        "revision_id": next(_ids) if revision_id is None else revision_id,
        "doc_id": doc_id,
        "site_id": site,
        "revised_at": revised_at,
        "is_deleted": trans is None,
        "trans": trans,
    }


def make_df(
    spark: SparkSession, records: list[dict], schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_small_dataframe(
        spark, [[record[name] for name in schema.names] for record in records], schema
    )


def make_revisions_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return make_df(spark, records, REVISION_SCHEMA)
