"""Column expressions for interpreting ticket codes. All comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import col, sha2

# Codes written by the tills: ticket types, the line type for dispensed fuel and the pay code for change.
REFUND_TYPES = ("refund sale", "refund network sale")
VOID_TYPE = "void"
FUEL_LINE_TYPE = "postFuel"
CHANGE_PAY_CODE = "Change"


def is_refund() -> Column:
    """Check whether the ticket is a refund."""
    return col("tranType").isin(*REFUND_TYPES)


def is_void() -> Column:
    """Check whether the ticket was voided."""
    return col("tranType") == VOID_TYPE


def is_sale() -> Column:
    """Check whether the ticket has a non-null type that is neither a refund nor a void."""
    return ~col("tranType").isin(*REFUND_TYPES, VOID_TYPE)


def is_fuel(line_type: Column) -> Column:
    """Check whether the item line records dispensed fuel, as opposed to a prepayment."""
    return line_type == FUEL_LINE_TYPE


def is_shop_line(line: Column) -> Column:
    """Check whether the item line, a struct with `line_type` and `UPCNum`, is a scanned non-fuel product."""
    return line["UPCNum"].isNotNull() & ~line["line_type"].eqNullSafe(FUEL_LINE_TYPE)


def is_payment(pay_code: Column) -> Column:
    """Check whether the payment line has a non-null pay code and is not change given to the customer."""
    return pay_code != CHANGE_PAY_CODE


def mask_account(account: Column | str) -> Column:
    """Return the account's SHA-256 hex digest. The hash is deterministic, so it can still serve as a join key."""
    return sha2(account, 256)
