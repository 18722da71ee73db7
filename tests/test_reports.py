"""Test the site reports on a five-ticket dataset small enough to verify by hand."""

import pytest

from tests.support.builders import (
    make_document,
    make_df,
    make_fuel_line,
    make_item_line,
    make_payment,
)
from tests.support.compare import assert_same_rows
from tillroll.operators.lines import LineTables
from tillroll.plans.batch import build_reports
from tillroll.plans.catalog import ALL_REPORTS, REPORTS
from tillroll.plans.options import ReportOptions
from tillroll.reports.views import register_views

FIRST = "2020-08-01"
SECOND = "2020-08-02"
THIRD = "2020-08-03"
SHA256_OF_44 = "71ee45a3c0db9a9865f7313dd3372cf60dca6479d46261f3542eb9346e4a04d6"


def _make_document_on(
    day: str,
    kind: str | None,
    cashier: str | None,
    wait: float | None,
    total: float,
    items: list,
    payments: list,
):
    return make_document(
        f"{day}T10:00:00-04:00",
        kind=kind,
        cashier=cashier,
        wait=wait,
        total=total,
        items=items,
        pays=payments,
    )


BASKET_ITEMS = [
    make_item_line("A"),
    make_item_line("A"),
    make_item_line("A", 2.0),
    make_item_line(None, dept=None, cat=None),
]
RETURNED_ITEMS = [make_item_line("B", 7.0, discounts=[("p1", 0.5)])]
VOIDED_ITEMS = [
    make_item_line("B", None, dept=None, cat=None),
    make_fuel_line("UNL", -3.0, -9.0),
]
TICKETS = [
    _make_document_on(
        FIRST,
        "sale",
        "Ann",
        10,
        5,
        BASKET_ITEMS,
        [make_payment("CASH"), make_payment("Change")],
    ),
    _make_document_on(
        FIRST,
        "refund sale",
        "Ann",
        20,
        7,
        RETURNED_ITEMS,
        [make_payment("CREDIT", "44", entry="swipe")],
    ),
    _make_document_on(
        SECOND,
        "void",
        None,
        None,
        9,
        VOIDED_ITEMS,
        [make_payment(None), make_payment("CREDIT", "44")],
    ),
    _make_document_on(SECOND, None, "Bob", 30, 3, [make_item_line("C", 3.0)], []),
    _make_document_on(THIRD, "sale", "Bob", 50, 2, [], [make_payment("CASH")]),
]

EXPECTED_PRODUCTS = [
    (FIRST, "A", "dA", 2.0),
    (FIRST, "A", "dA", 2.0),
    (FIRST, "B", "dB", 7.0),
    (SECOND, "B", "dB", None),
]
EXPECTED_CATEGORIES = [
    (FIRST, "9", "Drinks", 2.0),
    (FIRST, "9", "Drinks", 2.0),
    (FIRST, "9", "Drinks", 7.0),
]
EXPECTED_DEPARTMENTS = [
    (FIRST, "1", "Food", 4),
    (FIRST, None, None, 0),
    (SECOND, None, None, 0),
]
EXPECTED_ROWS = {
    "salesByUpcTop": EXPECTED_PRODUCTS,
    "salesByUpcBottom": EXPECTED_PRODUCTS,
    "salesByCategoryTop": EXPECTED_CATEGORIES,
    "salesByCategoryBottom": EXPECTED_CATEGORIES,
    "salesByDepartmentTop": EXPECTED_DEPARTMENTS,
    "salesByDepartmentBottom": EXPECTED_DEPARTMENTS,
    "salesByFuelProduct": [(SECOND, "UNL", 9.0, 3.0)],
    "averageWaitTimeByCashier": [
        (FIRST, "Ann", 15),
        (SECOND, "Bob", 30),
        (SECOND, None, None),
        (THIRD, "Bob", 50),
    ],
    "dailySalesCount": [(FIRST, 2), (SECOND, 1), (THIRD, 1)],
    "averageTransactionAmount": [(FIRST, 6), (SECOND, 6), (THIRD, 2)],
    "salesByMOP": [
        (FIRST, "CASH", 1),
        (FIRST, "CREDIT", 1),
        (SECOND, "CREDIT", 1),
        (THIRD, "CASH", 1),
    ],
    "salesByCardType": [
        (FIRST, "VISA", 1),
        (FIRST, None, 1),
        (SECOND, "VISA", 1),
        (THIRD, None, 1),
    ],
    "salesByEntryMethod": [
        (FIRST, "swipe", 1),
        (FIRST, None, 1),
        (SECOND, "chip", 1),
        (THIRD, None, 1),
    ],
    "discountsByLoyaltyProgram": [(FIRST, "p1", 0.5)],
    "recurringCustomerCount": [("44", 2)],
}


@pytest.fixture(scope="module")
def lines(spark):
    return LineTables.of(make_df(spark, TICKETS))


@pytest.fixture(scope="module")
def planned_together(lines):
    return build_reports(lines, ALL_REPORTS)


@pytest.mark.parametrize("collection", REPORTS)
def test_default_reports_match_expected_rows(planned_together, collection):
    assert_same_rows(
        planned_together[collection].drop("site_id"), EXPECTED_ROWS[collection]
    )


@pytest.mark.parametrize(
    ("collection", "options", "expected"),
    [
        (
            "salesByUpcTop",
            ReportOptions(places=1),
            [(FIRST, "B", "dB", 7), (SECOND, "B", "dB", None)],
        ),
        (
            "salesByUpcBottom",
            ReportOptions(places=1),
            [(FIRST, "A", "dA", 2), (SECOND, "B", "dB", None)],
        ),
        (
            "salesByDepartmentBottom",
            ReportOptions(places=1),
            [(FIRST, None, None, 0), (SECOND, None, None, 0)],
        ),
        (
            "salesByUpcTop",
            ReportOptions(corrected_rankings=True),
            [(FIRST, "A", "dA", 4)],
        ),
        (
            "salesByCategoryBottom",
            ReportOptions(corrected_rankings=True),
            [(FIRST, "9", "Drinks", 4)],
        ),
        (
            "salesByDepartmentBottom",
            ReportOptions(corrected_rankings=True),
            [(FIRST, "1", "Food", 3)],
        ),
        ("dailySalesCount", ReportOptions(sales_only=True), [(FIRST, 1), (THIRD, 1)]),
        (
            "averageTransactionAmount",
            ReportOptions(sales_only=True),
            [(FIRST, 5), (THIRD, 2)],
        ),
        ("recurringCustomerCount", ReportOptions(min_card_uses=3), []),
        (
            "recurringCustomerCount",
            ReportOptions(mask_accounts=True),
            [(SHA256_OF_44, 2)],
        ),
    ],
)
def test_report_options(lines, collection, options, expected):
    assert_same_rows(
        REPORTS[collection].build(lines, options).drop("site_id"), expected
    )


@pytest.mark.parametrize(("corrected", "worst"), [(False, "unknown"), (True, "known")])
def test_bottom_ranking_sorts_null_quantities_first_unless_corrected(
    spark, corrected, worst
):
    lines = LineTables.of(
        make_df(
            spark,
            [
                make_document(
                    items=[
                        make_item_line("known", -5.0),
                        make_item_line("unknown", None),
                    ]
                )
            ],
        )
    )

    bottom_df = REPORTS["salesByUpcBottom"].build(
        lines, ReportOptions(places=1, corrected_rankings=corrected)
    )

    assert bottom_df.first().UPCNum == worst


def test_tickets_with_null_date_are_counted_but_not_ranked(spark):
    lines = LineTables.of(
        make_df(spark, [make_document(None, items=[make_item_line("A")])])
    )

    assert_same_rows(REPORTS["dailySalesCount"].build(lines), [("east", None, 1)])
    assert REPORTS["salesByUpcTop"].build(lines).isEmpty()


def test_register_views_replaces_existing_views(spark):
    views = (
        "transactions",
        "itemlines",
        "nonRefundSales",
        "paymentlines",
        "loyaltyItemlines",
    )
    count_query = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {view})" for view in views
    )

    register_views(make_df(spark, TICKETS))
    assert tuple(spark.sql(count_query).first()) == (5, 8, 7, 4, 1)

    register_views(make_df(spark, TICKETS[-1:]))
    assert tuple(spark.sql(count_query).first()) == (1, 0, 0, 1, 0)
