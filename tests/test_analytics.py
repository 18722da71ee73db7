"""Tests for analytics boundary conditions that the sample tables barely cover."""

from datetime import date, timedelta

import pytest

from tests.support.builders import (
    make_document,
    make_df,
    make_fuel_line,
    make_item_line,
    make_payment,
)
from tests.support.compare import assert_same_rows
from tillroll.analytics import baskets, losses, products, shelves
from tillroll.analytics.fuel import program_effect
from tillroll.upkeep.spellings import find_spelling_variants


def _march_date(day: int) -> str:
    return str(date(2024, 2, 29) + timedelta(days=day))


def test_product_on_abc_boundary_falls_into_lower_class(spark):
    revenue_by_upc = {
        "first": 0.7,
        "second": 0.1,
        "third": 0.08,
        "fourth": 0.07,
        "fifth": 0.05,
        "returned": -1.0,
    }
    sale = make_document(
        items=[
            make_item_line(upc, total=amount) for upc, amount in revenue_by_upc.items()
        ]
    )

    classes = products.abc_classification(make_df(spark, [sale])).select(
        "place", "abc_class"
    )

    assert_same_rows(classes, enumerate("AABBC", start=1))


def test_sales_rollup_returns_grand_total_without_sales(spark):
    voided_df = make_df(
        spark, [make_document(kind="void", items=[make_item_line("A")])]
    )

    assert_same_rows(
        products.sales_rollup(voided_df), [(0, None, None, None, 0, 0, None, None)]
    )


def test_fuel_line_with_multiple_discounts_counts_once_per_program(spark):
    discounts = [
        None,
        (None, 9.0),
        *((f"program {n % 2_000}", 0.25) for n in range(10_000)),
    ]
    fuel_lines = [
        make_fuel_line("UNL", 2.0, 6.0, discounts),
        make_fuel_line("UNL", 5.0, 15.0, [None, (None, 1.0)]),
        make_fuel_line("UNL", 7.0, 21.0),
    ]

    programs = program_effect(make_df(spark, [make_document(items=fuel_lines)]))

    assert_same_rows(
        programs.select("n_fills", "Volume", "DiscAmount", "other_avg_fill"),
        2_000 * [(1, 2, 1.25, 6)],
    )


def test_finds_all_itemsets_meeting_minimum_support(spark):
    basket_upcs = 5 * ["ABCA"] + 4 * ["DE"] + ["D", ""]
    sales = [
        make_document(items=[make_item_line(upc) for upc in basket])
        for basket in basket_upcs
    ]

    support_by_itemset = {
        "".join(row.upcs): row.support
        for row in baskets.frequent_itemsets(make_df(spark, sales)).collect()
    }

    assert support_by_itemset == dict.fromkeys(
        ["A", "B", "C", "D", "AB", "AC", "BC", "ABC"], 0.5
    )


def test_refund_lookback_window_is_exactly_thirty_days(spark):
    def make_card_transaction(timestamp, kind, upc, doc_id):
        return make_document(
            timestamp,
            kind=kind,
            items=[make_item_line(upc)],
            pays=[make_payment("DEBIT", "card")],
            doc_id=doc_id,
        )

    documents = [
        make_card_transaction("2024-03-01T10:00:00-05:00", "sale", "in time", 1),
        make_card_transaction("2024-03-01T09:59:59-05:00", "sale", "too old", 2),
        make_card_transaction("2024-03-31T10:00:00-04:00", "refund sale", "in time", 3),
        make_card_transaction("2024-03-31T10:00:00-04:00", "refund sale", "too old", 4),
    ]

    matches = losses.match_refunds(make_df(spark, documents)).select(
        "doc_id", "sale_doc_id", "seconds_since"
    )

    assert_same_rows(matches, [(3, 1, 30 * 86_400), (4, None, None)])


def test_site_hops_compare_utc_instants_rather_than_local_times(spark):
    card_uses = [
        ("east", "12:00:00-05:00"),
        ("west", "09:15:00-08:00"),
        ("west", "09:16:00-08:00"),
        ("east", "12:31:01-05:00"),
    ]
    sales = [
        make_document(
            f"2024-03-01T{time}",
            site=site,
            doc_id=doc_id,
            pays=[make_payment("DEBIT", "card")],
        )
        for doc_id, (site, time) in enumerate(card_uses)
    ]

    hops = losses.detect_site_hops(make_df(spark, sales)).select(
        "doc_id", "previous_doc_id", "seconds_since"
    )

    assert_same_rows(hops, [(1, 0, 900)])


def test_site_hops_exclude_shared_blank_and_masked_accounts(spark):
    sites_by_account = {
        "house": "abcdef",
        "": "ab",
        "XXXXXXXXXXXX": "ab",
        "****1234": "ab",
        "copied": "ab",
    }
    sales = [
        make_document(site=site, pays=[make_payment("DEBIT", account)])
        for account in sites_by_account
        for site in sites_by_account[account]
    ]

    findings = losses.detect_site_hops(make_df(spark, sales)).select(
        "finding", "site_id", "previous_site_id"
    )

    assert_same_rows(findings, [("shared_account", "a", None), ("site_hop", "b", "a")])


@pytest.mark.parametrize(
    ("total", "expected"), [(8.0, [(-1.0,)]), (9.0, []), (10.35, []), (11.35, [(1.0,)])]
)
def test_flags_total_discrepancies_not_explained_by_tax(spark, total, expected):
    sale = make_document(
        items=[
            make_item_line("A", total=6.0),
            make_item_line("B", total=4.0, discounts=[("club", 1.0)]),
        ],
        total=total,
    )

    assert_same_rows(
        losses.unexplained_totals(make_df(spark, [sale])).select("unexplained"),
        expected,
    )


def test_catalog_merges_upcs_that_differ_by_leading_zeros(spark):
    sale = make_document(
        items=[
            make_item_line("007", desc="Cola"),
            make_item_line("007", desc="Cola"),
            make_item_line("7", desc="COLA"),
            make_item_line("70"),
        ]
    )
    blank_upc_sale = make_document(
        items=[make_item_line(upc) for upc in ("", " ", "000")]
    )

    catalog = shelves.build_catalog(make_df(spark, [sale, blank_upc_sale])).select(
        "UPCNum", "UPCDesc", "n_codes", "n_lines"
    )

    assert_same_rows(catalog, [("007", "Cola", 2, 3), ("70", "d70", 1, 1)])


def test_price_period_ignores_one_off_and_tied_overrides_and_ends_on_price_change(
    spark,
):
    prices_by_day = {
        1: [2.0],
        2: [2.0, 2.0, 0.5],
        3: [0.5],
        4: [2.0],
        5: [1.0, 2.0],
        8: [2.5],
        9: [2.5],
        10: [2.0, 2.0],
    }
    sales = [
        make_document(
            _march_date(day),
            items=[make_item_line("A", 2.0, 2 * price) for price in prices_by_day[day]],
        )
        for day in prices_by_day
    ]

    periods = shelves.price_periods(make_df(spark, sales)).drop("site_id", "UPCNum")

    assert_same_rows(
        periods,
        [
            (2.0, None, _march_date(1), _march_date(5), 8),
            (2.5, 2.0, _march_date(8), _march_date(9), 2),
            (2.0, 2.5, _march_date(10), _march_date(10), 2),
        ],
    )


def test_stockouts_exclude_site_closures(spark):
    open_days = [*range(1, 11), *range(21, 41)]
    in_stock_days = [day for day in open_days if not 25 <= day <= 32]
    sales = [
        make_document(_march_date(day), items=3 * [make_item_line("bread")])
        for day in open_days
    ]
    sales += [
        make_document(_march_date(day), items=3 * [make_item_line("milk")])
        for day in in_stock_days
    ]

    stockout_periods = shelves.stockouts(make_df(spark, sales)).select(
        "UPCNum", "last_date", "next_date"
    )

    assert_same_rows(stockout_periods, [("milk", _march_date(24), _march_date(33))])


def test_spelling_variants_normalize_case_whitespace_and_unicode_form_but_not_accents(
    spark,
):
    decomposed = "Rene\N{COMBINING ACUTE ACCENT}"
    names = ["René", "René", decomposed, "RENÉ ", "Rene"]

    variants = find_spelling_variants(
        make_df(spark, [make_document(cashier=name) for name in names])
    )

    assert_same_rows(
        variants.select("spelling", "usual_spelling"),
        [(decomposed, "René"), ("RENÉ ", "René")],
    )
