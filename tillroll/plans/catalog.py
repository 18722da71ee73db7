"""The fifteen site reports: for each, its collection, its columns and how it follows from its summary."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
)

from tillroll.functions.amounts import safe_mean
from tillroll.functions.tickets import mask_account
from tillroll.operators.lines import LineTables
from tillroll.operators.ranking import rank_top_n
from tillroll.plans import summaries
from tillroll.plans.options import DEFAULT_OPTIONS, ReportOptions
from tillroll.plans.summaries import SITE_DAY_KEYS

Summary = Callable[[LineTables, Sequence[str], ReportOptions], DataFrame]

PRODUCT_KEYS = ("UPCNum", "UPCDesc")
CATEGORY_KEYS = ("CategoryNum", "CategoryDesc")
DEPARTMENT_KEYS = ("DeptNum", "DeptDesc")


@dataclass(frozen=True)
class Report:
    """One stored report.

    Attributes:
        collection: Name under which it is stored.
        by: Text columns that it breaks a site's figures down by, after `scope`.
        measures: Names and types of its figures.
        summary: The aggregate that it is made from.
        finish: Turns that aggregate, which may be finer than `by`, into the report's rows.
        scope: Leading columns: the site, and the business date unless the report spans all dates.
        display_order: Column by which a preview is sorted, highest first.
    """

    collection: str
    by: tuple[str, ...]
    measures: dict[str, str]
    summary: Summary
    finish: Callable[[DataFrame, Sequence[str], ReportOptions], DataFrame]
    scope: tuple[str, ...] = SITE_DAY_KEYS
    display_order: str = "Date"

    @property
    def columns(self) -> list[str]:
        return [*self.scope, *self.by, *self.measures]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {self.measures.get(name, 'string')}" for name in self.columns
        )

    def from_summary(
        self, summary: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
    ) -> DataFrame:
        return self.finish(summary, self.by, options).select(*self.columns)

    def build(
        self, lines: LineTables, options: ReportOptions = DEFAULT_OPTIONS
    ) -> DataFrame:
        """The report's rows for all sites and dates, as one plan."""
        return self.from_summary(self.summary(lines, self.by, options), options)


def _rank_top(
    counts: DataFrame, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    return rank_top_n(
        counts, SITE_DAY_KEYS, [desc_nulls_last("Count"), *by], options.places
    )


def _rank_bottom(
    counts: DataFrame, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    rising = (
        asc_nulls_last("Count")
        if options.corrected_rankings
        else asc_nulls_first("Count")
    )
    return rank_top_n(counts, SITE_DAY_KEYS, [rising, *by], options.places)


def _make_category_ranker(rank: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda summary, by, options: rank(
        summaries.aggregate_category_quantities(summary, by, options), by, options
    )


def _make_department_ranker(rank: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda summary, by, options: rank(
        summaries.aggregate_department_lines(summary, by, options), by, options
    )


def _filter_positive_amounts(
    fuel: DataFrame, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    return fuel.filter("Amount > 0")


def _make_aggregator(figure: Callable[[], Column]) -> Callable[..., DataFrame]:
    return lambda summary, by, options: summary.groupBy(*SITE_DAY_KEYS, *by).agg(
        figure()
    )


def _make_sum_aggregator(name: str) -> Callable[..., DataFrame]:
    return _make_aggregator(lambda: F.sum(name).alias(name))


def _make_mean_aggregator(figure: str, name: str) -> Callable[..., DataFrame]:
    return _make_aggregator(
        lambda: safe_mean(F.sum(f"{figure}_sum"), F.sum(f"{figure}_count")).alias(name)
    )


def _rank_most_used(
    uses: DataFrame, by: Sequence[str], options: ReportOptions
) -> DataFrame:
    recurring = uses.filter(col("Count") >= options.min_card_uses)
    leading = rank_top_n(recurring, ["site_id"], [desc("Count"), *by], options.places)
    if options.mask_accounts:
        return leading.withColumn("CustCardNumber", mask_account("CustCardNumber"))
    return leading


_QUANTITY_MEASURES = {"Count": "double"}
_LINE_COUNT_MEASURES = {"Count": "bigint"}

REPORTS = {
    report.collection: report
    for report in (
        Report(
            "salesByUpcTop",
            PRODUCT_KEYS,
            _QUANTITY_MEASURES,
            summaries.product_quantities,
            _rank_top,
        ),
        Report(
            "salesByUpcBottom",
            PRODUCT_KEYS,
            _QUANTITY_MEASURES,
            summaries.product_quantities,
            _rank_bottom,
        ),
        Report(
            "salesByCategoryTop",
            CATEGORY_KEYS,
            _QUANTITY_MEASURES,
            summaries.classified_lines,
            _make_category_ranker(_rank_top),
        ),
        Report(
            "salesByCategoryBottom",
            CATEGORY_KEYS,
            _QUANTITY_MEASURES,
            summaries.classified_lines,
            _make_category_ranker(_rank_bottom),
        ),
        Report(
            "salesByDepartmentTop",
            DEPARTMENT_KEYS,
            _LINE_COUNT_MEASURES,
            summaries.classified_lines,
            _make_department_ranker(_rank_top),
        ),
        Report(
            "salesByDepartmentBottom",
            DEPARTMENT_KEYS,
            _LINE_COUNT_MEASURES,
            summaries.classified_lines,
            _make_department_ranker(_rank_bottom),
        ),
        Report(
            "salesByFuelProduct",
            ("FuelProductDesc",),
            {"Amount": "double", "Volume": "double"},
            summaries.fuel_sales,
            _filter_positive_amounts,
        ),
        Report(
            "averageWaitTimeByCashier",
            ("CashierName",),
            {"AvgWaitTime": "double"},
            summaries.ticket_totals,
            _make_mean_aggregator("wait", "AvgWaitTime"),
            display_order="CashierName",
        ),
        Report(
            "dailySalesCount",
            (),
            {"TxnCount": "bigint"},
            summaries.ticket_totals,
            _make_sum_aggregator("TxnCount"),
        ),
        Report(
            "averageTransactionAmount",
            (),
            {"AvgAmount": "double"},
            summaries.ticket_totals,
            _make_mean_aggregator("amount", "AvgAmount"),
        ),
        Report(
            "salesByMOP",
            ("MopName",),
            _LINE_COUNT_MEASURES,
            summaries.payment_counts,
            _make_sum_aggregator("Count"),
        ),
        Report(
            "salesByCardType",
            ("CardType",),
            _LINE_COUNT_MEASURES,
            summaries.payment_counts,
            _make_sum_aggregator("Count"),
        ),
        Report(
            "salesByEntryMethod",
            ("EntryMethod",),
            _LINE_COUNT_MEASURES,
            summaries.payment_counts,
            _make_sum_aggregator("Count"),
        ),
        Report(
            "discountsByLoyaltyProgram",
            ("LoyaltyProgram",),
            {"DiscAmount": "double"},
            summaries.loyalty_discounts,
            _make_sum_aggregator("DiscAmount"),
        ),
        Report(
            "recurringCustomerCount",
            ("CustCardNumber",),
            _LINE_COUNT_MEASURES,
            summaries.card_uses,
            _rank_most_used,
            scope=("site_id",),
            display_order="Count",
        ),
    )
}

ALL_REPORTS = tuple(REPORTS.values())
DAILY_RANKINGS = tuple(
    report
    for report in ALL_REPORTS
    if report.by in (PRODUCT_KEYS, CATEGORY_KEYS, DEPARTMENT_KEYS)
)
PAYMENT_REPORTS = tuple(
    report for report in ALL_REPORTS if report.summary is summaries.payment_counts
)
