"""Entry points for running each of the fifteen site reports individually.

Each function computes its report for all sites, appends every site's rows to the report's collection in
that site's results database under `target` (a new scratch directory by default), and returns the collection.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.lines import LineTables
from tillroll.plans.catalog import REPORTS
from tillroll.runtime import new_scratch_path
from tillroll.sources.results import FolderStore
from tillroll.sources.tables import read_transactions


def _append_report(
    spark: SparkSession, data_dir: str, target: str | None, collection: str
) -> DataFrame:
    report = REPORTS[collection]
    store = FolderStore(spark, target or new_scratch_path(spark, "results"))
    store.append(
        {collection: report.build(LineTables.of(read_transactions(spark, data_dir)))}
    )
    return store.read(collection, report.schema)


def sales_by_upc_top(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the top ten products by quantity per site and business date."""
    return _append_report(spark, data_dir, target, "salesByUpcTop")


def sales_by_upc_bottom(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the bottom ten products by quantity per site and business date; null quantities sort first."""
    return _append_report(spark, data_dir, target, "salesByUpcBottom")


def sales_by_category_top(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the top ten categories by quantity per site and business date."""
    return _append_report(spark, data_dir, target, "salesByCategoryTop")


def sales_by_category_bottom(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the bottom ten categories by quantity per site and business date; null quantities sort first."""
    return _append_report(spark, data_dir, target, "salesByCategoryBottom")


def sales_by_department_top(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the top ten departments by item line count per site and business date."""
    return _append_report(spark, data_dir, target, "salesByDepartmentTop")


def sales_by_department_bottom(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the bottom ten departments by item line count per site and business date."""
    return _append_report(spark, data_dir, target, "salesByDepartmentBottom")


def sales_by_fuel_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sum amount and volume per site, business date and fuel product, keeping rows with a positive total amount."""
    return _append_report(spark, data_dir, target, "salesByFuelProduct")


def average_wait_time_by_cashier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the average customer wait time per site, business date and cashier."""
    return _append_report(spark, data_dir, target, "averageWaitTimeByCashier")


def daily_sales_count(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count tickets with a non-null transaction type per site and business date."""
    return _append_report(spark, data_dir, target, "dailySalesCount")


def average_transaction_amount(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the average ticket total, including tax, per site and business date."""
    return _append_report(spark, data_dir, target, "averageTransactionAmount")


def sales_by_mop(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count payments per site, business date and method of payment."""
    return _append_report(spark, data_dir, target, "salesByMOP")


def sales_by_card_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count payments per site, business date and card brand; cash is grouped under a null brand."""
    return _append_report(spark, data_dir, target, "salesByCardType")


def sales_by_entry_method(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count payments per site, business date and card entry method."""
    return _append_report(spark, data_dir, target, "salesByEntryMethod")


def discounts_by_loyalty_program(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sum discounts per site, business date and loyalty program."""
    return _append_report(spark, data_dir, target, "discountsByLoyaltyProgram")


def recurring_customer_count(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the top ten card accounts by payment count per site, across all dates."""
    return _append_report(spark, data_dir, target, "recurringCustomerCount")
