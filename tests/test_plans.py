"""Check that physical plans retain the optimizations needed to scale."""

import re
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tillroll.analytics import customers, fuel, losses, products, shelves, sites
from tillroll.operators.lines import LineTables
from tillroll.plans.batch import build_reports
from tillroll.plans.catalog import DAILY_RANKINGS, PAYMENT_REPORTS, REPORTS
from tillroll.reports import corrected
from tillroll.reports.views import register_views, sql_views_department_payments
from tillroll.sources.tables import read_revisions, read_transactions
from tillroll.upkeep.audit import broken_rules
from tillroll.upkeep.resends import deduplicate_tickets
from tillroll.upkeep.revisions import DocumentTable


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return read_transactions(spark, data_dir)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that runs a query with auto-broadcast joins disabled and returns its final plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("Initial Plan")[0]

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield get_final_plan
    for key in settings:
        spark.conf.unset(key)


def _fields_read(plan: str) -> list[set[str]]:
    """Return the leaf field names in each scan's read schema."""
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    return [set(re.findall(r"(\w+):(?!struct|array)", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("collection", "fields"),
    [
        ("salesByUpcTop", {"type", "trlUPC", "trlDesc", "trlQty"}),
        ("salesByFuelProduct", {"type", "trlLineTot", "value", "fuelVolume"}),
        ("dailySalesCount", {"type"}),
        ("salesByEntryMethod", {"value", "trpcEntryMeth"}),
        ("discountsByLoyaltyProgram", {"programID", "PPGTotDisc"}),
    ],
)
def test_report_reads_only_required_fields_in_one_scan(
    documents, plan_of, collection, fields
):
    plan = plan_of(REPORTS[collection].build(LineTables.of(documents)))

    assert _fields_read(plan) == [{"site_id", "date", *fields}]
    assert "Python" not in plan


@pytest.mark.parametrize(
    "analysis", [broken_rules, customers.weekly_retention, losses.unexplained_totals]
)
def test_array_operations_preserve_nested_schema_pruning(documents, plan_of, analysis):
    (fields,) = _fields_read(plan_of(analysis(documents)))

    assert not fields & {"trlUPC", "trlDesc", "trpcEntryMeth"}


@pytest.mark.parametrize(
    "analysis",
    [customers.weekly_retention, products.streaks_at_the_top, sites.revenue_trend],
)
def test_date_is_parsed_once(documents, plan_of, analysis):
    assert plan_of(analysis(documents)).count("RLIKE") == 1


def test_rankings_apply_group_limit_before_shuffle(documents, plan_of):
    top_cards_df = REPORTS["recurringCustomerCount"].build(LineTables.of(documents))

    for ranking_df in (top_cards_df, corrected.rank_products(documents)):
        assert re.search(r"WindowGroupLimit .*Partial", plan_of(ranking_df))


def test_views_prune_unused_nested_columns(spark, documents, plan_of):
    register_views(documents)

    flat_df = spark.sql("SELECT UPCNum, sum(Qty) FROM itemlines GROUP BY UPCNum")
    nested_df = spark.sql(
        "SELECT Cat.number AS category, sum(Qty) FROM nonRefundSales GROUP BY category"
    )

    assert _fields_read(plan_of(flat_df)) == [{"type", "trlUPC", "trlQty"}]
    assert _fields_read(plan_of(nested_df))[0] <= {"type", "number", "value", "trlQty"}


def test_department_payments_use_one_scan_and_no_join(spark, data_dir, plan_of):
    plan = plan_of(sql_views_department_payments(spark, data_dir))

    assert _fields_read(plan) == [
        {"doc_id", "site_id", "type", "number", "trlLineTot", "value"}
    ]
    assert "Join" not in plan


def test_merge_on_read_does_not_shuffle_base_table(
    spark, data_dir, documents, plan_of, target
):
    table = DocumentTable(spark, target)
    table.create(documents)
    table.merge(read_revisions(spark, data_dir))

    plan_parts = plan_of(table.read()).partition("FileScan")

    assert "/base/" in plan_parts[2].partition("\n")[0]
    assert "Exchange" not in plan_parts[0]


@pytest.mark.parametrize(
    "family",
    [DAILY_RANKINGS[:2], DAILY_RANKINGS[2:], PAYMENT_REPORTS],
    ids=["products", "classes", "payments"],
)
def test_reports_in_same_family_share_one_scan(documents, plan_of, family):
    union_df = reduce(
        DataFrame.union, build_reports(LineTables.of(documents), family).values()
    )

    assert len(_fields_read(plan_of(union_df))) == 1


@pytest.mark.parametrize(
    "analysis",
    [
        products.sales_rollup,
        shelves.stockouts,
        shelves.build_catalog,
        losses.entry_mix,
        fuel.price_trend,
    ],
)
def test_multilevel_aggregation_uses_one_scan(documents, plan_of, analysis):
    assert len(_fields_read(plan_of(analysis(documents)))) == 1


def test_deduplication_scans_full_documents_once(documents, plan_of):
    scans = _fields_read(plan_of(deduplicate_tickets(documents)))

    assert sum("trlUPC" in fields for fields in scans) == 1
