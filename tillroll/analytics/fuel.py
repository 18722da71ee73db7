"""Fuel analytics: realised prices, fuel-to-shop conversion and loyalty program impact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from tillroll.functions.amounts import array_sum, sum_or_zero, round_to_cents
from tillroll.functions.tickets import FUEL_LINE_TYPE, is_fuel, is_sale, is_shop_line
from tillroll.operators.joins import null_safe_join
from tillroll.operators.lines import (
    item_lines,
    line_struct_array,
    line_field_array,
    select_ticket_fields,
)
from tillroll.operators.timing import with_day
from tillroll.sources.tables import read_transactions


def price_trend(documents: DataFrame) -> DataFrame:
    """Compute the unit price per site, fuel product and day, with the previous, rolling 7-day and chain-wide prices."""
    daily_totals = (
        item_lines(documents)
        .filter(is_fuel(col("line_type")))
        .filter("FuelProductDesc IS NOT NULL AND LineTot != 0 AND Volume != 0")
        .groupBy("site_id", "FuelProductDesc", "Date")
        .agg(
            F.sum(F.abs("LineTot")).alias("amount"),
            F.sum(F.abs("Volume")).alias("volume"),
        )
    )
    date_window = Window.partitionBy("site_id", "FuelProductDesc").orderBy(
        unix_date("day")
    )
    window_7d = date_window.rangeBetween(-6, 0)
    unit_price = col("amount") / col("volume")
    site_prices = with_day(daily_totals).select(
        "site_id",
        "FuelProductDesc",
        "Date",
        unit_price.alias("unit_price"),
        lag(unit_price).over(date_window).alias("prev_price"),
        (F.sum("amount").over(window_7d) / F.sum("volume").over(window_7d)).alias(
            "price_7d"
        ),
    )
    chain_prices = daily_totals.groupBy("FuelProductDesc", "Date").agg(
        (F.sum("amount") / F.sum("volume")).alias("chain_price")
    )
    return null_safe_join(site_prices, chain_prices, ["FuelProductDesc", "Date"])


def shop_conversion(documents: DataFrame) -> DataFrame:
    """Compute the shop conversion rate and shop revenue of fuel sales, by site and the ticket's first fuel product."""
    first_fuel_pos = array_position(line_field_array("line_type"), FUEL_LINE_TYPE).cast(
        "int"
    )
    fuel_sales = (
        select_ticket_fields(documents)
        .filter(is_sale() & (first_fuel_pos > 0))
        .select(
            "site_id",
            get(line_field_array("FuelProductDesc"), first_fuel_pos - 1).alias(
                "FuelProductDesc"
            ),
            F.filter(
                line_struct_array("line_type", "UPCNum", "LineTot"), is_shop_line
            ).alias("shop"),
        )
    )
    n_shop_docs = count_if(size("shop") > 0)
    return fuel_sales.groupBy("site_id", "FuelProductDesc").agg(
        count("*").alias("fuel_docs"),
        n_shop_docs.alias("shop_docs"),
        (n_shop_docs / count("*")).alias("conversion"),
        round_to_cents(sum_or_zero(array_sum(col("shop.LineTot")))).alias(
            "shop_amount"
        ),
    )


def program_effect(documents: DataFrame) -> DataFrame:
    """Compute fills, volume and discount per unit by site and loyalty program, with the non-member average fill."""
    fills = item_lines(documents).filter(
        is_sale() & is_fuel(col("line_type")) & (col("Volume") > 0)
    )
    exploded_discounts = fills.select(
        "site_id", "Volume", sort_array("discounts", asc=False).alias("discounts")
    ).select("*", posexplode_outer("discounts").alias("at", "discount"))
    program_id = col("discount.programID")
    prev_program_id = get("discounts", col("at") - 1)["programID"]
    # Count each fill once per program. Nulls sort last, so a fill counts under null only if it has no program.
    is_first_occurrence = (coalesce("at", lit(0)) == 0) | (
        program_id != prev_program_id
    )
    program_stats = exploded_discounts.groupBy(
        "site_id", program_id.alias("LoyaltyProgram")
    ).agg(
        count_if(is_first_occurrence).alias("n_fills"),
        F.sum(when(is_first_occurrence, col("Volume"))).alias("Volume"),
        avg(when(is_first_occurrence, col("Volume"))).alias("avg_fill"),
        sum_or_zero("discount.PPGTotDisc").alias("DiscAmount"),
    )
    non_member_avg_fill = F.max(when(isnull("LoyaltyProgram"), col("avg_fill")))
    return program_stats.withColumns(
        {
            "disc_per_unit": try_divide("DiscAmount", "Volume"),
            "other_avg_fill": non_member_avg_fill.over(Window.partitionBy("site_id")),
        }
    ).filter("LoyaltyProgram IS NOT NULL")


def fuel_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's realised price by site and day, with the previous, rolling 7-day and chain-wide prices."""
    return price_trend(read_transactions(spark, data_dir))


def fuel_shop_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of fuel tickets that include shop items, and the revenue from those items."""
    return shop_conversion(read_transactions(spark, data_dir))


def loyalty_program_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loyalty program's cost per unit of fuel and the average fill volume of members and non-members."""
    return program_effect(read_transactions(spark, data_dir))
