"""Data preparation for the quantity model: null filtering, weekday indexing and a deterministic train/test split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    pmod,
    transform,
    try_divide,
    xxhash64,
)

from tillroll.functions.amounts import array_sum, sum_or_zero
from tillroll.functions.dates import weekday_name
from tillroll.functions.tickets import is_sale, is_shop_line
from tillroll.operators.lines import (
    discount_amounts,
    line_struct_array,
    line_field_array,
    select_ticket_fields,
)
from tillroll.operators.running import with_running_totals
from tillroll.operators.timing import with_day
from tillroll.plans.summaries import SITE_DAY_KEYS
from tillroll.runtime import new_scratch_path, create_small_dataframe
from tillroll.schema import OBSERVATION_SCHEMA
from tillroll.sources.tables import read_demand_history, read_transactions

LABEL = "QtySold"
FEATURES = ("Discount", "TotCustCount", "DayVal", "IndoorCustCount")
DEFAULT_SEED = 0
MAX_BROADCAST_LABELS = 10_000

# These options let strings round-trip through CSV unchanged, even if empty or padded with whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def drop_incomplete(observations: DataFrame) -> DataFrame:
    """Drop observations with a null label or feature."""
    return observations.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in OBSERVATION_SCHEMA.names)
    )


def build_day_index(
    observations: DataFrame, max_broadcast_labels: int = MAX_BROADCAST_LABELS
) -> DataFrame:
    """Map each distinct `Day` string to a zero-based `DayVal` by descending frequency, breaking ties by `Day`.

    The labels are free text and may not fit in memory, so the index is a DataFrame rather than a list. With at most
    `max_broadcast_labels` labels it is a local DataFrame, so reusing it does not rescan the input.
    """
    counts = observations.groupBy("Day").count()
    order = [desc("count"), "Day"]
    top_labels = counts.orderBy(*order).take(max_broadcast_labels + 1)
    if len(top_labels) <= max_broadcast_labels:
        index_rows = [(row["Day"], float(i)) for i, row in enumerate(top_labels)]
        return create_small_dataframe(
            observations.sparkSession, index_rows, "Day string, DayVal double"
        )
    ranked = with_running_totals(counts, [], order, {"labels": lit(1)})
    return ranked.selectExpr("Day", "double(running_labels - 1) AS DayVal")


def with_day_index(
    observations: DataFrame,
    day_index: DataFrame,
    max_broadcast_labels: int = MAX_BROADCAST_LABELS,
) -> DataFrame:
    """Add `DayVal` by looking up `Day` in the index. Unknown labels get null.

    The join key is heavily skewed, so up to `max_broadcast_labels` of the most frequent labels are broadcast.
    Only rows with rarer labels, if any, are shuffled.
    """
    is_frequent = col("DayVal") < max_broadcast_labels
    joined = observations.join(broadcast(day_index.filter(is_frequent)), "Day", "left")
    rare_labels = day_index.filter(~is_frequent)
    if rare_labels.isEmpty():
        return joined
    is_unmatched = isnull("DayVal") & col("Day").isNotNull()
    return joined.filter(~is_unmatched).unionByName(
        joined.filter(is_unmatched).drop("DayVal").join(rare_labels, "Day", "left")
    )


def index_observations(observations: DataFrame) -> DataFrame:
    """Drop incomplete observations and add `DayVal`."""
    complete_df = drop_incomplete(observations)
    return with_day_index(complete_df, build_day_index(complete_df))


def is_held_out(key_columns: Sequence[str], seed: int) -> Column:
    """Flag about 10% of rows as holdout. The split hashes the seed and key columns, so it is stable across retries."""
    return pmod(xxhash64(lit(seed).cast("bigint"), *key_columns), lit(10)) == 0


def label_and_features() -> list[Column]:
    """Return the `label` and unscaled `features` columns for indexed observations."""
    return [
        col(LABEL).cast("double").alias("label"),
        array(*FEATURES).alias("features"),
    ]


def build_observations_from_documents(documents: DataFrame) -> DataFrame:
    """Aggregate sales into one observation per site and day."""
    sales = (
        select_ticket_fields(documents)
        .filter(is_sale())
        .select(
            *SITE_DAY_KEYS,
            F.filter(line_struct_array("line_type", "UPCNum", "Qty"), is_shop_line)[
                "Qty"
            ].alias("shop_quantities"),
            array_sum(discount_amounts()).alias("discount"),
            array_sum(transform(line_field_array("LineTot"), F.abs)).alias("turnover"),
        )
    )
    discount_pct = try_divide(100 * F.sum("discount"), F.sum("turnover"))
    daily = sales.groupBy(*SITE_DAY_KEYS).agg(
        sum_or_zero(array_sum(col("shop_quantities"))).alias("QtySold"),
        coalesce(discount_pct, lit(0.0)).alias("Discount"),
        count("*").alias("TotCustCount"),
        count_if(array_size("shop_quantities") > 0).alias("IndoorCustCount"),
    )
    return (
        with_day(daily)
        .withColumn("Day", weekday_name(col("day")))
        .select(*SITE_DAY_KEYS, *OBSERVATION_SCHEMA.names)
    )


def demand_training_set(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the quantity model's labels and features, with a 90/10 split that is deterministic for a given seed."""
    observations = index_observations(read_demand_history(spark, data_dir))
    held_out = is_held_out(["row_id"], seed).alias("held_out")
    return observations.select(
        "row_id", "Day", "DayVal", *label_and_features(), held_out
    )


def demand_table_from_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Derive the quantity model's five columns per site and day from the documents, and write them as CSV."""
    target = target or new_scratch_path(spark, "demand")
    observations = build_observations_from_documents(read_transactions(spark, data_dir))
    observations.write.csv(target, **_CSV_OPTIONS)
    return spark.read.csv(target, observations.schema, multiLine=True, **_CSV_OPTIONS)
