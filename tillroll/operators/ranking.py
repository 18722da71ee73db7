"""Top-N and bottom-N rows per group in a single pass.

Spark rewrites a filter on `row_number` as a limit that each task applies before the shuffle, so a task
emits only a few rows per group regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, lit, row_number, when

DEFAULT_TOP_N = 10


def rank_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the first `places` rows of each group in the given order, with their 1-based rank in `place`."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= places)


def rank_top_and_bottom_n(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    tiebreakers: Sequence[str],
    places: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each group's highest and lowest rows, with `side` set to 'top' or 'bottom'. Null measures sort last."""
    exploded = df.withColumn("side", explode(lit(["top", "bottom"])))
    order_by = [
        when(col("side") == "top", col(measure)).desc_nulls_last(),
        col(measure).asc_nulls_last(),
        *tiebreakers,
    ]
    return rank_top_n(exploded, [*keys, "side"], order_by, places)
