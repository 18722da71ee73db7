"""Running totals over groups of any size, up to the whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tillroll.operators.joins import null_safe_join
from tillroll.runtime import materialize

MAX_ROWS_PER_TASK = 2_000_000


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add each measure's inclusive cumulative sum as `running_<name>` and its group total as `total_<name>`.

    A window sorts each group in one task, so it is used directly only for inputs of up to `max_rows_per_task` rows.
    Larger inputs are range-partitioned. Running totals are computed per range and then offset by the sums
    of the preceding ranges, so only one row per range has to be processed in a single task.

    `order_by` must have no ties within a group, and measures must not be null.
    """
    df = materialize(df)
    if df.count() <= max_rows_per_task:
        return _with_window_totals(df, keys, order_by, measures)

    # Range boundaries are sampled. Materialize so that both downstream reads and any retries use the same ones.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    range_sums = partitioned.groupBy(*range_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = _with_window_totals(
        range_sums, keys, ["_range"], {name: col(name) for name in measures}
    ).select(
        *range_keys,
        *(
            (col(f"running_{name}") - col(name)).alias(f"_before_{name}")
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
    )
    local_totals = _with_window_totals(
        partitioned, range_keys, order_by, measures
    ).drop(*(f"total_{name}" for name in measures))
    running_totals = {
        f"running_{name}": col(f"running_{name}") + col(f"_before_{name}")
        for name in measures
    }
    return (
        null_safe_join(local_totals, offsets, range_keys)
        .withColumns(running_totals)
        .drop("_range", *(f"_before_{name}" for name in measures))
    )


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{prefix}_{name}": F.sum(measure).over(frame)
            for prefix, frame in frames.items()
            for name, measure in measures.items()
        }
    )
