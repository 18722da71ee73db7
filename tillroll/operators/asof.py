"""As-of join and previous-row lookup with a bounded lookback horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    floor,
    inline,
    lag,
    last,
    lit,
    struct,
)

from tillroll.operators.joins import salt_key


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
    horizon: int,
) -> DataFrame:
    """Add a `match` struct to each probe row: the `time` and `id` of the latest event with the same keys, or null.

    Times are integers. An event matches if it is at most `horizon` before the probe and not after it.
    Ties are broken by the highest id. `probes` is read three times, so materialize it first.

    To avoid a many-to-many join, both sides are aggregated to one row per key and time, then forward-filled
    within time buckets of length `horizon`. Each bucket is seeded with the previous bucket's last event.
    A hot key therefore has at most `horizon` + 1 rows per window partition, and matches are joined back
    to the probes with a salted join.
    """
    period = floor(col(time_col) / horizon)
    target_slots = array(
        struct(period.alias("period"), col(time_col).alias("slot")),
        struct((period + 1).alias("period"), lit(None).alias("slot")),
    )
    deduplicated_events = events.groupBy(*keys, time_col).agg(
        F.max(event_id_col).alias("id")
    )
    event_slots = deduplicated_events.join(
        probes.select(*keys).distinct(), list(keys), "left_semi"
    ).select(
        *keys,
        inline(target_slots),
        struct(col(time_col).alias("time"), "id").alias("event"),
    )
    salted_probes = probes.withColumn("salt", salt_key(*probes.columns))
    probe_slots = salted_probes.select(
        *keys, period.alias("period"), col(time_col).alias("slot"), "salt"
    )
    slots = (
        event_slots.unionByName(probe_slots, allowMissingColumns=True)
        .groupBy(*keys, "period", "slot")
        .agg(F.max("event").alias("event"), collect_set("salt").alias("salts"))
    )
    period_window = Window.partitionBy(*keys, "period").orderBy(asc_nulls_first("slot"))
    matches = (
        slots.withColumn("match", last("event", ignorenulls=True).over(period_window))
        .filter(col("slot") - col("match.time") <= horizon)
        .select(
            *keys, col("slot").alias(time_col), explode("salts").alias("salt"), "match"
        )
    )
    return salted_probes.join(matches, [*keys, time_col, "salt"], "left").drop("salt")


def join_previous_row(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreaker: str, horizon: int
) -> DataFrame:
    """Return rows that have a predecessor with the same keys within `horizon`, adding it as `previous`.

    Times are integers, and the unique `tiebreaker` column orders rows with equal times. To spread out hot keys,
    rows are partitioned into time buckets of length `horizon`, each seeded with the previous bucket's last row.
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, time_col, tiebreaker)
    ]
    bucketed = df.select(
        *keys,
        floor(col(time_col) / horizon).alias("period"),
        struct(time_col, tiebreaker, *other_cols).alias("row"),
    )
    seed_rows = bucketed.groupBy(*keys, (col("period") + 1).alias("period")).agg(
        F.max("row").alias("row")
    )
    period_window = Window.partitionBy(*keys, "period").orderBy(
        f"row.{time_col}", f"row.{tiebreaker}"
    )
    return (
        bucketed.union(seed_rows)
        .withColumn("previous", lag("row").over(period_window))
        .filter(col("row")[time_col] - col("previous")[time_col] <= horizon)
        .select(*keys, "row.*", "previous")
    )
