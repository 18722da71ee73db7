"""Find gaps in integer sequences without sorting an entire sequence in one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, shiftright

# Each level uses blocks of 2**bits numbers; the last level spans the full 64-bit range.
_BLOCK_BITS = (18, 41, 64)


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str, reference_col: str
) -> DataFrame:
    """Return one row per pair of adjacent sequence numbers in a group that differ by more than 1.

    `lower` and `upper` are the numbers on either side of the gap. `lower_witness` and `upper_witness` are
    the minimum of `reference_col` among the rows with each number.

    Numbers are first compared within small blocks. Only each block's endpoints pass to the next level,
    which finds the gaps between blocks, so window partitions stay bounded regardless of sequence length.
    """
    candidates = (
        df.filter(col(sequence_col).isNotNull())
        .groupBy(*keys, col(sequence_col).cast("bigint").alias("lower"))
        .agg(F.min(reference_col).alias("lower_witness"))
    )
    gaps = []
    for prev_bits, bits in zip((0, *_BLOCK_BITS), _BLOCK_BITS):
        block_window = Window.partitionBy(*keys, _block_id("lower", bits)).orderBy(
            "lower"
        )
        pairs = candidates.select(
            "*",
            lead("lower").over(block_window).alias("upper"),
            lead("lower_witness").over(block_window).alias("upper_witness"),
            lag("lower").over(block_window).isNull().alias("opens_block"),
        )
        spans_subblocks = _block_id("lower", prev_bits) != _block_id("upper", prev_bits)
        gaps.append(
            pairs.filter(spans_subblocks & (col("upper") - 1 > col("lower"))).drop(
                "opens_block"
            )
        )
        candidates = pairs.filter(col("opens_block") | col("upper").isNull()).select(
            *candidates.columns
        )
    return reduce(DataFrame.unionByName, gaps)


def _block_id(sequence_col: str, bits: int) -> Column:
    return shiftright(sequence_col, bits) if bits < 64 else lit(0)
