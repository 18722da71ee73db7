"""Tests for reading and writing partitioned tables."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, concat, lit

from tests.support.compare import assert_same_rows
from tillroll.sources.partitions import (
    glob_any_of,
    read_partitions,
    read_partitions_or_empty,
    write_partitioned,
)


@pytest.mark.parametrize("shuffle", [True, False])
def test_task_writes_interleaved_rows_to_many_partitions(spark, target, shuffle):
    df = spark.range(200, numPartitions=1)

    write_partitioned(df, target, {"part": col("id") % 40}, shuffle=shuffle)

    assert_same_rows(read_partitions_or_empty(spark, target, "part=*", df.schema), df)


def test_partition_column_is_returned_only_if_in_schema(spark, target):
    write_partitioned(spark.range(3), target, {"code": concat(lit("00"), "id")})
    pattern = f"code={glob_any_of(['001', '002'])}"

    assert_same_rows(
        read_partitions_or_empty(spark, target, pattern, "id bigint"), [(1,), (2,)]
    )
    assert_same_rows(
        read_partitions_or_empty(spark, target, pattern, "code string, id bigint"),
        [("001", 1), ("002", 2)],
    )


def test_missing_partition_raises_only_when_required(spark, target):
    assert read_partitions_or_empty(spark, target, "part=*", "id bigint").isEmpty()
    with pytest.raises(AnalysisException):
        read_partitions(spark, target, ["part=1"], "id bigint")
