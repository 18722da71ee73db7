"""Tests for the DataFrame utilities shared by the operators."""

import pyarrow as pa

from tests.support.compare import collect_rows
from tillroll.llm.frames import BATCH_BYTES_SETTING, limit_arrow_batch_size


def test_limits_arrow_batch_size_for_long_texts(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(300, numPartitions=1).selectExpr(
        "concat(id, repeat('x', 100000)) AS text"
    )

    batch_sizes_df = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )

    batch_sizes = [size for (size,) in collect_rows(batch_sizes_df)]
    assert sum(batch_sizes) == 300
    assert max(batch_sizes) < 90


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    configured_limit = session.conf.get(BATCH_BYTES_SETTING)

    limit_arrow_batch_size(session)

    assert session.conf.get(BATCH_BYTES_SETTING) == configured_limit
