"""Tests for scratch directories and Spark session configuration."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tillroll.runtime import CHECKPOINT_DIR_KEY, new_scratch_path, session_defaults


def _mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = _mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})

    first = new_scratch_path(session, "stage")
    second = new_scratch_path(session, "stage")

    assert first.startswith("hdfs:///shared/tillroll-stage-")
    assert first != second


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(_mock_cluster_session({}), "stage")


def test_session_defaults_preserve_explicit_config_and_revert_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.variant.allowDuplicateKeys"
    original_value = spark.conf.get(explicit_key)

    with session_defaults(spark, {explicit_key: "999", unset_key: "true"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "true",
        )

    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
        original_value,
        "false",
    )


def test_session_defaults_persist_until_last_overlapping_context_exits(spark):
    key = "spark.sql.variant.allowDuplicateKeys"
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(session_defaults(spark, {key: "true"}))

    first.close()
    assert spark.conf.get(key) == "true"
    second.close()
    assert spark.conf.get(key) == "false"
