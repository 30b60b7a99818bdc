"""Tests for scratch storage, temporary session settings and concurrent jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from vigilake.session import (
    materialize,
    run_concurrently,
    session_settings,
    get_shared_dir,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(5), "numbers")
    assert materialized.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(conf={"spark.master": "yarn"})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(yarn_session)


def test_local_session_reuses_default_shared_dir():
    local_session = SimpleNamespace(conf={"spark.master": "local[2]"})
    assert get_shared_dir(local_session) == get_shared_dir(local_session) != ""


def test_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_concurrent_jobs_propagate_exceptions(spark):
    assert run_concurrently(spark, {"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"a": lambda: 1, "b": lambda: 1 / 0})
