"""Tests for the shared directory, materialized intermediate tables and concurrent actions."""

from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from skyledger.session import (
    run_concurrently,
    materialized,
    scratch_space,
    get_shared_dir,
)
from skyledger.sources.locations import Location


def test_concurrent_actions_inherit_local_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)
    sc.setLocalProperty("made.up.outer", "inherited")

    def action(name):
        sc.setLocalProperty("made.up.inner", name)
        barrier.wait()
        return [sc.getLocalProperty(f"made.up.{key}") for key in ("outer", "inner")]

    actual = run_concurrently(
        spark, partial(action, "first"), partial(action, "second")
    )
    assert actual == [["inherited", "first"], ["inherited", "second"]]


def test_scratch_space_deletes_only_tables_created_in_its_scope(spark):
    def materialize_files():
        return [
            Location(spark, file) for file in materialized(spark.range(1)).inputFiles()
        ]

    retained_files = materialize_files()
    with scratch_space(spark):
        (scratch_files,) = run_concurrently(spark, materialize_files)
        assert all(file.exists() for file in scratch_files)
    assert all(file.exists() for file in retained_files)
    assert not any(file.exists() for file in scratch_files)


@pytest.mark.parametrize("setting", [None, "hdfs:///made/up"])
def test_shared_dir_must_be_configured_on_a_cluster(setting):
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(
        sparkContext=fake_sc, conf={"spark.checkpoint.dir": setting}
    )
    if setting:
        assert get_shared_dir(fake_spark) == setting
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(fake_spark)
