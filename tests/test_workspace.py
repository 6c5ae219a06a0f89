"""Intermediate tables are written to the shared directory, and cleanup never removes anything else."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger.session import unless_configured
from skyledger.workspace import ScratchSpace, materialize, get_shared_dir
from tests.builders import configured, list_input_files


def test_materialize_writes_to_checkpoint_dir(spark):
    files = list_input_files(materialize(spark.range(5)))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert files and all(file.is_relative_to(checkpoint_dir) for file in files)


def test_scratch_space_removes_only_its_own_tables_on_error(spark):
    materialized_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), ScratchSpace(spark) as scratch:
        scratch_df, total = scratch.store_and_measure(spark.range(5), F.sum("id"))
        assert total == 10
        raise InterruptedError
    assert not any(file.exists() for file in list_input_files(scratch_df))
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scoped_config_preserves_user_values_and_unsets_defaults_on_exit(spark):
    user_key = "spark.skyledger.test.chosen"
    unset_key = "spark.skyledger.test.free"
    with configured(spark, {user_key: "user"}):
        with unless_configured(spark, {user_key: "job", unset_key: "job"}):
            assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == (
                "user",
                "job",
            )
        assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == (
            "user",
            None,
        )


def test_scoped_config_stays_set_until_last_overlapping_scope_exits(spark):
    key = "spark.skyledger.test.shared"
    with ExitStack() as first_scope, ExitStack() as second_scope:
        first_scope.enter_context(unless_configured(spark, {key: "job"}))
        second_scope.enter_context(unless_configured(spark, {key: "job"}))
        first_scope.close()
        assert spark.conf.get(key) == "job"
    assert spark.conf.get(key, None) is None
