import threading
from types import SimpleNamespace

import pytest

from forecourt.session import run_concurrently, memoize_action, session_settings
from forecourt.workspace import Location, ScratchScope, get_shared_root, materialize


def test_concurrent_actions_overlap_preserve_result_order_and_inherit_job_group(spark):
    context = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def action(action_id: int) -> tuple[int, str]:
        barrier.wait()
        return action_id, context.getLocalProperty("spark.jobGroup.id")

    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, lambda: action(1), lambda: action(2)) == [
            (1, "nightly"),
            (2, "nightly"),
        ]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_concurrent_actions_share_lazily_materialized_table(spark):
    get_table = memoize_action(lambda: materialize(spark.range(3)))
    first_df, second_df = run_concurrently(spark, get_table, get_table)
    assert first_df is second_df is get_table()


def test_session_settings_are_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.forecourt.unknown": "x"}
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    with pytest.raises(InterruptedError), session_settings(spark, settings):
        raise InterruptedError
    assert {name: spark.conf.get(name, None) for name in settings} == original_settings


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_materialized_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with ScratchScope():
        with ScratchScope() as inner_scope:
            scoped_df = materialize(spark.range(2))
            concurrent_df = run_concurrently(
                spark, lambda: materialize(spark.range(3))
            )[0]
            result_df = inner_scope.keep(scoped_df.union(concurrent_df))
            files = [
                Location(spark, df.inputFiles()[0])
                for df in (unscoped_df, scoped_df, concurrent_df, result_df)
            ]
        assert [file.exists() for file in files] == [True, False, False, True]
        assert result_df.count() == 5
    assert [file.exists() for file in files] == [True, False, False, False]
