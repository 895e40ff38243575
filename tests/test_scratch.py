"""Tests that intermediate results are written to a directory shared by all executors."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillstone.session import overridden
from tillstone.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    make_scratch_path,
    get_shared_folder,
    working_tables,
)


def test_checkpoints_and_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    with overridden(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with overridden(spark, {CHECKPOINT_DIR_KEY: tmp_path}):
            checkpointed_df = materialize(spark.range(5))
            assert make_scratch_path(spark, "label").startswith(f"file:{tmp_path}/")
    assert checkpointed_df.count() == 5 and list(tmp_path.glob("*/rdd-*/part-*"))
    assert get_shared_folder(spark).startswith(f"file:{original_dir}/")


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_folder(session) == get_shared_folder(session)
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_cluster_session_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_working_tables_clean_up_only_their_own_files_on_exit(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    materialize(spark.range(1))
    existing_paths = set(shared_dir.iterdir())
    with working_tables(spark, "test") as write_temp_table:
        assert write_temp_table(spark.range(3)).count() == 3
        assert set(shared_dir.iterdir()) > existing_paths
    assert set(shared_dir.iterdir()) == existing_paths
