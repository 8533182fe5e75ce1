import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import settings_of
from tillbook.session import (
    map_in_parallel,
    materialize,
    materialized,
    create_scratch_folder,
    apply_join_settings,
)
from tillbook.sources.folder import Folder


def test_join_settings_preserve_user_overrides(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings_of(spark, {conf_key: "false"}):
        assert apply_join_settings(spark).conf.get(conf_key) == "false"


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3, numPartitions=1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert df.count() == 3 and file.exists()
    assert not file.parents[1].exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )


def test_create_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()


def test_map_in_parallel_waits_for_all_tasks_before_raising(spark):
    failure_event = threading.Event()
    completed_ids = []

    def run_task(task_id):
        if task_id == 0:
            failure_event.set()
            raise KeyError(task_id)
        failure_event.wait()
        completed_ids.append(task_id)

    with pytest.raises(KeyError):
        map_in_parallel(spark, run_task, range(3))
    assert sorted(completed_ids) == [1, 2]
