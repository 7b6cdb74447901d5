import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from cardshelf.workspace import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    shared_folder,
    store,
)


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(CHECKPOINT_SETTING, str(tmp_path))
    checkpointed_df = materialize(spark.range(5))
    stored_df = store(spark.range(5))
    assert checkpointed_df.count() == stored_df.count() == 5
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert list(tmp_path.glob("table-*/part-*"))


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_store_cleans_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    initial_files = list_shuffle_files()
    stored_df = store(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert stored_df.count() == 100
