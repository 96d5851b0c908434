"""Tests for the session utilities and serialization that jobs need to run on a cluster."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from shelfrank.functions.markup import Page
from shelfrank.session import (
    repartition_small_input,
    run_in_parallel,
    checkpoint_reliably,
    get_shared_folder,
)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf, checkpoint_dir):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(
                master="yarn", getCheckpointDir=lambda: checkpoint_dir
            ),
        )

    assert (
        get_shared_folder(
            make_cluster_session(
                {"spark.checkpoint.dir": "hdfs:///shared/"}, "hdfs:///shared/app"
            )
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}, None))


def test_checkpoint_is_read_from_files_not_executor_storage(spark):
    checkpointed_df = checkpoint_reliably(spark.range(10))
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()
    assert checkpointed_df.count() == 10


@pytest.mark.parametrize(
    ("rows", "files", "shuffled"),
    [(10, 1, False), (100_000, 1, True), (100_000, 2, False)],
)
def test_repartitions_only_underpartitioned_input(
    spark, capsys, tmp_path, rows, files, shuffled
):
    spark.range(rows, numPartitions=files).write.parquet(str(tmp_path / "some rows"))
    repartition_small_input(spark.read.parquet(str(tmp_path / "some rows"))).explain()
    assert ("Exchange" in capsys.readouterr().out) == shuffled


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(3).count, lambda: 1 / 0)


def test_worker_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<p>a &amp; b').text(0))"
    worker = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(Page),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert worker.stdout.decode().strip() == "a & b"
