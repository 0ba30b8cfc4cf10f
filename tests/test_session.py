from types import SimpleNamespace

import pytest

from fridaycast.session import get_checkpoint_root, new_temp_path


def test_temp_paths_are_unique_and_under_checkpoint_root(spark):
    first, second = (new_temp_path(spark, "trial") for _ in range(2))
    assert first != second and f"{get_checkpoint_root(spark)}/trial-" in first


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
