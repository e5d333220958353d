from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from lauda.session import default_settings, materialize, get_shared_dir


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_shared_dir():
    spark = make_session("yarn", "hdfs:///shared")
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_shared_dir(make_session("local[2]"))).is_dir()


def test_materialize_writes_reliable_checkpoint(spark):
    get_shared_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.iterdir()) - existing_paths
    assert df.count() == 3


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {configured_key: "3", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert spark.conf.get(unset_key, None) is None
