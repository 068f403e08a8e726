from pathlib import Path
from unittest.mock import Mock

import pytest

from wardhouse.sources.filesystem import Folder
from wardhouse.sources.scratch import ScratchFolder


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_own_path(spark):
    checkpoint_dir = Folder(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    )
    with ScratchFolder(spark, "test") as outer:
        with ScratchFolder(spark, "test") as inner:
            assert inner.keep(spark.range(3), "rows").count() == 3
        assert not Path(inner.absolute_path()).exists()
        assert Path(outer.absolute_path()).exists()
    assert Path(outer.absolute_path()).parent == Path(checkpoint_dir.absolute_path())


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        ScratchFolder(mock_spark, "test")
