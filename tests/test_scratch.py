"""Test scratch directory placement and safe cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from airtally.sources import scratch


def test_scratch_dirs_are_created_under_shared_root_and_cleaned_up(spark):
    with scratch.tidying(spark):
        scratch_dir = Path(scratch.create_unique_folder(spark, "test"))
        assert scratch_dir.is_dir() and scratch_dir.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_dir.exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(cluster_session)


def test_discard_deletes_only_dirs_created_by_library(spark, tmp_path):
    external_dir = tmp_path / "foreign"
    external_dir.mkdir()
    scratch_dir = scratch.create_unique_folder(spark, "test", parent=str(tmp_path))
    for path in (
        str(external_dir),
        str(tmp_path),
        f"{scratch_dir}/../foreign",
        scratch_dir,
    ):
        scratch.discard(spark, path)
    assert list(tmp_path.iterdir()) == [external_dir]
