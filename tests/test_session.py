"""The library keeps checkpoints in the session's shared folder."""

from courtlens.session import checkpoint_dir, scratch_path


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = spark.sparkContext.getCheckpointDir()
    assert folder
    assert checkpoint_dir(spark) == folder
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(folder.rstrip("/"))
