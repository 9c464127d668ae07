"""Jobs write under the session's shared checkpoint folder."""

from __future__ import annotations

from talentflow.session import checkpoint_root, new_work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = new_work_dir(spark, "lake"), new_work_dir(spark, "lake")
    assert first.startswith(root.rstrip("/") + "/lake-") and first != second
