"""Work folders live under the session's checkpoint folder, one new folder per run."""

from __future__ import annotations

import os

from tidemark.session import checkpoint_root, new_work_dir


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root.rstrip("/").endswith(configured.rstrip("/").split("/")[-1])
    first, second = new_work_dir(spark, "t"), new_work_dir(spark, "t")
    assert first != second and first.startswith(root) and second.startswith(root)
    assert os.path.isdir(first.replace("file:", ""))
