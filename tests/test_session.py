"""The work folder comes from the session's spark.checkpoint.dir."""

from __future__ import annotations

import os

from tidemart.session import job_folder, work_root


def test_work_root_is_the_named_checkpoint_folder(spark):
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert named and work_root(spark) == named
    assert job_folder(spark, "streams", "dau") == os.path.join(named, "streams", "dau")
