"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Times are read and written in UTC, AQE
# re-plans joins and aggregations at runtime (coalescing small shuffle
# partitions and splitting skewed join partitions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tidemart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster leave ``master`` unset so that spark-submit decides, and size
    ``shuffle_partitions`` so that one shuffle partition stays around 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and materialised tables.

    It is read from ``spark.checkpoint.dir``, which on a cluster must name a
    folder every executor can reach. Only a local session without the setting
    gets a fresh folder of its own under the system temp directory.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if named:
        return named
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemart-"))
    return sc._jsc.sc().getCheckpointDir().get()


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the work root for one job's output or checkpoint."""
    return os.path.join(work_root(spark), *parts)
