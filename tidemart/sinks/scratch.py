"""Intermediate tables in the session's shared work folder.

Writing an intermediate result and reading it back cuts its lineage: later
steps neither recompute it nor depend on the executors that made it. Each
``Scratch`` has a folder of its own, so jobs running side by side never meet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemart.session import job_folder


class Scratch:
    """Writes intermediate tables under a fresh folder in the shared work folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = job_folder(spark, "scratch", uuid.uuid4().hex)
        self.paths: dict[DataFrame, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.paths[saved] = path
        return saved

    def narrow(self, saved: DataFrame, *columns: str) -> DataFrame:
        """Keep only some columns of a table that this object wrote, and free the rest."""
        kept = self.save(saved.select(*columns))
        self.drop(saved)
        return kept

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that this object wrote and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(saved))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
