"""Table writers.

``KeyedTable`` is the keyed upsert the stream jobs write through, kept to a
thin layer over Parquet. Each micro-batch writes its rows into its own
partition ``batch=<id>`` (under the table's date partition, when it has one)
with dynamic partition overwrite, so a retried batch replaces exactly what it
wrote before and nothing else. Readers see one row per key: the version the
table's rule picks (greatest or smallest ordering columns). Replayed rows
carry the same versions, so replays leave the view unchanged. The key must
include the date partition column wherever date filters should prune.

``compact`` folds every version up to a batch into a snapshot folder
``_snapshots/upto=<batch>-<attempt>`` (one row per key); readers then combine the
latest complete snapshot with the batches after it, so a read aggregates the
current rows plus a short tail instead of every version ever written. Batch
folders a snapshot covers can then be removed by the operator of the table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
SNAPSHOTS = "_snapshots"
SNAPSHOT_PREFIX = "upto="


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``, replacing only
    the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def store_by_date(rows: DataFrame, path: str, date: str) -> DataFrame:
    """Write ``rows`` partitioned by a date column, busy dates in several files;
    returns the written table."""
    write_partitioned(rows.hint("rebalance", F.col(date)), path, [date])
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.select(*rows.columns)


@dataclass
class KeyedTable:
    """A Parquet table upserted by micro-batches and read as one row per key.

    ``columns`` lists the visible columns in order; ``types`` gives the
    Spark SQL type of each; ``order`` names the columns whose greatest
    (``latest=True``) or smallest value wins per key; ``partition`` is the
    date column the files are partitioned by, if any.
    """

    path: str
    key: list[str]
    order: list[str]
    columns: list[str]
    types: dict[str, str]
    latest: bool = True
    partition: str | None = None
    hidden: list[str] = field(default_factory=list)

    def write_batch(self, rows: DataFrame, batch_id: int, compact_every: int = 0) -> None:
        """Write one micro-batch's rows; a retry of the batch replaces them.

        With ``compact_every`` set, every that many batches the table is also
        compacted up to this batch, so readers keep aggregating a bounded tail.
        """
        stored = rows.select(*self.columns, *self.hidden).withColumn(BATCH, F.lit(int(batch_id)))
        parts = [self.partition, BATCH] if self.partition else [BATCH]
        write_partitioned(stored, self.path, parts)
        if compact_every and (int(batch_id) + 1) % compact_every == 0:
            self.compact(rows.sparkSession, int(batch_id))

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[F.col(c).cast(self.types[c]).alias(c) for c in [*self.columns, *self.hidden]],
            F.col(BATCH).cast("bigint").alias(BATCH),
        )

    def snapshots(self, spark: SparkSession) -> dict[int, str]:
        """Folder of a complete snapshot for each batch id that one covers up to."""
        root, fs = _file_system(spark, f"{self.path}/{SNAPSHOTS}")
        if not fs.exists(root):
            return {}
        done = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(SNAPSHOT_PREFIX) and fs.exists(
                status.getPath().suffix("/_SUCCESS")
            ):
                upto, _, _attempt = name[len(SNAPSHOT_PREFIX):].partition("-")
                done[int(upto)] = status.getPath().toString()
        return done

    def latest_snapshot(self, spark: SparkSession) -> int | None:
        """The batch id covered by the newest complete snapshot, if any."""
        return max(self.snapshots(spark), default=None)

    def _batch_versions(self, spark: SparkSession) -> DataFrame | None:
        _root, fs = _file_system(spark, self.path)
        has_batches = any(
            not s.getPath().getName().startswith(("_", "."))
            for s in fs.listStatus(_root)
        ) if fs.exists(_root) else False
        if not has_batches:
            return None
        return self._typed(spark.read.option("basePath", self.path).parquet(self.path))

    def versions(self, spark: SparkSession) -> DataFrame:
        """Stored versions with their batch id, typed: the newest snapshot and
        the batches after it; empty before the first write."""
        schema = ", ".join(
            f"`{c}` {self.types[c]}" for c in [*self.columns, *self.hidden]
        ) + f", `{BATCH}` BIGINT"
        batches = self._batch_versions(spark)
        snapshots = self.snapshots(spark)
        upto = max(snapshots, default=None)
        if upto is None:
            return batches if batches is not None else spark.createDataFrame([], schema)
        snapshot = self._typed(spark.read.parquet(snapshots[upto]))
        if batches is None:
            return snapshot
        return snapshot.unionByName(batches.where(F.col(BATCH) > F.lit(upto)))

    def compact(self, spark: SparkSession, upto_batch: int) -> str:
        """Write the current rows as of ``upto_batch`` into a new snapshot folder.

        Nothing is overwritten: a complete snapshot is kept as it is, and each
        attempt has a folder of its own, so one that was interrupted is never
        read and does not stop the next.
        """
        if done := self.snapshots(spark).get(int(upto_batch)):
            return done
        target = f"{self.path}/{SNAPSHOTS}/{SNAPSHOT_PREFIX}{int(upto_batch)}-{uuid.uuid4().hex}"
        covered = self.versions(spark).where(F.col(BATCH) <= F.lit(int(upto_batch)))
        current = self.read(spark, covered).withColumn(BATCH, F.lit(int(upto_batch)).cast("bigint"))
        writer = current.write.mode("errorifexists")
        if self.partition:
            writer = writer.partitionBy(self.partition)
        writer.parquet(target)
        return target

    def read(self, spark: SparkSession, versions: DataFrame | None = None) -> DataFrame:
        """The current table: one row per key, picked by the ordering rule."""
        stored = self.versions(spark) if versions is None else versions
        rest = [c for c in [*self.columns, *self.hidden] if c not in self.key]
        ordering = F.struct(*self.order, BATCH)
        pick = F.max_by if self.latest else F.min_by
        picked = stored.groupBy(*self.key).agg(pick(F.struct(*rest), ordering).alias("r"))
        return picked.select(*self.key, *[F.col(f"r.{c}").alias(c) for c in rest]).select(
            *self.columns, *self.hidden
        )
