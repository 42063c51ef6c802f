"""Kafka topics as stream sources, in the shape of the landed tables.

A live deployment reads the collector's and the change router's topics
instead of landed files. These readers give the same columns as
``app_logs`` and ``change_log``, so every stream job runs on either. They need
the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.sources.tables import CHANGE_LOG, SCHEMAS

# A receipt id from the record's coordinates: partition in the high 15 bits,
# offset in the low 48 bits, unique within one topic.
PARTITION_BITS, OFFSET_BITS = 15, 48


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Raw records of one topic: value as text, partition, offset and timestamp."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("value").cast("string").alias("value"), "partition", "offset", "timestamp"
    )


def app_logs_from_topic(records: DataFrame, collector: str = "kafka") -> DataFrame:
    """Log records as ``app_logs`` rows; the broker timestamp is the receive time.

    Fails on a record whose partition or offset has no room in the receipt id.
    """
    receipt = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset")
    fits = (F.col("partition") < 1 << PARTITION_BITS) & (F.col("offset") < 1 << OFFSET_BITS)
    refused = F.raise_error(F.lit("partition or offset too large for a receipt id")).cast("bigint")
    return records.select(
        F.when(fits, receipt).otherwise(refused).alias("recv_id"),
        F.col("timestamp").alias("recv_time"),
        F.lit(collector).alias("collector"),
        F.col("value").alias("line"),
    )


def change_log_from_topic(records: DataFrame) -> DataFrame:
    """Change envelopes published as JSON objects with the ``change_log`` columns."""
    envelope = F.from_json(F.col("value"), SCHEMAS[CHANGE_LOG])
    return records.select(envelope.alias("e")).select("e.*")


def publish(messages: DataFrame, servers: str) -> None:
    """Write ``topic`` and ``value`` columns of a batch (such as one micro-batch
    of routed messages) to Kafka."""
    (
        messages.select("topic", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .save()
    )
