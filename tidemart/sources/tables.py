"""The shop's input tables.

``app_logs``       client logs as the collector lands them (the largest table)
``change_log``     database change envelopes from the order system
``sku_info``       products
``base_province``  regions (fixed at 34 rows)

Each is a Parquet dataset named ``<table>.parquet`` inside a data folder.
Streams read the same schema from a landing folder of Parquet files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

APP_LOGS = "app_logs"
CHANGE_LOG = "change_log"
SKU_INFO = "sku_info"
BASE_PROVINCE = "base_province"

# Wire schemas, fixed rather than inferred.
SCHEMAS = {
    APP_LOGS: "recv_id BIGINT, recv_time TIMESTAMP, collector STRING, line STRING",
    CHANGE_LOG: (
        "change_seq BIGINT, arrival_time TIMESTAMP, entry_type STRING, database STRING, "
        "table_name STRING, op STRING, commit_time TIMESTAMP, data ARRAY<STRING>, "
        "old ARRAY<STRING>"
    ),
    SKU_INFO: (
        "sku_id BIGINT, spu_id BIGINT, price DECIMAL(10,2), sku_name STRING, "
        "sku_desc STRING, weight DOUBLE, tm_id BIGINT, tm_name STRING, "
        "category3_id BIGINT, category3_name STRING, category2_name STRING, "
        "category1_name STRING, create_time TIMESTAMP"
    ),
    BASE_PROVINCE: (
        "id BIGINT, name STRING, region_id STRING, area_code STRING, iso_code STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table. Filters and projections applied to the
    result reach the Parquet scan (pushed filters, pruned columns)."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of Parquet files landing in ``landing_dir``.

    New files are picked up in the order they land; each trigger takes at most
    ``max_files_per_trigger`` of them. The Kafka topics of a live deployment
    carry the same columns and can replace this source.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
