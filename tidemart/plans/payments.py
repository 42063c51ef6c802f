"""Orders checked against the payments made for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import changes, payments
from tidemart.plans.changes import ORDER_CURRENT_SQL, order_current
from tidemart.sinks.scratch import Scratch
from tidemart.sources import CHANGE_LOG, read_table


def kept_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payments, one per id."""
    return changes.kept_payments(changes.check_payments(read_table(spark, data_dir, CHANGE_LOG)))


def payment_reconcile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every order against its payments: missing, unexpected and differing ones.

    The order table and rejected payments are written below ``out``, by default
    a folder of its own in the shared work folder.
    """
    out = out or Scratch(spark).folder
    checked = changes.check_payments(read_table(spark, data_dir, CHANGE_LOG))
    changes.payment_rejects(checked).write.mode("overwrite").parquet(f"{out}/payment_rejects")
    return payments.reconcile(order_current(spark, data_dir, out), changes.kept_payments(checked))


# Reference SQL (DuckDB).
PAYMENTS_SQL = """
payment_values AS (
  SELECT change_seq, CAST(i AS INTEGER) AS pos, data[i + 1] AS value
  FROM (SELECT *, unnest(range(len(data))) AS i
        FROM (SELECT DISTINCT change_seq, data FROM change_log
              WHERE entry_type = 'ROWDATA' AND database = 'shopdb'
                AND table_name = 'payment_info' AND op = 'INSERT'))
),
payment_fields AS (
  SELECT change_seq, pos, json_extract_string(obj, '$.id') AS id,
         json_extract_string(obj, '$.order_id') AS order_id,
         json_extract_string(obj, '$.total_amount') AS total_amount
  FROM (SELECT *, CASE WHEN coalesce(try(json_valid(value) AND json_type(value) = 'OBJECT'), false)
                       THEN value END AS obj FROM payment_values)
),
payments AS (
  SELECT id, r.order_id AS order_id, CAST(r.total_amount AS DECIMAL(16,2)) AS total_amount
  FROM (SELECT id, arg_max(payment_fields, (change_seq, pos)) AS r FROM payment_fields
        WHERE id IS NOT NULL AND order_id IS NOT NULL
          AND regexp_full_match(total_amount, '[0-9]+(\\.[0-9]{1,2})?')
          AND TRY_CAST(total_amount AS DECIMAL(16,2)) IS NOT NULL
        GROUP BY id)
)"""

PAYMENT_RECONCILE_SQL = "WITH " + PAYMENTS_SQL + """,
current_orders AS (""" + ORDER_CURRENT_SQL + """),
paid AS (
  SELECT order_id, count(*) AS payments, sum(total_amount) AS paid_amount FROM payments GROUP BY order_id
)
SELECT coalesce(o.id, p.order_id) AS order_id, o.order_status, o.total_amount AS order_amount,
       coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid_amount, 0) AS DECIMAL(26,2)) AS paid_amount,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN p.order_id IS NULL THEN 'no_payment'
            WHEN p.paid_amount = o.total_amount THEN 'equal' ELSE 'differs' END AS finding
FROM current_orders o FULL OUTER JOIN paid p ON o.id = p.order_id"""
