"""tidemart: real-time shop analytics on Spark DataFrames and Structured Streaming.

The package turns two raw inputs of an online shop -- client app logs as a
collector lands them, and the change log of the shop database -- into the
tables and figures a shop dashboard shows: daily active devices, order amounts
by day and hour, coupon-abuse alerts, and sale detail joined to buyers.

Layout:
    functions/  column expressions (JSON, text checks, UTC time helpers)
    sources/    readers for the input tables, batch and streaming
    sinks/      table writers, including an idempotent keyed upsert
    operators/  DataFrame -> DataFrame operators; the same code serves batch
                and streaming input wherever Spark allows
    plans/      queries over a folder of input tables, one function per query
    streaming/  restartable Structured Streaming jobs
"""

from tidemart.session import build_session, work_root

__all__ = ["build_session", "work_root"]
