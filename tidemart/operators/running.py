"""Running totals over rows in order, for keys that can hold much of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running(
    rows: DataFrame,
    key: list[str],
    slot: str,
    order: list[Column],
    sums: dict[str, Column],
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add each key's running sums and maxima up to and including every row.

    ``slot`` is a column that never falls in the given order, such as the hour
    of the row. Rows are only sorted within their key and slot; what the slots
    before hold comes from one total per slot. So a key with a long history is
    spread over as many tasks as it has slots. A maximum is null until the
    first value; rows with a null key see only their own slot.
    """
    steps = {name: (F.sum, value) for name, value in sums.items()}
    steps |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    earlier = Window.partitionBy(*key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*key, slot).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)

    totals = rows.groupBy(*key, slot).agg(
        *[step(value).alias(f"before_{name}") for name, (step, value) in steps.items()])
    before = totals.select(*key, slot, *[
        step(f"before_{name}").over(earlier).alias(f"before_{name}")
        for name, (step, _) in steps.items()])
    running = rows.withColumns({name: step(value).over(within) for name, (step, value) in steps.items()})
    return running.join(before, [*key, slot], "left").withColumns({
        name: F.coalesce(F.col(f"before_{name}"), F.lit(0)) + F.col(name) if name in sums
        else F.greatest(f"before_{name}", name)
        for name in steps
    }).drop(*[f"before_{name}" for name in steps])
