"""Row numbers for tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brevity.session import stage


def numbered(frame: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Write a table once and add ``row``, gapless from 0, in the given order if there is one.

    Every task numbers its own rows; a small table with one row per task shifts them.
    """
    if order:
        frame = frame.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the task in its upper bits and the place within the task in the lower 33.
    placed = stage(frame.withColumn("_at", F.monotonically_increasing_id()), name)
    task = F.shiftright("_at", 33)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    shifts = shifts.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    return (
        placed.withColumn("_task", task)
        .join(F.broadcast(shifts), "_task")
        .withColumn("row", F.col("_shift") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_task", "_shift", "_at")
    )
