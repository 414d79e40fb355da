"""Looking back in an ordered history of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_before(events: DataFrame, keys: Sequence[str], order: str, state: Column, name: str,
                     span: int = 1_000_000) -> DataFrame:
    """Add ``name``: the last non-null ``state`` among earlier events of the same keys.

    ``order`` is an integer column, unique per key. The history is cut into
    blocks of ``span`` numbers, and what a block starts with comes from a small
    table of the blocks' last states. So a key with very many events is spread
    over several tasks. Keys must not be null.
    """
    block = ["__block", *keys]
    x = events.withColumns({"__state": state, "__block": F.floor(F.col(order) / span)})
    within = Window.partitionBy(*block).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (x.groupBy(*block).agg(F.max_by("__state", F.when(F.col("__state").isNotNull(), F.col(order))).alias("__end"))
              .select(*block, F.last("__end", ignorenulls=True).over(earlier_blocks).alias("__start")))
    return (x.withColumn("__inside", F.last("__state", ignorenulls=True).over(within)).join(starts, block, "left")
            .select(*events.columns, F.coalesce("__inside", "__start").alias(name)))
