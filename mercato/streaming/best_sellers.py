"""Best sellers of a stream in fixed memory, with a bound on the error.

A summary counts at most COUNTERS products.  When it holds more, the largest
count that doesn't fit is taken off every count, and products without units left
are dropped.  Each unit taken off a product is taken off COUNTERS others at the
same time, so no count is ever too low by more than a share 1 / (COUNTERS + 1) of
all units.  Summaries can be added up in any order under the same bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Counts are too low by less than 0.05% of all units.
COUNTERS = 2_000
#: Summaries kept by the stream; each takes those of some tasks.
SUMMARIES = 16


def summarised(units: pd.Series) -> pd.Series:
    """Units by product, cut down to COUNTERS products at most."""
    total = units.groupby(level=0).sum()
    if len(total) <= COUNTERS:
        return total
    left = total - np.partition(total.to_numpy(), -COUNTERS - 1)[-COUNTERS - 1]
    return left[left > 0]


def stream_units(events: DataFrame) -> DataFrame:
    """The stream's summaries, each sent again whenever it changes: summary, counts (product_id, units)."""

    def within_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = summarised(pd.concat([held, batch.set_index("product_id")["units"]]))
        if len(held):
            number = TaskContext.get().partitionId() % SUMMARIES
            yield pd.DataFrame({"summary": number, "product_id": held.index, "units": held.to_numpy()})

    def added(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        products, units = state.get if state.exists else ([], [])
        held = pd.Series(units, index=products, dtype="int64")
        for batch in batches:
            held = summarised(pd.concat([held, batch.set_index("product_id")["units"]]))
        state.update((held.index.tolist(), held.tolist()))
        counts = [{"product_id": product, "units": n} for product, n in held.items()]
        yield pd.DataFrame({"summary": [key[0]], "counts": [counts]})

    sold = events.where("quantity > 0").select("product_id", F.col("quantity").cast("long").alias("units"))
    return sold.mapInPandas(within_task, "summary int, product_id string, units long").groupBy("summary").applyInPandasWithState(
        added, "summary int, counts array<struct<product_id: string, units: long>>",
        "products array<string>, units array<long>", "update", GroupStateTimeout.NoTimeout,
    )


def best_sellers(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most estimated units in the last state of all summaries: rank, product_id, units."""
    units = summaries.select(F.inline("counts")).groupBy("product_id").agg(F.sum("units").alias("units"))
    best = Window.orderBy(F.desc("units"), "product_id")
    return units.orderBy(F.desc("units"), "product_id").limit(k).select(F.row_number().over(best).alias("rank"), "product_id", "units")
