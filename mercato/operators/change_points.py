"""Days on which a category's daily revenue moves to a new level and stays there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Days of the shortest stretch, and how much a further cut must explain, in times ln(days) of the day-to-day variance.
SHORTEST, PENALTY = 28, 3
#: Totals that differ by less than this share of all variation are equal but for rounding.
ROUNDING = 1e-10


def level_changes(values: np.ndarray) -> list[int]:
    """Where ``values`` are cut: the places with the least squared distance to the level of each stretch, plus penalties.

    The best way to go on from each place is found from the end backwards, so
    of equally good ways the one with fewer cuts and then the earlier ones wins.
    """
    n = len(values)
    if n < 2 * SHORTEST:
        return []
    centred = values - values.mean()
    sums = np.concatenate([[0], np.cumsum(centred)])
    squares = np.concatenate([[0], np.cumsum(centred**2)])
    penalty = PENALTY * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    total, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    total[n] = -penalty  # the last stretch ends without a cut
    for start in range(n - SHORTEST, -1, -1):
        ends = np.arange(start + SHORTEST, n + 1)
        level = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        cost = level + penalty + total[ends]
        good = np.flatnonzero(cost <= cost.min() + ROUNDING * squares[n])
        best = min(good, key=lambda i: (cuts[ends[i]] + (ends[i] < n), ends[i]))
        total[start], following[start] = cost[best], ends[best]
        cuts[start] = cuts[ends[best]] + (ends[best] < n)
    places, at = [], following[0]
    while at < n:
        places.append(int(at))
        at = following[at]
    return places


def revenue_change_points(series: DataFrame) -> DataFrame:
    """Every lasting change of level in each category's ``daily_revenue``: the first day, and the means on both sides.

    ``series`` has one row per category and day.  A level lasts SHORTEST days at
    least.  A category's days fit into one task, however many sales they sum up.
    """

    def changes(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        values = days["daily_revenue"].to_numpy(float)
        cuts = level_changes(values)
        means = [part.mean() for part in np.split(values, cuts)]
        return pd.DataFrame({
            "category": days["category"].iloc[cuts].astype(object), "change_date": days["date"].iloc[cuts],
            "mean_before": means[:-1], "mean_after": means[1:],
        })

    schema = "category string, change_date date, mean_before double, mean_after double"
    return series.select("category", "date", "daily_revenue").groupBy("category").applyInPandas(changes, schema)
