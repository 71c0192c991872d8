"""Grouped summaries of the sales that can run alone or several in one pass.

A :class:`Summary` names its group keys, the measures it needs and the step
that turns those measures into the report.  :func:`run_together` computes
several summaries with one scan and one shuffle of the sales, using GROUPING
SETS: each row is expanded once per summary inside the scan stage and
aggregated map-side at once, so the fact table is read a single time however
many reports are built from it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.money import cents, line_cents

# Measures over enriched sales rows.  Revenue is recomputed in whole cents from
# quantity and price, which is exactly what the enriched revenue column holds.
MEASURES: dict[str, Callable[[], Column]] = {
    "rows": lambda: F.count(F.lit(1)),
    "rev_total": lambda: F.sum(line_cents()),
    "rev_n": lambda: F.count(line_cents()),
    "qty_total": lambda: F.sum("quantity"),
    "qty_n": lambda: F.count("quantity"),
    "price_total": lambda: F.sum(cents("price")),
    "price_n": lambda: F.count(cents("price")),
    "last_day": lambda: F.max("date"),
}


@dataclass(frozen=True)
class Summary:
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    def prepare(self, sales: DataFrame) -> DataFrame:
        if not self.derived:
            return sales
        return sales.withColumns({name: make() for name, make in self.derived.items()})

    def run(self, sales: DataFrame) -> DataFrame:
        grouped = self.prepare(sales).groupBy(*self.keys).agg(*[MEASURES[m]().alias(m) for m in self.measures])
        return self.finish(grouped)


def _ordered_union(parts) -> list[str]:
    seen: list[str] = []
    for part in parts:
        for item in part:
            if item not in seen:
                seen.append(item)
    return seen


def grouped_together(sales: DataFrame, summaries: Mapping[str, Summary]) -> DataFrame:
    """One aggregation holding the groups of every summary, tagged by ``gid``."""
    keys = _ordered_union(s.keys for s in summaries.values())
    measures = _ordered_union(s.measures for s in summaries.values())
    derived = {}
    for s in summaries.values():
        derived.update(s.derived)
    prepared = sales.withColumns({n: make() for n, make in derived.items()}) if derived else sales
    sets = _ordered_union([[tuple(s.keys)] for s in summaries.values()])
    return prepared.groupingSets([list(k) for k in sets], *keys).agg(
        *[MEASURES[m]().alias(m) for m in measures], F.grouping_id().alias("gid")
    )


def split_together(grouped: DataFrame, summaries: Mapping[str, Summary]) -> dict[str, DataFrame]:
    """The report of each summary, read from the output of :func:`grouped_together`."""
    keys = _ordered_union(s.keys for s in summaries.values())
    reports = {}
    for name, s in summaries.items():
        # grouping_id sets bit (n - 1 - i) when key i is not part of the grouping set.
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in s.keys)
        reports[name] = s.finish(grouped.where(F.col("gid") == gid).select(*s.keys, *s.measures))
    return reports
