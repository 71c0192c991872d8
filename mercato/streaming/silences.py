"""Products that sold steadily and then stopped, watched on the live sales.

A product's sales are kept in its state, whatever the order they arrive in.  Of
long busy times little is kept: a sale that comes late can fill a pause but
never make one, so a sale matters only within a day before a pause.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mercato.functions.dates import parse_event_time
from mercato.operators.events import EVENT_TS_SQL

HOUR = 3_600_000_000  # microseconds
#: A silence is a pause of more than PAUSE after at least STEADY sales within BEFORE.
PAUSE, BEFORE, STEADY = 12 * HOUR, 24 * HOUR, 10
#: Of a busy time, the first and last sale of each stretch of this length are kept.
STRETCH = 6 * HOUR
FOREVER = np.iinfo(np.int64).max

SALES = "product_id string, time long, event_id long"
REVISION = "product_id string, latest long, silences array<struct<last_sale: long, sales_24h: long, resumed_at: long>>"


def merged(product: np.ndarray, time: np.ndarray, event_id: np.ndarray) -> np.ndarray:
    """The sales that can still count in a silence, each event once, as places in order of product and time.

    The next silence after a sale can start with the last sale before the next
    pause at the earliest.  Sales more than BEFORE ahead of that don't count; the
    first and last of each STRETCH stay to show that there was no pause.
    """
    order = np.lexsort((event_id, time, product))
    product, time, event_id = product[order], time[order], event_id[order]
    new = np.append(True, (np.diff(event_id) != 0) | (np.diff(time) != 0) | (product[1:] != product[:-1]))
    order, product, time = order[new], product[new], time[new]
    other = product[1:] != product[:-1]
    busy = np.cumsum(np.append(False, other | (np.diff(time) > PAUSE)))
    last_sale = time[np.searchsorted(busy, busy, side="right") - 1]
    changed = other | (np.diff(time // STRETCH) != 0)
    return order[(last_sale - time < BEFORE) | np.append(True, changed) | np.append(changed, True)]


def silences(times: np.ndarray) -> list[dict]:
    """Every silence in sorted ``times``, due or not; the last has no end yet."""
    after = np.append(times[1:], FOREVER)
    long = after - times > PAUSE
    start, end = times[long], after[long]
    sales = np.searchsorted(times, start, side="right") - np.searchsorted(times, start - BEFORE, side="right")
    return [
        {"last_sale": t, "sales_24h": n, "resumed_at": None if until == FOREVER else until}
        for t, until, n in zip(start.tolist(), end.tolist(), sales.tolist()) if n >= STEADY
    ]


def stream_silences(events: DataFrame) -> DataFrame:
    """Each product's latest sale and silences so far, sent again whenever it has new sales (update mode)."""

    def thinned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            product = pd.factorize(batch["product_id"])[0]
            yield batch.iloc[merged(product, batch["time"].to_numpy(), batch["event_id"].to_numpy())]

    def revised(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, ids = map(np.array, state.get if state.exists else ([], []))
        for batch in batches:
            times = np.concatenate([times, batch["time"]]).astype(np.int64)
            ids = np.concatenate([ids, batch["event_id"]]).astype(np.int64)
            kept = merged(np.zeros(len(times)), times, ids)
            times, ids = times[kept], ids[kept]
        state.update((times.tolist(), ids.tolist()))
        yield pd.DataFrame({"product_id": [key[0]], "latest": [int(times[-1])], "silences": [silences(times)]})

    timed = events.select("product_id", F.unix_micros(parse_event_time("event_time")).alias("time"), "event_id").where(
        "time is not null"
    )
    return timed.mapInPandas(thinned, SALES).groupBy("product_id").applyInPandasWithState(
        revised, REVISION, "times array<long>, event_ids array<long>", "update", GroupStateTimeout.NoTimeout
    )


def due_alerts(revisions: DataFrame) -> DataFrame:
    """The silences whose alert is due, from every product's last revision.

    A silence is due PAUSE after its last sale, by the clock of all products'
    sales; so a product needs no further sale of its own.  A late sale within a
    silence withdraws its alert.
    """
    now = revisions.select(F.max("latest")).scalar()
    alert = F.col("last_sale") + PAUSE
    return revisions.select("product_id", F.inline("silences")).where(alert <= now).select(
        "product_id", F.timestamp_micros("last_sale").alias("last_sale"), F.timestamp_micros(alert).alias("alert_at"),
        "sales_24h", F.timestamp_micros("resumed_at").alias("resumed_at"),
    )


SILENT_PRODUCTS_SQL = f"""WITH e AS (
    SELECT product_id, ts FROM (SELECT DISTINCT ON (event_id) product_id, {EVENT_TS_SQL} AS ts FROM sale_events) WHERE ts IS NOT NULL),
s AS (SELECT product_id, ts AS last_sale, count(*) OVER w AS sales_24h FROM e
      WINDOW w AS (PARTITION BY product_id ORDER BY ts RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)),
n AS (SELECT *, lead(last_sale) OVER (PARTITION BY product_id ORDER BY last_sale) AS resumed_at
      FROM (SELECT product_id, last_sale, max(sales_24h) AS sales_24h FROM s GROUP BY ALL))
SELECT product_id, last_sale, last_sale + INTERVAL 12 HOURS AS alert_at, sales_24h, resumed_at FROM n
WHERE sales_24h >= 10 AND (resumed_at IS NULL OR resumed_at > last_sale + INTERVAL 12 HOURS)
  AND last_sale + INTERVAL 12 HOURS <= (SELECT max(ts) FROM e)"""
