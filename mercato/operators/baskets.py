"""Products bought by the same customers, association rules between them, and recommendations.

A basket is the set of distinct products one customer ever bought.  Counting
pairs means pairing products inside each basket, which is quadratic in the
basket size, and one reseller account buys nearly the whole catalog.  Three
steps keep that work small and spread out:

1. Products bought by fewer than ``min_customers`` customers cannot be in a
   qualifying pair, so they are dropped before pairing.  The others are numbered
   in the order of their ids, and pairs are pairs of numbers.
2. A basket larger than ``chunk_size`` products is dealt out in parts: each pairs
   up to ``chunk_size`` products with all later ones of the basket.
3. Each task adds up the pairs of its baskets as arrays, and only sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import reliable_checkpoint, stored

DEFAULT_MIN_CUSTOMERS = 3
DEFAULT_CHUNK_SIZE = 512
#: Pairs that a task makes at a time, and different pairs whose counts it holds before it passes them on.
PAIRS_AT_ONCE, PAIRS_HELD = 1 << 23, 1 << 24
#: Rules looked up for one group of customers, about.
LOOKUPS_AT_ONCE = 1 << 27


def baskets(purchases: DataFrame) -> DataFrame:
    """Distinct ``customer_id, product_id`` pairs with both ids non-NULL."""
    return (
        purchases.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )


def item_customers(basket_rows: DataFrame) -> DataFrame:
    """``product_id, num_customers``: customers whose basket holds each product."""
    return basket_rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("num_customers"))


def _numbered_items(basket_rows: DataFrame, min_customers: int) -> DataFrame:
    """``product_id, num_customers, number``: the frequent products, numbered from 0 in the order of their ids."""
    frequent = item_customers(basket_rows).where(F.col("num_customers") >= min_customers)
    number = F.row_number().over(Window.orderBy("product_id")) - 1
    return stored(frequent.withColumn("number", number), "basket-items")


def _numbered_baskets(basket_rows: DataFrame, items: DataFrame) -> DataFrame:
    """``customer_id, items``: the numbers of each customer's frequent products in ascending order."""
    return (
        basket_rows.join(items.select("product_id", "number"), "product_id")
        .groupBy("customer_id").agg(F.sort_array(F.collect_list("number")).alias("items"))
    )


def _pair_codes(items: np.ndarray, lengths: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    """Each of a list's first ``chunk_size`` items with all later ones, as ``first << 32 | second``."""
    ends = np.cumsum(lengths)
    at = np.arange(len(items))
    later = np.repeat(ends, lengths) - at - 1
    later[at - np.repeat(ends - lengths, lengths) >= chunk_size] = 0
    made = np.cumsum(later)
    low = 0
    while low < len(items):
        before = made[low] - later[low]
        high = max(low + 1, int(np.searchsorted(made, before + PAIRS_AT_ONCE, "right")))
        counts = later[low:high]
        second = np.arange(counts.sum()) + np.repeat(at[low:high] + 1 - (made[low:high] - counts - before), counts)
        yield np.repeat(items[low:high] << 32, counts) | items[second]
        low = high


def _added_up(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[starts], np.add.reduceat(counts[order], starts)


def _pair_counter(chunk_size: int):
    """Function for mapInArrow from lists of items to ``pair, n``; a pair may come more than once."""
    def rows(codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield from pa.table({"pair": codes, "n": counts}).to_batches(max_chunksize=1 << 18)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def with_waiting() -> tuple[np.ndarray, np.ndarray]:
            new, times = np.unique(np.concatenate(waiting), return_counts=True)
            return _added_up(np.concatenate((codes, new)), np.concatenate((counts, times)))

        codes = counts = np.zeros(0, np.int64)
        waiting, size = [], 0
        for batch in batches:
            lists = batch.column("items")
            items = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            for made in _pair_codes(items, lists.value_lengths().to_numpy(zero_copy_only=False), chunk_size):
                waiting.append(made)
                size += len(made)
                if size >= PAIRS_AT_ONCE:
                    codes, counts = with_waiting()
                    waiting, size = [], 0
                    if len(codes) > PAIRS_HELD:
                        yield from rows(codes, counts)
                        codes = counts = np.zeros(0, np.int64)
        yield from rows(*(with_waiting() if size else (codes, counts)))

    return count


def _numbered_pairs(numbered: DataFrame, min_customers: int, chunk_size: int) -> DataFrame:
    """``a < b, num_customers`` for the numbers of products that at least ``min_customers`` baskets hold together."""
    parts = numbered.where(F.size("items") > 1).select(
        "customer_id", "items", F.explode(F.sequence(F.lit(0), F.size("items") - 2, F.lit(chunk_size))).alias("start")
    )
    # Every task may pass on each pair once, so there are no more tasks than keep all cores busy.
    width = 2 * numbered.sparkSession.sparkContext.defaultParallelism
    lists = parts.select("customer_id", "start", F.slice("items", F.col("start") + 1, F.size("items")).alias("items"))
    return (
        lists.repartition(width, "customer_id", "start").select("items")
        .mapInArrow(_pair_counter(chunk_size), "pair bigint, n bigint")
        .groupBy("pair").agg(F.sum("n").alias("num_customers"))
        .where(F.col("num_customers") >= min_customers)
        .select(
            F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"),
            "num_customers",
        )
    )


def _pairs(basket_rows: DataFrame, min_customers: int, chunk_size: int) -> DataFrame:
    items = _numbered_items(basket_rows, min_customers)
    pairs = _numbered_pairs(_numbered_baskets(basket_rows, items), min_customers, chunk_size)
    named = lambda number, name: items.select(F.col("number").alias(number), F.col("product_id").alias(name))
    return pairs.join(named("a", "product_a"), "a").join(named("b", "product_b"), "b").select(
        "product_a", "product_b", "num_customers"
    )


def copurchase_pairs(
    purchases: DataFrame, min_customers: int = DEFAULT_MIN_CUSTOMERS, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """``product_a < product_b, num_customers`` for pairs held by at least ``min_customers`` baskets."""
    return _pairs(reliable_checkpoint(baskets(purchases)), min_customers, chunk_size)


def basket_rules(
    purchases: DataFrame, min_customers: int = DEFAULT_MIN_CUSTOMERS, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Support, confidence and lift of both directions of every qualifying pair.

    The baskets feed the pairs, the per-item counts and the basket total, so
    they are checkpointed once rather than derived from the sales three times.
    """
    return _rules(reliable_checkpoint(baskets(purchases)), min_customers, chunk_size)


def _rules(rows: DataFrame, min_customers: int, chunk_size: int) -> DataFrame:
    pairs = _pairs(rows, min_customers, chunk_size)
    items = item_customers(rows)
    n_baskets = rows.select(F.count_distinct("customer_id")).scalar()
    both = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "num_customers"),
                F.struct(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "num_customers"),
            )
        )
    )
    ante = items.select(F.col("product_id").alias("antecedent"), F.col("num_customers").alias("n_ante"))
    cons = items.select(F.col("product_id").alias("consequent"), F.col("num_customers").alias("n_cons"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("num_customers") / F.col("n_ante")
    return rules.select(
        "antecedent",
        "consequent",
        "num_customers",
        (F.col("num_customers") / n_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_cons") / n_baskets)).alias("lift"),
    )


def _recommender(k: int):
    """Function for a cogroup of baskets and the best rules of each product: the ``k`` best products outside each basket."""
    def recommend(baskets: pa.Table, rules: pa.Table) -> pa.Table:
        found = {"customer_id": [], "rank": [], "number": [], "score": []}
        if baskets.num_rows and rules.num_rows:
            best = rules.column("consequents").combine_chunks()
            lengths = best.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            consequents = best.flatten().to_numpy(zero_copy_only=False)
            confidences = -rules.column("minus").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            antecedents = rules.column("antecedent").to_numpy()
            lists = baskets.column("items").combine_chunks()
            items = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            size = int(max(items.max(), consequents.max(), antecedents.max())) + 1
            starts, known = np.zeros(size, np.int64), np.zeros(size, np.int64)
            starts[antecedents], known[antecedents] = np.cumsum(lengths) - lengths, lengths
            scores, begin = np.zeros(size), 0
            for customer, end in zip(baskets.column("customer_id").to_pylist(), ends.tolist()):
                basket, begin = items[begin:end], end
                needed = np.minimum(known[basket], k + len(basket))
                places = np.arange(needed.sum()) + np.repeat(starts[basket] - np.cumsum(needed) + needed, needed)
                products = consequents[places]
                np.maximum.at(scores, products, confidences[places])
                scores[basket] = 0
                seen = np.unique(products) if len(products) < size else np.arange(size)
                reached = scores[seen]
                if len(seen) > 8 * k:
                    enough = reached >= np.partition(reached, -k)[-k]
                    seen, reached = seen[enough], reached[enough]
                first = np.argsort(-reached, kind="stable")[:k]  # equal scores stay in the order of their products
                first = first[reached[first] > 0]
                found["customer_id"] += [customer] * len(first)
                found["rank"] += range(1, len(first) + 1)
                found["number"] += seen[first].tolist()
                found["score"] += reached[first].tolist()
                scores[products] = 0
        return pa.table(found, pa.schema([
            ("customer_id", pa.string()), ("rank", pa.int32()), ("number", pa.int32()), ("score", pa.float64())
        ]))

    return lambda _, baskets, rules: recommend(baskets, rules)


def product_recommendations(
    purchases: DataFrame, k: int = 5, min_customers: int = DEFAULT_MIN_CUSTOMERS, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """The ``k`` products that each customer is most likely to buy next: customer_id, rank, product_id, score.

    ``score`` is the highest confidence of a rule from a product in the basket
    to one outside it.  Of an antecedent's rules, best first, a basket of n
    products needs the first ``k + n`` only: at least k of them lead outside the
    basket, and every later rule ranks behind those.  Customers with baskets of
    similar size are therefore grouped, and each group gets as many rules as it needs.
    """
    rows = reliable_checkpoint(baskets(purchases))
    items = _numbered_items(rows, min_customers)
    numbered = stored(_numbered_baskets(rows, items), "numbered-baskets")
    pairs = _numbered_pairs(numbered, min_customers, chunk_size)
    both = pairs.select("num_customers", F.inline(F.array(
        F.struct(F.col("a").alias("antecedent"), F.col("b").alias("consequent")),
        F.struct(F.col("b").alias("antecedent"), F.col("a").alias("consequent")),
    )))
    sizes = items.select(F.col("number").alias("antecedent"), F.col("num_customers").alias("n_ante"))
    rule = F.struct((-F.col("num_customers") / F.col("n_ante")).alias("minus"), "consequent")
    best = both.join(sizes, "antecedent").groupBy("antecedent").agg(F.sort_array(F.collect_list(rule)).alias("best"))
    rules = stored(
        best.select("antecedent", F.col("best.consequent").alias("consequents"), F.col("best.minus").alias("minus")), "best-rules"
    )

    # Baskets that need fewer than 2 ** level rules of each product; a level has groups in proportion to its work.
    leveled = numbered.withColumn("level", F.floor(F.log2(F.size("items") + k)).cast("int") + 1)
    work = leveled.groupBy("level").agg(F.sum(F.size("items")).alias("n")).select(
        "level", F.ceil(F.col("n") * (F.pow(F.lit(2), "level") + 256) / LOOKUPS_AT_ONCE).cast("int").alias("groups")
    )
    levels = stored(work, "basket-levels")
    width = 4 * rows.sparkSession.sparkContext.defaultParallelism
    asked = leveled.join(F.broadcast(levels), "level").select(
        "level", F.pmod(F.xxhash64("customer_id"), "groups").cast("int").alias("part"), "customer_id", "items"
    )
    first = lambda column: F.slice(column, F.lit(1), F.pow(F.lit(2), "level").cast("int")).alias(column)
    offered = rules.crossJoin(F.broadcast(levels)).select(
        "level", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), "antecedent",
        first("consequents"), first("minus"),
    )
    keys = ["level", "part"]
    found = asked.repartition(width, *keys).groupBy(*keys).cogroup(offered.repartition(width, *keys).groupBy(*keys)).applyInArrow(
        _recommender(k), "customer_id string, rank int, number int, score double"
    )
    return found.join(items.select("number", "product_id"), "number").select("customer_id", "rank", "product_id", "score")


_BASKETS_SQL = """b AS (SELECT DISTINCT customer_id, product_id FROM purchases
       WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS num_customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
      GROUP BY ALL HAVING count(*) >= 3)"""
COPURCHASE_PAIRS_SQL = f"WITH {_BASKETS_SQL} SELECT * FROM p"
BASKET_RULES_SQL = f"""WITH {_BASKETS_SQL},
i AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
n AS (SELECT count(DISTINCT customer_id) AS n FROM b),
r AS (SELECT product_a AS antecedent, product_b AS consequent, num_customers FROM p
      UNION ALL SELECT product_b, product_a, num_customers FROM p)
SELECT r.antecedent, r.consequent, r.num_customers,
       r.num_customers / n.n AS support,
       r.num_customers / ia.n AS confidence,
       (r.num_customers / ia.n) / (ic.n / n.n) AS lift
FROM r JOIN i ia ON ia.product_id = r.antecedent JOIN i ic ON ic.product_id = r.consequent, n"""
PRODUCT_RECOMMENDATIONS_SQL = f"""WITH {_BASKETS_SQL},
i AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
r AS (SELECT product_a AS antecedent, product_b AS consequent, num_customers FROM p
      UNION ALL SELECT product_b, product_a, num_customers FROM p),
s AS (SELECT b.customer_id, r.consequent AS product_id, max(r.num_customers / i.n) AS score
      FROM b JOIN r ON r.antecedent = b.product_id JOIN i ON i.product_id = b.product_id GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM s ANTI JOIN b USING (customer_id, product_id) QUALIFY rank <= 5"""
