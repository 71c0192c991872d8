"""What customers buy after what."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer sequences than this can't be asked for.
ANY_LENGTH = 2**31 - 1


def purchase_sequences(sales: DataFrame, one_in: int = 50) -> DataFrame:
    """Products that at least one in ``one_in`` customers bought one after the other, each on a later day.

    Other purchases may lie between, and a product may occur again.
    ``confidence`` is the share of the customers who went on with the last
    product among those who bought all the ones before it in that order.

    A product that fewer customers bought can't be in such a sequence, so only
    frequent ones are gathered for each customer: at most their number times the
    days, however much one customer bought.
    """
    bought = (
        sales.where("customer_id is not null and date is not null").select("customer_id", "date", "product_id").distinct()
    )
    enough = (bought.select(F.count_distinct("customer_id")).first()[0] + one_in - 1) // one_in
    frequent = bought.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).where(F.col("n") >= enough)
    histories = (
        bought.join(frequent.select("product_id"), "product_id", "left_semi")
        .groupBy("customer_id", "date").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("date", "products")))["products"].alias("sequence"))
        .select("sequence").persist()
    )
    # A share half a customer below the number needed, so rounding can't miss it.
    share = max(enough - 0.5, 0) / max(histories.count(), 1)
    found = PrefixSpan(minSupport=min(share, 1.0), maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(histories)
    single = found.where(F.forall("sequence", lambda day: F.size(day) == 1)).select(
        F.flatten("sequence").alias("products"), F.col("freq").alias("num_customers")
    )
    before = single.select(F.col("products").alias("before"), F.col("num_customers").alias("num_before"))
    longer = single.where(F.size("products") > 1).withColumn("before", F.slice("products", F.lit(1), F.size("products") - 1))
    return longer.join(before, "before").select(
        F.array_join("products", " > ").alias("sequence"), F.size("products").alias("length"), "num_customers",
        (F.col("num_customers") / F.col("num_before")).alias("confidence"),
    )
