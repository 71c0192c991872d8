"""Match product names that are outdated or misspelt to the closest name in the catalog."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A name may differ by one edit for so many characters of the longer name.
CHARACTERS_PER_EDIT = 5
#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@F.pandas_udf(StringType())
def compared_form(names: pd.Series) -> pd.Series:
    """Names in lower case and composed characters, with single inner spaces and no outer ones."""
    tidy = lambda name: unicodedata.normalize("NFC", WHITE_SPACE.sub(" ", name).strip(" ").lower())
    return names.map(tidy, na_action="ignore")


def bigrams(names: DataFrame) -> DataFrame:
    """``compared, bigram``: the pairs of neighbouring characters of each name; one that it holds again is another one."""
    length = F.length("compared")
    pairs = F.transform(F.sequence(F.lit(1), length - 1), lambda i: F.substring("compared", i, F.lit(2)))
    again = Window.partitionBy("compared", "text").orderBy("at")
    return (
        names.where(length > 1).select("compared", F.posexplode(pairs).alias("at", "text"))
        .select("compared", F.struct("text", F.row_number().over(again).alias("nth")).alias("bigram"))
    )


def rare_bigrams(names: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``compared, bigram``: enough of the rarest bigrams of each name to share one with every name close to it.

    If the longer of two close names has n characters, they differ by n / 5 edits
    at most.  An edit changes two bigrams, so they have at least (3 n - 5) / 5 in
    common, and share one of the rarest n - (3 n - 1) div 5 of either name.
    """
    length = F.length("compared")
    rarest = Window.partitionBy("compared").orderBy(F.coalesce("n", F.lit(0)), "bigram")
    needed = length - F.floor((3 * length - 1) / 5)
    return bigrams(names).join(frequencies, "bigram", "left").withColumn("place", F.row_number().over(rarest)).where(
        F.col("place") <= needed
    ).select("compared", "bigram")


def close_names(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """``compared, catalog_compared, edits``: every pair of names with few enough edits.

    Both inputs have distinct names in the column ``compared``.  Pairs are found
    through the rare bigrams they share, and only those are measured.
    """
    frequencies = bigrams(catalog).groupBy("bigram").agg(F.count("*").alias("n"))
    listed = rare_bigrams(catalog, frequencies).withColumnRenamed("compared", "catalog_compared")
    longer = F.greatest(F.length("compared"), F.length("catalog_compared"))
    most = F.floor(longer / CHARACTERS_PER_EDIT)
    near: Column = F.abs(F.length("compared") - F.length("catalog_compared")) <= most
    pairs = rare_bigrams(names, frequencies).join(listed, "bigram").where(near)
    return (
        pairs.select("compared", "catalog_compared").distinct()
        .withColumn("edits", F.levenshtein("compared", "catalog_compared"))
        .where(F.col("edits") <= most)
    )


def product_name_matches(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every product name in the sales with the catalog name that takes the fewest edits.

    Names are compared without regard to case, white space and the way accents
    are encoded.  At most a fifth of the longer name may differ.  Of equally
    close catalog names, the identical one is taken, then the lowest.  Names that
    nothing in the catalog is close to have NULL.
    """
    sold = purchases.groupBy("product_name").agg(F.count("*").alias("num_sales")).withColumn(
        "compared", compared_form("product_name")
    )
    stored = products.select("product_name").distinct()
    catalog = stored.withColumn("compared", compared_form("product_name")).groupBy("compared").agg(
        F.min("product_name").alias("lowest")
    )
    same = sold.select("compared").distinct().join(catalog, "compared", "left")
    unknown = same.where("lowest is null").select("compared")
    fewest = (
        close_names(unknown, catalog.select("compared"))
        .join(catalog.select(F.col("compared").alias("catalog_compared"), "lowest"), "catalog_compared")
        .groupBy("compared").agg(F.min(F.struct("edits", "lowest")).alias("best"))
        .select("compared", "best.*")
    )
    matches = same.where("lowest is not null").withColumn("edits", F.lit(0)).unionByName(fewest)
    identical = stored.withColumn("identical", F.col("product_name"))
    return sold.join(matches, "compared", "left").join(identical, "product_name", "left").select(
        "product_name", "num_sales", F.coalesce("identical", "lowest").alias("catalog_name"), "edits"
    )
