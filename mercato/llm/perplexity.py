"""Quality by perplexity under a Kneser-Ney model of trusted text, and by words that mark toxic text.

The model counts word n-grams of trusted documents.  Its log-probabilities are
kept as one value for each n-gram, such that the values of all n-grams in a text
add up to the text's log-probability.  So each document's n-grams are joined with
the model once, and neither side has to fit into one machine.  This is done for one
slice of all n-grams after the other, so that the disk holds the values and joined
rows of one slice only.  A table of fixed size with the most frequent n-grams goes
to all tasks, which leaves the rare ones for the join.  Some labelled documents are held out of the model: they show where
to draw the limits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from mercato.llm.batches import in_small_batches
from mercato.llm.decontamination import BASE, WordHashes, seed_filter
from mercato.session import discard_scratch, early_cleanup, reliable_checkpoint, scratch_path

ORDER = 3
#: Hashes of an n-gram's words; shorter ones begin with NONE.
WORDS = [f"w{i}" for i in range(1, ORDER + 1)]
NONE, START, END = 0, 1, 2
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Slices of the n-grams at most, by the last word but one.  Each reads the texts again, and more of them take less disk.
SLICES = 4
#: Counted n-grams for which another slice is worth its time.
WORTH_A_SLICE = 1_000_000
#: Words whose n-grams are counted at a time.
WORDS_AT_ONCE = 200_000
#: N-grams, the most frequent ones, whose values are sent to all tasks: a few MB whatever the size of the model.
FREQUENT = 1 << 19
#: Bits of the filter for unknown n-grams: 8 MB whatever the size of the model.  A full one only costs traffic.
FILTER_BITS = 26

#: One in so many labelled documents is held out of the model.
HELD_OUT = 5
#: A language has limits of its own if so many of its held-out documents are of the unwanted kind.
ENOUGH_UNWANTED = 10
#: A document counts as so many more words of its language's usual perplexity, which steadies short texts.
STEADYING = 10
#: Without unwanted examples: the quantile of trusted documents, and how far beyond it a document may lie, in times
#: its distance from the median.
QUANTILE, BEYOND = 0.98, 3.0
#: That distance starts from so many assumed documents of a wide spread, so few trusted ones don't set a tight limit.
ASSUMED_DOCUMENTS, ASSUMED_SPREAD = 20, 0.25
#: Parts in which the documents of one language are compared with its limits.
LANGUAGE_PARTS = 256


def word_hashes(text: str, hashes: WordHashes) -> np.ndarray:
    """The hashes of a text's words and marks in order, between START and END."""
    words = TOKEN.findall(text.lower())
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)).view(np.int64)
    return np.concatenate([np.full(ORDER - 1, START), found, [END]])


def ngrams(words: np.ndarray, order: int) -> np.ndarray:
    """The n-grams of ``order`` words, one column each, with NONE in the first rows if they are short."""
    first = 1 if order == 1 else 0
    size = len(words) - first - order + 1
    rows = [words[first + i : first + i + size] for i in range(order)]
    return np.stack([np.full(size, NONE)] * (ORDER - order) + rows)


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each column of ``grams``."""
    key = np.zeros(grams.shape[1], np.uint64)
    for words in grams:
        key = (key ^ (key >> np.uint64(29))) * BASE + words.view(np.uint64)
    key = (key ^ (key >> np.uint64(32))) * BASE
    return (key ^ (key >> np.uint64(29))).view(np.int64)


@F.pandas_udf(LongType())
def gram_of(*words: pd.Series) -> pd.Series:
    return pd.Series(gram_hashes(np.stack([w.to_numpy(np.int64) for w in words])))


def ngram_counts(texts: DataFrame) -> DataFrame:
    """How often each n-gram of ORDER words occurs in the column ``text``: WORDS, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            grams = np.concatenate([ngrams(word_hashes(text, hashes), ORDER) for text in batch["text"]], axis=1)
            _, first, n = np.unique(gram_hashes(grams), return_index=True, return_counts=True)
            yield pd.DataFrame({**dict(zip(WORDS, grams[:, first], strict=True)), "n": n})

    schema = ", ".join(f"{w} long" for w in WORDS) + ", n long"
    return texts.select("text").mapInPandas(count, schema).groupBy(*WORDS).agg(F.sum("n").alias("n"))


def document_ngrams(documents: DataFrame, part: int, slices: int, frequent: pd.DataFrame, known: np.ndarray) -> DataFrame:
    """What each text (copy, text) takes from one slice of the model, in two kinds of rows: copy, gram, n, value, toxicity, n_words.

    One row for each text sums up its n-grams in ``frequent`` (gram, value,
    toxicity; sorted by gram) and has no n; its gram is the text's own hash.  The
    others are the text's remaining n-grams and their numbers, but for those that
    the bits of ``known`` rule out.  A text that comes again in a batch is left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (*(frequent[c].to_numpy() for c in ("gram", "value", "toxicity")), known)
    )

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            held: list[tuple[int, np.ndarray]] = []
            size = 0
            batch = batch.drop_duplicates("copy")
            for copy, text in zip(batch["copy"], batch["text"], strict=True):
                held.append((copy, word_hashes(text, hashes)))
                size += len(held[-1][1])
                if size >= WORDS_AT_ONCE:
                    yield from frames(held)
                    held, size = [], 0
            if held:
                yield from frames(held)

    def frames(held: list[tuple[int, np.ndarray]]) -> Iterator[pd.DataFrame]:
        common, values, toxicities, bits = shared.value
        copies = np.array([copy for copy, _ in held], np.int64)
        value, toxicity = np.zeros(len(held)), np.zeros(len(held))
        rare = []
        for order in range(1, ORDER + 1):
            each = [ngrams(words, order) for _, words in held]
            number = np.repeat(np.arange(len(held)), [grams.shape[1] for grams in each])
            grams = np.concatenate(each, axis=1)
            own = grams[-2] % slices == part
            number, grams = number[own], gram_hashes(grams[:, own])
            low = grams & ((1 << FILTER_BITS) - 1)
            maybe = (bits[low >> 3] >> (low & 7).astype(np.uint8)) & 1 == 1
            grams, number = grams[maybe], number[maybe]
            if len(common):
                place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                found = common[place] == grams
                value += np.bincount(number[found], values[place[found]], len(held))
                np.maximum.at(toxicity, number[found], toxicities[place[found]])
                grams, number = grams[~found], number[~found]
            rare.append((number, grams))
        number, grams = map(np.concatenate, zip(*rare))
        order = np.lexsort((grams, number))
        number, grams = number[order], grams[order]
        first = np.flatnonzero((np.diff(number, prepend=-1) != 0) | (np.diff(grams, prepend=0) != 0))
        yield pd.DataFrame({
            "copy": copies[number[first]], "gram": grams[first], "n": np.diff(first, append=len(grams)).astype(np.int32),
            "value": None, "toxicity": None, "n_words": None,
        })
        n_words = np.array([len(words) - ORDER for _, words in held], np.int32)
        yield pd.DataFrame({
            "copy": copies, "gram": copies, "n": None, "value": value, "toxicity": toxicity, "n_words": n_words,
        })

    return documents.select("copy", "text").mapInPandas(
        rows, "copy long, gram long, n int, value double, toxicity double, n_words int"
    )


def ngram_levels(trusted: DataFrame, folder: str) -> list[DataFrame]:
    """How often the n-grams of each order occur in ``trusted``, lower orders by different words before; in ``folder``."""
    levels: list[DataFrame] = []
    for order in range(ORDER, 0, -1):
        counts = (
            levels[0].groupBy(*WORDS[-order:]).agg(F.count("*").alias("n")) if levels
            else ngram_counts(trusted.where("text is not null"))
        )
        counts.write.option("compression", "zstd").parquet(f"{folder}/{order}")
        levels.insert(0, trusted.sparkSession.read.schema(counts.schema).parquet(f"{folder}/{order}"))
    return levels


def frequent_ngrams(levels: list[DataFrame]) -> DataFrame:
    """The hashes of the most frequent n-grams of all orders, FREQUENT at most: gram."""
    step = F.floor(8 * F.log2("n")).alias("step")  # a few hundred values at most
    whole = [level.select(*[F.col(w) if w in level.columns else F.lit(NONE).cast("long").alias(w) for w in WORDS], step) for level in levels]
    grams = reduce(DataFrame.unionByName, whole)
    sizes = grams.groupBy("step").count().orderBy(F.desc("step")).collect()
    within = [row["step"] for row, upto in zip(sizes, np.cumsum([row["count"] for row in sizes]), strict=True) if upto <= FREQUENT]
    return grams.where(F.col("step") >= (within[-1] if within else float("inf"))).select(gram_of(*WORDS).alias("gram"))


def train(trusted: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """The model of ``trusted`` (column ``text``), see model()."""
    return model(ngram_levels(trusted, scratch_path(trusted.sparkSession, "ngrams")))


def model(levels: list[DataFrame]) -> tuple[DataFrame, DataFrame, float]:
    """Interpolated modified Kneser-Ney model of n-gram counts: gains, rests and a number.

    A word's log-probability after others is that number, the log-probability of
    an unknown word, plus the gains of the n-grams that end with the word and the
    rests of those that end just before it.  Both tables have WORDS and value.
    Lower orders use the number of different words seen before instead of counts.
    Each order takes one discount for n-grams seen once, twice, and more often.
    """
    whole = lambda rows, value: rows.select(
        *[F.col(w) if w in rows.columns else F.lit(NONE).cast("long").alias(w) for w in WORDS], value.alias("value")
    )
    gains, rests, lower, unknown = [], [], None, 0.0
    for order, seen in enumerate(levels, 1):
        words = WORDS[-order:]
        n1, n2, n3, n4 = (n or 1 for n in seen.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
        y = n1 / (n1 + 2 * n2)
        d1, d2, d3 = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [1, 2, 3]).tolist()
        taken = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        sums = F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("spare")
        if order == 1:
            total, spare, size = seen.agg(*sums, F.count("*")).first()
            if not size:
                return whole(seen, F.lit(0.0)), whole(seen, F.lit(0.0)), 0.0
            rest = F.lit(spare / (size + 1))
            unknown = float(np.log(spare / (size + 1)))
            known = seen.withColumn("total", F.lit(total)).withColumn("rest", rest)
        else:
            before = seen.groupBy(*words[:-1]).agg(*sums)
            known = seen.join(before, words[:-1]).join(lower, words[1:]).withColumn("rest", F.col("spare") * F.col("p"))
            moved = before.select(*[F.col(w).alias(to) for w, to in zip(words[:-1], words[1:], strict=True)], "spare")
            rests.append(whole(moved, F.log("spare")))
        p = (F.col("n") - taken) / F.col("total") + F.col("rest")
        gains.append(whole(known, F.log(p / F.col("rest"))))
        lower = known.select(*words, p.alias("p"))
    return reduce(DataFrame.unionByName, gains), reduce(DataFrame.unionByName, rests), unknown


def toxic_words(examples: DataFrame) -> DataFrame:
    """Words that are more frequent in toxic documents than in trusted ones: WORDS, toxicity (log of the ratio).

    ``examples`` has the columns copy, text, toxic and trusted.
    """
    n_toxic, n_trusted = examples.agg(F.count_if("toxic"), F.count_if("trusted")).first()

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(word_hashes(text, hashes)[ORDER - 1 : -1]) for text in batch["text"]]
            yield pd.DataFrame({WORDS[-1]: np.concatenate(found), "toxic": np.repeat(batch["toxic"], [*map(len, found)])})

    share = lambda n, of: (n + 0.5) / (of + 1)
    return (
        examples.where("toxic or trusted").select("text", "toxic").mapInPandas(words, f"{WORDS[-1]} long, toxic boolean")
        .groupBy(WORDS[-1]).agg(
            F.log(share(F.count_if("toxic"), n_toxic) / share(F.count_if(~F.col("toxic")), n_trusted)).alias("toxicity")
        )
        .where("toxicity > 0")
        .select(*[F.lit(NONE).cast("long").alias(w) for w in WORDS[:-1]], WORDS[-1], "toxicity")
    )


def text_sums(texts: DataFrame, examples: DataFrame, folder: str) -> tuple[DataFrame, float]:
    """What the model of ``examples`` says of each text, and the log-probability of an unknown word.

    The table has the columns copy, value (sum over the text's n-grams), toxicity
    (of its most toxic word) and n_words.  It is kept in ``folder``.
    """
    spark = texts.sparkSession
    levels = ngram_levels(examples.where("trusted"), f"{folder}/counts")
    gains, rests, unknown = model(levels)
    frequent_ngrams(levels).write.parquet(f"{folder}/frequent")
    most_frequent = spark.read.schema("gram long").parquet(f"{folder}/frequent")
    gram = gram_of(*WORDS).alias("gram")
    entries = gains.unionByName(rests).select(*WORDS, F.col("value").cast("float"), F.lit(None).cast("float").alias("toxicity")).unionByName(
        toxic_words(examples).select(*WORDS, F.lit(0).cast("float").alias("value"), F.col("toxicity").cast("float"))
    )
    slices = min(SLICES, 1 + levels[-1].count() // WORTH_A_SLICE)
    for part in range(slices):
        path = f"{folder}/values-{part}"
        entries.where(F.pmod(WORDS[-2], F.lit(slices)) == part).select(gram, "value", "toxicity").write.parquet(path)
        values = spark.read.schema("gram long, value float, toxicity float").parquet(path)
        frequent = (
            values.join(most_frequent, "gram").groupBy("gram")
            .agg(F.sum("value").cast("float").alias("value"), F.coalesce(F.max("toxicity"), F.lit(0)).alias("toxicity"))
            .toPandas().sort_values("gram")
        )
        found = document_ngrams(texts, part, slices, frequent, seed_filter(values.select(F.col("gram").alias("seed")), FILTER_BITS))
        found.join(
            values.select("gram", F.col("value").alias("each"), F.col("toxicity").alias("marks")), "gram", "left"
        ).groupBy("copy").agg(
            # a text that came in several batches was added up
            (F.sum(F.coalesce("value", F.col("n") * F.col("each"))) / F.count("n_words")).alias("value"),
            F.max(F.greatest("toxicity", "marks")).alias("toxicity"), F.max("n_words").alias("n_words"),
        ).write.parquet(f"{folder}/sums/part={part}")
        discard_scratch(spark, path)
    discard_scratch(spark, f"{folder}/counts")
    sums = spark.read.schema("copy long, value double, toxicity double, n_words int").parquet(f"{folder}/sums")
    return sums.groupBy("copy").agg(*[f(c).alias(c) for f, c in ((F.sum, "value"), (F.max, "toxicity"), (F.max, "n_words"))]), unknown


def best_limits(held_out: DataFrame, score: str, unwanted: str) -> DataFrame:
    """The limit of ``score`` that misjudges the fewest held-out documents, by language: __lang, limit.

    It lies halfway between the documents on either side.  Languages with few
    unwanted documents have none.
    """
    upto = Window.partitionBy("__lang").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        held_out.where(F.col("trusted") | F.col(unwanted))
        .groupBy("__lang", F.round(score, 2).alias("at"))  # a few thousand values at most
        .agg(F.count_if("trusted").alias("good"), F.count_if(unwanted).alias("bad"))
        .withColumn("errors", F.sum("bad").over(upto) - F.sum("good").over(upto))
        .withColumn("next", F.lead("at").over(Window.partitionBy("__lang").orderBy("at")))
        .groupBy("__lang")
        .agg(F.min_by((F.col("at") + F.coalesce("next", "at")) / 2, "errors").alias("limit"), F.sum("bad").alias("n_bad"))
        .where(F.col("n_bad") >= ENOUGH_UNWANTED).drop("n_bad")
    )


def classify_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity and verdict of every document: doc_id, lang, perplexity, limit, kept.

    ``labels`` (doc_id, quality, toxic) names the trusted documents, quality 1
    and not toxic, and the unwanted ones.  A document is kept if neither its
    perplexity nor its most toxic word is beyond the limit of its language.
    Languages with few labelled documents take the limits of all languages
    together.  Reads ``doc_id``, ``text`` and ``lang``; other columns are
    ignored.  A NULL text or one without a word or mark can't be judged and is
    not kept.  Without any trusted document all others are kept.  Repeated rows
    stay repeated.
    """
    toxic = F.coalesce("toxic", F.lit(0)) != 0
    verdicts = labels.groupBy("doc_id").agg(
        F.bool_and((F.col("quality") == 1) & ~toxic).alias("trusted"), F.bool_or(toxic).alias("toxic"),
        F.bool_or(F.col("quality") == 0).alias("poor"),
    ).withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0).na.fill(False)
    own = in_small_batches(documents).select("doc_id", "text", "lang", F.xxhash64("text").alias("copy"))
    texts = own.where("text is not null")
    examples = texts.join(verdicts.where("not held_out"), "doc_id")

    with early_cleanup(documents.sparkSession):
        folder = scratch_path(documents.sparkSession, "perplexity")
        sums, unknown = text_sums(texts, examples, folder)
        rows = own.groupBy("doc_id", "lang", "copy").agg(F.count("*").alias("rows"), F.bool_or(F.col("text").rlike(r"\S")).alias("judged"))
        scored = reliable_checkpoint(rows.join(sums, "copy", "left").select(
            "doc_id", "lang", "rows", F.coalesce("judged", F.lit(False)).alias("judged"), "n_words",
            F.coalesce("lang", F.lit("")).alias("__lang"), F.coalesce("toxicity", F.lit(0.0)).alias("toxicity"),
            (-F.col("value") / (F.col("n_words") + 1) - unknown).alias("surprise"),
        ))
        discard_scratch(documents.sparkSession, folder)

    held_out = scored.where("judged and surprise is not null").join(verdicts.where("held_out"), "doc_id")
    return judged(scored, held_out)


def judged(scored: DataFrame, held_out: DataFrame) -> DataFrame:
    """The verdict on ``scored`` documents by limits from those held out."""
    quantiles = F.percentile_approx("surprise", [0.5, QUANTILE], 10_000).alias("quantiles")
    trusted = held_out.where("trusted")
    together = held_out.withColumn("__lang", F.lit(""))
    scalar = lambda limits: (limits.first() or {"limit": None})["limit"]
    any_surprise, any_toxicity = scalar(best_limits(together, "surprise", "poor")), scalar(best_limits(together, "toxicity", "toxic"))
    (anywhere,) = trusted.agg(quantiles).first()
    median_anywhere = anywhere[0] if anywhere else None

    # Most documents may share one language, so each language's documents are dealt into parts.
    part = F.pmod(F.xxhash64("doc_id", "surprise"), F.lit(LANGUAGE_PARTS))
    limits = (
        trusted.groupBy("__lang").agg(quantiles, F.count("*").alias("n_trusted"))
        .join(best_limits(held_out, "surprise", "poor").withColumnRenamed("limit", "own_surprise"), "__lang", "full")
        .join(best_limits(held_out, "toxicity", "toxic").withColumnRenamed("limit", "own_toxicity"), "__lang", "full")
        .withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(LANGUAGE_PARTS - 1))))
    )
    n_trusted = F.coalesce("n_trusted", F.lit(0))
    median = F.coalesce(F.col("quantiles")[0], F.lit(median_anywhere).cast("double"))
    own_spread = F.coalesce(F.col("quantiles")[1], median) - median
    spread = (n_trusted * own_spread + ASSUMED_DOCUMENTS * ASSUMED_SPREAD) / (n_trusted + ASSUMED_DOCUMENTS)
    limit: Column = F.coalesce("own_surprise", F.lit(any_surprise).cast("double"), median + spread * (1 + BEYOND))
    most_toxic = F.coalesce("own_toxicity", F.lit(any_toxicity).cast("double"), F.lit(float("inf")))
    steadied = (F.col("surprise") * F.col("n_words") + STEADYING * median) / (F.col("n_words") + STEADYING)
    return (
        scored.withColumn("__part", part).join(limits, ["__lang", "__part"], "left")
        .select(
            "doc_id",
            "lang",
            F.when(F.col("judged"), F.exp(steadied)).alias("perplexity"),
            F.exp(limit).alias("limit"),
            (F.col("judged") & F.coalesce(steadied <= limit, F.lit(True)) & (F.col("toxicity") <= most_toxic)).alias("kept"),
            F.explode(F.sequence(F.lit(1), "rows")).alias("__row"),
        )
        .drop("__row")
    )
