"""The best documents for each of many queries, by the Best Position Algorithm.

A document's score is the sum of its impacts for the query's terms.  Documents
are dealt into blocks, and each block has a list per term, highest impact first.
The lists of a query are read in parallel.  Every document met is looked up in
all of them at once, which marks its places there as seen.  A list's best
position is the end of its unbroken run of seen places, often far beyond the
place read last.  No unseen document can score more than the impacts at the best
positions together, so reading ends when that is below the k-th best score.  The
best of each block are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.session import discard_scratch, reliable_checkpoint, scratch_path

#: Queries answered in one pass over the documents; only their terms are counted and sent to the tasks.
QUERIES_AT_ONCE = 1_000
#: Entries of the impact lists of one block.
BLOCK_ENTRIES = 2_000_000
#: Places read in each list at first; the number doubles with every step.
FIRST_STEP = 32

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: How much a document's length counts, in percent.
LENGTH_SHARE = 75


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


class Numbers(dict):
    """Numbers of known terms; -1 for all others."""

    def __missing__(self, term: bytes) -> int:
        return -1


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents with a term: doc_id, n_terms, and which terms of ``vocabulary`` they hold how often."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbers(shared.value)
        for batch in batches:
            ids, lengths, held, often = [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms(text.as_py())
                if not found:
                    continue
                known = Counter(map(numbers.__getitem__, found))
                known.pop(-1, None)
                ids.append(doc_id.as_py())
                lengths.append(len(found))
                held.append(list(known))
                often.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                 pa.array(often, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "counts"]
            )

    return documents.where("text is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<int>"
    )


class ImpactLists:
    """The documents of one block by term, highest impact first, and the terms of each document."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, n_terms: int, n_documents: int) -> None:
        """Entries come in the order of their documents."""
        order = np.lexsort((-impact, term))
        self.document, self.impact = document[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.place = np.empty(len(order), np.int64)  # of each document's entries in the lists
        self.place[order] = np.arange(len(order))
        self.term = term
        self.first = np.searchsorted(document, np.arange(n_documents + 1))

    def looked_up(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of ``documents``, and which of these each belongs to."""
        sizes = self.first[documents + 1] - self.first[documents]
        owner = np.repeat(np.arange(len(documents)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.first[documents][owner] + within, owner

    def best(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``k`` best for a query, given as terms and their numbers."""
        wanted = np.array([t for t in query if self.starts[t] < self.starts[t + 1]], np.int64)
        weight = np.zeros(len(self.starts), np.int64)
        weight[list(query)] = list(query.values())
        ends, position = self.starts[wanted + 1], self.starts[wanted]
        best = position.copy()  # the first unseen place of each list
        seen, met = np.zeros(len(self.impact), bool), np.zeros(len(self.first), bool)
        found, scores, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], FIRST_STEP
        while (best < ends).any():
            until = np.minimum(position + step, ends)
            read = np.unique(np.concatenate([self.document[a:b] for a, b in zip(position, until)]))
            new = read[~met[read]]
            met[new] = True
            entries, owner = self.looked_up(new)
            counted = weight[self.term[entries]] > 0
            entries, owner = entries[counted], owner[counted]
            places = self.place[entries]
            seen[places] = True
            score = np.zeros(len(new), np.int64)
            np.add.at(score, owner, self.impact[places] * weight[self.term[entries]])
            found.append(new)
            scores.append(score)
            position, step = until, 2 * step
            for i, (at, end) in enumerate(zip(best, ends)):
                ahead = seen[at:end]
                best[i] = end if ahead.all() else at + int(ahead.argmin())
            # The impact at the best position, or none if the whole list was seen.
            bound = (weight[wanted] * np.where(best < ends, self.impact[np.maximum(best - 1, self.starts[wanted])], 0)).sum()
            reached = np.concatenate(scores)
            if len(reached) >= k and np.partition(reached, -k)[-k] > bound:
                break
        found, scores = np.concatenate(found), np.concatenate(scores)
        if len(scores) > k:  # all that tie with the k-th stay
            kept = scores >= np.partition(scores, -k)[-k]
            found, scores = found[kept], scores[kept]
        return found[scores > 0], scores[scores > 0]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of term counts, put together to blocks of about BLOCK_ENTRIES entries."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch["terms"].flatten())
        if entries >= BLOCK_ENTRIES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def best_of_blocks(counts: DataFrame, queries: dict[int, dict[int, int]], n_terms: int, k: int) -> DataFrame:
    """The best documents of each block for each query: item_id, doc_id, score."""
    n_documents, all_terms = counts.agg(F.count("*"), F.sum("n_terms")).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # n_terms rows at most
    weights = np.zeros(n_terms, np.int64)
    for term, n in holding.items():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
    shared = counts.sparkSession.sparkContext.broadcast((queries, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        for block in blocks(batches):
            if not len(block):
                continue
            doc_ids, lengths = block["doc_id"].chunk(0), block["n_terms"].to_numpy()
            sizes = np.diff(block["terms"].chunk(0).offsets.to_numpy())
            term = block["terms"].chunk(0).flatten().to_numpy()
            often = block["counts"].chunk(0).flatten().to_numpy().astype(np.int64)
            document = np.repeat(np.arange(len(block)), sizes)
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * n_documents // all_terms
            impact = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * length[document]))
            lists = ImpactLists(term, document, impact, n_terms, len(block))
            for item_id, query in queries.items():
                found, scores = lists.best(query, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id] * len(found), pa.int64()), doc_ids.take(pa.array(found)), pa.array(scores)],
                    ["item_id", "doc_id", "score"],
                )

    return counts.mapInArrow(rank, "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    A term's weight falls with the number of documents that hold it.  Its impact
    on a document grows with its occurrences there, ever more slowly, and falls
    with the document's length.  Terms that an item repeats count repeatedly.
    Equal scores are ranked by ascending doc_id.

    Reads ``doc_id`` and ``text`` of ``documents``, ``item_id`` and ``text`` of
    ``items``; other columns are ignored.  A NULL text has no terms, and
    documents without terms count nowhere.  Rows that share a doc_id are ranked
    as documents of their own.  Items that share an id are one query with the
    terms of all their different texts; those with a NULL id are left out.
    """
    spark = documents.sparkSession
    texts = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long")).agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")
    )
    parts = max(1, math.ceil(texts.count() / QUERIES_AT_ONCE))
    results = []
    for part in range(parts):
        some = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        wanted = {row["item_id"]: Counter(terms(row["text"])) for row in some}
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
        queries = {item: {vocabulary[term]: n for term, n in query.items()} for item, query in wanted.items()}
        path = scratch_path(spark, "term-counts")
        term_counts(documents, vocabulary).write.parquet(path)
        results.append(reliable_checkpoint(best_of_blocks(spark.read.parquet(path), queries, len(vocabulary), k)))
        discard_scratch(spark, path)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (
        reduce(DataFrame.unionByName, results).withColumn("rank", rank).where(F.col("rank") <= k)
        .select("item_id", "rank", "doc_id", "score")
    )
