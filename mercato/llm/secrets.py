"""Find secrets through a trigram index, as DataFrame expressions only.

The three-letter strings that any match of a rule must contain are read off its
pattern.  An inverted index of just those strings tells which documents can
match; only they are searched with the rule's pattern.  A rule whose pattern
demands no such string is searched for in every document.
"""

from __future__ import annotations

import itertools
import re._constants as kinds
import re._parser as regex_tree
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``value`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    value: int = 0
    shortest: int = 1


#: Rules in the order in which spans that start together are listed.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2, shortest=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")

#: Most strings that a part of a pattern may stand for before it is read no further.
MOST_STRINGS = 32
KEY = ["doc_id", "text_hash"]
#: Characters of the blocks from which a text is put together again without its secrets.
BLOCK = 1_000


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match of ``pattern`` contains one string of each set."""
    found: list[set[str]] = []

    def read(nodes: Iterable, before: set[str]) -> set[str]:
        """The strings that may end what has been read so far, without a gap; closes a set at each gap."""
        current = before
        for kind, value in nodes:
            choices = strings(kind, value)
            if choices is not None and len(current) * len(choices) <= MOST_STRINGS:
                current = {a + b for a, b in itertools.product(current, choices)}
            else:
                found.append(current)
                if kind is kinds.SUBPATTERN:
                    current = read(value[3], {""})
                else:
                    current = {""}
        return current

    def strings(kind: object, value: object) -> set[str] | None:
        """All that a node can match; None if that is too much to list."""
        if kind is kinds.LITERAL:
            return {chr(value).lower()}
        if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is kinds.BRANCH:
            options = [sequence(branch) for branch in value[1]]
            return None if None in options else set().union(*options)
        if kind is kinds.SUBPATTERN:
            return sequence(value[3])
        if kind is kinds.MAX_REPEAT and value[1] == 1:
            once = sequence(value[2])
            return None if once is None else once | ({""} if value[0] == 0 else set())
        return None

    def sequence(nodes: Iterable) -> set[str] | None:
        whole = {""}
        for kind, value in nodes:
            choices = strings(kind, value)
            if choices is None or len(whole) * len(choices) > MOST_STRINGS:
                return None
            whole = {a + b for a, b in itertools.product(whole, choices)}
        return whole

    found.append(read(regex_tree.parse(pattern), {""}))
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """A Boolean query: of each outer entry, one inner set of trigrams must occur in full in a match.

    Empty if the pattern demands no trigram.
    """
    return [
        [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(choices)]
        for choices in mandatory_strings(pattern)
        if min(map(len, choices)) >= 3
    ]


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text: rows that agree in id and hash have the same secrets."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))


def postings(documents: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index of ``documents`` for the given trigrams: trigram, doc_id, text_hash."""
    # As the only entry of an array, a text is lower-cased once and not for every trigram.
    held = F.transform(
        F.array(F.lower("text")),
        lambda lowered: F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(lowered, trigram)),
    )
    return documents.select(F.explode(F.flatten(held)).alias("trigram"), *KEY)


def candidates(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Documents that can match indexed rules: doc_id, text_hash, kinds array<string>."""
    terms = [
        (rule.kind, part, option, trigram, len(trigrams), len(query))
        for rule in rules
        for query in [trigram_query(rule.pattern)]
        for part, options in enumerate(query)
        for option, trigrams in enumerate(options)
        for trigram in sorted(trigrams)
    ]
    wanted = documents.sparkSession.createDataFrame(
        terms, "kind string, part int, option int, trigram string, n_trigrams int, n_parts int"
    )
    index = postings(documents, sorted({term[3] for term in terms})).distinct()
    return (
        index.join(F.broadcast(wanted), "trigram")  # a few rows for each rule
        .groupBy(*KEY, "kind", "part", "option", "n_trigrams", "n_parts").count()
        .where("count = n_trigrams")
        .groupBy(*KEY, "kind", "n_parts").agg(F.count_distinct("part").alias("parts"))
        .where("parts = n_parts")
        .groupBy(*KEY).agg(F.collect_set("kind").alias("kinds"))
    )


def can_match(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether ``text`` holds the trigrams that a match of any of ``rules`` needs."""
    either = lambda conditions: reduce(Column.__or__, conditions, F.lit(False))

    def holds_any(lowered: Column) -> Column:
        holds = lambda trigrams: reduce(Column.__and__, [F.contains(lowered, F.lit(t)) for t in sorted(trigrams)])
        return either(
            reduce(Column.__and__, [either(map(holds, options)) for options in trigram_query(rule.pattern)]) for rule in rules
        )

    return F.exists(F.array(F.lower(text)), holds_any)


def matches(text: Column, rule: Rule, place: int) -> Column:
    """Matches of ``rule`` in ``text`` in order: place (of the rule), nth, size, the gap before, and whether it counts.

    Sizes and gaps count code points.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.length).alias("value"),
    )
    described = F.transform(found, lambda match, nth: F.struct(
        F.lit(place).alias("place"), nth.alias("nth"), match["size"].alias("size"), match["gap"].alias("gap"),
        (match["value"] >= rule.shortest).alias("counts"),
    ))
    return F.when(text.rlike(rule.pattern), described).otherwise(F.array().cast(MATCHES))


MATCHES = "array<struct<place: int, nth: int, size: int, gap: int, counts: boolean>>"
SPANS = "array<struct<start: int, place: int, end: int, kind: string>>"


def placed(found: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """KEY and spans from rows of KEY and one match each: a match starts after all gaps and matches before it."""
    before = Window.partitionBy(*KEY, "place").orderBy("nth")
    kinds_in_order = F.array(*[F.lit(rule.kind) for rule in rules])
    return (
        found.repartition(*KEY).dropDuplicates([*KEY, "place", "nth"])
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before).cast("int"))
        .where("counts")
        .groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(
            (F.col("end") - F.col("size")).alias("start"), "place", "end", F.get(kinds_in_order, F.col("place")).alias("kind")
        ))).alias("spans"))
    )


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The secrets of every document: doc_id, text_hash, spans.

    ``spans`` lists start, place (of the rule), end and kind, sorted; ends are
    exclusive.  Reads ``doc_id`` and ``text``; other columns are ignored.  A
    NULL or empty text has no secrets.  Repeated rows stay repeated, and a NULL
    doc_id is an id like any other.
    """
    rows = keyed(documents)
    numbered = list(enumerate(rules))
    indexed = [(place, rule) for place, rule in numbered if trigram_query(rule.pattern)]
    scanned = [(place, rule) for place, rule in numbered if not trigram_query(rule.pattern)]
    each = lambda found: F.inline(F.concat(F.array().cast(MATCHES), *found))
    found = rows.select(*KEY, each(matches(F.col("text"), rule, place) for place, rule in scanned))
    if indexed:
        able = candidates(rows, [rule for _, rule in indexed])
        # Texts that no posting can name stay where they are.
        searched = same_key(rows.where(can_match(F.col("text"), [rule for _, rule in indexed])), able, "inner")
        found = found.unionByName(searched.select(*KEY, each(
            F.when(F.array_contains("kinds", rule.kind), matches(F.col("text"), rule, place)).otherwise(F.array().cast(MATCHES))
            for place, rule in indexed
        )))
    return same_key(rows.select(*KEY), placed(found, rules), "left").select(
        *KEY, F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def same_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on KEY, with NULL equal to NULL; keeps the left side's key."""
    other = right.withColumnsRenamed({k: f"__{k}" for k in KEY})
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("text_hash") == F.col("__text_hash"))
    return left.join(other, same, how).drop(*(f"__{k}" for k in KEY))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def stretch(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from start to end of a text that was cut into blocks of BLOCK characters."""
    first = F.floor(start / BLOCK)
    some = F.slice(blocks, (first + 1).cast("int"), (F.floor(end / BLOCK) - first + 1).cast("int"))
    return F.substring(F.array_join(some, ""), (start % BLOCK + 1).cast("int"), end - start)


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; all columns and rows stay.

    Overlapping secrets are replaced as one.  A NULL text stays NULL.
    """
    earlier = Window.partitionBy(*KEY).orderBy("start", "place").rowsBetween(Window.unboundedPreceding, -1)
    spans = find_secrets(documents).where(F.size("spans") > 0).dropDuplicates(KEY).select(*KEY, F.inline("spans"))
    # What stays between the secrets; one that begins within another leaves nothing.
    between = spans.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.when(F.col("start") >= F.col("from"), F.struct("from", F.col("start").alias("to"))))).alias("__kept"),
        F.max("end").alias("__last"),
    )
    own = "__text_hash_of_row"
    rows = documents.withColumn(own, F.xxhash64(F.coalesce("text", F.lit(""))))
    other = between.withColumnsRenamed({k: f"__{k}" for k in KEY})
    rows = rows.join(
        other, F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col(own) == F.col("__text_hash")), "left"
    )
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    rest = F.struct(F.col("__last").alias("from"), F.length("text").alias("to"))
    pieces = F.transform(F.concat("__kept", F.array(rest)), lambda kept: stretch(F.col("__blocks"), kept["from"], kept["to"]))
    # Named twice, the blocks are cut once and not for every piece.
    clean = F.when(F.col("__blocks").isNull(), F.col("text")).otherwise(F.array_join(pieces, mark))
    return rows.withColumn("__blocks", F.when(F.col("__kept").isNotNull(), blocks)).withColumn("text", clean).select(*documents.columns)
