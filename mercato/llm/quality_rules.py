"""Line-first quality rules, as DataFrame expressions only.

Every line is judged on its own - punctuation, navigation and boilerplate - and
failing lines are removed.  A document that loses too much of its text that
way is rejected, as is one that is very short or mostly repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of notices that stand around an article rather than in it: English, French, German, Spanish.
BOILERPLATE = (
    r"(?i)\b(?:(?:accept (?:all )?cookies|we use cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|all rights reserved|enable javascript|javascript is (?:disabled|required)|sign up for our newsletter"
    r"|click here to|read more|share this (?:article|page|post)|follow us on|lorem ipsum)\b"
    r"|nous utilisons des cookies|accepter (?:tous )?les cookies|politique de confidentialité|mentions légales"
    r"|tous droits réservés|conditions (?:générales )?d['’]utilisation|activer javascript|lire la suite"
    r"|abonnez-vous à notre|partager cet article|suivez-nous sur"
    r"|wir verwenden cookies|cookies akzeptieren|datenschutzerklärung|nutzungsbedingungen|alle rechte vorbehalten"
    r"|javascript aktivieren|jetzt weiterlesen|newsletter abonnieren|artikel teilen|folgen sie uns auf"
    r"|(?:utilizamos|aceptar(?: todas las)?) cookies|política de (?:privacidad|cookies)|términos (?:de uso|y condiciones)"
    r"|todos los derechos reservados|habilitar javascript|leer más|suscríbete a nuestr|compartir este artículo|síguenos en)"
)
#: Words of a line up to which such a phrase makes it a notice; a longer paragraph only mentions it.
NOTICE_WORDS = 25
#: What separates the entries of a menu that was flattened into a line.
NAVIGATION = r"[|»›·•→]"

FEWEST_WORDS = 50
#: Percent of the words that may lie in repeated three-word windows.
MOST_REPEATED = 50
#: Share of the text that may be lost with failing lines.
MOST_LOST = 0.5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of ``text``: what ASCII white space separates."""
    return F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")


def count_duplicate_lines(lines: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(
        F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda filled: F.size(filled) - F.size(F.array_distinct(filled)),
    )


def count_repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    Windows are compared by a 64-bit hash.  They are sorted by it, so equal ones
    are neighbours and the cost stays n log n for texts of any length.
    """

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = bind(placed, lambda s: F.filter(s, lambda w, i: F.coalesce(
            (w["h"] == F.get(s, i + 1)["h"]) | F.coalesce(w["h"] == F.get(s, i - 1)["h"], F.lit(False)),
            (w["h"] == F.get(s, i - 1)["h"]), F.lit(False),
        )))
        covered = F.flatten(F.transform(twice, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
        return F.size(F.array_distinct(covered))

    def hashed(w: Column) -> Column:
        return F.slice(
            F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))),
            F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)),
        )

    return bind(bind(words, hashed), lambda windows: F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), repeated(windows)
    ).otherwise(0))


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose.

    It fails if at least one word in three carries a symbol, a doubled mark or
    a menu separator; if it is short and has a phrase of a notice; or if it is a fragment of
    one or two words without a sentence's end.
    """
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    marks = F.regexp_count(line, F.lit(rf"{SYMBOLS}+|[!?]{{2,}}|{NAVIGATION}"))
    fragment = (n_words < 3) & ~line.rlike(r"[.!?:;…\"”»)]\s*$")
    return ~((marks * 3 >= n_words) & (marks > 0) | fragment | (n_words <= NOTICE_WORDS) & line.rlike(BOILERPLATE))


def judge_documents(documents: DataFrame) -> DataFrame:
    """Figures and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, lost_share (share of the text in failing lines), clean_text
    (the lines that pass) and kept.  Reads ``doc_id`` and ``text``; other
    columns are ignored.  A NULL or empty text has no words and is not kept.
    Repeated rows stay repeated.
    """
    text = F.coalesce("text", F.lit(""))
    figures = (
        documents.select("doc_id", text.alias("text"), words_of(text).alias("words"), F.split(text, "\n").alias("lines"))
        .select(
            "doc_id",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            count_duplicate_lines(F.col("lines")).cast("long").alias("n_dup_lines"),
            count_repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.array_join(F.filter("lines", line_passes), "\n").alias("clean_text"),
        )
    )
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    )
    lost = 1 - F.length("clean_text") / F.greatest(F.length("text"), F.lit(1))
    return figures.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), lost.alias("lost_share"), "clean_text",
        (~base_failed & (lost <= MOST_LOST)).alias("kept"),
    )
