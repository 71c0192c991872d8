"""Find licence texts and notices by the digest of their canonical wording.

A text is reduced to its canonical form - lower case, no copyright lines, no
punctuation, one spelling for equivalent words - and looked up by digest among
known licences.  Only entire texts match: a whole document, or a whole line.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from mercato.llm.batches import in_small_batches

#: Spellings that licence comparison treats as equal, and the one kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "whilst": "while",
    "favour": "favor",
    "authorised": "authorized",
    "recognised": "recognized",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "https": "http",
}

#: Short licence texts and the notices by which works refer to them: (licence, text).  LICENCE_TEXTS has the long texts.
KNOWN_LICENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        'copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
        "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR "
        "BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER "
        "RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
        "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
]

#: Folder of this package with entire licence texts, each named by its licence.
LICENCE_TEXTS = "licence_texts"
#: Titles that copies of a licence text may begin with.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
}
#: The line after which some licences tell how to apply them; copies often end there.
LAST_TERM = "END OF TERMS AND CONDITIONS"

#: Lines that name who holds the copyright, unlike lines of a licence that happen to begin with that word.
COPYRIGHT_LINE = re.compile(
    r"^[^\w\n]*(?:copyright\b(?![^\w\n(©<\[{]*(?:$|(?:also|and|are|disclaimer|doctrines|holders?|if|interests?|laws?|licen[cs]es?|line"
    r"|notices?|of|on|or|owners?|ownership|patent|permission|resulting|statement|the (?:software|library|program)|treaty)\b))"
    r"|\(c\)(?=.*\b\d{4}\b)|©|all rights reserved\W*$).*$",
    re.MULTILINE,
)
PUNCTUATION = re.compile(r"[^\w\n]+")
SPELLING = re.compile(rf"\b(?:{'|'.join(EQUIVALENT_SPELLINGS)})\b")


def canonical_texts(text: str) -> list[str]:
    """The canonical form of the whole ``text``, then that of each of its lines."""
    plain = PUNCTUATION.sub(" ", COPYRIGHT_LINE.sub("", text.lower().replace("_", " ")))
    units = (" ".join(unit.split()) for unit in (plain, *plain.split("\n")))
    return [SPELLING.sub(lambda found: EQUIVALENT_SPELLINGS[found[0]], unit) for unit in units]


@F.pandas_udf(ArrayType(BinaryType()))
def canonical_digests(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The digest of each of :func:`canonical_texts`; NULL for those without a word."""
    for texts in batches:
        yield pd.Series(
            [[hashlib.sha256(t.encode("utf-8", "replace")).digest() if t else None for t in canonical_texts(text)] for text in texts],
            dtype=object,
        )


def licence_texts() -> Iterator[tuple[str, str]]:
    """Entire licence texts in the forms in which copies usually give them: (licence, text)."""
    for file in sorted(resources.files("mercato.llm").joinpath(LICENCE_TEXTS).iterdir(), key=lambda file: file.name):
        licence, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        forms = [text]
        if LAST_TERM in text:
            forms.append(text[: text.index(LAST_TERM) + len(LAST_TERM)])
        if licence.startswith("BSD"):  # its conditions are numbered or bulleted
            licence = licence.removesuffix("-UC")
            forms.append(re.sub(r"^\d\.", "*", text, flags=re.MULTILINE))
        for form in forms:
            yield licence, form
            yield from ((licence, f"{title}\n{form}") for title in TITLES.get(licence, ()))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts as a table (licence, text)."""
    # Literals rather than a local list, so Spark knows how small the table is and sends it to the documents.
    rows = [F.struct(F.lit(licence).alias("licence"), F.lit(text).alias("text")) for licence, text in [*KNOWN_LICENCES, *licence_texts()]]
    return spark.range(1).select(F.inline(F.array(*rows)))


def licence_matches(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """Documents that hold a known licence text, one row per document and licence.

    Returns doc_id, licence, n_lines (lines that are that licence's text) and
    whole_text (the entire document is).  Reads ``doc_id`` and ``text`` of
    ``documents`` and ``licence`` and ``text`` of ``licences``; other columns
    are ignored.  NULL and empty texts match nothing, also where a text is
    empty once copyright lines are gone.  Repeated rows with the same doc_id
    are counted together.
    """
    known = (
        licences.where("text is not null")
        .select("licence", canonical_digests("text")[0].alias("digest"))
        .where("digest is not null")
        .distinct()
    )
    found = (
        in_small_batches(documents)
        .where("text is not null")
        .select("doc_id", canonical_digests("text").alias("digests"))
        # The outer form, as for the plain one Spark adds a filter that computes the digests once more.
        .select("doc_id", F.posexplode_outer("digests").alias("place", "digest"))
        .join(known, "digest")
    )
    whole = F.col("place") == 0
    return found.groupBy("doc_id", "licence").agg(
        F.count_if(~whole).alias("n_lines"), F.bool_or(whole).alias("whole_text")
    )
