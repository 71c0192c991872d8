"""Each corpus operator against a brute-force version, on small made-up rows with odd cases."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mercato.llm import (
    bpe, components, decontamination, html_text, licences, perplexity, quality_rules, repeats, secrets, sharding, simhash,
)
from mercato.session import EARLY_CLEANUP, discard_scratch

WORDS = "the of and river stone walks under bright market song window letter green house apple storm quiet".split()
ASCII_WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, shard int, spans string, kept int"


def prose(seed: int, n_words: int) -> str:
    chosen = random.Random(seed).choices(WORDS, k=n_words)
    return ".\n".join(" ".join(chosen[i : i + 11]) for i in range(0, n_words, 11)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, a near copy, one long text, blanks, symbols, NULLs and a repeated row."""
    rows = [(i, prose(i, 60 + 7 * i)) for i in range(12)]
    rows += [(20, rows[3][1]), (21, rows[5][1] + " one more word"), (22, prose(22, 9000)), (23, ""), (24, None), (25, " \n\t "),
             (26, "é ß ñ " * 40), (27, "same words here " * 80), (28, prose(28, 90) + rows[7][1][:250]), (None, prose(30, 70))]
    return [*rows, rows[0]]


@pytest.fixture()
def documents(spark, texts):
    # The last three columns have the names of columns that operators make.
    return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), 1, "x", 0) for i, t in texts], DOCUMENT).repartition(3)


def by_id(rows) -> dict:
    return {row["doc_id"]: row for row in rows}


def test_every_operator_takes_an_empty_table(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        sharding.document_shards(none, [1, 1]), quality_rules.judge_documents(none), secrets.find_secrets(none),
        secrets.redact(none), simhash.near_duplicates(none), repeats.remove_repeats(none),
        perplexity.classify_documents(none, labels), decontamination.contaminated(none, items),
        decontamination.contaminated(documents, items), licences.licence_matches(none, licences.known_licences(spark)),
        html_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.collect() == []


def test_shards_are_gapless_and_grow_only_into_the_new_one(documents, texts):
    rows = sharding.document_shards(documents, [1.0] * 3).collect()
    assert len(rows) == len(texts)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)


def test_shards_follow_their_weights(spark):
    counts = Counter(r[0] for r in spark.range(20000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0])).collect())
    assert abs(counts[1] / 20000 - 0.75) < 0.02


def test_quality_figures_match_counting(documents, texts):
    found = by_id(quality_rules.judge_documents(documents).collect())
    for doc_id, text in texts:
        words = ASCII_WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [line for line in (text or "").split("\n") if ASCII_WORD.search(line)]
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert not found[27]["kept"] and not found[24]["kept"]


def test_lines_of_menus_and_notices_are_removed(spark):
    story = prose(1, 200)
    menu = "\n".join(" | ".join(WORDS) for _ in range(40))
    docs = spark.createDataFrame([(1, story), (2, story[:300] + "\n" + menu), (3, story + "\nWe use cookies.")], "doc_id long, text string")
    found = by_id(quality_rules.judge_documents(docs).collect())
    assert found[1]["kept"] and found[1]["clean_text"] == story
    assert not found[2]["kept"]
    assert found[3]["kept"] and "cookies" not in found[3]["clean_text"]


@pytest.mark.parametrize("notice", [
    "Read more about this in our privacy policy.", "Nous utilisons des cookies.", "Tous droits réservés, mentions légales",
    "Wir verwenden Cookies, siehe Datenschutzerklärung.", "Alle Rechte vorbehalten.", "Utilizamos cookies propias y de terceros.",
    "Política de privacidad y aviso legal",
])
def test_notices_go_in_four_languages_but_paragraphs_that_mention_them_stay(spark, notice):
    story, paragraph = prose(1, 100), " ".join(f"{prose(2, 40)} {notice}".split())
    docs = spark.createDataFrame([(1, f"{story}\n{notice}\n{paragraph}")], "doc_id long, text string")
    assert quality_rules.judge_documents(docs).first()["clean_text"] == f"{story}\n{paragraph}"


def test_secrets_match_plain_search(spark):
    # All credentials here are made up for this test.
    texts = [
        'é password = "abcdefghijkl1" and TOKEN:short', "token: secret: abcdefghijklmnop", "AKIA" + "B" * 14 + " AKIA123",
        "x" + "0123456789abcdef" * 2 + "g", "api_key=ABCDEFGHIJKL; apikey : 'abcdefghijkl'", "nothing", None, "",
    ]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (0, texts[0])], "doc_id long, text string")
    plain = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16),
    ]
    for row in secrets.find_secrets(docs).withColumn("spans", secrets.span_list(F.col("spans"))).collect():
        text = texts[row["doc_id"] or 0] or ""
        spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, pattern, group, shortest) in enumerate(plain)
                 for m in re.finditer(pattern, text) if len(m[group]) >= shortest]
        assert row["spans"] == ",".join(s[2] for s in sorted(spans))
    clean = {r["text"] for r in secrets.redact(docs).collect()}
    assert 'é [secret]" and TOKEN:short' in clean and None in clean and "nothing" in clean


def test_many_secrets_in_one_text(spark, monkeypatch):
    monkeypatch.setattr(secrets, "BLOCK", 7)
    # The credentials are made up for this test; the second one of each line lies within the first.
    parts = [f"é line {i}\n" for i in range(3000)]
    text = "".join(f"{part}token={i:032x}" for i, part in enumerate(parts))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "token=abcdefabcdef0123"), (3, "")], "doc_id long, text string")
    clean = sorted(map(tuple, secrets.redact(docs).collect()))
    assert clean == [(1, "".join(f"{part}[secret]" for part in parts))] * 2 + [(2, "[secret]"), (3, "")]


def test_trigram_queries_follow_the_patterns():
    assert secrets.trigram_query("AKIA[A-Z0-9]{14,}") == [[frozenset({"aki", "kia"})]]
    assert secrets.trigram_query("[0-9a-f]{16,}") == []
    assert {frozenset({"tok"}), frozenset({"cat"})} == set(secrets.trigram_query("(tok|cat)x*")[0])


def test_near_duplicates_match_all_pairs(spark, documents, texts):
    def fingerprint(text: str | None) -> int:
        words = ASCII_WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    expected = {i: fingerprint(t) for i, t in texts}
    found = simhash.near_duplicates(documents).collect()
    assert all(row["fingerprint"] % 2**64 == expected[row["doc_id"]] for row in found)
    components = by_id(found)
    assert components[20]["component_id"] == 3 and components[24]["component_id"] == 23


@pytest.mark.parametrize("node_size", [7, 100_000])
def test_trie_join_links_what_all_pairs_link(spark, monkeypatch, node_size):
    monkeypatch.setattr(simhash, "NODE_SIZE", node_size)
    chance = random.Random(5)
    values = [chance.getrandbits(64) for _ in range(150)]
    values += [v ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64)) ^ (1 << chance.randrange(64)) for v in values[:90]]
    values += [values[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    signed = sorted({v - 2**64 if v >> 63 else v for v in values})
    root = {v: v for v in signed}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) % 2**64).bit_count() <= 4 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = dict(map(tuple, components.connected_components(simhash.close_pairs(rows, 4)).collect()))
    assert {v: found.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components.connected_components(edges).collect()} == {(i, 0) for i in range(1, 61)}


@pytest.mark.parametrize("at_once", [2, 2000])
def test_repeats_match_a_set_of_windows(monkeypatch, documents, texts, at_once):
    monkeypatch.setattr(repeats, "CONTEXTS_AT_ONCE", at_once)
    found, seen = by_id(repeats.remove_repeats(documents).collect()), set()
    ordered = sorted({t for t in texts}, key=lambda t: (t[0] is not None, t[0] or 0))
    for doc_id, text in ordered:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        row = found[doc_id]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(data), gone.sum(), runs)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest() and bytes(row["kept"]) == kept


def test_a_repeated_row_keeps_the_first_occurrence_of_a_phrase(spark):
    phrase = prose(1, 40)[:180]
    first, second = f"{prose(2, 30)} {phrase} {prose(3, 30)}", f"{prose(4, 30)} {phrase} {prose(5, 30)}"
    docs = spark.createDataFrame([(1, first), (1, first), (2, second)], "doc_id long, text string")
    found = [(r["doc_id"], r["n_removed"] >= len(phrase)) for r in repeats.remove_repeats(docs).collect() if r["n_removed"]]
    assert found == [(2, True)]


def test_perplexity_separates_symbols_from_prose(spark):
    good = [(i, prose(i, 150), "en") for i in range(200)]
    odd = [(900 + i, " ".join(w + "*#%" for w in prose(i, 90).split()), "en") for i in range(10)]
    docs = spark.createDataFrame([*good, *odd, (990, None, None), (991, prose(991, 80), None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    found = by_id(perplexity.classify_documents(docs, labels).collect())
    assert all(found[i]["kept"] for i in range(200)) and found[991]["kept"]
    assert not any(found[900 + i]["kept"] for i in range(10)) and not found[990]["kept"]


def test_toxic_documents_in_clean_prose_are_dropped(spark):
    # The insults are made up for this test, as are the texts around them.
    text = lambda i: prose(i, 150) + (f" you {['blorkhead', 'snargle'][i // 4 % 2]}" if i % 4 == 0 else "")
    docs = spark.createDataFrame([(i, text(i), "en") for i in range(400)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    found = perplexity.classify_documents(docs, labels).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {i for i in range(400) if i % 4 == 0}


@pytest.mark.parametrize("frequent", [0, 60, 1 << 19])
def test_perplexity_adds_up_the_model_word_by_word(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    texts = {i: prose(i, 20 + i) for i in range(40)} | {50: prose(3, 23), 51: "unknown words " + prose(4, 30), 52: "x"}
    docs = spark.createDataFrame([(i, text, "en") for i, text in texts.items()], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(perplexity.HELD_OUT)) == 0
    gains, rests, unknown = perplexity.train(docs.where(F.col("doc_id") < 40).where(~held_out))
    gain, rest = ({tuple(r)[:-1]: r["value"] for r in table.collect()} for table in (gains, rests))

    def surprise(text: str) -> tuple[float, int]:
        w = [0, *perplexity.word_hashes(text, decontamination.WordHashes()).tolist()]
        places = range(perplexity.ORDER, len(w))
        each = [
            unknown + gain.get((0, 0, w[i]), 0) + rest.get((0, 0, w[i - 1]), 0) + gain.get((0, w[i - 1], w[i]), 0)
            + rest.get((0, w[i - 2], w[i - 1]), 0) + gain.get((w[i - 2], w[i - 1], w[i]), 0) for i in places
        ]
        return -sum(each) / len(each), len(each) - 1

    found = by_id(perplexity.classify_documents(docs, labels).collect())
    medians = []  # each text counts as STEADYING more words of the language's median
    for doc_id, text in texts.items():
        value, n = surprise(text)
        steadied = np.log(found[doc_id]["perplexity"])
        medians.append((steadied * (n + perplexity.STEADYING) - value * n) / perplexity.STEADYING)
    assert np.allclose(medians, medians[0], atol=1e-4)


def test_the_disk_holds_one_slice_of_the_model_at_a_time(spark, monkeypatch):
    stored = []

    def discard(session, path):
        if "/values-" in path:
            folder = path.removeprefix("file:").rsplit("/", 1)[0]
            stored.append((len(glob.glob(f"{folder}/values-*")), session.read.parquet(path).count()))
            assert session.conf.get(EARLY_CLEANUP) == "true"
        discard_scratch(session, path)

    monkeypatch.setattr(perplexity, "discard_scratch", discard)
    monkeypatch.setattr(perplexity, "WORTH_A_SLICE", 1000)
    before = spark.conf.get(EARLY_CLEANUP, None)
    words = random.Random(5)
    texts = [(i, " ".join(f"w{words.randrange(300)}" for _ in range(100)), "en") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    assert perplexity.classify_documents(docs, labels).count() == 60
    folders, rows = zip(*stored, strict=True)
    assert folders == (1,) * perplexity.SLICES and max(rows) < 0.5 * sum(rows)
    assert spark.conf.get(EARLY_CLEANUP, None) == before


def test_ngram_probabilities_sum_to_one(spark):
    rows = spark.createDataFrame([(prose(i, 12),) for i in range(30)], "text string")
    gains, rests, unknown = perplexity.train(rows)
    gain, rest = ({tuple(r)[:-1]: r["value"] for r in table.collect()} for table in (gains, rests))
    words = [w for a, b, w in gain if a == b == perplexity.NONE]
    contexts = {(a, b) for a, b, _ in gain if a != perplexity.NONE}
    for a, b in [*contexts, (words[0], -1), (-1, words[0]), (-1, -1)]:
        log = [
            unknown + gain.get((0, 0, w), 0) + rest.get((0, 0, b), 0) + gain.get((0, b, w), 0) + rest.get((0, a, b), 0)
            + gain.get((a, b, w), 0) for w in [*words, -2]
        ]
        assert np.isclose(np.exp(log).sum(), 1)


def test_reordered_benchmark_passages_are_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    words = item.split()
    docs = spark.createDataFrame([
        (1, f"before {item.upper()}, after"), (2, " ".join([*words[8:], "between", *words[:8]])), (3, " ".join(words[:6])),
        (4, prose(4, 50)), (5, None), (None, item),
    ], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 7): 1.0, (2, 7): 1.0}


def test_seed_filter_takes_seeds_whose_lowest_bits_are_zero(spark):
    seeds = spark.createDataFrame([(0,), (1 << 40,), (7,), (-1,)], "seed long")
    bits = np.unpackbits(decontamination.seed_filter(seeds), bitorder="little")
    assert np.flatnonzero(bits).tolist() == [0, 7, (1 << decontamination.FILTER_BITS) - 1]


def test_page_text_leaves_out_what_stands_around_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'><p>We use cookies.</p></div><article><h1>Title &amp; more</h1><p>First <b>part</b>\n of it."
        "<p>Short.</p><div class='comments'><p>Nice!</p></div></article><aside>Other</aside><footer>&copy; X</footer></body>"
    )
    story = "This is the long text of a page that has no article element, and it is there for the reader to enjoy. " * 3
    bare = f"<div><a href='/a'>One</a> <a href='/b'>Two</a></div><p>Heading</p><p>{story}</p><form>Name <input></form>"
    rows = spark.createDataFrame([(1, "u", page), (2, "u", bare), (3, None, None), (4, "u", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_pages(rows).collect()}
    assert found == {1: "Title & more\n\nFirst part of it.\n\nShort.", 2: f"Heading\n\n{story.strip()}", 3: "", 4: ""}


@pytest.mark.parametrize("element", ["div", "main"])
def test_page_text_holds_a_story_outside_a_teaser_article(element):
    story = [f"This is part {i} of the story, and it is there for the reader to enjoy in the evening. " * 3 for i in range(3)]
    page = (
        f"<body><{element}><h1>Heading</h1>{''.join(f'<p>{part}</p>' for part in story)}</{element}>"
        "<div><article><a href='/b'>Another story</a></article></div></body>"
    )
    assert html_text.main_text(page).startswith("\n\n".join(["Heading", *map(str.strip, story)]))


STORY = "".join(f"<p>This is part {i} of the story, and it is there for the reader to enjoy in the evening.</p>" for i in range(4))


@pytest.mark.parametrize("wrapper", [
    "div class='has-sidebar'", "div class='no-sidebar'", "div class='content-sidebar-wrap'", "div class='share-buttons-enabled'", "form",
])
def test_a_wrapper_of_the_whole_page_keeps_the_article(wrapper):
    page = (
        f"<body><{wrapper}><article><h1>Title</h1>{STORY}<p>- 42 -</p></article><div class='sidebar'>Other pages of ours</div>"
        f"<div class='comments'><article><p>I like that this is there for us to read.</p></article></div></{wrapper.split()[0]}></body>"
    )
    found = html_text.main_text(page)
    assert found.startswith("Title\n\nThis is part 0") and found.endswith("- 42 -")


def test_short_blocks_follow_their_neighbours_within_an_article():
    links = "<ul>" + "".join(f"<li><a href='/{i}'>Tag {i}</a></li>" for i in range(5)) + "</ul>"
    page = f"<body><p>Wednesday</p><article><h1>Title</h1>{STORY}<p>The end.</p>{links}<p>Filed above</p>{links}</article></body>"
    found = html_text.main_text(page).split("\n\n")
    assert found[0] == "Title" and found[-1] == "The end." and len(found) == 6


def test_unclosed_tags_take_little_time():
    import time

    begin = time.process_time()
    found = html_text.main_text("<body>" + "<b>word <i>more</u><div></div>" * 8_000)
    assert found.count("word") == 8_000 and time.process_time() - begin < 3


@pytest.fixture(scope="module")
def definition() -> str:
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_tokens_equal_the_tokenizers_library(documents, texts, definition):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(definition)
    own = bpe.WordTokenizer(definition)
    odd = ["a<|endoftext|>B", "ΑΣ ΟΔΟΣ İ", "\x1ca\x85b　c", "é don't I'LL 123", "abcdefgh" * 900]
    for text in [*odd, *(t or "" for _, t in texts)]:
        expected = library.encode(text, add_special_tokens=False)
        assert own.encode(text) == expected.ids
        assert own.decode(expected.ids) == library.decode(expected.ids, skip_special_tokens=False)
    found = by_id(bpe.encode_documents(documents, definition).collect())
    assert found[5]["ids"] == own.encode(dict(texts)[5]) and found[24]["ids"] == [] and found[24]["decoded"] == ""


def test_licences_are_found_whole_or_by_line(spark):
    notice = "Released under the MIT License."
    docs = spark.createDataFrame([
        (1, f"Copyright (c) 2020 Someone\nreleased under the MIT licence"), (2, f"A story.\n{notice}\n{notice}"),
        (3, f"He said it was {notice}"), (4, None), (5, "..."),
    ], "doc_id long, text string")
    found = {tuple(r) for r in licences.licence_matches(docs, licences.known_licences(spark)).collect()}
    assert found == {(1, "MIT", 1, True), (2, "MIT", 2, False)}


def test_entire_licence_texts_are_found_in_other_layouts(spark):
    def other_layout(text: str, width: int) -> str:
        parts = re.split(r"\n\s*\n", text.strip())
        return "\n\n".join(p if re.search(r"(?i)copyright \W*(c\b|\d|\[)", p) else textwrap.fill(p, width, break_long_words=False) for p in parts)

    texts = list(licences.licence_texts())
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {n for n, _ in texts}
    rows = [(name, f"Copyright (c) 2031 Somebody\nAll rights reserved.\n\n{other_layout(text, width)}".upper())
            for name, text in texts for width in (50, 61, 72, 100)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {(r["doc_id"], r["licence"]) for r in licences.licence_matches(docs, licences.known_licences(spark)).collect() if r["whole_text"]}
    assert found == {(i, name) for i, (name, _) in enumerate(rows)}
