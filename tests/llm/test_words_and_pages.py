"""Term audit, spelling groups and page texts against brute force, on small made-up rows.

All texts and pages, the odd ones (nulls, empty and broken markup) too, are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm.page_text import main_texts
from streamtally.llm.spelling import frequent_words, letter_runs, spelling_groups
from streamtally.llm.term_audit import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, source string, term string, n long"


def _texts() -> list[tuple]:
    rng = np.random.default_rng(3)
    names = ["Alpha", "alphabet", "alphabetical", "alphabeticals", "bœuf", "ÉTÉ", "日本語", "x1y", "it's", "interest", "interests", "intereſt"]
    rows = [(i, " ".join(rng.choice(names, rng.integers(0, 40))), "en" if i % 3 else "fr", f"s{i % 4}") for i in range(60)]
    rows += [(60, None, None, None), (61, "", "en", "silent"), (62, "12 34", "xx", "s1"), (63, "alpha" * 3000, "en", "s1"), (1, rows[1][1], "en", "s1")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash", 1) for r in _texts()], DOCS).repartition(3)


def _audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang, held in docs.items():
        kept = [w for w, n in held.items() if n >= least]
        sources = [s for a, s in counts if a == lang]

        def rates(n: Counter, kept: list[str] = kept) -> dict:
            return {w: 1 + 10**9 * (n[w] + 1) // (sum(n[x] for x in kept) + len(kept)) for w in kept}

        own = {s: rates(counts[lang, s]) for s in sources}
        whole = rates(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((own[s][w] - own[o][w]) ** 2 // own[o][w] for w in kept), o) for o in sources if o != s]
            over = [(-((own[s][w] - whole[w]) ** 2 // whole[w]), w) for w in kept if counts[lang, s][w] and own[s][w] > whole[w]]
            found |= {(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))}
            found |= {(lang, s, "term", w, -v, i + 1) for i, (v, w) in enumerate(sorted(over)[:top])}
    return found


@pytest.mark.parametrize("least,top", [(3, 200), (1, 2), (1000, 5)])
def test_source_divergence_equals_brute_force(docs, least, top):
    got = [tuple(r) for r in source_divergence(docs, least, top).collect()]
    assert len(got) == len(set(got)) and set(got) == _audit(_texts(), least, top)


def _one_edit(a: str, b: str) -> bool:
    cuts = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return b in cuts or a in {b[:i] + b[i + 1 :] for i in range(len(b))}


def test_spelling_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), rng.integers(6, 9))): int(n) for n in rng.integers(5, 2000, 250)}
    words |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "zzzzzz": 7}
    near = {a: [b for b in words if _one_edit(a, b)] for a in words}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-words[b], b), default=None)
        form[a] = best if best and words[best] >= 5 * words[a] else None
    want = set()
    for a in words:
        root = a
        while form[root]:
            root = form[root]
        want.add((a, form[a], root, words[a], len(near[a]), words.get(form[a])))
    got = [tuple(r) for r in spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()]
    assert len(got) == len(words) and set(got) == want


def test_words_are_runs_of_latin_letters(spark, docs):
    want = Counter(w.translate(LOWER) for _, text, *_ in _texts() for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = frequent_words(letter_runs(docs).withColumnRenamed("run", "word"), 6, 5)
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}


ARTICLE = "<h1>A &amp; B</h1><p>One <b>bold</b>\n word.<br>Two&nbsp;&lt;x&gt;<p>Three<ul><li>four<li>five <a href=/>six</a></ul>"
TEXT = "A & B\nOne bold word. Two <x>\nThree\nfour\nfive six"
AROUND = "<header>Site</header><nav><a>Home</a></nav><div class='cookieNotice'>Cookies!</div>{}<aside>More</aside><form>Mail <input></form><footer>&copy;</footer>"
PAGES = {
    "labelled": (f"<html><head><title>T</title><script>var a='</p>'</script></head><body>{AROUND.format('<article>' + ARTICLE + '</article>')}", TEXT),
    "unlabelled": (f"<body><!-- x -->{AROUND.format('<div id=text>' + ARTICLE + '</div>')}</body>", TEXT),
    "comments": (f"<article>{ARTICLE}<section id='comments'><article class='comment'><p>First!</p></article></section></article>", TEXT),
    "sidebar": (f"<body class='has-sidebar'><div class='sidebar'><p>Ads</div><main><article><header>{ARTICLE}</header></article></main>", TEXT),
    "bare": ("just text", "just text"),
    "broken": ("<p>one</b></p></div><p>two<div>three", "one\ntwo\nthree"),
    "empty": ("", ""),
    "null": (None, ""),
}


def test_main_text_of_single_pages(spark):
    rows = [(i, name, f"http://{name}.example/", html) for i, (name, (html, _)) in enumerate(PAGES.items())]
    rows.append((None, "null", None, None))
    got = main_texts(spark.createDataFrame(rows, "page_id int, text string, url string, html string")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.page_id is None or row.text == list(PAGES.values())[row.page_id][1]
        assert row.n_chars == len(row.text)


def test_branches_that_a_site_repeats_are_cut(spark):
    """Unmarked boxes that are the same on all pages go; articles stay, copies and single pages too."""
    page = "<body><div>Read our great offers</div><div><p>{0} starts</p><p>{0} goes on and ends here</p></div><div>Call us</div>"
    rows = [(i, f"http://site.example/{i}", page.format(f"Story {i}")) for i in range(8)]
    rows += [(i, f"http://site.example/{i}", page.format("Story 0")) for i in range(8, 30)]
    rows += [(30, "http://other.example/", page.format("Story 0"))]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    for i in range(30):
        name = f"Story {i if i < 8 else 0}"
        assert got[i] == f"{name} starts\n{name} goes on and ends here"
    assert got[30].startswith("Read our great offers\nStory 0")


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where(F.lit(False))
    assert source_divergence(none).isEmpty()
    assert spelling_groups(frequent_words(letter_runs(none).withColumnRenamed("run", "word"))).isEmpty()
    assert main_texts(spark.createDataFrame([], "page_id int, url string, html string")).isEmpty()
