"""Corpus operators against brute force and exact round trips, on small made-up rows.

The odd rows (nulls, empty and repeated texts, very long ones) are made up for
the tests.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtally.llm import decontaminate, fingerprints, jaccard_join, language, packing, paragraphs, sharding, substrings, token_store, warc
from streamtally.llm.bwt import merged_repeats
from streamtally.llm.perfect_hash import PerfectHash
from streamtally.llm.tokens import Encoder, read_vocabulary
from streamtally.storage import Staging

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string"


def words(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    near = base.replace(base.split()[150], "other", 1)
    rows = [base, near, base, words(2, 80) + "\n" + words(3, 60), None, "", "  \n", "é", words(4, 40) + " " + " ".join(base.split()[20:90])]
    rows += [words(5, 20_000), words(6, 90) + "\n" + words(3, 60), "It's  <|endoftext|>\n\n 12,5!"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None, "clash") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode(vocabulary: str, text: str | None, end: int) -> list[int]:
    return [*Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_store_returns_the_tokens_of_each_document(spark, docs, texts, vocabulary):
    folder = Staging(spark, "test").path("store")
    manifest = token_store.write_store(docs, folder, vocabulary, 1)
    found = {r.key: r for r in token_store.scan_store(manifest, folder).collect()}
    start = 0
    for key, text in texts.items():
        ids = encode(vocabulary, text, 1)
        assert (found[key].start, found[key].n_tokens, found[key].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    shards = [token_store.Shard(folder, r.name, r.width) for r in manifest.collect()]
    assert [s.get(3).tolist() for s in shards if s.get(3) is not None] == [encode(vocabulary, texts[3], 1)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_strings_of_special_tokens_are_encoded_as_in_a_plain_call(name):
    """Made-up texts with such strings at every kind of edge; the last two only make one together."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["a  <|endoftext|>  b", "<|endoftext|>", "word<|endoftext|>1<|endoftext|><|startoftext|>x", "<|endof text|> <|ENDOFTEXT|>", None, "é <|endo", "ftext|> z"]
    ids, starts = Encoder(vocabulary, 7).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:], strict=False)] == [encode(vocabulary, t, 7) for t in texts]


def test_perfect_hash_is_minimal_and_rejects_other_keys():
    keys = np.arange(-5000, 5000) * 7
    table = PerfectHash.build(keys)
    assert sorted(table.find(keys)) == list(range(len(keys)))
    assert (table.find(keys + 1) >= 0).mean() < 0.01


def test_fingerprints_follow_the_edited_texts(docs, texts):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for key, following in zip(order, [*order[1:], order[0]], strict=True):
        text, after = texts[key] or "", texts[following] or ""
        half = len(text) // 2
        assert found[key].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert found[0].fingerprint == found[2].fingerprint
    assert found[1].near_next > 0.8 and found[9].near_next < 0.1 and 0.2 < found[9].near_edited <= 0.6


def test_shards_are_contiguous_and_balanced(docs, texts):
    found = sorted(sharding.balanced_shards(docs, 3).collect())
    sizes = [len((t or "").encode()) + 1 for t in texts.values()]
    assert [r["size"] for r in found] == sizes
    middle = np.cumsum(sizes) - np.array(sizes) / 2
    assert [r.shard for r in found] == (middle * 3 // sum(sizes)).astype(int).tolist()
    assert all([r.slot for r in found if r.shard == s] == list(range(sum(r.shard == s for r in found))) for s in range(3))


def test_packing_holds_every_piece_once(docs, texts, vocabulary):
    found = packing.pack_documents(docs, vocabulary, 64).collect()
    ids = {k: encode(vocabulary, t, 2) for k, t in texts.items()}
    assert sum(r.length for r in found) == sum(map(len, ids.values()))
    assert all(r.ids_crc32 == crc(ids[r.doc_id][r.start : r.start + r.length]) for r in found)
    by_sequence: dict = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert by_sequence.get(r.sequence_id, 0) == r.offset
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64 and len(by_sequence) <= sum(by_sequence.values()) / 64 + 3


@pytest.mark.parametrize("copies", [1, 1000])
def test_packing_tries_other_completions(copies):
    counts = {612: 1, 561: 2, 306: 1, 255: 1, 204: 3, 153: 1}
    plan = packing.plan_fillings({x: n * copies for x, n in counts.items()}, 1024)
    assert sum(times for _, times in plan) == 3 * copies
    assert all(sum(items) <= 1024 for items, _ in plan)
    assert {x: sum(items.count(x) * times for items, times in plan) for x in counts} == {x: n * copies for x, n in counts.items()}


def test_similar_documents_match_brute_force(docs, texts):
    def shingles(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {t or "": shingles(t) for t in texts.values()}
    links = dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    found = {r.doc_id: r for r in jaccard_join.similar_documents(docs).collect()}
    assert {k: r.links for k, r in found.items()} == {k: links[t or ""] for k, t in texts.items()}
    assert [found[k].class_id for k in (0, 1, 2, 3, 4, 5)] == [0, 0, 0, 3, 4, 4]


def test_merged_transforms_group_equal_strings():
    blocks = [np.frombuffer(b, np.uint8) for b in (b"abracadabra", b"cadabrabra", b"x")]
    seen: dict = {}
    for block, marks in zip(blocks, merged_repeats(blocks, 3), strict=True):
        for i, mark in enumerate(marks.tolist()):
            assert seen.setdefault(bytes(np.resize(np.roll(block, -i), 3)), mark) == mark
    assert len(set(seen.values())) == len(seen)


def test_repeats_match_brute_force(docs, texts):
    holders: dict = {}
    raw = {k: (t or "").encode() for k, t in texts.items()}
    for key, b in raw.items():
        for i in range(len(b) - 49):
            holders.setdefault(b[i : i + 50], key)
    for r in substrings.remove_repeats(docs).collect():
        b = raw[r.doc_id]
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 49):
            if holders[b[i : i + 50]] < r.doc_id:
                gone[i : i + 50] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(b), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_short_texts_alone_have_no_repeats(spark):
    rows = spark.createDataFrame([(1, "short"), (2, "short"), (3, None), (4, "")], "doc_id long, text string")
    assert {(r.doc_id, r.n_bytes, r.n_removed) for r in substrings.remove_repeats(rows).collect()} == {(1, 5, 0), (2, 5, 0), (3, 0, 0), (4, 0, 0)}


def test_repeated_paragraphs_are_found_once(docs):
    found = {(r.doc_id, r.paragraph, r.kept_doc_id, r.kept_paragraph) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {(1, 0, 0, 0), (2, 0, 0, 0), (10, 1, 3, 1)}


def test_short_lines_repeat_if_equal(spark):
    rows = [(1, "Share this page\n\n" + words(7, 30)), (2, words(8, 30) + "\n\nShare this page"), (3, "Share this page now\n \t")]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.paragraph, r.kept_doc_id, r.kept_paragraph) for r in found] == [(2, 2, 1, 0)]


def test_passages_are_cut_from_their_own_lines(spark):
    """Keys may repeat or be null, and a passage is found by its bytes."""
    lines = spark.createDataFrame([(1, 0, "über a b c"), (1, 0, "another line"), (None, 2, "a b c")], "key long, place int, text string")
    wanted = spark.createDataFrame([(1, 0, 6, 3, "a b"), (None, 2, 0, 5, "a b c")], "key long, place int, start long, bytes long, want string")
    found = paragraphs._cut_out(lines, wanted.withColumn("id", F.xxhash64("want")).drop("want"))
    assert sorted(r.text for r in found.collect()) == ["a b", "a b c"]


def test_near_copies_of_a_paragraph_without_key_are_found(spark, texts):
    rows = [(None, texts[0]), (1, texts[1]), (2, texts[0])]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(1, None), (2, None)}


@pytest.mark.parametrize("sentence", [9, 14, 60])
def test_passages_repeat_within_different_lines(spark, sentence):
    parts = words(9, 60).split()
    passage = " ".join(" ".join(parts[i : i + sentence]) + "." for i in range(0, 60, sentence))
    rows = [(1, f"{words(10, 90)}. {passage} {words(11, 50)}."), (2, f"Short.\n{words(12, 70)}. {passage} {words(13, 90)}.")]
    found = paragraphs.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.kept_doc_id, r.kept_paragraph) for r in found} == {(2, 1, 1, 0)}
    line, kept = rows[1][1].split("\n")[1].encode(), rows[0][1].encode()
    assert all(line[r.start : r.start + r.bytes] == kept[r.kept_start : r.kept_start + r.bytes] for r in found)
    covered = {i for r in found for i in range(r.start, r.start + r.bytes)}
    assert len(covered) >= 0.6 * len(passage)


def test_rearranged_benchmark_item_is_found(spark, docs):
    item = words(3, 60).split()
    rows = [(1, " ".join(item)), (2, " ".join(item[30:] + item[:30]).upper()), (3, words(99, 50)), (4, None), (5, "w1")]
    found = decontaminate.find_contamination(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (3, 2), (10, 1), (10, 2)}


def test_a_large_benchmark_is_searched_block_by_block(spark, docs):
    """Blocks change no result, also if all items have the same text."""
    rows = [(i, words(3, 60)) for i in range(20)] + [(20, words(2, 80)), (21, words(98, 50))]
    items = spark.createDataFrame(rows, "item_id long, text string")
    found = [{tuple(r) for r in decontaminate.find_contamination(docs, items, block_bytes=b).collect()} for b in (2000, 1 << 24)]
    wanted = {(d, i) for d in (3, 10) for i in range(20)} | {(3, 20)}
    assert found[0] == found[1] and {(d, i) for d, i, _ in found[0]} == wanted


@pytest.mark.parametrize("compress", [True, False])
def test_archives_survive_records_within_pages(spark, compress):
    inner = "\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {i: (inner * (i % 7) + "é" * (600 + i % 5 if i % 2 else 3)) for i in range(80)} | {99: None}
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    folder = Staging(spark, "test").path("archives")
    found = warc.read_archives(warc.write_archives(rows.repartition(2), folder, compress), folder, 4000).collect()
    raw = {i: (h or "").encode() for i, h in pages.items()}
    last = {b: i for i, b in raw.items()}
    assert len(found) == len(pages)
    for r in found:
        b = raw[r.page_id]
        keeper = last[b] if len(b) >= 1000 and last[b] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(b), hashlib.sha1(b).hexdigest(), keeper)
        assert r.record_type == ("response" if keeper is None else "revisit")


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = language.document_languages(spark, mid_dir).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.98 * len(found)


def test_more_languages_than_bits_in_a_word(spark):
    """150 made-up languages with letters of their own; a text with many copies doesn't crowd out the others."""
    def text(k: int, seed: int) -> str:
        letters = [chr(0x4E00 + 20 * k + i) for i in range(20)]
        return " ".join("".join(w) for w in np.random.default_rng(seed).choice(letters, (40, 3)))

    rows = [(f"l{k}", text(k, s)) for k in range(150) for s in range(3)] + [("l0", text(500, 0))] * 300
    model = language.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([(f"l{k}", text(k, 9)) for k in range(150)], "lang string, text string")
    found = language.identify_languages(asked, model, ["lang"]).collect()
    assert len(model.languages) == 150 and all(r.lang == r.lang_pred for r in found)


def test_texts_without_letters_have_no_language(docs):
    found = language.identify_languages(docs, language.learn_languages(docs), ["doc_id"]).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {4, 5, 6}


def test_empty_tables_give_empty_results(docs, vocabulary):
    none = docs.limit(0)
    for found in (
        sharding.balanced_shards(none, 8),
        fingerprints.compare_with_edits(none),
        jaccard_join.similar_documents(none),
        packing.pack_documents(none, vocabulary),
        substrings.remove_repeats(none),
        paragraphs.repeated_paragraphs(none),
        paragraphs.repeated_passages(none),
        language.identify_languages(none, language.learn_languages(none), ["doc_id"]),
        decontaminate.find_contamination(none, none, item="doc_id"),
    ):
        assert found.count() == 0


def test_short_texts_are_only_alike_if_equal():
    """Texts of one to five words have a single shingle; different ones must not share a fingerprint."""
    short = fingerprints.Fingerprints(pa.array([f"word{i} and {i}" for i in range(400)] + ["word1 and 1"]))
    near = fingerprints.likeness(short, short, slice(0, 400), slice(1, 401))
    assert near[:399].max() < 0.3 and len(set(short.hex())) == 400
    assert fingerprints.likeness(short, short, slice(1, 2), slice(400, 401))[0] == 1
