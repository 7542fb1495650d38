"""Each stage of the corpus pipeline on small made-up documents with odd rows, and the whole of it."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, class_id string"


def words(seed: int, n: int) -> str:
    return " ".join(f"w{chr(97 + x % 26)}{chr(97 + x // 26 % 26)}{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


ITEM = words(50, 40)
SHARED = words(51, 60)
TEXTS = [
    (1, words(1, 200)),
    (2, words(1, 200) + " more"),
    (3, words(2, 90) + " x " + SHARED),
    (4, words(3, 90) + " y " + SHARED),
    (5, words(4, 90) + " " + ITEM + " " + words(5, 30)),
    (6, None),
    (7, ""),
    (8, "12 345"),
    (None, words(6, 50)),
    (9, words(7, 50)),
    (9, words(7, 50)),
    (10, words(8, 5000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if t else None, None, None, "clash") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(found) -> list:
    assert found.columns == corpus_pipeline.COLUMNS
    return sorted((r.doc_id for r in found.collect()), key=lambda x: -1 if x is None else x)


def test_documents_without_a_language_go(spark, docs, data_dir):
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, data_dir)) == [1, 2, 3, 4, 5, 9, 9, 10]


def test_one_near_copy_stays(spark, docs, data_dir):
    assert ids(corpus_pipeline.drop_near_copies(spark, docs.where("doc_id is not null"), data_dir)) == [1, 3, 4, 5, 6, 8, 9, 10]


def test_the_smallest_text_of_an_id_stays(spark, data_dir):
    rows = spark.createDataFrame([(1, "b c", "en", None, None, ""), (1, "a b", "fr", None, None, "")], SCHEMA)
    found = corpus_pipeline.drop_near_copies(spark, rows, data_dir).collect()
    assert [(r.text, r.lang) for r in found] == [("a b", "fr")]


def test_repeated_passages_are_cut_from_later_documents(spark, docs, data_dir):
    found = corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id in (1, 3, 4, 6, 7, 10)"), data_dir)
    assert ids(found) == [1, 3, 4, 10]
    left = {r.doc_id: r for r in found.collect()}
    assert left[3].text == TEXTS[2][1] and left[4].text == words(3, 90) + " y" and left[4].n_chars == len(left[4].text)


def test_documents_with_benchmark_items_go(spark, docs, data_dir):
    assert ids(corpus_pipeline.drop_benchmark_texts(spark, docs, data_dir)) == [None, 1, 2, 3, 4, 6, 7, 8, 9, 9, 10]


def test_all_tokens_are_packed(spark, docs, data_dir):
    found = corpus_pipeline.pack_sequences(spark, docs.where("doc_id in (1, 6, 7, 10)"), data_dir).collect()
    assert {r.doc_id for r in found} == {1, 6, 7, 10} and max(r.length for r in found) == 1024
    assert sorted(r.length for r in found if r.doc_id in (6, 7)) == [1, 1]


@pytest.mark.parametrize("keep", ["true", "false"])
def test_whole_pipeline(spark, docs, data_dir, tmp_path, keep):
    """Each stage works on what the one before it left; an empty table gives no sequences."""
    docs.where(keep).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == ({1, 3, 4, 9, 10} if keep == "true" else set())
