"""Preparing documents for training: from raw texts to packed token sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and returns a DataFrame; the next one gets it after it was written and read
again.  ``docs`` has the columns ``doc_id, text, lang, source, n_chars``, and
all stages but the last return these.  Other columns are ignored, and an empty
table gives an empty one.  Ids should be filled and unique.  Rows without an id are
dropped by the first stage, and of several rows with one id, the second keeps one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.decontaminate import find_contamination
from streamtally.llm.jaccard_join import similar_documents
from streamtally.llm.language import UNDETERMINED, identify_languages, learn_languages
from streamtally.llm.packing import pack_documents
from streamtally.llm.substrings import remove_repeats
from streamtally.llm.tokens import read_vocabulary
from streamtally.storage import Staging

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label documents with the language of their text; those without a language or an id go.

    That includes null and empty texts and those without a letter.  Languages are
    learned from the labelled documents; without any label, no document has a language.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(*COLUMNS)
    found = identify_languages(docs, learn_languages(docs), COLUMNS)
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts: the one with the smallest id.

    Of rows with the same id, the one with the smallest text stays.  Null and empty
    texts are one class.
    """
    kept = similar_documents(docs).where("doc_id = class_id").select("doc_id").distinct()
    rows = docs.select("doc_id", F.struct("text", "lang", "source", "n_chars").alias("row")).join(kept, "doc_id")
    return rows.groupBy("doc_id").agg(F.min("row").alias("row")).select("doc_id", "row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds; documents of which nothing is left go.

    Null and empty texts have nothing left either.
    """
    left = remove_repeats(docs, with_text=True).where("n_removed < n_bytes").select("doc_id", F.col("kept").alias("text"))
    rest = docs.select("doc_id", "lang", "source").dropDuplicates(["doc_id"])
    return left.join(rest, "doc_id").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold half or more of a benchmark item; null texts and repeated rows stay."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.select(*COLUMNS).join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024; a null or empty text is its end token alone."""
    return pack_documents(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the packed pieces."""
    stage = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.save(step(spark, docs, data_dir), f"stage-{number}")
    return docs
