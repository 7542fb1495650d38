"""Grouping the spelling variants of words that differ by one character.

Candidates come from asymmetric chunks.  The shorter word of a pair is cut into
two disjoint chunks, and one edit leaves one of them whole.  The other word
offers its positional grams of the same lengths.  A whole chunk has moved by
exactly the difference in length, which is at most one, so only the grams at
that shift are joined; the edit distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.storage import Staging

LEAST_LENGTH = 6
LEAST_COUNT = 5
DOMINANCE = 5
# Latin letters up to U+00FF; the range also holds the signs for times and divided by.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, run``: every run of letters in the texts, with A to Z in lower case."""
    runs = docs.select(F.col(key).alias("key"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("run"))
    lower = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, UPPER.lower())).otherwise(F.col("run"))
    return runs.select("key", lower.alias("run"))


def _chunks(length: Column, word: str) -> Column:
    """The first and the last chunk that ``word`` shares with a near word of ``length`` characters."""
    half = F.floor(length / 2).cast("int")
    head = F.xxhash64(length, F.lit(1), F.substring(word, F.lit(1), half))
    tail = F.xxhash64(length, F.lit(2), F.right(F.col(word), length - half))
    return F.array(F.struct(F.lit(True).alias("head"), head.alias("chunk")), F.struct(F.lit(False).alias("head"), tail.alias("chunk")))


def near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, n, other, other_n``: all pairs of words at an edit distance of one, in both directions.

    ``words`` holds distinct words of ``least_length`` characters or more, and their counts ``n``.
    """
    size = F.length("word")
    short = words.select("word", "n", F.inline(_chunks(size, "word")))
    lengths = F.explode(F.when(size > least_length, F.array(size, size - 1)).otherwise(F.array(size)))
    long = words.select("word", "n", lengths.alias("size")).select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.inline(_chunks(F.col("size"), "word")))
    pairs = short.join(long, ["head", "chunk"])
    half = F.floor(size / 2).cast("int")
    once = F.col("head") | (F.substring("word", F.lit(1), half) != F.substring("other", F.lit(1), half))
    ordered = (F.length("other") > size) | (F.col("other") > F.col("word"))
    pairs = pairs.where(ordered & once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def spelling_groups(words: DataFrame, dominance: int = DOMINANCE, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: each word with the usual spelling it is a variant of.

    ``form`` is the most frequent near word (ties: the smallest), if it is at
    least ``dominance`` times as frequent; otherwise null.  ``root`` is where
    the forms lead.  Words without near words are their own root.
    An empty table gives no rows.

    A form is always more frequent than its word, so forms never run in a
    circle.  Each round doubles how far they are followed.
    """
    stage = Staging(words.sparkSession, "spelling")
    near = near_words(words, least_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.first("n").alias("n"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    form = F.when(-F.col("best.less") >= dominance * F.col("n"), F.col("best.other"))
    near = stage.save(near.select("word", "n_near", form.alias("form"), F.when(form.isNotNull(), -F.col("best.less")).alias("form_n")), "near")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    level, moving = 0, True
    while moving:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage.save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{level}")
        moving = not roots.where("moved").isEmpty()
        roots, level = roots.drop("moved"), level + 1
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")


def frequent_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the distinct words of column ``word`` with enough characters and occurrences."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
