"""Queries that compare the socket feeds with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.sources.tables import socket_lines


def shared_texts(lines: DataFrame, feed: str, text: str, order: tuple[str, ...]) -> DataFrame:
    """``feed_a, feed_b, texts_a, texts_b, shared, a_first, b_first`` for feeds that have texts in common.

    A feed's first line with a text is the smallest by ``order``.  Texts are known by
    their SHA-256.  Each gives the list of its feeds, first sender first, and equal
    lists are counted before any pair is made.  A list is at most as long as there are feeds.
    """
    firsts = lines.groupBy(F.unhex(F.sha2(text, 256)).alias("text"), F.col(feed).alias("feed")).agg(F.min(F.struct(*order)).alias("at"))
    senders = F.transform(F.array_sort(F.collect_list(F.struct("at", "feed"))), lambda x: x["feed"])
    lists = firsts.groupBy("text").agg(senders.alias("feeds")).groupBy("feeds").agg(F.count(F.lit(1)).alias("n"))
    texts = lists.select(F.explode("feeds").alias("feed"), "n").groupBy("feed").agg(F.sum("n").alias("texts"))
    ahead = lists.where(F.size("feeds") > 1).select("n", "feeds", F.posexplode("feeds").alias("place", "first"))
    pairs = ahead.select("n", "first", F.explode(F.slice("feeds", F.col("place") + 2, F.size("feeds"))).alias("later"))
    a_first = F.when(F.col("first") < F.col("later"), F.col("n")).otherwise(0)
    pairs = pairs.groupBy(F.least("first", "later").alias("feed_a"), F.greatest("first", "later").alias("feed_b")).agg(
        F.sum("n").alias("shared"), F.sum(a_first).alias("a_first")
    )
    for side in ("a", "b"):
        pairs = pairs.join(texts.withColumnsRenamed({"feed": f"feed_{side}", "texts": f"texts_{side}"}), f"feed_{side}")
    return pairs.select("feed_a", "feed_b", "texts_a", "texts_b", "shared", "a_first", (F.col("shared") - F.col("a_first")).alias("b_first"))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two feeds that sent some of the same texts, and which of them had these first.

    A feed whose texts nearly all came from another one before only repeats it.
    """
    return shared_texts(socket_lines(spark, data_dir), "endpoint", "line", ("arrival", "line_id"))


FEED_OVERLAP_SQL = """
WITH f AS (SELECT endpoint, line, min({'a': arrival, 'i': line_id}) AS x FROM socket_lines GROUP BY ALL),
n AS (SELECT endpoint, count(*) AS texts FROM f GROUP BY ALL)
SELECT a.endpoint AS feed_a, b.endpoint AS feed_b, na.texts AS texts_a, nb.texts AS texts_b, count(*) AS shared,
       count(*) FILTER (a.x < b.x) AS a_first, count(*) FILTER (b.x < a.x) AS b_first
FROM f AS a JOIN f AS b ON a.line = b.line AND a.endpoint < b.endpoint
JOIN n AS na ON na.endpoint = a.endpoint JOIN n AS nb ON nb.endpoint = b.endpoint
GROUP BY ALL
"""
