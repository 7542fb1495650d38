"""Statistics over the socket feeds: rankings, sketches, traffic and shape audits.

Every query reads the whole ``socket_lines`` table and labels a line with the
end of its 5 s batch.  Counting goes through a per-(batch, word) aggregate,
which Spark combines inside each map task before the shuffle, so a hot word
or a hot feed never lands whole in one task.  Rankings filter a window rank,
which Spark turns into a per-partition group limit before the exchange.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from streamtally.functions.text import java_split
from streamtally.functions.time import batch_end
from streamtally.operators.ranges import join_intervals
from streamtally.operators.tokenize import split_words
from streamtally.operators.windows import window_ends, window_sums
from streamtally.plans.common import (
    DECODED_VALUE_SQL,
    LOG_END_MS,
    SLIDE_MS,
    SOCKET_BATCH_MS,
    SOCKET_SLIDE_ORIGIN_MS,
    WINDOW_MS,
    distinct_records,
    kafka_lines,
    socket_delta,
    token_count_sql,
    tokens_sql,
)
from streamtally.sources.tables import job_runs, kafka_records, socket_lines, stream_jobs

# Register precision of the distinct-count sketches: 2^12 buckets, about 1.6% error.
HLL_LG_K = 12
# Relative accuracy of the line-length quantile summaries (1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Unicode White_Space characters, stripped from both ends of a normalized word.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# DuckDB: socket tokens labelled with their 5 s batch.
SOCKET_DELTA_SQL = f"""
WITH tokens AS (SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms, endpoint, {tokens_sql("line")} AS word
                FROM socket_lines),
delta AS (SELECT batch_ms, word, count(*)::BIGINT AS cnt FROM tokens GROUP BY ALL)
"""


def top_words_per_tick(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``batch_ms, word, cnt, rank``: the ``k`` most frequent words of each batch, ties kept."""
    delta = socket_delta(socket_lines(spark, data_dir).select("arrival", "line"))
    w = Window.partitionBy("batch_ms").orderBy(F.col("cnt").desc())
    return delta.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


TOP_WORDS_PER_TICK_SQL = SOCKET_DELTA_SQL + """
SELECT * FROM (SELECT batch_ms, word, cnt, rank() OVER (PARTITION BY batch_ms ORDER BY cnt DESC)::INT AS rank FROM delta)
WHERE rank <= 10
"""


def top_words_overall(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``word, total, rank``: the ``k`` most frequent words of the whole input, ties kept."""
    tokens = split_words(socket_lines(spark, data_dir).select("line"))
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    w = Window.orderBy(F.col("total").desc())
    return totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


TOP_WORDS_OVERALL_SQL = SOCKET_DELTA_SQL + """
SELECT * FROM (SELECT word, total, rank() OVER (ORDER BY total DESC)::INT AS rank
               FROM (SELECT word, sum(cnt)::BIGINT AS total FROM delta GROUP BY word))
WHERE rank <= 100
"""


def _line_tokens(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Every line's tokens, a line without tokens giving one row with a null word."""
    return lines.select(*keep, F.explode_outer(java_split("line")).alias("word"))


def batch_sketches(lines: DataFrame) -> DataFrame:
    """``batch_ms, sketch``: a distinct-count sketch of the tokens of each batch with lines."""
    labelled = lines.select(batch_end("arrival", SOCKET_BATCH_MS).alias("batch_ms"), "line")
    tokens = _line_tokens(labelled, ("batch_ms",))
    # The sketch skips empty strings, so every token gets the same one-character
    # prefix: distinct tokens stay distinct and the empty token is counted.
    keyed = F.concat(F.lit("w"), F.col("word"))
    return tokens.groupBy("batch_ms").agg(F.hll_sketch_agg(keyed, HLL_LG_K).alias("sketch"))


def approx_distinct_words_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, approx_distinct``: estimated distinct tokens of each batch with lines."""
    sketches = batch_sketches(socket_lines(spark, data_dir).select("arrival", "line"))
    return sketches.select("batch_ms", F.hll_sketch_estimate("sketch").cast("double").alias("approx_distinct"))


def approx_distinct_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_end_ms, approx_distinct``: estimated distinct tokens of each 20 s window.

    Each batch is sketched once and the sketch is merged into the windows that
    hold the batch, so tokens are shuffled once however many windows overlap.
    """
    sketches = batch_sketches(socket_lines(spark, data_dir).select("arrival", "line"))
    ends = window_ends("batch_ms", WINDOW_MS, SLIDE_MS, SOCKET_SLIDE_ORIGIN_MS)
    per_window = sketches.select(F.explode(ends).alias("window_end_ms"), "sketch")
    merged = per_window.groupBy("window_end_ms").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("window_end_ms", F.hll_sketch_estimate("sketch").cast("double").alias("approx_distinct"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """``word, est_cnt``: words holding at least ``share`` of all tokens.

    The per-word counts are combined inside each map task before the shuffle,
    which shrinks a heavy-tailed stream to its distinct words; the reported
    counts are exact, so they meet any error bound.
    """
    tokens = split_words(socket_lines(spark, data_dir).select("line"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    n = counts.agg(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= F.lit(share) * n).select("word", F.col("cnt").cast("double").alias("est_cnt"))


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``endpoint, p50, p90, p99``: approximate line-length quantiles (code points) per feed."""
    lines = socket_lines(spark, data_dir).select("endpoint", F.char_length("line").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_feed = lines.groupBy("endpoint").agg(q.alias("q"))
    return per_feed.select(
        "endpoint",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def normalize_word(word: str | None) -> str | None:
    """NFKC, then full locale-independent lower-casing, then Unicode white space stripped."""
    if word is None:
        return None
    return unicodedata.normalize("NFKC", word).lower().strip(UNICODE_WHITE_SPACE)


@F.pandas_udf(StringType())
def normalized_words(words: pd.Series) -> pd.Series:
    """Column form of :func:`normalize_word`, applied to Arrow batches of words."""
    return words.map(normalize_word)


# Else Spark would apply the function to every token, to drop empty words before the count.
normalized_words = normalized_words.asNondeterministic()


def normalized_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, total``: word totals after NFKC, lower-casing and trimming; empty words dropped.

    Raw tokens are counted first, so Python only sees each distinct raw word
    once; spelling variants then merge in a second, small aggregate.
    """
    tokens = split_words(socket_lines(spark, data_dir).select("line"))
    raw = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    norm = raw.select(normalized_words(F.col("word")).alias("word"), "cnt").where(F.col("word") != "")
    return norm.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("total"))


def word_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, first_batch_ms, last_batch_ms, active_batches, total`` per word."""
    delta = socket_delta(socket_lines(spark, data_dir).select("arrival", "line"))
    return delta.groupBy("word").agg(
        F.min("batch_ms").alias("first_batch_ms"),
        F.max("batch_ms").alias("last_batch_ms"),
        F.count(F.lit(1)).alias("active_batches"),
        F.sum("cnt").cast("bigint").alias("total"),
    )


WORD_FIRST_LAST_SEEN_SQL = SOCKET_DELTA_SQL + """
SELECT word, min(batch_ms) AS first_batch_ms, max(batch_ms) AS last_batch_ms,
       count(*)::BIGINT AS active_batches, sum(cnt)::BIGINT AS total
FROM delta GROUP BY word
"""


def new_words_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, word, cnt``: each word at its first batch, with its count there."""
    delta = socket_delta(socket_lines(spark, data_dir).select("arrival", "line"))
    first = delta.groupBy("word").agg(F.min_by(F.struct("batch_ms", "cnt"), F.col("batch_ms")).alias("f"))
    return first.select(F.col("f.batch_ms").alias("batch_ms"), "word", F.col("f.cnt").alias("cnt"))


NEW_WORDS_PER_TICK_SQL = SOCKET_DELTA_SQL + """
SELECT batch_ms, word, cnt FROM (SELECT *, min(batch_ms) OVER (PARTITION BY word) AS f FROM delta)
WHERE batch_ms = f
"""


def trending_words(
    spark: SparkSession, data_dir: str, min_count: int = 20, factor: int = 3
) -> DataFrame:
    """``batch_ms, word, cur, prev``: words whose window count is at least ``factor`` times
    that of the previous, non-overlapping window, and at least ``min_count``."""
    delta = socket_delta(socket_lines(spark, data_dir).select("arrival", "line"))
    sums = window_sums(delta, WINDOW_MS, SLIDE_MS, SOCKET_SLIDE_ORIGIN_MS, weight_col="cnt")
    cur = sums.where(F.col("cnt") >= min_count).select("window_end_ms", "word", F.col("cnt").alias("cur"))
    prev = sums.select(
        (F.col("window_end_ms") + F.lit(WINDOW_MS)).alias("window_end_ms"), "word", F.col("cnt").alias("prev")
    )
    joined = cur.join(prev, ["window_end_ms", "word"], "left").withColumn("prev", F.coalesce("prev", F.lit(0)))
    return joined.where(F.col("cur") >= F.col("prev") * factor).select(
        F.col("window_end_ms").alias("batch_ms"), "word", F.col("cur").cast("bigint"), F.col("prev").cast("bigint")
    )


_WINDOW_SUMS_SQL = SOCKET_DELTA_SQL + """,
slides AS (SELECT DISTINCT 1709542795000 + n * 10000 AS t FROM delta,
           LATERAL (SELECT unnest(generate_series((batch_ms - 1709542795000) // 10000,
                                                  (batch_ms - 1709542795000 + 19999) // 10000)) AS n)
           WHERE n >= 1),
sums AS (SELECT s.t, d.word, sum(d.cnt)::BIGINT AS c FROM slides s JOIN delta d
         ON d.batch_ms > s.t - 20000 AND d.batch_ms <= s.t GROUP BY ALL)
"""

TRENDING_WORDS_SQL = _WINDOW_SUMS_SQL + """
SELECT a.t AS batch_ms, a.word, a.c AS cur, coalesce(b.c, 0)::BIGINT AS prev
FROM sums a LEFT JOIN sums b ON b.t = a.t - 20000 AND b.word = a.word
WHERE a.c >= 20 AND a.c >= 3 * coalesce(b.c, 0)
"""


def endpoint_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``endpoint, batch_ms, lines, tokens, chars`` per feed and 5 s batch with lines."""
    lines = socket_lines(spark, data_dir).select(
        "endpoint",
        batch_end("arrival", SOCKET_BATCH_MS).alias("batch_ms"),
        F.size(java_split("line")).alias("ntok"),
        F.char_length("line").alias("nchar"),
    )
    return lines.groupBy("endpoint", "batch_ms").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ntok").cast("bigint").alias("tokens"),
        F.sum("nchar").cast("bigint").alias("chars"),
    )


ENDPOINT_BATCH_COUNTS_SQL = f"""
SELECT endpoint, ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms, count(*)::BIGINT AS lines,
       sum({token_count_sql("line")})::BIGINT AS tokens, sum(length(line))::BIGINT AS chars
FROM socket_lines GROUP BY ALL
"""

# Lines longer than this many code points count as oversize.
LONG_LINE_CHARS = 10_000


def line_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5 s batch, counts of lines with each shape defect that changes tokenization."""
    line = F.col("line")

    def n(cond: Column) -> Column:
        return F.sum(cond.cast("int")).cast("bigint")

    lines = socket_lines(spark, data_dir).select(batch_end("arrival", SOCKET_BATCH_MS).alias("batch_ms"), "line")
    return lines.groupBy("batch_ms").agg(
        F.count(F.lit(1)).alias("lines"),
        n(line == "").alias("empty_lines"),
        n((line != "") & (F.rtrim(line, F.lit(" ")) == "")).alias("blank_lines"),
        n(line.startswith(" ")).alias("leading_space"),
        n(line.endswith(" ")).alias("trailing_space"),
        n(line.contains("  ")).alias("double_space"),
        n(line.contains("\r")).alias("has_cr"),
        n(F.char_length(line) > LONG_LINE_CHARS).alias("long_lines"),
    )


LINE_SHAPE_AUDIT_SQL = """
SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND rtrim(line, ' ') = '')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE starts_with(line, ' '))::BIGINT AS leading_space,
       count(*) FILTER (WHERE ends_with(line, ' '))::BIGINT AS trailing_space,
       count(*) FILTER (WHERE contains(line, '  '))::BIGINT AS double_space,
       count(*) FILTER (WHERE contains(line, chr(13)))::BIGINT AS has_cr,
       count(*) FILTER (WHERE length(line) > 10000)::BIGINT AS long_lines
FROM socket_lines GROUP BY 1
"""


def tick_range(per_batch: DataFrame, step_ms: int, batch_col: str = "batch_ms") -> DataFrame:
    """``batch_ms``: every multiple of ``step_ms`` from the earliest to the latest batch."""
    bounds = per_batch.agg(F.min(batch_col).alias("lo"), F.max(batch_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.lit(int(step_ms)).cast("bigint"))).alias(batch_col))


def tick_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``batch_ms, lines, tokens, distinct_words`` at every 5 s tick, idle ticks as zeros.

    One scan: each line yields its tokens (or one null row), counted per
    batch and word with the number of lines starting there, then per batch.
    """
    labelled = socket_lines(spark, data_dir).select(batch_end("arrival", SOCKET_BATCH_MS).alias("batch_ms"), "line")
    rows = labelled.select("batch_ms", F.posexplode_outer(java_split("line")).alias("pos", "word"))
    per_word = rows.groupBy("batch_ms", "word").agg(
        F.count("word").alias("cnt"),
        F.sum(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1).otherwise(0)).alias("starts"),
    )
    per_batch = per_word.groupBy("batch_ms").agg(
        F.sum("starts").cast("bigint").alias("lines"),
        F.sum("cnt").cast("bigint").alias("tokens"),
        F.count("word").cast("bigint").alias("distinct_words"),
    )
    ticks = tick_range(per_batch, SOCKET_BATCH_MS)
    return ticks.join(per_batch, "batch_ms", "left").select(
        "batch_ms",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "tokens", "distinct_words")],
    )


TICK_ACTIVITY_SUMMARY_SQL = SOCKET_DELTA_SQL + """,
lines AS (SELECT ((epoch_us(arrival) // 1000) // 5000 + 1) * 5000 AS batch_ms, count(*) AS n FROM socket_lines GROUP BY 1),
ticks AS (SELECT unnest(generate_series(min(batch_ms), max(batch_ms), 5000)) AS t FROM lines),
tok AS (SELECT batch_ms, sum(cnt) AS tokens, count(*) AS dw FROM delta GROUP BY 1)
SELECT t AS batch_ms, coalesce(l.n, 0)::BIGINT AS lines, coalesce(tok.tokens, 0)::BIGINT AS tokens,
       coalesce(tok.dw, 0)::BIGINT AS distinct_words
FROM ticks LEFT JOIN lines l ON l.batch_ms = t LEFT JOIN tok ON tok.batch_ms = t
"""


def all_sources_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, socket_cnt, kafka_cnt, total``: one word table over the socket feeds and Kafka.

    Both sources are unioned before one aggregate, so the words are combined
    map-side and shuffled once.
    """
    sock = split_words(socket_lines(spark, data_dir).select("line")).select(
        "word", F.lit(1).alias("s"), F.lit(0).alias("k")
    )
    records = distinct_records(kafka_records(spark, data_dir).select("topic", "partition", "offset", "value"))
    kaf = split_words(kafka_lines(records, keep=())).select("word", F.lit(0).alias("s"), F.lit(1).alias("k"))
    both = sock.unionByName(kaf).groupBy("word").agg(
        F.sum("s").cast("bigint").alias("socket_cnt"), F.sum("k").cast("bigint").alias("kafka_cnt")
    )
    return both.withColumn("total", F.col("socket_cnt") + F.col("kafka_cnt"))


ALL_SOURCES_WORD_TOTALS_SQL = f"""
WITH s AS (SELECT {tokens_sql("line")} AS word FROM socket_lines),
k AS (SELECT {tokens_sql("line")} AS word
      FROM (SELECT {DECODED_VALUE_SQL} AS line FROM (SELECT DISTINCT topic, "partition", "offset", value FROM kafka_records))),
u AS (SELECT word, 1 AS s, 0 AS k FROM s UNION ALL SELECT word, 0, 1 FROM k)
SELECT word, sum(s)::BIGINT AS socket_cnt, sum(k)::BIGINT AS kafka_cnt, (sum(s) + sum(k))::BIGINT AS total
FROM u GROUP BY word
"""


def socket_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``job, run_id, started, stopped, interval_ms`` for every run of a socket job."""
    jobs = stream_jobs(spark, data_dir).where(F.col("source") == "socket").select(
        "job", (F.col("batch_s").cast("bigint") * 1000).alias("interval_ms")
    )
    end = F.coalesce(F.col("stopped"), F.timestamp_millis(F.lit(LOG_END_MS)))
    runs = job_runs(spark, data_dir).select("job", "run_id", "started", end.alias("stopped"))
    return runs.join(jobs, "job")


def socket_downtime_lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``job, gap_start, gap_end, lines, tokens``: socket lines lost between consecutive runs."""
    runs = socket_runs(spark, data_dir)
    order = Window.partitionBy("job").orderBy("started")
    gaps = runs.select(
        "job", F.lag("stopped").over(order).alias("gap_start"), F.col("started").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    lines = socket_lines(spark, data_dir).select("arrival", F.size(java_split("line")).alias("ntok"))
    lost = (
        join_intervals(lines, "arrival", gaps, "gap_start", "gap_end")
        .groupBy("job", "gap_start")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("ntok").cast("bigint").alias("tokens"))
    )
    return gaps.join(lost, ["job", "gap_start"], "left").select(
        "job",
        "gap_start",
        "gap_end",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
    )


SOCKET_DOWNTIME_LOST_LINES_SQL = f"""
WITH runs AS (SELECT r.job, r.started, coalesce(r.stopped, TIMESTAMPTZ '2024-03-04 12:00:00+00') AS stopped
              FROM job_runs r JOIN stream_jobs j ON j.job = r.job WHERE j.source = 'socket'),
gaps AS (SELECT * FROM (SELECT job, lag(stopped) OVER (PARTITION BY job ORDER BY started) AS gap_start,
                               started AS gap_end FROM runs) WHERE gap_start IS NOT NULL)
SELECT g.job, g.gap_start, g.gap_end, count(l.arrival)::BIGINT AS lines,
       coalesce(sum({token_count_sql("l.line")}), 0)::BIGINT AS tokens
FROM gaps g LEFT JOIN socket_lines l ON l.arrival >= g.gap_start AND l.arrival < g.gap_end
GROUP BY g.job, g.gap_start, g.gap_end
"""


def socket_job_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``job, run_id, batch_ms, lines``: every tick each socket job's runs fire, idle ones as 0."""
    runs = socket_runs(spark, data_dir)
    b = F.col("interval_ms")
    start_ms, stop_ms = F.unix_millis("started"), F.unix_millis("stopped")
    lo = start_ms - F.pmod(start_ms, b) + b
    hi = stop_ms - F.pmod(stop_ms, b)
    ticks = runs.where(hi >= lo).select("job", "run_id", F.explode(F.sequence(lo, hi, b)).alias("batch_ms"))
    lines = socket_lines(spark, data_dir).select("arrival")
    counted = join_intervals(lines, "arrival", runs, "started", "stopped")
    ms = F.unix_millis("arrival")
    per_tick = counted.groupBy("run_id", (ms - F.pmod(ms, b) + b).alias("batch_ms")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    return ticks.join(per_tick, ["run_id", "batch_ms"], "left").select(
        "job", "run_id", "batch_ms", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


SOCKET_JOB_TICKS_SQL = """
WITH runs AS (SELECT r.job, r.run_id, r.started, coalesce(r.stopped, TIMESTAMPTZ '2024-03-04 12:00:00+00') AS stopped,
                     j.batch_s * 1000 AS b
              FROM job_runs r JOIN stream_jobs j ON j.job = r.job WHERE j.source = 'socket'),
ticks AS (SELECT job, run_id, unnest(generate_series(((epoch_us(started) // 1000) // b + 1) * b, (epoch_us(stopped) // 1000) // b * b, b)) AS t
          FROM runs),
cnt AS (SELECT r.run_id, ((epoch_us(l.arrival) // 1000) // r.b + 1) * r.b AS t, count(*) AS n
        FROM runs r JOIN socket_lines l ON l.arrival >= r.started AND l.arrival < r.stopped GROUP BY ALL)
SELECT ticks.job, ticks.run_id, ticks.t AS batch_ms, coalesce(cnt.n, 0)::BIGINT AS lines
FROM ticks LEFT JOIN cnt ON cnt.run_id = ticks.run_id AND cnt.t = ticks.t
"""

