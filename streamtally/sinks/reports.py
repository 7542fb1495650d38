"""Printed tick reports: ``count time:<ms> ms,List((word,n), ...)``.

Items are sorted by key in UTF-8 byte order and capped per tick, so a report
stays bounded however many keys a tick holds; a cut list ends in ``, ...``.
The cap is applied with a window rank filter, which Spark turns into a
per-partition group limit before the shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.storage import read_stored

REPORTS = logging.getLogger("streamtally.reports")
# Items shown per list before it is cut.
MAX_ITEMS = 100


def item_list(
    items: DataFrame,
    group_col: str,
    sort_col: str,
    item: Column,
    out_col: str,
    max_items: int = MAX_ITEMS,
    more: Column | None = None,
) -> DataFrame:
    """``group_col, out_col``: each group's items sorted by ``sort_col``, joined by ', '.

    Beyond ``max_items`` items the list is cut and ends in ', ...'.  ``more``
    may give the group's true item count when ``items`` was pruned upstream.
    """
    w = Window.partitionBy(group_col).orderBy(sort_col)
    ranked = items.select(group_col, F.row_number().over(w).alias("_rn"), item.alias("_item"), *(
        [more.alias("_more")] if more is not None else []
    )).where(F.col("_rn") <= max_items + 1)
    aggs = [F.sort_array(F.collect_list(F.struct("_rn", "_item"))).alias("_arr"), F.max("_rn").alias("_n")]
    if more is not None:
        aggs.append(F.max("_more").alias("_m"))
    grouped = ranked.groupBy(group_col).agg(*aggs)
    shown = F.array_join(F.transform(F.slice("_arr", 1, max_items), lambda x: x["_item"]), ", ")
    total = F.col("_m") if more is not None else F.col("_n")
    text = F.concat(shown, F.when(total > max_items, F.lit(", ...")).otherwise(F.lit("")))
    return grouped.select(group_col, text.alias(out_col))


def tick_report(ticks: DataFrame, lists: DataFrame, batch_col: str = "batch_ms", list_col: str = "items") -> DataFrame:
    """``batch_ms, report``: one line per tick, ``List()`` on ticks without items."""
    joined = ticks.join(lists, batch_col, "left")
    body = F.coalesce(F.col(list_col), F.lit(""))
    report = F.concat(F.lit("count time:"), F.col(batch_col).cast("string"), F.lit(" ms,List("), body, F.lit(")"))
    return joined.select(batch_col, report.alias("report"))


def print_reports(reports: DataFrame, out: Callable[[str], None] = print, order_col: str = "batch_ms") -> None:
    """Print report lines in tick order, streaming them from the executors a partition at a time."""
    for row in reports.orderBy(order_col).select("report").toLocalIterator():
        out(row.report)


def follow_reports(reports: Callable[[], DataFrame]) -> None:
    """Log the report lines in tick order to the logger ``streamtally.reports``.

    They are made only if someone follows them, that is if the logger takes
    INFO messages.
    """
    if REPORTS.isEnabledFor(logging.INFO):
        print_reports(reports(), REPORTS.info)


def follow_ticks(reports: DataFrame, folder: str, before: int | None = None) -> None:
    """Log the reports of all ticks before ``before`` that were not logged yet, in tick order.

    ``folder`` remembers how far the log has come, also for a job that goes on there later.
    """
    told = read_stored(reports.sparkSession, f"{folder}/told", "batch_ms long").first()
    last = told.batch_ms if told else None
    due = reports if last is None else reports.where(F.col("batch_ms") > last)
    due = due if before is None else due.where(F.col("batch_ms") < before)
    for row in due.select("batch_ms", "report").orderBy("batch_ms").toLocalIterator():
        REPORTS.info(row.report)
        last = row.batch_ms
    if last is not None:
        reports.sparkSession.createDataFrame([(last,)], "batch_ms long").write.mode("overwrite").parquet(f"{folder}/told")


def count_report(ticks: DataFrame, counts: DataFrame, key_col: str = "word", value_col: str = "cnt") -> DataFrame:
    """``batch_ms, report``: each tick's counts as ``count time:<ms> ms,List((key,n), ...)``."""
    item = F.format_string("(%s,%d)", F.col(key_col), F.col(value_col))
    return tick_report(ticks, item_list(counts, "batch_ms", key_col, item, "items"))


def changes_report(ticks: DataFrame, totals: DataFrame, changed: DataFrame) -> DataFrame:
    """``batch_ms, report``: each tick's totals with their flags, then the changed ones alone.

    Both frames have ``batch_ms, word, total``; ``totals`` also ``is_updated``.
    """
    flag = F.when(F.col("is_updated"), F.lit("true")).otherwise(F.lit("false"))
    item = F.format_string("(%s,%d,%s)", F.col("word"), F.col("total"), flag)
    joined = ticks.join(item_list(totals, "batch_ms", "word", item, "all_items"), "batch_ms", "left")
    item = F.format_string("(%s,%d,true)", F.col("word"), F.col("total"))
    joined = joined.join(item_list(changed, "batch_ms", "word", item, "now_items"), "batch_ms", "left")
    report = F.concat(
        F.lit("count time:"),
        F.col("batch_ms").cast("string"),
        F.lit(" ms,all:List("),
        F.coalesce("all_items", F.lit("")),
        F.lit("),now:List("),
        F.coalesce("now_items", F.lit("")),
        F.lit(")"),
    )
    return joined.select("batch_ms", report.alias("report"))
