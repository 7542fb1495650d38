"""How far the vocabulary of each source departs from that of its language and of the other sources.

Terms are counted by sorting pointers.  Each slice of an Arrow text buffer gets
a pointer to every word start, and a multikey quicksort orders the pointers by
the words they point to, eight bytes at a time.  Equal words then lie in one run,
which gives the documents and the sources that hold them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.batches import map_slices
from streamtally.llm.text import binary, ragged, utf8, word_bounds
from streamtally.storage import Staging

LEAST_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
# Every byte of a term in lower case; all other bytes become spaces.
_TERM_BYTES = np.where(_LETTER, _BYTES + np.where(_UPPER, 32, 0), 32).astype(np.uint8)
# By length, the bytes of an eight-byte word that belong to a term of that many more bytes.
_MASKS = np.array([(2**64 - 1) ^ (2 ** (64 - 8 * n) - 1) for n in range(9)], np.uint64)


def sort_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words ``data[starts[i]:ends[i]]``, and where in it a new word begins.

    Equal words keep their order.  Words must not hold zero bytes.  Each round
    compares eight more bytes, and only within runs that are still equal and not at their end.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    octets = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    todo, depth = np.arange(len(starts)), 0
    while len(todo):
        words = order[todo]
        left = np.clip(ends[words] - starts[words] - depth, 0, 8)
        keys = octets[np.minimum(starts[words] + depth, len(data))].astype(np.uint64) & _MASKS[left]
        runs = np.cumsum(new)[todo]
        by = np.argsort(keys, kind="stable") if depth == 0 else np.lexsort((keys, runs))
        order[todo], keys, runs = words[by], keys[by], runs[by]
        new[todo[1:]] |= keys[1:] != keys[:-1]
        depth += 8
        # A word of exactly this length still has to part from longer ones.
        todo = todo[ends[order[todo]] - starts[order[todo]] >= depth]
    return order, new


def _slice_counts(part: pa.RecordBatch) -> pa.RecordBatch:
    lang, source = (pc.dictionary_encode(part.column(c)) for c in ("lang", "source"))
    pair = lang.indices.to_numpy().astype(np.int64) * max(1, len(source.dictionary)) + source.indices.to_numpy()
    groups, group_of = np.unique(pair, return_inverse=True)
    data, offsets = utf8(part.column("text"))
    data = _TERM_BYTES[data]
    starts, ends, first = word_bounds(data, offsets)
    order, new = sort_words(data, starts, ends)
    doc = np.repeat(np.arange(len(part)), np.diff(first))[order]
    fresh = new.copy()
    fresh[1:] |= doc[1:] != doc[:-1]
    term = np.cumsum(new) - 1
    cells, cell_of, counts = np.unique(term * len(groups) + group_of[doc], return_inverse=True, return_counts=True)
    docs = np.bincount(cell_of[fresh], minlength=len(cells))
    word = order[np.flatnonzero(new)][cells // max(1, len(groups))]
    sizes = ends[word] - starts[word]
    terms = binary(data[ragged(starts[word], sizes)], np.append(0, np.cumsum(sizes))).cast(pa.string())
    at = groups[cells % max(1, len(groups))]
    columns = [
        lang.dictionary.take(pa.array(at // max(1, len(source.dictionary)))),
        source.dictionary.take(pa.array(at % max(1, len(source.dictionary)))),
        terms,
        pa.array(counts),
        pa.array(docs),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term, and documents that hold it.

    Terms are runs of ASCII letters and of characters beyond ASCII, with A to Z in lower case.
    Null texts, languages and sources count as empty ones.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = map_slices(filled, "text", _slice_counts, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _rate(count: str, total: str = "total", terms: str = "terms") -> str:
    """The smoothed share of ``count`` in billionths; decimals hold products that long integers can't."""
    exact = f"(cast({SCALE} as decimal(10, 0)) * cast({count} + 1 as decimal(20, 0))) div ({total} + {terms})"
    return f"1 + if({count} < {2**63 // SCALE - 1}, ({SCALE}L * ({count} + 1)) div ({total} + {terms}), {exact})"


def _divergence(p: str, q: str) -> str:
    """``floor((p - q)^2 / q)``; ``div`` cuts towards zero, and the square is never negative."""
    return f"((({p}) - ({q})) * (({p}) - ({q}))) div ({q})"


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs in its terms.

    A language keeps the terms that ``least_docs`` of its documents hold.  A
    term's rate in a source or language is its share there in billionths, with
    one added to every count.  Two rates p and q differ by ``(p - q)^2 / q``.
    ``part`` is ``pair`` for the sum over all terms against another source of the
    language (``item``), and ``term`` for the ``top`` terms that the source uses
    more than its language does.  Sources without terms are compared as well;
    an empty table gives no rows.

    The sum over a pair of sources is taken over the terms that either holds.
    Where one side lacks the term its rate is the same for all terms, so those
    parts are summed per source and count, and only terms held by both are joined.
    """
    stage = Staging(docs.sparkSession, "term-audit")
    counts = stage.save(term_counts(docs), "counts")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = stage.save(counts.drop("docs").join(by_lang.drop("docs"), ["lang", "term"]), "kept")

    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = by_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    none = F.when(F.col("terms") > 0, F.expr(_rate("0L", "total", "greatest(terms, 1)"))).otherwise(F.lit(1))
    groups = stage.save(groups.withColumn("none", none.cast("long")), "groups")

    rated = kept.join(groups, ["lang", "source"]).withColumn("p", F.expr(_rate("n"))).withColumn("q", F.expr(_rate("lang_n", "lang_total")))
    over = rated.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_divergence("p", "q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    over = over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    held = rated.select("lang", "term", "source", "p", "none")
    other = held.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("item_none"))
    both = held.join(other, ["lang", "term"]).where("source != item")
    extra = " - ".join(_divergence(*x) for x in (("p", "q"), ("p", "item_none"), ("none", "q"))) + " + " + _divergence("none", "item_none")
    both = both.groupBy("lang", "source", "item").agg(F.sum(F.expr(extra)).alias("value"))

    pairs = groups.select("lang", "source", "none", "terms").join(groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none")), "lang")
    pairs = pairs.where("source != item")
    neither = pairs.select("lang", "source", "item", F.expr(f"terms * ({_divergence('none', 'item_none')})").alias("value"))
    rates = rated.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("uses"))
    one = pairs.join(rates, ["lang", "source"]).select(
        "lang", "source", "item", F.expr(f"uses * ({_divergence('p', 'item_none')} - {_divergence('none', 'item_none')})").alias("value")
    )
    rates = rates.withColumnRenamed("source", "item")
    two = pairs.join(rates, ["lang", "item"]).select(
        "lang", "source", "item", F.expr(f"uses * ({_divergence('none', 'p')} - {_divergence('none', 'item_none')})").alias("value")
    )
    pairs = neither.union(one).union(two).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.union(over)


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of every source of ``documents`` differs within its language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
