"""Finding paragraphs that repeat across documents, word for word or nearly so.

Whole lines are compared first.  A passage can also repeat inside lines that
differ otherwise, so the lines that stay are cut into short runs of sentences,
and these are compared in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.graph import components
from streamtally.llm.minhash import minhash_bins
from streamtally.llm.similar import link_similar
from streamtally.llm.text import RollingHash, binary, mix, ragged, slices, utf8, word_bounds
from streamtally.storage import Staging

SIMILARITY = 0.8
RECALL = 0.995
BAND_ROWS = 3
LEAST_WORDS = 10
SENTENCE_WORDS = 40
CUT_WORDS = 8


def bands_needed(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` MinHash values with which a similar pair collides with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def sentence_runs(column: pa.Array, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of sentences in each line: line, first byte, end, and whether it is a single sentence.

    At every sentence begins the shortest run of whole sentences that has
    ``least_words`` words; where the line ends before, the run ends with it
    and begins earlier.  Sentences of more than ``SENTENCE_WORDS`` words are
    cut before about one word in ``CUT_WORDS``, chosen by its hash.  So a
    passage has the same runs in whatever line it stands, except at its ends.
    """
    data, offsets = utf8(column)
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    last = data[ends - 1]
    quoted = np.isin(last, list(b"\"')]")) & (ends - starts > 1)
    closes = np.isin(np.where(quoted, data[np.maximum(ends - 2, 0)], last), list(b".!?"))
    opens = np.append(True, closes[:-1])
    opens[first[:-1][first[:-1] < len(starts)]] = True
    sizes = np.diff(np.append(np.flatnonzero(opens), len(starts)))
    chosen = mix(RollingHash(data).between(starts, ends), 5) % np.uint64(CUT_WORDS) == 0
    opens |= chosen & np.repeat(sizes > SENTENCE_WORDS, sizes)
    begin = np.flatnonzero(opens)
    bounds = np.append(begin, len(starts))
    line = np.searchsorted(first, begin, "right") - 1
    low, high = first[line], first[line + 1]
    stop = bounds[np.minimum(np.searchsorted(bounds, begin + least_words), len(begin))]
    late = begin + least_words > high
    stop = np.where(late, high, stop)
    begin = np.where(late, bounds[np.maximum(np.searchsorted(bounds, high - least_words, "right") - 1, 0)], begin)
    new = begin >= low
    new[1:] &= (begin[1:] != begin[:-1]) | (stop[1:] != stop[:-1])
    line, begin, stop = line[new], begin[new], stop[new]
    single = bounds[np.searchsorted(bounds, begin) + 1] == stop
    return line, starts[begin], ends[stop - 1], single


def _matching(rows: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ``columns`` equal those of a row of ``wanted``; null keys are equal."""
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns]
    return rows.alias("a").join(wanted.alias("b"), same, "left_semi")


def _cut_out(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id, text`` of the ``wanted`` stretches of lines: ``id, key, place, start, bytes``."""
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("key", "place")]
    stretch = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("bytes").cast("int"))
    found = lines.alias("a").join(wanted.alias("b"), same).select("id", stretch.cast("string").alias("text"))
    # Keys may repeat, and then another line can have the same place.
    return found.where(F.xxhash64("text") == F.col("id"))


def _classes(units: DataFrame, lines: DataFrame, similarity: float, recall: float, stage: Staging) -> DataFrame:
    """Every unit of text with the first one of its class: ``id, key, place, start, long, bytes, kept``.

    ``units`` has ``key, place, start, long, text``, and ``lines`` the whole
    lines that they are from.  Equal units are of one class, and so are similar
    ones that are ``long``.
    """
    units = units.withColumn("id", F.xxhash64("text"))
    places = stage.save(units.select("id", "key", "place", "start", "long", F.octet_length("text").cast("long").alias("bytes")), "places")
    place = F.struct("key", "place", "start")
    firsts = places.groupBy("id").agg(F.min(place).alias("first"), F.min(F.when(F.col("long"), place)).alias("long_first"), F.first("bytes").alias("bytes"))
    firsts = stage.save(firsts.select("id", "first.*", "long_first", "bytes"), "firsts")
    bands = bands_needed(similarity, recall)
    needed = ("lines", "places", "firsts")

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            ids, first = np.unique(part.column("id").to_numpy(), return_index=True)
            part = part.take(pa.array(first))
            values, _ = minhash_bins(part.column("text"), bands * BAND_ROWS)
            values = values.reshape(len(part), bands, BAND_ROWS)
            marks = np.broadcast_to(mix(np.arange(bands)), (len(part), bands)).copy()
            for row in range(BAND_ROWS):
                marks = mix(marks ^ values[:, :, row], row)
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(c) for c in marks.view(np.int64).T)], ["id", *names])

    names = [f"band{i}" for i in range(bands)]
    marks = units.where("long").select("id", "text").mapInArrow(band, ", ".join(f"{c} long" for c in ("id", *names)))
    marks = stage.save(marks.groupBy("id").agg(*(F.first(c).alias(c) for c in names)), "bands")
    marks = marks.select("id", F.explode(F.array(*names)).alias("band"))
    # One shuffle of ids and bands; Spark keeps the ids of a frequent band on disk if need be.
    first = F.min("id").over(Window.partitionBy("band"))
    edges = marks.select(F.col("id").alias("a"), first.alias("b")).where("a != b").distinct()
    edges = stage.save(edges, "edges")
    stage.keep(*needed, "edges")
    groups = stage.save(components(edges, stage, "candidates").join(firsts.select("id", "bytes"), "id"), "groups")
    stage.keep(*needed, "groups")
    wanted = firsts.join(groups.select("id"), "id").select("id", "long_first.*", "bytes")
    links, _ = link_similar(_cut_out(lines, wanted), groups, similarity, stage)
    named = firsts.join(components(links, stage, "classes"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    kept = named.groupBy("component").agg(F.min(F.struct("key", "place", "start")).alias("kept"))
    named = stage.save(named.join(kept, "component").select("id", "kept"), "kept")
    stage.keep("lines", "places", "kept")
    return places.join(named, "id")


def _removed(classes: DataFrame, key: str) -> DataFrame:
    found = classes.where(~F.struct("key", "place", "start").eqNullSafe(F.col("kept")))
    names = {"key": key, "place": "paragraph", "start": "start", "bytes": "bytes"}
    kept = {"key": f"kept_{key}", "place": "kept_paragraph", "start": "kept_start"}
    return found.select(*(F.col(a).alias(b) for a, b in names.items()), *(F.col(f"kept.{a}").alias(b) for a, b in kept.items()))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, place, text``: the lines of all texts, numbered from 0, without the empty ones."""
    return docs.select(F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("place", "text")).where("text != ''")


def _whole(lines: DataFrame, least_words: int) -> DataFrame:
    """The lines that are not blank, as units of text."""
    # A line is cut up only as far as its length in words has to be known.
    long = F.size(F.split(F.trim("text"), r"\s+", least_words)) >= least_words
    return lines.where(F.col("text").rlike(r"\S")).select("key", "place", F.lit(0).cast("long").alias("start"), long.alias("long"), "text")


def repeated_paragraphs(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every paragraph that repeats an earlier one: ``key, paragraph, start, bytes, kept_key, kept_paragraph, kept_start``.

    Paragraphs are lines that are not blank; all lines are numbered from 0
    within their text.  Two are alike if they are equal, or if both have
    ``least_words`` words or more and the Jaccard similarity of their
    five-word shingles is ``similarity`` or more.  Of all paragraphs that such
    links connect, the one with the smallest key and number is kept and the
    others are returned for removal.  Equal paragraphs are compared once.
    Null texts have no paragraphs.
    """
    stage = Staging(docs.sparkSession, "paragraphs")
    lines = _lines(docs, key, text)
    return _removed(_classes(_whole(lines, least_words), lines, similarity, recall, stage), key)


def repeated_passages(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Repeated paragraphs, and passages that repeat inside the paragraphs that stay.

    The columns are those of ``repeated_paragraphs``.  ``start`` and ``bytes``
    tell which UTF-8 bytes of the line repeat; for a whole line these are all.
    Passages are runs of sentences of ``least_words`` words or more and can
    overlap.  Equal runs are alike, and so are similar single sentences.  The
    first of each class stays, so every sentence stays somewhere.
    """
    stage = Staging(docs.sparkSession, "paragraphs")
    lines = _lines(docs, key, text)
    classes = _classes(_whole(lines, least_words), lines, similarity, recall, stage)
    first = classes.where("long").where(F.struct("key", "place", "start").eqNullSafe(F.col("kept"))).select("id", "key", "place").distinct()
    staying = _matching(lines.withColumn("id", F.xxhash64("text")), first, "id", "key", "place").select("key", "place", "text")
    inner = Staging(docs.sparkSession, "passages")
    staying = inner.save(staying, "lines")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            data, offsets = utf8(part.column("text"))
            line, begin, end, single = sentence_runs(part.column("text"), least_words)
            texts = binary(data[ragged(begin, end - begin)], np.append(0, np.cumsum(end - begin))).cast(pa.string())
            columns = [part.column("key").take(pa.array(line)), part.column("place").take(pa.array(line)), pa.array(begin - offsets[line]), pa.array(single), texts]
            yield pa.RecordBatch.from_arrays(columns, ["key", "place", "start", "long", "text"])

    runs = staying.mapInArrow(cut, f"key {dict(staying.dtypes)['key']}, place int, start long, long boolean, text string")
    found = _classes(runs, staying, similarity, recall, inner)
    inner.drop("lines")
    return _removed(classes, key).unionByName(_removed(found, key))


def document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs of all documents, and passages within them, that repeat earlier ones."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
