"""Language identification with a bit-sliced Bloom filter over byte n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.batches import map_slices
from streamtally.llm.text import mix, utf8

GRAM_BYTES = 4
HASHES = 3
UNDETERMINED = "und"

#: ASCII letters in lower case and bytes of other characters stay; all else is a space.
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageFilter:
    """Bit L of ``words[0][j]`` is bit j of language L's Bloom filter.

    One lookup of an n-gram gives the set of all languages that use it.  Every 64
    languages have an array of their own.
    """

    languages: list[str]
    words: list[np.ndarray]
    false_rates: np.ndarray


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text, packed in 32 bits, and where each text's begin."""
    pad, empty = pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string())
    lower = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    data, offsets = utf8(pc.binary_join_element_wise(pad, lower, pad, empty))
    b = _FOLD[data]
    grams = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:] if len(b) > 3 else b[:0]
    return grams, offsets


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the n-grams that lie within each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    start, stop = offsets[:-1], np.maximum(offsets[1:] - GRAM_BYTES + 1, offsets[:-1])
    return sums[np.minimum(stop, len(values))] - sums[np.minimum(start, len(values))]


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 2000, min_rate: float = 2e-5, min_share: float = 0.25
) -> LanguageFilter:
    """Learn which n-grams each language uses from labelled texts.

    About ``sample_docs`` different texts of each language are read, chosen by a hash
    of the text; copies count once.  A language uses an n-gram that makes up ``min_rate`` of its
    n-grams or more, and at least ``min_share`` of the rate in the language
    where it is most frequent.  So at most ``1 / min_rate`` n-grams of each
    language reach the driver.  Null labels are ignored.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"))
    sizes = labelled.select("lang", "hash").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(F.expr(f"pmod(hash, n) < {int(sample_docs)}")).dropDuplicates(["lang", "hash"])

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, offsets = _grams(part.column("text"))
        names = part.column("lang").dictionary_encode()
        code = np.repeat(names.indices.to_numpy().astype(np.int64), np.diff(offsets))[: len(grams)]
        pairs, counts = np.unique(code << 32 | grams, return_counts=True)
        return pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(pairs >> 32)).cast(pa.string()), pa.array(pairs & 0xFFFFFFFF), pa.array(counts)], ["lang", "gram", "n"])

    counts = map_slices(chosen.select("text", "lang"), "text", count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total")).where(F.col("rate") >= min_rate)
    used = rates.select("lang", "gram", "rate").toPandas()
    used = used[used["rate"] >= min_share * used.groupby("gram")["rate"].transform("max")]
    # The most frequent language comes first and wins ties.
    languages = [r["lang"] for r in sizes.orderBy(F.desc("n"), "lang").collect()]
    return _fill(languages, [used["gram"][used["lang"] == x].to_numpy() for x in languages])


def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
    h = mix(grams)
    return [(h >> np.uint64(20 * k)).astype(np.int64) & (size - 1) for k in range(HASHES)]


def _fill(languages: list[str], grams: list[np.ndarray]) -> LanguageFilter:
    most = max([1024, *map(len, grams)])
    size = min(1 << 20, 1 << int(np.ceil(np.log2(8 * most))))
    words, rates = [], []
    for first in range(0, max(1, len(languages)), 64):
        group = grams[first : first + 64]
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if len(group) <= 8 * t().itemsize)
        words.append(np.zeros(size, width))
        for k, own in enumerate(group):
            bits = np.zeros(size, bool)
            for at in _places(own, size):
                bits[at] = True
            words[-1] |= bits.astype(width) << width(k)
            rates.append(bits.mean() ** HASHES)
    return LanguageFilter(languages, words, np.array(rates))


def identify_languages(docs: DataFrame, model: LanguageFilter, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row, with ``lang_pred`` and ``score``.

    Each n-gram of the whole text votes for all languages that use it.  Votes
    expected from false positives of the filter are taken off, and the
    language with the most votes wins; ``score`` is its share of the n-grams,
    from 0 to 1.  A null text, one without a letter, and any text under a
    model without languages is ``und`` with score 0.
    """
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict(part: pa.RecordBatch) -> pa.RecordBatch:
        column = part.column("_text")
        grams, offsets = _grams(column)
        places = _places(grams, len(model.words[0]))
        hits = [np.bitwise_and.reduce([words[at] for at in places]) for words in model.words]
        total = np.maximum(_per_text(np.ones(len(grams), np.int8), offsets), 1)
        votes = np.full((len(part), max(1, len(model.languages))), -1.0)
        for k, rate in enumerate(model.false_rates):
            own = hits[k // 64]
            found = _per_text((own >> own.dtype.type(k % 64)) & own.dtype.type(1), offsets)
            votes[:, k] = (found - total * rate) / (total * (1 - rate))
        best = votes.argmax(axis=1)
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        known = lettered & bool(model.languages)
        score = np.where(known, votes[np.arange(len(part)), best].clip(0, 1), 0.0)
        guess = names.take(pa.array(np.where(known, best, len(model.languages))))
        kept = [part.column(i) for i in range(len(keep))]
        return pa.RecordBatch.from_arrays([*kept, guess, pa.array(score)], [*keep, "lang_pred", "score"])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema.fields]
    return map_slices(rows, "_text", predict, ", ".join([*fields, "lang_pred string", "score double"]))


def held_out(key: str = "doc_id"):
    """Whether a document is kept out of training: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
