"""Document fingerprints by one-permutation MinHash, stored as packed low-order bits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.minhash import minhash_bins
from streamtally.llm.text import mix, slices
from streamtally.storage import Staging

BINS = 128
BITS = 4
_BIN_KEYS = mix(np.arange(BINS), 4)


class Fingerprints:
    """The low-order ``BITS`` bits of all bins of each text.

    Each value is first mixed with its bin.  Otherwise the few values of a
    short text, which fill all its bins, would leave it very few fingerprints.
    """

    def __init__(self, column: pa.Array):
        bins, self.wordless = minhash_bins(column, BINS)
        self.low = (mix(bins ^ _BIN_KEYS) & np.uint64((1 << BITS) - 1)).astype(np.uint8)

    def hex(self) -> list[str]:
        """Packed bits in hexadecimal; a text without words has an empty fingerprint."""
        packed = (self.low[:, ::2] << BITS | self.low[:, 1::2]).tobytes().hex()
        width = BINS * BITS // 4
        return ["" if none else packed[i * width : (i + 1) * width] for i, none in enumerate(self.wordless)]


def likeness(a: Fingerprints, b: Fingerprints, at: slice = slice(None), to: slice = slice(None)) -> np.ndarray:
    """Estimated share of common shingles of the texts ``a[at]`` and ``b[to]``, pair by pair.

    Unrelated bins agree by chance once in ``2 ** BITS`` times, which is taken
    off.  Two texts without words are alike, one and any other text are not.
    """
    same = (a.low[at] == b.low[to]).mean(axis=1)
    chance = 0.5**BITS
    both, one = a.wordless[at] & b.wordless[to], a.wordless[at] | b.wordless[to]
    return np.where(one, both.astype(float), ((same - chance) / (1 - chance)).clip(0, 1))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(keys: pa.Array, texts: list[str], following: list[str], marks: Fingerprints, next_marks: Fingerprints) -> dict[str, pa.Array]:
    changed = [edited(a, b) for a, b in zip(texts, following, strict=True)]
    own = Fingerprints(pa.array(changed, pa.large_string()))
    n = len(texts)
    return {
        "key": keys,
        "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        "fingerprint": pa.array(marks.hex()[:n], pa.string()),
        "edited_fingerprint": pa.array(own.hex(), pa.string()),
        "near_edited": pa.array(likeness(marks, own, slice(n))),
        "near_next": pa.array(likeness(marks, next_marks, slice(n), slice(len(next_marks.low) - n, None))),
    }


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, and compare it with that copy and with the next text.

    Texts follow each other by descending key, and the first follows the
    last.  The edited copy swaps a text's last half for the start of the next
    text.  One range partitioning puts neighbours together; only the first
    and last text of each partition are kept aside and joined afterwards.  A
    null text counts as an empty one.
    """
    stage = Staging(docs.sparkSession, "fingerprints")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["key"]
    order = [F.desc("key"), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"key {kind}, {RESULT}, edge string, block int, text string"
    arrow = pa.schema([("edge", pa.string()), ("block", pa.int32()), ("text", pa.string())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId(), None

        def edge(name: str, row: pa.RecordBatch) -> pa.RecordBatch:
            nulls = {f: pa.nulls(1, t) for f, t in zip(names, types, strict=True)}
            return pa.RecordBatch.from_pydict({"key": row.column("key"), **nulls, "edge": pa.array([name]), "block": pa.array([block], pa.int32()), "text": row.column("text").cast(pa.string())})

        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        for part in (part for batch in batches for part in slices(batch, "text")):
            if held is None:
                yield edge("first", part.slice(0, 1))
            else:
                part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
            held = part.slice(len(part) - 1)
            n = len(part) - 1
            if n:
                texts = part.column("text").to_pylist()
                marks = Fingerprints(part.column("text"))
                done = _compare(part.column("key").slice(0, n), texts[:n], texts[1:], marks, marks)
                yield pa.RecordBatch.from_pydict(done | {f.name: pa.nulls(n, f.type) for f in arrow})
        if held is not None:
            yield edge("last", held)

    def finish(part: pa.RecordBatch) -> pa.RecordBatch:
        texts, following = part.column("text"), part.column("following")
        return pa.RecordBatch.from_pydict(_compare(part.column("key"), texts.to_pylist(), following.to_pylist(), Fingerprints(texts), Fingerprints(following)))

    def finish_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield finish(part)

    done = stage.save(rows.mapInArrow(compare, schema), "compared")
    lasts = done.where("edge = 'last'").select("key", "block", "text")
    firsts = done.where("edge = 'first'").select(F.col("block").alias("next_block"), F.col("text").alias("following"))
    blocks = lasts.select("block")
    links = blocks.select(
        "block",
        F.coalesce(F.lead("block").over(Window.orderBy("block")), F.min("block").over(Window.partitionBy())).alias("next_block"),
    )
    open_rows = lasts.join(links, "block").join(firsts, "next_block").select("key", "text", "following")
    finished = open_rows.mapInArrow(finish_all, f"key {kind}, {RESULT}")
    whole = done.where("edge is null").drop("edge", "block", "text")
    return whole.unionByName(finished).withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
