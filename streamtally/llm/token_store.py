"""Token ids of a corpus in raw binary shards with keyed access.

A store is a folder with one pair of files for each shard, and a manifest
table.  ``*.ids`` holds the shard's token ids back to back as little-endian
unsigned integers of 16 bits, or 32 for vocabularies that need them.
``*.idx`` is a NumPy archive with the documents' keys in file order, where
each document's ids start, and a minimal perfect hash from key to document.
Each file name is used once, and only files named in the manifest count, so a
task that is run again leaves nothing half written in the store.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.llm.perfect_hash import PerfectHash
from streamtally.llm.text import slices
from streamtally.llm.tokens import encoder, read_vocabulary
from streamtally.storage import Staging

END_ID = 1
READ_IDS = 2_000_000
MANIFEST = "shard int, name string, documents long, tokens long, width int"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class Shard:
    """One shard of a store, read through its index."""

    def __init__(self, folder: str, name: str, width: int):
        self.files, root = open_folder(folder)
        self.path, self.type = f"{root}/{name}", np.dtype(f"<u{width}")
        with self.files.open_input_file(f"{self.path}.idx") as f:
            index = np.load(io.BytesIO(f.read()))
        self.nulls, self.keys, self.starts = int(index["nulls"]), index["keys"], index["starts"]
        self.hash = PerfectHash(index["sizes"], index["bits"], index["fingerprints"])
        self.first = index["first"]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place in the shard of the first document with each key, or -1."""
        slots = self.hash.find(keys)
        return np.where(slots >= 0, self.first[slots], -1) if len(self.first) else slots

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids of documents ``start`` to ``stop - 1`` in a row."""
        a, b = (int(self.starts[i]) * self.type.itemsize for i in (start, stop))
        with self.files.open_input_file(f"{self.path}.ids") as f:
            return np.frombuffer(f.read_at(b - a, a), self.type)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key, or None."""
        at = int(self.find(np.array([key]))[0])
        return None if at < 0 else self.ids(at, at + 1)


def _index(keys: pa.Array, starts: np.ndarray) -> bytes:
    nulls = keys.null_count
    values = keys.slice(nulls).to_numpy(zero_copy_only=False).astype(np.int64)
    distinct, first = np.unique(values, return_index=True)
    table = PerfectHash.build(distinct)
    places = np.zeros(len(distinct), np.int64)
    places[table.find(distinct)] = first + nulls
    out = io.BytesIO()
    np.savez(out, nulls=nulls, keys=values, starts=starts, first=places, sizes=table.sizes, bits=table.bits, fingerprints=table.fingerprints)
    return out.getvalue()


def write_store(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and store the ids in ascending key order.

    ``key`` is an integer column.  Null keys come first and are read in scans
    only; of rows with one key, :meth:`Shard.get` gives the first.  A null
    text is stored as an empty one.  Returns the manifest.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    # The hash and the tie spread copies of one key over several shards.
    rows = rows.withColumns({"crc": F.xxhash64("text"), "tie": F.monotonically_increasing_id()})
    rows = rows.repartitionByRange("key", "crc", "tie").sortWithinPartitions("key", "crc", "tie").select("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, end_id)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        files, root = open_folder(folder)
        name, out, keys, counts = uuid.uuid4().hex, None, [], []
        for batch in batches:
            for part in slices(batch, "text"):
                if out is None:
                    files.create_dir(root)
                    out = files.open_output_stream(f"{root}/{name}.ids")
                ids, starts = encode.encode(part.column("text"))
                out.write(ids.astype(f"<u{width}").tobytes())
                keys.append(part.column("key"))
                counts.append(np.diff(starts))
        if out is None:
            return
        out.close()
        starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        with files.open_output_stream(f"{root}/{name}.idx") as f:
            f.write(_index(pa.concat_arrays(keys), starts))
        row = [[TaskContext.get().partitionId()], [name], [len(starts) - 1], [int(starts[-1])], [width]]
        yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1]), *(pa.array(x, pa.int64()) for x in row[2:4]), pa.array(row[4], pa.int32())], ["shard", "name", "documents", "tokens", "width"])

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def scan_store(manifest: DataFrame, folder: str) -> DataFrame:
    """Read a store back: ``key, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it.  Each key is looked
    up in its shard's index; an index that does not lead to the key's own
    document raises an error.
    """
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(folder, row["name"], row["width"])
            n, nulls = row["documents"], shard.nulls
            place = np.arange(n)
            new = np.ones(len(shard.keys), bool)
            new[1:] = shard.keys[1:] != shard.keys[:-1]
            runs = np.flatnonzero(new)
            found = shard.find(shard.keys[runs])
            if (found != runs + nulls).any():
                raise OSError(f"the index of {shard.path} does not match its documents")
            place[nulls:] = np.repeat(found - runs, np.diff(np.append(runs, n - nulls))) + np.arange(n - nulls)
            at = 0
            while at < n:
                stop = max(at + 1, int(np.searchsorted(shard.starts, shard.starts[at] + READ_IDS, "right")) - 1)
                ids = memoryview(shard.ids(at, stop).astype("<u4"))
                starts = shard.starts[place[at:stop]]
                ends = shard.starts[place[at:stop] + 1]
                base = shard.starts[at]
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip((starts - base).tolist(), (ends - base).tolist(), strict=True)]
                own = np.arange(at, stop)
                keys = pa.array(shard.keys[np.maximum(own - nulls, 0)] if len(shard.keys) else np.zeros(len(own), np.int64), mask=own < nulls)
                yield pa.RecordBatch.from_arrays([keys, pa.array(starts + row["base"]), pa.array(ends - starts), pa.array(crcs, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])
                at = stop

    # One task for each shard: the manifest itself is tiny.
    return shards.repartition(max(1, manifest.count())).mapInArrow(read, "key long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written to a store and read back."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = Staging(spark, "tokens").path("store")
    return scan_store(write_store(docs, folder, vocabulary), folder).withColumnRenamed("key", "doc_id")
