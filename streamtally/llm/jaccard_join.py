"""Joining documents of similar wording along chosen paths.

Texts are represented by MinHash values, of which similar texts share most.
A run puts all texts into one node and splits it again and again: each node
chooses a few positions at random, and texts with the same value there go on
together.  Small nodes are compared text by text.  A pair can be parted in one
run, so several runs with other choices bring the share of pairs found to the
target.  Pairs found this way form groups, within which all texts are then
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.graph import components, local_components
from streamtally.llm.minhash import minhash_bins
from streamtally.llm.similar import link_similar
from streamtally.llm.text import mix, slices
from streamtally.storage import Staging

SIMILARITY = 0.8
RECALL = 0.999
POSITIONS = 64
SMALL_NODE = 64
DEPTH = 4
GROUP_ROWS = 20_000


def runs_needed(similarity: float, recall: float) -> int:
    """Runs that find a pair of this similarity with probability ``recall`` down to the greatest depth.

    A node chooses ``1 / similarity`` positions on average, so a similar pair
    stays together in one child of each node on average.
    """
    extra = 1 / similarity - 1
    kept = 1.0
    for _ in range(DEPTH):
        part = 1 - similarity * kept
        kept = 1 - (1 - extra) * part - extra * part**2
    return math.ceil(math.log(1 - recall) / math.log(1 - kept))


def children(nodes: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The child nodes that each (node, sketch) row goes on to, and the row of each."""
    rows, found = [], []
    for pick in range(2):
        choice = mix(nodes, 11 + pick)
        position = (choice % np.uint64(POSITIONS)).astype(np.int64)
        # Every node chooses one position, and some choose a second.
        chosen = np.arange(len(nodes)) if not pick else np.flatnonzero((choice >> np.uint64(11)) / 2**53 < 1 / similarity - 1)
        value = sketches[chosen, position[chosen]].astype(np.uint64)
        rows.append(chosen)
        found.append(mix(mix(nodes[chosen], 13) ^ (value << np.uint64(7) | position[chosen].astype(np.uint64)), 17))
    return np.concatenate(found).view(np.int64), np.concatenate(rows)


def _sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, POSITIONS)


def similar_candidates(sketches: DataFrame, similarity: float, recall: float, stage: Staging) -> DataFrame:
    """Edges ``a, b`` between texts (``id, sketch``) that are probably similar."""
    runs = np.arange(1, runs_needed(similarity, recall) + 1)
    enough = (similarity - 4 * math.sqrt(similarity * (1 - similarity) / POSITIONS)) * POSITIONS

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 10_000) for batch in batches for i in range(0, len(batch), 10_000)):
            sketch, ids = _sketches(part.column("sketch")), part.column("id").to_numpy()
            if "node" in part.schema.names:
                nodes = part.column("node").to_numpy().view(np.uint64)
            else:
                nodes, sketch, ids = np.tile(runs, len(part)).astype(np.uint64), np.repeat(sketch, len(runs), 0), np.repeat(ids, len(runs))
            found, rows = children(nodes, sketch, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids[rows])], ["node", "id"])

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("node")
        node, ids, sketch = group.column("node").to_numpy(), group.column("id").to_numpy(), _sketches(group.column("sketch"))
        pairs = []
        for gap in range(1, SMALL_NODE):
            at = np.flatnonzero(node[gap:] == node[:-gap])
            if not len(at):
                break
            pairs.append(np.stack([at, at + gap])[:, (sketch[at] == sketch[at + gap]).sum(axis=1) >= enough])
        a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
        leader = local_components(len(ids), a, b)
        joined = leader != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[leader[joined]]})

    rows, edges = sketches, None
    for level in range(1, DEPTH + 1):
        nodes = stage.save(rows.mapInArrow(split, "node long, id long").distinct(), f"nodes-{level}")
        sizes = stage.save(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1"), f"sizes-{level}")
        live = nodes.join(sizes, "node")
        small = live.where(F.col("n") <= SMALL_NODE)
        many = sizes.where(F.col("n") <= SMALL_NODE).agg(F.sum("n")).first()[0] or 0
        groups = F.pmod(F.xxhash64("node"), F.lit(-(-many // GROUP_ROWS) + 1)).alias("group")
        near = small.join(sketches, "id").select(groups, "node", "id", "sketch")
        near = near.groupBy("group").applyInArrow(compare, "a long, b long")
        edges = near if edges is None else edges.union(near)
        large = live.where(F.col("n") > SMALL_NODE)
        if level == DEPTH:
            # These share a value at every step of the path: one group, compared exactly later.
            edges = edges.union(large.select(F.col("id").alias("a"), F.col("first").alias("b")))
        elif sizes.where(F.col("n") > SMALL_NODE).isEmpty():
            break
        else:
            rows = large.select("id", "node").join(sketches, "id")
    return stage.save(edges.distinct(), "candidate-edges")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of similar texts of every row: ``key, class_id, links``.

    Texts are similar if the Jaccard similarity of their sets of five-word
    shingles is ``similarity`` or more.  A class holds all texts that links
    connect, and is named by its smallest key.  ``links`` is the number of
    other distinct texts that a text is similar to.  Equal texts are joined
    first and compared once, so copies cost nothing more.  Null and empty
    texts are copies of each other; texts without words are similar only to
    equal ones.
    """
    stage = Staging(docs.sparkSession, "similar")
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), value.alias("text")).withColumn("id", F.xxhash64("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            bins, wordless = minhash_bins(part.column("text"), POSITIONS)
            data = (bins & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            marks = pa.array([None if none else x.tobytes() for x, none in zip(data, wordless, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("key"), part.column("bytes"), marks], ["id", "key", "bytes", "sketch"])

    kind = dict(rows.dtypes)["key"]
    sketched = rows.select("id", "key", "text", F.octet_length("text").cast("long").alias("bytes")).mapInArrow(sketch, f"id long, key {kind}, bytes long, sketch binary")
    sketched = stage.save(sketched, "sketches")
    firsts = sketched.groupBy("id").agg(F.min("key").alias("key"), F.first("bytes").alias("bytes"), F.first("sketch").alias("sketch"))
    distinct = stage.save(firsts, "distinct")
    edges = similar_candidates(distinct.where("sketch is not null").select("id", "sketch"), similarity, recall, stage)
    groups = components(edges, stage, "candidates").join(distinct.select("id", "bytes"), "id")
    # One row of each distinct text: the one with the smallest key.
    texts = rows.join(distinct.select("id", "key"), ["id", "key"]).select("id", "text")
    links, counts = link_similar(texts, groups, similarity, stage)
    classes = components(links, stage, "classes")
    named = distinct.select("id", "key").join(classes, "id", "left").join(counts, "id", "left")
    named = named.select("id", "key", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    names = named.groupBy("component").agg(F.min("key").alias("class_id"))
    named = stage.save(named.join(names, "component").select("id", "class_id", "links"), "named")
    return sketched.select("id", "key").join(named, "id").select(F.col("key").alias(key), "class_id", "links")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
