"""Exact word-shingle Jaccard similarity within groups of candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.graph import local_components
from streamtally.llm.text import shingles
from streamtally.storage import Staging

GROUP_BYTES = 4 << 20
BLOCK_TEXTS = 512
COLUMNS = 4096


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text, shingle) pairs, and the size of each text's set."""
    hashes, starts = shingles(column)
    text = np.repeat(np.arange(len(column)), np.diff(starts))
    order = np.lexsort((text, hashes))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[new], hashes[new]
    return text, hashes, np.bincount(text, minlength=len(column))


def similar_pairs(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of texts with a Jaccard similarity of ``least`` or more.

    Shared shingles are counted as a product of 0/1 matrices, a few thousand
    columns at a time; shingles of a single text are left out.  ``hashes`` are
    in order.
    """
    n = len(sizes)
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    column = np.cumsum(new) - 1
    common = np.bincount(column, minlength=1) > 1
    keep = common[column] if len(column) else np.zeros(0, bool)
    text, column = text[keep], (np.cumsum(common) - 1)[column[keep]]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        ones = np.zeros((n, min(COLUMNS, int(common.sum()) - start)), np.float32)
        ones[text[a:b], column[a:b] - start] = 1
        shared += ones @ ones.T
    union = sizes[:, None] + sizes[None, :] - shared
    return np.nonzero(np.triu((shared >= least * union - 1e-3) & (shared > 0), 1))


def link_similar(texts: DataFrame, candidates: DataFrame, least: float, stage: Staging) -> tuple[DataFrame, DataFrame]:
    """Compare distinct texts (``id, text``) with all others of their candidate group.

    ``candidates`` has ``id, component, bytes``.  Small groups share a task; a
    group of many or long texts is cut into blocks, and each pair of blocks is
    compared in a group of its own, so no task holds more than two blocks.
    Returns the links between similar texts, thinned out so that they still
    connect the same texts (``a, b``), and ``id, links``: with how many others
    each text is similar.
    """
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("sum"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("sum") / GROUP_BYTES)).cast("int")
    sizes = stage.save(sizes.where("n > 1").withColumn("blocks", blocks), "group-sizes")
    total = sizes.agg(F.sum("sum")).first()[0] or 0
    buckets = max(1, 2 * total // GROUP_BYTES)
    members = candidates.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    group = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.xxhash64("component", low, high))
    members = members.select("id", "component", "own", (low != high).alias("mixed"), group.alias("group"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("component", "ascending"), ("id", "ascending")])
        part, ids, own = (group.column(c).to_numpy() for c in ("component", "id", "own"))
        mixed = group.column("mixed").to_numpy()
        first = np.ones(len(ids), bool)
        first[1:] = ids[1:] != ids[:-1]
        group, part, ids, own, mixed = group.filter(pa.array(first)), part[first], ids[first], own[first], mixed[first]
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        count, leader = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ids)], strict=True):
            if b - a > 1:
                i, j = similar_pairs(*_sets(group.column("text").slice(a, b - a)), least)
                if mixed[a]:
                    across = own[a:b][i] != own[a:b][j]
                    i, j = i[across], j[across]
                count[a:b] = np.bincount(i, minlength=b - a) + np.bincount(j, minlength=b - a)
                leader[a:b] = a + local_components(b - a, i, j)
        held = count > 0
        return pa.table({"a": ids[held], "b": ids[leader[held]], "links": count[held]})

    rows = texts.join(members, "id").select("group", "id", "component", "own", "mixed", "text")
    found = stage.save(rows.groupBy("group").applyInArrow(compare, "a long, b long, links long"), "links")
    return found.select("a", "b"), found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))


