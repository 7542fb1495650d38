"""Connected components of very large sparse graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.storage import Staging


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 joined by the edges (a, b), the smallest node of each one's component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(edges: DataFrame, stage: Staging, name: str) -> DataFrame:
    """``id, component`` for every node of the edges ``a, b``; a component is named by its smallest node.

    In each round a node takes the smallest name among its neighbours, and
    then the name that this one has by now, so that names travel ever faster.
    Each round is stored, which keeps plans short and survives lost executors.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    both = stage.save(both, f"{name}-edges")
    names = stage.save(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("component")), f"{name}-0")
    changed, level = True, 0
    while changed:
        level += 1
        around = both.join(names.withColumnRenamed("id", "a"), "a").groupBy(F.col("b").alias("id")).agg(F.min("component").alias("near"))
        nearest = names.join(around, "id").select("id", "component", F.least("component", "near").alias("near"))
        onward = names.select(F.col("id").alias("near"), F.col("component").alias("far"))
        moved = nearest.join(onward, "near").select("id", F.col("component").alias("before"), F.col("far").alias("component"))
        latest = stage.save(moved, f"{name}-{level}")
        changed = not latest.where("before != component").isEmpty()
        stage.drop(f"{name}-{level - 1}")
        names = latest.drop("before")
    return names
