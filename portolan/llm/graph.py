"""Connected components of a link table, without collecting any of it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to directly or not.

    ``links`` has two integer columns, ``a`` and ``b``; nodes without links are
    absent from the result. Every round hangs the neighbours of each node below
    the smallest of them, first the larger ones and then the smaller ones, until
    all trees are stars. A round aggregates before it joins, so a node with very
    many links is no single group.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = stored(smaller.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def spanning_links(n: int, neighbours) -> np.ndarray:
    """For items 0..n-1, the first item of each one's component.

    ``neighbours(i, rest)`` gives those of ``rest`` that link with ``i``. An item
    leaves ``rest`` once it is reached, so a group of copies costs one look.
    """
    first = np.arange(n)
    rest = np.arange(n)
    while len(rest):
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            found = neighbours(queue.pop(), rest)
            if len(found):
                first[found] = root
                queue.extend(found.tolist())
                rest = rest[~np.isin(rest, found)]
    return first
