"""Exact nearest ports by cosine similarity of their commodity mix.

Ports are split into blocks of bounded size. Every (query block, candidate
block) pair is one group of ``applyInPandas``: it holds two blocks of sparse
vectors, scores them with one matrix product and keeps the best ``k``
candidates of each query port. A final window keeps the best ``k`` over all
candidate blocks. No group holds all ports and no row per port pair is
emitted, while every pair is still scored, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

BLOCK_PORTS = 2000
# Similarities are rounded to this many decimals before ranking, so that equal
# mixes tie exactly whatever the order of summation, and ties go to the lower code.
DECIMALS = 12

NEIGHBOUR_SCHEMA = StructType([
    StructField("DEPE", StringType()), StructField("neighbour", StringType()),
    StructField("similarity", DoubleType())])


def port_vectors(rows: DataFrame) -> DataFrame:
    """Per port: chapters and unit-length value weights (ports with a zero vector are left out)."""
    cells = (rows.filter(F.col("DEPE").isNotNull() & F.col("COMMODITY2").isNotNull())
             .groupBy("DEPE", "COMMODITY2").agg(F.coalesce(F.sum("VALUE"), F.lit(0)).cast("double").alias("v"))
             .filter(F.col("v") != 0))
    return cells.groupBy("DEPE").agg(
        F.collect_list("COMMODITY2").alias("chapters"), F.collect_list("v").alias("weights"),
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))


def _top_k_in_block(k: int):
    decimals = DECIMALS

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        queries = pdf[pdf["role"] == "q"]
        candidates = pdf[pdf["role"] == "c"]
        if queries.empty or candidates.empty:
            return pd.DataFrame({"DEPE": [], "neighbour": [], "similarity": []})
        dims = sorted({int(c) for cs in pdf["chapters"] for c in cs})
        col = {c: i for i, c in enumerate(dims)}

        def dense(part):
            m = np.zeros((len(part), len(dims)))
            for r, (cs, ws, norm) in enumerate(zip(part["chapters"], part["weights"], part["norm"])):
                for c, w in zip(cs, ws):
                    m[r, col[int(c)]] = w / norm
            return m

        sims = np.round(dense(queries) @ dense(candidates).T, decimals)
        q_ports = queries["DEPE"].to_numpy()
        c_ports = candidates["DEPE"].to_numpy()
        order_of_codes = np.argsort(np.argsort(c_ports, kind="stable"), kind="stable")
        out_q, out_c, out_s = [], [], []
        for i, port in enumerate(q_ports):
            row = sims[i]
            keep = c_ports != port
            idx = np.nonzero(keep)[0]
            if idx.size == 0:
                continue
            best = idx[np.lexsort((order_of_codes[idx], -row[idx]))][:k]
            out_q.extend([port] * len(best))
            out_c.extend(c_ports[best])
            out_s.extend(row[best])
        return pd.DataFrame({"DEPE": out_q, "neighbour": out_c, "similarity": out_s})
    return score


def port_similarity(rows: DataFrame, k: int = 5, block_ports: int = BLOCK_PORTS) -> DataFrame:
    """For each port, the ``k`` ports with the most similar commodity mix (cosine), ranked 1..k."""
    vectors = port_vectors(rows)
    ports = vectors.count()
    blocks = max(1, math.ceil(ports / block_ports))
    block = F.pmod(F.xxhash64("DEPE"), F.lit(blocks)).cast("int")
    others = F.sequence(F.lit(0), F.lit(blocks - 1))
    base = vectors.withColumn("_block", block)
    as_query = base.select(F.col("_block").alias("qb"), F.explode(others).alias("cb"), F.lit("q").alias("role"),
                           "DEPE", "chapters", "weights", "norm")
    as_candidate = base.select(F.explode(others).alias("qb"), F.col("_block").alias("cb"), F.lit("c").alias("role"),
                               "DEPE", "chapters", "weights", "norm")
    scored = as_query.unionByName(as_candidate).groupBy("qb", "cb").applyInPandas(
        _top_k_in_block(k), NEIGHBOUR_SCHEMA)
    order = Window.partitionBy("DEPE").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order).cast(IntegerType()))
    return ranked.filter(F.col("rank") <= k).select("DEPE", "rank", "neighbour", "similarity")


def _sql():
    from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL
    return f"""
WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL}),
cells AS (SELECT DEPE, COMMODITY2, CAST(coalesce(sum(VALUE), 0) AS DOUBLE) AS v FROM conformed
          WHERE DEPE IS NOT NULL AND COMMODITY2 IS NOT NULL GROUP BY ALL HAVING coalesce(sum(VALUE), 0) <> 0),
norms AS (SELECT DEPE, sqrt(sum(v * v)) AS norm FROM cells GROUP BY DEPE),
dots AS (SELECT a.DEPE, b.DEPE AS neighbour, sum(a.v * b.v) AS dot FROM cells a JOIN cells b
         ON a.COMMODITY2 = b.COMMODITY2 AND a.DEPE <> b.DEPE GROUP BY ALL),
pairs AS (SELECT p.DEPE, q.DEPE AS neighbour, round(coalesce(d.dot, 0) / (p.norm * q.norm), {DECIMALS}) AS similarity
          FROM norms p JOIN norms q ON p.DEPE <> q.DEPE
          LEFT JOIN dots d ON d.DEPE = p.DEPE AND d.neighbour = q.DEPE)
SELECT DEPE, CAST(rank AS INTEGER) AS rank, neighbour, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY DEPE ORDER BY similarity DESC, neighbour ASC) AS rank FROM pairs)
WHERE rank <= 5
"""


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``; it scores every pair
# of ports, which only suits small test tables.
PORT_SIMILARITY_SQL = _sql()
