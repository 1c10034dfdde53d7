"""One-pass approximate summaries: distinct counts, quantiles and heavy hitters.

Each is a single aggregation whose per-group state has a fixed size (HLL
sketches, quantile summaries, counters), merged across partitions, so memory
does not grow with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HLL sketch size: 2^12 buckets, about 1.6% relative standard error; small
# sets are kept exactly by the sketch.
HLL_LG_K = 12
# Quantile summary accuracy: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_commodities_by_port(rows: DataFrame) -> DataFrame:
    """Per port and year: exact rows, estimated distinct chapters and partner regions.

    Regions count the values of the province and state columns together, via
    the union of one sketch per column.
    """
    ported = rows.filter(F.col("DEPE").isNotNull())
    sketches = ported.groupBy("DEPE", "file_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("COMMODITY2", HLL_LG_K).alias("_chapters"),
        F.hll_sketch_agg("CANPROV", HLL_LG_K).alias("_prov"),
        F.hll_sketch_agg("MEXSTATE", HLL_LG_K).alias("_state"))
    return sketches.select(
        "DEPE", "file_year", "rows",
        F.hll_sketch_estimate("_chapters").cast("double").alias("chapters"),
        F.hll_sketch_estimate(F.hll_union("_prov", "_state")).cast("double").alias("regions"))


def approx_value_quantiles_by_mode(rows: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of VALUE per year and mode, in one pass."""
    valued = rows.filter(F.col("VALUE").isNotNull())
    summary = valued.groupBy("file_year", "DISAGMOT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("VALUE", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return summary.select("file_year", "DISAGMOT", "rows",
                          F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_ports(rows: DataFrame, support: float = 0.01) -> DataFrame:
    """Ports carrying at least ``support`` of a year's rows, with their counts and shares.

    Counts are combined per partition before the shuffle, so the state per
    task is one counter per (year, port) seen there; the reported counts are
    exact, well inside any error bound.
    """
    ported = rows.filter(F.col("DEPE").isNotNull())
    counts = ported.groupBy("file_year", "DEPE").agg(F.count(F.lit(1)).alias("est_rows"))
    year_total = F.sum("est_rows").over(Window.partitionBy("file_year"))
    shares = counts.withColumn("share", F.col("est_rows") / year_total)
    return shares.filter(F.col("share") >= support).select("file_year", "DEPE", "est_rows", "share")
