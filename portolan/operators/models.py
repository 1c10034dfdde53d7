"""Models over the monthly series: port clusters, value forecasts and level shifts.

Series are aggregated per month first, so every model works on small tables:
one row per (series, month). Clustering uses MLlib's distributed k-means;
forecasts and shift tests are closed-form aggregates and windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.audit import month_index
from portolan.sources.tables import store

MODES = list(range(1, 10))


def monthly_series(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Value per series and month index ``p``, months without rows filled with 0 between the
    series' first month and the last month of the input. The sums are stored, so the rows are read once."""
    monthly = store(rows.groupBy(*keys, month_index(F.col("file_year"), F.col("file_month")).alias("p")).agg(
        F.coalesce(F.sum("VALUE"), F.lit(0)).cast("double").alias("value")), "monthly-values")
    last = monthly.agg(F.max("p")).first()[0] or 0
    firsts = monthly.groupBy(*keys).agg(F.min("p").alias("first"))
    months = firsts.select(*keys, F.explode(F.sequence(F.col("first"), F.lit(last))).alias("p"))
    sums = monthly.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("p").alias("_p"), "value")
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("p") == F.col("_p")])
    return months.join(sums, cond, "left").select(
        *keys, "p", F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def port_mix_features(rows: DataFrame, chapters: int = 100) -> DataFrame:
    """Per port: value shares of transport modes 1-9 and other, and of commodity chapters 0-99 and other."""
    ported = rows.filter(F.col("DEPE").isNotNull())
    value = F.coalesce(F.col("VALUE"), F.lit(0)).cast("double")
    mode = F.col("DISAGMOT")
    parts = [F.sum(F.when(mode == m, value).otherwise(0.0)).alias(f"m{m}") for m in MODES]
    parts.append(F.sum(F.when(mode.isNull() | ~mode.isin(MODES), value).otherwise(0.0)).alias("m_other"))
    chapter = F.col("COMMODITY2")
    chapter_parts = [F.sum(F.when(chapter == c, value).otherwise(0.0)).alias(f"c{c}") for c in range(chapters)]
    chapter_parts.append(F.sum(F.when(chapter.isNull() | ~chapter.between(0, chapters - 1), value).otherwise(0.0)).alias("c_other"))
    totals = ported.groupBy("DEPE").agg(*parts, *chapter_parts, F.sum(value).alias("total"),
                                        F.count(F.lit(1)).alias("rows"))
    share = [F.when(F.col("total") > 0, F.col(c) / F.col("total")).otherwise(0.0)
             for c in [f"m{m}" for m in MODES] + ["m_other"] + [f"c{c}" for c in range(chapters)] + ["c_other"]]
    return totals.select("DEPE", "total", "rows", F.array(*share).alias("mix"))


def cluster_ports_by_mode_mix(rows: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Clusters of ports with similar mode and commodity mix of value (k-means on value shares).

    Rerunning on the grown table recomputes the clusters from all months.
    Output: DEPE, cluster, the dominant mode and chapter, total value and rows.
    The features are stored, so that the passes of k-means don't read the rows again.
    """
    features = store(port_mix_features(rows), "port-mix").withColumn("features", array_to_vector("mix"))
    ports = features.count()
    model = KMeans(k=max(1, min(k, ports)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    mix = F.col("mix")
    mode_shares = F.slice(mix, 1, len(MODES))
    chapter_shares = F.slice(mix, len(MODES) + 2, 100)
    dominant_mode = F.array_position(mode_shares, F.array_max(mode_shares)).cast("int")
    dominant_chapter = (F.array_position(chapter_shares, F.array_max(chapter_shares)) - 1).cast("int")
    return clustered.select(
        "DEPE", F.col("cluster").cast("int").alias("cluster"),
        F.when(F.array_max(mode_shares) > 0, dominant_mode).alias("dominant_mode"),
        F.when(F.array_max(chapter_shares) > 0, dominant_chapter).alias("dominant_chapter"),
        F.col("total").cast("bigint").alias("value"), "rows")


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the keys and shared columns of ``left`` stay."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in left.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def forecast_monthly_value(rows: DataFrame, horizon: int = 12, half_life: float = 18.0) -> DataFrame:
    """Next ``horizon`` months of value per partner country and mode.

    Per series: a least-squares linear trend over all months plus the mean
    residual of each calendar month (additive seasonality). A month weighs half
    as much as one ``half_life`` months later; forecasts below 0 are cut to 0.
    """
    keys = ["COUNTRY", "DISAGMOT"]
    series = monthly_series(rows, keys)
    last = series.agg(F.max("p")).first()[0] or 0
    window = series.withColumn("t", (F.col("p") - last).cast("double")).withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life))
    sums = window.groupBy(*keys).agg(
        F.sum("w").alias("_w"), F.sum(F.col("w") * F.col("t")).alias("_wt"), F.sum(F.col("w") * F.col("value")).alias("_wv"),
        F.sum(F.col("w") * F.col("t") * F.col("t")).alias("_wtt"), F.sum(F.col("w") * F.col("t") * F.col("value")).alias("_wtv"),
        F.count(F.lit(1)).alias("months"))
    spread = F.col("_w") * F.col("_wtt") - F.col("_wt") * F.col("_wt")
    fit = sums.select(*keys, "months", (F.col("_wt") / F.col("_w")).alias("_t"), (F.col("_wv") / F.col("_w")).alias("_v"),
                      F.when(F.col("months") > 1, (F.col("_w") * F.col("_wtv") - F.col("_wt") * F.col("_wv")) / spread)
                      .otherwise(0.0).alias("slope"))
    fit = fit.withColumn("intercept", F.col("_v") - F.col("slope") * F.col("_t"))
    residual = _join_keys(window, fit, keys).select(
        *keys, (F.col("p") % 12).alias("calendar_month"), "w",
        (F.col("value") - F.col("intercept") - F.col("slope") * F.col("t")).alias("r"))
    seasonal = residual.groupBy(*keys, "calendar_month").agg((F.sum(F.col("w") * F.col("r")) / F.sum("w")).alias("season"))
    ahead = fit.select(*keys, "slope", "intercept", "months",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).withColumn(
        "calendar_month", (F.lit(last) + F.col("h")) % 12)
    joined = _join_keys(ahead, seasonal, [*keys, "calendar_month"], "left")
    target = F.lit(last) + F.col("h")
    point = F.col("intercept") + F.col("slope") * F.col("h") + F.coalesce(F.col("season"), F.lit(0.0))
    return joined.select(
        *keys, (target / 12).cast("int").alias("file_year"), (target % 12 + 1).cast("int").alias("file_month"),
        F.col("h").cast("int").alias("horizon"), F.greatest(point, F.lit(0.0)).alias("forecast"),
        F.col("slope").alias("trend_per_month"), F.col("months").cast("int").alias("history_months"))


def detect_trend_breaks(rows: DataFrame, span: int = 6, min_t: float = 3.0, min_change: float = 0.25) -> DataFrame:
    """Months where a port's or a mode's monthly value shifts level.

    For every month with ``span`` months on each side, compares the mean of the
    ``span`` months from it on with the mean of the ``span`` months before;
    a break needs a Welch t statistic of at least ``min_t`` and a relative
    change of at least ``min_change``. A shift between months without any
    variance is certain (an infinite statistic). Of neighbouring months that
    qualify, the one with the strongest statistic is reported.
    """
    # Both kinds of series come from these sums, so the rows are read once.
    totals = store(rows.groupBy("DEPE", "DISAGMOT", "file_year", "file_month").agg(F.sum("VALUE").alias("VALUE")), "monthly-totals")

    def breaks(kind: str, key: str) -> DataFrame:
        series = monthly_series(totals.filter(F.col(key).isNotNull()), [key])
        order = Window.partitionBy(key).orderBy("p")
        before = order.rowsBetween(-span, -1)
        after = order.rowsBetween(0, span - 1)
        stats = series.select(
            F.lit(kind).alias("series"), F.col(key).cast("string").alias("key"), "p",
            F.count(F.lit(1)).over(before).alias("_nb"), F.count(F.lit(1)).over(after).alias("_na"),
            F.avg("value").over(before).alias("before_mean"), F.avg("value").over(after).alias("after_mean"),
            F.var_samp("value").over(before).alias("_vb"), F.var_samp("value").over(after).alias("_va"))
        full = stats.filter((F.col("_nb") == span) & (F.col("_na") == span))
        se = F.sqrt((F.col("_vb") + F.col("_va")) / span)
        change = F.col("after_mean") - F.col("before_mean")
        scored = full.withColumn("t_stat", F.when(se > 0, change / se).when(change != 0, F.signum(change) * float("inf"))).withColumn(
            "rel_change", F.when(F.col("before_mean") != 0, change / F.abs(F.col("before_mean"))))
        found = scored.filter((F.abs(F.col("t_stat")) >= min_t)
                              & (F.abs(F.coalesce(F.col("rel_change"), F.lit(float("inf")))) >= min_change))
        run = F.col("p") - F.row_number().over(Window.partitionBy("key").orderBy("p"))
        strongest = Window.partitionBy("key", "_run").orderBy(
            F.abs("t_stat").desc(), F.abs(F.col("after_mean") - F.col("before_mean")).desc(), "p")
        return found.withColumn("_run", run).withColumn("_rank", F.row_number().over(strongest)).filter("_rank = 1").drop("_run", "_rank")

    found = breaks("port", "DEPE").unionByName(breaks("mode", "DISAGMOT"))
    return found.select("series", "key", (F.col("p") / 12).cast("int").alias("file_year"),
                        (F.col("p") % 12 + 1).cast("int").alias("file_month"),
                        "before_mean", "after_mean", "rel_change", "t_stat")
