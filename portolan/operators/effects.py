"""Models that explain trade: the effect of an event, price against volume, and weight estimated from value.

All start from sums over the rows, so what they fit or chain is small however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.audit import month_index
from portolan.operators.trends import trade_type, value_or_zero
from portolan.sources.tables import store

# Months counted from year 0: March 2019 to February 2020, and the year after.
YEAR_BEFORE, YEAR_AFTER = (2019 * 12 + 2, 2020 * 12 + 1), (2020 * 12 + 2, 2021 * 12 + 1)
SPAN_START = 2014 * 12
EVENT_START, EVENT_END = 2020 * 12 + 2, 2021 * 12 + 1  # March 2020 to February 2021


def expected_values(months: np.ndarray, values: np.ndarray, first: int, start: int) -> tuple[np.ndarray, float]:
    """A straight line with a season, fitted by least squares to the months before ``start`` and extended over all ``months``.

    Also returns the standard deviation of what the fit leaves, NaN without a spare month.
    """
    x = np.column_stack([np.ones(len(months)), months - first, *[months % 12 == m for m in range(1, 12)]]).astype(float)
    known = months < start
    weights = np.linalg.lstsq(x[known], values[known], rcond=None)[0]
    spare = int(known.sum()) - 13
    left = values[known] - x[known] @ weights
    return x @ weights, float(np.sqrt(left @ left / spare)) if spare > 0 else float("nan")


def event_effect(rows: DataFrame, start: int = EVENT_START, end: int = EVENT_END, first: int = SPAN_START) -> DataFrame:
    """Monthly value during an event against what the trend and season before it let expect, per COUNTRY and DISAGMOT.

    Months are counted from year 0. Those in which the input has no rows at all
    are left out; in others a pair without rows has value 0. Pairs without value before the event are left out.
    ``z`` is the effect in standard deviations of the fit, NULL where these are below 1.
    """
    period = month_index(F.col("file_year"), F.col("file_month"))
    monthly = store(rows.filter(period.between(first, end)).groupBy("COUNTRY", "DISAGMOT", period.alias("p")).agg(
        value_or_zero().alias("value")), "monthly-values")
    known = sorted(r["p"] for r in monthly.select("p").distinct().collect())  # at most the months of the span

    def fit(pair: tuple, series: pd.DataFrame) -> pd.DataFrame:
        months = np.array(known)
        values = series.set_index("p")["value"].reindex(months, fill_value=0)
        expected, spread = expected_values(months, values.to_numpy(float), first, start)
        out = pd.DataFrame({"COUNTRY": pair[0], "DISAGMOT": pair[1], "file_year": months // 12, "file_month": months % 12 + 1, "value": values.to_numpy(), "expected": expected})
        out = out[months >= start] if values[months < start].sum() > 0 else out[:0]
        effect = out["value"] - out["expected"]
        return out.assign(effect=effect, cum_effect=effect.cumsum(), z=effect / spread if spread >= 1 else None)

    return monthly.groupBy("COUNTRY", "DISAGMOT").applyInPandas(
        fit, "COUNTRY int, DISAGMOT int, file_year int, file_month int, value long, expected double, effect double, cum_effect double, z double")


def price_and_volume(rows: DataFrame) -> DataFrame:
    """A yearly chained Fisher price index per COUNTRY and trade type, and value at the first year's prices.

    An item is a commodity by one mode, its price the value of a unit of weight. A
    year is linked to the one before over the items of both. Without common items,
    or after a year without rows, the index is NULL from there on.
    """
    pair = ["COUNTRY", "trade_type"]
    priced = rows.withColumn("trade_type", trade_type()).filter("VALUE > 0 and SHIPWT > 0").dropna(subset=[*pair, "COMMODITY2", "DISAGMOT"])
    items = store(priced.groupBy(*pair, "file_year", "COMMODITY2", "DISAGMOT").agg(F.sum("VALUE").alias("v"), F.sum("SHIPWT").alias("q")), "items")
    before = items.select(*pair, (F.col("file_year") + 1).alias("file_year"), "COMMODITY2", "DISAGMOT", F.col("v").alias("v0"), F.col("q").alias("q0"))
    met = items.join(before, [*pair, "file_year", "COMMODITY2", "DISAGMOT"])
    link = F.sqrt(F.sum(F.col("v") / F.col("q") * F.col("q0")) / F.sum("v0") * F.sum("v") / F.sum(F.col("v0") / F.col("q0") * F.col("q")))
    links = met.groupBy(*pair, "file_year").agg(link.alias("link"))
    years = items.groupBy(*pair, "file_year").agg(F.sum("v").cast("bigint").alias("value")).join(links, [*pair, "file_year"], "left")
    in_time = Window.partitionBy(*pair).orderBy("file_year")
    later = F.row_number().over(in_time) > 1
    broken = F.max(later & F.col("link").isNull()).over(in_time)
    chained = F.exp(F.sum(F.when(later, F.ln("link")).otherwise(0.0)).over(in_time))
    return years.withColumn("price_index", F.when(~broken, 100 * chained)).select(
        *pair, "file_year", "value", "price_index", (100 * F.col("value") / F.col("price_index")).alias("real_value"))


def estimated_tonnage(rows: DataFrame) -> DataFrame:
    """Reported, estimated and total weight per file period, COUNTRY and DISAGMOT.

    A row without weight gets its value times the weight per value of weighed
    rows: those of its commodity, country and year, else those of its commodity,
    else none, and its value counts as ``unestimated_value``. Only sums per group and commodity are joined.
    """
    weighed = F.coalesce(F.col("SHIPWT") > 0, F.lit(False))
    valued = F.coalesce(F.col("VALUE") > 0, F.lit(False))
    sums = store(rows.groupBy("file_year", "file_month", "COUNTRY", "DISAGMOT", "COMMODITY2").agg(
        F.sum(F.when(weighed, F.col("SHIPWT"))).alias("reported"), F.sum(F.when(~weighed & valued, F.col("VALUE"))).alias("open"),
        F.sum(F.when(weighed & valued, F.col("SHIPWT"))).alias("w"), F.sum(F.when(weighed & valued, F.col("VALUE"))).alias("v")), "weights")
    near = sums.groupBy("COMMODITY2", "COUNTRY", "file_year").agg((F.sum("w") / F.sum("v")).alias("near"))
    far = sums.groupBy("COMMODITY2").agg((F.sum("w") / F.sum("v")).alias("far"))
    ratio = F.coalesce("near", "far")
    total = sums.join(near, ["COMMODITY2", "COUNTRY", "file_year"], "left").join(far, "COMMODITY2", "left").groupBy(
        "file_year", "file_month", "COUNTRY", "DISAGMOT").agg(
        F.coalesce(F.sum("reported"), F.lit(0)).cast("bigint").alias("reported_weight"),
        F.coalesce(F.sum(F.col("open") * ratio), F.lit(0.0)).alias("estimated_weight"),
        F.coalesce(F.sum(F.when(ratio.isNull(), F.col("open"))), F.lit(0)).cast("bigint").alias("unestimated_value"))
    return total.select("file_year", "file_month", "COUNTRY", "DISAGMOT", "reported_weight", "estimated_weight",
                        (F.col("reported_weight") + F.col("estimated_weight")).alias("total_weight"), "unestimated_value")


def port_growth(rows: DataFrame, before: tuple[int, int] = YEAR_BEFORE, after: tuple[int, int] = YEAR_AFTER) -> DataFrame:
    """Per port, the change in value between two ranges of months, split into three effects that add up to it.

    ``overall`` is what the port would have gained with the growth of all trade,
    ``mix`` what its goods grew more than that everywhere, and ``own`` what is left: trade won from or lost to
    other ports. They are rounded to whole units, and NULL without any trade in the first range. Missing ports and
    commodities are a port and a commodity of their own.
    """
    period = month_index(F.col("file_year"), F.col("file_month"))
    first, second = period.between(*before), period.between(*after)

    def value(inside):
        return F.coalesce(F.sum(F.when(inside, F.col("VALUE"))), F.lit(0)).cast("bigint")

    sums = store(rows.filter(first | second).groupBy("DEPE", "COMMODITY2").agg(value(first).alias("b"), value(second).alias("a")), "port-goods")
    total = sums.agg(F.sum("b").alias("b"), F.sum("a").alias("a")).first()
    growth = F.lit(total["a"] / total["b"] if total["b"] else None).cast("double")
    goods = Window.partitionBy("COMMODITY2")  # one row per port
    of_goods = F.coalesce(F.try_divide(F.sum("a").over(goods), F.sum("b").over(goods)), F.lit(0.0))
    ports = sums.withColumn("g", of_goods).groupBy("DEPE").agg(
        F.sum("b").alias("value_before"), F.sum("a").alias("value_after"), F.sum(F.col("b") * F.col("g")).alias("with_goods"))
    return ports.select(
        "DEPE", "value_before", "value_after", F.round(F.col("value_before") * (growth - 1)).alias("overall"),
        F.round(F.col("with_goods") - F.col("value_before") * growth).alias("mix"),
        F.when(growth.isNotNull(), F.round(F.col("value_after") - F.col("with_goods"))).alias("own"))
