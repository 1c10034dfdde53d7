"""Rankings and life spans of ports and commodity chapters.

Values are aggregated per (key, year) first; ranks are windows over those
small aggregates, ordered with explicit tie-breaks so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.audit import month_index, period_label
from portolan.operators.trends import safe_ratio, value_or_zero

FIRST_REPORTED_YEAR = 2015


def top_ports_by_year(rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ports with the highest yearly value, ties to the lower port code."""
    yearly = rows.filter(F.col("DEPE").isNotNull()).groupBy("file_year", "DEPE").agg(
        value_or_zero().alias("value"), F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("file_year").orderBy(F.col("value").desc(), F.col("DEPE").asc())
    ranked = yearly.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= n).select("file_year", "rank", "DEPE", "value", "rows")


def top_commodities_by_country_year(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` chapters with the highest value per partner country and year, with their share."""
    yearly = (rows.filter(F.col("COMMODITY2").isNotNull() & F.col("COUNTRY").isNotNull())
              .groupBy("file_year", "COUNTRY", "COMMODITY2").agg(value_or_zero().alias("value")))
    group = Window.partitionBy("file_year", "COUNTRY")
    order = group.orderBy(F.col("value").desc(), F.col("COMMODITY2").asc())
    ranked = yearly.select("*", F.row_number().over(order).alias("rank"),
                           F.sum("value").over(group).alias("_total"))
    return ranked.filter(F.col("rank") <= n).select(
        "file_year", "COUNTRY", "rank", "COMMODITY2", "value",
        safe_ratio(F.col("value"), F.col("_total")).alias("share"))


def port_rank_change(rows: DataFrame) -> DataFrame:
    """Each port's rank by yearly value and its move from the previous calendar year."""
    yearly = rows.filter(F.col("DEPE").isNotNull()).groupBy("DEPE", "file_year").agg(
        value_or_zero().alias("value"))
    order = Window.partitionBy("file_year").orderBy(F.col("value").desc(), F.col("DEPE").asc())
    ranked = yearly.withColumn("rank", F.row_number().over(order).cast("int"))
    previous = Window.partitionBy("DEPE").orderBy("file_year").rangeBetween(-1, -1)
    with_prev = ranked.withColumn("prev_rank", F.max("rank").over(previous))
    return with_prev.withColumn("change", F.col("prev_rank") - F.col("rank"))


def commodity_concentration_by_port(rows: DataFrame) -> DataFrame:
    """Herfindahl index of each port's yearly value across commodity chapters, and its top chapter."""
    per_chapter = (rows.filter(F.col("DEPE").isNotNull() & F.col("COMMODITY2").isNotNull())
                   .groupBy("DEPE", "file_year", "COMMODITY2").agg(value_or_zero().alias("v")))
    grouped = per_chapter.groupBy("DEPE", "file_year").agg(
        F.sum("v").cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("int").alias("chapters"),
        F.sum(F.col("v").cast("double") * F.col("v").cast("double")).alias("_squares"),
        F.max_by("COMMODITY2", F.struct(F.col("v"), -F.col("COMMODITY2"))).alias("top_chapter"),
    )
    total = F.col("total").cast("double")
    return grouped.select("DEPE", "file_year", "total", "chapters",
                          F.when(F.col("total") != 0, F.col("_squares") / (total * total)).alias("hhi"),
                          "top_chapter")


def port_mode_mix(rows: DataFrame) -> DataFrame:
    """Each transport mode's share of a port's value over the whole span."""
    mix = rows.filter(F.col("DEPE").isNotNull()).groupBy("DEPE", "DISAGMOT").agg(value_or_zero().alias("value"))
    port = Window.partitionBy("DEPE")
    return mix.withColumn("share", safe_ratio(F.col("value"), F.sum("value").over(port)))


def new_port_commodity_pairs(rows: DataFrame, first_reported_year: int = FIRST_REPORTED_YEAR) -> DataFrame:
    """(port, chapter) pairs in the first year they have rows, from ``first_reported_year`` on."""
    yearly = (rows.filter(F.col("DEPE").isNotNull() & F.col("COMMODITY2").isNotNull())
              .groupBy("DEPE", "COMMODITY2", "file_year")
              .agg(value_or_zero().alias("value"), F.count(F.lit(1)).alias("rows")))
    first = F.min("file_year").over(Window.partitionBy("DEPE", "COMMODITY2"))
    return (yearly.withColumn("_first", first)
            .filter((F.col("file_year") == F.col("_first")) & (F.col("file_year") >= first_reported_year))
            .select("file_year", "DEPE", "COMMODITY2", "value", "rows"))


def port_first_last_month(rows: DataFrame) -> DataFrame:
    """First and last active month, active months, value and rows of every port."""
    monthly = rows.filter(F.col("DEPE").isNotNull()).groupBy("DEPE", "file_year", "file_month").agg(
        F.sum("VALUE").alias("v"), F.count(F.lit(1)).alias("n"))
    period = month_index(F.col("file_year"), F.col("file_month"))
    span = monthly.groupBy("DEPE").agg(
        F.min(period).alias("_first"), F.max(period).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("active_months"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("value"),
        F.sum("n").cast("bigint").alias("rows"))
    return span.select(
        "DEPE",
        period_label((F.col("_first") / 12).cast("int"), F.col("_first") % 12 + 1).alias("first_month"),
        period_label((F.col("_last") / 12).cast("int"), F.col("_last") % 12 + 1).alias("last_month"),
        "active_months", "value", "rows")


def port_activity_gaps(rows: DataFrame) -> DataFrame:
    """Runs of consecutive months without rows between a port's first and last active month."""
    active = (rows.filter(F.col("DEPE").isNotNull())
              .select("DEPE", month_index(F.col("file_year"), F.col("file_month")).alias("p")).distinct())
    following = F.lead("p").over(Window.partitionBy("DEPE").orderBy("p"))
    gaps = active.withColumn("_next", following).filter(F.col("_next") - F.col("p") > 1)
    start = F.col("p") + 1
    end = F.col("_next") - 1
    return gaps.select(
        "DEPE",
        period_label((start / 12).cast("int"), start % 12 + 1).alias("gap_start"),
        period_label((end / 12).cast("int"), end % 12 + 1).alias("gap_end"),
        (F.col("_next") - F.col("p") - 1).cast("int").alias("months"))


def _over_conformed(body: str) -> str:
    from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL
    body = body.lstrip()
    if body.startswith("WITH "):
        return f"WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL}),\n{body[5:]}"
    return f"WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL})\n{body}"


def _period_sql(p: str) -> str:
    return f"printf('%04d-%02d', ({p}) // 12, ({p}) % 12 + 1)"


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
TOP_PORTS_BY_YEAR_SQL = _over_conformed("""
SELECT file_year, rank, DEPE, value, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY file_year ORDER BY value DESC, DEPE ASC) AS rank FROM (
    SELECT file_year, DEPE, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value, count(*) AS rows
    FROM conformed WHERE DEPE IS NOT NULL GROUP BY ALL))
WHERE rank <= 10""")

TOP_COMMODITIES_BY_COUNTRY_YEAR_SQL = _over_conformed("""
SELECT file_year, COUNTRY, rank, COMMODITY2, value, share FROM (
  SELECT *, row_number() OVER (PARTITION BY file_year, COUNTRY ORDER BY value DESC, COMMODITY2 ASC) AS rank,
         CASE WHEN sum(value) OVER (PARTITION BY file_year, COUNTRY) <> 0
              THEN value / sum(value) OVER (PARTITION BY file_year, COUNTRY) END AS share FROM (
    SELECT file_year, COUNTRY, COMMODITY2, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
    FROM conformed WHERE COMMODITY2 IS NOT NULL AND COUNTRY IS NOT NULL GROUP BY ALL))
WHERE rank <= 5""")

PORT_RANK_CHANGE_SQL = _over_conformed("""
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_year ORDER BY value DESC, DEPE ASC) AS INTEGER) AS rank FROM (
    SELECT DEPE, file_year, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
    FROM conformed WHERE DEPE IS NOT NULL GROUP BY ALL))
SELECT c.DEPE, c.file_year, c.value, c.rank, p.rank AS prev_rank, p.rank - c.rank AS change
FROM ranked c LEFT JOIN ranked p ON p.DEPE = c.DEPE AND p.file_year = c.file_year - 1""")

COMMODITY_CONCENTRATION_BY_PORT_SQL = _over_conformed("""
SELECT DEPE, file_year, CAST(sum(v) AS BIGINT) AS total, CAST(count(*) AS INTEGER) AS chapters,
       CASE WHEN sum(v) <> 0 THEN sum((v / sum_v) * (v / sum_v)) END AS hhi,
       arg_max(COMMODITY2, v * 1000 - COMMODITY2) AS top_chapter
FROM (SELECT *, sum(v) OVER (PARTITION BY DEPE, file_year) AS sum_v FROM (
        SELECT DEPE, file_year, COMMODITY2, CAST(coalesce(sum(VALUE), 0) AS HUGEINT) AS v
        FROM conformed WHERE DEPE IS NOT NULL AND COMMODITY2 IS NOT NULL GROUP BY ALL))
GROUP BY DEPE, file_year""")

PORT_MODE_MIX_SQL = _over_conformed("""
SELECT *, CASE WHEN sum(value) OVER (PARTITION BY DEPE) <> 0 THEN value / sum(value) OVER (PARTITION BY DEPE) END
       AS share
FROM (SELECT DEPE, DISAGMOT, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
      FROM conformed WHERE DEPE IS NOT NULL GROUP BY ALL)""")

NEW_PORT_COMMODITY_PAIRS_SQL = _over_conformed("""
SELECT file_year, DEPE, COMMODITY2, value, rows FROM (
  SELECT *, min(file_year) OVER (PARTITION BY DEPE, COMMODITY2) AS first_year FROM (
    SELECT DEPE, COMMODITY2, file_year, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value, count(*) AS rows
    FROM conformed WHERE DEPE IS NOT NULL AND COMMODITY2 IS NOT NULL GROUP BY ALL))
WHERE file_year = first_year AND file_year >= 2015""")

PORT_FIRST_LAST_MONTH_SQL = _over_conformed(f"""
SELECT DEPE, {_period_sql('min(file_year * 12 + file_month - 1)')} AS first_month,
       {_period_sql('max(file_year * 12 + file_month - 1)')} AS last_month,
       CAST(count(DISTINCT file_year * 12 + file_month) AS INTEGER) AS active_months,
       CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value, count(*) AS rows
FROM conformed WHERE DEPE IS NOT NULL GROUP BY DEPE""")

PORT_ACTIVITY_GAPS_SQL = _over_conformed(f"""
SELECT DEPE, {_period_sql('p + 1')} AS gap_start, {_period_sql('nxt - 1')} AS gap_end,
       CAST(nxt - p - 1 AS INTEGER) AS months
FROM (SELECT DEPE, p, lead(p) OVER (PARTITION BY DEPE ORDER BY p) AS nxt FROM (
        SELECT DISTINCT DEPE, file_year * 12 + file_month - 1 AS p FROM conformed WHERE DEPE IS NOT NULL))
WHERE nxt - p > 1""")
