"""Monthly and yearly trade series over conformed freight rows.

Every report aggregates first (map-side partial aggregation, so a hot port
or month never reaches one task as raw rows) and only then applies windows,
which run over the small aggregated series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.reference_sql import lenient_sql
from portolan.functions.text import lenient_int
from portolan.operators.audit import month_index

SPAN_FIRST_YEAR = 2014
SEASONAL_LAST_YEAR = 2022


def trade_type() -> F.Column:
    """The integer part of TRDTYPE by the lenient rule."""
    return lenient_int("TRDTYPE", "int")


def value_or_zero() -> F.Column:
    """Sum of VALUE ignoring NULLs, 0 when there is none."""
    return F.coalesce(F.sum("VALUE"), F.lit(0)).cast("bigint")


def safe_ratio(num: F.Column, den: F.Column) -> F.Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def trade_trend(rows: DataFrame) -> DataFrame:
    """Row count and measure totals per file period, trade type and transport mode."""
    return rows.groupBy(
        "file_year", "file_month", trade_type().alias("trade_type"), F.col("DISAGMOT").alias("mode"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("VALUE").alias("value"),
        F.sum("SHIPWT").alias("shipwt"),
        F.sum("FREIGHT_CHARGES").alias("freight"),
    )


def compare_periods(rows: DataFrame, before: tuple[tuple[int, int], tuple[int, int]] = ((2019, 3), (2020, 2)),
                    after: tuple[tuple[int, int], tuple[int, int]] = ((2020, 3), (2021, 2))) -> DataFrame:
    """Value per country and mode in two file-period ranges, with absolute and relative change."""
    period = month_index(F.col("file_year"), F.col("file_month"))

    def bounds(r):
        return r[0][0] * 12 + r[0][1] - 1, r[1][0] * 12 + r[1][1] - 1

    in_before = period.between(*bounds(before))
    in_after = period.between(*bounds(after))
    totals = rows.filter(in_before | in_after).groupBy("COUNTRY", "DISAGMOT").agg(
        F.coalesce(F.sum(F.when(in_before, F.col("VALUE"))), F.lit(0)).cast("bigint").alias("value_before"),
        F.coalesce(F.sum(F.when(in_after, F.col("VALUE"))), F.lit(0)).cast("bigint").alias("value_after"),
    )
    change = F.col("value_after") - F.col("value_before")
    return totals.select("COUNTRY", "DISAGMOT", "value_before", "value_after", change.alias("change"),
                         safe_ratio(change, F.col("value_before")).alias("rel_change"))


def mode_share_by_month(rows: DataFrame) -> DataFrame:
    """Each transport mode's share of a month's value, per partner country."""
    monthly = rows.groupBy("file_year", "file_month", "COUNTRY", "DISAGMOT").agg(value_or_zero().alias("value"))
    month_country = Window.partitionBy("file_year", "file_month", "COUNTRY")
    return monthly.withColumn("share", safe_ratio(F.col("value"), F.sum("value").over(month_country)))


def year_to_date_totals(rows: DataFrame) -> DataFrame:
    """Monthly value per trade type with the running total from January of the same year."""
    monthly = (rows.withColumn("trade_type", trade_type()).filter(F.col("trade_type").isNotNull())
               .groupBy("file_year", "file_month", "trade_type").agg(value_or_zero().alias("value")))
    to_date = (Window.partitionBy("file_year", "trade_type").orderBy("file_month")
               .rangeBetween(Window.unboundedPreceding, 0))
    return monthly.withColumn("ytd_value", F.sum("value").over(to_date))


def trade_balance_by_country(rows: DataFrame) -> DataFrame:
    """Monthly exports, imports and balance per partner country."""
    tt = trade_type()
    totals = rows.filter(F.col("COUNTRY").isNotNull()).groupBy("file_year", "file_month", "COUNTRY").agg(
        F.coalesce(F.sum(F.when(tt == 1, F.col("VALUE"))), F.lit(0)).cast("bigint").alias("exports"),
        F.coalesce(F.sum(F.when(tt == 2, F.col("VALUE"))), F.lit(0)).cast("bigint").alias("imports"),
    )
    return totals.withColumn("balance", F.col("exports") - F.col("imports"))


def mode_pivot_by_month(rows: DataFrame, modes: range = range(1, 10)) -> DataFrame:
    """One row per month with each transport mode's value in its own column.

    Conditional sums in one aggregation: no extra job to find the pivot values.
    """
    mode = F.col("DISAGMOT")
    parts = [F.coalesce(F.sum(F.when(mode == m, F.col("VALUE"))), F.lit(0)).cast("bigint").alias(f"mode_{m}")
             for m in modes]
    other = F.coalesce(F.sum(F.when(mode.isNull() | ~mode.isin(list(modes)), F.col("VALUE"))),
                       F.lit(0)).cast("bigint").alias("mode_other")
    pivot = rows.groupBy("file_year", "file_month").agg(*parts, other)
    total = sum((F.col(f"mode_{m}") for m in modes), F.col("mode_other"))
    return pivot.withColumn("total", total)


def containerized_share_by_month(rows: DataFrame) -> DataFrame:
    """Share of value shipped in containers among rows with a known container code."""
    code = F.col("CONTCODE")
    totals = rows.groupBy("file_year", "file_month", "DISAGMOT").agg(
        F.coalesce(F.sum(F.when(code == "1", F.col("VALUE"))), F.lit(0)).cast("bigint").alias("containerized"),
        F.coalesce(F.sum(F.when(code.isin("0", "1"), F.col("VALUE"))), F.lit(0)).cast("bigint").alias("known"),
    )
    return totals.withColumn("share", safe_ratio(F.col("containerized"), F.col("known")))


def seasonality_index_by_mode(rows: DataFrame, first_year: int = SPAN_FIRST_YEAR,
                              last_year: int = SEASONAL_LAST_YEAR) -> DataFrame:
    """Mean value of each calendar month over the complete years, relative to the mode's monthly mean.

    Months without rows count as 0; every mode with rows gets all twelve months.
    """
    years = last_year - first_year + 1
    scoped = rows.filter(F.col("file_year").between(first_year, last_year) & F.col("DISAGMOT").isNotNull())
    by_month = scoped.groupBy("DISAGMOT", "file_month").agg(value_or_zero().alias("month_value"))
    by_mode = by_month.groupBy("DISAGMOT").agg(F.sum("month_value").alias("mode_value"))
    months = by_mode.select("DISAGMOT", "mode_value",
                            F.explode(F.sequence(F.lit(1), F.lit(12))).alias("file_month"))
    joined = months.join(by_month, ["DISAGMOT", "file_month"], "left")
    month_mean = F.coalesce(F.col("month_value"), F.lit(0)).cast("double") / years
    overall_mean = F.col("mode_value").cast("double") / (years * 12)
    return joined.select("DISAGMOT", "file_month", month_mean.alias("month_mean"),
                         overall_mean.alias("overall_mean"),
                         safe_ratio(month_mean, overall_mean).alias("index"))


def rolling_twelve_month_by_port(rows: DataFrame) -> DataFrame:
    """Monthly value per port with its trailing twelve-calendar-month total."""
    monthly = rows.filter(F.col("DEPE").isNotNull()).groupBy("DEPE", "file_year", "file_month").agg(
        value_or_zero().alias("value"))
    period = month_index(F.col("file_year"), F.col("file_month"))
    trailing = Window.partitionBy("DEPE").orderBy(period).rangeBetween(-11, 0)
    return monthly.select("DEPE", "file_year", "file_month", "value",
                          F.sum("value").over(trailing).alias("trailing_12"),
                          F.count(F.lit(1)).over(trailing).cast("int").alias("months_present"))


def year_over_year_by_commodity(rows: DataFrame) -> DataFrame:
    """Yearly value per commodity chapter with the previous calendar year's value and growth."""
    yearly = rows.filter(F.col("COMMODITY2").isNotNull()).groupBy("COMMODITY2", "file_year").agg(
        value_or_zero().alias("value"))
    previous_year = Window.partitionBy("COMMODITY2").orderBy("file_year").rangeBetween(-1, -1)
    prev = F.max("value").over(previous_year)
    return yearly.select("COMMODITY2", "file_year", "value", prev.alias("prev_value")).withColumn(
        "growth", safe_ratio(F.col("value") - F.col("prev_value"), F.col("prev_value")))


def _over_conformed(body: str) -> str:
    from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL
    body = body.lstrip()
    if body.startswith("WITH "):
        return f"WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL}),\n{body[5:]}"
    return f"WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL})\n{body}"


_TT = lenient_sql("TRDTYPE", "INTEGER")

# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
TRADE_TREND_SQL = _over_conformed(f"""
SELECT file_year, file_month, {_TT} AS trade_type, DISAGMOT AS mode, count(*) AS rows,
       CAST(sum(VALUE) AS BIGINT) AS value, CAST(sum(SHIPWT) AS BIGINT) AS shipwt,
       CAST(sum(FREIGHT_CHARGES) AS BIGINT) AS freight
FROM conformed GROUP BY ALL""")

COMPARE_PERIODS_SQL = _over_conformed("""
SELECT COUNTRY, DISAGMOT, vb AS value_before, va AS value_after, va - vb AS change,
       CASE WHEN vb <> 0 THEN (va - vb) / vb END AS rel_change
FROM (
  SELECT COUNTRY, DISAGMOT,
         CAST(coalesce(sum(VALUE) FILTER (WHERE file_year * 12 + file_month BETWEEN 2019 * 12 + 3 AND 2020 * 12 + 2), 0) AS BIGINT) AS vb,
         CAST(coalesce(sum(VALUE) FILTER (WHERE file_year * 12 + file_month BETWEEN 2020 * 12 + 3 AND 2021 * 12 + 2), 0) AS BIGINT) AS va
  FROM conformed
  WHERE file_year * 12 + file_month BETWEEN 2019 * 12 + 3 AND 2021 * 12 + 2
  GROUP BY COUNTRY, DISAGMOT)""")

MODE_SHARE_BY_MONTH_SQL = _over_conformed("""
SELECT *, CASE WHEN sum(value) OVER w <> 0 THEN value / sum(value) OVER w END AS share
FROM (SELECT file_year, file_month, COUNTRY, DISAGMOT, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
      FROM conformed GROUP BY ALL)
WINDOW w AS (PARTITION BY file_year, file_month, COUNTRY)""")

YEAR_TO_DATE_TOTALS_SQL = _over_conformed(f"""
SELECT *, CAST(sum(value) OVER (PARTITION BY file_year, trade_type ORDER BY file_month) AS BIGINT) AS ytd_value
FROM (SELECT file_year, file_month, {_TT} AS trade_type, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
      FROM conformed WHERE {_TT} IS NOT NULL GROUP BY ALL)""")

TRADE_BALANCE_BY_COUNTRY_SQL = _over_conformed(f"""
SELECT *, exports - imports AS balance FROM (
  SELECT file_year, file_month, COUNTRY,
         CAST(coalesce(sum(VALUE) FILTER (WHERE {_TT} = 1), 0) AS BIGINT) AS exports,
         CAST(coalesce(sum(VALUE) FILTER (WHERE {_TT} = 2), 0) AS BIGINT) AS imports
  FROM conformed WHERE COUNTRY IS NOT NULL GROUP BY ALL)""")

MODE_PIVOT_BY_MONTH_SQL = _over_conformed(
    "SELECT *, " + " + ".join(f"mode_{m}" for m in range(1, 10)) + " + mode_other AS total FROM (\n"
    "SELECT file_year, file_month, "
    + ", ".join(f"CAST(coalesce(sum(VALUE) FILTER (WHERE DISAGMOT = {m}), 0) AS BIGINT) AS mode_{m}"
                for m in range(1, 10))
    + ", CAST(coalesce(sum(VALUE) FILTER (WHERE DISAGMOT IS NULL OR DISAGMOT NOT BETWEEN 1 AND 9), 0) AS BIGINT)"
      " AS mode_other FROM conformed GROUP BY ALL)")

CONTAINERIZED_SHARE_BY_MONTH_SQL = _over_conformed("""
SELECT *, CASE WHEN known <> 0 THEN containerized / known END AS share FROM (
  SELECT file_year, file_month, DISAGMOT,
         CAST(coalesce(sum(VALUE) FILTER (WHERE CONTCODE = '1'), 0) AS BIGINT) AS containerized,
         CAST(coalesce(sum(VALUE) FILTER (WHERE CONTCODE IN ('0', '1')), 0) AS BIGINT) AS known
  FROM conformed GROUP BY ALL)""")

SEASONALITY_INDEX_BY_MODE_SQL = _over_conformed("""
SELECT m.DISAGMOT, m.file_month, coalesce(v.value, 0) / 9.0 AS month_mean, t.total / 108.0 AS overall_mean,
       CASE WHEN t.total <> 0 THEN (coalesce(v.value, 0) / 9.0) / (t.total / 108.0) END AS index
FROM (SELECT DISTINCT DISAGMOT, unnest(range(1, 13)) AS file_month FROM conformed
      WHERE file_year BETWEEN 2014 AND 2022 AND DISAGMOT IS NOT NULL) m
JOIN (SELECT DISAGMOT, coalesce(sum(VALUE), 0) AS total FROM conformed
      WHERE file_year BETWEEN 2014 AND 2022 AND DISAGMOT IS NOT NULL GROUP BY DISAGMOT) t USING (DISAGMOT)
LEFT JOIN (SELECT DISAGMOT, file_month, sum(VALUE) AS value FROM conformed
           WHERE file_year BETWEEN 2014 AND 2022 AND DISAGMOT IS NOT NULL GROUP BY ALL) v
       USING (DISAGMOT, file_month)""")

ROLLING_TWELVE_MONTH_BY_PORT_SQL = _over_conformed("""
SELECT DEPE, file_year, file_month, value,
       CAST(sum(value) OVER w AS BIGINT) AS trailing_12, CAST(count(*) OVER w AS INTEGER) AS months_present
FROM (SELECT DEPE, file_year, file_month, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
      FROM conformed WHERE DEPE IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY DEPE ORDER BY file_year * 12 + file_month RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)""")

YEAR_OVER_YEAR_BY_COMMODITY_SQL = _over_conformed("""
SELECT c.COMMODITY2, c.file_year, c.value, p.value AS prev_value,
       CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value END AS growth
FROM (SELECT COMMODITY2, file_year, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
      FROM conformed WHERE COMMODITY2 IS NOT NULL GROUP BY ALL) c
LEFT JOIN (SELECT COMMODITY2, file_year, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
           FROM conformed WHERE COMMODITY2 IS NOT NULL GROUP BY ALL) p
       ON p.COMMODITY2 = c.COMMODITY2 AND p.file_year = c.file_year - 1""")
