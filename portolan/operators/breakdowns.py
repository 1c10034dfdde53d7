"""Breakdowns of trade value by direction, origin, region, weight and cost.

Conditional sums keep each breakdown to one aggregation; grouping sets give
subtotals in the same pass instead of one aggregation per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.reference_sql import lenient_sql
from portolan.operators.trends import safe_ratio, trade_type, value_or_zero

CANADA = 4100
MEXICO = 5200


def freight_cost_ratio_by_mode(rows: DataFrame) -> DataFrame:
    """Freight charges over goods value for imports, per transport mode and year."""
    imports = rows.filter((trade_type() == 2) & F.col("VALUE").isNotNull() & F.col("FREIGHT_CHARGES").isNotNull())
    totals = imports.groupBy("file_year", "DISAGMOT").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("FREIGHT_CHARGES").alias("freight"),
        F.sum("VALUE").alias("value"))
    return totals.withColumn("ratio", safe_ratio(F.col("freight"), F.col("value")))


def value_per_weight_by_commodity(rows: DataFrame) -> DataFrame:
    """Value per unit of shipping weight per chapter and year, over rows that report a weight."""
    weighed = rows.filter(F.col("COMMODITY2").isNotNull() & (F.col("SHIPWT") > 0) & F.col("VALUE").isNotNull())
    totals = weighed.groupBy("COMMODITY2", "file_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("VALUE").alias("value"), F.sum("SHIPWT").alias("weight"))
    return totals.withColumn("value_per_weight", safe_ratio(F.col("value"), F.col("weight")))


def domestic_foreign_export_split(rows: DataFrame) -> DataFrame:
    """Export value split by domestic, foreign and unknown origin, per partner country and year."""
    df_code = F.col("DF")

    def part(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("VALUE"))), F.lit(0)).cast("bigint")

    split = rows.filter(trade_type() == 1).groupBy("file_year", "COUNTRY").agg(
        part(df_code == 1).alias("domestic"),
        part(df_code == 2).alias("foreign"),
        part(df_code.isNull() | ~df_code.isin(1, 2)).alias("unknown"))
    return split.withColumn("total", F.col("domestic") + F.col("foreign") + F.col("unknown"))


def partner_region() -> F.Column:
    """Canadian province for Canada, Mexican state for Mexico; trimmed, upper-cased, empty as NULL."""
    raw = F.when(F.col("COUNTRY") == CANADA, F.col("CANPROV")).otherwise(F.col("MEXSTATE"))
    return F.nullif(F.upper(F.trim(raw)), F.lit(""))


def province_state_breakdown(rows: DataFrame) -> DataFrame:
    """Yearly value by Canadian province or Mexican state of the partner side."""
    return (rows.filter(F.col("COUNTRY").isin(CANADA, MEXICO))
            .groupBy("file_year", "COUNTRY", partner_region().alias("region"))
            .agg(value_or_zero().alias("value"), F.count(F.lit(1)).alias("rows")))


def country_mode_trade_cube(rows: DataFrame) -> DataFrame:
    """Yearly value over every subset of (country, mode, trade type), as grouping sets.

    ``grouping`` is a mask of three characters, ``1`` where that dimension is rolled up.
    """
    dims = ["COUNTRY", "DISAGMOT", "trade_type"]
    subsets = [[d for d, bit in zip(dims, mask) if bit == "0"]
               for mask in (format(i, "03b") for i in range(8))]
    finest = rows.groupBy("file_year", "COUNTRY", "DISAGMOT", trade_type().alias("trade_type")).agg(
        F.sum("VALUE").alias("VALUE"), F.count(F.lit(1)).alias("_rows"))
    cube = finest.groupingSets([["file_year", *s] for s in subsets], "file_year", *dims).agg(
        F.concat(*[F.grouping(d).cast("string") for d in dims]).alias("grouping"),
        value_or_zero().alias("value"),
        F.sum("_rows").alias("rows"))
    return cube.select("file_year", "grouping", *dims, "value", "rows")


def port_states(lookups: DataFrame) -> DataFrame:
    """US state of each port code, from the lowest sheet line when a code repeats."""
    ports = lookups.filter(F.col("sheet") == "PORT_Codes").filter(F.col("code_text").isNotNull())
    return ports.groupBy("code_text").agg(F.min_by("label2", "line_no").alias("port_state"))


def state_port_rollup(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Yearly value by port within the port's US state, with state subtotals and a grand total."""
    states = F.broadcast(port_states(lookups))
    by_port = rows.groupBy("file_year", "DEPE").agg(F.sum("VALUE").alias("VALUE"), F.count(F.lit(1)).alias("_rows"))
    located = by_port.join(states, by_port["DEPE"] == states["code_text"], "left")
    sets = [["file_year", "port_state", "DEPE"], ["file_year", "port_state"], ["file_year"]]
    rolled = located.groupingSets(sets, "file_year", "port_state", "DEPE").agg(
        (F.grouping("port_state") * 2 + F.grouping("DEPE")).alias("_level"),
        value_or_zero().alias("value"),
        F.sum("_rows").alias("rows"))
    level = (F.when(F.col("_level") == 0, F.lit("port")).when(F.col("_level") == 1, F.lit("state"))
             .otherwise(F.lit("all")))
    return rolled.select("file_year", level.alias("level"), "port_state", "DEPE", "value", "rows")


def export_import_mode_shift(rows: DataFrame, first_year: int = 2014, last_year: int = 2022) -> DataFrame:
    """Change in each mode's share of value between two years, per partner country and direction."""
    scoped = (rows.filter(F.col("COUNTRY").isNotNull() & F.col("file_year").isin(first_year, last_year))
              .withColumn("trade_type", trade_type()).filter(F.col("trade_type").isin(1, 2)))
    values = scoped.groupBy("COUNTRY", "trade_type", "DISAGMOT", "file_year").agg(value_or_zero().alias("value"))
    total = F.sum("value").over(Window.partitionBy("COUNTRY", "trade_type", "file_year"))
    shares = values.withColumn("share", safe_ratio(F.col("value"), total))

    def share_in(year):
        present = F.max((F.col("file_year") == year).cast("int")) == 1
        return F.when(present, F.max(F.when(F.col("file_year") == year, F.col("share")))).otherwise(F.lit(0.0))

    pivot = shares.groupBy("COUNTRY", "trade_type", "DISAGMOT").agg(
        share_in(first_year).alias(f"share_{first_year}"), share_in(last_year).alias(f"share_{last_year}"))
    return pivot.withColumn("shift", F.col(f"share_{last_year}") - F.col(f"share_{first_year}"))


def _over_conformed(body: str) -> str:
    from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL
    body = body.lstrip()
    if body.startswith("WITH "):
        return f"WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL}),\n{body[5:]}"
    return f"WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL})\n{body}"


_TT = lenient_sql("TRDTYPE", "INTEGER")

# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
FREIGHT_COST_RATIO_BY_MODE_SQL = _over_conformed(f"""
SELECT *, CASE WHEN value <> 0 THEN freight / value END AS ratio FROM (
  SELECT file_year, DISAGMOT, count(*) AS rows, CAST(sum(FREIGHT_CHARGES) AS BIGINT) AS freight,
         CAST(sum(VALUE) AS BIGINT) AS value
  FROM conformed WHERE {_TT} = 2 AND VALUE IS NOT NULL AND FREIGHT_CHARGES IS NOT NULL GROUP BY ALL)""")

VALUE_PER_WEIGHT_BY_COMMODITY_SQL = _over_conformed("""
SELECT *, CASE WHEN weight <> 0 THEN value / weight END AS value_per_weight FROM (
  SELECT COMMODITY2, file_year, count(*) AS rows, CAST(sum(VALUE) AS BIGINT) AS value,
         CAST(sum(SHIPWT) AS BIGINT) AS weight
  FROM conformed WHERE COMMODITY2 IS NOT NULL AND SHIPWT > 0 AND VALUE IS NOT NULL GROUP BY ALL)""")

DOMESTIC_FOREIGN_EXPORT_SPLIT_SQL = _over_conformed(f"""
SELECT *, domestic + "foreign" + unknown AS total FROM (
  SELECT file_year, COUNTRY,
         CAST(coalesce(sum(VALUE) FILTER (WHERE DF = 1), 0) AS BIGINT) AS domestic,
         CAST(coalesce(sum(VALUE) FILTER (WHERE DF = 2), 0) AS BIGINT) AS "foreign",
         CAST(coalesce(sum(VALUE) FILTER (WHERE DF IS NULL OR DF NOT IN (1, 2)), 0) AS BIGINT) AS unknown
  FROM conformed WHERE {_TT} = 1 GROUP BY ALL)""")

PROVINCE_STATE_BREAKDOWN_SQL = _over_conformed("""
SELECT file_year, COUNTRY,
       NULLIF(upper(trim(CASE WHEN COUNTRY = 4100 THEN CANPROV ELSE MEXSTATE END)), '') AS region,
       CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value, count(*) AS rows
FROM conformed WHERE COUNTRY IN (4100, 5200) GROUP BY ALL""")

COUNTRY_MODE_TRADE_CUBE_SQL = _over_conformed(f"""
SELECT file_year,
       CAST(grouping(COUNTRY) AS VARCHAR) || CAST(grouping(DISAGMOT) AS VARCHAR)
         || CAST(grouping(trade_type) AS VARCHAR) AS grouping,
       COUNTRY, DISAGMOT, trade_type, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value, count(*) AS rows
FROM (SELECT file_year, COUNTRY, DISAGMOT, {_TT} AS trade_type, VALUE FROM conformed)
GROUP BY GROUPING SETS (
  (file_year, COUNTRY, DISAGMOT, trade_type), (file_year, COUNTRY, DISAGMOT), (file_year, COUNTRY, trade_type),
  (file_year, COUNTRY), (file_year, DISAGMOT, trade_type), (file_year, DISAGMOT), (file_year, trade_type),
  (file_year))""")


def _state_port_rollup_sql() -> str:
    from portolan.sources.code_sheets import LOAD_CODE_SHEETS_SQL
    from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL
    return f"""
WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL}),
lookups AS ({LOAD_CODE_SHEETS_SQL}),
states AS (SELECT code_text, arg_min(label2, line_no) AS port_state FROM lookups
           WHERE sheet = 'PORT_Codes' AND code_text IS NOT NULL GROUP BY code_text),
located AS (SELECT c.file_year, s.port_state, c.DEPE, c.VALUE FROM conformed c
            LEFT JOIN states s ON s.code_text = c.DEPE)
SELECT file_year,
       CASE grouping(port_state) * 2 + grouping(DEPE) WHEN 0 THEN 'port' WHEN 1 THEN 'state' ELSE 'all' END
         AS level,
       port_state, DEPE, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value, count(*) AS rows
FROM located
GROUP BY GROUPING SETS ((file_year, port_state, DEPE), (file_year, port_state), (file_year))
"""


STATE_PORT_ROLLUP_SQL = _state_port_rollup_sql()

EXPORT_IMPORT_MODE_SHIFT_SQL = _over_conformed(f"""
WITH v AS (
  SELECT COUNTRY, {_TT} AS trade_type, DISAGMOT, file_year, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
  FROM conformed WHERE COUNTRY IS NOT NULL AND file_year IN (2014, 2022) AND {_TT} IN (1, 2) GROUP BY ALL),
s AS (
  SELECT *, CASE WHEN sum(value) OVER (PARTITION BY COUNTRY, trade_type, file_year) <> 0
                 THEN value / sum(value) OVER (PARTITION BY COUNTRY, trade_type, file_year) END AS share
  FROM v)
SELECT COUNTRY, trade_type, DISAGMOT,
       CASE WHEN bool_or(file_year = 2014) THEN max(share) FILTER (WHERE file_year = 2014) ELSE 0.0 END AS share_2014,
       CASE WHEN bool_or(file_year = 2022) THEN max(share) FILTER (WHERE file_year = 2022) ELSE 0.0 END AS share_2022,
       share_2022 - share_2014 AS shift
FROM s GROUP BY COUNTRY, trade_type, DISAGMOT""")
