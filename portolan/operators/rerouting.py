"""Where trade could go when a port closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.reference_sql import lenient_sql
from portolan.operators.trends import trade_type
from portolan.sources.catalog import CURRENT_FILE_CATALOG_SQL
from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL
from portolan.sources.tables import store

FLOW = ["file_year", "COMMODITY2", "COUNTRY", "DISAGMOT", "trade_type"]


def reroute_closed_ports(rows: DataFrame) -> DataFrame:
    """Per year and port, the ports that could take over its trade if it closed, and what none could (``alternative`` NULL).

    A flow is the trade of one commodity with one partner country in one mode
    and direction; missing codes are a code of their own. The closed port's value in a flow goes to the
    flow's other ports in proportion to theirs. ``extra_load`` sets it against all trade the alternative has that year.

    The rows are reduced to one sum per flow and port before ports meet, so what is joined
    depends on the number of codes in use and not on the number of rows.
    """
    valued = rows.filter(F.col("DEPE").isNotNull() & (F.col("VALUE") > 0)).withColumn("trade_type", trade_type())
    sums = store(valued.groupBy(*FLOW, "DEPE").agg(F.sum("VALUE").alias("value")), "port-flows")
    others = F.sum("value").over(Window.partitionBy(*FLOW)) - F.col("value")  # one row per port
    closed = sums.withColumn("others", others)
    stranded = closed.filter("others = 0").groupBy("file_year", "DEPE").agg(F.sum("value").cast("double").alias("moved")).select(
        "file_year", "DEPE", F.lit(None).cast("string").alias("alternative"), "moved", F.lit(None).cast("double").alias("extra_load"))
    a, b = closed.filter("others > 0").alias("a"), sums.alias("b")
    same_flow = F.col("a.DEPE") != F.col("b.DEPE")
    for c in FLOW:
        same_flow &= F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    share = F.col("a.value") * (F.col("b.value") / F.col("a.others"))
    moved = a.join(b, same_flow).groupBy("a.file_year", "a.DEPE", F.col("b.DEPE").alias("alternative")).agg(F.sum(share).alias("moved"))
    load = sums.groupBy("file_year", F.col("DEPE").alias("alternative")).agg(F.sum("value").alias("own"))
    return moved.join(load, ["file_year", "alternative"]).select(
        "file_year", "DEPE", "alternative", "moved", (F.col("moved") / F.col("own")).alias("extra_load")).unionByName(stranded)


REROUTE_CLOSED_PORTS_SQL = f"""
WITH sums AS (
  SELECT r.file_year, COMMODITY2, COUNTRY, DISAGMOT, {lenient_sql('TRDTYPE', 'INTEGER')} AS trade_type, DEPE, sum(VALUE) AS value
  FROM ({CONFORMED_FREIGHT_ROWS_SQL}) r JOIN ({CURRENT_FILE_CATALOG_SQL}) c USING (path)
  WHERE c.family = 3 AND DEPE IS NOT NULL AND VALUE > 0 GROUP BY ALL
), flows AS (
  SELECT *, sum(value) OVER (PARTITION BY file_year, COMMODITY2, COUNTRY, DISAGMOT, trade_type) - value AS others FROM sums
), own AS (SELECT file_year, DEPE, sum(value) AS own FROM sums GROUP BY ALL)
SELECT a.file_year, a.DEPE, b.DEPE AS alternative, sum(a.value * (b.value / a.others)) AS moved,
       sum(a.value * (b.value / a.others)) / any_value(own) AS extra_load
FROM flows a JOIN sums b ON a.file_year = b.file_year AND a.DEPE <> b.DEPE AND a.COMMODITY2 IS NOT DISTINCT FROM b.COMMODITY2
  AND a.COUNTRY IS NOT DISTINCT FROM b.COUNTRY AND a.DISAGMOT IS NOT DISTINCT FROM b.DISAGMOT
  AND a.trade_type IS NOT DISTINCT FROM b.trade_type
JOIN own o ON o.file_year = b.file_year AND o.DEPE = b.DEPE
GROUP BY ALL
UNION ALL
SELECT file_year, DEPE, NULL, CAST(sum(value) AS DOUBLE), NULL FROM flows WHERE others = 0 GROUP BY ALL
"""
