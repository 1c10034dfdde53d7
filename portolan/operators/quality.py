"""Data-quality reports over raw lines and conformed rows.

Line-level reports (cast failures, malformed lines) reuse the header binding
of the conforming, so they see exactly the fields the consolidation reads.
Exact quantiles use the distributed row numbering instead of sorting a whole
group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.text import LENIENT_INT_PATTERN, digits_to_int, lenient_int
from portolan.operators.audit import month_index
from portolan.operators.joins import checked_broadcast
from portolan.operators.numbering import number_rows
from portolan.operators.trends import safe_ratio
from portolan.schema import INTEGER_COLUMNS, MEASURES, RAW_SCHEMA, RECORD_COLUMNS
from portolan.sources.catalog import path_period
from portolan.sources.freight_lines import raw_fields
from portolan.sources.tables import store

INT32_MAX = 2147483647


def column_profile_by_month(rows: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of each record column, per file period."""
    as_text = rows.select("file_year", "file_month",
                          *[F.col(c).cast("string").alias(c) for c in RECORD_COLUMNS])
    long = as_text.unpivot(["file_year", "file_month"], RECORD_COLUMNS, "column", "value")
    return long.groupBy("file_year", "file_month", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct"))


def duplicate_record_report(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Groups of identical records within a file period (NULL equal to NULL) with more than one row.

    Nearly every record is its own group, so the rows are shuffled before they are grouped: grouping them where
    they are read would hold all rows of a task's input. ``partitions`` bounds what a task groups.
    """
    keys = ["file_year", "file_month", *RECORD_COLUMNS]
    together = rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    groups = together.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("path").alias("files"))
    return groups.filter(F.col("copies") > 1)


def misfiled_row_report(rows: DataFrame) -> DataFrame:
    """Rows whose own year or month differs from the period of the file holding them."""
    row_year = lenient_int("YEAR", "int")
    row_month = lenient_int("MONTH", "int")
    differs = (row_year.isNull() | (row_year != F.col("file_year"))
               | row_month.isNull() | (row_month != F.col("file_month")))
    return (rows.filter(differs)
            .groupBy("path", "file_year", "file_month", row_year.alias("row_year"), row_month.alias("row_month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def measure_overflow_report(rows: DataFrame) -> DataFrame:
    """Per year and measure: rows above the 32-bit range, their total and largest value."""
    long = rows.select("file_year", *MEASURES).unpivot(["file_year"], MEASURES, "measure", "v")
    return (long.filter(F.col("v") > INT32_MAX).groupBy("file_year", "measure")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("v").alias("total"), F.max("v").alias("max")))


def cast_failures(bound: DataFrame) -> DataFrame:
    """Non-empty integer fields that the lenient rule turns into NULL, one row per line and column.

    ``reason`` is ``'range'`` for integer text out of the column's range, else ``'format'``.
    """
    integer = [f for f in RAW_SCHEMA.fields if f.name in INTEGER_COLUMNS]
    raw = raw_fields(bound, keep=("path", "line_no")).select("path", "line_no", *[f.name for f in integer])
    digits = raw.select("path", "line_no", *[f.name for f in integer], *[
        F.regexp_extract(f.name, LENIENT_INT_PATTERN, 1).alias(f"_d_{f.name}") for f in integer])
    checks = [F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("raw"),
                       F.col(f"_d_{f.name}").alias("digits"),
                       digits_to_int(f"_d_{f.name}", f.dataType.simpleString()).alias("value"))
              for f in integer]
    fields = digits.select("path", "line_no", F.explode(F.array(*checks)).alias("f"))
    failed = fields.filter(F.col("f.raw").isNotNull() & F.col("f.value").isNull())
    return failed.select(
        "path", "line_no", F.col("f.column").alias("column"), F.col("f.raw").alias("raw"),
        F.when(F.col("f.digits") != "", F.lit("range")).otherwise(F.lit("format")).alias("reason"))


def malformed_line_report(bound: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    fields = F.size("tokens")
    return bound.filter(fields != F.col("header_fields")).select(
        "path", "line_no", fields.alias("fields"), "header_fields",
        F.when(fields < F.col("header_fields"), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
        "line")


def family_overlap_check(rows: DataFrame) -> DataFrame:
    """Monthly rows and value per file family, with each family's share of the month."""
    family = path_period(F.col("path"))["family"]
    totals = rows.groupBy("file_year", "file_month", family.alias("family")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("VALUE").alias("value"))
    month = Window.partitionBy("file_year", "file_month")
    return totals.withColumn("share", safe_ratio(F.col("value"), F.sum("value").over(month)))


def _ranked(rows: DataFrame, group_by: list[str], value: str) -> DataFrame:
    """The values that are not NULL with their ``_rank`` in their group and the group's number of ``rows``."""
    present = store(rows.filter(F.col(value).isNotNull()).select(*group_by, value), "quantile-values")
    numbered = number_rows(present, group_by, [F.col(value).asc()], name="_rank")
    counts = present.groupBy(*group_by).agg(F.count(F.lit(1)).alias("rows")).select(
        *[F.col(g).alias(f"_g_{g}") for g in group_by], "rows")
    cond = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group_by])
    return numbered.join(checked_broadcast(counts), cond).select(
        *group_by, "rows", value, "_rank")


def exact_median(rows: DataFrame, group_by: list[str], value: str, name: str) -> DataFrame:
    """The median per group as ``name``, the mean of the middle two values where their number is even; groups of any size."""
    middle = _ranked(rows, group_by, value).filter("_rank in ((rows + 1) div 2, rows div 2 + 1)")
    return middle.groupBy(*group_by).agg(F.avg(value).alias(name))


def implausible_unit_values(rows: DataFrame, limit: float = 3.5) -> DataFrame:
    """Canonical rows whose value per weight lies far from what is usual for their commodity, mode and year.

    ``score`` is the distance of the logarithm from its median, in robust
    standard deviations (0.6745 times the distance over the median distance), so a few wild
    values don't hide each other. ``typical_value`` is what the weight lets expect. Rows
    without commodity, mode, value or weight are not judged, nor are groups whose values hardly differ.
    """
    group = ["COMMODITY2", "DISAGMOT", "file_year"]
    judged = rows.filter("VALUE > 0 and SHIPWT > 0").dropna(subset=group).select(
        "file_year", "file_month", "INDEX", "COMMODITY2", "DISAGMOT", "VALUE", "SHIPWT", (F.col("VALUE") / F.col("SHIPWT")).alias("unit_value"))
    logs = judged.withColumn("_x", F.ln("unit_value"))
    centre = store(exact_median(logs, group, "_x", "_m"), "medians")
    apart = logs.join(checked_broadcast(centre), group).withColumn("_apart", F.abs(F.col("_x") - F.col("_m")))
    spread = store(exact_median(apart, group, "_apart", "_d"), "medians").filter("_d >= 0.000001")
    score = 0.6745 * (F.col("_x") - F.col("_m")) / F.col("_d")
    return apart.join(checked_broadcast(spread), group).select(
        *judged.columns, (F.col("SHIPWT") * F.exp("_m")).alias("typical_value"), score.alias("score")).filter(F.abs("score") > limit)


def exact_quantiles(rows: DataFrame, group_by: list[str], value: str,
                    fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact quantiles per group: the smallest value with at least the fraction of rows at or below it.

    ``fractions`` maps output names to fractions given as (numerator,
    denominator), so the target rank ceil(q * n) is computed in integers.
    Rows are numbered within groups by the distributed numbering (a large
    group spreads over many tasks); only the rows at target ranks are kept.
    Groups and values are stored first, and all further steps read only these.
    """
    joined = _ranked(rows, group_by, value)
    targets = {name: F.expr(f"(rows * {num} + {den - 1}) div {den}") for name, (num, den) in fractions.items()}
    wanted = joined.filter(reduce(lambda a, b: a | b, [F.col("_rank") == t for t in targets.values()]))
    return wanted.groupBy(*group_by, "rows").agg(
        *[F.max(F.when(F.col("_rank") == t, F.col(value))).alias(name) for name, t in targets.items()])


def median_value_by_mode(rows: DataFrame) -> DataFrame:
    """Exact median and upper quartiles of VALUE per year and transport mode."""
    return exact_quantiles(rows, ["file_year", "DISAGMOT"], "VALUE", {"p50": (1, 2), "p75": (3, 4), "p90": (9, 10)})


def value_anomalies_by_port(rows: DataFrame, history: int = 12, threshold: float = 3.0) -> DataFrame:
    """Port-months whose value departs more than ``threshold`` standard deviations from the port's
    previous ``history`` months (months without rows count 0; series run from the port's first
    active month to the last month of the input)."""
    monthly = rows.filter(F.col("DEPE").isNotNull()).groupBy(
        "DEPE", month_index(F.col("file_year"), F.col("file_month")).alias("p")).agg(
        F.coalesce(F.sum("VALUE"), F.lit(0)).cast("bigint").alias("value"))
    last = monthly.agg(F.max("p")).first()[0]
    if last is None:
        last = 0
    firsts = monthly.groupBy("DEPE").agg(F.min("p").alias("first"))
    months = firsts.select("DEPE", F.explode(F.sequence(F.col("first"), F.lit(last))).alias("p"))
    series = months.join(monthly, ["DEPE", "p"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0)).cast("bigint"))
    past = Window.partitionBy("DEPE").orderBy("p").rowsBetween(-history, -1)
    scored = series.select(
        "DEPE", "p", "value",
        F.count(F.lit(1)).over(past).alias("_n"),
        F.avg("value").over(past).alias("mean"),
        F.stddev_pop("value").over(past).alias("sd"))
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    flagged = scored.filter((F.col("_n") == history) & (F.col("sd") > 0)).withColumn("z", z).filter(
        F.abs(F.col("z")) > threshold)
    return flagged.select("DEPE", (F.col("p") / 12).cast("int").alias("file_year"),
                          (F.col("p") % 12 + 1).cast("int").alias("file_month"), "value", "mean", "sd", "z")


def _over_conformed(body: str) -> str:
    from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL
    body = body.lstrip()
    if body.startswith("WITH "):
        return f"WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL}),\n{body[5:]}"
    return f"WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL})\n{body}"


def _over_bound(body: str) -> str:
    from portolan.sources.freight_lines import BOUND_DATA_LINES_SQL
    return f"WITH bound AS ({BOUND_DATA_LINES_SQL})\n{body.lstrip()}"


def _cast_failures_sql() -> str:
    from portolan.functions.reference_sql import SQL_TYPES, lenient_sql, token_sql
    parts = []
    for field in RAW_SCHEMA.fields:
        if field.name not in INTEGER_COLUMNS:
            continue
        raw = token_sql("tokens", f"pos_{field.name}")
        value = lenient_sql(raw, SQL_TYPES[field.dataType.simpleString()])
        parts.append(f"SELECT path, line_no, '{field.name}' AS \"column\", {raw} AS raw, {value} AS value "
                     "FROM bound")
    union = "\nUNION ALL\n".join(parts)
    return _over_bound(f"""
SELECT path, line_no, "column", raw,
       CASE WHEN regexp_matches(raw, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$') THEN 'range' ELSE 'format' END AS reason
FROM ({union}) WHERE raw IS NOT NULL AND value IS NULL""")


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
COLUMN_PROFILE_BY_MONTH_SQL = _over_conformed("\nUNION ALL\n".join(
    f"SELECT file_year, file_month, '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT CAST({c} AS VARCHAR)) AS distinct FROM conformed GROUP BY file_year, file_month"
    for c in RECORD_COLUMNS))

DUPLICATE_RECORD_REPORT_SQL = _over_conformed(f"""
SELECT file_year, file_month, {", ".join(RECORD_COLUMNS)}, count(*) AS copies, count(DISTINCT path) AS files
FROM conformed GROUP BY ALL HAVING count(*) > 1""")

MISFILED_ROW_REPORT_SQL = _over_conformed("""
SELECT path, file_year, file_month, row_year, row_month, count(*) AS rows FROM (
  SELECT path, file_year, file_month,
         TRY_CAST(NULLIF(regexp_extract(YEAR, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1), '') AS INTEGER) AS row_year,
         TRY_CAST(NULLIF(regexp_extract(MONTH, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1), '') AS INTEGER) AS row_month
  FROM conformed)
WHERE row_year IS NULL OR row_year <> file_year OR row_month IS NULL OR row_month <> file_month
GROUP BY ALL""")

MEASURE_OVERFLOW_REPORT_SQL = _over_conformed("\nUNION ALL\n".join(
    f"SELECT file_year, '{m}' AS measure, count(*) AS rows, CAST(sum({m}) AS BIGINT) AS total, max({m}) AS max "
    f"FROM conformed WHERE {m} > 2147483647 GROUP BY file_year" for m in MEASURES))

CAST_FAILURES_SQL = _cast_failures_sql()

MALFORMED_LINE_REPORT_SQL = _over_bound("""
SELECT path, line_no, CAST(len(tokens) AS INTEGER) AS fields, CAST(header_fields AS INTEGER) AS header_fields,
       CASE WHEN len(tokens) < header_fields THEN 'short' ELSE 'long' END AS kind, line
FROM bound WHERE len(tokens) <> header_fields""")

FAMILY_OVERLAP_CHECK_SQL = _over_conformed("""
SELECT *, CASE WHEN sum(value) OVER (PARTITION BY file_year, file_month) <> 0
               THEN value / sum(value) OVER (PARTITION BY file_year, file_month) END AS share
FROM (SELECT file_year, file_month,
             TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^dot([0-9]+)', 1) AS INTEGER) AS family,
             count(*) AS rows, CAST(sum(VALUE) AS BIGINT) AS value
      FROM conformed GROUP BY ALL)""")

MEDIAN_VALUE_BY_MODE_SQL = _over_conformed("""
SELECT file_year, DISAGMOT, n AS rows,
       max(VALUE) FILTER (WHERE rk = (n + 1) // 2) AS p50,
       max(VALUE) FILTER (WHERE rk = (3 * n + 3) // 4) AS p75,
       max(VALUE) FILTER (WHERE rk = (9 * n + 9) // 10) AS p90
FROM (SELECT file_year, DISAGMOT, VALUE,
             row_number() OVER (PARTITION BY file_year, DISAGMOT ORDER BY VALUE) AS rk,
             count(*) OVER (PARTITION BY file_year, DISAGMOT) AS n
      FROM conformed WHERE VALUE IS NOT NULL)
GROUP BY file_year, DISAGMOT, n""")

VALUE_ANOMALIES_BY_PORT_SQL = _over_conformed("""
WITH monthly AS (
  SELECT DEPE, file_year * 12 + file_month - 1 AS p, coalesce(sum(VALUE), 0) AS value
  FROM conformed WHERE DEPE IS NOT NULL GROUP BY ALL),
spans AS (SELECT DEPE, min(p) AS first FROM monthly GROUP BY DEPE),
series AS (
  SELECT s.DEPE, g.p, coalesce(m.value, 0) AS value
  FROM spans s, LATERAL (SELECT unnest(range(s.first, (SELECT max(p) FROM monthly) + 1)) AS p) g
  LEFT JOIN monthly m ON m.DEPE = s.DEPE AND m.p = g.p),
scored AS (
  SELECT DEPE, p, value,
         count(*) OVER w AS n, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS sd
  FROM series WINDOW w AS (PARTITION BY DEPE ORDER BY p ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT DEPE, CAST(p // 12 AS INTEGER) AS file_year, CAST(p % 12 + 1 AS INTEGER) AS file_month,
       CAST(value AS BIGINT) AS value, mean, sd, (value - mean) / sd AS z
FROM scored WHERE n = 12 AND sd > 0 AND abs((value - mean) / sd) > 3""")
