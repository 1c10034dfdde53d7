"""Audits of the inputs and of the canonical table: counts, coverage, drift and layouts.

All of them are aggregations over file-level or row-level tables with
map-side partial aggregation, so a hot file or port adds no single-task work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portolan.schema import FIRST_YEAR, LAST_YEAR, RAW_SCHEMA


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def period_label(year: F.Column, month: F.Column) -> F.Column:
    """A period written ``YYYY-MM`` with a zero-padded month."""
    return F.format_string("%04d-%02d", year, month)


def month_calendar(spark: SparkSession, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """One row per calendar month from ``first`` to ``last`` inclusive: file_year, file_month."""
    start = first[0] * 12 + first[1] - 1
    stop = last[0] * 12 + last[1] - 1
    months = spark.range(start, stop + 1, numPartitions=1)
    return months.select(
        (F.col("id") / 12).cast("int").alias("file_year"),
        (F.col("id") % 12 + 1).cast("int").alias("file_month"),
    )


def month_index(year: F.Column, month: F.Column) -> F.Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return year * 12 + month - 1


def period_coverage_report(monthly_files: DataFrame, conformed: DataFrame,
                           first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """For each month of the span: current monthly files, conformed rows and whether any input exists."""
    spark = conformed.sparkSession
    calendar = month_calendar(spark, (first_year, 1), (last_year, 12))
    files = monthly_files.groupBy("file_year", "file_month").agg(F.count(F.lit(1)).alias("files"))
    rows = conformed.groupBy("file_year", "file_month").agg(F.count(F.lit(1)).alias("data_rows"))
    out = (calendar.join(F.broadcast(files), ["file_year", "file_month"], "left")
           .join(F.broadcast(rows), ["file_year", "file_month"], "left"))
    return out.select(
        "file_year", "file_month",
        F.coalesce("files", F.lit(0)).alias("files"),
        F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
        (F.coalesce("files", F.lit(0)) > 0).alias("has_input"),
    )


def schema_drift_report(layouts: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Per file: schema columns its header lacks (schema order) and header columns the schema
    does not know (header order), names matched ignoring case."""
    canonical = F.array(*[F.lit(n) for n in schema.names])
    canonical_upper = F.array(*[F.lit(n.upper()) for n in schema.names])
    upper_names = F.transform("header_names", F.upper)
    missing = F.filter(canonical, lambda n: ~F.array_contains(upper_names, F.upper(n)))
    extra = F.filter("header_names", lambda h: ~F.array_contains(canonical_upper, F.upper(h)))
    return layouts.select(
        "path", "file_year", "file_month",
        missing.alias("missing"), extra.alias("extra"),
    ).withColumns({"n_missing": F.size("missing"), "n_extra": F.size("extra")})


def data_line_counts(freight_lines: DataFrame) -> DataFrame:
    """Lines numbered 2 and up per object version: generation, data_lines."""
    return (freight_lines.filter(F.col("line_no") >= 2)
            .groupBy("generation").agg(F.count(F.lit(1)).alias("data_lines")))


def header_layouts(layouts: DataFrame, freight_lines: DataFrame) -> DataFrame:
    """Current monthly files grouped by header line: files, first and last period, data lines."""
    counts = data_line_counts(freight_lines)
    per_file = layouts.select("generation", "header", "file_year", "file_month").join(
        counts, "generation", "left")
    period = period_label(F.col("file_year"), F.col("file_month"))
    return per_file.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
    )


def _audit_sql():
    from portolan.sources.catalog import CURRENT_FILE_CATALOG_SQL
    from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL, _layouts_sql
    coverage = f"""
WITH catalog AS ({CURRENT_FILE_CATALOG_SQL}),
conformed AS ({CONFORMED_FREIGHT_ROWS_SQL}),
calendar AS (SELECT CAST(m // 12 AS INTEGER) AS file_year, CAST(m % 12 + 1 AS INTEGER) AS file_month
             FROM range(2014 * 12, 2023 * 12 + 12) t(m)),
files AS (SELECT file_year, file_month, count(*) AS files FROM catalog WHERE monthly GROUP BY ALL),
rows AS (SELECT file_year, file_month, count(*) AS data_rows FROM conformed GROUP BY ALL)
SELECT c.file_year, c.file_month, coalesce(f.files, 0) AS files, coalesce(r.data_rows, 0) AS data_rows,
       coalesce(f.files, 0) > 0 AS has_input
FROM calendar c LEFT JOIN files f USING (file_year, file_month) LEFT JOIN rows r USING (file_year, file_month)
"""
    names = ", ".join(f"'{n}'" for n in RAW_SCHEMA.names)
    drift = f"""
WITH layouts AS ({_layouts_sql()})
SELECT path, file_year, file_month,
       list_filter([{names}], lambda n: NOT list_contains(list_transform(header_names, lambda h: upper(h)), upper(n)))
         AS missing,
       list_filter(header_names, lambda h: NOT list_contains([{names}], upper(h))) AS extra,
       CAST(len(missing) AS INTEGER) AS n_missing, CAST(len(extra) AS INTEGER) AS n_extra
FROM layouts
"""
    layouts = f"""
WITH layouts AS ({_layouts_sql()}),
counts AS (SELECT generation, count(*) AS data_lines FROM freight_lines WHERE line_no >= 2 GROUP BY generation)
SELECT header, count(*) AS files, min(printf('%04d-%02d', file_year, file_month)) AS first_period,
       max(printf('%04d-%02d', file_year, file_month)) AS last_period,
       CAST(coalesce(sum(c.data_lines), 0) AS BIGINT) AS data_lines
FROM layouts l LEFT JOIN counts c USING (generation)
GROUP BY header
"""
    return coverage, drift, layouts


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
PERIOD_COVERAGE_REPORT_SQL, SCHEMA_DRIFT_REPORT_SQL, HEADER_LAYOUTS_SQL = _audit_sql()
