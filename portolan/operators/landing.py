"""Audits of the landing log: revisions, landing delays and family completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.text import strip_line
from portolan.operators.audit import data_line_counts, month_calendar
from portolan.operators.joins import checked_broadcast
from portolan.sources.catalog import CURRENT_FILE_CATALOG_SQL as _CATALOG_SQL
from portolan.sources.catalog import current_file_catalog, path_period, selection_reason
from portolan.sources.freight_lines import bind_lines, conform_bound

MICROS_PER_DAY = 86_400_000_000
FAMILIES = (1, 2, 3)


def month_end(year: F.Column, month: F.Column) -> F.Column:
    """The first instant (UTC) of the month after (year, month)."""
    nxt = year * 12 + month  # index of the following month, counted from year 0
    return F.make_timestamp((nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))


def whole_days(start: F.Column, end: F.Column) -> F.Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY).cast("int")


def revised_versions(landed_files: DataFrame) -> DataFrame:
    """Paths with two or more versions: the newest and the one just before it."""
    ranked = landed_files.withColumn(
        "_r", F.row_number().over(Window.partitionBy("path").orderBy(F.col("generation").desc())))
    top = ranked.filter(F.col("_r") <= 2).groupBy("path").agg(
        F.max(F.when(F.col("_r") == 1, F.struct("generation", "landed_at"))).alias("new"),
        F.max(F.when(F.col("_r") == 2, F.struct("generation", "landed_at"))).alias("old"))
    return top.filter(F.col("old").isNotNull()).select(
        "path", F.col("old.generation").alias("old_generation"), F.col("new.generation").alias("new_generation"),
        F.col("old.landed_at").alias("old_landed_at"), F.col("new.landed_at").alias("new_landed_at"))


def file_revision_diff(landed_files: DataFrame, freight_lines: DataFrame) -> DataFrame:
    """For each revised path: data lines added and removed (as multisets) and the change in value."""
    pairs = revised_versions(landed_files)
    versions = pairs.select("path", F.explode(F.array(
        F.struct(F.col("old_generation").alias("generation"), F.lit("old").alias("side")),
        F.struct(F.col("new_generation").alias("generation"), F.lit("new").alias("side")))).alias("v")
    ).select("path", "v.generation", "v.side")
    small = checked_broadcast(versions, bound=landed_files)
    lines = freight_lines.filter(F.col("line_no") >= 2).join(small, "generation")
    text = F.when(F.col("line").endswith("\r"), F.col("line").substr(F.lit(1), F.length("line") - 1)) \
        .otherwise(F.col("line"))
    per_text = lines.groupBy("path", text.alias("text")).agg(
        F.count_if(F.col("side") == "new").alias("n_new"), F.count_if(F.col("side") == "old").alias("n_old"))
    changes = per_text.groupBy("path").agg(
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("n_old") - F.col("n_new"), F.lit(0))).alias("removed"))
    files = versions.select("generation", "path", "side",
                            path_period(F.col("path"))["file_year"].alias("file_year"),
                            path_period(F.col("path"))["file_month"].alias("file_month"))
    rows = conform_bound(bind_lines(files, freight_lines, bound=landed_files), keep=("side",))
    values = rows.groupBy("path").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "old", F.col("VALUE"))), F.lit(0)).cast("bigint").alias("old_value"),
        F.coalesce(F.sum(F.when(F.col("side") == "new", F.col("VALUE"))), F.lit(0)).cast("bigint").alias("new_value"))
    out = pairs.join(changes, "path", "left").join(values, "path", "left")
    return out.select(
        "path", "old_generation", "new_generation",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("old_value", F.lit(0)).cast("bigint").alias("old_value"),
        F.coalesce("new_value", F.lit(0)).cast("bigint").alias("new_value"),
        whole_days(F.col("old_landed_at"), F.col("new_landed_at")).alias("lag_days"))


def monthly_paths(df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``path`` is a monthly file, with its ``file_year`` and ``file_month``."""
    parts = path_period(F.col("path"))
    return df.filter(selection_reason(parts["basename"], parts["file_year"], parts["file_month"]) == "selected").withColumns(
        {name: parts[name] for name in ("file_year", "file_month")})


def landing_delay_report(landed_files: DataFrame) -> DataFrame:
    """Per month: first and last landing of its files, delay after month end, versions and revised paths."""
    per_path = landed_files.groupBy("path").agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last"), F.count(F.lit(1)).alias("n"))
    per_month = monthly_paths(per_path).groupBy("file_year", "file_month").agg(
        F.min("first").alias("first_landed"), F.max("last").alias("last_landed"),
        F.sum("n").alias("versions"), F.count_if(F.col("n") > 1).alias("revised_paths"))
    return per_month.select(
        "file_year", "file_month", "first_landed", "last_landed",
        whole_days(month_end(F.col("file_year"), F.col("file_month")), F.col("first_landed")).alias("delay_days"),
        "versions", "revised_paths")


def family_completeness(landed_files: DataFrame, freight_lines: DataFrame, first: tuple[int, int] = (2014, 1),
                        last: tuple[int, int] = (2023, 5), families: tuple[int, ...] = FAMILIES) -> DataFrame:
    """Every month of the span and family: current monthly files, their data lines and a status."""
    files = current_file_catalog(landed_files).filter("monthly").select(
        "generation", "file_year", "file_month", "family")
    lines = data_line_counts(freight_lines).join(checked_broadcast(files), "generation")
    counts = files.groupBy("file_year", "file_month", "family").agg(F.count(F.lit(1)).alias("files"))
    line_counts = lines.groupBy("file_year", "file_month", "family").agg(F.sum("data_lines").alias("data_lines"))
    grid = month_calendar(landed_files.sparkSession, first, last).select(
        "file_year", "file_month", F.explode(F.array(*[F.lit(f) for f in families])).alias("family"))
    keys = ["file_year", "file_month", "family"]
    out = grid.join(counts, keys, "left").join(line_counts, keys, "left").select(
        *keys, F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"))
    status = (F.when(F.col("files") == 0, F.lit("missing")).when(F.col("data_lines") == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def _sql():
    from portolan.functions.reference_sql import bom_sql, field_sql, strip_cr_sql, tokens_sql, unquote_sql
    from portolan.schema import RAW_SCHEMA
    positions = ", ".join(
        f"list_position(list_transform(header_names, lambda x: upper(x)), '{n.upper()}') AS pos_{n}"
        for n in RAW_SCHEMA.names)
    value = field_sql("VALUE", "bigint")
    revision = f"""
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY generation DESC) AS r FROM landed_files),
pairs AS (
  SELECT n.path, o.generation AS old_generation, n.generation AS new_generation,
         o.landed_at AS old_landed_at, n.landed_at AS new_landed_at
  FROM ranked n JOIN ranked o ON o.path = n.path AND o.r = 2 WHERE n.r = 1),
sides AS (SELECT path, old_generation AS generation, 'old' AS side FROM pairs
          UNION ALL SELECT path, new_generation, 'new' FROM pairs),
texts AS (
  SELECT s.path, {strip_cr_sql('l.line')} AS text, count(*) FILTER (WHERE side = 'new') AS n_new,
         count(*) FILTER (WHERE side = 'old') AS n_old
  FROM freight_lines l JOIN sides s ON s.generation = l.generation WHERE l.line_no >= 2 GROUP BY ALL),
changes AS (SELECT path, sum(greatest(n_new - n_old, 0)) AS added, sum(greatest(n_old - n_new, 0)) AS removed
            FROM texts GROUP BY path),
cleaned AS (
  SELECT l.generation, l.line_no, {strip_cr_sql(bom_sql('l.line'))} AS clean, s.path, s.side
  FROM freight_lines l JOIN sides s ON s.generation = l.generation),
heads AS (
  SELECT generation, list_transform({tokens_sql('clean')}, lambda x: {unquote_sql('x')}) AS header_names
  FROM cleaned WHERE line_no = 1),
layouts AS (SELECT generation, {positions} FROM heads),
vals AS (
  SELECT c.path, c.side, {value}
  FROM (SELECT *, {tokens_sql('clean')} AS tokens FROM cleaned WHERE line_no >= 2) c
  JOIN layouts p ON p.generation = c.generation),
values AS (SELECT path, CAST(coalesce(sum(VALUE) FILTER (WHERE side = 'old'), 0) AS BIGINT) AS old_value,
                  CAST(coalesce(sum(VALUE) FILTER (WHERE side = 'new'), 0) AS BIGINT) AS new_value
           FROM vals GROUP BY path)
SELECT p.path, p.old_generation, p.new_generation, CAST(coalesce(c.added, 0) AS BIGINT) AS added,
       CAST(coalesce(c.removed, 0) AS BIGINT) AS removed, coalesce(v.old_value, 0) AS old_value,
       coalesce(v.new_value, 0) AS new_value,
       CAST(floor((epoch_us(p.new_landed_at) - epoch_us(p.old_landed_at)) / 86400000000) AS INTEGER) AS lag_days
FROM pairs p LEFT JOIN changes c USING (path) LEFT JOIN values v USING (path)
"""
    delay = f"""
WITH catalog AS ({_CATALOG_SQL}),
v AS (SELECT l.path, l.landed_at, c.file_year, c.file_month, c.versions
      FROM landed_files l JOIN catalog c ON c.path = l.path WHERE c.monthly)
SELECT file_year, file_month, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       CAST(floor((epoch_us(min(landed_at)) - epoch_us(make_timestamptz(
           CAST((file_year * 12 + file_month) // 12 AS BIGINT), CAST((file_year * 12 + file_month) % 12 + 1 AS BIGINT),
           1, 0, 0, 0, 'UTC'))) / 86400000000) AS INTEGER) AS delay_days,
       count(*) AS versions, count(DISTINCT path) FILTER (WHERE versions > 1) AS revised_paths
FROM v GROUP BY file_year, file_month
"""
    completeness = f"""
WITH catalog AS ({_CATALOG_SQL}),
files AS (SELECT generation, file_year, file_month, family FROM catalog WHERE monthly),
grid AS (SELECT CAST(m // 12 AS INTEGER) AS file_year, CAST(m % 12 + 1 AS INTEGER) AS file_month, f AS family
         FROM range(2014 * 12, 2023 * 12 + 5) t(m), (VALUES (1), (2), (3)) fam(f)),
counts AS (SELECT file_year, file_month, family, count(*) AS files FROM files GROUP BY ALL),
lines AS (SELECT f.file_year, f.file_month, f.family, count(*) AS data_lines
          FROM freight_lines l JOIN files f ON f.generation = l.generation WHERE l.line_no >= 2 GROUP BY ALL)
SELECT g.file_year, g.file_month, g.family, CAST(coalesce(c.files, 0) AS BIGINT) AS files,
       CAST(coalesce(l.data_lines, 0) AS BIGINT) AS data_lines,
       CASE WHEN coalesce(c.files, 0) = 0 THEN 'missing' WHEN coalesce(l.data_lines, 0) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM grid g LEFT JOIN counts c USING (file_year, file_month, family)
LEFT JOIN lines l USING (file_year, file_month, family)
"""
    return revision, delay, completeness


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
FILE_REVISION_DIFF_SQL, LANDING_DELAY_REPORT_SQL, FAMILY_COMPLETENESS_SQL = _sql()


def revision_impact_by_month(landed_files: DataFrame, freight_lines: DataFrame) -> DataFrame:
    """Per file period: how many of its monthly files were revised and how the revisions moved the data.

    From the revision diff of every revised path (newest version against the one
    before it): lines added and removed, VALUE before and after, and the change.
    """
    per_month = monthly_paths(file_revision_diff(landed_files, freight_lines)).groupBy("file_year", "file_month").agg(
        F.count(F.lit(1)).alias("revised_files"),
        F.sum("added").cast("bigint").alias("lines_added"),
        F.sum("removed").cast("bigint").alias("lines_removed"),
        F.sum("old_value").cast("bigint").alias("old_value"),
        F.sum("new_value").cast("bigint").alias("new_value"))
    return per_month.withColumn("value_change", F.col("new_value") - F.col("old_value"))


REVISION_IMPACT_BY_MONTH_SQL = f"""
WITH catalog AS ({_CATALOG_SQL}),
diffs AS ({FILE_REVISION_DIFF_SQL})
SELECT TRY_CAST(regexp_extract(path, '^raw/csv/([0-9]+)/', 1) AS INTEGER) AS file_year,
       TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_([0-9]{{2}})', 1) AS INTEGER) AS file_month,
       count(*) AS revised_files, CAST(sum(added) AS BIGINT) AS lines_added,
       CAST(sum(removed) AS BIGINT) AS lines_removed, CAST(sum(old_value) AS BIGINT) AS old_value,
       CAST(sum(new_value) AS BIGINT) AS new_value, CAST(sum(new_value) - sum(old_value) AS BIGINT) AS value_change
FROM diffs WHERE path IN (SELECT path FROM catalog WHERE monthly) GROUP BY ALL
"""
