"""Published tables that leave landed versions out: those of faulty archives, and those of months still incomplete."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.operators.audit import data_line_counts
from portolan.operators.joins import checked_broadcast
from portolan.plans.consolidate import canonical_schema, consolidate, write_months
from portolan.plans.enrich import ENRICH_WITH_BATCHES_SQL, enrich_with_batches
from portolan.plans.history import version_spans
from portolan.plans.refresh import keyed_months, months_filter, published_schema
from portolan.schema import BATCH_COLUMNS
from portolan.sources.catalog import CURRENT_FILE_CATALOG_SQL, current_file_catalog, monthly_files, path_period
from portolan.sources.code_sheets import load_code_sheets
from portolan.sources.tables import fresh_dir, publish_table, read_periods, read_published, read_source, store, write_periods
from portolan.sources.withdrawals import counted_files, record_withdrawals, without_archives
from portolan.streaming.landing import monthly_versions

FAMILIES = (1, 2, 3)


def withdraw_archives(landed_files: DataFrame, freight_lines: DataFrame, code_sheet_lines: DataFrame,
                      archives: DataFrame, canonical_root: str, published_root: str) -> DataFrame:
    """Take release archives (names in ``archive``) back out of both stored tables; returns the whole published one.

    The file versions that they replaced count again, and a path without any other version is gone. Only months
    in which a current version changed are written again, in the canonical table first. The
    archives are recorded with each table once its months are replaced, so a run that
    stops can simply be repeated, and later runs leave these archives out. Withdrawing them again writes nothing.
    """
    spark = landed_files.sparkSession

    def changed(root: str) -> list[tuple[int, int]]:
        before = counted_files(landed_files, root)
        was, now = (monthly_files(current_file_catalog(files)) for files in (before, without_archives(before, archives)))
        rows = was.join(now.select("path", "generation"), ["path", "generation"], "left_anti").select(*BATCH_COLUMNS).distinct()
        return sorted(tuple(r) for r in rows.collect())  # at most one row per month

    remaining = without_archives(counted_files(landed_files, canonical_root), archives)
    months = changed(canonical_root)
    if months:
        write_months(keyed_months(remaining, freight_lines, months), canonical_root, periods=months)
    record_withdrawals(archives, canonical_root)
    months = changed(published_root)
    if months:
        facts = read_periods(spark, canonical_root, canonical_schema()).filter(months_filter(months))
        lookups = store(load_code_sheets(code_sheet_lines), "code-sheets")  # seven joins read them
        write_periods(enrich_with_batches(facts, lookups), published_root, periods=months)
    record_withdrawals(archives, published_root)
    print(f"months published again: {', '.join(f'{y}-{m:02d}' for y, m in months) or 'none'}")
    return read_periods(spark, published_root, published_schema()).select(*published_schema().names)


def month_states(landed_files: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Per month with monthly files, the latest landing at which it was complete (``as_of``, NULL: never) and the latest of all.

    A month is complete while the current files of each family include one with a data line, which
    ``line_counts`` (``data_line_counts`` of the lines) tells.
    Whether it is can change only when one of its files lands, so running sums over its landings tell.
    """
    family = path_period(F.col("path"))["family"]
    spans = version_spans(landed_files).join(line_counts, "generation", "left_semi").withColumn("family", family)
    came = spans.select(*BATCH_COLUMNS, F.col("since").alias("at"), "family", F.lit(1).alias("step"))
    went = spans.filter(F.col("until").isNotNull()).select(*BATCH_COLUMNS, F.col("until").alias("at"), "family", F.lit(-1).alias("step"))
    landings = monthly_versions(landed_files).select(*BATCH_COLUMNS, F.col("landed_at").alias("at"),
                                                     F.lit(None).cast("int").alias("family"), F.lit(0).alias("step"))
    so_far = Window.partitionBy(*BATCH_COLUMNS).orderBy("at")  # a few landings per month; equal times count together
    present = [F.coalesce(F.sum(F.when(F.col("family") == k, F.col("step"))).over(so_far), F.lit(0)) > 0 for k in FAMILIES]
    states = landings.unionByName(came).unionByName(went).withColumn("complete", reduce(lambda a, b: a & b, present))
    return states.groupBy(*BATCH_COLUMNS).agg(F.max(F.when(F.col("complete"), F.col("at"))).alias("as_of"), F.max("at").alias("latest"))


def publish_complete(landed_files: DataFrame, freight_lines: DataFrame, code_sheet_lines: DataFrame,
                     canonical_root: str, published: str) -> DataFrame:
    """Publish each month in its last complete state, with the time of that state; returns the published table.

    Versions that landed later are left out for that month alone, and the two jobs run on what remains.
    Months left out or shown in an earlier state are printed. ``canonical_root`` has to be a new folder.
    """
    line_counts = store(data_line_counts(freight_lines), "line-counts")  # one row per version
    states = store(month_states(landed_files, line_counts), "month-states")
    complete = F.broadcast(states.filter(F.col("as_of").isNotNull()).select(*BATCH_COLUMNS, "as_of"))  # one row per month
    for r in states.filter(F.col("as_of").isNull() | (F.col("as_of") < F.col("latest"))).orderBy(*BATCH_COLUMNS).collect():
        print(f"{r.file_year}-{r.file_month:02d}: {f'shown as of {r.as_of}' if r.as_of else 'left out, never complete'}")
    used = monthly_versions(landed_files).join(complete, BATCH_COLUMNS).filter(F.col("landed_at") <= F.col("as_of"))
    files = landed_files.join(checked_broadcast(used.select("generation"), bound=landed_files), "generation", "left_semi")
    facts = consolidate(store(files, "complete-files"), freight_lines, canonical_root, line_counts=line_counts).table
    rows = enrich_with_batches(facts, store(load_code_sheets(code_sheet_lines), "code-sheets"), by_month=False).join(complete, BATCH_COLUMNS)
    columns = [c for c in rows.columns if c not in (*BATCH_COLUMNS, "as_of")]
    publish_table(rows.select(*BATCH_COLUMNS, "as_of", *columns), published)
    return read_published(landed_files.sparkSession, published)


def publish_complete_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last complete state of every month of the lines under ``source_dir``, published in a fresh folder."""
    return publish_complete(*(read_source(spark, source_dir, t) for t in ("landed_files", "freight_lines", "code_sheet_lines")),
                            fresh_dir(spark, "canonical"), fresh_dir(spark, "published"))


_CATALOG_SQL = CURRENT_FILE_CATALOG_SQL.replace("landed_files", "main.landed_files")

# Tries every landing of a month against all versions that existed by then.
PUBLISH_COMPLETE_MONTHS_SQL = f"""
WITH versions AS (
  SELECT f.*, c.file_year, c.file_month, c.family,
         EXISTS (SELECT 1 FROM freight_lines l WHERE l.generation = f.generation AND l.line_no >= 2) AS filled
  FROM main.landed_files f JOIN ({_CATALOG_SQL}) c USING (path) WHERE c.monthly
), instants AS (SELECT DISTINCT file_year, file_month, landed_at AS moment FROM versions),
existing AS (
  SELECT i.moment, v.*, row_number() OVER (PARTITION BY i.moment, v.path ORDER BY v.generation DESC) AS place
  FROM instants i JOIN versions v ON v.file_year = i.file_year AND v.file_month = i.file_month AND v.landed_at <= i.moment
), complete AS (
  SELECT file_year, file_month, moment FROM existing WHERE place = 1 AND filled AND family IN (1, 2, 3)
  GROUP BY ALL HAVING count(DISTINCT family) = 3
), months AS (SELECT file_year, file_month, max(moment) AS as_of FROM complete GROUP BY ALL),
landed_files AS (
  SELECT v.generation, v.path, v.archive, v.member, v.n_bytes, v.landed_at
  FROM versions v JOIN months m USING (file_year, file_month) WHERE v.landed_at <= m.as_of
)
SELECT r.file_year, r.file_month, m.as_of, r.* EXCLUDE (file_year, file_month)
FROM ({ENRICH_WITH_BATCHES_SQL}) r JOIN months m USING (file_year, file_month)
"""
