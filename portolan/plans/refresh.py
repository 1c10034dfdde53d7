"""Incremental runs: the scheduled refresh, changed-month rewrites, resumable consolidation, upserts.

Months are the unit of change. A month's row keys depend on all of its
current files, so a changed month is always recomputed whole from its current
files and replaces its stored dataset by dynamic partition overwrite; other
months are neither read nor rewritten.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from portolan.operators.numbering import partitions_for
from portolan.plans.consolidate import canonical_schema, consolidate, key_rows, write_months
from portolan.plans.enrich import enrich_and_publish_table, enrich_with_batches
from portolan.schema import BATCH_COLUMNS, CANONICAL_COLUMNS, FIRST_YEAR, LAST_YEAR, REPORTING_COLUMNS
from portolan.sources.catalog import current_file_catalog, monthly_files
from portolan.sources.code_sheets import load_code_sheets
from portolan.sources.freight_lines import bind_lines, conform_bound, file_layouts
from portolan.sources.tables import fresh_dir, read_periods, read_source, store, write_periods
from portolan.sources.withdrawals import counted_files

log = logging.getLogger("portolan")

DEFAULT_SINCE = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
COMMIT_LOG = "_commits"
PUBLISH_LOG = "_publish_log"

COMMIT_SCHEMA = StructType([
    StructField("file_year", IntegerType()), StructField("file_month", IntegerType()),
    StructField("run_id", StringType()), StructField("committed_at", TimestampType())])


def with_retry(stage: Callable[[], DataFrame], name: str, retries: int = 1) -> DataFrame:
    """Run ``stage``, retrying it ``retries`` times; stages must be safe to rerun."""
    for attempt in range(retries + 1):
        try:
            return stage()
        except Exception:
            if attempt == retries:
                raise
            log.warning("stage %s failed (attempt %d), retrying", name, attempt + 1, exc_info=True)
    raise AssertionError("unreachable")


def months_filter(months: list[tuple[int, int]]) -> F.Column:
    """A predicate on file_year and file_month selecting exactly ``months`` (prunes stored partitions)."""
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((F.col("file_year") == year) & (F.col("file_month") == month))
    return cond


def monthly_refresh_run(landed_files: DataFrame, freight_lines: DataFrame, code_sheet_lines: DataFrame,
                        canonical_root: str, published_target: str, first_year: int = FIRST_YEAR,
                        last_year: int = LAST_YEAR, retries: int = 1) -> DataFrame:
    """The scheduled run: consolidate the year range, then enrich the stored months and publish.

    Enrichment starts only after every month is written; if consolidation
    fails (after its retry) nothing is published and the previous published
    table stays in place. Both stages are idempotent, so a rerun on unchanged
    input publishes the same rows.
    """
    spark = landed_files.sparkSession
    with_retry(lambda: consolidate(landed_files, freight_lines, canonical_root, first_year, last_year).table,
               "consolidate", retries)

    def publish():
        stored = read_periods(spark, canonical_root, canonical_schema()).filter(
            F.col("file_year").between(first_year, last_year))
        return enrich_and_publish_table(stored, code_sheet_lines, published_target)

    return with_retry(publish, "enrich and publish", retries)


def monthly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled refresh for 2014 to 2023 of the tables under ``source_dir``, into fresh work folders."""
    return monthly_refresh_run(read_source(spark, source_dir, "landed_files"),
                               read_source(spark, source_dir, "freight_lines"),
                               read_source(spark, source_dir, "code_sheet_lines"),
                               fresh_dir(spark, "canonical"), fresh_dir(spark, "published"))


def changed_months(landed_files: DataFrame, since: dt.datetime, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> list[tuple[int, int]]:
    """Months having a current monthly file that landed after ``since`` (at most one per month of the span)."""
    files = monthly_files(current_file_catalog(landed_files, first_year, last_year))
    rows = files.filter(F.col("landed_at") > F.lit(since)).select(*BATCH_COLUMNS).distinct().collect()
    return sorted((r.file_year, r.file_month) for r in rows)


def keyed_months(landed_files: DataFrame, freight_lines: DataFrame, months: list[tuple[int, int]],
                 first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Canonical rows of the given months, numbered over all current files of each month."""
    files = monthly_files(current_file_catalog(landed_files, first_year, last_year)).filter(months_filter(months))
    layouts = store(file_layouts(files, freight_lines), "layouts")
    rows = conform_bound(bind_lines(files, freight_lines, bound=landed_files, layouts=layouts))
    return key_rows(rows, max_batches=len(months), partitions=partitions_for(freight_lines))


def refresh_periods(landed_files: DataFrame, freight_lines: DataFrame, stored_root: str,
                    since: dt.datetime = DEFAULT_SINCE, first_year: int = FIRST_YEAR,
                    last_year: int = LAST_YEAR) -> DataFrame:
    """Rewrite the months whose current files changed after ``since``; the rows of those months."""
    spark = landed_files.sparkSession
    landed_files = counted_files(landed_files, stored_root)
    months = changed_months(landed_files, since, first_year, last_year)
    log.info("months changed since %s: %s", since, months)
    if not months:
        return spark.createDataFrame([], canonical_schema())
    write_months(keyed_months(landed_files, freight_lines, months, first_year, last_year), stored_root, periods=months)
    stored = read_periods(spark, stored_root, canonical_schema())
    return stored.filter(months_filter(months)).select(*CANONICAL_COLUMNS)


def committed_months(spark: SparkSession, root: str) -> set[tuple[int, int]]:
    """Months recorded as completely written below ``root``."""
    rows = read_periods(spark, f"{root}/{COMMIT_LOG}", COMMIT_SCHEMA).select(*BATCH_COLUMNS).distinct().collect()
    return {(r.file_year, r.file_month) for r in rows}


def record_commits(spark: SparkSession, root: str, months: list[tuple[int, int]], run_id: str) -> None:
    """Append commit records for months whose datasets are completely written."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(y, m, run_id, now) for y, m in months]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{COMMIT_LOG}")


def consolidate_resumable(landed_files: DataFrame, freight_lines: DataFrame, root: str,
                          months_per_job: int = 12, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """Consolidate into ``root``, skipping months a previous run committed.

    Every month without a commit record (missing, or partly written by a
    stopped run) is recomputed and replaces its dataset whole; after each
    job of ``months_per_job`` months these are recorded in ``<root>/_commits``. Running again after
    success changes nothing. Returns the stored table.
    """
    spark = landed_files.sparkSession
    landed_files = counted_files(landed_files, root)
    files = monthly_files(current_file_catalog(landed_files, first_year, last_year))
    wanted = sorted((r.file_year, r.file_month) for r in files.select(*BATCH_COLUMNS).distinct().collect())
    done = committed_months(spark, root)
    pending = [m for m in wanted if m not in done]
    log.info("resuming consolidation: %d months committed, %d to write", len(wanted) - len(pending), len(pending))
    if pending:  # the text of all these months is parsed at once, not again for every job
        rows = store(conform_bound(bind_lines(files.filter(months_filter(pending)), freight_lines, bound=landed_files)), "conformed")
    run_id = f"run-{int(time.time() * 1000)}"
    for start in range(0, len(pending), months_per_job):
        chunk = pending[start:start + months_per_job]
        keyed = key_rows(rows.filter(months_filter(chunk)), max_batches=len(chunk), partitions=partitions_for(rows))
        write_months(keyed, root, periods=chunk)
        record_commits(spark, root, chunk, run_id)
    return read_periods(spark, root, canonical_schema()).select(*CANONICAL_COLUMNS)


def published_schema() -> StructType:
    """Schema of the month-partitioned reporting table."""
    canonical = {f.name: f for f in canonical_schema().fields}
    fields = [canonical["file_year"], canonical["file_month"]]
    for name in REPORTING_COLUMNS:
        fields.append(canonical[name] if name in canonical and name != "COUNTRY"
                      else StructField(name, StringType()))
    return StructType(fields)


def upsert_published(landed_files: DataFrame, freight_lines: DataFrame, code_sheet_lines: DataFrame,
                     published_root: str, since: dt.datetime = DEFAULT_SINCE, first_year: int = FIRST_YEAR,
                     last_year: int = LAST_YEAR) -> DataFrame:
    """Merge the months changed after ``since`` into a month-partitioned reporting table.

    The published rows of each changed month are replaced by its newly decoded
    rows (dynamic partition overwrite); other months stay as they are. The
    landing time covered by this publish is appended to ``<root>/_publish_log``.
    Returns the whole published table.
    """
    spark = landed_files.sparkSession
    landed_files = counted_files(landed_files, published_root)
    months = changed_months(landed_files, since, first_year, last_year)
    if months:
        facts = keyed_months(landed_files, freight_lines, months, first_year, last_year)
        rows = enrich_with_batches(facts, load_code_sheets(code_sheet_lines))
        write_periods(rows, published_root, periods=months)
    covered = landed_files.agg(F.max("landed_at").alias("covered_until"))
    (covered.withColumn("published_at", F.current_timestamp())
     .withColumn("months", F.lit(len(months))).coalesce(1)
     .write.mode("append").parquet(f"{published_root}/{PUBLISH_LOG}"))
    return read_periods(spark, published_root, published_schema()).select(*published_schema().names)
