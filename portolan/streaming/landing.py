"""Streaming jobs over the landing log and the release archives.

The landing log is read as a stream of object versions. Lines of a version
are joined from the (static) line table; a later version of a path replaces
the earlier one. Progress and state live in checkpoint folders below the
shared folder, so a restarted stream resumes where it stopped and processes
every version once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
    StringType,
)

from portolan.operators.joins import checked_broadcast
from portolan.operators.landing import month_end, whole_days
from portolan.sources.catalog import path_period, selection_reason
from portolan.sources.freight_lines import conform_bound, version_layouts
from portolan.functions.text import csv_tokens, strip_line
from portolan.schema import FIRST_YEAR, LAST_YEAR

log = logging.getLogger("portolan")

LATE_AFTER_DAYS = 90

ALERT_SCHEMA = StructType([
    StructField("generation", LongType()), StructField("path", StringType()),
    StructField("file_year", IntegerType()), StructField("file_month", IntegerType()),
    StructField("landed_at", TimestampType()), StructField("delay_days", IntegerType()),
    StructField("revision", BooleanType())])

CHANGE_SCHEMA = StructType([
    StructField("generation", LongType()), StructField("path", StringType()),
    StructField("file_year", IntegerType()), StructField("file_month", IntegerType()),
    StructField("sign", IntegerType())])


def read_stream(spark: SparkSession, folder: str, like: DataFrame, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``file_glob``, schema of ``like``.

    New files arriving in the folder become new micro-batches.
    """
    reader = spark.readStream.schema(like.schema).format("parquet").option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def monthly_versions(landed: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Landed versions whose path passes the name, year and month tests, with their period."""
    parts = path_period(F.col("path"))
    reason = selection_reason(parts["basename"], parts["file_year"], parts["file_month"], first_year, last_year)
    return landed.select("generation", "path", "landed_at", parts["file_year"].alias("file_year"),
                         parts["file_month"].alias("file_month")).filter(reason == "selected")


def _alerts_for_path(threshold: int):
    def flag_late(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values("landed_at")
        first_seen = state.get[0] if state.exists else None
        out = []
        for row in rows.itertuples(index=False):
            revision = first_seen is not None and first_seen < row.landed_at
            if first_seen is None or row.landed_at < first_seen:
                first_seen = row.landed_at
            if row.delay_days > threshold:
                out.append((row.generation, row.path, row.file_year, row.file_month, row.landed_at,
                            row.delay_days, revision))
        state.update((first_seen,))
        yield pd.DataFrame(out, columns=ALERT_SCHEMA.names)
    return flag_late


def late_file_alerts(landed: DataFrame, threshold_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Alerts for monthly file versions landing more than ``threshold_days`` after their month ended.

    ``landed`` is a streaming landing log. ``revision`` is kept per path in
    streaming state: the earliest landing seen for the path.
    """
    versions = monthly_versions(landed).withColumn(
        "delay_days", whole_days(month_end(F.col("file_year"), F.col("file_month")), F.col("landed_at")))
    state = StructType([StructField("first_seen", TimestampType())])
    return versions.groupBy("path").applyInPandasWithState(
        _alerts_for_path(threshold_days), ALERT_SCHEMA, state, "append", GroupStateTimeout.NoTimeout)


def _supersede():
    def track(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values("generation")
        current = state.get if state.exists else None
        out = []
        for row in rows.itertuples(index=False):
            if current is not None and row.generation <= current[0]:
                continue  # an older version arriving late never replaces a newer one
            if current is not None:
                out.append((current[0], row.path, current[1], current[2], -1))
            current = (int(row.generation), int(row.file_year), int(row.file_month))
            out.append((row.generation, row.path, row.file_year, row.file_month, 1))
        if current is not None:
            state.update(current)
        yield pd.DataFrame(out, columns=CHANGE_SCHEMA.names)
    return track


def version_changes(landed: DataFrame) -> DataFrame:
    """+1 for each version that becomes current for its path, -1 for the version it replaces."""
    state = StructType([StructField("generation", LongType()), StructField("file_year", IntegerType()),
                        StructField("file_month", IntegerType())])
    return monthly_versions(landed).groupBy("path").applyInPandasWithState(
        _supersede(), CHANGE_SCHEMA, state, "append", GroupStateTimeout.NoTimeout)


def lines_between(freight_lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines in the range of generations that ``versions`` spans; the scan skips all row groups outside it."""
    first, last = versions.agg(F.min("generation"), F.max("generation")).first()
    return freight_lines.filter(F.col("generation").between(first, last) if first is not None else F.lit(False))


def signed_rows(changes: DataFrame, freight_lines: DataFrame) -> DataFrame:
    """Conformed rows of every changed version, carrying the change's sign (stream-static joins)."""
    layouts = version_layouts(freight_lines)
    data = freight_lines.filter(F.col("line_no") >= 2).select("generation", "line_no", "line")
    versions = checked_broadcast(changes.join(layouts, "generation"), bound=changes)
    bound = (data.join(versions, "generation")
             .withColumn("tokens", csv_tokens(strip_line("line"))))
    return conform_bound(bound, keep=("sign",))


def _sql():
    from portolan.plans.consolidate import CONSOLIDATE_MONTHLY_FILES_SQL
    from portolan.sources.catalog import CURRENT_FILE_CATALOG_SQL
    from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL
    alerts = f"""
WITH catalog AS ({CURRENT_FILE_CATALOG_SQL}),
v AS (
  SELECT l.generation, l.path, c.file_year, c.file_month, l.landed_at,
         CAST(floor((epoch_us(l.landed_at) - epoch_us(make_timestamptz(
             CAST((c.file_year * 12 + c.file_month) // 12 AS BIGINT),
             CAST((c.file_year * 12 + c.file_month) % 12 + 1 AS BIGINT), 1, 0, 0, 0, 'UTC'))) / 86400000000)
              AS INTEGER) AS delay_days,
         EXISTS (SELECT 1 FROM landed_files e WHERE e.path = l.path AND e.landed_at < l.landed_at) AS revision
  FROM landed_files l JOIN catalog c ON c.path = l.path WHERE c.monthly)
SELECT * FROM v WHERE delay_days > 90
"""
    totals = f"""
WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL})
SELECT file_year, file_month, COUNTRY, count(*) AS rows, CAST(coalesce(sum(VALUE), 0) AS BIGINT) AS value
FROM conformed GROUP BY ALL
"""
    return alerts, totals, CONSOLIDATE_MONTHLY_FILES_SQL


# Reference SQL (DuckDB dialect): the batch results the streams must end with.
STREAM_LATE_FILE_ALERTS_SQL, STREAM_MONTHLY_TOTALS_SQL, STREAM_LANDED_FILES_SQL = _sql()
