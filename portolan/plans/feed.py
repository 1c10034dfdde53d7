"""A change feed of the canonical table: the rows that landings after a given time added or removed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans.refresh import DEFAULT_SINCE
from portolan.schema import BATCH_COLUMNS, RECORD_COLUMNS
from portolan.sources.catalog import current_file_catalog, monthly_files
from portolan.sources.freight_lines import CONFORMED_FREIGHT_ROWS_SQL, bind_lines, conform_bound
from portolan.sources.tables import fresh_dir, read_source


def canonical_changes(landed_files: DataFrame, freight_lines: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Distinct canonical rows that occur more or less often than they did at ``since``.

    ``change`` is ``insert`` or ``delete`` and ``copies`` the difference. A file
    version that was current then and still is adds the same rows to both
    sides, so only versions that came or went since are read.
    """
    def current(landed: DataFrame, sign: int) -> DataFrame:
        return monthly_files(current_file_catalog(landed)).withColumn("sign", F.lit(sign))

    before, after = current(landed_files.filter(F.col("landed_at") <= F.lit(since)), -1), current(landed_files, 1)
    moved = before.join(after, "generation", "left_anti").unionByName(after.join(before, "generation", "left_anti"))
    rows = conform_bound(bind_lines(moved, freight_lines, bound=landed_files), keep=("sign",))
    columns = [*BATCH_COLUMNS, *RECORD_COLUMNS]
    counted = rows.groupBy(*columns).agg(F.sum("sign").alias("_n")).filter("_n <> 0")
    return counted.select(F.when(F.col("_n") > 0, "insert").otherwise("delete").alias("change"),
                          F.abs("_n").alias("copies"), *columns)


def publish_changes(landed_files: DataFrame, freight_lines: DataFrame, root: str,
                    since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Store the feed in ``<root>/changes`` and the landing time it covers, the next run's ``since``, in ``<root>/covered``."""
    canonical_changes(landed_files, freight_lines, since).write.parquet(f"{root}/changes")
    landed_files.agg(F.max("landed_at").alias("covered_until")).write.parquet(f"{root}/covered")
    return landed_files.sparkSession.read.parquet(f"{root}/changes")


def canonical_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The canonical rows added or removed since the start of 2023, stored in a fresh work folder."""
    return publish_changes(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"),
                           fresh_dir(spark, "change-feed"))


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
_COLUMNS = ", ".join([*BATCH_COLUMNS, *RECORD_COLUMNS])
CANONICAL_CHANGE_FEED_SQL = f"""
WITH earlier_files AS (SELECT * FROM landed_files WHERE landed_at <= TIMESTAMPTZ '{DEFAULT_SINCE.isoformat(" ")}'),
before AS ({CONFORMED_FREIGHT_ROWS_SQL.replace("landed_files", "earlier_files")}),
after AS ({CONFORMED_FREIGHT_ROWS_SQL}),
counted AS (SELECT {_COLUMNS}, CAST(sum(sign) AS BIGINT) AS n
            FROM (SELECT {_COLUMNS}, 1 AS sign FROM after UNION ALL SELECT {_COLUMNS}, -1 FROM before) GROUP BY ALL)
SELECT CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS change, abs(n) AS copies, {_COLUMNS} FROM counted WHERE n <> 0
"""
