"""Operators over the keyed canonical table: padded periods, per-period numbering, samples."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.keys import pad_month, partition_id, year_month
from portolan.operators.numbering import number_rows

SAMPLE_COLUMNS = ["file_year", "file_month", "INDEX", "TRDTYPE", "DEPE", "COUNTRY", "COMMODITY2",
                  "DISAGMOT", "VALUE"]


def padded_year_month(table: DataFrame) -> DataFrame:
    """Each row's zero-padded month and the period text built from it."""
    padded = pad_month(F.col("MONTH"))
    return table.select("file_year", "file_month", "INDEX", padded.alias("MONTH_PADDED"),
                        year_month(F.col("YEAR"), F.col("MONTH"), pad=True).alias("YEAR_MONTH_PADDED"))


def partition_row_numbers(table: DataFrame, max_partitions: int | None = None) -> DataFrame:
    """Number rows 1..N within the row's own year and month, ordered by ``INDEX`` as text.

    Uses the distributed numbering, so a large period is not sorted by one task.
    """
    keyed = table.select("file_year", "file_month", "INDEX",
                         partition_id(F.col("YEAR"), F.col("MONTH")).alias("PARTITION_ID"))
    numbered = number_rows(keyed, ["PARTITION_ID"],
                           [F.col("INDEX").asc_nulls_first(), F.col("file_year").asc(), F.col("file_month").asc()],
                           name="PARTITION_ROW_NUM", max_batches=max_partitions)
    return numbered.withColumn("PARTITION_ROW_NUM", F.col("PARTITION_ROW_NUM").cast("int"))


def sample_rows_per_month(table: DataFrame, k: int = 100, seed: int | None = None) -> DataFrame:
    """A uniform random sample of ``min(k, rows)`` rows of every file period, without replacement.

    Every row gets a pseudo-random key from a hash of its identity and the seed,
    and the ``k`` smallest keys of each period are kept. Spark applies the limit
    in each task before the shuffle, so a period sends at most ``k`` rows a task.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    drawn = F.xxhash64(F.lit(seed), "file_year", "file_month", "INDEX")
    order = Window.partitionBy("file_year", "file_month").orderBy("_u", "INDEX")
    keyed = table.select(*SAMPLE_COLUMNS).withColumn("_u", drawn)
    return keyed.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k).select(*SAMPLE_COLUMNS)


def _sql():
    from portolan.plans.consolidate import CONSOLIDATE_MONTHLY_FILES_SQL
    padded = f"""
WITH facts AS ({CONSOLIDATE_MONTHLY_FILES_SQL})
SELECT file_year, file_month, INDEX,
       CASE WHEN MONTH IS NULL THEN '' WHEN length(MONTH) = 1 THEN '0' || MONTH ELSE MONTH END AS MONTH_PADDED,
       concat_ws('-', YEAR, CASE WHEN MONTH IS NULL THEN '' WHEN length(MONTH) = 1 THEN '0' || MONTH
                                 ELSE MONTH END) AS YEAR_MONTH_PADDED
FROM facts
"""
    numbers = f"""
WITH facts AS ({CONSOLIDATE_MONTHLY_FILES_SQL})
SELECT file_year, file_month, INDEX, concat_ws('_', YEAR, MONTH) AS PARTITION_ID,
       CAST(row_number() OVER (PARTITION BY concat_ws('_', YEAR, MONTH)
                               ORDER BY INDEX, file_year, file_month) AS INTEGER) AS PARTITION_ROW_NUM
FROM facts
"""
    return padded, numbers


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
PADDED_YEAR_MONTH_SQL, PARTITION_ROW_NUMBERS_SQL = _sql()
