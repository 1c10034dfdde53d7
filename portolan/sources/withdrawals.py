"""Release archives that no longer count for a stored table.

The record lies with the table, in ``<root>/_withdrawn``. Every job that writes
the table leaves the files of these archives out, so they don't come back with a later run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators.joins import checked_broadcast
from portolan.sources.tables import data_files

WITHDRAWN = "_withdrawn"


def withdrawn_archives(spark: SparkSession, root: str) -> DataFrame:
    """Names of the archives withdrawn from the table at ``root``, in a column ``archive``."""
    folder = f"{root.rstrip('/')}/{WITHDRAWN}"
    schema = "archive string"
    return spark.read.schema(schema).parquet(folder).distinct() if data_files(spark, folder) else spark.createDataFrame([], schema)


def record_withdrawals(archives: DataFrame, root: str) -> None:
    """Add names to the record of the table at ``root``; only names that it lacks."""
    known = withdrawn_archives(archives.sparkSession, root)
    (archives.join(known, "archive", "left_anti").distinct().coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/{WITHDRAWN}"))


def counted_files(landed_files: DataFrame, root: str) -> DataFrame:
    """The landing log without the files of withdrawn archives. Files of no known archive always count."""
    spark = landed_files.sparkSession
    if not data_files(spark, f"{root.rstrip('/')}/{WITHDRAWN}"):
        return landed_files
    return without_archives(landed_files, withdrawn_archives(spark, root))


def without_archives(landed_files: DataFrame, archives: DataFrame) -> DataFrame:
    return landed_files.join(checked_broadcast(archives), "archive", "left_anti").select(landed_files.columns)
