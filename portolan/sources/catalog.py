"""The landing log as the consolidation sees it: current versions, families and periods.

``landed_files`` has one row per landed object version. A path may land more
than once; the version with the highest generation is the current content and
earlier ones are superseded. Year and month come from the path: the folder
below ``raw/csv/`` and the first ``_MM`` token of the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.text import digits_to_int
from portolan.schema import FIRST_YEAR, LAST_YEAR

CATALOG_COLUMNS = ["path", "generation", "basename", "file_year", "file_month",
                   "family", "monthly", "versions", "n_bytes", "landed_at"]


def path_period(path: F.Column) -> dict[str, F.Column]:
    """Basename, folder year, month token and family of a landing path."""
    basename = F.substring_index(path, "/", -1)
    return {
        "basename": basename,
        "file_year": digits_to_int(F.regexp_extract(path, r"^raw/csv/([0-9]+)/", 1), "int"),
        "file_month": digits_to_int(F.regexp_extract(basename, r"_([0-9]{2})", 1), "int"),
        "family": digits_to_int(F.regexp_extract(basename, r"^dot([0-9]+)", 1), "int"),
    }


def selection_reason(basename: F.Column, file_year: F.Column, file_month: F.Column,
                     first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> F.Column:
    """The first file test that fails, or ``'selected'``; all tests are case-sensitive."""
    return (
        F.when(~(basename.contains("dot") & basename.contains(".csv")), F.lit("name"))
        .when(basename.contains("ytd"), F.lit("ytd"))
        .when(file_year.isNull() | ~file_year.between(first_year, last_year), F.lit("year"))
        .when(file_month.isNull() | ~file_month.between(1, 12), F.lit("month"))
        .otherwise(F.lit("selected"))
    )


def current_file_catalog(landed_files: DataFrame, first_year: int = FIRST_YEAR,
                         last_year: int = LAST_YEAR) -> DataFrame:
    """One row per distinct path: its current version, family, period and whether it is monthly data.

    A single aggregation over the landing log, partial on the map side, keyed by path.
    """
    latest = (
        landed_files.groupBy("path")
        .agg(
            F.max(F.struct("generation", "n_bytes", "landed_at")).alias("v"),
            F.count(F.lit(1)).cast("int").alias("versions"),
        )
    )
    parts = path_period(F.col("path"))
    reason = selection_reason(parts["basename"], parts["file_year"], parts["file_month"],
                              first_year, last_year)
    return latest.select(
        "path",
        F.col("v.generation").alias("generation"),
        parts["basename"].alias("basename"),
        parts["file_year"].alias("file_year"),
        parts["file_month"].alias("file_month"),
        parts["family"].alias("family"),
        (reason == "selected").alias("monthly"),
        "versions",
        F.col("v.n_bytes").alias("n_bytes"),
        F.col("v.landed_at").alias("landed_at"),
    )


def monthly_files(catalog: DataFrame) -> DataFrame:
    """Current versions that the consolidation reads: path, generation and period."""
    return catalog.filter("monthly").select("path", "generation", "file_year", "file_month", "family",
                                            "landed_at")


def file_selection_report(landed_files: DataFrame, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """For every landed path, whether the consolidation takes it and which test rejects it."""
    catalog = current_file_catalog(landed_files, first_year, last_year)
    return catalog.select(
        "path",
        selection_reason(F.col("basename"), F.col("file_year"), F.col("file_month"),
                         first_year, last_year).alias("reason"),
        "file_year", "file_month",
        (F.col("versions") - 1).alias("superseded"),
    )


# Reference SQL (DuckDB dialect) over the landing log registered as
# ``landed_files``: the same catalogue, used to test the DataFrame version.
CURRENT_FILE_CATALOG_SQL = """
WITH latest AS (
    SELECT path, max(generation) AS generation, count(*) AS versions
    FROM landed_files GROUP BY path
), cur AS (
    SELECT l.path, l.generation, f.n_bytes, f.landed_at, l.versions,
           regexp_extract(l.path, '([^/]*)$', 1) AS basename
    FROM latest l JOIN landed_files f ON f.generation = l.generation
), parts AS (
    SELECT *,
           TRY_CAST(regexp_extract(path, '^raw/csv/([0-9]+)/', 1) AS INTEGER) AS file_year,
           TRY_CAST(regexp_extract(basename, '_([0-9]{2})', 1) AS INTEGER) AS file_month,
           TRY_CAST(regexp_extract(basename, '^dot([0-9]+)', 1) AS INTEGER) AS family
    FROM cur
)
SELECT path, generation, basename, file_year, file_month, family,
       (contains(basename, 'dot') AND contains(basename, '.csv') AND NOT contains(basename, 'ytd')
        AND coalesce(file_year BETWEEN 2014 AND 2023, false)
        AND coalesce(file_month BETWEEN 1 AND 12, false)) AS monthly,
       CAST(versions AS INTEGER) AS versions, n_bytes, landed_at
FROM parts
"""

FILE_SELECTION_REPORT_SQL = f"""
WITH catalog AS ({CURRENT_FILE_CATALOG_SQL})
SELECT path,
       CASE WHEN NOT (contains(basename, 'dot') AND contains(basename, '.csv')) THEN 'name'
            WHEN contains(basename, 'ytd') THEN 'ytd'
            WHEN file_year IS NULL OR file_year NOT BETWEEN 2014 AND 2023 THEN 'year'
            WHEN file_month IS NULL OR file_month NOT BETWEEN 1 AND 12 THEN 'month'
            ELSE 'selected' END AS reason,
       file_year, file_month, versions - 1 AS superseded
FROM catalog
"""


def current_file_catalog_query(spark, source_dir: str) -> DataFrame:
    """The current-version catalogue of the landing log stored under ``source_dir``."""
    from portolan.sources.tables import read_source
    return current_file_catalog(read_source(spark, source_dir, "landed_files"))


def file_selection_report_query(spark, source_dir: str) -> DataFrame:
    """Why each landed path under ``source_dir`` is or is not consolidated."""
    from portolan.sources.tables import read_source
    return file_selection_report(read_source(spark, source_dir, "landed_files"))
