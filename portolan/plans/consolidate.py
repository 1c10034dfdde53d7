"""The first job: landed CSV lines to the keyed canonical freight table, one dataset per month.

Plan: conformed rows (header-bound, typed) -> gap-free numbering within each
file period, ordered by every record column and then the path -> ``INDEX`` ->
Parquet partitioned by ``file_year`` and ``file_month`` with dynamic overwrite,
so a run replaces exactly the months it holds. The numbering spreads large
months over many tasks (see ``operators.numbering``).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from portolan.functions.text import joined_text
from portolan.operators.audit import period_coverage_report, schema_drift_report
from portolan.operators.joins import fits_broadcast
from portolan.operators.numbering import number_batches, partitions_for
from portolan.schema import (
    BATCH_COLUMNS,
    CANONICAL_COLUMNS,
    FIRST_YEAR,
    LAST_YEAR,
    RAW_SCHEMA,
    RECORD_COLUMNS,
)
from portolan.sources.catalog import current_file_catalog, monthly_files
from portolan.sources.freight_lines import (
    CONFORMED_FREIGHT_ROWS_SQL, bind_lines, conform_bound, conformed_freight_rows, file_layouts, year_month,
)
from portolan.sources.tables import data_files, fresh_dir, read_periods, read_source, store, write_periods
from portolan.sources.withdrawals import counted_files


def canonical_schema() -> StructType:
    """Schema of the stored canonical table."""
    record = {f.name: f for f in RAW_SCHEMA.fields}
    fields = [StructField("file_year", IntegerType()), StructField("file_month", IntegerType()),
              StructField("INDEX", RAW_SCHEMA["MONTH"].dataType)]
    for name in RECORD_COLUMNS:
        fields.append(record[name] if name in record else StructField(name, RAW_SCHEMA["MONTH"].dataType))
    return StructType(fields)


def record_order(then: tuple[str, ...] = ()) -> tuple[list, dict]:
    """The numbering order, every record column ascending with NULLs first, ``then`` further ones; and the keys it names.

    ``YEAR_MONTH`` is left out: rows that agree in year and month agree in it.
    Neighbouring text columns are compared as one key.
    """
    order, keys = [], {}
    columns = [c for c in [*RECORD_COLUMNS, *then] if c != "YEAR_MONTH"]
    for text, group in groupby(columns, lambda c: c == "path" or isinstance(RAW_SCHEMA[c].dataType, StringType)):
        names = list(group)
        if text and len(names) > 1:
            keys[f"_key_{names[0]}"] = joined_text(*names)
            names = [f"_key_{names[0]}"]
        order += [F.col(c).asc_nulls_first() for c in names]
    return order, keys


def row_key(number: F.Column, month: F.Column, year: F.Column) -> F.Column:
    """``INDEX``: the row number, month and year joined by ``_``, skipping NULL parts."""
    return F.concat_ws("_", number.cast("string"), month, year)


SPAN_MONTHS = (LAST_YEAR - FIRST_YEAR + 1) * 12


def key_rows(conformed: DataFrame, max_batches: int | None = SPAN_MONTHS,
             partitions: int | None = None, keep: tuple[str, ...] = (), ties: tuple[str, ...] = (),
             sizes: DataFrame | None = None) -> DataFrame:
    """Number each file period's rows 1..N and key them; canonical columns in stored order.

    The rows lie together by month, ``ROWS_PER_FILE`` at most, and are computed when used: store them to use them
    more than once. ``max_batches`` bounds the number of file periods (by default the months of
    the default span); ``None`` when no bound is known. ``keep`` columns come
    along at the end, and ``ties`` order rows that agree in all canonical columns and the path.
    ``sizes`` has the number of rows (``count``) of each file period with rows, if known; else they are counted first.

    A task sorts a whole month, so rows take along only what it needs: ``YEAR_MONTH`` is derived again afterwards,
    and without ``keep`` and ``ties`` the path would only order rows that are equal in the result.
    """
    order, keys = record_order(then=("path",) if keep or ties else ())
    rows = conformed.drop("YEAR_MONTH") if keep or ties else conformed.drop("YEAR_MONTH", "path")
    numbered = number_batches(rows, BATCH_COLUMNS, order + [F.col(c).asc() for c in ties], name="_number",
                              most=ROWS_PER_FILE, partitions=partitions, max_batches=max_batches, sort_keys=keys, sizes=sizes)
    return numbered.select(
        *BATCH_COLUMNS,
        row_key(F.col("_number"), F.col("MONTH"), F.col("YEAR")).alias("INDEX"),
        *[year_month(F.col("YEAR"), F.col("MONTH")).alias(c) if c == "YEAR_MONTH" else F.col(c) for c in RECORD_COLUMNS], *keep,
    )


# A month of up to four times as many rows is stored in at most four files; a file of this size is some hundred megabytes.
ROWS_PER_FILE = 8_000_000


def write_months(table: DataFrame, root: str, periods: list[tuple] | None = None) -> None:
    """Store the rows of ``key_rows`` by file period, ``ROWS_PER_FILE`` consecutive rows of a month in a file."""
    write_periods(table, root, periods=periods)


@dataclass
class Consolidation:
    """What a consolidation run produced."""

    table: DataFrame          # the canonical table (stored rows when written)
    coverage: DataFrame       # months of the span, with file and row counts
    drift: DataFrame          # missing and extra columns per file


def consolidate(landed_files: DataFrame, freight_lines: DataFrame, output_root: str | None = None,
                first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                partitions: int | None = None, line_counts: DataFrame | None = None) -> Consolidation:
    """Run the first job. With ``output_root`` the months are written and read back.

    A run with ``output_root`` also stores the reports on months without input
    and on columns missing from or added to each file, and prints the months
    without input, the place of the reports and the final schema. A caller that
    has stored the ``data_line_counts`` of the lines passes them as
    ``line_counts``, so that the lines aren't counted again.
    """
    if output_root is not None:
        landed_files = counted_files(landed_files, output_root)
    catalog = current_file_catalog(landed_files, first_year, last_year)
    files = monthly_files(catalog)
    layouts = store(file_layouts(files, freight_lines, broadcast_files=fits_broadcast(landed_files)), "layouts")
    conformed = conform_bound(bind_lines(files, freight_lines, bound=landed_files, layouts=layouts))
    sizes = rows = None
    if line_counts is not None:
        sizes = layouts.join(line_counts, "generation").groupBy(*BATCH_COLUMNS).agg(F.sum("data_lines").alias("count"))
        rows = line_counts.agg(F.sum("data_lines")).first()[0] or 0
    # Monthly files lie in the year span, so there are at most 12 batches per year.
    table = key_rows(conformed, max_batches=(last_year - first_year + 1) * 12,
                     partitions=partitions or partitions_for(freight_lines, rows=rows), sizes=sizes)
    drift = schema_drift_report(layouts)
    spark = landed_files.sparkSession
    if output_root is not None:
        # Months with files but without rows are emptied; months without files stay as they are.
        months = sorted(tuple(r) for r in files.select(*BATCH_COLUMNS).distinct().collect())
        if not months and not data_files(spark, output_root):
            months = [(first_year, 1)]
        write_months(table, output_root, periods=months)
        table = read_periods(table.sparkSession, output_root, canonical_schema()).select(*CANONICAL_COLUMNS)
    coverage = period_coverage_report(files, conformed if output_root is None else table, first_year, last_year)
    if output_root is not None:
        reports = fresh_dir(spark, "consolidation-reports")
        coverage.write.parquet(f"{reports}/coverage")
        drift.write.parquet(f"{reports}/drift")
        coverage, drift = (spark.read.schema(df.schema).parquet(f"{reports}/{name}")
                           for df, name in ((coverage, "coverage"), (drift, "drift")))
        _report(coverage, reports, table)
    return Consolidation(table=table, coverage=coverage, drift=drift)


def _report(coverage: DataFrame, reports: str, table: DataFrame) -> None:
    empty = [f"{r.file_year}-{r.file_month:02d}" for r in
             coverage.filter(~F.col("has_input")).orderBy("file_year", "file_month").collect()]
    print(f"months without input: {', '.join(empty) or 'none'}")
    print(f"coverage and column drift: {reports}/coverage, {reports}/drift")
    table.printSchema()


def consolidate_monthly_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate the landed lines under ``source_dir`` into a fresh work folder; the stored table."""
    result = consolidate(read_source(spark, source_dir, "landed_files"),
                         read_source(spark, source_dir, "freight_lines"),
                         output_root=fresh_dir(spark, "canonical"))
    return result.table


def consolidated_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the canonical table before decoding, repeated rows included."""
    from portolan.operators.audit import row_count
    conformed = conformed_freight_rows(read_source(spark, source_dir, "landed_files"),
                                       read_source(spark, source_dir, "freight_lines"))
    return row_count(conformed)


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``.
_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in RECORD_COLUMNS + ["path"])

CONSOLIDATE_MONTHLY_FILES_SQL = f"""
WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL})
SELECT file_year, file_month,
       concat_ws('_', CAST(row_number() OVER (PARTITION BY file_year, file_month ORDER BY {_ORDER_SQL})
                      AS VARCHAR), MONTH, YEAR) AS INDEX,
       {", ".join(RECORD_COLUMNS)}
FROM conformed
"""

CONSOLIDATED_ROW_COUNT_SQL = f"""
WITH conformed AS ({CONFORMED_FREIGHT_ROWS_SQL})
SELECT count(*) AS rows FROM conformed
"""
