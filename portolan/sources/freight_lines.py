"""Landed CSV lines bound to their own file's header and conformed to the canonical schema.

``freight_lines`` holds every text line of every landed object version. Line 1
of a file is its header and names the fields of the data lines below it, so the
same column can sit at a different position in every file. The plan is:

1. the current monthly files come from the landing log (small);
2. one scan of the line table picks the header lines (``line_no = 1``; Parquet
   row-group statistics skip most of the table) and turns each header into one
   field position per canonical column: the file's *layout*;
3. a second scan takes the data lines, joins each to its file's layout with a
   broadcast hash join (one row per file, size-checked) and reads every
   canonical field at its position. The fact lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from portolan.functions.reference_sql import bom_sql, field_sql, strip_cr_sql, tokens_sql, unquote_sql
from portolan.functions.text import (
    csv_tokens,
    digits_to_int,
    integer_part,
    strip_line,
    unquote,
)
from portolan.operators.joins import fits_broadcast
from portolan.schema import FIRST_YEAR, LAST_YEAR, RAW_SCHEMA, RECORD_COLUMNS
from portolan.sources.catalog import CURRENT_FILE_CATALOG_SQL, current_file_catalog, monthly_files


def position_column(name: str) -> str:
    return f"pos_{name}"


def file_layouts(files: DataFrame, freight_lines: DataFrame, schema: StructType = RAW_SCHEMA,
                 broadcast_files: bool | None = None) -> DataFrame:
    """One row per file of ``files`` that has a line 1.

    Carries the file's columns, ``header`` (line 1 without byte-order mark and
    trailing carriage return), ``header_names`` (its fields, unquoted),
    ``header_fields`` (their number) and ``pos_<column>``: the 1-based field
    position of each schema column, matched ignoring case (0 when absent; the
    first match wins when a name repeats).
    """
    headers = freight_lines.filter(F.col("line_no") == 1).select(
        "generation", strip_line("line").alias("header"))
    if broadcast_files is None:
        broadcast_files = fits_broadcast(files)
    joined = headers.join(F.broadcast(files) if broadcast_files else files, "generation")
    return joined.select(*files.columns, *header_positions(schema))


def header_positions(schema: StructType = RAW_SCHEMA) -> list[F.Column]:
    """Columns describing a ``header`` column: its names, field count and each schema column's position."""
    tokens = csv_tokens(F.col("header"))
    names = F.transform(tokens, unquote)
    upper_names = F.transform(names, F.upper)
    return [
        F.col("header"),
        names.alias("header_names"),
        F.size(tokens).alias("header_fields"),
        *[F.array_position(upper_names, F.lit(name.upper())).cast("int").alias(position_column(name))
          for name in schema.names],
    ]


def version_layouts(freight_lines: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """The layout of every object version that has a line 1 (generation and header positions)."""
    headers = freight_lines.filter(F.col("line_no") == 1).select(
        "generation", strip_line("line").alias("header"))
    return headers.select("generation", *header_positions(schema))


def bound_data_lines(landed_files: DataFrame, freight_lines: DataFrame,
                     first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                     schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Data lines (``line_no >= 2``) of current monthly files, each joined to its file's layout.

    Adds ``tokens``: the raw CSV fields of the cleaned line.
    """
    files = monthly_files(current_file_catalog(landed_files, first_year, last_year))
    return bind_lines(files, freight_lines, schema, bound=landed_files)


def bind_lines(files: DataFrame, freight_lines: DataFrame, schema: StructType = RAW_SCHEMA,
               bound: DataFrame | None = None, min_partitions: int | None = None,
               layouts: DataFrame | None = None) -> DataFrame:
    """Data lines of the given object versions (``generation``, ``path`` and period columns),
    each joined to its own version's layout, with ``tokens`` added.

    The per-file tables are broadcast when their row count, or that of
    ``bound`` (a table with at least one row per file, such as the landing
    log, whose count Parquet answers from file footers), is small enough.
    One task parses one row group of a stored table. ``min_partitions`` deals
    the lines out over more tasks, at the price of a shuffle of all text; it is
    only worth it for a table stored as a few large row groups.
    ``layouts`` are the ``file_layouts`` of ``files``. Finding them reads all text, so
    store and pass them when the rows are used more than once.
    """
    small = fits_broadcast(bound if bound is not None else files)
    if layouts is None:
        layouts = file_layouts(files, freight_lines, schema, broadcast_files=small)
    data = freight_lines.filter(F.col("line_no") >= 2)
    if min_partitions:
        data = data.repartition(min_partitions)
    bound_lines = data.join(F.broadcast(layouts) if small else layouts, "generation")
    return bound_lines.withColumn("tokens", csv_tokens(strip_line("line")))


def conform_bound(bound: DataFrame, schema: StructType = RAW_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conformed rows of bound data lines: file columns, the record columns and any ``keep`` columns."""
    typed = conform_fields(bound, schema, keep=("path", "file_year", "file_month", *keep))
    return typed.select(
        "path", "file_year", "file_month", *keep,
        *[year_month(F.col("YEAR"), F.col("MONTH")).alias(c) if c == "YEAR_MONTH" else F.col(c)
          for c in RECORD_COLUMNS],
    )


def raw_fields(bound: DataFrame, schema: StructType = RAW_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each schema column's field text at its file's position (NULL when absent or empty)."""
    # Few lines hold a quote; only their fields need unquoting.
    values = bound.select(*keep, F.when(F.col("line").contains('"'), F.transform("tokens", unquote))
                          .otherwise(F.col("tokens")).alias("_values"),
                          *[position_column(f.name) for f in schema.fields])
    return values.select(*keep, *[F.nullif(F.get("_values", F.col(position_column(f.name)) - 1), F.lit("")).alias(f.name)
                                  for f in schema.fields])


def conform_fields(bound: DataFrame, schema: StructType = RAW_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed schema columns read from ``tokens`` at each file's positions, after ``keep`` columns.

    Text columns keep the field as written; integer columns take the lenient
    integer part. Absent columns, empty fields and fields past the end of a
    short line are NULL; fields past the header are never read. The steps are
    separate projections (values, fields, digits, casts), so every regular
    expression runs at most once per field and the generated code stays small.
    """
    fields = raw_fields(bound, schema, keep)
    integer = [f.name for f in schema.fields if not isinstance(f.dataType, StringType)]
    digits = fields.select(*keep, *[
        integer_part(f.name).alias(f.name) if f.name in integer else F.col(f.name)
        for f in schema.fields])
    return digits.select(*keep, *[
        digits_to_int(f.name, f.dataType.simpleString()).alias(f.name) if f.name in integer else F.col(f.name)
        for f in schema.fields])


def year_month(year: F.Column, month: F.Column) -> F.Column:
    """``YEAR-MONTH`` skipping NULL parts; ``''`` when both are NULL."""
    return F.concat_ws("-", year, month)


def conformed_freight_rows(landed_files: DataFrame, freight_lines: DataFrame,
                           first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                           schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Every data line of every current monthly file, conformed to the typed freight schema.

    Columns: path, file_year, file_month, then the fifteen record columns
    (``YEAR_MONTH`` derived). Repeated lines stay.
    """
    return conform_bound(bound_data_lines(landed_files, freight_lines, first_year, last_year, schema), schema)


# Reference SQL (DuckDB dialect) over ``landed_files`` and ``freight_lines``:
# the conformed rows, used to test the DataFrame version. Other reports build
# on it as a common table expression.
def _layouts_sql() -> str:
    positions = ",\n           ".join(
        f"list_position(list_transform(header_names, lambda x: upper(x)), '{n.upper()}') AS pos_{n}"
        for n in RAW_SCHEMA.names)
    return f"""
WITH catalog AS ({CURRENT_FILE_CATALOG_SQL}),
files AS (SELECT generation, path, file_year, file_month, family FROM catalog WHERE monthly),
cleaned AS (
    SELECT generation, line_no, line, {strip_cr_sql('b0')} AS clean
    FROM (SELECT generation, line_no, line, {bom_sql('line')} AS b0 FROM freight_lines WHERE line_no = 1)
),
layouts AS (
    SELECT f.*, t.clean AS header,
           list_transform({tokens_sql('t.clean')}, lambda x: {unquote_sql('x')}) AS header_names,
           len({tokens_sql('t.clean')}) AS header_fields
    FROM cleaned t JOIN files f ON f.generation = t.generation
)
SELECT *,
       {positions}
FROM layouts
"""


def _bound_lines_sql() -> str:
    return f"""
WITH layout_positions AS ({_layouts_sql()}),
cleaned AS (
    SELECT generation, line_no, line, {strip_cr_sql('b0')} AS clean
    FROM (SELECT generation, line_no, line, {bom_sql('line')} AS b0 FROM freight_lines WHERE line_no >= 2)
)
SELECT t.generation, t.line_no, t.line, {tokens_sql('t.clean')} AS tokens, p.* EXCLUDE (generation)
FROM cleaned t JOIN layout_positions p ON p.generation = t.generation
"""


def _conformed_sql() -> str:
    fields = ",\n       ".join(field_sql(f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields)
    return f"""
WITH bound AS ({_bound_lines_sql()}),
typed AS (
SELECT path, file_year, file_month,
       {fields}
FROM bound
)
SELECT path, file_year, file_month, MONTH, YEAR, concat_ws('-', YEAR, MONTH) AS YEAR_MONTH,
       TRDTYPE, DEPE, COUNTRY, CANPROV, MEXSTATE, COMMODITY2, CONTCODE, DF, DISAGMOT,
       VALUE, SHIPWT, FREIGHT_CHARGES
FROM typed
"""


BOUND_DATA_LINES_SQL = _bound_lines_sql()
CONFORMED_FREIGHT_ROWS_SQL = _conformed_sql()


def conformed_freight_rows_query(spark, source_dir: str) -> DataFrame:
    """Conformed rows of the landed lines stored under ``source_dir``."""
    from portolan.sources.tables import read_source
    return conformed_freight_rows(read_source(spark, source_dir, "landed_files"),
                                  read_source(spark, source_dir, "freight_lines"))
