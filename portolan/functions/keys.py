"""Column expressions for period text and row keys of the canonical table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_month(month: Column) -> Column:
    """``'0'`` before a one-character month, the month itself at any other length, ``''`` for NULL.

    Unlike ``lpad``, longer text is never cut and the empty text stays empty.
    """
    return (F.when(month.isNull(), F.lit(""))
            .when(F.length(month) == 1, F.concat(F.lit("0"), month))
            .otherwise(month))


def year_month(year: Column, month: Column, pad: bool = False) -> Column:
    """``YEAR-MONTH``, skipping NULL parts; with ``pad`` the month is padded first."""
    return F.concat_ws("-", year, pad_month(month) if pad else month)


def row_key(number: Column, month: Column, year: Column) -> Column:
    """``INDEX``: a row number, month and year joined by ``_``, skipping NULL parts."""
    return F.concat_ws("_", number.cast("string"), month, year)


def partition_id(year: Column, month: Column) -> Column:
    """``YEAR_MONTH`` joined by ``_``, skipping NULL parts."""
    return F.concat_ws("_", year, month)
