"""Column expressions for raw text: line clean-up, CSV fields and lenient integers.

Every function here returns a native Spark ``Column``, so the work stays inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# One CSV field, preceded by its separator. A field is either double-quoted
# (a doubled quote inside stands for one quote) or runs to the next comma.
# The caller prefixes the line with a comma so that every field, the first
# included, starts with one; that keeps every match non-empty.
CSV_FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'

# The lenient integer rule: optional spaces, optional sign, digits, optionally
# a '.' with more digits, optional spaces. Group 1 is the integer part.
LENIENT_INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    line = _col(line)
    no_bom = F.when(line.startswith(BYTE_ORDER_MARK), line.substr(F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def csv_tokens(line: Column | str) -> Column:
    """Split a CSV line into its raw fields, quotes still on quoted ones.

    ``array<string>``; an empty line gives one empty field. Line breaks inside
    quoted fields are not supported, because the input is already one line.
    Only lines with a quote need the regular expression, which is far slower than splitting at commas.
    """
    line = _col(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ",", -1))


def unquote(token: Column) -> Column:
    """Turn a raw CSV token into its value: strip enclosing quotes, undouble inner ones."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = F.replace(token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(token)


def csv_fields(line: Column | str) -> Column:
    """Split a CSV line into unquoted field values (``array<string>``)."""
    return F.transform(csv_tokens(line), unquote)


def token_at(tokens: Column, position: Column) -> Column:
    """Field value at a 1-based position; NULL when the position is NULL, 0 or past the end,
    and NULL for an empty field."""
    return F.nullif(unquote(F.get(tokens, position - 1)), F.lit(""))


def joined_text(*texts: Column | str) -> Column:
    """One text that sorts as the given texts do one after another, each with NULL first.

    A sort then compares one value of a row instead of several. Every text ends with a mark that sorts
    before all characters, and a NUL character inside a text is written so that it sorts after the mark.
    """
    def marked(text: Column) -> Column:
        return F.coalesce(F.concat(F.replace(text, F.lit("\0"), F.lit("\0\3")), F.lit("\0\2")), F.lit("\0\1"))
    return F.concat(*[marked(_col(t)) for t in texts])


def digits_to_int(digits: Column | str, data_type: str = "bigint") -> Column:
    """Cast text that is empty or an optionally signed run of ASCII digits to an integer type.

    Empty text gives NULL without attempting a cast (a failed cast is costly);
    digit text casts cleanly, and only a value out of the type's range takes
    the slow path of ``try_cast`` to NULL.
    """
    return F.nullif(_col(digits), F.lit("")).try_cast(data_type)


def integer_part(text: Column | str) -> Column:
    """The digits that ``lenient_int`` reads, with their sign; ``''`` for text that is no number.

    Text of digits only is its own integer part and skips the regular expression.
    """
    text = _col(text)
    return F.when(F.btrim(text, F.lit("0123456789")) == "", text).otherwise(F.regexp_extract(text, LENIENT_INT_PATTERN, 1))


def lenient_int(text: Column | str, data_type: str = "bigint") -> Column:
    """Integer part of a numeric text, NULL for any other text or a value out of range.

    ``' 7 '`` gives 7, ``'12.7'`` 12, ``'-12.7'`` -12, ``'12.'`` 12; ``'.5'``,
    ``'1e3'``, ``'1,234'``, ``'N/A'`` and ``''`` give NULL.
    """
    return digits_to_int(integer_part(text), data_type)
