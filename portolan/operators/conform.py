"""Conforming DataFrames of text columns to a typed schema, step by step.

Each step is one projection; chained, Catalyst collapses them into a single
select. Names are matched ignoring case, and two columns that differ only in
case are an error rather than a silent overwrite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from portolan.functions.text import LENIENT_INT_PATTERN, digits_to_int
from portolan.schema import RAW_SCHEMA


def _by_upper_name(df: DataFrame) -> dict[str, str]:
    names: dict[str, str] = {}
    for name in df.columns:
        key = name.upper()
        if key in names:
            raise ValueError(f"columns {names[key]!r} and {name!r} differ only in letter case")
        names[key] = name
    return names


def add_missing_columns(df: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Add each schema column the DataFrame lacks (ignoring case) as a NULL of its type."""
    present = _by_upper_name(df)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name.upper() not in present}
    return df.withColumns(missing) if missing else df


def drop_extra_columns(df: DataFrame, schema: StructType = RAW_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop the columns the schema does not name (ignoring case), except ``keep``."""
    wanted = {f.name.upper() for f in schema.fields} | {k.upper() for k in keep}
    extras = [c for c in df.columns if c.upper() not in wanted]
    return df.drop(*extras) if extras else df


def order_columns(df: DataFrame, schema: StructType = RAW_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project to ``keep`` then the schema's columns in schema order, named as in the schema."""
    present = _by_upper_name(df)
    return df.select(*keep, *[F.col(present[f.name.upper()]).alias(f.name) for f in schema.fields])


def cast_lenient(df: DataFrame, schema: StructType = RAW_SCHEMA) -> DataFrame:
    """Cast schema columns to their types: empty text is NULL, integers take the lenient integer part."""
    casts = {}
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        text = F.nullif(F.col(field.name).cast("string"), F.lit(""))
        if isinstance(field.dataType, StringType):
            casts[field.name] = text
        elif field.dataType.simpleString() in ("int", "bigint"):
            casts[field.name] = digits_to_int(F.regexp_extract(text, LENIENT_INT_PATTERN, 1),
                                              field.dataType.simpleString())
        else:
            casts[field.name] = text.try_cast(field.dataType)
    return df.withColumns(casts)


def conform(df: DataFrame, schema: StructType = RAW_SCHEMA, keep: tuple[str, ...] = ()) -> DataFrame:
    """All four steps: add missing, drop extra, order, cast."""
    return cast_lenient(order_columns(drop_extra_columns(add_missing_columns(df, schema), schema, keep),
                                      schema, keep), schema)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Remove every space from column names; raise when two names then collide."""
    names = [c.replace(" ", "") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide once spaces are removed: {df.columns}")
    return df.toDF(*names)


def coerce_code_table(df: DataFrame, key: str, key_type: str, labels: list[str]) -> DataFrame:
    """A lookup of ``key`` (as text, or its lenient integer for integral ``key_type``) and text labels."""
    text = F.nullif(F.col(key).cast("string"), F.lit(""))
    if key_type in ("int", "bigint"):
        code = digits_to_int(F.regexp_extract(text, LENIENT_INT_PATTERN, 1), key_type)
    else:
        code = text
    return df.select(code.alias(key), *[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in labels])


def union_conformed(frames: list[DataFrame]) -> DataFrame:
    """Stack conformed frames by column name; repeated rows stay."""
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b), frames)
