"""Schemas of the freight statistics preset.

One ``StructType`` drives the names, order and types of the canonical table;
only this module knows the freight column names. Operators take the schema as
a parameter, so another release layout only needs another schema.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The fourteen columns a raw monthly file may carry, in canonical order, with
# the type each is conformed to. Measures are 64-bit so large values survive.
RAW_SCHEMA = StructType(
    [
        StructField("MONTH", StringType()),
        StructField("YEAR", StringType()),
        StructField("TRDTYPE", StringType()),
        StructField("DEPE", StringType()),
        StructField("COUNTRY", IntegerType()),
        StructField("CANPROV", StringType()),
        StructField("MEXSTATE", StringType()),
        StructField("COMMODITY2", IntegerType()),
        StructField("CONTCODE", StringType()),
        StructField("DF", IntegerType()),
        StructField("DISAGMOT", IntegerType()),
        StructField("VALUE", LongType()),
        StructField("SHIPWT", LongType()),
        StructField("FREIGHT_CHARGES", LongType()),
    ]
)

RAW_COLUMNS = RAW_SCHEMA.names
INTEGER_COLUMNS = [f.name for f in RAW_SCHEMA.fields if not isinstance(f.dataType, StringType)]
MEASURES = ["VALUE", "SHIPWT", "FREIGHT_CHARGES"]

# The fifteen record columns of a conformed row: the raw ones plus the derived
# period text, in output order.
RECORD_COLUMNS = ["MONTH", "YEAR", "YEAR_MONTH"] + RAW_COLUMNS[2:]

# Batches of the canonical table are the periods of the files.
BATCH_COLUMNS = ["file_year", "file_month"]

# Columns of the canonical table, in stored order.
CANONICAL_COLUMNS = BATCH_COLUMNS + ["INDEX"] + RECORD_COLUMNS

# Columns of the published reporting table, in order.
REPORTING_COLUMNS = [
    "INDEX", "MONTH", "YEAR", "YEAR_MONTH", "CANPROV", "MEXSTATE",
    "VALUE", "SHIPWT", "FREIGHT_CHARGES",
    "TRADETYPE", "TRANSPORT_MODE", "COUNTRY", "DOMESTIC_FOREIGN",
    "CONTAINERIZED", "PORT", "USASTATE", "COMMODITY",
]

# The span the scheduled run consolidates, inclusive.
FIRST_YEAR = 2014
LAST_YEAR = 2023
