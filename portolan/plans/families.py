"""Reports that read the file families apart, since each describes the same trade by another breakdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from portolan.operators import effects
from portolan.operators.reconcile import reconcile_breakdowns as flows_of
from portolan.operators.rerouting import reroute_closed_ports as reroutes_of
from portolan.operators.trends import trade_type
from portolan.schema import RAW_SCHEMA
from portolan.sources.catalog import current_file_catalog, monthly_files
from portolan.sources.freight_lines import bind_lines, conform_bound, conform_fields
from portolan.sources.tables import fresh_dir, read_source

# State of the home country; only the first family's files have it.
STATE_SCHEMA = StructType([*RAW_SCHEMA.fields, StructField("USASTATE", StringType())])
BREAKDOWN = ["trade_type", "COUNTRY", "DISAGMOT", "USASTATE", "DEPE", "CANPROV", "MEXSTATE", "COMMODITY2"]


def family_files(landed_files: DataFrame) -> DataFrame:
    return monthly_files(current_file_catalog(landed_files)).filter(F.col("family").isNotNull())


def family_rows(landed_files: DataFrame, freight_lines: DataFrame, family: int) -> DataFrame:
    """Conformed rows of one family's files, so that trade counts once."""
    files = family_files(landed_files).filter(F.col("family") == family)
    return conform_bound(bind_lines(files, freight_lines, bound=landed_files))


def breakdown_tables(landed_files: DataFrame, freight_lines: DataFrame) -> DataFrame:
    """Monthly rows and measure totals of every family at its own breakdown; a column that a family lacks is NULL."""
    bound = bind_lines(family_files(landed_files), freight_lines, STATE_SCHEMA, bound=landed_files)
    rows = conform_fields(bound, STATE_SCHEMA, keep=("family", "file_year", "file_month")).withColumn("trade_type", trade_type())
    return rows.groupBy("family", "file_year", "file_month", *BREAKDOWN).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("VALUE").alias("value"), F.sum("SHIPWT").alias("shipwt"), F.sum("FREIGHT_CHARGES").alias("freight"))


def publish_breakdowns(landed_files: DataFrame, freight_lines: DataFrame, root: str) -> DataFrame:
    """Store one table per family in ``<root>/family=<n>``; returns all of them together."""
    tables = breakdown_tables(landed_files, freight_lines)
    tables.write.partitionBy("family").parquet(root)
    return tables.sparkSession.read.schema(tables.schema).parquet(root).select(tables.columns)


def publish_breakdown_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The breakdown tables of the lines under ``source_dir``, stored in a fresh folder."""
    return publish_breakdowns(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"),
                              fresh_dir(spark, "breakdowns"))


def _family(spark: SparkSession, source_dir: str, family: int) -> DataFrame:
    return family_rows(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines"), family)


def event_effect_by_country_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the events since March 2020 cost or added to trade by port, per partner country and mode."""
    return effects.event_effect(_family(spark, source_dir, 2))


def trade_price_and_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """A chained price index and trade at constant prices, per partner country and direction."""
    return effects.price_and_volume(_family(spark, source_dir, 3))


def estimated_tonnage_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipping weight per partner country and mode, estimated from value where none is reported."""
    return effects.estimated_tonnage(_family(spark, source_dir, 3))


def explain_port_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each port's change in trade since March 2020, split into overall growth, its mix of goods and its own share."""
    return effects.port_growth(_family(spark, source_dir, 3))


def reroute_closed_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each port's trade could go if the port closed, per year, and what no other port handles."""
    return reroutes_of(_family(spark, source_dir, 3))


def reconcile_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly trade by port, commodity and partner region, in agreement with the breakdowns of all three families."""
    return flows_of(breakdown_tables(read_source(spark, source_dir, "landed_files"), read_source(spark, source_dir, "freight_lines")))
