"""Gap-free row numbers within batches, without sending a batch through one task.

``row_number()`` over a window partitioned by the batch sorts each batch in a
single task, so one large month would become one straggler. Here the rows are
range-partitioned on (batch, order) instead, so a large batch spreads over many
partitions. Each partition is sorted locally; a small table of per-partition
counts gives every (partition, batch) the number of rows of that batch held by
earlier partitions, and the row number is that offset plus the row's place in
its partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from portolan.sources.tables import fresh_dir, store

# Rows of the offset table are at most partitions + batches - 1; below this it
# is broadcast, above it joined by shuffle.
MAX_BROADCAST_OFFSETS = 1_000_000


def number_rows(df: DataFrame, batch_by: list[str], order_by: list[Column], name: str = "row_number",
                partitions: int | None = None, max_batches: int | None = None) -> DataFrame:
    """Add ``name``: 1..N within each ``batch_by`` group, in ``order_by`` order.

    Rows that tie on every ``order_by`` key get consecutive numbers in an
    unspecified order, so the keys should make rows unique up to identical rows.
    ``partitions`` is the number of range partitions (default: the session's
    shuffle partitions). ``max_batches`` bounds the number of distinct batches;
    when given, the offset table is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b).asc_nulls_first() for b in batch_by] + list(order_by)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # Offsets and output both read these tags, so they are stored: planned twice,
    # the sampled ranges could differ and rows would be lost or numbered twice.
    # The partition id sits in the upper bits of the generated id and the
    # record's place in its (sorted) partition in the lower bits.
    tagged = ranged.withColumns({
        "_part": F.spark_partition_id(),
        "_seq": F.monotonically_increasing_id(),
    })
    work = fresh_dir(spark, "numbered")
    tagged.write.parquet(work)
    tagged = spark.read.schema(tagged.schema).parquet(work)
    firsts = tagged.groupBy("_part", *batch_by).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*batch_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(
        F.col("_part").alias("_o_part"), *[F.col(b).alias(f"_b_{b}") for b in batch_by], "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    if max_batches is not None and n + max_batches <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    cond = reduce(lambda a, b: a & b,
                  [F.col("_part") == F.col("_o_part")]
                  + [F.col(b).eqNullSafe(F.col(f"_b_{b}")) for b in batch_by])
    joined = tagged.join(offsets, cond, "inner")
    numbered = joined.withColumn(name, F.col("_seq") - F.col("_first") + F.col("_offset") + 1)
    return numbered.select(*df.columns, name)


def number_batches(df: DataFrame, batch_by: list[str], order_by: list[Column], name: str, most: int,
                   partitions: int | None = None, max_batches: int | None = None,
                   sort_keys: dict[str, Column] | None = None, sizes: DataFrame | None = None) -> DataFrame:
    """As ``number_rows``, for wide rows: they meet one shuffle, and only batches of over ``most`` rows are stored.

    A batch of up to ``most`` rows is a partition of its own, so a row's number is its place there. Larger
    batches are spread by ``number_rows``; then ``most`` consecutive rows of theirs share a partition.
    ``df`` is read once for the number of rows in each batch, which needs few of its columns, and once for the rows.
    ``sort_keys`` are columns that only ``order_by`` names. They are computed once for each row, after the shuffle.
    ``sizes`` has the exact number of rows (``count``) of every batch with rows; when given, ``df`` is read only once.
    """
    spark = df.sparkSession
    sizes = df.groupBy(*batch_by).count() if sizes is None else sizes.select(*batch_by, "count")
    counts = [tuple(r) for r in sizes.collect()]
    whole = [c[:-1] for c in counts if c[-1] <= most]
    keys = [f"_b_{b}" for b in batch_by]
    fields = [StructField(k, df.schema[b].dataType) for k, b in zip(keys, batch_by)]
    places = F.broadcast(spark.createDataFrame([(*b, i) for i, b in enumerate(whole)],
                                               StructType([*fields, StructField("_place", IntegerType())])))
    same = reduce(lambda a, b: a & b, [F.col(b).eqNullSafe(F.col(k)) for b, k in zip(batch_by, keys)])
    sort_keys = sort_keys or {}
    placed = (df.join(places, same).repartitionById(max(len(whole), 1), F.col("_place")).withColumns(sort_keys)
              .sortWithinPartitions(*[F.col(b).asc_nulls_first() for b in batch_by], *order_by))
    # The lower 33 bits of the generated id are the record's place in its partition.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    numbered = placed.select(*df.columns, number.alias(name))
    if len(whole) == len(counts):
        return numbered
    large = number_rows(store(df.join(places, same, "left_anti"), "large-batches").withColumns(sort_keys),
                        batch_by, order_by, name, partitions, max_batches).drop(*sort_keys)
    return numbered.unionByName(large.repartition(*batch_by, F.floor((F.col(name) - 1) / most)))


# Rows per range partition when sizing the numbering from an input's row count:
# a few hundred megabytes of canonical rows, which a task sorts with little spill.
ROWS_PER_PARTITION = 2_000_000


def partitions_for(rows_source: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION, rows: int | None = None) -> int:
    """Range partitions for numbering rows derived from ``rows_source``: one per
    ``rows_per_partition`` rows, at least the session's shuffle partitions.

    Pass an unfiltered Parquet table, whose count is read from file footers, or
    the number of its ``rows`` if it is known.
    """
    spark = rows_source.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-(rows_source.count() if rows is None else rows) // rows_per_partition))
