"""Reading source tables, shared work folders and monthly Parquet datasets."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Work tables are written below it, so that every executor sees them and a
    lost executor does not lose them. Raises when the session names none.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    from_context = spark.sparkContext.getCheckpointDir()
    if from_context:
        return from_context.rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "work tables are written below it"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared folder, for one run's work tables."""
    return f"{shared_dir(spark)}/portolan/{label}-{uuid.uuid4().hex[:12]}"


ROW_GROUP_BYTES = 4 << 20


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a work table and read it back, so that what comes before runs once however often the rows are used.

    Row groups are small, so that several tasks can share what one task wrote.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_periods(df: DataFrame, root: str, by: tuple[str, ...] = ("file_year", "file_month"),
                  file_of: Column | None = None, periods: list[tuple] | None = None) -> None:
    """Store ``df`` as Parquet partitioned by ``by``, replacing only the periods present in ``df``.

    Dynamic partition overwrite: every period that has rows in ``df`` is
    replaced whole and all other stored periods are left untouched. Rows of a
    period with the same ``file_of`` go to one file, which bounds the number of
    files. Without it the rows keep their partitioning, and no shuffle is added.

    ``periods`` lists the periods that ``df`` was computed for. One of them that
    is stored but has no rows any more is replaced by an empty dataset, and if
    nothing is stored at all the first one is, so that the table has its schema.
    """
    spark = df.sparkSession
    folders = {p: period_folder(root, by, p) for p in periods or []}
    before = {p: data_files(spark, folder) for p, folder in folders.items()}
    placed = df if file_of is None else df.repartition(*by, file_of)
    (placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(root))
    after = {p: data_files(spark, folder) for p, folder in folders.items()}
    emptied = [p for p in folders if before[p] and before[p] == after[p]]  # a rewritten period has new file names
    if folders and not any(after.values()):
        emptied = [next(iter(folders))]
    for p in emptied:
        spark.createDataFrame([], df.drop(*by).schema).write.mode("overwrite").parquet(folders[p])


def period_folder(root: str, by: tuple[str, ...], period: tuple) -> str:
    return root.rstrip("/") + "".join(f"/{k}={v}" for k, v in zip(by, period))


def file_system(spark: SparkSession, folder: str):
    """The Hadoop path of ``folder`` and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def create_marker(spark: SparkSession, path: str) -> None:
    """Make an empty file, whose name is all it says; it is there as a whole or not at all."""
    marker, fs = file_system(spark, path)
    fs.create(marker, True).close()


def names_in(spark: SparkSession, folder: str) -> set[str]:
    """Names directly below ``folder``; none when it does not exist."""
    path, fs = file_system(spark, folder)
    names = {f.getPath().getName() for f in fs.listStatus(path)} if fs.exists(path) else set()
    return {n for n in names if not n.startswith(".")}


def data_files(spark: SparkSession, folder: str) -> set[str]:
    """Names of the data files directly below ``folder``; none when it does not exist."""
    return {n for n in names_in(spark, folder) if not n.startswith(("_", "."))}


def read_periods(spark: SparkSession, root: str, schema) -> DataFrame:
    """Read every stored period below ``root`` as one table with the given schema.

    Partition columns come from the ``key=value`` folders, typed by ``schema``;
    an absent or empty root gives an empty table. Where ``sources.compaction`` has
    rewritten a period, its compacted files are read in place of the others.
    """
    from portolan.sources.compaction import compacted_periods
    stored = _read_folders(spark, root, schema)
    for run, periods in compacted_periods(spark, root).items():
        inside = period_filter(periods)
        stored = stored.filter(~inside).unionByName(_read_folders(spark, run, schema).filter(inside))
    return stored


def period_filter(periods: list[dict[str, int]]) -> Column:
    """A predicate that selects exactly these periods (prunes stored partitions)."""
    return reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [F.col(k) == v for k, v in p.items()]) for p in periods], F.lit(False))


def _read_folders(spark: SparkSession, root: str, schema) -> DataFrame:
    path, fs = file_system(spark, root)
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as error:  # no data files yet, only a success marker
        if "UNABLE_TO_INFER_SCHEMA" in str(error) or "PATH_NOT_FOUND" in str(error):
            return spark.createDataFrame([], schema)
        raise


# Versions of a published table lie side by side. A marker without content, made once a version is complete, publishes it.
PUBLISHED = "_published"


def publish_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace a published table as a whole; readers see the old table until the new one is complete.

    ``target`` is a path, if it contains a ``/``, or a catalog name. Below a path
    every run writes a version of its own, and ``read_published`` reads the
    latest complete one, so a run that fails leaves the table as it was. A
    catalog name is a view that moves to the new table; an existing table of
    that name is overwritten in place. Any format a ``DataFrameWriter`` knows
    works. Earlier versions stay until their owner removes them.
    """
    spark = df.sparkSession
    writer = df.write.format(fmt).options(**(options or {}))
    if "/" in target:
        numbers = [int(n[1:]) for n in names_in(spark, target) if n[:1] == "v" and n[1:].isdigit()]
        version = f"v{max(numbers, default=0) + 1:06d}"
        writer.mode("error").save(f"{target.rstrip('/')}/{version}")
        create_marker(spark, f"{target.rstrip('/')}/{PUBLISHED}/{version}")
    elif spark.catalog.tableExists(target) and spark.catalog.getTable(target).tableType != "VIEW":
        writer.mode("overwrite").saveAsTable(target)
    else:
        table = f"{target}_{uuid.uuid4().hex[:12]}"
        writer.mode("error").saveAsTable(table)
        spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {table}")


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The published table at a path or catalog name, in its latest complete version."""
    if "/" not in target:
        return spark.table(target)
    versions = names_in(spark, f"{target.rstrip('/')}/{PUBLISHED}")
    if not versions:
        raise FileNotFoundError(f"nothing is published at {target}")
    return spark.read.format(fmt).load(f"{target.rstrip('/')}/{max(versions)}")
