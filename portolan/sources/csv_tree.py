"""Landing folders of real CSV files as the two tables the consolidation reads.

A folder listing gives the landing log, and every selected file becomes
numbered text lines, blank ones included. From there on a folder is treated like
stored lines: each line is read under its own file's header. Files are read
in pieces, one file per task at a time, so a file may be larger than memory.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.schema import FIRST_YEAR, LAST_YEAR
from portolan.sources.catalog import path_period, selection_reason

PIECE_BYTES = 4 << 20


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, recursively: file (URI), path relative to ``root``, size, modification time.

    Only file metadata is read; the binary content column is pruned.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.col("path").alias("file"), F.col("length").alias("n_bytes"),
                     F.col("modificationTime").alias("landed_at")))
    location = spark._jvm.org.apache.hadoop.fs.Path(root)
    qualified = location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toString()
    prefix = qualified.rstrip("/") + "/"
    return files.withColumn("path", F.substring(F.col("file"), len(prefix) + 1, 1 << 20))


def monthly_csv_files(files: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The files that pass the name, year and month tests."""
    parts = path_period(F.col("path"))
    reason = selection_reason(parts["basename"], parts["file_year"], parts["file_month"], first_year, last_year)
    return files.filter(reason == "selected")


def landing_log(files: DataFrame) -> DataFrame:
    """One landed version per file; ``generation`` is a hash of the path, as a folder holds one version of each."""
    return files.select(F.xxhash64("path").alias("generation"), "path", F.lit(None).cast("string").alias("archive"),
                        F.lit(None).cast("string").alias("member"), "n_bytes", "landed_at")


def file_lines(files: DataFrame) -> DataFrame:
    """The text lines of every file: ``generation``, ``line_no`` from 1 and ``line``.

    Lines end at a newline; one at the end of a file starts no further line.
    An empty line is a line. Bytes that are not UTF-8 become U+FFFD.
    """
    def read(batches):
        from pyarrow import fs as pafs

        def pieces(uri):
            """Lists of whole lines, the last one without its newline."""
            filesystem, location = ((pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")) if uri.startswith("file:")
                                    else pafs.FileSystem.from_uri(uri))
            with filesystem.open_input_stream(location) as stream:
                rest = b""
                while piece := stream.read(PIECE_BYTES):
                    *lines, rest = (rest + piece).split(b"\n")
                    yield lines
                yield [rest] if rest else []

        for batch in batches:
            for generation, uri in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                at = 1
                for lines in pieces(uri):
                    n = len(lines)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([generation] * n, pa.int64()), pa.array(range(at, at + n), pa.int32()),
                         pa.array([line.decode("utf-8", errors="replace") for line in lines], pa.string())],
                        names=["generation", "line_no", "line"])
                    at += n

    # One file per task where there are few: reading is all the work, and a listing packs many into one task.
    count = files.count()
    spread = files.select(F.xxhash64("path").alias("generation"), "file").repartition(max(1, min(count, 10_000)), "file")
    return spread.mapInArrow(read, "generation long, line_no int, line string")
