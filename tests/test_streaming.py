"""Streams fed in several files: results equal the batch jobs over the same versions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fixtures import landed_and_lines
from portolan.plans.consolidate import key_rows
from portolan.sources.freight_lines import conformed_freight_rows
from portolan.streaming.jobs import (
    stream_landed_files_run,
    stream_late_file_alerts_run,
    stream_monthly_totals_run,
)
from portolan.streaming.landing import read_stream


def feed(spark, landed, parts: int = 3):
    """A stream over the landing log split by landing time into ``parts`` files, one file per micro-batch."""
    rows = sorted(landed.collect(), key=lambda r: r.landed_at)
    stream_dir = tempfile.mkdtemp(prefix="portolan-stream-")
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        staging = tempfile.mkdtemp(prefix="portolan-part-")
        spark.createDataFrame(chunk, landed.schema).coalesce(1).write.mode("overwrite").parquet(staging + "/p")
        for j, name in enumerate(sorted(n for n in os.listdir(staging + "/p") if n.endswith(".parquet"))):
            os.link(os.path.join(staging, "p", name), os.path.join(stream_dir, f"{i:03d}-{j}.parquet"))
    return read_stream(spark, stream_dir, landed, "*.parquet", max_files_per_trigger=1)


def test_monthly_totals_retract_superseded_versions(spark):
    landed, lines = landed_and_lines(spark)
    got = stream_monthly_totals_run(spark, feed(spark, landed), lines, tempfile.mkdtemp(prefix="portolan-work-"))
    want = conformed_freight_rows(landed, lines).groupBy("file_year", "file_month", "COUNTRY").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("VALUE"), F.lit(0)).cast("bigint").alias("value"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_live_canonical_table_equals_one_consolidation(spark):
    landed, lines = landed_and_lines(spark)
    work = tempfile.mkdtemp(prefix="portolan-work-")
    got = stream_landed_files_run(spark, feed(spark, landed), lines, os.path.join(work, "canonical"),
                                  os.path.join(work, "state"))
    want = key_rows(conformed_freight_rows(landed, lines))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_late_alerts_mark_revisions(spark):
    landed, _ = landed_and_lines(spark)
    got = {r.generation: r for r in stream_late_file_alerts_run(
        spark, feed(spark, landed), tempfile.mkdtemp(prefix="portolan-work-")).collect()}
    # Only the revision of January's second family lands more than 90 days after its month closed
    # (1 February to 1 June 2020); the other monthly versions land within 40 days.
    assert set(got) == {110}
    assert got[110].revision and got[110].delay_days == 121


def test_restarted_stream_counts_every_version_once(spark):
    landed, lines = landed_and_lines(spark)
    rows = sorted(landed.collect(), key=lambda r: r.landed_at)
    stream_dir = tempfile.mkdtemp(prefix="portolan-stream-")
    work = tempfile.mkdtemp(prefix="portolan-work-")

    def add_file(i, chunk):
        staging = tempfile.mkdtemp(prefix="portolan-part-")
        spark.createDataFrame(chunk, landed.schema).coalesce(1).write.parquet(staging + "/p")
        name = [n for n in os.listdir(staging + "/p") if n.endswith(".parquet")][0]
        os.link(os.path.join(staging, "p", name), os.path.join(stream_dir, f"{i:03d}.parquet"))

    def run():
        stream = read_stream(spark, stream_dir, landed, "*.parquet", max_files_per_trigger=1)
        return sorted(map(tuple, stream_monthly_totals_run(spark, stream, lines, work).collect()), key=str)

    def batch(upto):
        sub = spark.createDataFrame(rows[:upto], landed.schema)
        totals = conformed_freight_rows(sub, lines).groupBy("file_year", "file_month", "COUNTRY").agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("VALUE"), F.lit(0)).cast("bigint").alias("value"))
        return sorted(map(tuple, totals.collect()), key=str)

    half = len(rows) // 2
    add_file(0, rows[:half])
    assert run() == batch(half)
    add_file(1, rows[half:])
    assert run() == batch(len(rows))          # the restart picks up only the new file
    assert run() == batch(len(rows))          # nothing new: nothing processed twice
