"""Fewer, larger files for stored months, without a moment in which a month is missing, partial or doubled.

A run writes the new files of all crowded months into a folder of its own,
which readers of the table skip. A record then names, for each month, the files
that the new ones stand for. The record is one file that appears whole, and
``read_periods`` follows it as long as the month holds exactly these files. A run
that stops before has changed nothing, and a month that is stored anew later
has other files, so its record no longer counts.

The replaced files stay where they are, for readers that still use them. They
can be removed once a later consolidation has stored the month again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.sources.tables import data_files, file_system, names_in, period_filter, period_folder, read_periods, store, write_periods

COMPACTED = "_compacted"
FILES_PER_PERIOD = 4


def compacted_periods(spark: SparkSession, root: str) -> dict[str, list[dict[str, int]]]:
    """The periods to read from each compaction run's folder, by folder; later runs come first."""
    folder = f"{root.rstrip('/')}/{COMPACTED}"
    found: dict[str, list[dict[str, int]]] = {}
    taken = set()
    for name in sorted((n for n in names_in(spark, folder) if n.endswith(".json")), reverse=True):
        path, fs = file_system(spark, f"{folder}/{name}")
        stream = fs.open(path)
        record = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
        for entry in record:
            period = tuple(entry["period"].items())
            if period not in taken and data_files(spark, period_folder(root, *zip(*period))) == set(entry["files"]):
                taken.add(period)
                found.setdefault(f"{folder}/{name.removesuffix('.json')}", []).append(entry["period"])
    return found


def files_by_period(stored: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """How many data files with rows every period is read from."""
    return stored.select(*by, F.input_file_name().alias("file")).groupBy(*by).agg(F.countDistinct("file").cast("int").alias("files"))


def compact_periods(spark: SparkSession, root: str, schema, by: tuple[str, ...] = ("file_year", "file_month"),
                    most: int = FILES_PER_PERIOD) -> list[tuple]:
    """Rewrite the stored periods that are read from more than ``most`` files; returns these periods.

    Their rows are dealt evenly to ``most`` files each and are the same
    afterwards, repeated ones included. Other periods are not touched, so running again changes nothing.
    """
    stored = read_periods(spark, root, schema)
    crowded = sorted(tuple(r)[:-1] for r in files_by_period(stored, by).filter(F.col("files") > most).collect())
    if not crowded:
        return []
    periods = [dict(zip(by, p)) for p in crowded]
    files = {p: sorted(data_files(spark, period_folder(root, by, p))) for p in crowded}
    number = len([n for n in names_in(spark, f"{root.rstrip('/')}/{COMPACTED}") if n.endswith(".json")])
    run = f"{root.rstrip('/')}/{COMPACTED}/{number:06d}-{uuid.uuid4().hex[:12]}"
    rows = stored.filter(period_filter(periods))
    write_periods(rows, run, by, file_of=F.pmod(F.xxhash64(*[c for c in rows.columns if c not in by]), F.lit(most)))
    put_record(spark, run, [{"period": p, "files": files[k]} for p, k in zip(periods, crowded)])
    return crowded


def put_record(spark: SparkSession, run: str, entries: list[dict]) -> None:
    """Write what the run in folder ``run`` stands for; readers see the record as a whole or not at all."""
    record, fs = file_system(spark, f"{run}.json")
    draft, _ = file_system(spark, f"{run}.draft")
    out = fs.create(draft, False)
    out.write(json.dumps(entries).encode())
    out.close()
    fs.rename(draft, record)


def compact_table(spark: SparkSession, root: str, schema, value: str = "VALUE",
                  by: tuple[str, ...] = ("file_year", "file_month"), most: int = FILES_PER_PERIOD) -> DataFrame:
    """Compact the table below ``root``; per stored period its rows and total ``value``, read afterwards, and its files before and after."""
    before = store(files_by_period(read_periods(spark, root, schema), by).withColumnRenamed("files", "files_before"), "files-before")
    compact_periods(spark, root, schema, by, most)
    after = read_periods(spark, root, schema)
    totals = after.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("value"))
    return totals.join(before, list(by)).join(files_by_period(after, by).withColumnRenamed("files", "files_after"), list(by))
