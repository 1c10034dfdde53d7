"""Column expressions and row helpers shared by the corpus operators.

A word is a maximal run of characters other than space and the five ASCII
control characters from tab to carriage return. Text is never changed or cut
before it is split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.sources.tables import fresh_dir

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
# Odd multipliers for 64-bit mixing.
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word of ``text``, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(key: Column, folds: int, fold: int) -> Column:
    """True for the rows of one fold, dealt by the CRC-32 of the key's text (NULL counts as '')."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == fold


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with new, unused names for the columns that bear one of ``names``, in any case.

    An operator can then add columns under these names. Positions stay, so
    ``toDF`` gives the table its own names back.
    """
    unused = "_" * max(map(len, docs.columns))
    return docs.toDF(*[unused + c if c.lower() in names else c for c in docs.columns])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps read files that every executor reaches, so a lost executor
    costs no recomputation, and expensive steps run once however often the
    result is used.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_columns(df: DataFrame, make: Callable[[pa.RecordBatch], dict], fields: str,
                keep: list[str] | None = None) -> DataFrame:
    """Run ``make`` on Arrow batches of ``df`` and append the columns it returns to those in ``keep``."""
    from pyspark.sql.types import StructType
    kept = df.columns if keep is None else keep
    new = StructType.fromDDL(fields)
    schema = StructType([df.schema[c] for c in kept] + list(new))
    names = [f.name for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = make(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(batch.schema.get_field_index(c)) for c in kept] + [pa.array(made[n]) if not isinstance(made[n], pa.Array) else made[n] for n in names],
                    names=kept + names)

    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that their order is as good as random."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * MIX_A
        x = (x ^ (x >> np.uint64(27))) * MIX_B
        return x ^ (x >> np.uint64(31))


def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column as one unsigned array, and the bounds of its rows."""
    bounds = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]]
    return values.view(np.uint64), bounds - bounds[0]


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """At most ``rows`` rows, the first by a hash of ``key``: the same on every run.

    Every task would offer its own first ``rows`` rows. On a large table, therefore,
    only the start of the hash range takes part, as soon as it holds enough rows.
    """
    place = F.xxhash64(key.cast("string"), F.lit(7))
    share = 2 * rows / max(1, df.count())
    while share < 1:
        start = df.where(place < int((2 * share - 1) * 2**63))
        if start.count() >= rows:
            df = start
            break
        share *= 4  # many rows with one key can leave a part of the range thin
    return df.orderBy(place).limit(rows)


def broadcast_value(spark: SparkSession, value):
    """Send a bounded driver-side model to every executor once."""
    return spark.sparkContext.broadcast(value)
