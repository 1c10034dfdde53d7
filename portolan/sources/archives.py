"""Release archives: nested ZIP files unpacked on the executors and landed flat under year folders.

A ZIP cannot be split, so each archive is opened by one task with Python's
``zipfile`` inside ``mapInPandas``; archives are spread over tasks by the scan
of the archive table. Expansion yields one small row per member (metadata
only); which member wins a landing path is settled on that metadata, and a
second expansion extracts the winning members only, so payloads are never
shuffled. Nested archives are opened up to a depth limit; an archive or nested
archive that does not open yields a ``corrupt`` row instead of being skipped.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from portolan.functions.text import digits_to_int
from portolan.operators.joins import checked_broadcast

MAX_DEPTH = 3
CHAIN_SEPARATOR = "!"

ENTRY_SCHEMA = StructType([
    StructField("archive_name", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", StringType()),     # 'member' or 'corrupt'
    StructField("member", StringType()),     # chain of member names joined by '!'; NULL for an outer archive
    StructField("depth", IntegerType()),
    StructField("basename", StringType()),
    StructField("kind", StringType()),
    StructField("n_bytes", LongType()),
    StructField("error", StringType()),
    StructField("content", BinaryType()),
])



def _expander(max_depth: int, wanted_column: str | None, verify: bool = False):
    """The per-partition function of the expansion.

    Everything it calls is defined inside it, so the closure travels to the
    executors whole and needs nothing but the standard library and pandas.
    """
    columns = list(ENTRY_SCHEMA.names)
    separator = CHAIN_SEPARATOR

    def kind_of(name):
        return "csv" if name.endswith(".csv") else "zip" if name.endswith(".zip") else "other"

    def damage(archive, info):
        try:
            with archive.open(info) as stream:
                while stream.read(1 << 20):
                    pass
        except Exception as error:  # wrong checksum, broken compression or an encrypted member
            return f"{type(error).__name__}: {error}"

    def walk(data, chain, depth, wanted, emit):
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            for info in archive.infolist():
                name = info.filename
                member = separator.join(chain + [name])
                kind = kind_of(name)
                basename = name.rsplit("/", 1)[-1]
                content = error = None
                if verify and kind == "csv" and not info.is_dir():
                    error = damage(archive, info)
                if wanted is not None and member in wanted and not info.is_dir():
                    content = archive.read(info)
                emit("member", member, depth, basename, kind, info.file_size, error, content)
                if kind == "zip" and depth < max_depth and not info.is_dir():
                    try:
                        walk(archive.read(info), chain + [name], depth + 1, wanted, emit)
                    except Exception as error:  # a nested archive that does not open is reported
                        emit("corrupt", member, depth, basename, kind, info.file_size,
                             f"{type(error).__name__}: {error}", None)

    def expand(batches):
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                wanted = None
                if wanted_column is not None:
                    listed = getattr(row, wanted_column)
                    wanted = set(listed) if listed is not None else set()

                def emit(status, member, depth, basename, kind, n_bytes, error, content,
                         _name=row.archive_name, _at=row.fetched_at):
                    out.append((_name, _at, status, member, depth, basename, kind, n_bytes, error, content))

                data = row.content
                try:
                    walk(data, [], 1, wanted, emit)
                except Exception as error:  # the downloaded archive itself does not open
                    emit("corrupt", None, 0, None, "zip", len(data) if data is not None else None,
                         f"{type(error).__name__}: {error}", None)
            yield pd.DataFrame(out, columns=columns)
    return expand


def expand_archives(release_archives: DataFrame, max_depth: int = MAX_DEPTH, verify: bool = False) -> DataFrame:
    """One row per member entry of every archive, nested archives opened up to ``max_depth``.

    Columns of ``ENTRY_SCHEMA`` without content; ``status`` is ``'corrupt'``
    for an archive (outer: ``member`` NULL) that cannot be read as a ZIP. With
    ``verify`` every CSV member is read, and ``error`` says why a damaged one cannot be.
    """
    source = release_archives.select("archive_name", "fetched_at", "content")
    return source.mapInPandas(_expander(max_depth, None, verify), ENTRY_SCHEMA).drop("content")


def opened_downloads(archive_downloads: DataFrame) -> DataFrame:
    """Every download with its size and ``error``: why it does not open as a ZIP, or NULL if it does."""
    def attempt(batches):
        for batch in batches:
            errors = []
            for data in batch["content"]:
                try:
                    with zipfile.ZipFile(io.BytesIO(data)):
                        errors.append(None)
                except Exception as error:  # broken off, empty or no ZIP at all
                    errors.append(f"{type(error).__name__}: {error}")
            yield batch.drop(columns="content").assign(
                n_bytes=[None if data is None else len(data) for data in batch["content"]], error=errors)

    return archive_downloads.select("download_id", "archive_name", "fetched_at", "content").mapInPandas(
        attempt, "download_id long, archive_name string, fetched_at timestamp, n_bytes long, error string")


def archive_member_inventory(release_archives: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Every member of every archive that opens: name chain, depth, basename, kind and size."""
    entries = expand_archives(release_archives, max_depth)
    return entries.filter(F.col("status") == "member").select(
        "archive_name", "member", "depth", "basename", "kind", "n_bytes")


def corrupt_archive_report(release_archives: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Archives, outer or nested, that cannot be opened, with their size and download time."""
    entries = expand_archives(release_archives, max_depth)
    return entries.filter(F.col("status") == "corrupt").select("archive_name", "member", "n_bytes", "fetched_at")


def landing_year(archive_name: F.Column) -> F.Column:
    """The year folder of an archive: the integer of the first four digits of its name."""
    return digits_to_int(F.regexp_extract(archive_name, r"([0-9]{4})", 1), "int")


def landing_candidates(entries: DataFrame) -> DataFrame:
    """CSV members (folders discarded) with the path they land on: ``raw/csv/<year>/<basename>``.

    A member known to be damaged lands nothing, so it is no candidate.
    """
    csv = entries.filter((F.col("status") == "member") & (F.col("kind") == "csv") & F.col("error").isNull()
                         & ~F.col("member").endswith("/"))
    return csv.select(
        F.concat(F.lit("raw/csv/"), landing_year(F.col("archive_name")).cast("string"), F.lit("/"),
                 F.col("basename")).alias("path"),
        "archive_name", "member", "n_bytes")


def archive_member_collisions(release_archives: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Landing paths that two or more members would write, the winning member and the losers."""
    candidates = landing_candidates(expand_archives(release_archives, max_depth))
    grouped = candidates.groupBy("path").agg(
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.max(F.struct("archive_name", "member")).alias("_winner"),
        F.collect_list(F.struct("archive_name", "member")).alias("_all"))
    collided = grouped.filter(F.col("candidates") > 1)
    losers = F.array_sort(F.transform(
        F.filter("_all", lambda m: (m["archive_name"] != F.col("_winner.archive_name"))
                 | (m["member"] != F.col("_winner.member"))),
        lambda m: F.concat(m["archive_name"], F.lit(CHAIN_SEPARATOR), m["member"])))
    return collided.select("path", "candidates", F.col("_winner.archive_name").alias("winner_archive"),
                           F.col("_winner.member").alias("winner_member"), losers.alias("losers"))


def winning_members(entries: DataFrame) -> DataFrame:
    """For every landing path, the member with the greatest (archive_name, member); metadata only."""
    candidates = landing_candidates(entries)
    won = candidates.groupBy("path").agg(F.max(F.struct("archive_name", "member", "n_bytes")).alias("w"))
    return won.select("path", "w.archive_name", "w.member", "w.n_bytes")


def extract_members(release_archives: DataFrame, winners: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Extract the members listed in ``winners`` (path, archive_name, member, n_bytes) as UTF-8 text.

    Bytes that are not UTF-8 become U+FFFD.

    Only archives holding a listed member are expanded again, and only listed
    members are read; the member list per archive is broadcast when small.
    """
    source = release_archives.select("archive_name", "fetched_at", "content")
    per_archive = winners.groupBy("archive_name").agg(F.collect_list("member").alias("wanted_members"))
    holding = source.join(checked_broadcast(per_archive, bound=release_archives), "archive_name")
    extracted = holding.mapInPandas(_expander(max_depth, "wanted_members"), ENTRY_SCHEMA).filter(
        F.col("content").isNotNull()).select("archive_name", "member", "content")
    landed = winners.join(extracted, ["archive_name", "member"])
    return landed.select("path", "archive_name", "member", "n_bytes",
                         F.make_valid_utf8(F.col("content").cast("string")).alias("content"))


def damaged_members(entries: DataFrame) -> DataFrame:
    """CSV members of verified ``entries`` that cannot be read, with the reason."""
    return entries.filter((F.col("status") == "member") & F.col("error").isNotNull()).select(
        "archive_name", "member", "n_bytes", "error")


def land_release_archives(release_archives: DataFrame, max_depth: int = MAX_DEPTH,
                          entries: DataFrame | None = None) -> DataFrame:
    """One row per landed path: the winning member's archive, name chain, size and UTF-8 text.

    The winners are chosen on metadata; the archives holding winners are then
    expanded again, extracting only those members. ``entries`` are verified
    entries of the archives, where the caller has them already.
    """
    winners = winning_members(entries or expand_archives(release_archives, max_depth, verify=True))
    return extract_members(release_archives, winners, max_depth)


def _writer(root: str):
    def write(batches):
        import posixpath
        import uuid

        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            written = []
            for row in batch.itertuples(index=False):
                parts = row.path.split("/")
                if any(p in ("", ".", "..") for p in parts):
                    raise ValueError(f"refusing to land outside the landing folder: {row.path!r}")
                target = posixpath.join(base, *parts)
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                staging = f"{target}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(staging) as out:
                    out.write(row.content.encode("utf-8"))
                filesystem.move(staging, target)
                written.append((row.path, len(row.content.encode("utf-8"))))
            yield pd.DataFrame(written, columns=["path", "bytes_written"])
    return write


def write_landed_members(landed: DataFrame, root: str) -> DataFrame:
    """Write every landed member as the file ``<root>/<path>`` from the executors.

    Paths are ``raw/csv/<year>/<basename>``, so a member named ``../x.csv``
    lands as ``raw/csv/<year>/x.csv`` and nothing is written outside ``root``.
    Each file is written under a temporary name and then moved into place, so
    a retried task leaves one complete file. Returns (path, bytes_written).
    """
    schema = StructType([StructField("path", StringType()), StructField("bytes_written", LongType())])
    return landed.select("path", "content").mapInPandas(_writer(root), schema)
