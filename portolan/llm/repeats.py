"""Removal of passages that occur elsewhere, found with an FM-index per shard.

A passage is a window of consecutive words. Every window is keyed by the
smallest hash among the shorter word sequences in it, so equal windows share a
key and meet in one shard, and neighbouring windows mostly share one too and
travel as one segment. Three passes over the texts keep the traffic small:

1. Count the keys. A fixed-size bitmap of the keys seen more than once lets the
   other passes drop nearly all text that occurs once. A false hit costs only
   traffic.
2. Send each distinct segment once to the shard of its key. The shard builds an
   FM-index (a wavelet matrix over the Burrows-Wheeler transform) and streams
   its segments through backward search; the matching statistics give the
   intervals in which every window occurs at least twice.
3. Carry the intervals back to all places where a segment stands.

A key that stands in very many places, such as a licence's, is replaced by a
hash of the whole window, which spreads its surroundings over all shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import STEP, lists, mix, set_aside, word_hashes, words

WINDOW = 35
ANCHOR = 20
BITMAP_BITS = 28
BUCKET = 32_768
HOT_SEGMENTS = 100_000
SEGMENTS_PER_SHARD = 30_000
CHUNK_WORDS = 1_000_000
UNSTEP = np.uint64(pow(int(STEP), -1, 2**64))


def _sequence_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive words."""
    n = len(hashes)
    up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, STEP)])
    down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, UNSTEP)])
    total = np.r_[np.uint64(0), np.cumsum(hashes * up[:n], dtype=np.uint64)]
    return (total[k:] - total[:-k]) * down[:n - k + 1]


def _chunks(bounds: np.ndarray):
    """Ranges of rows with about ``CHUNK_WORDS`` words each; a longer text is a chunk of its own."""
    at = 0
    while at < len(bounds) - 1:
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_WORDS, "right")) - 1)
        yield at, stop
        at = stop


class Segments:
    """Runs of windows with one key in a batch of texts: key, digest, row, first word and number of windows."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, window: int, anchor: int, hot=None):
        self.hashes = hashes
        n = len(hashes)
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        empty = np.zeros(0, np.int64)
        self.key, self.digest = empty.astype(np.uint64), empty.astype(np.uint64)
        self.row = self.start = self.windows = self.weight = empty
        self.rekeyed = empty.astype(bool)
        if n < window:
            return
        anchors = mix(_sequence_hashes(hashes, anchor))
        least, width, span = anchors, 1, window - anchor + 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = np.flatnonzero(row[:n - window + 1] == row[window - 1:])
        if not len(at):
            return
        key = least[at]
        often = hot(key) if hot is not None else np.zeros(len(key), bool)
        if often.any():
            key = np.where(often, mix(_sequence_hashes(hashes, window)[at] + np.uint64(1)), key)
        first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1)])
        self.windows = np.diff(np.r_[first, len(at)])
        self.start_at = at[first]
        self.key, self.rekeyed = key[first], often[first]
        self.row = row[self.start_at]
        self.start = self.start_at - bounds[self.row]
        length = self.windows + window - 1
        up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, STEP)])
        down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, UNSTEP)])
        total = np.r_[np.uint64(0), np.cumsum(mix(hashes) * up[:n], dtype=np.uint64)]
        self.digest = mix((total[self.start_at + length] - total[self.start_at]) * down[self.start_at] + length.astype(np.uint64))
        # A text that repeats itself within a segment counts twice.
        near = np.zeros(len(anchors), bool)
        for d in range(1, span):
            near[:-d] |= anchors[:-d] == anchors[d:]
        near = np.r_[0, np.cumsum(near)]
        inner = near[np.minimum(self.start_at + self.windows + span - 1, len(near) - 1)] > near[self.start_at]
        self.weight = 1 + (inner | (self.windows > span)).astype(np.int64)

    def worth_sending(self, repeated) -> np.ndarray:
        """Segments that may hold a repeated window: those with a repeated key, and the windows of hot keys.

        Windows of a hot key have keys of their own, which were not there when keys were counted.
        """
        return np.flatnonzero(self.rekeyed | repeated(self.key))

    def content(self, i: int, window: int) -> bytes:
        a = self.start_at[i]
        return (self.hashes[a:a + self.windows[i] + window - 1] >> np.uint64(32)).astype("<u4").tobytes()


class KeyBitmap:
    """Bits for key prefixes, kept in buckets; absent buckets are all zero."""

    def __init__(self, rows: list, column: str):
        self.bits = np.zeros(1 << (BITMAP_BITS - 3), np.uint8) if any(r[column] for r in rows) else None
        for r in rows:
            if r[column]:
                at = r["bucket"] * (BUCKET // 8)
                self.bits[at:at + BUCKET // 8] = np.frombuffer(r[column], np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.zeros(len(keys), bool)
        slot = keys >> np.uint64(64 - BITMAP_BITS)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


class FmIndex:
    """Counts of sequences of up to ``depth`` symbols in a text, by backward search."""

    def __init__(self, text: np.ndarray, depth: int):
        self.n = n = len(text)
        rank, k = text.astype(np.int64), 1
        while k < depth:  # sort by the first 1, 2, 4, ... symbols; ties keep the order of the text
            key = rank * (n + 2) + np.r_[rank[k:] + 1, np.zeros(min(k, n), np.int64)][:n]
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
            k *= 2
        last = text[np.argsort(rank, kind="stable") - 1]
        symbols = int(text.max()) + 1
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))][:symbols]
        self.levels = []
        for level in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bit = (last >> level) & 1
            packed = np.packbits(np.r_[bit, np.zeros(64 + -n % 64, bit.dtype)].astype(np.uint8), bitorder="little").view("<u8")
            ones = np.r_[0, np.cumsum(np.bitwise_count(packed))].astype(np.int32)
            zeros = n - int(bit.sum())
            self.levels.append((level, packed, ones, zeros))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        self.base = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for level, packed, ones, zeros in self.levels:
            word = i >> 6
            below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
            rank = ones[word] + np.bitwise_count(packed[word] & below)
            i = np.where((symbol >> level) & 1 == 1, zeros + rank, i - rank)
        return i

    def extend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Move interval ends from sequences s to symbol + s."""
        return self.smaller[symbol] + self._descend(symbol, i) - self.base[symbol]


def repeated_intervals(texts: list[np.ndarray], ask: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """(text, from, to) where all windows of a text in ``ask`` occur at least twice in ``texts``."""
    depth = 1 << int(2 * window - 1).bit_length() - (1 if (2 * window - 1) & (2 * window - 2) == 0 else 0)
    flat = np.concatenate([np.r_[t, np.uint32(0)] for t in texts])
    ends = np.cumsum([len(t) + 1 for t in texts])
    _, symbols = np.unique(flat, return_inverse=True)
    symbols = symbols.astype(np.int64) + 1
    symbols[ends - 1] = 0
    index = FmIndex(symbols, depth)
    which = np.flatnonzero(ask)
    begin = ends[which] - 1 - np.array([len(texts[i]) for i in which], np.int64)
    right = ends[which] - 2
    read, low, high = right.copy(), np.zeros(len(which), np.int64), np.full(len(which), index.n)
    out: list[tuple[int, int, int]] = []
    while len(which):
        symbol = symbols[read]
        new_low, new_high = index.extend(symbol, low), index.extend(symbol, high)
        more = new_high - new_low >= 2
        read = read - more
        low, high = np.where(more, new_low, low), np.where(more, new_high, high)
        stopped = ~more | (read < begin) | (right - read == depth)
        if stopped.any():
            length = right - read
            for j in np.flatnonzero(stopped & (length >= window)):
                out.append((int(which[j]), int(read[j] + 1 - begin[j]), int(right[j] + 1 - begin[j])))
            # Windows that reach beyond the stop end at most window - 1 words after it.
            right = np.where(stopped, np.minimum(right - 1, read + window - 1), right)
            read = np.where(stopped, right, read)
            low, high = np.where(stopped, 0, low), np.where(stopped, index.n, high)
            live = right - begin + 1 >= window
            which, begin, right, read, low, high = (x[live] for x in (which, begin, right, read, low, high))
    return out


def _map_segments(texts: DataFrame, make, schema: str, window: int, anchor: int, hot=None) -> DataFrame:
    """Run ``make(segments, batch, first_row)`` on chunks of ``texts``, which has the column ``_hashes``."""
    def run(batches):
        for batch in batches:
            hashes, bounds = lists(batch.column(batch.schema.get_field_index("_hashes")))
            for a, b in _chunks(bounds):
                with np.errstate(over="ignore"):
                    found = Segments(hashes[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], window, anchor,
                                     hot.value[1] if hot else None)
                    if len(found.key):
                        yield make(found, batch, a)

    return texts.mapInArrow(run, schema)


def repeated_ranges(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Word ranges of repeated windows: ``doc_id``, ``_text`` (a hash of the text) and ``ranges`` of from and to."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("_text"), word_hashes(F.col("text")).alias("_hashes"))

    def count(found: Segments, batch, first) -> pa.RecordBatch:
        keys, place = np.unique(found.key, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), *(pa.array(np.bincount(place, x).astype(np.int64)) for x in (found.weight, found.windows))],
            names=["key", "n", "windows"])

    counts = (_map_segments(texts.select("_hashes"), count, "key long, n long, windows long", window, anchor)
              .groupBy("key").agg(F.sum("n").alias("n"), F.sum("windows").alias("windows")).where("n > 1"))
    slot = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    place = (slot % BUCKET).cast("long")
    rows = counts.groupBy((slot / BUCKET).cast("int").alias("bucket")).agg(
        F.bitmap_construct_agg(place).alias("repeated"),
        F.sum(F.when(F.col("n") > HOT_SEGMENTS, F.col("windows")).otherwise(F.col("n"))).alias("sent"),
        F.bitmap_construct_agg(F.when(F.col("n") > HOT_SEGMENTS, place)).alias("hot"),
        F.max("n").alias("most")).collect()  # at most 2^BITMAP_BITS bits each
    rows = [r.asDict() | ({} if r["most"] > HOT_SEGMENTS else {"hot": None}) for r in rows]
    shards = max(1, sum(r["sent"] for r in rows) // SEGMENTS_PER_SHARD)
    maps = spark.sparkContext.broadcast((KeyBitmap(rows, "repeated"), KeyBitmap(rows, "hot")))

    def send(found: Segments, batch, first) -> pa.RecordBatch:
        at = found.worth_sending(maps.value[0])
        _, once, n = np.unique(found.digest[at], return_index=True, return_counts=True)
        at = at[once]
        return pa.RecordBatch.from_arrays(
            [pa.array(found.key[at].view(np.int64)), pa.array(found.digest[at].view(np.int64)),
             pa.array([found.content(i, window) for i in at], pa.binary()), pa.array(n.astype(np.int64))],
            names=["key", "digest", "content", "n"])

    distinct = (_map_segments(texts.select("_hashes"), send, "key long, digest long, content binary, n long", window, anchor, maps)
                .groupBy("key", "digest", "content").agg(F.sum("n").alias("n")))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        contents = [np.frombuffer(c, "<u4") for c in rows["content"]]
        once = rows["n"].to_numpy() == 1
        found = [(i, 0, len(contents[i])) for i in np.flatnonzero(~once)]
        if once.any():
            found += repeated_intervals(contents, once, window)
        i, a, b = np.array(found, np.int64).reshape(-1, 3).T
        return pd.DataFrame({"key": rows["key"].to_numpy()[i], "digest": rows["digest"].to_numpy()[i],
                             "a": a.astype(np.int32), "b": b.astype(np.int32)})

    verdicts = (distinct.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
                .applyInPandas(search, "key long, digest long, a int, b int"))

    def locate(found: Segments, batch, first) -> pa.RecordBatch:
        at = found.worth_sending(maps.value[0])
        row = pa.array(found.row[at] + first)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), batch.column(1).take(row), pa.array(found.key[at].view(np.int64)),
             pa.array(found.digest[at].view(np.int64)), pa.array(found.start[at].astype(np.int32))],
            names=["doc_id", "_text", "key", "digest", "start"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    places = _map_segments(texts, locate, f"doc_id {id_type}, _text long, key long, digest long, start int", window, anchor, maps)
    return places.join(verdicts, ["key", "digest"]).groupBy("doc_id", "_text").agg(
        F.array_sort(F.collect_set(F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b")))).alias("ranges"))


def _kept_ranges(ranges: Column, n: Column) -> Column:
    """What sorted, possibly overlapping ranges leave of 0..n, as from and length."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<a:int,n:int>>").alias("kept"))

    def add(kept: Column, a: Column, b: Column) -> Column:
        return F.when(b > a, F.concat(kept, F.array(F.struct(a.alias("a"), (b - a).alias("n"))))).otherwise(kept)

    return F.aggregate(ranges, none, lambda s, r: F.struct(
        F.greatest(s["at"], r["b"]).alias("at"), add(s["kept"], s["at"], r["a"]).alias("kept")),
        lambda s: add(s["kept"], s["at"], n))


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Append ``n_words``, ``n_removed`` and ``kept_text`` to every row of ``docs``.

    A word is removed when it lies in a window of ``window`` words whose word
    sequence also starts anywhere else, in the same text or another; windows are
    judged on the input. ``kept_text`` is the rest, joined by single spaces.
    NULL and empty texts have no words and keep an empty text. Rows that repeat
    an id or a whole row are judged like any other, so copies of a text all lose
    their windows. Columns of ``docs`` with one of the three names are replaced.
    """
    made = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*made)
    rows = set_aside(docs, "_id", "_hash", "ranges", "_words", "_kept")
    ranges = repeated_ranges(docs, window, anchor).select(F.col("doc_id").alias("_id"), F.col("_text").alias("_hash"), "ranges")
    joined = rows.join(ranges, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    split = joined.withColumn("_words", words(F.col("text")))
    n = F.size("_words")
    kept = F.when(F.col("ranges").isNull(), F.col("_words")).otherwise(F.flatten(F.transform(
        _kept_ranges(F.col("ranges"), n), lambda r: F.slice(F.col("_words"), r["a"] + 1, r["n"]))))
    cut = split.withColumn("_kept", kept)
    return cut.select(*[rows[c] for c in rows.columns], n.cast("long"), (n - F.size("_kept")).cast("long"),
                      F.array_join("_kept", " ")).toDF(*docs.columns, *made)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
