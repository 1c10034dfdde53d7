"""Byte-level BPE encoding and decoding in two tiers.

Tier one: a minimal perfect hash over the vocabulary resolves a pre-token that
is itself a vocabulary entry with one probe. Tier two: any other pre-token is
merged from single bytes, lowest rank first and leftmost on ties, with a heap
of candidate pairs over a linked list of parts, so a pre-token of n bytes takes
O(n log n) time however long it is.
"""

from __future__ import annotations

import base64
import heapq
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.columns import map_columns
from portolan.llm.pieces import PieceEncoder

# White space as Unicode's White_Space property has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
KEYS_PER_BUCKET = 3


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class PerfectHash:
    """Maps each of n fixed keys to its own slot in 0..n-1; other keys are recognised as absent.

    Keys fall into small buckets. Buckets are placed from the largest down, each
    with the first displacement that puts all its keys into free slots.
    """

    def __init__(self, items: dict[bytes, int]):
        self.n = max(1, len(items))
        self.n_buckets = -(-self.n // KEYS_PER_BUCKET)
        self.shift = [0] * self.n_buckets
        self.slots: list[tuple[bytes, int] | None] = [None] * self.n
        buckets: dict[int, list[bytes]] = {}
        for key in items:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % self.n_buckets, []).append(key)
        free = self.n - 1
        for b, keys in sorted(buckets.items(), key=lambda x: -len(x[1])):
            hashes = [self._pair(k) for k in keys]
            if len(keys) == 1:  # any free slot will do
                while self.slots[free] is not None:
                    free -= 1
                shift = (free - hashes[0][0]) % self.n
                places = [free]
            else:
                shift = self.n
                while True:
                    a, c = divmod(shift, self.n)
                    places = [(x + a * y + c) % self.n for x, y in hashes]
                    if len(set(places)) == len(places) and all(self.slots[p] is None for p in places):
                        break
                    shift += 1
            self.shift[b] = shift
            for place, key in zip(places, keys):
                self.slots[place] = (key, items[key])

    def _pair(self, key: bytes) -> tuple[int, int]:
        h = xxhash.xxh3_64_intdigest(key)
        return (h >> 8) % self.n, (h >> 33) % self.n

    def get(self, key: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(key)
        a, c = divmod(self.shift[h % self.n_buckets], self.n)
        found = self.slots[((h >> 8) % self.n + a * ((h >> 33) % self.n) + c) % self.n]
        return found[1] if found and found[0] == key else None


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a pre-token, merged pair by pair from its bytes."""
    n = len(token)
    end = list(range(1, n + 1))  # part i covers token[i:end[i]]; 0 marks a part merged into its left neighbour
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(token[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(token[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if i and (rank := ranks.get(token[before[i]:stop])) is not None:
            heapq.heappush(heap, (rank, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[token[i:end[i]]])
        i = end[i]
    return ids


class ByteBpe:
    """A vocabulary ready to encode and decode texts."""

    def __init__(self, whole: PerfectHash):
        self.whole = whole
        self.ranks = ranks = dict(slot for slot in whole.slots if slot)
        self.split = regex.compile(PATTERN)
        self.pieces = PieceEncoder(self._encode_many)
        self.tokens = {i: t for t, i in ranks.items()}

    def _encode_many(self, pieces: list[str]):
        for piece in pieces:
            ids: list[int] = []
            for token in self.split.findall(piece):
                raw = token.encode()
                known = self.whole.get(raw)
                if known is None:
                    ids += merge_bytes(raw, self.ranks)
                else:
                    ids.append(known)
            yield struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        return self.pieces.encode(text or "")

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> PerfectHash:
    """The hashed vocabulary of a rank file, built once per session; its size is fixed, a few megabytes."""
    with open(path, "rb") as f:
        return PerfectHash(parse_ranks(f.read()))


@lru_cache(maxsize=2)
def vocabulary(whole: PerfectHash) -> ByteBpe:
    """The encoder for a vocabulary, kept for the life of a Python worker."""
    return ByteBpe(whole)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
           keep: list[str] | None = None) -> DataFrame:
    """Append ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    NULL and empty texts get no ids. Special tokens are ordinary text. ``keep``
    names the input columns to return (default all); a column already called
    ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))
    kept = [c for c in (docs.columns if keep is None else keep) if c != ids]

    def make(batch: pa.RecordBatch) -> dict:
        bpe = vocabulary(shared.value)
        column = batch.column(batch.schema.get_field_index(text))
        return {ids: pa.array((bpe.encode(t.as_py()) for t in column), pa.binary())}

    return map_columns(docs, make, f"`{ids}` binary", kept)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", text: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """Append ``text``: the bytes that ``ids`` stand for. NULL ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))
    kept = [c for c in (encoded.columns if keep is None else keep) if c != text]

    def make(batch: pa.RecordBatch) -> dict:
        bpe = vocabulary(shared.value)
        column = batch.column(batch.schema.get_field_index(ids))
        return {text: pa.array((bpe.decode(i.as_py() or b"") for i in column), pa.binary())}

    return map_columns(encoded, make, f"`{text}` binary", kept)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids again and return the digests of both per document."""
    ids = encode(docs.select("doc_id", "text"), ranks_path, keep=["doc_id"])
    both = decode(ids, ranks_path)
    return both.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
