"""Best-two-fit packing of tokenized documents into fixed-length training sequences.

Each document is cut only if it is longer than a sequence. A sequence is filled
greedily with the longest piece that fits. Where a gap is left, the smallest
piece of the sequence gives way to two unpacked pieces that together fill the
room better. Packing needs no global view: groups of some ten thousand pieces
already fill their sequences, so each group is packed by one task.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from portolan.llm.bpe import parse_ranks
from portolan.llm.columns import stored
from portolan.llm.pieces import PieceEncoder

CAPACITY = 2048
GROUP_PIECES = 20_000
MAX_PIECES = 800_000
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = StructType([StructField("piece", IntegerType()), StructField("start", LongType()),
                     StructField("length", LongType()), StructField("ids_crc32", LongType())])


@lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    """Encodes a text to little-endian 32-bit ids; the end-of-text string counts as its control token."""
    import tiktoken
    table = parse_ranks(ranks)
    vocabulary = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=table,
                                   special_tokens={END_OF_TEXT: len(table)})
    plain = vocabulary.encode_ordinary

    def many(texts: list[str]):
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in map(plain, texts)]

    pieces = PieceEncoder(many, MAX_PIECES)

    def encode(text: str) -> bytes:
        if END_OF_TEXT in text:  # a control string is one token, so the text is not cut into pieces
            return np.array(vocabulary.encode(text, allowed_special="all"), "<u4").tobytes()
        return pieces.encode(text)

    return encode


def token_pieces(docs: DataFrame, ranks_path: str, end_id: int = 0, capacity: int = CAPACITY,
                 text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per piece of a document's ids, ``end_id`` included.

    A NULL text counts as empty and gives one piece that holds only ``end_id``.
    Documents longer than ``capacity`` are cut from their end, so that only the
    first piece can be shorter. Columns: ``keep``, then ``piece`` (from 0),
    ``start``, ``length`` and ``ids_crc32`` of the little-endian 32-bit ids.
    """
    with open(ranks_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = _encoder(shared.value)
        for batch in batches:
            rows, made = [], []
            for row, value in enumerate(batch.column(batch.schema.get_field_index(text))):
                ids = encode(value.as_py() or "") + end
                n = len(ids) // 4
                first = n % capacity or capacity
                bounds = [0, *range(first, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    made.append((piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            if rows:
                at = pa.array(rows, pa.int64())
                new = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(batch.schema.get_field_index(c)).take(at) for c in keep] + new,
                    names=[*keep, *PIECES.names])

    columns = docs.select(*keep, text) if text not in keep else docs.select(*keep)
    return columns.mapInArrow(run, StructType([docs.schema[c] for c in keep] + list(PIECES)))


def best_two_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of every piece; each length is between 1 and ``capacity``.

    The lengths still to be packed are the set bits of one integer, and the bits
    of another hold them mirrored, so that one shift and one AND find all pairs
    of lengths with a given sum.
    """
    waiting: dict[int, list[int]] = {}
    for i, length in enumerate(lengths):
        waiting.setdefault(length, []).append(i)
    there = sum(1 << n for n in waiting)
    mirrored = sum(1 << (capacity - n) for n in waiting)
    sequence, offset = [0] * len(lengths), [0] * len(lengths)

    def take(length: int) -> int:
        nonlocal there, mirrored
        item = waiting[length].pop()
        if not waiting[length]:
            there ^= 1 << length
            mirrored ^= 1 << (capacity - length)
        return item

    number = 0
    while there:
        chosen, gap = [], capacity
        while fits := there & ((1 << (gap + 1)) - 1):
            length = fits.bit_length() - 1
            chosen.append(take(length))
            gap -= length
        if gap and there:
            small = lengths[chosen[-1]]
            for total in range(gap + small, small, -1):
                pairs = there & (mirrored >> (capacity - total))
                if total % 2 == 0 and pairs >> (total // 2) & 1 and len(waiting[total // 2]) < 2:
                    pairs ^= 1 << (total // 2)
                if pairs:
                    longer = pairs.bit_length() - 1
                    back = chosen.pop()
                    chosen += [take(longer), take(total - longer)]
                    if not waiting.get(small):
                        there |= 1 << small
                        mirrored |= 1 << (capacity - small)
                    waiting[small].append(back)
                    break
        at = 0
        for item in chosen:
            sequence[item], offset[item] = number, at
            at += lengths[item]
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length",
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to every piece; pieces of a sequence lie without gaps from 0.

    Pieces are dealt evenly to groups by their place in the stored table, not
    by a key, so copies and a hot source spread over all groups. Each group
    leaves at most its last sequences partly empty.
    """
    table = stored(pieces, "pieces")
    groups = max(1, round(table.count() / group_pieces))
    dealt = table.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    schema = StructType([*table.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["_group"].iloc[0])
        sequence, offset = best_two_fit(rows[length].tolist(), capacity)
        return rows.drop(columns="_group").assign(
            sequence_id=(group << 32) + np.array(sequence, np.int64), offset=np.array(offset, np.int64))

    return dealt.groupBy("_group").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize all documents and pack their pieces into as few sequences as possible."""
    return pack(token_pieces(docs, ranks_path, capacity=capacity), capacity)
