"""Token ids of whole texts, with each space-delimited piece encoded once per task.

The split pattern of byte-level vocabularies starts a new match at every space
that precedes a non-space character, so a text can be cut there and each piece
encoded by itself with the same ids. Words repeat, so most pieces come from a
table of pieces seen before; the table is emptied when it reaches its bound.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

IRREGULAR = re.compile(r" \s")
CUT = re.compile(r" (?=\S)")
# About 100 MB in a Python worker.
MAX_PIECES = 400_000


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids through ``encode_many``, which maps pieces to such bytes."""

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]], max_pieces: int = MAX_PIECES):
        self.encode_many = encode_many
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        pieces = (CUT.split(text) if IRREGULAR.search(text) else text.split(" "))
        first, rest = pieces[0], pieces[1:]
        head = b"".join(self.encode_many([first])) if first else b""
        new = list(set(rest).difference(self.known))
        if new:
            if len(self.known) + len(new) > self.max_pieces:
                self.known = {}
                new = list(set(rest))
            self.known.update(zip(new, self.encode_many([" " + p for p in new])))
        return head + b"".join(map(self.known.__getitem__, rest))
