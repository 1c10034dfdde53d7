"""Replace codes by labels: left equi-joins of the fact table to small lookups.

Each lookup is broadcast, so the fact table is streamed once through all the
joins without a shuffle. A fact row whose code finds no lookup row keeps one
row with NULL labels; a code listed twice in a lookup yields one row per
listing (``lookup_key_audit`` reports such codes before decoding).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_private = itertools.count()


def decode(facts: DataFrame, lookup: DataFrame, fact_key: Column, lookup_key: str,
           labels: dict[str, str], broadcast: bool = True, within: tuple[str, ...] = ()) -> DataFrame:
    """Left-join ``lookup`` on ``fact_key == lookup[lookup_key]`` and append its labels.

    Columns named in ``within`` have to be equal on both sides as well.

    ``labels`` maps lookup columns to output names. Lookup columns get private
    names before the join, so a label may share its name with a fact column in
    any letter case; the caller drops or replaces the code column afterwards.
    """
    key = f"_lookup_key_{next(_private)}"
    small = lookup.select(F.col(lookup_key).alias(key),
                          *[F.col(c).alias(f"{key}_in_{c}") for c in within],
                          *[F.col(src).alias(f"{key}_{dst}") for src, dst in labels.items()])
    if broadcast:
        small = F.broadcast(small)
    matched = fact_key == F.col(key)
    for c in within:
        matched &= F.col(c) == F.col(f"{key}_in_{c}")
    joined = facts.join(small, matched, "left")
    return joined.select(
        *[facts[c] for c in facts.columns],
        *[F.col(f"{key}_{dst}").alias(dst) for dst in labels.values()],
    )
