"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Fingerprints within the radius are found exactly. The 64 bits are cut into
``radius + 2`` blocks; two fingerprints within the radius agree on at least two
blocks, so only fingerprints that share a pair of blocks are compared. Compared
cells hold a bounded number of fingerprints; a pair of blocks shared by more is
dealt over several cells that together compare every two of its members.

Inside a cell the comparison is bit-sliced: one machine word holds the same bit
of 64 fingerprints, so one operation advances 64 distances. Distances are kept in
carry-save counters, and a word is abandoned once all its 64 distances exceed
the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.common import checkpointed
from tickloom.llm.components import components

CELL = 2048
_SLICE = 256
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit SimHash of the text's word shingles; 0 if it has no word."""
    # bytes.lower() and bytes.split() touch ASCII letters and white space only.
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    n = max(1, len(words) - shingle + 1)
    stops = (ends[-n:] - 1).tolist()
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts[:n], stops, strict=True)], "<u8"
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprints of a text column, as signed longs."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def close_pairs(members: np.ndarray, radius: int):
    """Yields index arrays ``(i, j)`` of fingerprints at most ``radius`` bits apart, a slice at a time."""
    n = len(members)
    bits = np.zeros((64, -(-n // 64) * 64), np.uint8)
    bits[:, :n] = np.unpackbits(members.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    words = planes.shape[1]
    for first in range(0, n, _SLICE):
        query = np.repeat(np.arange(first, min(first + _SLICE, n)), words)
        word = np.tile(np.arange(words), len(query) // words)
        count = [np.zeros(len(query), np.uint64) for _ in range(max(1, radius.bit_length()))]
        over = np.zeros(len(query), np.uint64)
        for bit in range(64):
            carry = planes[bit, word] ^ np.where(bits[bit, query] == 1, _ALL, np.uint64(0))
            for k, c in enumerate(count):
                count[k], carry = c ^ carry, c & carry
            over |= carry
            if bit % 8 == 7:
                live = np.flatnonzero(~(over | _exceeds(count, radius)))
                query, word, over = query[live], word[live], over[live]
                count = [c[live] for c in count]
        hits = np.unpackbits((~(over | _exceeds(count, radius))).view(np.uint8), bitorder="little").reshape(-1, 64)
        at, lane = np.nonzero(hits)
        other = word[at] * 64 + lane
        keep = other < query[at]
        yield query[at][keep], other[keep]


def _exceeds(count: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose binary counter is above ``radius``."""
    above, equal = np.zeros_like(count[0]), np.full_like(count[0], _ALL)
    for k in reversed(range(len(count))):
        if radius >> k & 1:
            equal &= count[k]
        else:
            above |= equal & count[k]
            equal &= ~count[k]
    return above


def _forest(cell: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links that join the close fingerprints of a cell: one less than each cluster has members."""
    members = np.unique(cell["fp"].to_numpy()).view(np.uint64)
    root = np.arange(len(members))
    for i, j in close_pairs(members, radius):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root[root] != root).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(members)))
    return pd.DataFrame({"a": members[moved].view(np.int64), "b": members[root[moved]].view(np.int64)})


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``radius`` bits."""
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]
    shared = prints.select(
        "fp",
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                            for i, m in enumerate(masks)])).alias("k"),
    ).select("fp", F.xxhash64("k.i", "k.bits").alias("k"))
    sizes = shared.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    cells = max(1, prints.count() * len(masks) // CELL)
    parts = F.ceil(F.col("n") / CELL)
    part = F.pmod(F.xxhash64("fp", F.lit(1)), parts)
    small = F.array(F.struct(F.pmod("k", F.lit(cells)).alias("c"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
    split = F.transform(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        lambda p: F.struct(F.col("k").alias("c"), F.least(p, part).alias("i"), F.greatest(p, part).alias("j")),
    )
    return (
        shared.join(sizes, "k")
        .select("fp", F.explode(F.when(parts > 1, split).otherwise(small)).alias("cell"))
        .groupBy("cell.c", "cell.i", "cell.j")
        .applyInPandas(lambda cell: _forest(cell, radius), "a long, b long")
    )


def near_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (signed long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links. Texts without a word
    (null, empty, white space) have fingerprint 0 and link like any other. Repeated
    rows each get a row; null ids take part but never name a component, unless all
    ids of the component are null. An empty table gives an empty result.
    """
    rows = checkpointed(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle).alias("fp"))
    )
    prints = checkpointed(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(close_links(prints, radius)) if radius else None
    if roots is None:
        named = prints.select("fp", F.col("first_id").alias("component_id"))
    else:
        placed = prints.join(roots, prints["fp"] == roots["node"], "left").select(
            "fp", "first_id", F.coalesce("root", "fp").alias("root")
        )
        least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
        named = placed.join(least, "root").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
