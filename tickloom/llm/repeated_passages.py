"""Removal of passages that repeat an earlier passage word for word.

A repeated passage of ``window`` words holds a whole block of half that length
that starts at a multiple of it, counted in either text. So the non-overlapping
blocks of all texts are the reference index, every rolling window of block length
probes it, and only words near a hit are looked at again. There the hits are
extended: each full window over a hit is compared with all others, the earliest
stays, and the others join into maximal repeats.

Both steps exchange packed arrays of hashes, dealt by hash over as many groups as
the corpus needs, and their findings go back packed to cells of documents. What repeats inside one batch of texts is settled there, so a
passage found everywhere sends one entry per batch to its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.word_hashes import slices, spans, windows, word_hashes

#: Entries of one exchange group, which one task holds in memory.
GROUP = 3_000_000
#: Bytes of text in one cell of documents.
CELL = 1 << 24
_SECOND_BASE = 0xD1B54A32D192ED03
_ANCHOR = {"hash": "<u4", "doc": "<i8", "start": "<i4", "repeated": "u1"}
_WINDOW = {"hash": "<u8", "more": "<u4", "doc": "<i8", "start": "<i4", "repeated": "u1"}
_FOUND = {"doc": "<i8", "start": "<i4"}


def _pack(columns: dict[str, np.ndarray], kinds: dict[str, str]) -> bytes:
    """Columns as bytes, equal places of the numbers together, which compresses well."""
    planes = (np.ascontiguousarray(columns[k].astype(t)).view(np.uint8).reshape(len(columns[k]), -1).T for k, t in kinds.items())
    return b"".join(p.tobytes() for p in planes)


def _unpack(packed: list[bytes], kinds: dict[str, str]) -> dict[str, np.ndarray]:
    widths = [np.dtype(t).itemsize for t in kinds.values()]
    out: dict[str, list[np.ndarray]] = {k: [] for k in kinds}
    for data in packed:
        planes = np.frombuffer(data, np.uint8).reshape(sum(widths), -1)
        at = 0
        for (k, t), width in zip(kinds.items(), widths, strict=True):
            out[k].append(np.ascontiguousarray(planes[at : at + width].T).view(t).ravel())
            at += width
    return {k: np.concatenate(v) if v else np.zeros(0, kinds[k]) for k, v in out.items()}


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by the keys, the first one first, and where a new value of all but the last two begins."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys[:-2]])
    return order, new


def _back(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Values of reordered rows in the order before; rows of one text then compress well."""
    out = np.empty_like(values)
    out[order] = values
    return out


def _packed_by(key: np.ndarray, name: str, columns: dict[str, np.ndarray], kinds: dict[str, str]) -> pd.DataFrame:
    """One row per key with its entries, in the order of the columns."""
    order = np.argsort(key, kind="stable")
    edges = np.flatnonzero(np.diff(key[order], prepend=-1, append=-1)) if len(key) else np.zeros(1, int)
    parts = [order[lo:hi] for lo, hi in zip(edges, edges[1:], strict=False)]
    packed = [_pack({k: columns[k][p] for k in kinds}, kinds) for p in parts]
    return pd.DataFrame({name: [int(key[p[0]]) for p in parts], "entries": packed})


def _dealt(columns: dict[str, np.ndarray], kinds: dict[str, str], groups: int) -> pd.DataFrame:
    """One row per exchange group. Settled repeats need no hash and go anywhere, spread evenly."""
    settled = columns["repeated"] & ~columns["first"]
    spread = columns["hash"] >> np.uint64(32)
    spread = np.where(settled, columns["start"].astype(np.uint64) + columns["doc"].astype(np.uint64), spread)
    columns |= {k: np.where(settled, 0, columns[k]) for k in ("hash", "more") if k in columns}
    return _packed_by((spread % np.uint64(groups)).astype(np.int64), "group", columns, kinds)


def _to_cells(doc: np.ndarray, start: np.ndarray, cells: int) -> pd.DataFrame:
    """Findings for the cells of their documents."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    return _packed_by(doc % cells, "cell", {"doc": doc, "start": start}, _FOUND)


def _per_text(texts: pd.DataFrame, found: pd.DataFrame) -> list[np.ndarray]:
    """Starts found in each text of a cell."""
    e = _unpack(found["entries"].tolist(), _FOUND)
    order = np.argsort(e["doc"], kind="stable")
    doc, start = e["doc"][order], e["start"][order]
    ids = texts["doc"].to_numpy()
    lo, hi = np.searchsorted(doc, ids), np.searchsorted(doc, ids, side="right")
    return [start[a:b] for a, b in zip(lo, hi, strict=True)]


def _anchors(frames: Iterator[pd.DataFrame], block: int, groups: int) -> Iterator[pd.DataFrame]:
    """Every rolling window of block length."""
    for frame in frames:
        texts = [t.encode() for t in frame["text"]]
        for part in slices(np.array([len(t) for t in texts])):
            words, counts = word_hashes(texts[part])
            at, text, start = windows(counts, block)
            if not len(at):
                continue
            full = spans(words, at, at + block)
            doc = frame["doc"].to_numpy()[part][text]
            order, new = _runs(full, doc, start)
            run = np.cumsum(new) - 1
            repeated = np.bincount(run)[run] > 1
            columns = {"hash": full, "doc": doc, "start": start}
            yield _dealt(columns | {"repeated": _back(repeated, order), "first": _back(new, order)}, _ANCHOR, groups)


def _hits(group: pd.DataFrame, block: int, cells: int) -> pd.DataFrame:
    """Windows that equal another one, if one of them is a reference block or repeats in its batch."""
    e = _unpack(group["entries"].tolist(), _ANCHOR)
    order, new = _runs(e["hash"], e["doc"], e["start"])
    run = np.cumsum(new) - 1
    start, repeated = e["start"][order], e["repeated"][order] > 0
    indexed = np.logical_or.reduceat((start % block == 0) | repeated, np.flatnonzero(new))[run]
    hit = (np.bincount(run)[run] > 1) & indexed | repeated
    return _to_cells(e["doc"][order][hit], start[hit], cells)


def _extended(texts: pd.DataFrame, found: pd.DataFrame, window: int, groups: int) -> pd.DataFrame:
    """Every full window that covers a hit. Of equal ones in a cell all but the first are settled."""
    block, out = window // 2, [pd.DataFrame({"group": [], "entries": []})]
    hits, raw = _per_text(texts, found), [t.encode() for t in texts["text"]]
    for part in slices(np.array([len(t) for t in raw], int)):
        words, counts = word_hashes(raw[part])
        near = np.zeros(len(words) + 1, np.int64)
        for offset, starts in zip(np.cumsum(counts) - counts, hits[part], strict=True):
            np.add.at(near, offset + np.maximum(starts - (window - block), 0), 1)
            np.add.at(near, offset + starts + 1, -1)
        at, text, start = windows(counts, window)
        keep = np.cumsum(near)[at] > 0
        at, text, start = at[keep], text[keep], start[keep]
        if not len(at):
            continue
        full, more = spans(words, at, at + window), spans(words, at, at + window, _SECOND_BASE)
        doc = texts["doc"].to_numpy()[part][text]
        order, new = _runs(full, more, doc, start)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc[order] != doc[order][first]) | (start[order] != start[order][first])
        columns = {"hash": full, "more": more, "doc": doc, "start": start}
        out.append(_dealt(columns | {"repeated": _back(later, order), "first": _back(new, order)}, _WINDOW, groups))
    return pd.concat(out)


def _later(group: pd.DataFrame, cells: int) -> pd.DataFrame:
    """Windows whose words also start earlier."""
    e = _unpack(group["entries"].tolist(), _WINDOW)
    order, new = _runs(e["hash"], e["more"], e["doc"], e["start"])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    doc, start = e["doc"][order], e["start"][order]
    later = (doc != doc[first]) | (start != start[first]) | (e["repeated"][order] > 0)
    return _to_cells(doc[later], start[later], cells)


def _kept(text: str, starts: np.ndarray, window: int) -> tuple[str, int, int]:
    """Text without the windows at ``starts``, its number of words and how many of them went."""
    words = text.encode().split()
    covered = np.zeros(len(words) + window + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    keep = np.cumsum(covered)[: len(words)] == 0
    return b" ".join(compress(words, keep)).decode(), len(words), len(words) - int(keep.sum())


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text`` (the words that stay, joined by one space), ``n_words, n_removed``.

    A word goes if some ``window`` consecutive words over it also start earlier: in a
    document with a smaller id, or earlier in the same one. Words are runs of anything
    but ASCII white space. ``window`` must be even. A null text has no words. Rows that
    repeat an id must repeat its text and are treated alike; a row without an id keeps
    its words and makes no other row lose any.
    """
    spark = docs.sparkSession
    no_id = F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // 6 // GROUP)
    cells = size // CELL * 2 + 1  # odd, so that ids in even steps use all cells
    in_cells = texts.withColumn("cell", F.pmod("doc", F.lit(cells))).groupBy("cell")
    to_groups, to_cells = "group long, entries binary", "cell long, entries binary"

    def kept(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = [_kept(t, s, window) for t, s in zip(texts["text"], _per_text(texts, found), strict=True)]
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"]).assign(doc=texts["doc"].to_numpy())

    hits = (
        texts.where(F.col("doc") != no_id)
        .mapInPandas(lambda f: _anchors(f, window // 2, groups), to_groups)
        .groupBy("group")
        .applyInPandas(lambda g: _hits(g, window // 2, cells), to_cells)
    )
    later = (
        in_cells.cogroup(hits.groupBy("cell"))
        .applyInPandas(lambda t, f: _extended(t, f, window, groups), to_groups)
        .groupBy("group")
        .applyInPandas(lambda g: _later(g, cells), to_cells)
    )
    return (
        in_cells.cogroup(later.groupBy("cell"))
        .applyInPandas(kept, "text string, n_words long, n_removed long, doc long")
        .select(F.nullif("doc", no_id).alias("doc_id"), "text", "n_words", "n_removed")
    )
