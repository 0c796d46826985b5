"""Documents that contain benchmark items, also edited ones.

Runs of three words of an item are seeds that lead to passages which may hold the item.
Passages are aligned with their item word by word (Smith-Waterman), which allows for
changed, added and missing words. Those around the rarest seeds come first; a common
phrase leads to an alignment only where no passage before it held the whole item.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.common import checkpointed, stored
from tickloom.llm.word_hashes import slices, spans, windows, word_hashes

#: Bits of the filter that spares most n-grams the join; fixed, whatever the number of items.
FILTER_BITS = 1 << 24
#: Unchanged words in a row that lead to an alignment.
SEED = 3
_WORDS = re.compile(r"[^\W_]+")
_SCALE = 1 << 20


def _plain(text: str | None) -> bytes:
    """Lower-case words without punctuation, joined by one space."""
    return " ".join(_WORDS.findall((text or "").lower())).encode()


def _grams(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, counts = word_hashes(texts)
    at, text, start = windows(counts, size)
    return spans(words, at, at + size), text, start


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(FILTER_BITS)).astype(np.int64)


def _item_grams(items: DataFrame, size: int) -> DataFrame:
    """``item, gram, place, slot`` for every n-gram of every item."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            grams, text, start = _grams([w.encode() for w in frame["words"]], size)
            yield pd.DataFrame(
                {"item": frame["item"].to_numpy()[text], "gram": grams.view(np.int64), "place": start, "slot": _slot(grams)}
            )

    return items.select("item", "words").mapInPandas(cut, "item long, gram long, place int, slot long")


def _filter(grams: DataFrame) -> np.ndarray:
    """A bit for every n-gram slot in use: ``FILTER_BITS / 8`` bytes in all."""
    slot = F.col("slot") + 1  # positions count from 1
    pages = grams.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    out = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in pages.collect():
        out[row.page - 1] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def aligned(items: list[list[str]], passages: list[list[str]]) -> np.ndarray:
    """Share of each item's words that its best local alignment with the passage matches.

    A match scores 2, a changed, added or missing word -1. Matches are counted in the
    low digits of the score, so of equal scores the one with more matches wins.
    """
    codes: dict[str, int] = {}
    height, width = max(map(len, items)), max(map(len, passages))
    a, b = np.full((len(items), height), -1), np.full((len(items), width), -2)
    for row, (x, y) in enumerate(zip(items, passages, strict=True)):
        a[row, : len(x)] = [codes.setdefault(w, len(codes)) for w in x]
        b[row, : len(y)] = [codes.setdefault(w, len(codes)) for w in y]
    gaps = np.arange(width + 1) * _SCALE
    line = np.zeros((len(items), width + 1), np.int64)
    best = np.zeros(len(items), np.int64)
    for k in range(height):
        step = np.where(b == a[:, k : k + 1], 2 * _SCALE + 1, -_SCALE)
        new = np.maximum(line - _SCALE, 0)
        new[:, 1:] = np.maximum(new[:, 1:], line[:, :-1] + step)
        line = np.maximum.accumulate(new + gaps, axis=1) - gaps
        best = np.maximum(best, line.max(axis=1))
    return (best % _SCALE) / np.array([max(1, len(x)) for x in items])


def _best_places(
    sought: pd.Series, words: pd.Series, bounds: pd.Series, similarity: float
) -> list[tuple[float, str | None]]:
    """Similarity and text of the best window of each row, or 0 and None below ``similarity``."""
    items, texts = [x.split() for x in sought], [x.split() for x in words]
    counts = [Counter(x) for x in items]
    windows = [np.maximum(b, 0).reshape(-1, 2).tolist() for b in bounds]
    best: list[tuple[float, str | None]] = [(0.0, None)] * len(items)
    left = list(range(len(items)))
    for turn in range(max(map(len, windows), default=0)):
        left = [row for row in left if turn < len(windows[row]) and best[row][0] < 1]
        tried = []
        for row in left:
            lo, hi = windows[row][turn]
            passage = texts[row][lo:hi]
            # No alignment matches more words than the two have in common in any order.
            common = (counts[row] & Counter(passage)).total() / len(items[row])
            if common >= similarity and common > best[row][0]:
                tried.append((row, passage))
        for part in slices(np.array([len(items[row]) * len(passage) for row, passage in tried], int)) if tried else ():
            shares = aligned([items[row] for row, _ in tried[part]], [passage for _, passage in tried[part]])
            for (row, passage), share in zip(tried[part], shares.tolist(), strict=True):
                if share >= similarity and share > best[row][0]:
                    best[row] = (share, " ".join(passage))
    return best


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item found in it: ``doc_id, item_id, similarity, passage``.

    An item is found if at least ``similarity`` of its words align with a passage and
    three words in a row are unchanged. ``passage`` is the place with the greatest
    similarity, of equal ones that with the rarest seed. Case and punctuation do not count. Items of
    fewer than three words, null texts, and rows without an id are never found; items
    and documents that repeat are reported once.
    """
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return pd.Series([_plain(t).decode() for t in texts], dtype="object")

    items = checkpointed(
        benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
        .select(F.col(item_col).cast("long").alias("item"), plain(F.col(item_text_col)).alias("words"))
        .distinct()
        .withColumn("length", F.size(F.split("words", " ")))
    )
    grams = checkpointed(_item_grams(items, SEED))
    longest = items.agg(F.max("length")).first()[0] or 0
    reach = 3 * longest + 2
    span = 8 * reach
    bits = _filter(grams)

    def passages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stretches of text around n-grams that pass the filter, with those n-grams.

        N-grams of one stretch start within ``span`` words, so a stretch stays short in any text.
        """
        passes = np.unpackbits(bits, bitorder="little").astype(bool)
        for frame in frames:
            texts = [_plain(t) for t in frame["text"]]
            for part in slices(np.array([len(t) for t in texts]), 1 << 19):
                rows = []
                found, text, start = _grams(texts[part], SEED)
                hit = np.flatnonzero(passes[_slot(found)])
                apart = (np.diff(start[hit]) > 2 * reach) | (np.diff(start[hit] // span) != 0)
                far = np.flatnonzero((np.diff(text[hit]) != 0) | apart) + 1
                words, last = [], -1
                for group in np.split(hit, far) if len(hit) else ():
                    if text[group[0]] != last:
                        last = text[group[0]]
                        words = texts[part][last].split()
                    first = max(0, int(start[group[0]]) - reach)
                    cut = b" ".join(words[first : int(start[group[-1]]) + SEED + reach]).decode()
                    doc = int(frame["doc"].iloc[part.start + last])
                    rows.append((doc, first, cut, found[group].view(np.int64), start[group] - first))
                yield pd.DataFrame(rows, columns=["doc", "first", "words", "grams", "places"])

    near = stored(
        docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
        .mapInPandas(passages, "doc long, first long, words string, grams array<long>, places array<int>")
    )
    hits = near.select("doc", "first", F.explode(F.arrays_zip("grams", "places")).alias("hit")).select(
        "doc", "first", F.col("hit.grams").alias("gram"), F.col("hit.places").alias("at")
    )
    seen = hits.groupBy("gram").agg(F.count("*").alias("seen"))
    seeds = checkpointed(grams.join(seen, "gram").join(items.select("item", "length"), "item").drop("slot"))
    # Of an alignment through a seed, each side has at most two other words for every word that
    # matches, or it would score more without that side. The wide window holds all such alignments;
    # the narrow one keeps a better-scoring part of the item nearby from hiding a whole one.
    slack = F.ceil(F.col("length") / 4) + 2
    begin = F.col("at") - F.col("place")
    windows_of = (
        hits.join(seeds, "gram")
        .groupBy("doc", "first", "item", "length", F.floor(begin / slack).alias("near"))
        .agg(
            F.min("seen").alias("seen"),
            (F.min(begin) - slack).alias("lo"),
            (F.max(begin) + F.col("length") + slack).alias("hi"),
            F.min(F.col("at") - 3 * F.col("place")).alias("far_lo"),
            F.max(F.col("at") + SEED + 3 * (F.col("length") - F.col("place") - SEED)).alias("far_hi"),
        )
        .groupBy("doc", "first", "item")
        .agg(F.array_sort(F.collect_list(F.struct("seen", "lo", "hi", "far_lo", "far_hi"))).alias("windows"))
    )
    bounds = F.flatten(F.transform("windows", lambda w: F.array(w["lo"], w["hi"], w["far_lo"], w["far_hi"])))

    @F.pandas_udf("similarity double, passage string")
    def best_place(sought: pd.Series, words: pd.Series, bounds: pd.Series) -> pd.DataFrame:
        """The best of each row's windows, aligned in their order until one holds the whole item."""
        parts = [_best_places(sought[p], words[p], bounds[p], similarity) for p in slices(words.str.len().to_numpy())]
        return pd.DataFrame([row for part in parts for row in part], columns=["similarity", "passage"])

    return (
        windows_of.select("doc", "first", "item", bounds.alias("bounds"))
        .join(near.select("doc", "first", "words"), ["doc", "first"])
        .join(items.select("item", F.col("words").alias("sought")), "item")
        .select("doc", "item", best_place("sought", "words", "bounds").alias("place"))
        .where(F.col("place.similarity") >= similarity)
        .groupBy(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"))
        .agg(F.max(F.struct("place.similarity", -F.length("place.passage"), "place.passage")).alias("best"))
        .select("doc_id", "item_id", "best.similarity", "best.passage")
    )
