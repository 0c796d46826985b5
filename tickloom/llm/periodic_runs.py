"""Runs of words that repeat with a fixed period, found and collapsed.

A run is a stretch of consecutive words with smallest period q that holds at least two
periods and ``least`` words, and that no neighbouring word extends. Such stretches come
from templates and from generators caught in a loop.

A run of period q is a maximal pair: two copies of the same words, q apart, that overlap or
touch, with different words before them and different words after them. All maximal pairs
show up in the tree of LCP intervals (groups of places whose texts begin alike), taken from
the longest common beginnings to the shortest. An interval keeps its places in order, each
with the class of its left word. Only places that become neighbours when intervals
merge can be one smallest period apart, so each place meets two others per merge, and
nothing has to be extended or compared word by word afterwards.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1] + 1


def _repeated_places(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``size`` words also stand elsewhere, and for every place the number of
    places whose next ``size`` words come earlier in word order."""
    rank, known = words, 1
    while known < size:
        step = min(known, size - known)
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:]
        rank, known = _ranks(rank * (len(rank) + 2) + after), known + step
    counts = np.bincount(rank)
    return np.flatnonzero(counts[rank] > 1), (np.cumsum(counts) - counts)[rank]


def _sorted_suffixes(open_places: np.ndarray, rank: np.ndarray, known: int) -> np.ndarray:
    """``open_places`` in the order of the words that follow them, by doubling the length compared."""
    everything, rank = open_places, rank + 1
    while len(open_places):
        after = open_places + known
        after = np.where(after < len(rank), rank[np.minimum(after, len(rank) - 1)], 0)
        order = np.lexsort((after, rank[open_places]))
        places, old, new = open_places[order], rank[open_places][order], after[order]
        at = np.arange(len(places))
        group = np.r_[True, old[1:] != old[:-1]]
        part = group | np.r_[True, new[1:] != new[:-1]]
        rank[places] = old + np.maximum.accumulate(at * part) - np.maximum.accumulate(at * group)
        open_places = np.sort(places[~part | ~np.r_[part[1:], True]])
        known *= 2
    return everything[np.argsort(rank[everything])]


def _common_words(words: list[int], suffixes: list[int], size: int) -> list[int]:
    """Number of words that each suffix shares with the one before it in order; 0 if below ``size``."""
    before = dict(zip(suffixes[1:], suffixes, strict=False))
    shared, length, last = {}, 0, -2
    end = len(words) - 1
    for i in sorted(suffixes):
        # One word fewer than the place before shares, unless that leaves so few that ``i`` may come first of its kind.
        length = length - 1 if i == last + 1 and length > size else 0
        last, j = i, before.get(i)
        if j is None:
            length = 0
            continue
        stop = end - max(i, j)
        while length < stop and words[i + length] == words[j + length]:
            length += 1
        shared[i] = length if length >= size else 0
    return [shared.get(i, 0) for i in suffixes]


def _merge(lists: list[list[int]]) -> tuple[list[int], list[tuple[int, int]]]:
    """All places of the lists in order, and the pairs of neighbours that may come from different lists."""
    most = max(range(len(lists)), key=lambda k: len(lists[k]))
    places = lists.pop(most)
    new = [i for some in lists for i in some]
    if 8 * len(new) > len(places):
        places = sorted(places + new)
        return places, list(zip(places, places[1:], strict=False))
    for i in new:
        insort(places, i)
    pairs = []
    for i in new:
        at = bisect_left(places, i)
        if at:
            pairs.append((places[at - 1], i))
        if at + 1 < len(places):
            pairs.append((i, places[at + 1]))
    return places, pairs


def find_runs(words: list[int], least: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run among ``words`` (numbers from 1 up), by start, then period."""
    size = (least + 1) // 2  # the two copies share max(period, least - period) words or more
    if len(words) < max(least, 2):
        return []
    repeated, rank = _repeated_places(np.array(words, np.int64), size)
    if not len(repeated):
        return []
    suffixes = _sorted_suffixes(repeated, rank, size).tolist()
    words = [*words, 0]  # the last item also stands before the first word
    runs = set()
    intervals: list[tuple[int, list[list[int]]]] = []
    last: list[int] = []
    for place, shared in zip([*suffixes, -1], [*_common_words(words, suffixes, size), 0], strict=True):
        while intervals and intervals[-1][0] > shared:
            length, parts = intervals.pop()
            last, pairs = _merge([*parts, last])
            runs.update(
                (i, length + j - i, j - i)
                for i, j in pairs
                if least - length <= j - i <= length
                and words[i - 1] != words[j - 1]
                and words[i + length] != words[j + length]
            )
        if shared and intervals and intervals[-1][0] == shared:
            intervals[-1][1].append(last)
        elif shared:
            intervals.append((shared, [last]))
        last = [place]
    return sorted(runs)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that a run holds after its first period."""
    kept, at = [], 0
    for lo, hi in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:lo]
        at = max(at, hi)
    return b" ".join(kept + words[at:])


def collapse_runs(text: Column, least: int = 12) -> Column:
    """The runs of ``least`` words or more in ``text``, and the text with one period of each.

    A struct of ``n_words``, ``runs`` (``start, length, period`` in words, by start, then
    period) and ``text`` (the kept words joined by one space). Words are separated by
    spaces, tabs and line ends. A null or empty text has no words and an empty result.
    Every row is judged by itself, so repeated rows get equal results. Memory grows with
    the longest text, time with its length times its logarithm.
    """
    numbers = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("n_words long, runs array<struct<start long, length long, period long>>, text string")
    def collapse(texts: pa.Array) -> pa.Array:
        counts, ends, found, kept = [], [0], [], []
        for value in texts:
            words = (value.as_py() or "").encode().split()
            number: dict[bytes, int] = {}
            runs = find_runs([number.setdefault(w, len(number) + 1) for w in words], least)
            counts.append(len(words))
            found += runs
            ends.append(len(found))
            kept.append(_collapsed(words, runs).decode())
        columns = np.array(found, np.int64).reshape(-1, 3).T
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(numbers))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), pa.array(kept, pa.string())],
            names=["n_words", "runs", "text"],
        )

    return collapse(text)
