"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is its set of lower-case words. With all words in one order, rarest first,
two sets of Jaccard similarity ``t`` share a word among the first
``n - ceil(t n) + 1`` words of each, so lines meet on their few rarest words only.
In a large corpus most words are frequent, and unrelated lines would meet on them. Lines
that share frequent words only therefore meet on runs of words that follow each other in
that order: a word that one line lacks breaks few runs, so similar lines keep one in common.

Lengths, the places of the shared word and the parity of hashed words rule out most of
the remaining pairs before the word sets themselves are compared. Lines with equal sets
are joined as one.

Many edited copies of one line would all pair with each other. Where lines meet on a
run, each is therefore first compared with the earliest line of that run; only lines that
this does not settle are then compared with all others there.

How rare a word is comes from counts over the whole corpus, kept in a fixed number of
slots; words that share a slot share its count, which affects speed, not results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.common import stored
from tickloom.llm.word_hashes import mixed, slices, spans, word_hashes

SLOTS = 1 << 22
#: Words with so many binary digits in the count of their slot (128 occurrences or more) are frequent.
FREQUENT = 8
_HASH_BITS = 57
#: For 128 groups of words, whether a line has an odd number of words of the group. With 64 groups,
#: unrelated lines of 150 words pass as similar.
_PARITY = ("parity", "parity_high")


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in groups of bounded size, with their lower-case texts."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("low").to_pylist()]
        for part in slices(np.array([len(t) for t in texts])):
            yield batch.slice(part.start, part.stop - part.start), texts[part]


def _commonness(texts: DataFrame) -> np.ndarray:
    """For each slot, the power of two of how often its words occur; 1 for up to one occurrence."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for _, part in _parts(batches):
            slot, times = np.unique(_slot(word_hashes(part)[0]), return_counts=True)
            counts[slot] += times
        used = np.flatnonzero(counts)
        for at in np.split(used, range(1 << 18, len(used), 1 << 18)):
            yield pa.RecordBatch.from_pydict({"slot": at.astype(np.int32), "times": counts[at]})

    power = F.length(F.bin("times")).cast("byte").alias("power")
    counts = texts.mapInArrow(counted, "slot int, times long").groupBy("slot").agg(F.sum("times").alias("times"))
    common = counts.where("times > 1").select("slot", power).toArrow()
    out = np.ones(SLOTS, np.uint8)
    out[common.column("slot").to_numpy()] = common.column("power").to_numpy()
    return out


def _word_sets(lines: list[bytes], commonness: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words of each line, one line after the other, and how many each has.

    Words are numbers in one order for the whole corpus, rarest first: the commonness
    of the slot, then a 57-bit hash.
    """
    hashes, counts = word_hashes(lines)
    words = commonness[_slot(hashes)].astype(np.int64) << _HASH_BITS | (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    line = np.repeat(np.arange(len(lines)), counts)
    # Sorted by word, then by line: two sorts of plain numbers are several times faster than one by both keys.
    by_word = np.argsort(words)
    words = words[by_word[np.sort(line[by_word] << 32 | np.arange(len(words))) & 0xFFFFFFFF]]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    return words[new], np.bincount(line[new], minlength=len(lines))


def _set_ids(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word set."""
    return mixed(np.add.reduceat(mixed(words.view(np.uint64)), starts)).view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def _run_size(percent: int) -> int:
    """Words in a run: three, or fewer if similar sets may differ so much that no run of three is left."""
    return min(3, -(-100 // max(1, 100 - percent)) - 1) or 1


def _runs(words: np.ndarray, n: np.ndarray, seldom: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first runs of frequent words of each set, and how many each set has.

    Sets that share frequent words only lack each other's ``seldom`` words. That leaves few other
    differences. A word of this set that the other lacks breaks up to ``size`` runs, a word that
    only the other has breaks one less, and one run more than can be broken is kept.
    """
    size = _run_size(percent)
    spare = (100 - percent) * n - 100 * seldom
    broken = np.maximum(size * spare // 100, (size - 1) * spare // percent)
    kept = np.where(spare >= 0, np.minimum(broken + 1, n - seldom), 0)
    ends = np.cumsum(n)
    first = np.repeat(ends - n + seldom - np.cumsum(kept) + kept, kept) + np.arange(kept.sum())
    return spans(mixed(words.view(np.uint64)), first, np.minimum(first + size, np.repeat(ends, kept))).view(np.int64), kept


def _keys(texts: DataFrame, commonness: np.ndarray, percent: int) -> DataFrame:
    """One row per line with a word: its place, set, number of words, word parities, rarest words and runs.

    ``prefix`` holds seldom words without the ``skipped`` first ones, which occur nowhere else.
    ``runs`` begin after the ``seldom`` words.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in _parts(batches):
            split = [t.split(b"\n") for t in part]
            sizes = np.array([len(s) for s in split])
            words, n = _word_sets([line for s in split for line in s], commonness)
            if not len(words):
                continue
            line = np.arange(len(n)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            full = np.flatnonzero(n)
            doc, line, n = np.repeat(np.arange(len(part)), sizes)[full], line[full], n[full]
            starts = np.cumsum(n) - n
            first = n + percent * n // -100 + 1
            place = np.arange(len(words)) - np.repeat(starts, n)
            power = words >> _HASH_BITS
            seldom = np.add.reduceat((power < FREQUENT).astype(np.int64), starts)
            skipped = np.add.reduceat((power <= 1).astype(np.int64), starts)
            sought = (place < np.repeat(first, n)) & (power > 1) & (power < FREQUENT)
            kept = np.add.reduceat(sought.astype(np.int64), starts)
            bit = np.uint64(1) << (words & 63).astype(np.uint64)
            high = words & 64 > 0
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": rows.column("doc").take(pa.array(doc)),
                    "line": line.astype(np.int32),
                    "set": _set_ids(words, starts),
                    "n": n.astype(np.int32),
                    "parity": np.bitwise_xor.reduceat(np.where(high, np.uint64(0), bit), starts).view(np.int64),
                    "parity_high": np.bitwise_xor.reduceat(np.where(high, bit, np.uint64(0)), starts).view(np.int64),
                    "skipped": skipped.astype(np.int32),
                    "prefix": _lists(words[sought], kept),
                    "seldom": seldom.astype(np.int32),
                    "runs": _lists(*_runs(words, n, seldom, percent)),
                }
            )

    columns = "line int, set long, n int, parity long, parity_high long, skipped int, prefix array<long>"
    columns += ", seldom int, runs array<long>"
    return texts.mapInArrow(keyed, f"doc {texts.schema['doc'].dataType.simpleString()}, {columns}")


def _least_overlap(n: Column, m: Column, percent: int) -> Column:
    """Shared words that sets of ``n`` and ``m`` words need for the similarity."""
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100 + percent))


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two entries of a word may belong to similar sets, by length, parity and position."""
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.at"), F.col(f"{b}.at")
    least = _least_overlap(n, m, percent)
    low, high = (F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in _PARITY)
    shared = F.least(i, j) + F.least(n - i, m - j)
    lengths = F.least(n, m) * 100 >= F.greatest(n, m) * percent
    return lengths & (low + high <= n + m - 2 * least) & (shared >= least)


def _pairs(a: DataFrame, b: DataFrame, chosen: Column, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different sets that may be similar, from entries with the same word."""
    joined = a.alias("a").join(b.alias("b"), F.col("a.word") == F.col("b.word"))
    return (
        joined.where(chosen & _possible("a", "b", percent))
        .select(F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b"))
        .distinct()
    )


def _later_sets(pairs: DataFrame, sets: DataFrame, texts: DataFrame, commonness: np.ndarray, percent: int) -> DataFrame:
    """The set of each pair that begins later, if all words of both show that they are similar."""

    def worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in _parts(batches):
            wanted = [sorted(w) for w in rows.column("wanted").to_pylist()]
            split = [t.split(b"\n") for t in part]
            words, n = _word_sets([s[i] for s, w in zip(split, wanted, strict=True) for i in w], commonness)
            if not len(words):
                continue
            doc = np.repeat(np.arange(len(part)), [len(w) for w in wanted])
            yield pa.RecordBatch.from_pydict(
                {
                    "set": _set_ids(words, np.cumsum(n) - n),
                    "doc": rows.column("doc").take(pa.array(doc)),
                    "line": np.array([i for w in wanted for i in w], np.int32),
                    "words": _lists(words, n),
                }
            )

    sought = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    begins = sets.join(sought, "set", "left_semi").select("first.*")
    wanted = stored(begins.groupBy("doc").agg(F.collect_set("line").alias("wanted")))
    kind = texts.schema["doc"].dataType.simpleString()
    words = stored(
        texts.join(wanted, "doc").mapInArrow(worded, f"set long, doc {kind}, line int, words array<long>")
    ).dropDuplicates(["set"])
    first = F.struct("doc", "line")
    a, b = (words.select(F.col("set").alias(s), first.alias(f"first_{s}"), F.col("words").alias(f"words_{s}")) for s in "ab")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    similar = shared * 100 >= (F.size("words_a") + F.size("words_b") - shared) * percent
    later = F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a"))
    return pairs.join(a, "a").join(b, "b").where(similar).select(later.alias("set")).distinct()


def _similar_sets(sets: DataFrame, texts: DataFrame, commonness: np.ndarray, percent: int) -> DataFrame:
    """Sets that are similar to one that begins earlier."""
    # Half of a word's number is enough to meet on.
    seldom = sets.select("set", "n", *_PARITY, "skipped", F.posexplode("prefix").alias("at", "word")).select(
        "set",
        "n",
        *_PARITY,
        F.col("word").bitwiseAND((1 << 31) - 1).cast("int").alias("word"),
        (F.col("at") + F.col("skipped")).alias("at"),
    )
    runs = sets.select("set", "seldom", "runs", F.posexplode("runs").alias("place", "word")).select(
        "set",
        "word",
        (F.col("place") + F.col("seldom")).alias("at"),
        F.when(F.col("place") > 0, F.get("runs", F.col("place") - 1)).alias("before"),
    )
    met = runs.withColumn("sets", F.count("set").over(Window.partitionBy("word"))).where("sets > 1").drop("sets")
    often = stored(met.join(sets.select("set", "first", "n", *_PARITY), "set"))
    earliest = often.groupBy("word").agg(F.min(F.struct("first", "set", "n", *_PARITY, "at")).alias("e")).select("word", "e.*")
    different = F.col("a.set") != F.col("b.set")
    # Sets that also share the run before have met there.
    new = different & F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True))
    near_earliest = stored(_pairs(earliest, often, different, percent))
    settled = stored(_later_sets(near_earliest, sets, texts, commonness, percent))
    unsettled = often.join(settled, "set", "left_anti")
    others = _pairs(seldom, seldom, F.col("a.set") < F.col("b.set"), percent).unionByName(
        _pairs(unsettled, often, new & (F.col("b.first") < F.col("a.first")), percent)
    )
    pairs = stored(others.distinct())
    return settled.unionByName(_later_sets(pairs, sets, texts, commonness, percent)).distinct()


def drop_similar_lines(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, text`` without the removed lines, ``n_lines, n_removed``.

    A line goes if any earlier line (smaller id, or higher up in the same document) has
    a Jaccard similarity of ``percent`` / 100 or more, whether or not that line stays
    itself. Lines without a word always stay. A null text has no lines and stays null.
    Rows that repeat an id must repeat its text and are treated alike; rows without an
    id stay whole and remove nothing.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    lower = texts.where(F.col("doc").isNotNull()).select("doc", F.lower("text").cast("binary").alias("low"))
    commonness = _commonness(lower)
    keyed = stored(_keys(lower, commonness, percent))
    place = F.struct("doc", "line")
    same = [F.first(c).alias(c) for c in ("n", *_PARITY, "skipped", "prefix", "seldom", "runs")]
    sets = stored(keyed.groupBy("set").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("lines"), *same))
    later = _similar_sets(sets, lower, commonness, percent).withColumn("all", F.lit(True))
    repeated = sets.select("set", "first", "lines").join(later, "set", "left").where("lines > 1 or all")
    removed = stored(
        keyed.select("doc", "line", "set")
        .join(repeated, "set")
        .where(F.coalesce("all", F.lit(False)) | (place != F.col("first")))
        .groupBy("doc")
        .agg(F.collect_set("line").alias("removed"))
    )
    split = F.split("text", "\n")
    kept = F.filter(split, lambda _, i: ~F.coalesce(F.array_contains("removed", i), F.lit(False)))
    return texts.join(removed, "doc", "left").select(
        F.col("doc").alias("doc_id"),
        F.array_join(kept, "\n").alias("text"),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )


#: DuckDB: lines that repeat or nearly repeat an earlier line, per document, by comparing all pairs.
SIMILAR_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, line, list_distinct(list_filter(
        string_split_regex(lower(parts[line]), '[ \t\r\x0b\x0c]'), lambda w: w <> '')) AS words
    FROM (SELECT doc_id, parts, unnest(range(1, len(parts) + 1)) AS line
          FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))
), later AS (
    SELECT DISTINCT b.doc_id, b.line
    FROM lines a JOIN lines b ON (a.doc_id, a.line) < (b.doc_id, b.line)
        AND len(a.words) * 5 >= len(b.words) * 4 AND len(b.words) * 5 >= len(a.words) * 4
    WHERE len(a.words) > 0 AND len(b.words) > 0
        AND len(list_intersect(a.words, b.words)) * 9 >= (len(a.words) + len(b.words)) * 4
)
SELECT d.doc_id, coalesce(len(string_split(d.text, chr(10))), 0) AS n_lines, count(l.line) AS n_removed
FROM documents d LEFT JOIN later l USING (doc_id) GROUP BY ALL
"""
