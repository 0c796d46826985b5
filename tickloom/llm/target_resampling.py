"""Draws the documents that look most like a target text collection, without replacement.

Words and pairs of neighbouring words are hashed into buckets, and both the corpus and the
target are counted by bucket. A bucket's gain is the log ratio of its shares; a document's
weight is the mean gain over its features, read from one array. Gumbel noise made from the
document id turns the highest scores into a random draw in which chances grow with the weight.

Ranks come from a distributed least-significant-digit radix sort. Each pass is a stable
counting sort on one digit of the composite key (drawn at all, score, document id): rows are
numbered inside their block and digit, and prefix sums over the counts of all digits and
blocks give every row its place. No task holds more than one block, and the driver
holds one count per bucket only.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.common import stored

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:0x80] = 0x20
for _first, _size, _to in (("0", 10, "0"), ("a", 26, "a"), ("A", 26, "a")):
    _LETTERS[ord(_first) : ord(_first) + _size] = np.arange(ord(_to), ord(_to) + _size)
#: Lower case for A to Z, a space for all other ASCII characters but letters and digits.
_LETTERS = _LETTERS.tobytes()


@dataclass(frozen=True)
class Draw:
    """What to draw: runs of up to ``run`` words in ``buckets`` buckets, from documents of
    ``least_words`` words or more, ``share`` percent of them, with noise from ``seed``."""

    buckets: int = 10_000
    least_words: int = 20
    share: int = 25
    seed: int = 7


def _features(text: str | None) -> tuple[int, list[int]]:
    """Number of words of a text, and the CRC-32 of each word and of each pair of neighbours."""
    words = (text or "").encode().translate(_LETTERS).split()
    single = [zlib.crc32(w) for w in words]
    return len(words), single + [zlib.crc32(b" " + w, c) for c, w in zip(single, words[1:], strict=False)]


def bucket_counts(rows: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """Features of all texts by bucket. Each task sends one count per bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(np.array(_features(text.as_py())[1], np.int64) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = rows.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    size, corpus_all, target_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (corpus_all + size) / ((s + 1) * (target_all + size))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weighted(text: Column, gain: np.ndarray) -> Column:
    """``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down; 0 without features) of a text."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), np.int64)
        for i, value in enumerate(texts):
            words, codes = _features(value.as_py())
            total = int(gain[np.array(codes, np.int64) % len(gain)].sum())
            out[:, i] = words, len(codes), total // max(len(codes), 1)
        return pa.StructArray.from_arrays([pa.array(c) for c in out], names=["n_words", "n_features", "weight"])

    return weigh(text)


def _composite(rows: DataFrame, keys: list[str]) -> tuple[int, list[tuple[Column, int]]]:
    """The number of rows, and the keys packed into few unsigned numbers with their widths in
    bits, the least significant first."""
    n, *bounds = rows.agg(F.count(F.lit(1)), *[f(k) for k in keys for f in (F.min, F.max)]).first()
    parts = []
    for key, low, high in zip(keys, bounds[::2], bounds[1::2], strict=True):
        low, high, whole = low or 0, high or 0, F.col(key).cast("long")
        if high - low < 1 << 61:
            halves = [(whole, low, high)]
        else:
            halves = [(F.shiftright(whole, 32), low >> 32, high >> 32), (whole.bitwiseAND((1 << 32) - 1), 0, (1 << 32) - 1)]
        # Distance from the least value; null is one more than the greatest.
        parts += [(F.coalesce(v - F.lit(lo), F.lit(hi - lo + 1)), (hi - lo + 1).bit_length()) for v, lo, hi in halves]
    packed = [parts.pop()]
    while parts:
        value, width = parts.pop()
        if width + packed[-1][1] < 63:
            packed[-1] = (F.shiftleft(value, packed[-1][1]) + packed[-1][0], width + packed[-1][1])
        else:
            packed.append((value, width))
    return n, packed


def radix_places(rows: DataFrame, keys: list[str], out: str, digit_bits: int = 13, block: int = 1 << 20) -> DataFrame:
    """``rows`` with ``out``: their place, from 0, in ascending order of the ``keys``.

    Keys are whole numbers, the most significant first; null comes last. Rows equal in all
    keys take neighbouring places in any order. There is one pass per ``digit_bits`` bits that
    the values span. Each is written to the shared checkpoint folder, so a lost executor costs one pass at most.
    """
    n, packed = _composite(rows, keys)
    blocks = n // block + 1
    digits = [F.shiftright(value, at).bitwiseAND((1 << digit_bits) - 1) for value, width in packed for at in range(0, width, digit_bits)]
    # The first pass needs some order to start from: the hash and value of the last key.
    placed = rows.withColumn("_block", F.pmod(F.xxhash64(keys[-1]), F.lit(blocks))).withColumn("_place", F.col(keys[-1]))
    for digit in digits:
        same = Window.partitionBy("_block", "_digit").orderBy("_place")
        numbered = stored(
            placed.withColumn("_digit", digit.cast("int")).withColumn("_number", F.row_number().over(same)).drop("_place")
        )
        counts = numbered.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_n"))
        # At most 2 ** digit_bits rows, so one task can sum them.
        before = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
        smaller = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select(
            "_digit", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_smaller")
        )
        earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_digit", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")).join(smaller, "_digit")
        placed = (
            numbered.join(offsets, ["_digit", "_block"])
            .withColumn("_place", F.col("_smaller") + F.col("_earlier") + F.col("_number") - 1)
            .withColumn("_block", F.floor(F.col("_place") / block))
            .drop("_digit", "_number", "_smaller", "_earlier")
        )
    return placed.withColumnRenamed("_place", out).drop("_block")


def resample(docs: DataFrame, target: DataFrame, draw: Draw = Draw(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``; ``rank`` is null if it is not drawn.

    Of N documents with enough words, ``share * N // 100`` with the highest scores are drawn;
    ties go to the smaller id. A null text has no features and weight 0. Rows that repeat an
    id and a text each count and get neighbouring ranks. A null id comes after all others of
    its score. An empty target leaves the corpus alone to set the gains; an empty table of
    documents gives an empty result.
    """
    gain = gains(bucket_counts(docs, text_col, draw.buckets), bucket_counts(target, text_col, draw.buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{draw.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), gumbel.alias("_gumbel"), weighted(F.col(text_col), gain).alias("w"))
        .select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + F.col("_gumbel")).alias("score"),
                (F.col("w.n_words") < draw.least_words).cast("int").alias("_short"))
        .withColumn("_down", -F.col("score"))
    )
    drawn = draw.share * rows.where("_short = 0").count() // 100
    return radix_places(rows, ["_short", "_down", "doc_id"], "_at").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("_at") < drawn, F.col("_at") + 1).alias("rank")
    )
