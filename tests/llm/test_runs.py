"""Periodic runs against a comparison of all words at every distance."""

import random
import time

from pyspark.sql import functions as F

from tickloom.llm.periodic_runs import collapse_runs, find_runs


def _all_distances(words, least=12):
    longest = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(least, 2 * period):
                    longest.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in longest.items())


def test_runs_equal_comparison_at_every_distance():
    rng = random.Random(5)
    for trial in range(3000):
        words = [rng.randint(1, rng.choice([2, 3, 9])) for _ in range(rng.randint(0, 70))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 12)
            unit = [rng.randint(1, 4) for _ in range(period)]
            words[at:at] = (unit * 9)[: rng.randint(period, 5 * period)]
        least = rng.choice([12, 12, 5, 2])
        assert find_runs(words, least) == _all_distances(words, least), (trial, words, least)


def test_long_periodic_and_repetitive_texts_end_soon():
    begin = time.monotonic()
    assert find_runs([1] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([1, 2, 3] * 50_000) == [(0, 150_000, 3)]
    phrase = list(range(1, 8))
    spread = [w for i in range(20_000) for w in [*phrase, 10 + i]]
    assert find_runs(spread) == []
    assert time.monotonic() - begin < 60


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "a " * 11, "a " * 12, "x " + "é ß\t" * 7 + "y", "a b c d e f " * 2 + "a b", "a b " * 20]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, runs string")
    got = {r.doc_id: r.c for r in rows.select("doc_id", collapse_runs(F.col("text")).alias("c")).collect()}
    for i in (0, 1, 2):
        assert got[i] == (0, [], "")
    assert got[4] == (11, [], " ".join("a" * 11))
    assert got[5] == got[9] == (12, [(0, 12, 1)], "a")
    assert got[6] == (16, [(1, 14, 2)], "x é ß y")
    assert got[7] == (14, [(0, 14, 6)], "a b c d e f")
    assert got[8] == (20, [(0, 20, 1)], "a b")
    assert rows.limit(0).select(collapse_runs(F.col("text"))).count() == 0
