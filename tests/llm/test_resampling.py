"""Draws against a plain version over all rows, and the radix sort against a plain sort."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tickloom.llm.target_resampling import Draw, radix_places, resample

SCHEMA = "doc_id long, text string, rank string, score string"


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [*words, *(" ".join(p) for p in zip(words, words[1:], strict=False))]


def _plain(docs, target, draw):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % draw.buckets

    s, t = (Counter(bucket(f) for text in texts for f in _features(text)[1]) for texts in ([d[1] for d in docs], target))
    ss, tt, size = sum(s.values()), sum(t.values()), draw.buckets
    rows = []
    for doc_id, text in docs:
        n, features = _features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (ss + size) / ((s[b] + 1) * (tt + size)))) for b in map(bucket, features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{draw.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score, n >= draw.least_words))
    fit = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(fit[: draw.share * len(fit) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_draw_equals_plain_version(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "gamma-delta", "é", "漢字", "x1", "the", "THE", "?", "straße"]
    docs = [(i * 37 - 900, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(70_000, None), (70_001, ""), (70_002, "the " * 20_000), (70_003, docs[0][1]), (-(1 << 62), docs[1][1])]
    target = ["the alpha beta", "the x1", None, "straße the the"]
    rows = spark.createDataFrame([(*d, "a", "b") for d in docs], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for draw in (Draw(), Draw(buckets=50, least_words=5, share=60, seed=1)):
        assert sorted(tuple(r) for r in resample(rows, wanted, draw).collect()) == _plain(docs, target, draw)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    words = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(None, words, "", ""), (1, words, "", ""), (1, words, "", ""), (2, words, "", "")], SCHEMA)
    assert resample(empty, rows).count() == 0
    got = resample(rows, empty, Draw(share=100)).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]
    assert abs(*[a["rank"] - b["rank"] for a, b in [[r for r in got if r.doc_id == 1]]]) == 1


def test_places_over_several_blocks_and_passes(spark):
    rng = random.Random(8)
    far = (1 << 63) - 1
    values = [(rng.choice([None, 0, 1, 5]), rng.choice([None, -far, far, *range(-40, 40)]), i) for i in range(900)]
    rows = spark.createDataFrame(values, "a int, b long, i long")
    got = radix_places(rows, ["a", "b", "i"], "at", digit_bits=6, block=100).orderBy("at").collect()
    assert [r["at"] for r in got] == list(range(900))
    assert [r.i for r in got] == [v[2] for v in sorted(values, key=lambda v: [(x is None, x or 0) for x in v])]
