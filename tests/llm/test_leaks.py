"""Benchmark items in documents: exact, edited, and look-alikes."""

import random
import time

from tickloom.llm.benchmark_leaks import aligned, benchmark_leaks

DOCS, ITEMS = "doc_id long, text string, item string, gram long", "item_id long, text string"


def test_alignment():
    item = "a b c d e f g h i j".split()
    cases = ["a b c d e f g h i j", "x a b c d X e f g h i j y", "a b c e f g h i j", "a b c d e z z z z z", "q"]
    assert aligned([item] * 5, [c.split() for c in cases]).tolist() == [1.0, 1.0, 0.9, 0.5, 0.0]


def plain_alignment(item, passage):
    """Matches of the best local alignment, cell by cell; of equal scores the one with more matches."""
    above, best = [(0, 0)] * (len(passage) + 1), (0, 0)
    for word in item:
        row = [(0, 0)]
        for j, other in enumerate(passage):
            score, matches = above[j]
            step = (score + 2, matches + 1) if word == other else (score - 1, matches)
            gaps = [(score - 1, matches) for score, matches in (above[j + 1], row[j])]
            row.append(max(step, *gaps, (0, 0)))
        above, best = row, max(best, *row)
    return best[1] / len(item)


def test_alignment_equals_plain_smith_waterman():
    rng = random.Random(5)
    pairs = [([rng.choice("abcd") for _ in range(rng.randint(1, 12))], [rng.choice("abcde") for _ in range(rng.randint(1, 30))])
             for _ in range(400)]
    assert aligned(*map(list, zip(*pairs))).tolist() == [plain_alignment(*pair) for pair in pairs]


def test_leaks_equal_alignment_of_whole_documents(spark):
    rng = random.Random(8)
    items = [[rng.choice("abcdefghijkl") + str(k) for _ in range(rng.randint(5, 25))] for k in range(6)]
    docs = []
    for item in items * 8:
        kept = [w if rng.random() > 0.15 else "changed" for w in item if rng.random() > 0.05]
        docs.append([*(f"x{rng.randint(0, 99)}" for _ in range(rng.randint(0, 60))), *kept, *(["filler"] * rng.randint(0, 9))])
    def run(item, doc):
        grams = {tuple(doc[i : i + 3]) for i in range(len(doc) - 2)}
        return any(tuple(item[i : i + 3]) in grams for i in range(len(item) - 2))

    want = {(d, i): plain_alignment(item, doc) for d, doc in enumerate(docs) for i, item in enumerate(items) if run(item, doc)}
    rows = spark.createDataFrame([(d, " ".join(doc), "x", 1) for d, doc in enumerate(docs)], DOCS)
    found = benchmark_leaks(rows, spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], ITEMS)).collect()
    want = {pair: share for pair, share in want.items() if share >= 0.8}
    assert 10 < len(want) < len(docs)
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == want


def test_one_word_repeated_very_often(spark):
    docs = [(1, "ha " * 80_000, "x", 1), (2, "ha " * 80_000 + "he said ha ha ha ha ha to them", "x", 1)]
    bench = spark.createDataFrame([(7, "he said ha ha ha ha ha to them")], ITEMS)
    began = time.monotonic()
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), bench).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(2, 7, 1.0)]
    assert time.monotonic() - began < 60


def test_leaks(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    def some(n):
        return [rng.choice(words) for _ in range(n)]

    items = [some(n) for n in (6, 20, 40, 59)]
    docs, want = [(0, None), (1, ""), (None, " ".join(items[0]))], set()
    for k, item in enumerate(items * 3):
        edited = list(item)
        if k >= 4:
            edited[len(item) // 2] = "edited"
        if k >= 8 and len(item) > 10:
            del edited[1]
            edited.insert(8, "added")
        text = [*some(rng.randint(0, 900)), ", ".join(edited).upper(), *some(rng.randint(0, 900))]
        docs.append((10 + k, " ".join(text)))
        want.add((10 + k, k % 4))
    docs += [(50 + i, " ".join(some(500))) for i in range(20)] + [(80, " ".join(items[3][:30]))] + docs[-1:]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS)
    bench = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (0, " ".join(items[0])),
                                   (8, None), (9, ""), (10, "w1 w2"), (None, "w1 w2 w3 w4")], ITEMS)
    found = benchmark_leaks(rows, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(want)
    assert benchmark_leaks(rows.limit(0), bench).collect() == []
    assert benchmark_leaks(rows, bench.limit(0)).collect() == []


def test_any_three_unchanged_words_lead_to_an_item(spark):
    item = [f"w{i}" for i in range(20)]
    replaced = ["new" if i % 5 == 4 else w for i, w in enumerate(item)]
    added = [x for i, w in enumerate(item) for x in ([w, "new"] if i % 4 == 1 else [w])]
    docs = spark.createDataFrame([(1, " ".join(replaced), "x", 1), (2, " ".join(added), "x", 1)], DOCS)
    found = benchmark_leaks(docs, spark.createDataFrame([(7, " ".join(item))], ITEMS)).collect()
    assert sorted((r.doc_id, r.similarity) for r in found) == [(1, 0.8), (2, 1.0)]


def test_item_with_foreign_words_in_its_middle(spark):
    item, other = [f"w{i}" for i in range(40)], [f"x{i}" for i in range(200)]
    texts = [other[:100] + item[:20] + other[100 : 100 + n] + item[20:] + other[150:] for n in (21, 39)]
    # Sixteen of twenty words, next to fifteen that score more.
    short = [f"y{i}" for i in range(20)]
    texts.append(["new" if i % 5 == 4 else w for i, w in enumerate(short)] + other[:12] + short[:15])
    docs = spark.createDataFrame([(i, " ".join(t), "x", 1) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short))], ITEMS)
    found = benchmark_leaks(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(0, 7, 1.0), (1, 7, 1.0), (2, 8, 0.8)]
