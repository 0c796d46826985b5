"""Exact copies, near copies, repeated passages and similar lines against plain Python."""

import hashlib
import random

import duckdb
import pytest
import xxhash

from tickloom.llm import exact_copies, queries, repeated_passages, similar_lines, simhash

SCHEMA = "doc_id long, text string, digest string, n int"


def rows_of(texts):
    return [(i, t, "x", 1) for i, t in texts]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, edited copies, shared passages, odd white space and no words at all."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)] + ["The", "of", "and"] * 20
    def make(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared, out = make(45), [None, "", " \t\n ", "x", "a b", "X", "same\nsame\nother line of words"]
    for i in range(120):
        body = make(rng.randint(5, 120)).split(" ")
        if i % 4 == 0:
            body[2:2] = shared.split(" ")
        out.append("\n".join([" ".join(body[:9]), "  ".join(body[9:])]))
    for i in range(40):
        copy = rng.choice(out[7:]).split(" ")
        copy[rng.randrange(len(copy))] = rng.choice(["changed", copy[0]])
        out.append(" ".join(copy))
    out += out[20:30] + [shared + " " + shared, "again " * 3000]
    return list(enumerate(out))


def test_exact_copies(spark, texts):
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {r.doc_id: r for r in exact_copies.copy_groups(docs).collect()}
    assert len(got) == len(texts)
    for i, text in texts:
        same = [j for j, t in texts if (t or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), digest)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in got.items() if r.kept)


def test_exact_copies_sql(spark, texts):
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert sorted(con.execute(queries.DOCUMENT_COPIES_SQL).fetchall()) == sorted(
        tuple(r) for r in exact_copies.copy_groups(docs).collect()
    )


def test_exact_copies_of_repeated_rows_and_null_ids(spark):
    rows = rows_of([(1, "a"), (1, "a"), (0, "a"), (None, "b"), (None, "b"), (None, "a"), (2, None), (2, "")])
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in kept)[:2] == [(-1, "b"), (1, "a")]


def test_frequent_text_is_found_before_the_shuffle(spark):
    docs = spark.createDataFrame(rows_of([(i, "hot" if i % 3 else str(i)) for i in range(3000)]), SCHEMA)
    got = exact_copies.copy_groups(docs).where("group_size > 1").selectExpr("count(*)", "max(keep_id)").first()
    assert tuple(got) == (2000, 2999)


def plain_print(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, radius):
    """Smallest id in reach, by repeated passes over all pairs."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            best = min(least[j] for j, q in prints.items() if (p ^ q).bit_count() <= radius)
            changed |= best < least[i]
            least[i] = min(best, least[i])
    return least


def test_near_copies(spark, texts):
    got = {r.doc_id: r for r in simhash.near_groups(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    prints = {i: plain_print(t) for i, t in texts}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == reachable(prints, 2)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_close_links_in_split_cells(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "CELL", 16)
    rng = random.Random(radius)
    prints = {0, 2**64 - 1}
    for center in [rng.getrandbits(64) for _ in range(4)]:
        prints |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    prints = sorted(prints)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = simhash.close_links(spark.createDataFrame(signed, "fp long"), radius).collect()
    at = {s: i for i, (s,) in enumerate(signed)}
    assert all((prints[at[r.a]] ^ prints[at[r.b]]).bit_count() <= 64 for r in links)
    joined = {i: i for i in range(len(prints))}
    for _ in prints:
        for r in links:
            joined[at[r.a]] = joined[at[r.b]] = min(joined[at[r.a]], joined[at[r.b]])
    assert joined == reachable(dict(enumerate(prints)), radius)


def test_repeated_passages(spark, texts):
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    seen = set()
    for i, text in texts:
        words, gone = (text or "").encode().split(), set()
        for start in range(len(words) - 19):
            run = tuple(words[start : start + 20])
            if run in seen:
                gone |= set(range(start, start + 20))
            seen.add(run)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert tuple(got[i]) == (i, kept, len(words), len(gone))
    assert sum(r.n_removed for r in got.values()) > 1000


def test_similar_lines(spark, texts):
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {r.doc_id: r for r in similar_lines.drop_similar_lines(docs).collect()}
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = {r[0]: r[1:] for r in con.execute(similar_lines.SIMILAR_LINES_SQL).fetchall()}
    assert {i: (r.n_lines, r.n_removed) for i, r in got.items()} == want
    assert got[0].text is None and got[6].text == "same\nother line of words"
    assert sum(r.n_removed for r in got.values()) > 20


def test_many_edited_copies_of_a_line(spark):
    """Made-up variants of one line, some close to the first one, some only to each other."""
    rng = random.Random(8)
    base = [f"rare{i}" for i in range(20)]
    lines = []
    for i in range(400):
        line = list(base)
        for _ in range(rng.randint(0, 4)):
            line[rng.randrange(20)] = f"new{rng.randrange(300)}"
        lines.append((i, " ".join(line), "x", 1))
    docs = spark.createDataFrame(lines, SCHEMA)
    got = {r.doc_id: r.n_removed for r in similar_lines.drop_similar_lines(docs).collect()}
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = {r[0]: r[2] for r in con.execute(similar_lines.SIMILAR_LINES_SQL).fetchall()}
    assert got == want and 200 < sum(got.values()) < 399


def test_unrelated_lines_of_frequent_words_do_not_meet(spark, monkeypatch):
    """Made-up lines from a small vocabulary, every tenth an edited copy of an earlier one."""
    rng = random.Random(9)
    words, lines, met = [f"w{i}" for i in range(200)], [], []
    for i in range(1500):
        line = rng.sample(words, rng.randint(12, 40))
        if i % 10 == 9:
            line = list(rng.choice(lines))
            for _ in range(rng.randint(0, 5)):
                line[rng.randrange(len(line))] = rng.choice(words)
        lines.append(line)
    docs = spark.createDataFrame(rows_of(enumerate(map(" ".join, lines))), SCHEMA)
    pairs = similar_lines._pairs

    def counted(a, b, *rest):
        met.append(b.groupBy("word").count().selectExpr("sum(count * count)").first()[0] or 0)
        return pairs(a, b, *rest)

    monkeypatch.setattr(similar_lines, "_pairs", counted)
    got = {r.doc_id: r.n_removed for r in similar_lines.drop_similar_lines(docs).collect()}
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    want = {r[0]: r[2] for r in con.execute(similar_lines.SIMILAR_LINES_SQL).fetchall()}
    assert got == want and sum(got.values()) > 50
    assert max(met) < 100 * len(lines)


@pytest.mark.parametrize(
    "operator",
    [exact_copies.copy_groups, exact_copies.drop_copies, simhash.near_groups,
     repeated_passages.remove_repeats, similar_lines.drop_similar_lines],
)
def test_empty_tables_and_rows_without_id(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
    odd = rows_of([(None, "no id"), (7, None), (7, None), (8, "a b c " * 20)])
    assert len(operator(spark.createDataFrame(odd, SCHEMA)).collect()) >= 3
