"""Held-out accuracy of the language and quality models, and odd texts."""

import os

from pyspark.sql import functions as F

from tickloom.llm import language, quality, queries
from tickloom.llm.common import text_sample


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    got = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").toPandas()
    assert (got.lang_pred == got.lang).mean() > 0.98
    assert got.accepted.mean() > 0.98


def test_odd_texts_have_no_language(spark, sf001):
    known = [("the house of the man", "en"), ("das haus von dem mann", "de"), (None, "en"), ("x", None)] * 20
    model = language.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 3",), ("the man " * 100_000,)], "text string")
    got = [tuple(r.p) for r in odd.select(language.predicted_language(F.col("text"), model).alias("p")).collect()]
    assert got[:3] == [("und", 0.0, False)] * 3 and got[3][0] == "en"
    nothing = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("some text") == ("und", 0.0, False)


def test_quality_of_held_out_documents(spark, sf001):
    root = os.path.join(os.path.dirname(sf001), "sf0.1")
    tables = {t: spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels")}
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = tables["documents"].join(tables["labels"], "doc_id").withColumn("grade", grade).withColumn("good", good)
    model = quality.fit_grades(rated.where("doc_id % 4 <> 2"))
    got = rated.where("doc_id % 4 = 2").select("good", quality.graded(F.col("text"), model, 2).alias("g")).toPandas()
    kept = got.g.map(lambda g: g["tail_probability"] >= 0.3)
    assert kept[got.good].mean() > 0.95 and kept[~got.good].mean() < 0.4


def test_grades_that_were_never_given_are_not_expected(spark):
    texts = spark.createDataFrame([(None,), ("word",), ("word",)], "text string")
    for known in ([("a", None)], [("bad words", 0), ("poor words", 1), (None, 1)] * 9):
        model = quality.fit_grades(spark.createDataFrame(known, "text string, grade int"))
        assert texts.select(quality.graded(F.col("text"), model, 2).alias("g")).where("g.tail_probability = 0").count() == 3
        assert texts.limit(0).select(quality.graded(F.col("text"), model, 2)).count() == 0


def test_rated_texts_are_chosen_by_id(spark):
    docs = spark.createDataFrame([(i, f"text {i % 30}", "x") for i in range(90)] + [(None, "none", "x")], "doc_id long, text string, grade string")
    grades = spark.createDataFrame([(i, i % 2 if i < 80 else None) for i in range(200)], "doc_id long, grade int")
    rated = sorted(map(tuple, quality.rated_texts(docs.drop("grade"), grades, 1000).collect()))
    assert rated == sorted({(f"text {i % 30}", i % 2) for i in range(80)})
    assert sorted(map(tuple, quality.rated_texts(docs.drop("grade"), grades, 7).collect()))[0] in rated


def test_copies_do_not_fill_the_sample(spark):
    rows = [(f"text {i}", "en") for i in range(50)] + [(f"text {i % 50}", "de") for i in range(5000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = [sorted(map(tuple, text_sample(d, 60, "lang").collect())) for d in (docs, docs.repartition(7))]
    assert got[0] == got[1] and len(set(got[0])) == len(got[0]) == 60
    assert len(text_sample(docs, 1000, "lang").collect()) == 100
