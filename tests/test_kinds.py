"""Kinds of anomalies are named right on blocks that the classifier has not seen."""

import os

from pyspark.sql import functions as F

from tickloom.plans import kinds as K
from tickloom.plans import queries as Q
from tickloom.session import run_folder


def test_most_held_out_blocks_get_their_kind(spark, data_root):
    series = Q._series(spark, os.path.join(data_root, "sf0.1"))
    run = K.classify_kinds(spark, series, run_folder(spark, "kinds"))
    named = spark.read.parquet(run.predictions)
    truth = F.element_at(F.array(*map(F.lit, K.KIND_ORDER)), (F.col("block") % 9 + 1).cast("int"))
    complete = series.groupBy("symbol", F.floor(F.col("idx") / 200).alias("block")).count().where("count = 200 AND block % 5 = 4")
    assert named.count() == complete.count() >= 45
    right = named.where(F.col("kind") == truth).count()
    report = {(r.kind, r.predicted): r.blocks for r in spark.read.json(run.report).collect()}
    assert sum(n for (kind, predicted), n in report.items() if kind == predicted) == right
    assert right >= 0.8 * named.count(), report


def test_blocks_are_whole_and_start_at_zero(spark):
    series = spark.range(450).select(F.lit("A").alias("symbol"), F.col("id").alias("idx"), F.lit(1.0).alias("price"), F.lit(None).cast("double").alias("volume"))
    blocks = K.cut_blocks(series)
    assert [tuple(r) for r in blocks.groupBy("block").agg(F.min("idx"), F.max("idx")).orderBy("block").collect()] == [(0, 0, 199), (1, 0, 199)]
    assert K.shape_features(blocks).where("still < 0.99 OR burst <> 0").isEmpty()
