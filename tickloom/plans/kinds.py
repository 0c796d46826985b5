"""Naming the kind of anomaly in a stretch of prices.

Different kinds call for different detectors, so a classifier learns the kinds from stretches of
real series into which one known anomaly each was written. It sees what an analyst sees:
how far and how fast prices moved, whether they came back, and how volume behaved meanwhile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import anomalies as AN

ROWS = 200
#: Kinds in the order in which blocks get them.
KIND_ORDER = [
    "flash_crash", "flash_spike", "gap", "liquidity_halt", "momentum_ignition", "spoofing_oscillation", "fat_finger",
    "closing_imbalance", "none",
]
#: Distances, in rows, over which price moves are compared.
STEPS = (1, 2, 5, 10, 20, 50)


@dataclass
class KindRun:
    model: str
    predictions: str
    report: str


def cut_blocks(series: DataFrame, rows: int = ROWS) -> DataFrame:
    """Complete blocks of ``rows`` positions as series of their own: ``symbol`` names the block, ``idx`` starts at 0.

    ``origin`` and ``block`` tell where a block comes from.
    """
    block = F.floor(F.col("idx") / rows)
    size = F.count(F.lit(1)).over(Window.partitionBy("origin", "block"))
    return (
        series.select(F.col("symbol").alias("origin"), block.alias("block"), (F.col("idx") % rows).alias("idx"),
                      F.lit(0).cast("long").alias("day"), "price", "volume")
        .withColumn("_size", size).where(F.col("_size") == rows).drop("_size")
        .withColumn("symbol", F.concat_ws(":", "block", "origin"))
    )


def block_specs(blocks: DataFrame) -> DataFrame:
    """One anomaly with default parameters per block, kind and start given by the block's number; every ninth has none."""
    b = F.col("block")
    kind = F.element_at(F.array(*map(F.lit, KIND_ORDER)), (b % len(KIND_ORDER) + 1).cast("int"))
    start, closing = 20 + (37 * b) % 61, F.col("kind") == "closing_imbalance"
    specs = blocks.select("symbol", "block").distinct().withColumn("kind", kind)
    return specs.select(
        "symbol", F.lit(1).alias("spec_id"), "kind", F.when(~closing, start).alias("start_idx"), F.when(closing, start + 10).alias("day_end"),
        F.lit(None).cast("int").alias("duration"), *[F.lit(None).cast("double").alias(c) for c in ("magnitude", "recovery", "vol_mult")],
    )


def shape_features(series: DataFrame) -> DataFrame:
    """One row per short series: its moves over several distances, its jumps and turns, and its volume in calm and busy spells."""
    along = Window.partitionBy("symbol").orderBy("idx")
    price, volume = F.when(F.col("price") > 0, F.log("price")), F.when(F.col("volume") > 0, F.log("volume"))
    rows = series.select("symbol", "idx", price.alias("p"), volume.alias("v"))
    rows = rows.select(
        "*", *[(F.col("p") - F.lag("p", n).over(along)).alias(f"m{n}") for n in STEPS],
        F.avg("v").over(along.rowsBetween(-9, 0)).alias("v10"), F.avg("v").over(along.rowsBetween(-49, 0)).alias("v50"),
    )
    rows = rows.withColumn("turn", F.greatest(F.lit(0.0), -F.col("m1") * F.lag("m1").over(along)))
    middle = F.percentile("v", 0.5)
    features = {
        **{f"{f.__name__}_{n}": f(f"m{n}") for n in STEPS for f in (F.min, F.max)},
        "net": F.max_by("p", "idx") - F.min_by("p", "idx"),
        "still": F.avg((F.abs("m1") < 1e-12).cast("double")),
        "jumps": F.sum((F.abs("m1") > 0.02).cast("double")),
        "turns": F.sum((F.col("turn") > 1e-3).cast("double")),
        "calm": F.min("v10") - middle, "busy": F.max("v10") - middle, "long_busy": F.max("v50") - F.min("v50"), "burst": F.max("v") - middle,
        "spread": F.percentile("v", 0.75) - F.percentile("v", 0.25),
    }
    return rows.groupBy("symbol").agg(*[F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in features.items()])


def train_kinds(examples: DataFrame, trees: int = 40):
    """A classifier of ``kind`` from all other columns but ``symbol``. The same examples give the same model."""
    inputs = [c for c in examples.columns if c not in ("symbol", "kind")]
    names = StringIndexer(inputCol="kind", outputCol="label", stringOrderType="alphabetAsc").fit(examples)
    # Trees differ by the features they try, not by drawn rows, which would depend on partitions.
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=5, bootstrap=False, featureSubsetStrategy="sqrt", maxBins=64)
    steps = [VectorAssembler(inputCols=inputs, outputCol="features"), forest, IndexToString(inputCol="prediction", outputCol="predicted", labels=names.labels)]
    return Pipeline(stages=steps).fit(names.transform(examples))


def classify_kinds(spark: SparkSession, series: DataFrame, out: str) -> KindRun:
    """Learn the kinds on four fifths of the blocks of ``series`` and name them on the others.

    Writes ``out/model``, ``out/predictions`` (symbol, block, kind) and ``out/report``: held-out blocks by true and predicted kind.
    """
    blocks = cut_blocks(series).checkpoint()
    specs = block_specs(blocks)
    changed = AN.inject(blocks, AN.valid_geometry(blocks, specs), distinct=False)
    known = blocks.select("symbol", "origin", "block").distinct().join(specs.select("symbol", "kind"), "symbol")
    features = shape_features(changed).join(known, "symbol").sort("symbol").checkpoint()
    held_out = F.col("block") % 5 == 4
    model = train_kinds(features.where(~held_out).drop("origin", "block"))
    model.save(f"{out}/model")
    named = model.transform(features.where(held_out)).select(F.col("origin").alias("symbol"), "block", "kind", "predicted").checkpoint()
    named.select("symbol", "block", F.col("predicted").alias("kind")).write.parquet(f"{out}/predictions")
    named.groupBy("kind", "predicted").agg(F.count(F.lit(1)).alias("blocks")).coalesce(1).write.json(f"{out}/report")
    return KindRun(f"{out}/model", f"{out}/predictions", f"{out}/report")
