"""Labelled anomaly injection into positional price series.

A table of specs (symbol, spec_id, kind, start_idx, day_end, duration, magnitude,
recovery, vol_mult) is applied to a series table (symbol, idx, day, price,
volume): per symbol in ascending ``spec_id``, each spec acting on the prices and
volumes the previous ones left. Specs may overlap.

How it runs:

1. Specs are validated against the series lengths and given their geometry:
   shape span, volume span and multiplier, tail row and label span.
2. Specs whose rows overlap form a group. Order matters only inside a group: a tail
   rescales everything after it by one factor, so to later rows a group is that factor.
   Groups are therefore folded on their own, many at a time on all tasks, each in spec
   order. The fold finds each spec's base price and tail factor from the original prices at a
   few looked-up rows, and reduces the group to elementary segments: on each, the last
   shape covering it (if any), the product of later tail factors, and the
   product of volume multipliers.
3. A running product along each series carries the factors of earlier groups on.
4. One range join of the series with those segments (an equi-join on a position
   bucket) applies everything in a single pass, however much the specs overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shapes import shape_value_col, shape_value_py
from ..schemas import LABEL_COLUMNS, SERIES_COLUMNS


@dataclass(frozen=True)
class Kind:
    label: str
    duration: int | None
    magnitude: float | None
    recovery: float | None
    vol_mult: float
    vol_from_spec: bool


# The eight anomaly kinds: label text recorded for each, default duration,
# magnitude and recovery, and the volume multiplier (taken from the spec only for
# spoofing and closing imbalance).
KINDS: dict[str, Kind] = {
    "gap": Kind("gap_spike", None, 0.5, None, 8.0, False),
    "liquidity_halt": Kind("liquidity_halt", 15, None, None, 0.02, False),
    "momentum_ignition": Kind("momentum_ignition", 10, 0.05, 0.75, 4.0, False),
    "spoofing_oscillation": Kind("spoofing_oscillation", 10, 0.05, None, 5.0, True),
    "closing_imbalance": Kind("closing_balance", 10, 0.05, None, 5.0, True),
    "flash_crash": Kind("flash_crash", 50, 0.45, 0.75, 6.0, False),
    "flash_spike": Kind("flash_spike", 50, 0.45, 0.75, 6.0, False),
    "fat_finger": Kind("fat finger", None, 0.15, None, 15.0, False),
}

FIRST_LEG_MUST_FIT = ("momentum_ignition", "flash_crash", "flash_spike")


@dataclass(frozen=True)
class CustomKind:
    """A caller-supplied anomaly, run by the same engine as the built-in kinds.

    It covers ``duration`` rows from its start, or fewer at the end of a series. The caller
    gives Column expressions, with ``length`` the number of rows covered, ``m`` the magnitude and ``q`` the recovery:

    - ``shape(j, length, m, q)``: price of the row ``j`` rows after the start, as a multiple of the price at the start;
    - ``tail(length, m, q)``: level at which the series goes on, as such a multiple; None lets the old path resume;
    - ``volume(length, m, q)``: what volumes are multiplied by; None leaves them.
    """

    name: str
    label: str
    shape: Callable[[Column, Column, Column, Column], Column]
    tail: Callable[[Column, Column, Column], Column] | None = None
    volume: Callable[[Column, Column, Column], Column] | None = None
    duration: int = 10
    magnitude: float | None = None
    recovery: float | None = None
    vol_mult: float = 1.0
    vol_from_spec: bool = False


# Width of the position buckets used to range-join segments to series rows.
SEGMENT_BUCKET = 1 << 14
# About as many specs are folded in one call; neighbouring groups of a series stay together.
SPECS_PER_FOLD = 4096
GROUPS_TOGETHER = 256


def _per_kind(kind: Column, values: dict, default=None) -> Column:
    expr = None
    for k, v in values.items():
        v = v if isinstance(v, Column) else F.lit(v)
        expr = F.when(kind == k, v) if expr is None else expr.when(kind == k, v)
    return expr if default is None else expr.otherwise(default)


def _default(kind: Column, field: str, reg: dict | None = None) -> Column:
    return _per_kind(kind, {k: getattr(v, field) for k, v in (reg or KINDS).items()})


# --- validation and geometry --------------------------------------------------------------


def _registry(custom=()) -> dict:
    reg = dict(KINDS)
    reg.update({c.name: c for c in custom})
    return reg


def validate(specs: DataFrame, lengths: DataFrame, custom=()) -> DataFrame:
    """Specs (distinct rows) with ``n`` and ``reason``: null for a valid spec, else the
    first of unknown_kind, unknown_symbol, bad_duration, bad_start, bad_day_end."""
    kind = F.col("kind")
    reg = _registry(custom)
    d = F.coalesce(F.col("duration"), _default(kind, "duration", reg))
    s = F.col("start_idx")
    n = F.col("n")
    e = F.col("day_end")
    known = kind.isin(list(reg))
    bad_start = (kind != "closing_imbalance") & (
        s.isNull() | (s < 0) | (s >= n) | (kind.isin(list(FIRST_LEG_MUST_FIT)) & (s + d > n))
    )
    bad_day_end = (kind == "closing_imbalance") & (e.isNull() | (e < 1) | (e > n))
    reason = (
        F.when(~known, F.lit("unknown_kind"))
        .when(n.isNull(), F.lit("unknown_symbol"))
        .when(F.col("duration").isNotNull() & (F.col("duration") < 1), F.lit("bad_duration"))
        .when(bad_start, F.lit("bad_start"))
        .when(bad_day_end, F.lit("bad_day_end"))
    )
    return (
        specs.distinct()
        .join(lengths, "symbol", "left")
        .withColumn("reason", reason)
    )


def invalid_specs(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("symbol", "spec_id", "kind", "reason")


def geometry(valid: DataFrame, custom=()) -> DataFrame:
    """Fill defaults and add each spec's spans.

    Adds ``d``, ``m``, ``q``, ``v`` (filled parameters), ``s`` (effective start),
    ``shape_lo/shape_hi`` (rows whose price the shape sets), ``vol_lo/vol_hi`` and
    ``vmult``, ``tail_row`` (null when there is no tail or it lies past the end),
    ``d1`` (first leg length), ``family`` and the label ``type, start_idx, end_idx``.
    """
    kind = F.col("kind")
    n = F.col("n")
    reg = _registry(custom)
    g = valid.select(
        "symbol",
        "spec_id",
        "kind",
        "n",
        F.col("start_idx").alias("_start"),
        F.col("day_end").alias("e"),
        F.coalesce(F.col("duration").cast("long"), _default(kind, "duration", reg).cast("long")).alias("d"),
        F.coalesce(F.col("magnitude"), _default(kind, "magnitude", reg)).alias("m"),
        F.coalesce(F.col("recovery"), _default(kind, "recovery", reg)).alias("q"),
        F.when(
            kind.isin([k for k, v in reg.items() if v.vol_from_spec]),
            F.coalesce(F.col("vol_mult"), _default(kind, "vol_mult", reg)),
        ).otherwise(_default(kind, "vol_mult", reg)).alias("vmult"),
    )
    s, d, e = F.col("s"), F.col("d"), F.col("e")
    g = g.withColumn(
        "s",
        F.when(kind == "closing_imbalance", F.greatest(e - d, F.lit(0))).otherwise(F.col("_start")),
    )
    crash_end = F.least(s + d + F.greatest(d, F.lit(3)), n)
    shape_hi = _per_kind(
        kind,
        {
            "gap": s,
            "liquidity_halt": F.least(s + d, n),
            "momentum_ignition": F.least(s + 2 * d, n),
            "spoofing_oscillation": F.least(s + d, n),
            "closing_imbalance": e,
            "flash_crash": crash_end,
            "flash_spike": crash_end,
            "fat_finger": s + 1,
            **{c.name: F.least(s + d, n) for c in custom},
        },
    )
    g = g.withColumn("shape_lo", s).withColumn("shape_hi", shape_hi)
    hi = F.col("shape_hi")
    vol_hi = _per_kind(
        kind,
        {"gap": s + 1, "momentum_ignition": s + d},
        default=hi,
    )
    tail = _per_kind(
        kind,
        {
            "gap": s,
            "liquidity_halt": F.lit(None).cast("long"),
            "fat_finger": s + 1,
            **{c.name: F.lit(None).cast("long") for c in custom if c.tail is None},
        },
        default=hi,
    )
    label_end = _per_kind(
        kind,
        {"gap": s + 1, "liquidity_halt": s + d},
        default=hi,
    )
    family = _per_kind(
        kind,
        {
            "gap": F.lit(None).cast("string"),
            "liquidity_halt": "flat",
            "fat_finger": "flat",
            "spoofing_oscillation": "alternate",
            **{c.name: c.name for c in custom},
        },
        default=F.lit("ramp2"),
    )
    d1 = _per_kind(
        kind,
        {
            "closing_imbalance": e - s, "momentum_ignition": d, "flash_crash": d, "flash_spike": d,
        },
    )
    given = (hi - s, F.col("m"), F.col("q"))
    tail_mult = _per_kind(kind, {"": F.lit(None), **{c.name: c.tail(*given) for c in custom if c.tail}})
    volumes = _per_kind(kind, {c.name: c.volume(*given) for c in custom if c.volume} or {"": F.lit(None)}, F.col("vmult"))
    return (
        g.withColumn("tail_mult", tail_mult.cast("double"))
        .withColumn("vmult", volumes.cast("double"))
        .withColumn("vol_lo", s)
        .withColumn("vol_hi", vol_hi)
        .withColumn("tail_row", F.when(tail < n, tail))
        .withColumn("d1", d1.cast("long"))
        .withColumn("family", family)
        .withColumn("type", _default(kind, "label", reg))
        .withColumn("start_idx", s)
        .withColumn("end_idx", label_end)
        .drop("_start")
    )


def labels(geo: DataFrame) -> DataFrame:
    """One ground-truth interval ``[start_idx, end_idx)`` per valid spec."""
    return geo.select(*LABEL_COLUMNS)


# --- the ordered fold over specs ----------------------------------------------------------

FOLD_INPUT = [
    "symbol", "spec_id", "kind", "n", "s", "d", "m", "q", "vmult", "shape_lo", "shape_hi",
    "vol_lo", "vol_hi", "tail_row", "d1", "family", "p_s", "p_tail", "group", "tail_mult", "seen",
]

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("s", T.LongType()),
        T.StructField("d1", T.LongType()),
        T.StructField("r", T.LongType()),
        T.StructField("c1", T.DoubleType()),
        T.StructField("c2", T.DoubleType()),
        T.StructField("c3", T.DoubleType()),
        T.StructField("carry", T.DoubleType()),
        T.StructField("vmult", T.DoubleType()),
        T.StructField("group", T.LongType()),
        T.StructField("factor", T.DoubleType()),
    ]
)


def _levels(kind: str, b: float, m: float, q: float, s: int):
    """Shape constants (c1, c2, c3) and tail level of a built-in kind for base price ``b``."""
    if kind == "gap":
        return (None, None, None), b * (1 + m)
    if kind == "liquidity_halt":
        return (b, None, None), None
    if kind == "momentum_ignition":
        peak = b * (1 + m)
        target = peak - (peak - b) * q
        return (b, peak, target), target
    if kind == "spoofing_oscillation":
        return (b * (1 - m), b * (1 + m), None), b
    if kind == "closing_imbalance":
        target = b * (1 + m)
        return (b, target, target), target
    if kind == "flash_crash":
        trough = b * (1 - m)
        target = trough + (b - trough) * q
        return (b, trough, target), target
    if kind == "flash_spike":
        peak = b * (1 + m)
        target = peak - (peak - b) * q
        return (b, peak, target), target
    if kind == "fat_finger":
        return ((b * (1 - m) if s % 2 == 0 else b * (1 + m)), None, None), b
    raise ValueError(f"unknown kind {kind}")


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NA else v


def fold_specs(rows: list[dict]) -> list[dict]:
    """Segments of one group of overlapping specs, applied in order.

    ``rows`` carry the geometry plus ``p_s`` and ``p_tail``: the original prices at
    the start and tail rows. The segments join up from the group's first row to its last. One
    more, open at its end, stands for all rows after the group; its ``factor`` is what the group does to them.
    """
    done: list[dict] = []

    def price_before(x: int, original: float) -> float:
        start = 0
        val = original
        for pos in range(len(done) - 1, -1, -1):
            sp = done[pos]
            if sp["family"] is not None and sp["shape_lo"] <= x < sp["shape_hi"]:
                if sp["kind"] in KINDS:
                    val = shape_value_py(sp["family"], x, sp["s"], sp["d1"], sp["shape_hi"], *sp["c"])
                else:
                    val = sp["c"][0] * sp["seen"][x]
                start = pos + 1
                break
        for sp in done[start:]:
            if sp["tail_row"] is not None and sp["tail_row"] <= x:
                val *= sp["f"]
        return val

    for row in sorted(rows, key=lambda r: r["spec_id"]):
        sp = {k: _none(row[k]) for k in row}
        for k in ("s", "d1", "shape_lo", "shape_hi", "vol_lo", "vol_hi", "tail_row", "n"):
            if sp[k] is not None:
                sp[k] = int(sp[k])
        b = price_before(sp["s"], float(row["p_s"]))
        if sp["kind"] in KINDS:
            sp["c"], level = _levels(sp["kind"], b, sp["m"] or 0.0, sp["q"] or 0.0, sp["s"])
        else:
            sp["c"], level = (b, sp["m"], sp["q"]), b * (sp["tail_mult"] or 0.0)
            sp["seen"] = dict(sp["seen"] if sp["seen"] is not None else ())
        sp["f"] = 1.0
        if sp["tail_row"] is not None:
            a = price_before(sp["tail_row"], float(row["p_tail"]))
            sp["f"] = level / a if a != 0 else 1.0
        done.append(sp)

    cuts = {sp[k] for sp in done for k in ("shape_lo", "shape_hi", "vol_lo", "vol_hi", "tail_row") if sp[k] is not None}
    cuts |= {sp["tail_row"] + 1 for sp in done if sp["tail_row"] is not None}
    cuts = sorted(c for c in cuts if c <= done[0]["n"])
    out = []
    for lo, hi in zip(cuts, [*cuts[1:], None]):
        cover = None
        for pos in range(len(done) - 1, -1, -1):
            sp = done[pos]
            if sp["family"] is not None and sp["shape_lo"] <= lo < sp["shape_hi"]:
                cover = pos
                break
        carry = 1.0
        for sp in done[(cover + 1) if cover is not None else 0:]:
            if sp["tail_row"] is not None and sp["tail_row"] <= lo:
                carry *= sp["f"]
        vmult = 1.0
        for sp in done:
            if sp["vol_lo"] <= lo < sp["vol_hi"]:
                vmult *= float(sp["vmult"])
        seg = {"symbol": done[0]["symbol"], "lo": lo, "hi": hi, "carry": carry, "vmult": vmult,
               "family": None, "s": None, "d1": None, "r": None, "c1": None, "c2": None, "c3": None,
               "group": done[0]["group"], "factor": carry if hi is None else 1.0}
        if cover is not None:
            sp = done[cover]
            seg.update(family=sp["family"], s=sp["s"], d1=sp["d1"], r=sp["shape_hi"],
                       c1=sp["c"][0], c2=sp["c"][1], c3=sp["c"][2])
        out.append(seg)
    return out


def _fold_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    groups: dict[tuple, list[dict]] = {}
    for row in pdf.to_dict("records"):
        groups.setdefault((row["symbol"], row["group"]), []).append(row)
    segs = [seg for rows in groups.values() for seg in fold_specs(rows)]
    return pd.DataFrame(segs, columns=[f.name for f in SEGMENT_SCHEMA.fields])


def with_groups(geo: DataFrame) -> DataFrame:
    """Number the specs of each series by ``group``: specs whose rows, tail row included, overlap share one."""
    reach = F.greatest(F.col("shape_hi") - 1, F.col("vol_hi") - 1, F.coalesce("tail_row", F.col("s")))
    along = Window.partitionBy("symbol").orderBy("s", "spec_id")
    before = F.max(reach).over(along.rowsBetween(Window.unboundedPreceding, -1))
    opened = geo.withColumn("_new", F.when(F.col("s") <= before, 0).otherwise(1))
    return opened.withColumn("group", F.sum("_new").over(along).cast("long")).drop("_new")


def _point_prices(series: DataFrame, geo: DataFrame) -> DataFrame:
    """Original prices at each spec's start and tail rows (a few rows per spec)."""
    pts = (
        geo.select("symbol", F.col("s").alias("idx"))
        .unionByName(geo.where("tail_row IS NOT NULL").select("symbol", F.col("tail_row").alias("idx")))
        .distinct()
    )
    return (
        series.select("symbol", "idx", "price")
        .join(pts, ["symbol", "idx"], "left_semi")
        .dropDuplicates(["symbol", "idx"])
    )


def _custom_shape(c: CustomKind, x: Column, s: Column, r: Column, m: Column, q: Column) -> Column:
    return c.shape(x - s, r - s, m, q).cast("double")


def _seen_shapes(grouped: DataFrame, custom: tuple[CustomKind, ...]) -> DataFrame:
    """Per custom spec, its shape at the rows where specs of its group start or end, which is where the fold reads prices."""
    own = [c.name for c in custom]
    points = grouped.select(
        F.col("symbol").alias("_symbol"), F.col("group").alias("_group"), F.explode(F.array_compact(F.array("s", "tail_row"))).alias("x")
    ).distinct()
    here = (F.col("symbol") == F.col("_symbol")) & (F.col("group") == F.col("_group"))
    inside = (F.col("shape_lo") <= F.col("x")) & (F.col("x") < F.col("shape_hi"))
    value = _per_kind(F.col("kind"), {c.name: _custom_shape(c, F.col("x"), F.col("s"), F.col("shape_hi"), F.col("m"), F.col("q")) for c in custom})
    seen = grouped.where(F.col("kind").isin(own)).join(points, here & inside)
    return seen.groupBy("symbol", "spec_id").agg(F.map_from_entries(F.collect_list(F.struct("x", value.alias("value")))).alias("seen"))


def segments(series: DataFrame, geo: DataFrame, custom=()) -> DataFrame:
    """Elementary segments of every series with at least one valid spec."""
    prices = _point_prices(series, geo)
    at_s = prices.select("symbol", F.col("idx").alias("s"), F.col("price").alias("p_s"))
    at_t = prices.select("symbol", F.col("idx").alias("tail_row"), F.col("price").alias("p_tail"))
    grouped = with_groups(geo)
    if custom:
        grouped = grouped.join(_seen_shapes(grouped, custom), ["symbol", "spec_id"], "left")
    else:
        grouped = grouped.withColumn("seen", F.lit(None).cast("map<long,double>"))
    fold_in = grouped.join(at_s, ["symbol", "s"], "left").join(at_t, ["symbol", "tail_row"], "left")
    lengths = geo.groupBy("symbol").agg(F.max("n").alias("_n"))
    folds = geo.count() // SPECS_PER_FOLD + 1
    fold_of = F.pmod(F.xxhash64("symbol", F.floor(F.col("group") / GROUPS_TOGETHER)), F.lit(folds)).alias("_fold")
    local = fold_in.select(*FOLD_INPUT).groupBy(fold_of).applyInPandas(_fold_groups, SEGMENT_SCHEMA)
    along = Window.partitionBy("symbol").orderBy("group", F.col("hi").isNull(), "lo")
    earlier = F.coalesce(F.product("factor").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    carried = local.withColumn("carry", F.col("carry") * earlier).withColumn("_next", F.lead("lo").over(along))
    ended = carried.join(lengths, "symbol").withColumn("hi", F.coalesce("hi", "_next", "_n"))
    changes = F.col("family").isNotNull() | (F.col("carry") != 1) | (F.col("vmult") != 1)
    return ended.where(changes & (F.col("lo") < F.col("hi"))).drop("group", "factor", "_next", "_n")


def apply_segments(series: DataFrame, segs: DataFrame, bucket: int = SEGMENT_BUCKET, custom=()) -> DataFrame:
    """Apply segments to every row with one range join on (symbol, position bucket)."""
    seg_b = segs.withColumn(
        "_b",
        F.explode(F.sequence(F.floor(F.col("lo") / bucket), F.floor((F.col("hi") - 1) / bucket))),
    )
    rows = series.withColumn("_b", F.floor(F.col("idx") / bucket))
    cond = (
        (rows["symbol"] == seg_b["symbol"])
        & (rows["_b"] == seg_b["_b"])
        & (seg_b["lo"] <= rows["idx"])
        & (rows["idx"] < seg_b["hi"])
    )
    j = rows.join(seg_b, cond, "left")
    x = rows["idx"]
    shaped = shape_value_col(seg_b["family"], x, seg_b["s"], seg_b["d1"], seg_b["r"],
                             seg_b["c1"], seg_b["c2"], seg_b["c3"])
    for c in custom:
        own = seg_b["c1"] * _custom_shape(c, x, seg_b["s"], seg_b["r"], seg_b["c2"], seg_b["c3"])
        shaped = F.when(seg_b["family"] == c.name, own).otherwise(shaped)
    carry = F.coalesce(seg_b["carry"], F.lit(1.0))
    price = F.when(seg_b["family"].isNull(), rows["price"] * carry).otherwise(shaped * carry)
    volume = rows["volume"] * F.coalesce(seg_b["vmult"], F.lit(1.0))
    return j.select(
        rows["symbol"], rows["idx"], rows["day"], price.alias("price"), volume.alias("volume")
    )


# --- entry points -------------------------------------------------------------------------


def _lengths(series: DataFrame) -> DataFrame:
    return series.groupBy("symbol").agg((F.max("idx") + 1).cast("long").alias("n"))


def checked_specs(series: DataFrame, specs: DataFrame, custom=()) -> DataFrame:
    """Distinct specs with series length and validation reason."""
    return validate(specs, _lengths(series), custom)


def valid_geometry(
    series: DataFrame, specs: DataFrame, kinds: Iterable[str] | None = None, custom=()
) -> DataFrame:
    """Geometry of the valid specs, optionally restricted to some kinds."""
    checked = checked_specs(series, specs, custom)
    valid = checked.where(F.col("reason").isNull())
    if kinds is not None:
        valid = valid.where(F.col("kind").isin(list(kinds)))
    return geometry(valid, custom)


def inject(series: DataFrame, geo: DataFrame, distinct: bool = True, custom=()) -> DataFrame:
    """The changed series after applying the specs described by ``geo`` in spec order.

    ``series`` may hold repeated (symbol, idx) rows; they are collapsed first.
    The spec geometry and the segments are small; both are checkpointed in the
    shared folder, which cuts their lineage (lengths, lookups, the fold) so the
    final pass plans them as plain small tables and never recomputes the fold.
    """
    geo = geo.checkpoint(eager=True)
    segs = segments(series, geo, custom).checkpoint(eager=True)
    base = series.dropDuplicates(["symbol", "idx"]) if distinct else series
    return apply_segments(base.select(*SERIES_COLUMNS), segs, custom=custom)
