"""Quality grades by ordinal regression on hashed text.

Graded ratings have an order but no distances, so one weight per hashed text feature
is shared by all grades, and ordered thresholds cut the summed weights into grades
(a cumulative-link model). It gives the probability of reaching each grade, and with
it the expected grade and the tail probability by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.common import text_sample

BUCKETS = 1 << 20
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def features(text: str | None) -> np.ndarray:
    """Buckets of the different words and signs of a text, and of how its words are shaped.

    Shares of signs, capitals, repeated words and short lines count as words of
    their own, so that texts are told apart by form as well.
    """
    text = text or ""
    tokens = _TOKEN.findall(text)
    n = max(1, len(tokens))
    words = Counter(t for t in tokens if t[0].isalnum())
    shares = {
        "signs": sum(not t[0].isalnum() for t in tokens) / n,
        "capitals": sum(c for t, c in words.items() if t.isupper() and len(t) > 1) / n,
        "again": sum(a == b for a, b in zip(tokens, tokens[1:], strict=False)) / n,
        "top": max(words.values(), default=0) / n,
    }
    found = {t.lower() for t in words} | {t for t in tokens if not t[0].isalnum()}
    found |= {f"<{name} {k}>" for name, share in shares.items() for k in range(1, 11) if share * 20 >= k}
    return np.unique(np.array([zlib.crc32(t.encode()) % BUCKETS for t in found] or [0], np.int64))


@dataclass
class GradeModel:
    """Shared weights and ordered thresholds; grade ``k`` is reached above ``thresholds[k - 1]``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str | None) -> np.ndarray:
        """Probability of reaching each grade above the lowest."""
        return _sigmoid(self.weights[features(text)].sum(dtype=np.float64) - self.thresholds)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    rows: list[np.ndarray],
    grades: np.ndarray,
    epochs: int = 20,
    rate: float = 0.3,
    decay: float = 1e-3,
    least_rows: int = 5,
) -> GradeModel:
    """Maximum likelihood by stochastic gradient steps scaled per weight (AdaGrad).

    Features in fewer than ``least_rows`` rated texts keep weight 0: they would only
    learn single texts by heart.
    """
    if rows:
        common = np.bincount(np.concatenate(rows), minlength=BUCKETS) >= min(least_rows, len(rows))
        rows = [r[common[r]] for r in rows]
    top = int(grades.max()) if len(grades) else 0
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1.0)
    cuts = np.linspace(-1, 1, top) if top > 1 else np.zeros(top)
    cut_seen = np.ones(top)
    rng = np.random.default_rng(3)
    for _ in range(epochs if top else 0):
        for i in rng.permutation(len(rows)):
            at, y = rows[i], int(grades[i])
            reach = np.concatenate([[1.0], _sigmoid(weights[at].sum() - cuts), [0.0]])
            slope = reach * (1 - reach)
            p = max(reach[y] - reach[y + 1], 1e-9)
            pull = (slope[y] - slope[y + 1]) / p
            g = -pull + decay * weights[at]
            seen[at] += g * g
            weights[at] -= rate * g / np.sqrt(seen[at])
            cut_pull = np.zeros(top)
            if y > 0:
                cut_pull[y - 1] = slope[y] / p
            if y < top:
                cut_pull[y] -= slope[y + 1] / p
            cut_seen += cut_pull**2
            cuts = np.maximum.accumulate(cuts - rate * cut_pull / np.sqrt(cut_seen))
    return GradeModel(weights.astype(np.float32), cuts)


def fit_grades(rated: DataFrame, sample: int = 6000, text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """A model of integer grades from 0, fitted to ``sample`` different rated texts chosen by hash.

    Rows without a grade are left out. The driver gets feature numbers of at most
    ``sample`` rows. A grade above all rated ones is never expected.
    """
    known = rated.where(F.col(grade_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")
    )

    def featured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            buckets = [features(t).astype("<i4").tobytes() for t in frame["text"]]
            yield pd.DataFrame({"grade": frame["grade"], "buckets": buckets})

    chosen = text_sample(known, sample, "grade")
    rows = chosen.mapInPandas(featured, "grade int, buckets binary").collect()
    rows.sort(key=lambda r: (r.grade, bytes(r.buckets)))
    return train([np.frombuffer(r.buckets, "<i4") for r in rows], np.array([r.grade for r in rows], int))


def rated_texts(docs: DataFrame, grades: DataFrame, sample: int = 6000) -> DataFrame:
    """``text, grade`` of ``sample`` different rated documents, those with the smallest text hashes.

    They are chosen by id and text hash alone; then only the chosen ids, ``sample`` at most, are sent
    to the documents. So the texts never move, however many ratings there are. Of documents with the
    same text and grade the one with the smallest id counts. ``grades`` holds ``doc_id, grade``.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("_hash"))
    chosen = (
        hashed.join(grades.where("grade IS NOT NULL"), "doc_id")
        .groupBy("_hash", "grade").agg(F.min("doc_id").alias("doc_id"))
        .orderBy("_hash", "grade").limit(sample).select("doc_id", "grade")
    )
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "grade")


def graded(text: Column, model: GradeModel, wanted: int) -> Column:
    """Struct ``expected_grade, tail_probability`` of a text column; the tail starts at grade ``wanted``.

    Null texts are graded like empty ones, and repeated rows alike. A grade that no rated text
    had has probability 0.
    """

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = [model.tails(t) for t in texts]
        return pd.DataFrame(
            {
                "expected_grade": [float(t.sum()) for t in tails],
                "tail_probability": [float(t[wanted - 1]) if 0 < wanted <= len(t) else float(wanted <= 0) for t in tails],
            }
        )

    return grade(text)
