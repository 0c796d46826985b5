"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords (runs of one to four
characters inside words, with word borders), and a linear softmax turns the average
into languages. Embeddings and softmax are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled texts. A part of the sample is held
back to set the temperature that makes scores probabilities, and the score under
which a prediction is rejected.

Embedding and softmax are both linear, so for prediction they are multiplied out to
one row of language scores per subword bucket; a task needs only that table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.common import text_sample

UNKNOWN = "und"
BUCKETS = 1 << 15
_STRETCH = 1 << 18


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all subwords, a long stretch of text at a time; nothing if it has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    codes = np.concatenate([[0], codes[(codes != 0) | (np.roll(codes, 1) != 0)], [0]]).astype(np.uint64)
    if not codes.any():
        return
    for first in range(0, len(codes), _STRETCH):
        part = codes[first : first + _STRETCH + 3]
        found = []
        for size in range(1, 5):
            count = min(_STRETCH, len(part) - size + 1)
            if count <= 0:
                break
            key = np.full(count, size, np.uint64)
            whole = part[:count] != 0 if size == 1 else np.ones(count, bool)
            for k in range(size):
                key = (key ^ part[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
                if 0 < k < size - 1:
                    whole &= part[k : k + count] != 0
            found.append((key[whole] >> np.uint64(20)) % np.uint64(BUCKETS))
        yield np.concatenate(found).astype(np.int64)


def _one_line(text: str) -> str:
    """One of the lines of a text, so that a model also learns how sure it can be of short texts."""
    lines = [line for line in text.splitlines() if line.strip()] or [""]
    return lines[zlib.crc32(text.encode()) % len(lines)]


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use, and how often each is."""
    counts = sum((np.bincount(b, minlength=BUCKETS) for b in subwords(text)), np.zeros(BUCKETS, np.int64))
    return np.flatnonzero(counts), counts[counts > 0]


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the prediction is accepted."""
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subwords(text or "") if self.languages else ():
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        if not n:
            return UNKNOWN, 0.0, False
        p = _softmax((total / n + self.bias) * self.temperature)
        return self.languages[int(p.argmax())], float(p.max()), bool(p.max() >= self.least_score)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dims: int = 8, epochs: int = 6, rate: float = 2.0) -> LanguageModel:
    """Fit a model to subword counts and their languages. Every fifth text only calibrates.

    Predictions are rejected under the score that all but one in a thousand right
    predictions of the calibration texts reach, and never at 0.5 or above.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    y = np.array([languages.index(label) for label in labels])
    rows = [(at, (n / max(1, n.sum())).astype(np.float32)) for at, n in texts]
    rng = np.random.default_rng(7)
    embed = rng.normal(0, 0.1, (BUCKETS, dims))
    out, bias = rng.normal(0, 0.1, (dims, len(languages))), np.zeros(len(languages))
    fit = [i for i in range(len(rows)) if i % 5 or len(rows) < 50]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fit):
            at, share = rows[i]
            mean = share @ embed[at]
            error = _softmax(mean @ out + bias)
            error[y[i]] -= 1
            embed[at] -= step * 10 * np.outer(share, out @ error)
            out -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.01 * error
    table = embed @ out
    check = [i for i in range(len(rows)) if i % 5 == 0]
    scores = np.array([rows[i][1] @ table[rows[i][0]] + bias for i in check])
    grid = 2.0 ** np.arange(-3, 4.1, 0.25)
    loss = [-np.log(np.maximum(_softmax(scores * t)[np.arange(len(check)), y[check]], 1e-9)).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    p = _softmax(scores * temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == y[check]]
    least = min(0.5, float(np.quantile(right, 0.001))) if len(right) else 0.0
    return LanguageModel(languages, table.astype(np.float32), bias, temperature, least)


def fit_languages(
    docs: DataFrame, sample: int = 2500, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """A model of the languages of ``docs``, from ``sample`` different labelled texts chosen by hash.

    Each gives its whole text and one of its lines. Rows without a language or text
    are left out. What reaches the driver is bounded: subword counts over ``BUCKETS``
    buckets for twice ``sample`` texts.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = [subword_counts(part) for t in frame["text"] for part in (t, _one_line(t))]
            yield pd.DataFrame(
                {
                    "lang": np.repeat(frame["lang"].to_numpy(), 2),
                    "buckets": [at.astype("<i4").tobytes() for at, _ in counts],
                    "counts": [n.astype("<i4").tobytes() for _, n in counts],
                }
            )

    some = text_sample(known, sample, "lang")
    rows = some.mapInPandas(counted, "lang string, buckets binary, counts binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.buckets), bytes(r.counts)))
    order = np.random.default_rng(1).permutation(len(rows))
    chosen = [rows[i] for i in order if rows[i].buckets]
    texts = [(np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.counts, "<i4")) for r in chosen]
    return train(texts, [r.lang for r in chosen])


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang, score, accepted`` of a text column.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted;
    so is everything if the model was fitted without labelled rows.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    return predict(text)
