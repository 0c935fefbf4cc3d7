"""Text quality from compression with dictionaries of good and bad text.

Text like the good examples compresses better with a dictionary of them than
with one of bad examples.  The difference of the two sizes for each byte of
text, together with how well the text compresses at all (endless repetition
compresses too well), is turned into a probability by a logistic curve fitted
on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes compressed at a time.  Beyond some KB a text is its own dictionary.
PIECE = 2048


#: Bytes added to a text's length, so that a few bytes more or less don't decide on a short one.
SHORT = 200
#: Ordinary prose compresses to more than this share; above it the share says nothing.
PLAIN_RATIO = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over what they make of a text."""

    good: bytes
    bad: bytes
    weights: tuple[float, float]
    offset: float

    def measures(self, texts: list[str | None]) -> np.ndarray:
        """For each text the normalised size difference and the capped compression ratio."""
        packers = [
            zstandard.ZstdCompressor(
                level=3,
                dict_data=zstandard.ZstdCompressionDict(d, zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for d in (self.good, self.bad)
        ]
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            data = memoryview((text or "").encode())
            good, bad = (sum(len(p.compress(data[at : at + PIECE])) for at in range(0, len(data), PIECE)) for p in packers)
            out[i] = (bad - good) / (len(data) + SHORT), min((good + bad) / 2 / (len(data) + 1), PLAIN_RATIO)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each text."""
        return _curve(self.measures(texts) @ np.array(self.weights) + self.offset)


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[dict[int, list[str]], float]:
    """Texts of up to ``per_class`` bad (0) and good (1) documents, and the share of good labels.

    Which ones depends on hashes of their ids.  Ids with contradicting labels,
    NULL ids and labels, and empty texts are left out.
    """
    clear = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most")
    )
    share = clear.agg(F.avg("quality")).first()[0]
    order = [F.xxhash64("doc_id", F.lit("sample")), F.col("doc_id")]
    bad, good = (clear.where(F.col("quality") == q).orderBy(*order).limit(per_class).select("doc_id", "quality") for q in (0, 1))
    chosen = F.broadcast(bad.unionByName(good))  # at most 2 * per_class rows
    rows = docs.where(F.octet_length("text") > 0).join(chosen, "doc_id").groupBy("doc_id").agg(F.max("text").alias("text"), F.max("quality").alias("quality"))
    of: dict[int, list[str]] = {0: [], 1: []}
    for row in rows.orderBy(*order).collect():
        of[row["quality"]].append(row["text"])
    return of, 0.5 if share is None else share


def _dictionary(texts: list[str], others: list[str], size: int) -> bytes:
    """Up to ``size`` bytes, in even parts from all texts, each from a hashed place of its text.

    Lines that the other class has too tell nothing about quality.
    """
    shared = {line for t in others for line in t.split("\n")}
    each = size // len(texts) - 1
    parts = []
    for text in texts:
        own = "\n".join(line for line in text.split("\n") if line not in shared).encode()
        start = zlib.crc32(own) % max(len(own) - each + 1, 1)
        parts.append(own[start : start + each])
    return b"\n".join(parts)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000, dictionary_bytes: int = 112 << 10) -> QualityModel:
    """Fit on up to ``per_class`` labelled documents of either quality.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Every second document
    feeds the dictionaries of ``dictionary_bytes`` each; the others fit the
    curve.  With fewer than two documents of a class, every score is the share
    of good labels, or 0.5 without any.
    """
    of, share = labelled_sample(docs, labels, per_class)
    share = min(max(share, 0.01), 0.99)
    if min(map(len, of.values())) < 2:
        return QualityModel(b"", b"", (0.0, 0.0), float(np.log(share / (1 - share))))
    bad, good = (_dictionary(of[q][::2], of[1 - q], dictionary_bytes) for q in (0, 1))
    rest = [(t, q) for q, texts in of.items() for t in texts[1::2]]
    x = QualityModel(good, bad, (0.0, 0.0), 0.0).measures([t for t, _ in rest])
    y = np.array([q for _, q in rest], float)
    weights, offset = _logistic(x, y, np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean())))
    return QualityModel(good, bad, weights, offset)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[tuple[float, float], float]:
    """Weights and offset of a slightly regularised logistic curve, by Newton's method."""
    centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    rows = np.c_[(x - centre) / scale, np.ones(len(x))]
    beta, ridge = np.zeros(3), np.diag([1e-3, 1e-3, 1e-6]) * len(x)
    for _ in range(50):
        p = _curve(rows @ beta)
        slope = rows.T @ (weight * (y - p)) - ridge @ beta
        beta = beta + np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge, slope)
    weights = beta[:2] / scale
    return (float(weights[0]), float(weights[1])), float(beta[2] - weights @ centre)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is good; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([t if isinstance(t, str) else None for t in texts]))

    return score(text)
