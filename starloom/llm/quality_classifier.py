"""Text quality from how well two compression dictionaries fit a document.

One zstandard dictionary is built from text labelled good, one from text
labelled bad.  A document is compressed with each; the difference of the two
sizes, normalised by its length, says which kind of text it resembles.  A
logistic curve fitted on other labelled rows turns the difference, together
with the compressed size itself (which tells endless repetition from prose),
into the probability that the document is good.

Whole texts are scored, block by block, so that the dictionaries weigh as much
at the end of a long document as at its start.  Only the fit uses a sample:
``sample_rows`` labelled documents at most, chosen by a hash of their id.

NULL and empty texts have no compressed size to compare and get the score that
the curve gives to a difference of zero.  Without labelled rows of both kinds
every document scores the share of good labels (0.5 without any).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored, text_bytes

BLOCK_BYTES = 2048


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights of the calibration curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, text: str | Column = "text") -> Column:
        """Probability that a text is good, between 0 and 1."""
        if not self.good:
            return F.lit(self.weights[-1])
        weights = np.array(self.weights)
        measure = _measure_with(self.good, self.bad)

        @F.arrow_udf("double")
        def calibrated(texts: pa.Array) -> pa.Array:
            return pa.array(_logistic(_features(measure(texts)) @ weights))

        return calibrated(text_bytes(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 12_000,
    dictionary_bytes: int = 32_768,
) -> QualityModel:
    """Fit on ``labels`` (doc_id, quality 0/1) and the ``docs`` (doc_id, text) they name.

    Two thirds of the sample feed the dictionaries, the rest the curve.
    """
    order = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"), order.alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(sample_rows)
    )
    sample = stored(
        docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id"), "quality-sample"
    )
    for_curve = F.pmod("draw", F.lit(3)) == 0
    # One block of each text, at a place its hash chooses, stands for it in a dictionary.
    blocks = F.greatest(F.ceil(F.octet_length("text") / BLOCK_BYTES), F.lit(1))
    at = F.pmod(F.xxhash64("draw"), blocks).cast("int") * BLOCK_BYTES + 1
    excerpts = (
        sample.where(~for_curve)
        .select("quality", "draw", F.substring(F.col("text"), at, F.lit(BLOCK_BYTES)).alias("block"))
        .toArrow()
        .sort_by("draw")
    )
    texts = {q: [] for q in (0, 1)}
    for quality, block in zip(excerpts["quality"].to_pylist(), excerpts["block"].to_pylist(), strict=True):
        if block:
            texts[quality].append(block)
    if not texts[0] or not texts[1]:
        share = sample.agg(F.avg("quality")).first()[0]
        return QualityModel(b"", b"", (0.5 if share is None else float(share),))
    good, bad = (_dictionary(texts[q], dictionary_bytes) for q in (1, 0))

    measure = _measure_with(good, bad)

    @F.arrow_udf("array<double>")
    def measured(column: pa.Array) -> pa.Array:
        return pa.array(list(measure(column)), pa.list_(pa.float64()))

    rows = sample.where(for_curve).select("quality", measured("text").alias("m")).toArrow()
    measures = np.array(rows["m"].to_pylist(), dtype=float).reshape(-1, 2)
    weights = _fit_logistic(_features(measures), np.array(rows["quality"].to_pylist(), dtype=float))
    return QualityModel(good, bad, tuple(weights))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-size:].ljust(8)


def _measure_with(good: bytes, bad: bytes):
    """A function from texts to rows of (size difference, size with the good dictionary), per byte."""

    def measure(texts: pa.Array) -> np.ndarray:
        compress = [
            zstandard.ZstdCompressor(
                level=3,
                dict_data=zstandard.ZstdCompressionDict(d),
                write_content_size=False,
                write_dict_id=False,
            ).compress
            for d in (good, bad)
        ]
        out = np.zeros((len(texts), 2))
        for row, text in enumerate(texts):
            view = memoryview(text.as_buffer())
            if not len(view):
                continue
            sizes = [0, 0]
            for start in range(0, len(view), BLOCK_BYTES):
                block = view[start : start + BLOCK_BYTES]
                sizes[0] += len(compress[0](block))
                sizes[1] += len(compress[1](block))
            out[row] = (sizes[1] - sizes[0]) / len(view), sizes[0] / len(view)
        return out

    return measure


def _features(measures: np.ndarray) -> np.ndarray:
    # Scaled so that all weights are of the order of one; one byte in twenty is a large difference.
    difference, size = measures[:, 0], measures[:, 1]
    return np.column_stack([20 * difference, 5 * size, 5 * size**2, np.ones(len(measures))])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    if len(y) == 0:
        return weights
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - ridge * weights)
        weights = weights + step
        if math.isclose(float(np.abs(step).max()), 0, abs_tol=1e-9):
            break
    return weights
