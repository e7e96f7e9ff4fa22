"""Text quality scores learned from trusted good texts and unlabelled ones.

Only texts known to be good serve as examples; everything else is unlabelled and
may be either.  The classifier minimises the unbiased risk of such data, whose
negative part is estimated as the unlabelled risk minus the share that good
texts cause, and is kept from falling below zero.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from holofoil.llm.common import small_batches

# Byte classes whose shares and successions describe how a text is written.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:", "!?", "|",
            "*#$%&@=+~^", "'\"()-/", "<>{}[]\\_`"]
CLASSES = len(_CLASSES) + 2  # also control characters, and bytes above 127
WIDTH = CLASSES * CLASSES + 5


def _byte_classes() -> np.ndarray:
    table = np.full(256, CLASSES - 2, np.uint8)
    table[128:] = CLASSES - 1
    for number, chars in enumerate(_CLASSES):
        table[list(chars.encode())] = number
    return table


def features(text: str, classes: np.ndarray) -> np.ndarray:
    """How a whole text is written: successions of byte classes, repeated words and lines, word length and size."""
    data = text.encode("utf-8", "surrogatepass")
    out = np.zeros(WIDTH, np.float32)
    if not data:
        return out
    codes = classes[np.frombuffer(data, np.uint8)]
    pairs = codes[:-1] * np.uint8(CLASSES) + codes[1:]
    out[:-5] = np.sqrt(np.bincount(pairs, minlength=CLASSES * CLASSES)[:CLASSES * CLASSES] / len(data))
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    out[-5] = sum(map(eq, words, words[1:])) / max(len(words), 1)
    out[-4] = len(set(words)) / max(len(words), 1)
    out[-3] = len(set(lines)) / max(len(lines), 1)
    out[-2] = np.log1p(len(data) / max(len(words), 1))
    out[-1] = np.log1p(len(data)) / 10
    return out


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
                            rate: float = 0.03, decay: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a logistic score that minimise the non-negative unbiased risk.

    ``prior`` is the share of good texts among the unlabelled.  When the
    estimated negative risk falls below zero, the step goes against it.
    """
    weights = np.zeros(good.shape[1] + 1)
    good, unlabelled = (np.hstack([x, np.ones((len(x), 1))]) for x in (good, unlabelled))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def sigmoid(x):
        return 1 / (1 + np.exp(-np.clip(x, -50, 50)))

    for step in range(1, steps + 1):
        p, u = sigmoid(good @ weights), sigmoid(unlabelled @ weights)
        # Logistic loss: -log(p) for a text taken as good, -log(1 - p) for one taken as bad.
        as_good = good.T @ (p - 1) / len(good)
        as_bad = unlabelled.T @ u / len(unlabelled) - prior * (good.T @ p) / len(good)
        risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        slope = prior * as_good + as_bad if risk >= 0 else -as_bad
        slope[:-1] += decay * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


class QualityModel:
    """Standardised features and the weights of their logistic score."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray, weights: np.ndarray):
        self.centre, self.scale, self.weights = centre, scale, weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        margin = ((rows - self.centre) / self.scale) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _sampled(docs: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows, drawn by a hash of the id; rows without id are drawn by their text."""
    key = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))) if "text" in docs.columns else F.xxhash64("id")
    total = docs.count()
    limit = int(min(1.0, size / max(total, 1)) * (1 << 31))
    return docs.filter(key.bitwiseAND((1 << 31) - 1) < limit)


def _feature_rows(docs: DataFrame) -> np.ndarray:
    classes = _byte_classes()

    def run(batches):
        for batch in small_batches(batches, "text"):
            rows = [features(t, classes) for t in pc.fill_null(batch.column(0), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32()))], ["row"])

    rows = docs.select("text").mapInArrow(run, "row array<float>").collect()
    return np.array([r["row"] for r in rows], float).reshape(-1, WIDTH)


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample: int = 5000) -> QualityModel:
    """Learn from about ``sample`` trusted good texts and twice as many unlabelled ones.

    ``labels`` says which documents are good (1) or not (0).  The good ones are
    the positive examples; bad ones only count in the class prior, estimated as
    the share of good ones among the labelled.  With no good text at all, or no
    document, every score is the prior (one half if that is unknown, too).
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("mark")).filter("mark IS NOT NULL")
    prior = marks.agg(F.avg((F.col("mark") == 1).cast("double"))).first()[0]
    prior = min(max(0.5 if prior is None else prior, 0.01), 0.99)
    # The sample bounds what is broadcast.
    chosen = F.broadcast(_sampled(marks.filter("mark = 1").select("id").distinct(), sample))
    good, unlabelled = _feature_rows(texts.join(chosen, "id")), _feature_rows(_sampled(texts, 2 * sample))
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.append(np.zeros(WIDTH), np.log(prior / (1 - prior))))
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    weights = fit_positive_unlabelled((good - centre) / scale, (unlabelled - centre) / scale, prior)
    return QualityModel(centre, scale, weights)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for better text) to every row; a null text counts as empty."""
    rows = docs.drop("score")
    position, names, state, classes = rows.columns.index(text_column), rows.columns, vars(model), _byte_classes()

    def run(batches):
        known = QualityModel(**state)
        for batch in small_batches(batches, text_column):
            found = np.array([features(t, classes) for t in pc.fill_null(batch.column(position), "").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(known.score(found.reshape(-1, WIDTH)))], [*names, "score"])

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("score", DoubleType())]))
