"""Text quality by a linear model on n-gram indicators scaled by naive Bayes log-count ratios (NB-SVM)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import read_table, texts_of
from tidewarden.llm.labelled import keep_scored, labelled_sample, with_score

BUCKETS = 1 << 18
TWICE, THRICE = 0, 1
SAMPLE_PER_CLASS = 3000
THRESHOLD = 0.3
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


class _Buckets(dict):
    """Bucket of a token, computed once per task for the tokens met first."""

    def __missing__(self, token: str) -> int:
        shape = "U" if len(token) > 1 and token.isupper() else ""
        value = xxhash.xxh64_intdigest(shape + token.lower()) % BUCKETS
        if len(self) < 200_000:
            self[token] = value
        return value


def ngrams(text: str, buckets: _Buckets) -> np.ndarray:
    """Distinct buckets of the text's tokens and token pairs.

    Tokens are runs of letters, of digits and of marks, so that decorations, menus and
    separators are n-grams as well. Words in capitals differ from the same in small letters.
    Any token said twice in a row is one shared pair, and any said three times one shared triple.
    """
    found = TOKEN.findall(text)
    one = np.fromiter(map(buckets.__getitem__, found), np.int64, len(found))
    two = (one[:-1] * 1_000_003 + one[1:] * 7919 + 1) % BUCKETS
    present = np.zeros(BUCKETS, bool)
    present[one] = True
    present[two] = True
    twice = one[:-1] == one[1:]
    present[TWICE] |= twice.any()
    present[THRICE] |= (twice[:-1] & twice[1:]).any()
    return np.flatnonzero(present)


@dataclass
class QualityModel:
    """Weight of each n-gram bucket, and the scale and offset that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    scale: float
    offset: float

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        margins = np.array([_unit(f) * self.weights[f].sum() + self.bias for f in features])
        return 1 / (1 + np.exp(-np.clip(self.scale * margins + self.offset, -30, 30)))


def _unit(features: np.ndarray) -> float:
    return 1 / np.sqrt(max(len(features), 1))


def dual_coordinate_descent(rows: list[np.ndarray], signs: np.ndarray, costs: np.ndarray, ratios: np.ndarray,
                            passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Minimise the hinge loss of a linear model over the scaled indicators, one dual variable at a time.

    ``rows`` holds the set buckets of each text, whose indicators are scaled by ``ratios``
    and by one over the root of their number. ``costs`` bounds each dual variable.
    Returns the weights, already multiplied by the ratios, and the bias.
    """
    w, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    values = [_unit(r) * ratios[r] for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (values[i] @ w[rows[i]] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), costs[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                w[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return w * ratios, bias


def fit(features: list[np.ndarray], labels: np.ndarray, odds: float | None = None, cost: float = 1.0) -> QualityModel:
    """Fit the model on texts given by their n-gram buckets; ``labels`` are 1 for good texts and 0 for bad ones.

    A quarter of the texts is held back to turn margins into probabilities. ``odds`` says
    how many good texts there are for a bad one where the scores are used, if not as many
    as in the sample. With one
    class only, or no texts at all, every text gets that class's share as its score.
    """
    labels = np.asarray(labels, int)
    if len(set(labels.tolist())) < 2:
        share = labels.mean() if len(labels) else 0.5
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    held = np.arange(len(labels)) % 4 == 3 if len(labels) >= 40 else np.zeros(len(labels), bool)
    counts = np.ones((2, BUCKETS))
    for f, y in zip(features, labels):
        counts[y][f] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    fitted = np.flatnonzero(~held)
    weight = len(fitted) / 2 / np.maximum(np.bincount(labels[fitted], minlength=2), 1)
    weights, bias = dual_coordinate_descent([features[i] for i in fitted], 2 * labels[fitted] - 1,
                                            cost * weight[labels[fitted]], ratios)
    model = QualityModel(weights, bias, 1.0, 0.0)
    check = np.flatnonzero(held) if held.any() else fitted
    margins = np.array([_unit(features[i]) * weights[features[i]].sum() + bias for i in check])
    model.scale, model.offset = _logistic(margins, labels[check])
    if odds:
        model.offset += float(np.log(odds * (1 - labels).sum() / labels.sum()))
    return model


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and offset of a logistic curve through the margins, with softened targets as Platt proposed."""
    up, down = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (up + 1) / (up + 2), 1 / (down + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        v = np.maximum(p * (1 - p), 1e-9)
        h = np.array([[v @ margins**2 + 1e-3, v @ margins], [v @ margins, v.sum() + 1e-3]])
        da, db = np.linalg.solve(h, [(p - target) @ margins, (p - target).sum()])
        a, b = a - np.clip(da, -2, 2), b - np.clip(db, -2, 2)
    return float(a), float(b)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the model on at most ``per_class`` labelled documents of each class.

    ``labels`` holds ``doc_id`` and ``label`` (1 or 0); the texts are read whole and turned
    into n-gram buckets by the executors. Only the buckets reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for b in batches:
            found = [ngrams(t, buckets).astype(np.int32) for t in texts_of(b.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("label"), pa.array(found, pa.list_(pa.int32()))],
                ["doc_id", "label", "features"])

    rows = (labelled_sample(docs, labels, per_class)
            .mapInArrow(run, "doc_id long, label int, features array<int>").toArrow().sort_by("doc_id"))
    features = [x.values.to_numpy() for x in rows.column("features")]
    good, bad = labels.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    return fit(features, rows.column("label").to_numpy(), odds=good / bad if good and bad else None)


def scorer(model: QualityModel):
    """Function from texts to scores, to be called in tasks."""
    buckets = _Buckets()
    return lambda texts: model.score([ngrams(t, buckets) for t in texts])


def filter_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored ``threshold`` or more, with their columns as they are; a NULL text counts as empty."""
    return keep_scored(docs, model, scorer, lambda s: s >= threshold)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text; a NULL text counts as empty."""
    return with_score(docs, model, scorer)


def train_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit on the labelled documents outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").where("crc32(cast(doc_id AS string)) % 5 <> 0")
    return train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, to leave out junk; a fifth of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    return (score_documents(docs, train_on_labels(spark, docs, data_dir))
            .select("doc_id", F.expr("crc32(cast(doc_id AS string)) % 5 = 0").alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
