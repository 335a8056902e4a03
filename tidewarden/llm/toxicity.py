"""Toxic text by a small convolutional network over hashed word embeddings, trained in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import read_table, texts_of
from tidewarden.llm.labelled import keep_scored, labelled_sample, with_score

TABLE_BITS = 17
DIMS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
SAMPLE_PER_CLASS = 3000
THRESHOLD = 0.7
SEGMENT_WORDS = 50_000
WORD = re.compile(r"[^\W\d_]+")

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to is that with for was by are this from",
    "de": "der die das und ist nicht ein eine zu den mit von auf",
    "fr": "le les des et est une du pour qui dans par sur pas",
    "es": "el los las y es una del por con para se lo como",
}
LANGUAGES = list(FUNCTION_WORDS)
_LANGUAGE_OF = {w: i + 1 for i, ws in enumerate(FUNCTION_WORDS.values()) for w in ws.split()}


class _Words(dict):
    """Packs a word's two embedding rows and its language, if it is a function word, into one integer."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word) % (1 << 2 * TABLE_BITS) | _LANGUAGE_OF.get(word, 0) << 2 * TABLE_BITS
        if len(self) < 200_000:
            self[word] = value
        return value


def words_of(text: str, words: _Words) -> np.ndarray:
    """The text's words in small letters, each packed into an integer."""
    found = WORD.findall(text.lower())
    return np.fromiter(map(words.__getitem__, found), np.int64, len(found))


def language_of(codes: np.ndarray) -> int:
    """Index + 1 in ``LANGUAGES`` of the language with most function words in the text, 0 without any."""
    counts = np.bincount(codes >> 2 * TABLE_BITS, minlength=len(LANGUAGES) + 1)
    counts[0] = 0
    return int(counts.argmax())


def _rows(codes: np.ndarray) -> np.ndarray:
    """Rows of the embedding table for each word: one in its first half, one in its second."""
    size = 1 << TABLE_BITS
    return np.stack([codes & size - 1, size + (codes >> TABLE_BITS & size - 1)], axis=1)


@dataclass
class ToxicityModel:
    """Embeddings, filters per width, output weights, and the logit at which each language counts as toxic.

    A word's vector joins two rows chosen by two hashes: another word shares both about
    never. Rows without a frequent word of the training texts are zero, so unknown words
    don't excite a filter.
    """

    table: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    out: np.ndarray
    out_bias: float = 0.0
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    def embed(self, codes: np.ndarray) -> np.ndarray:
        """Vectors of the words, followed by zeros for as many words as the widest filter looks ahead."""
        x = np.zeros((max(len(codes), 1) + max(WIDTHS) - 1, 2 * DIMS), np.float32)
        x[:len(codes)] = self.table[_rows(codes)].reshape(-1, 2 * DIMS)
        return x

    def pooled(self, codes: np.ndarray) -> np.ndarray:
        """Largest response of every filter over the whole text, read in segments that overlap by a filter's width."""
        best = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        for start in range(0, max(len(codes), 1), SEGMENT_WORDS):
            x = self.embed(codes[start:start + SEGMENT_WORDS + max(WIDTHS) - 1])
            best = np.maximum(best, np.concatenate([self.responses(x, k).max(axis=0) for k in WIDTHS]))
        return best

    def responses(self, x: np.ndarray, width: int) -> np.ndarray:
        n = len(x) - max(WIDTHS) + 1
        total = x[:n] @ self.filters[width][0]
        for j in range(1, width):
            total += x[j:n + j] @ self.filters[width][j]
        return total + self.biases[width]

    def logits(self, docs: list[np.ndarray]) -> np.ndarray:
        return np.array([self.pooled(d) @ self.out + self.out_bias for d in docs], float)

    def score(self, docs: list[np.ndarray]) -> np.ndarray:
        """Probability-like scores; ``THRESHOLD`` is where the text's language has its cut."""
        cut = self.cuts[[language_of(d) for d in docs]] if docs else np.zeros(0)
        z = self.logits(docs) - cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _start(docs: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> tuple[ToxicityModel, np.ndarray]:
    """Untrained model, and which embedding rows take part.

    The first component of a row starts from how much more often its words occur in toxic
    texts, as max pooling passes on too few words to find that from random vectors soon.
    """
    counts = np.zeros((2, 2 << TABLE_BITS))
    for d, y in zip(docs, labels):
        counts[y][np.unique(_rows(d))] += 1
    share = (counts + 2) / (np.bincount(labels, minlength=2)[:, None] + 4)
    known = counts.sum(axis=0) >= max(3, len(docs) // 300)  # rarer words tell single texts apart, not toxic ones
    table = rng.normal(0, 0.1, (2 << TABLE_BITS, DIMS)).astype(np.float32)
    table[:, 0] = np.clip(np.log(share[1] / share[0]), -2, 2) / 2
    table[~known] = 0
    filters = {k: rng.normal(0, 0.2, (k, 2 * DIMS, FILTERS)).astype(np.float32) for k in WIDTHS}
    biases = {k: np.zeros(FILTERS, np.float32) for k in WIDTHS}
    return ToxicityModel(table, filters, biases, np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)), known


def fit(docs: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.05,
        seed: int = 11) -> ToxicityModel:
    """Train on texts given as packed words; ``labels`` are 1 for toxic texts.

    Steps are scaled by AdaGrad. A quarter of the texts is held back to set each language's
    cut. With one class only, or no texts, the scores are low or high for all texts.
    """
    labels = np.asarray(labels, int)
    rng = np.random.default_rng(seed)
    held = np.arange(len(labels)) % 4 == 3 if len(labels) >= 40 else np.zeros(len(labels), bool)
    train = np.flatnonzero(~held)
    model, known = _start([docs[i] for i in train], labels[train], rng)
    if len(set(labels.tolist())) < 2:
        model.out[:] = 0
        model.out_bias = 5.0 if labels.any() else -5.0
        return model
    memory: dict[str, np.ndarray] = {}

    def move(name: str, values: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        m = memory.setdefault(name, np.full(values.shape, 1e-2, np.float32))
        m[rows] += gradient**2
        values[rows] -= rate * gradient / np.sqrt(m[rows])

    weight = len(train) / 2 / np.maximum(np.bincount(labels[train], minlength=2), 1)
    bias = np.array([model.out_bias], np.float32)
    for _ in range(epochs):
        order = rng.permutation(train)
        for at in range(0, len(order), batch):
            out, d_bias = np.zeros_like(model.out), 0.0
            filters = {k: np.zeros_like(f) for k, f in model.filters.items()}
            biases = {k: np.zeros_like(b) for k, b in model.biases.items()}
            touched, steps = [], []
            for i in order[at:at + batch]:
                x, rows = model.embed(docs[i]), _rows(docs[i])
                responses = [model.responses(x, k) for k in WIDTHS]
                peaks = [r.argmax(axis=0) for r in responses]
                pooled = np.concatenate([np.maximum(r[p, range(FILTERS)], 0) for r, p in zip(responses, peaks)])
                p = 1 / (1 + np.exp(-np.clip(pooled @ model.out + bias[0], -30, 30)))
                error = (p - labels[i]) * weight[labels[i]] / batch
                out += error * pooled
                d_bias += error
                back = error * model.out * (pooled > 0)
                for k, peak, g in zip(WIDTHS, peaks, back.reshape(len(WIDTHS), FILTERS)):
                    biases[k] += g
                    for j in range(k):
                        seen = x[peak + j]
                        filters[k][j] += seen.T * g
                        inside = np.flatnonzero((peak + j < len(docs[i])) & (g != 0))
                        touched.append(rows[(peak + j)[inside]].ravel())
                        steps.append((g[inside, None] * model.filters[k][j].T[inside]).reshape(-1, DIMS))
            move("out", model.out, out)
            move("bias", bias, np.array([d_bias], np.float32))
            for k in WIDTHS:
                move(f"filters{k}", model.filters[k], filters[k])
                move(f"biases{k}", model.biases[k], biases[k])
            rows, where = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(rows), DIMS), np.float32)
            np.add.at(total, where, np.concatenate(steps))
            move("table", model.table, total[known[rows]], rows[known[rows]])
    model.out_bias = float(bias[0])
    check = np.flatnonzero(held) if held.any() else train
    _calibrate(model, [docs[i] for i in check], labels[check])
    return model


def _calibrate(model: ToxicityModel, docs: list[np.ndarray], labels: np.ndarray) -> None:
    """Set each language's cut where fewest held-back texts are misjudged; a language with few texts takes the cut of all."""
    logits, langs = model.logits(docs), np.array([language_of(d) for d in docs])
    model.cuts[:] = best_cut(logits, labels)
    for lang in range(1, len(LANGUAGES) + 1):
        own = langs == lang
        if min(labels[own].sum(), (1 - labels[own]).sum()) >= 20:
            model.cuts[lang] = best_cut(logits[own], labels[own])


def best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the fewest errors."""
    order = np.argsort(logits)
    z, y = logits[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    edges = np.concatenate([[z[0] - 1], z, [z[-1] + 1]])
    gaps = np.where(errors == errors.min(), np.diff(edges), -1)
    at = int(gaps.argmax())
    return float(edges[at] + edges[at + 1]) / 2


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit the network on at most ``per_class`` labelled documents of each class, read whole.

    ``labels`` holds ``doc_id`` and ``label`` (1 is toxic). Executors turn the texts into
    packed words; only those reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for b in batches:
            found = [words_of(t, words) for t in texts_of(b.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("label"), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "label", "words"])

    rows = (labelled_sample(docs, labels, per_class).dropDuplicates(["text", "label"])  # copies would teach their own words
            .mapInArrow(run, "doc_id long, label int, words array<long>").toArrow().sort_by("doc_id"))
    return fit([x.values.to_numpy() for x in rows.column("words")], rows.column("label").to_numpy())


def scorer(model: ToxicityModel):
    """Function from texts to scores, to be called in tasks."""
    words = _Words()
    return lambda texts: model.score([words_of(t, words) for t in texts])


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored under ``threshold``, with their columns as they are; a NULL text counts as empty."""
    return keep_scored(docs, model, scorer, lambda s: s < threshold)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every whole text; a NULL text counts as empty."""
    return with_score(docs, model, scorer)


def train_on_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out third."""
    labels = read_table(spark, data_dir, "labels").where("crc32(cast(doc_id AS string)) % 3 <> 1")
    return train(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, to leave out abuse; a third of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    return (score_documents(docs, train_on_labels(spark, docs, data_dir))
            .select("doc_id", F.expr("crc32(cast(doc_id AS string)) % 3 = 1").alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
