"""What the text classifiers share: a bounded sample of labelled rows, and scoring in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewarden.llm.common import texts_of

Scorer = Callable[[list[str]], np.ndarray]


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``doc_id``, ``label`` and whole ``text`` of at most ``per_class`` documents of each class.

    ``labels`` holds ``doc_id`` and ``label``. Rows are taken in the order of a hash of the
    id, so the sample is the same in each run. Labels other than 0 and 1 are left out.
    """
    chosen = None
    for value in (0, 1):
        part = (labels.where(F.col("label") == value).select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
                .where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = part if chosen is None else chosen.unionByName(part)
    # at most 2 * per_class ids of 12 bytes
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")


def with_score(docs: DataFrame, model, make: Callable[..., Scorer]) -> DataFrame:
    """``doc_id`` and ``score`` of every row; ``make(model)`` gives the function from texts to scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make(shared.value)
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(score(texts_of(b.column("text"))), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_scored(docs: DataFrame, model, make: Callable[..., Scorer],
                keep: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows whose score ``keep`` accepts, with all columns of ``docs`` as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make(shared.value)
        for b in batches:
            yield pc.filter(b, pa.array(keep(score(texts_of(b.column(at))))))

    return docs.mapInArrow(run, docs.schema)
