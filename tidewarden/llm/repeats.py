"""Find stretches of a text that repeat the same words over and over, and cut them down to one round."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewarden.llm.common import texts_of

MIN_WORDS = 6
MIN_ROUNDS = 4
SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of ``a`` and ``b`` are equal."""
    at, step, n = 0, 32, min(len(a), len(b))
    while at < n:
        stop = min(at + step, n)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, 2 * step
    return n


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> list[tuple[int, int, int]]:
    """Maximal runs (start, length, period) of a row of word numbers, ordered by start and period.

    A run's words repeat at its smallest period, at least ``min_rounds`` (3 or more) times and
    over ``min_words`` words. Squares are caught at distances from ``size`` up to twice that,
    with ``size`` 1, 2, 4 and so on: each completed block of ``size`` words becomes a catcher,
    and every word appended later ends a suffix of ``size`` words, which is compared with the
    one catcher at such a distance. Numpy makes these comparisons for all appended words at
    once. A square then grows to both sides and becomes a run; squares inside a run of a
    smaller period belong to that run.
    """
    n = len(words)
    runs: list[tuple[int, int, int]] = []
    names, size = words.astype(np.uint64), 1  # names[i] stands for the ``size`` words from i on
    while min_rounds * size <= n:
        # the catcher of the suffix that starts at i is the block before the one that i lies in
        caught = names[size:] == np.repeat(names[::size], size)[:len(names) - size]
        # a run holds so many whole blocks that min_rounds - 2 in a row match at its period
        opens = caught.copy()
        opens[size:] &= ~caught[:-size]
        for k in range(1, min_rounds - 2):
            opens[:-k * size] &= caught[k * size:]
            opens[-k * size:] = False
        at = np.flatnonzero(opens) + size
        if len(at) and runs:
            starts, ends = np.array(sorted((s, s + length) for s, length, _ in runs)).T
            covered = np.append(np.maximum.accumulate(ends), 0)[np.searchsorted(starts, (at // size - 1) * size, "right") - 1]
            at = at[covered < at + size]
        found = set()
        for i in at.tolist():
            block = (i // size - 1) * size
            start = block - agreeing(words[:block][::-1], words[:i][::-1])
            length = i + agreeing(words[block:], words[i:]) - start
            if length >= max(min_words, min_rounds * (i - block)):
                found.add((start, length, i - block))
        runs += found
        mixed = names[:-size] * np.uint64(0x9E3779B97F4A7C15)
        names = (mixed ^ mixed >> np.uint64(31)) + names[size:] * np.uint64(0xD6E8FEB86659FD93)
        size *= 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeated_stretches(docs: DataFrame, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> DataFrame:
    """Every document's runs of repeated words, and its text with each run cut down to its first round.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs without
    ASCII white space, numbered from 0. Returns one row per input row, repeated ones too:
    ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period``, see ``find_runs``)
    and ``collapsed``, the words that no run holds after its first round, joined by single
    spaces. A text that is NULL or without words has no runs and an empty ``collapsed``. An
    empty input gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, found, texts = [], [], []
            for text in texts_of(b.column("text")):
                words = text.encode().split()
                counts.append(len(words))
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)),
                                 min_words, min_rounds)
                if runs:
                    again = np.zeros(len(words) + 1, np.int64)  # where repeated rounds begin and end
                    for start, length, period in runs:
                        again[start + period] += 1
                        again[start + length] -= 1
                    words = [w for w, k in zip(words, np.cumsum(again).tolist()) if not k]
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(RUN)), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run and digests of all runs and of the collapsed text.

    Digests show cheaply whether two versions of a corpus repeat themselves alike. Of equally
    long runs the first one counts, then the one of the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return (repeated_stretches(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
