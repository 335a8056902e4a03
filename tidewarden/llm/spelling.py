"""Group spelling variants: words one edit apart, led to the form that is written most often."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewarden.llm.common import key_runs, run_bounds, stored, texts_of, tile_pairs

LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS = 7
MIN_COUNT = 2
RATIO = 10  # a form is written so many times as often as its variant
HELD_WORDS = 500_000  # different words that a task counts before it hands them on
TILE_ROWS = 2048
BLOCK = 32  # words compared with as many others at once
CELLS = 4_000_000  # characters compared at once, which makes blocks of very long words smaller
GROUP = ["kind", "part", "tile_a", "tile_b"]


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``word`` and ``n`` for all runs of Latin letters with at least ``min_chars`` of them, A-Z in lower case."""
    pattern = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for b in batches:
            for text in texts_of(b.column("text")):
                words.update(pattern.findall(lower_ascii(text)))
            if len(words) >= HELD_WORDS:
                yield counted(words)
                words = Counter()
        if words:
            yield counted(words)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """The code points of similarly long words, one row each and filled up with zeros, from the front and from the back."""

    def __init__(self, words: list[str]):
        self.sizes = np.array([len(w) for w in words])
        self.ahead, self.back = (np.array(w).view(np.uint32).reshape(len(words), -1) for w in (words, [w[::-1] for w in words]))

    def compare(self, a: slice, b: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The lengths of the common prefix and suffix of each word of ``a`` and each of ``b``, and whether one edit parts them.

        One inserted, deleted or replaced letter parts two words if their common prefix and
        suffix together reach the longer one's length less one. Words that are equal don't count.
        """
        prefix = (self.ahead[a, None] != self.ahead[None, b]).argmax(axis=2)
        suffix = (self.back[a, None] != self.back[None, b]).argmax(axis=2)
        return prefix, suffix, prefix + suffix >= np.maximum(self.sizes[a, None], self.sizes[b]) - 1


def parts_of(word: Column, size: Column, shorter: Column) -> list[Column]:
    """What a word of ``size`` letters shares with a near one when the shorter of both has ``shorter`` letters.

    The edit lies in one of three parts, and the rest is equal: the first two thirds, the last
    two thirds, or the first and the last third.
    """
    third = _third(shorter).cast("int")
    rest = (shorter - third).cast("int")
    return [word.substr(F.lit(1), rest), word.substr(size - rest + 1, rest),
            F.concat(word.substr(F.lit(1), third), word.substr(size - third + 1, third))]


def _third(size):
    """A third of a length, rounded, of a number or a column."""
    return (size + 1 - (size + 1) % 3) / 3


def links_of(words: list[str], kind: int, groups: np.ndarray, tiles: np.ndarray, crossed: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of rows one edit apart within the runs of equal ``groups``, compared block by block.

    ``kind`` is three times the shorter word's length, plus the number of the part by which words
    were dealt (see ``parts_of``). A pair that shares several parts counts with the first only. In ``crossed`` groups two tiles
    meet, whose own pairs are found elsewhere.
    """
    size, part = divmod(kind, 3)
    rest = size - int(_third(size))
    letters, last, rows = Letters(words), np.searchsorted(groups, groups, "right"), np.arange(len(words))
    block = int(np.clip((CELLS / (size + 1)) ** 0.5, 1, BLOCK))
    for lo in range(0, len(words), block):
        a = slice(lo, min(lo + block, len(words)))
        for start in range(lo, int(last[a.stop - 1]), block):
            b = slice(start, start + block)
            prefix, suffix, near = letters.compare(a, b)
            near &= (prefix >= rest if part == 0 else (prefix < rest) & (suffix >= rest if part == 1 else suffix < rest))
            near &= (groups[a, None] == groups[b]) & (rows[a, None] < rows[b])
            i, j = np.nonzero(near)
            i, j = i + lo, j + start
            own = (np.minimum(letters.sizes[i], letters.sizes[j]) == size) & (~crossed[i] | (tiles[i] != tiles[j]))
            yield from zip(i[own].tolist(), j[own].tolist())


def near_words(words: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Each word's number of near words and the most frequent of them: ``word``, ``n_near``, ``near_n`` and ``near``.

    ``words`` holds different words and their ``n``. Only words that share one of three parts
    are compared, and no near one is missed. Words without near ones have no row.
    """
    size = F.length("word")
    keys = [F.struct((3 * m + i).cast("int").alias("kind"), F.xxhash64(part).alias("part"))
            for m in (size, size - 1) for i, part in enumerate(parts_of(F.col("word"), size, m))]
    dealt = words.select("word", F.col("n").alias("times"), F.explode(F.array(*keys)).alias("k")).select("word", "times", "k.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in key_runs(batches, GROUP):
            kinds = run_bounds(t, ["kind"])
            found: dict[str, list] = {}
            for lo, hi in zip(kinds[:-1].tolist(), kinds[1:].tolist()):
                own = t.slice(lo, hi - lo)
                bounds = run_bounds(own, GROUP)
                groups = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                names, counts = own.column("word").to_pylist(), own.column("times").to_pylist()
                crossed = own.column("tile_a").to_numpy() != own.column("tile_b").to_numpy()
                for pair in links_of(names, own.column("kind")[0].as_py(), groups, own.column("tile").to_numpy(), crossed):
                    for i, j in (pair, pair[::-1]):
                        seen = found.setdefault(names[i], [0, (1, "")])
                        seen[0] += 1
                        seen[1] = min(seen[1], (-counts[j], names[j]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array([s[0] for s in found.values()], pa.int64()),
                 pa.array([-s[1][0] for s in found.values()], pa.int64()), pa.array([s[1][1] for s in found.values()], pa.string())],
                ["word", "n_near", "near_n", "near"])

    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (tile_pairs(dealt, ["kind", "part"], "word", tile_rows).select(*GROUP, "tile", "word", "times")
            .mapInArrow(run, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"))


def roots_of(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` reaches when ``form`` is followed from word to word.

    Counts grow at each step, so there are no circles, and each pass doubles the steps taken.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "word-roots")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """All words of the corpus with the more usual form that each is a variant of.

    ``docs`` needs ``text``; other columns are ignored and NULL texts have no words. Words are
    runs of Latin letters, A-Z in lower case, with at least ``min_chars`` letters and
    ``min_count`` occurrences. Two are near if one inserted, deleted or replaced letter parts
    them. Returns ``word``, ``form`` (its near word with the largest count, ties to the first in
    code-point order, if that is at least ``ratio`` times its own), ``root`` (the last form when
    forms are followed on, the word itself if it has none), its count ``n``, ``n_near`` and
    ``form_n``. Repeated rows count each time; an empty input gives an empty result.
    """
    words = stored(word_counts(docs, min_chars).where(F.col("n") >= min_count), "words")
    usual = F.col("near_n") >= ratio * F.col("n")
    found = stored(words.join(near_words(words), "word", "left")
                   .select("word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(usual, F.col("near_n")).alias("form_n")), "near-words")
    return (found.join(roots_of(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
