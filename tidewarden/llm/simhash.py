"""Near-duplicate documents by SimHash fingerprints, compared through distances to pivot fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import groups_of_matrix, key_runs, read_table, run_bounds, stored, texts_of, tile_pairs
from tidewarden.llm.components import connected_components

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
PIVOTS = 16
TILE_ROWS = 1024


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the XXH64 of every word shingle, repeats included.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words
    than a shingle counts as one shingle, a text without words has fingerprint 0. A bit
    is set when more than half of the shingle hashes have it set.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, windows), repeat(SEED)), "<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the 64 bits as a signed long) of every document; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in texts_of(b.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def pivot_table(bits: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Hamming distance of each fingerprint to each pivot, one row per pivot.

    Pivot k has bit i set when k and i share an odd number of set bits: any two pivots
    differ in half of their bits, so each distance tells something new.
    """
    k, i = np.arange(1, pivots + 1, dtype=np.uint64)[:, None], np.arange(64, dtype=np.uint64)
    odd = (np.bitwise_count(k & i) & 1).astype(np.uint64)
    refs = (odd << i).sum(axis=1, dtype=np.uint64)
    return np.bitwise_count(bits[None, :] ^ refs[:, None]).astype(np.int8)


def _near(bits: np.ndarray, a: np.ndarray, b: np.ndarray, table: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (a, b) of rows differ in at most ``max_bits`` bits: pivots discard, the bits decide."""
    left = np.arange(len(a))
    for distance in table:
        left = left[np.abs(distance[a[left]] - distance[b[left]]) <= max_bits]
    return left[np.bitwise_count(bits[a[left]] ^ bits[b[left]]) <= max_bits]


def _links(bits: np.ndarray, reps: np.ndarray, bounds: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the rows of each run: every near pair of short runs, a spanning star per group of long ones."""
    table, sizes = pivot_table(bits), np.diff(bounds)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    short = sizes <= 32
    ends = np.repeat(np.where(short, bounds[1:], bounds[:-1]), sizes)  # rows of long runs pair with nothing here
    for step in range(1, int(sizes[short].max(initial=1))):
        a = np.flatnonzero(np.arange(len(bits)) + step < ends)
        hit = a[_near(bits, a, a + step, table, max_bits)]
        found.append((reps[hit], reps[hit + step]))
    for lo, hi in zip(bounds[:-1][~short], bounds[1:][~short]):
        own, dist = bits[lo:hi], table[:, lo:hi]
        close = np.abs(dist[0][:, None] - dist[0]) <= max_bits
        for d in dist[1:]:
            close &= np.abs(d[:, None] - d) <= max_bits
        a, b = np.nonzero(close)
        close[a, b] = np.bitwise_count(own[a] ^ own[b]) <= max_bits
        root = groups_of_matrix(close)
        found.append((reps[lo:hi], reps[lo:hi][root]))
    a, b = (np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else ((), ())))
    return a[a != b], b[a != b]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of representatives that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` has one row per fingerprint: ``fp`` and ``rep``. The 64 bits are cut into
    ``max_bits`` + 2 blocks; two near fingerprints agree in at least two whole blocks, so
    only rows that share two blocks are compared, and none is missed.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(cuts, cuts[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]
    dealt = prints.select("fp", "rep", F.posexplode(F.array([F.lit(m).cast("long") for m in masks])).alias("part", "mask"))
    dealt = dealt.select("fp", "rep", "part", F.col("fp").bitwiseAND(F.col("mask")).alias("shared"))
    keys = ["part", "shared"]
    group = [*keys, "tile_a", "tile_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in key_runs(batches, group):
            a, b = _links(t.column("fp").to_numpy().view(np.uint64), t.column("rep").to_numpy(),
                          run_bounds(t, group), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return tile_pairs(dealt, keys, "fp", TILE_ROWS).select(*group, "fp", "rep").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints reach each other in steps of at most ``max_bits`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` reachable.
    Texts without words share fingerprint 0 and so one group. A row with a NULL
    ``doc_id`` links with nothing and has a NULL ``component_id``. An empty input gives
    an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct")
    parts = connected_components(fingerprint_links(distinct, max_bits))
    roots = (distinct.join(parts, F.col("rep") == F.col("node"), "left")
             .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(roots, "fp", "left")
            .select("doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_first_of_groups(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest ``doc_id``, with all its columns.

    Rows repeated under one ``doc_id`` count as one document, of which one row stays;
    rows with a NULL ``doc_id`` all stay.
    """
    later = near_duplicates(docs, max_bits, shingle_words).where("doc_id > component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, so that one of each group can be kept."""
    return (near_duplicates(read_table(spark, data_dir, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))
