"""Score documents by an n-gram language model of the whole corpus with stupid backoff."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import read_table, stored, texts_of

ORDER = 3  # words in the longest n-gram
BACKOFF = 0.4
LEAST_COUNT = 2  # an n-gram seen less often counts as not seen, so that no text vouches for itself
BLOCK_WORDS = 2_000_000  # words of neighbouring documents that are counted together before they are shuffled
PART_WORDS = 4_000_000  # words of the corpus for each part of the count tables
SPARE_BITS = 24  # of a hash, beyond those that number the corpus's words: one n-gram in 16 million shares its hash with another
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BLOCKS = "doc_ids array<long>, sizes array<int>, vocabulary binary, words binary"
NGRAMS = "length int, part int, block long, ngrams binary, n binary"
COUNTS = "block long, length int, part int, n binary"


def words_of(text: str) -> list[str]:
    """Words in small letters: runs without white space."""
    return text.lower().split()


def hashes_of(text: str) -> np.ndarray:
    """A 64-bit hash of each word of the text, which stands for the word from here on."""
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def packed(values: np.ndarray) -> bytes:
    """Compressed integers: first the lowest byte of each, then the next ones, which are mostly zero."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The integers that went into ``packed``."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def corpus_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Blocks of whole documents: ``doc_ids``, their ``sizes`` in words, and the hashes of their words.

    ``vocabulary`` holds each different hash once, the most frequent first, and ``words`` their
    places in it, which takes some two and a half bytes a word. A document longer than a block has its own.
    """
    def block(ids: list[int | None], held: list[np.ndarray]) -> pa.RecordBatch:
        different, place, n = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([[len(h) for h in held]], pa.list_(pa.int32())),
             pa.array([packed(different[order])]), pa.array([packed(rank[place])])], ["doc_ids", "sizes", "vocabulary", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, size = [], [], 0
        for b in batches:
            for i, text in zip(b.column("doc_id").to_pylist(), texts_of(b.column("text"))):
                ids.append(i)
                held.append(hashes_of(text))
                size += len(held[-1])
                if size >= block_words:
                    yield block(ids, held)
                    ids, held, size = [], [], 0
        if held:
            yield block(ids, held)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


def block_ngrams(row: dict, order: int, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 1 to ``order``: the length, the places where such an n-gram ends, and their hashes of ``bits`` bits."""
    words = unpacked(row["vocabulary"])[unpacked(row["words"])]
    sizes = np.array(row["sizes"], np.int64)
    before = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # words before it in its document
    grams = words
    for length in range(1, order + 1):
        if length > 1:
            grams = np.concatenate([words[:1], grams[:-1] * MULTIPLIER + words[1:]])
        ends = np.flatnonzero(before >= length - 1)
        yield length, ends, grams[ends] >> np.uint64(64 - bits)


def ngram_lists(blocks: DataFrame, order: int, bits: int, parts: int) -> DataFrame:
    """Every different n-gram of each block with its count there, in ``parts`` ranges of hashes."""
    bounds = np.array([(p << bits) // parts for p in range(1, parts)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in (r for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
                for length, _, grams in block_ngrams(row, order, bits):
                    different, n = np.unique(grams, return_counts=True)
                    cuts = [0, *np.searchsorted(different, bounds), len(different)]
                    rows = [(length, p, row["block"], packed(np.diff(different[s:e], prepend=np.uint64(0))), packed(n[s:e]))
                            for p, (s, e) in enumerate(zip(cuts, cuts[1:])) if e > s]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["length", "part", "block", "ngrams", "n"]).cast(
                            pa.schema([("length", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("ngrams", pa.binary()), ("n", pa.binary())]))

    return blocks.mapInArrow(run, NGRAMS)


def corpus_counts(ngrams: DataFrame) -> DataFrame:
    """The corpus's count of every n-gram in ``ngrams``, in the same order for each block, length and part."""
    def count(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpacked(x), dtype=np.uint64) for x in table.column("ngrams").to_pylist()]
        own = np.concatenate([unpacked(x) for x in table.column("n").to_pylist()])
        _, place = np.unique(np.concatenate(lists), return_inverse=True)
        total = np.bincount(place, own)[place].astype(np.int64)  # doubles are exact up to 2^53
        cuts = np.cumsum([len(x) for x in lists])[:-1]
        return table.select(["block", "length", "part"]).append_column("n", pa.array(map(packed, np.split(total, cuts)), pa.binary()))

    return ngrams.groupBy("length", "part").applyInArrow(count, COUNTS)


def block_scores(blocks: DataFrame, order: int, bits: int, backoff: float, total: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score`` for the documents of blocks that carry their n-grams' ``counts``."""
    def scored(row: dict) -> pa.RecordBatch:
        counts = {(c["length"], c["part"]): c["n"] for c in row["counts"] or []}
        sizes = np.array(row["sizes"], np.int64)
        share, shorter = np.zeros(sizes.sum()), None
        for length, ends, grams in block_ngrams(row, order, bits):
            n = np.zeros(len(share))
            if len(ends):
                found = np.concatenate([unpacked(counts[k]) for k in sorted(counts) if k[0] == length])
                n[ends] = found[np.unique(grams, return_inverse=True)[1]]
            if length == 1:
                share = n / total
            else:
                share[ends] = np.where(n[ends] >= LEAST_COUNT, n[ends] / shorter[ends - 1], backoff * share[ends])
            shorter = n
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), np.log(share), len(sizes))
        return pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(sizes), pa.array(sums)],
                                          ["doc_id", "n_words", "log_score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                yield scored(b.slice(i, 1).to_pylist()[0])

    return blocks.mapInArrow(run, "doc_id long, n_words long, log_score double")


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How likely each whole text is under the corpus's own n-grams of up to ``order`` words.

    A word w after the words v scores count(v w) / count(v); if v w occurs less than twice in
    the corpus, it scores ``backoff`` times what it scores after one word less. Without words
    before it, it scores its share of all words. All n-grams of all documents count, however
    rare: they are known by hashes that grow with the corpus, up to 64 bits, and their counts stay in tables partitioned by hash.
    Each block of documents joins the counts of its own n-grams.
    Returns ``doc_id``, ``n_words``, ``log_score`` (natural logarithm, summed) and
    ``mean_log_score``. Rows with one ``doc_id`` are scored together; a text that is NULL or
    without words has 0 words, a sum of 0 and no mean. An empty table gives an empty result.
    """
    blocks = stored(corpus_blocks(docs, block_words).withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    bits = min(64, total.bit_length() + SPARE_BITS)
    counts = corpus_counts(ngram_lists(blocks, order, bits, total // PART_WORDS + 1))
    known = counts.groupBy("block").agg(F.collect_list(F.struct("length", "part", "n")).alias("counts"))  # no more than the block's n-grams
    return (block_scores(blocks.join(known, "block", "left"), order, bits, backoff, total)
            .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
            .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, to find text unlike the rest of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"))
