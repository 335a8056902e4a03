"""Pack documents into training sequences, each filled with lexically similar text."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.bpe import encoding, read_vocabulary, tokenizer_file
from tidewarden.llm.common import key_runs, read_table, stored, texts_of

WINDOW = 1024
END = 0
SHARD_TOKENS = 5_000_000  # what one shard of the index holds on average
SAMPLE_TEXTS = 20_000  # texts from which the shards' places are found
CENTRES = 64
DIMENSIONS = 64  # of the vectors that tell which texts are alike
SEEDS = 64  # texts that search together
FREQUENT = 0.03  # terms in a larger share of a shard's texts are multiplied as a dense matrix
K1, B = 1.2, 0.75
VOCABULARY_FILE = "byte_bpe_50k.json"
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")
OUT_ROWS = 5000
FIRST_PACKED = 1 << 62  # sequence ids from here on belong to windows of several documents


class Bm25Index:
    """One shard of an inverted index over token ids, with term weights of the whole corpus."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean: float):
        n = self.n = len(texts)
        sizes = np.array([len(t) for t in texts])
        pairs = np.concatenate(texts).astype(np.int64) * n + np.repeat(np.arange(n), sizes)
        pairs, counts = np.unique(pairs, return_counts=True)
        terms, docs = np.divmod(pairs, n)
        weights = (idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[docs] / mean))).astype(np.float32)
        df = np.bincount(terms, minlength=len(idf))
        frequent = np.flatnonzero(df > FREQUENT * n)
        column = np.full(len(idf), -1)
        column[frequent] = np.arange(len(frequent))
        often = column[terms] >= 0
        self.dense = np.zeros((len(frequent), n), np.float32)
        self.dense[column[terms[often]], docs[often]] = weights[often]
        self.asks = np.zeros((n, len(frequent)), bool)
        self.asks[docs[often], column[terms[often]]] = True
        terms, self.docs, self.weights = terms[~often], docs[~often], weights[~often]
        self.starts = np.searchsorted(terms, np.arange(len(idf) + 1))
        order = np.argsort(self.docs, kind="stable")
        self.terms, self.bounds = terms[order], np.searchsorted(self.docs[order], np.arange(n + 1))

    def scores(self, seeds: np.ndarray) -> np.ndarray:
        """The BM25 score of every text of the shard, one row for each seed, over all terms of the seed."""
        found = self.asks[seeds].astype(np.float32) @ self.dense
        for row, seed in zip(found, seeds.tolist()):
            terms = self.terms[self.bounds[seed]:self.bounds[seed + 1]]
            if len(terms):
                lo, many = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
                at = np.arange(many.sum()) + np.repeat(lo - np.cumsum(many) + many, many)
                row += np.bincount(self.docs[at], self.weights[at], self.n)
        return found


def best_first(scores: np.ndarray) -> Iterator[int]:
    """Places of the positive scores, the best first and ties in order; most callers need just a few."""
    done, k = 0, 32
    while done < len(scores):
        k = min(k, len(scores))
        bound = np.partition(scores, -k)[-k]
        near = np.flatnonzero((scores >= bound) & (scores > 0))
        near = near[np.argsort(-scores[near], kind="stable")]
        yield from near[done:].tolist()
        if bound <= 0:
            return
        done, k = len(near), 4 * max(k, len(near))


def pack(texts: list[np.ndarray], window: int, idf: np.ndarray, mean: float) -> np.ndarray:
    """Pieces (text, start, length, sequence, offset) that hold each token of one shard's texts once.

    The longest unused text seeds a window, which its best unused neighbours fill; the last one is
    cut to fit, and its rest stays unused. Only the last window may have room left.
    """
    left = np.array([len(t) for t in texts])
    at, order, pieces, sequence = np.zeros(len(texts), int), np.argsort(-left, kind="stable"), [], 0
    index = Bm25Index(texts, idf, mean)

    def place(doc: int, offset: int) -> int:
        n = int(min(left[doc], window - offset))
        pieces.append((doc, at[doc], n, sequence, offset))
        at[doc] += n
        left[doc] -= n
        return offset + n

    while len(order := order[left[order] > 0]):
        seeds = order[:SEEDS]
        for seed, scores in zip(seeds.tolist(), index.scores(seeds)):
            if not left[seed]:
                continue
            offset = place(seed, 0)
            if offset < window:
                scores[left == 0] = 0
                for doc in best_first(scores):
                    if (offset := place(doc, offset)) == window:
                        break
            if offset < window:  # no unused text shares a term with the seed
                for doc in order.tolist():
                    if left[doc] and (offset := place(doc, offset)) == window:
                        break
            sequence += 1
    return np.array(pieces, int).reshape(-1, 5)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int, float]:
    """In how many of all texts each term occurs, the number of texts and their mean length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(0, np.int64)
        for b in batches:
            own = [np.unique(np.frombuffer(x, "<u4")) for x in b.column("ids").to_pylist()]
            found = np.bincount(np.concatenate(own), minlength=len(df)) if own else df[:0]
            found[:len(df)] += df
            df = found
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(df)), pa.array(df[df > 0])], ["term", "df"])

    rows = texts.select("ids").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(int(rows.term.max()) + 1, np.int64)  # as long as the tokenizer's vocabulary at most
    df[rows.term] = rows.df
    n, tokens = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("ids") / 4)).first()
    return df, n, tokens / n


def directions(terms: int) -> np.ndarray:
    """A fixed random direction for each term."""
    return np.random.default_rng(0).standard_normal((terms, DIMENSIONS), np.float32)


def text_vectors(texts: list[np.ndarray], weighted: np.ndarray) -> np.ndarray:
    """Unit vectors in which texts with the same rare terms are close; ``weighted`` has one row for each term."""
    sums = np.stack([weighted[t].sum(axis=0) for t in texts])
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


class Router:
    """Deals texts into shards so that similar ones mostly share a shard.

    The centres of a sample are put in a row in which neighbours are alike. Each text has a place
    on that row, by its nearest centre, and the sample's quantiles cut the row into shards of
    about equal size. Where many texts have one place, chance deals them to the shards that meet there.
    """

    def __init__(self, sample: np.ndarray, shards: int):
        self.centres = chained(find_centres(sample, CENTRES))
        self.cuts = np.quantile(self.places(sample), np.arange(1, shards) / shards)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.centres.T).argmax(axis=1) + 0.4 * (vectors @ self.centres[0])

    def shards(self, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        places = self.places(vectors)
        first, last = (np.searchsorted(self.cuts, places, side) for side in ("left", "right"))
        chance = (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        return first + chance % (last - first + 1)


def find_centres(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` centres of unit vectors, by spherical k-means."""
    centres = vectors[:k]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = (sums / np.maximum(lengths, 1e-9))[lengths[:, 0] > 0]
    return centres if len(centres) else vectors[:1]


def chained(centres: np.ndarray) -> np.ndarray:
    """The centres in an order in which each is followed by the nearest one left."""
    path, left = [0], list(range(1, len(centres)))
    while left:
        path.append(left.pop(int((centres[left] @ centres[path[-1]]).argmax())))
    return centres[path]


def into_shards(texts: DataFrame, idf: np.ndarray, shards: int, n: int) -> DataFrame:
    """``texts`` with the number of their ``shard``."""
    context = texts.sparkSession.sparkContext
    weighted = context.broadcast(directions(len(idf)) * idf[:, None].astype(np.float32))

    def vectors(b: pa.RecordBatch) -> np.ndarray:
        return text_vectors([np.frombuffer(x, "<u4") for x in b.column("ids").to_pylist()], weighted.value)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors(b)], pa.binary())], ["vector"])

    some = texts.where(F.pmod(F.xxhash64("row"), F.lit(max(n // SAMPLE_TEXTS, 1))) == 0)
    found = some.select("ids").mapInArrow(sampled, "vector binary").toPandas().vector  # 256 bytes for each sampled text
    router = context.broadcast(Router(np.stack([np.frombuffer(v, np.float32) for v in sorted(found)]), shards) if len(found) else None)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                rows = b.column("row").to_numpy()
                own = router.value.shards(vectors(b), rows) if router.value and shards > 1 else np.zeros(len(rows), int)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own.astype(np.int32))], [*b.schema.names, "shard"])

    kinds = ", ".join(f"{c} {t}" for c, t in texts.dtypes)
    return texts.mapInArrow(dealt, f"{kinds}, shard int")


def special_tokens(path: str) -> dict[str, int]:
    """The special tokens of a tokenizer's JSON file, which stand for themselves wherever a text holds them."""
    with open(path, "rb") as f:
        return {t["content"]: t["id"] for t in json.load(f).get("added_tokens", [])}


def cut_documents(docs: DataFrame, vocabulary: bytes, special: dict[str, int], window: int, keep_ids: bool) -> DataFrame:
    """Whole windows of each document as finished pieces, and what remains of it with a ``row`` number."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary = encoding(shared.value).encode_ordinary
        marks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

        def encode(text: str) -> list[int]:
            if not marks or not marks.search(text):
                return ordinary(text)
            return [i for part in marks.split(text) for i in ([special[part]] if part in special else ordinary(part))]

        row = sequence = TaskContext.get().partitionId() << 32
        for b in batches:
            out = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), texts_of(b.column("text"))):
                ids = np.array([*encode(text), END], "<u4")
                for start in range(0, len(ids), window):
                    part = ids[start:start + window].tobytes()
                    whole = len(part) == 4 * window
                    out.append((doc_id, start, len(part) // 4, zlib.crc32(part), len(ids), sequence if whole else None, 0,
                                part if keep_ids or not whole else None, None if whole else row))
                    sequence += whole
                    row += not whole
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k == 7 else pa.int64()) for k, c in enumerate(zip(*out))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "row"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA + ", row long")


def pack_documents(docs: DataFrame, vocabulary: bytes, special: dict[str, int] | None = None, window: int = WINDOW,
                   keep_ids: bool = True, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` tokens.

    A document is its text's token ids and then id 0; ``special`` tokens keep their ids. It first
    fills whole windows of its own. What remains of all documents is dealt into shards of similar
    texts, about ``shard_tokens`` each. Every shard has a BM25 index, with term weights of the
    whole corpus, from which each seed document's unused neighbours fill its window. So only the
    last window of a shard may have room left.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its document, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` there and ``ids`` (little-endian unsigned 32-bit
    integers; NULL without ``keep_ids``). A NULL text counts as empty, repeated rows are packed
    each, other columns are ignored, and an empty input gives an empty result.
    """
    cut = stored(cut_documents(docs, vocabulary, special or {}, window, keep_ids), "cut-documents")
    whole = cut.where("row IS NULL").drop("row")
    texts = cut.where("row IS NOT NULL").select("row", "doc_id", "doc_tokens", "start", "ids")
    if texts.isEmpty():
        return whole
    df, n, mean = document_frequencies(texts)
    idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
    shards = max(-int(-n * mean // shard_tokens), 1)
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in key_runs(batches, ["shard"]):
            number = shard.column("shard")[0].as_py()
            ids = [np.frombuffer(x, "<u4") for x in shard.column("ids").to_pylist()]
            pieces = pack(ids, window, shared.value, mean)
            tokens, starts, doc_ids = shard.column("doc_tokens").to_numpy(), shard.column("start").to_numpy(), shard.column("doc_id")
            for lo in range(0, len(pieces), OUT_ROWS):
                text, at, length, sequence, offset = pieces[lo:lo + OUT_ROWS].T
                parts = [ids[t][a:a + k].tobytes() for t, a, k in zip(text.tolist(), at.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(text)).combine_chunks(), pa.array(starts[text] + at), pa.array(length),
                     pa.array([zlib.crc32(x) for x in parts], pa.int64()), pa.array(tokens[text]),
                     pa.array(FIRST_PACKED + (number << 32) + sequence), pa.array(offset),
                     pa.array(parts, pa.binary()) if keep_ids else pa.nulls(len(parts), pa.binary())],
                    [c.split()[0] for c in SCHEMA.split(", ")])

    dealt = into_shards(texts, idf, shards, n).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "row")
    return whole.unionByName(dealt.mapInArrow(run, SCHEMA))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    path = tokenizer_file(VOCABULARY_FILE)
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, read_vocabulary(path), special_tokens(path), keep_ids=False).drop("ids")
