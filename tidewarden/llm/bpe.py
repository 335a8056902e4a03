"""Byte-level BPE: encode texts of any length in parallel, and decode ids back to bytes."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import read_table, stored, texts_of

# Split pattern that the rank files are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
UNSURE_CHARS = 4  # a pre-token this near to a chunk's end may go on beyond it
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """The rank file's lines (token in Base64, rank), also made from the vocabulary in a tokenizer's JSON file."""
    with open(path, "rb") as f:
        data = f.read()
    if not path.endswith(".json"):
        return data
    spec = json.loads(data)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    # Byte-level files write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    return b"\n".join(base64.b64encode(bytes(byte_of[c] for c in token)) + b" %d" % rank
                      for token, rank in spec["model"]["vocab"].items() if token not in special)


@lru_cache(maxsize=2)
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """Encoder for the lines of a rank file, built once per Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _encode(docs: DataFrame, vocabulary: bytes, keys: str) -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids as little-endian unsigned 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode_ordinary
        for b in batches:
            ids = [np.array(encode(t), "<u4").tobytes() for t in texts_of(b.column("text"))]
            kept = [n for n in b.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(b.column(n) for n in kept), pa.array(ids, pa.binary())], [*kept, "ids"])

    return docs.mapInArrow(run, f"{keys}, ids binary")


def boundaries(text: str, start: int, head: int, tail: int) -> tuple[list[int], list[int]]:
    """Starts of the pre-tokens before ``head`` and from ``tail`` on, in a chunk that begins at ``start`` of its text."""
    found = [start + m.start() for m in regex.finditer(SPLIT, text)]
    end = start + len(text) - UNSURE_CHARS
    return [p for p in found if p < head], [p for p in found if tail <= p <= end]


def seams(long_docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Where each long text can be cut: ``row`` and the sorted ``cuts``, from 0 to the text's length.

    Overlapping chunks are pre-tokenised on their own. Where two neighbours both begin a
    pre-token in their overlap, they agree from there on, and the text is cut at that place.
    If two never agree, the rest of the text stays in one piece.
    """
    parts = (long_docs.select("row", F.length("text").alias("chars"), F.posexplode(
        F.transform(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int")),
                    lambda k: F.substring("text", k * chunk + 1, F.lit(chunk + overlap)))).alias("part", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ends = [boundaries(t, k * chunk, k * chunk + overlap, (k + 1) * chunk)
                    for k, t in zip(b.column("part").to_pylist(), b.column("text").to_pylist())]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column("row"), b.column("part"), b.column("chars"), pa.array([e[0] for e in ends], kind),
                 pa.array([e[1] for e in ends], kind)], ["row", "part", "chars", "head", "tail"])

    cut = parts.mapInArrow(run, "row long, part int, chars int, head array<int>, tail array<int>")
    ends = F.array_sort(F.collect_list(F.struct("part", "head", "tail")))
    agreed = F.transform(F.sequence(F.lit(1), F.size("ends") - 1), lambda k: F.array_min(
        F.array_intersect(F.element_at("ends", k)["tail"], F.element_at("ends", k + 1)["head"])))
    sure = F.filter("agreed", lambda p, k: F.forall(F.slice("agreed", 1, k + 1), lambda q: q.isNotNull()))
    return (cut.groupBy("row").agg(ends.alias("ends"), F.first("chars").alias("chars"))
            .withColumn("agreed", agreed)
            .select("row", F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0)), sure, F.array("chars")))).alias("cuts")))


def encode_documents(docs: DataFrame, vocabulary: bytes, chunk: int = CHUNK_CHARS,
                     overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, the same as encoding it in one go.

    Texts over ``chunk`` characters are cut at ``seams`` and their pieces encoded in
    parallel. ``ids`` holds little-endian unsigned 32-bit integers. A NULL text counts as
    empty and has no ids; strings of special tokens are ordinary text. Repeated rows and
    NULL ids are kept as they are, other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    short = _encode(texts.where(F.length("text") <= chunk), vocabulary, "doc_id long")
    long_docs = stored(texts.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    pieces = (long_docs.join(seams(long_docs, chunk, overlap), "row")
              .select("row", "doc_id", F.posexplode(F.transform(
                  F.slice("cuts", 2, F.size("cuts")),
                  lambda end, k: F.substring("text", F.element_at("cuts", k + 1) + 1, end - F.element_at("cuts", k + 1))))
                  .alias("part", "text")))

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        return pa.table({"doc_id": rows.column("doc_id")[:1], "ids": [b"".join(rows.column("ids").to_pylist())]})

    joined = (_encode(pieces, vocabulary, "row long, doc_id long, part int")
              .groupBy("row").applyInArrow(join, "doc_id long, ids binary"))
    return short.unionByName(joined)


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``bytes``, the joined bytes of each token, to rows of ``doc_id`` and ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(shared.value).decode_bytes
        for b in batches:
            data = [decode(np.frombuffer(i, "<u4").tolist()) for i in b.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("ids"), pa.array(data, pa.binary())],
                                             ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, bytes binary")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests that show whether a vocabulary or text has changed."""
    vocabulary = read_vocabulary(tokenizer_file(RANKS_FILE))
    coded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
