"""Exact duplicates by Grace hashing: texts are dealt into buckets until each fits a table that compares whole contents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import BATCH_ROWS, read_table, stored

WHITE_SPACE = b" \t\n\v\f\r"
TABLE_BYTES = 64 << 20  # contents that a task's table holds
BUCKET_BYTES = TABLE_BYTES // 2  # aimed at, so that most buckets fit at once
OUT_ROWS = 10_000
NO_ID = (1 << 63) - 1  # a row without an id comes after all others

# One row is either a document (row, doc_id, part) or a part: the equal texts of one task, with
# their content until it is resolved and their digest from then on.
PART = "part long, content binary, n long, chars long, keep_id long, keep_row long, sha256 string"
SCHEMA = f"row long, doc_id long, {PART}"
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


class ContentTable:
    """Groups of equal contents, at most ``limit`` bytes of them.

    It is a Python dictionary: an open-addressing table, which compares the whole key
    wherever hashes agree. A group knows how many rows it has and which one stays.
    """

    def __init__(self, limit: int):
        self.limit, self.bytes = limit, 0
        self.groups: dict[bytes, list] = {}

    def add(self, content: bytes, part: int, n: int, chars: int, doc_id: int, row: int) -> list | None:
        """The content's group after taking in these rows, or None if the table has no room for a new one."""
        group = self.groups.get(content)
        if group is None:
            if self.groups and self.bytes + len(content) > self.limit:
                return None
            self.bytes += len(content)
            group = self.groups[content] = [[], 0, (-1, 0, 0)]
        if not group[0] or group[0][-1] != part:
            group[0].append(part)
        group[1] += n
        group[2] = max(group[2], (chars, -doc_id, -row))
        return group


def _batch(names: list[str], **columns) -> pa.RecordBatch:
    """A batch of the columns ``names`` in which those not given are NULL."""
    kinds = {"content": pa.binary(), "sha256": pa.string()}
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], kinds.get(c, pa.int64())) if c in columns else pa.nulls(rows, kinds.get(c, pa.int64()))
         for c in names], names)


def _parts_of(docs: DataFrame, table_bytes: int) -> DataFrame:
    """Every document with the part it belongs to, and every part with its content: equal texts of a task travel once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = part = TaskContext.get().partitionId() << 33
        table = ContentTable(table_bytes)

        def parts() -> Iterator[pa.RecordBatch]:
            found = [(g[0][0], c, g[1], g[2][0], -g[2][1], -g[2][2]) for c, g in table.groups.items()]
            for at in range(0, len(found), BATCH_ROWS):
                yield _batch(NAMES, **dict(zip(("part", "content", "n", "chars", "keep_id", "keep_row"), zip(*found[at:at + BATCH_ROWS]))))

        for b in batches:
            texts = pc.fill_null(b.column("text"), "")
            ids, chars, own = b.column("doc_id").to_pylist(), pc.utf8_length(texts).to_pylist(), []
            first = row
            for text, doc_id, size in zip(texts.cast(pa.binary()).to_pylist(), ids, chars):
                content = text.translate(None, WHITE_SPACE)
                known = table.groups.get(content)
                own.append(known[0][0] if known else part)
                values = own[-1], 1, size, NO_ID if doc_id is None else doc_id, row
                if table.add(content, *values) is None:
                    yield from parts()
                    table = ContentTable(table_bytes)
                    table.add(content, *values)
                part += not known
                row += 1
            if own:
                yield _batch(NAMES, row=range(first, row), doc_id=ids, part=own)
        yield from parts()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def _resolve(parts: DataFrame, level: int, buckets: int, table_bytes: int) -> DataFrame:
    """Deal parts into buckets by a hash of their content and resolve each bucket with one table.

    What doesn't fit into a bucket's table is returned with its content, for the next level.
    """
    names = [c for c in NAMES if c not in ("row", "doc_id")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, out = ContentTable(table_bytes), []

        def resolved() -> pa.RecordBatch:
            return _batch(names, **dict(zip(("part", "n", "keep_id", "keep_row", "sha256"), zip(*out))))

        for b in batches:
            rows = zip(*(b.column(c).to_pylist() for c in ("content", "part", "n", "chars", "keep_id", "keep_row")))
            if spilled := [i for i, r in enumerate(rows) if table.add(*r) is None]:
                yield pa.RecordBatch.from_arrays(b.take(pa.array(spilled)).columns, names)
        for content, (parts, n, (_, doc_id, row)) in table.groups.items():
            digest = hashlib.sha256(content).hexdigest()
            out += [(part, n, -doc_id, -row, digest) for part in parts]
            if len(out) >= OUT_ROWS:
                yield resolved()
                out.clear()
        if out:
            yield resolved()

    return (parts.select(*names).repartition(buckets, F.xxhash64("content", F.lit(level)))
            .mapInArrow(run, PART))


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are equal when ASCII white space is deleted.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a NULL text counts
    as empty. Returns one row per input row: ``doc_id``, ``keep_id`` (the ``doc_id`` of the
    row that stays: the one with the most code points, then the smallest ``doc_id``),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space. Of rows
    repeated under one ``doc_id`` just one is kept; a row without a ``doc_id`` stays only if
    no equal text of its length has one. An empty input gives an empty result.

    Each task first joins the equal texts that it reads, so a text with many copies travels
    once per task. The texts then go through passes: a hash deals them into buckets, each
    bucket fills a table that compares whole contents, and what doesn't fit is written to the
    shared work folder, from where the next pass deals it anew by another hash.
    """
    spark = docs.sparkSession
    read = stored(_parts_of(docs, table_bytes), "equal-texts")
    left, resolved, level = read.where("content IS NOT NULL"), None, 0
    while True:
        rows, size = left.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("content")), F.lit(0))).first()
        if resolved is not None and not rows:
            break
        buckets = max(-(-size // bucket_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
        found = stored(_resolve(left, level, buckets, table_bytes), "text-buckets")
        done = found.where("content IS NULL").drop("content", "chars")
        resolved = done if resolved is None else resolved.unionByName(done)
        left, level = found.where("content IS NOT NULL"), level + 1
    return (read.where("row IS NOT NULL").select("row", "doc_id", "part").join(resolved, "part")
            .select("doc_id", F.when(F.col("keep_id") < NO_ID, F.col("keep_id")).alias("keep_id"),
                    F.col("n").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.col("sha256").alias("text_sha256")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which other one, whatever their white space, so that one of each can be kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
