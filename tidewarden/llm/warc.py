"""Web archives in the WARC format, compressed record by record with Zstandard and a shared dictionary."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import read_table, stored
from tidewarden.session import new_work_dir

SHARED_BYTES = 100  # smaller payloads are always written whole
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 32 << 10
SAMPLE_PAGES = 400
SAMPLE_CHARS = 16_384
FETCHED = "1970-01-01T00:00:00Z"

DICTIONARY_MAGIC = 0x184D2A5D  # of the skippable frame that holds the dictionary
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = 0xFD2FB528
EMPTY_FRAME = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")  # stands between records, where text files have line ends
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_ID = 1 << 64
STEP = 1 << 16

RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")


def train_dictionary(pages: DataFrame) -> bytes:
    """Compression dictionary from the beginnings of at most ``SAMPLE_PAGES`` pages; it affects sizes only."""
    chosen = pages.where("html <> ''").select("page_id").distinct().orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)
    rows = (pages.join(F.broadcast(chosen), "page_id").select(F.substring("html", 1, SAMPLE_CHARS).alias("html"))
            .limit(SAMPLE_PAGES).collect())
    samples = [r.html.encode() for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too small pages: their text itself will do
        return b"".join(samples)[:DICTIONARY_BYTES] or b"<!DOCTYPE html>"


def record_id(page_id: int | None) -> str:
    return f"<{uuid.UUID(int=NO_ID if page_id is None else page_id % NO_ID).urn}>"


def page_of(urn: str) -> int | None:
    """The page that ``record_id`` made the id for; None for the ids of other archives."""
    try:
        value = uuid.UUID(urn.strip("<>")).int
    except ValueError:
        return None
    return None if value >= NO_ID else value - NO_ID if value >= NO_ID // 2 else value


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit, which keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
            ("WARC-Date", FETCHED), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to is not None:
        head += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", IDENTICAL)]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def frames(data: bytes) -> Iterator[bytes]:
    """Decode an archive frame by frame, with the dictionary of its leading skippable frame.

    Other skippable frames are passed over. A broken or cut frame raises ``ValueError``.
    """
    at, end, view = 0, len(data), memoryview(data)
    decoder = zstandard.ZstdDecompressor()
    while at < end:
        if end - at < 8:
            raise ValueError(f"the archive is cut at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE:
            if at + 8 + size > end:
                raise ValueError(f"the archive is cut in the frame at byte {at}")
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = data[8:8 + size]
                if raw[:4] == struct.pack("<I", ZSTD_MAGIC):  # the dictionary may be compressed itself
                    raw = decoder.decompressobj().decompress(raw)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at += 8 + size
            continue
        frame, parts, start = decoder.decompressobj(), [], at
        while not frame.eof:
            if at >= end:
                raise ValueError(f"the archive is cut in the frame at byte {start}")
            try:
                parts.append(frame.decompress(view[at:at + STEP]))
            except zstandard.ZstdError as e:
                raise ValueError(f"the frame at byte {start} is broken: {e}") from e
            at = min(at + STEP, end) - len(frame.unused_data)
        yield b"".join(parts)


def headers(lines: bytes) -> dict[str, str]:
    """Header fields by their names in small letters."""
    pairs = (x.partition(":") for x in lines.decode("utf-8").split("\r\n") if x)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(data: bytes) -> dict:
    """Fields of one record of any type, after checking its version, required headers, lengths and SHA-256 digest if it has one.

    The payload is what follows the HTTP headers, or the whole block where there are none.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    fields = headers(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if version not in (b"WARC/1.0", b"WARC/1.1") or not gap or missing:
        raise ValueError(f"not a WARC record: {version[:20]!r}, missing {sorted(missing)}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block has {len(rest) - 4} bytes, not {size}")
    payload, said = rest[:size], size
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        said = int(headers(http.partition(b"\r\n")[2]).get("content-length", len(payload)))
    method, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    revisit = fields["warc-type"] == "revisit"
    if not revisit:
        own = hashlib.sha256(payload).hexdigest()
        # other methods are known by their name and checked by whoever uses them
        if len(payload) != said or method == "sha256" and digest != own:
            raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its length or digest")
        digest = own
    refers_to = fields.get("warc-refers-to")
    return {"page_id": page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "payload": None if revisit else payload, "payload_bytes": said, "payload_digest": digest or None,
            "record_type": fields["warc-type"], "refers_to": refers_to and page_of(refers_to)}


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    Of equal payloads of ``SHARED_BYTES`` bytes or more, the one with the smallest
    ``page_id`` is written whole and the others refer to it. A NULL html is an empty
    payload. Rows without an id are written whole, repeated rows are written each, and an empty
    input gives archives without records. Spark's own writer puts the
    records into files, so any shared file system will do and lost tasks are repeated; the
    files are Zstandard streams although their names end in ``.txt``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "key", F.struct("page_id", F.sha2("payload", 256).alias("digest")))
    sizes = stored(pages.select("key", F.octet_length("payload").cast("long").alias("size")), "payloads")
    first = (sizes.where((F.col("size") >= SHARED_BYTES) & F.col("key.page_id").isNotNull())
             .groupBy(F.col("key.digest").alias("digest")).agg(F.min("key.page_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    later = (sizes.distinct().join(first, F.col("key.digest") == F.col("digest"), "left")
             .select("key", "size", F.when(F.col("key.page_id") > F.col("first"), F.col("first")).alias("refers_to")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    rows = (pages.repartition(int(total // ARCHIVE_BYTES) + 1, "key").join(later, "key")
            .select("key.page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                    "key.digest", "size", "refers_to"))
    shared = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages.withColumn("html", F.col("payload").cast("string"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        encoder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words))
        lead = [struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words]
        for b in batches:
            done = [encoder.compress(record(*r.values())) for r in _in_order(b)]
            yield pa.RecordBatch.from_arrays([pa.array(lead + done, pa.binary())], ["frame"])
            lead = []

    (rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).text(path))


def _in_order(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows with their values in the order that ``record`` takes them."""
    for r in batch.to_pylist():
        yield {c: r[c] for c in ("page_id", "url", "payload", "digest", "size", "refers_to")}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``: ids, ``url``, ``payload`` (NULL for revisits), its full length and digest.

    A record with a wrong header, length or digest stops the read with its id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for b in batches:
            for data in b.column("content"):
                rows: list[dict] = []
                for frame in frames(data.as_py()):
                    rows.append(parse(frame))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back, to check the archives against the pages."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
