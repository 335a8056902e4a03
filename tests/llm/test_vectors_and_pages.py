"""Vector search, near-duplicate vectors, archives and the pipeline, on small made-up rows with odd ones."""

import hashlib
import os
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from tidewarden.llm import embeddings, topk, warc
from tidewarden.llm.components import connected_components

NAN, INF = float("nan"), float("inf")
ODD = [(900, None, 1), (901, [NAN] * 8, 1), (902, [INF] + [0.0] * 7, 1), (903, [None] + [1.0] * 7, 1), (904, [0.0] * 8, 1)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    near = base[rng.integers(0, 20, 200)] + rng.normal(size=(200, 8)) * 0.04
    return np.concatenate([base, near, np.repeat(base[:1], 40, axis=0)])


def test_top_k_equals_full_search(spark, vectors):
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    frame = topk.integer_vectors(spark.createDataFrame(rows + ODD[:4], "vec_id long, embedding array<double>, label int"))
    assert frame.count() == len(vectors)
    whole = np.floor(vectors * 1024).astype(int)
    got = topk.top_k(frame, frame.where("vec_id % 10 = 0"), k=7).collect()
    for q in range(0, len(vectors), 10):
        scores = whole @ whole[q]
        want = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == want
    few = frame.where("vec_id < 3")
    assert topk.top_k(few, few).count() == 6 and topk.top_k(few.where("false"), few).count() == 0


def test_top_k_with_repeated_queries_and_mixed_lengths(spark):
    rng = np.random.default_rng(4)
    whole = rng.integers(-900, 900, (400, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(whole)] + [(0, whole[0].tolist())] * 29 + [(1000 + i, [i, 1, 2]) for i in range(5)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    got = topk.top_k(frame, frame.where("vec_id IN (0, 7, 1000)").dropDuplicates(["vec_id"]), k=5).collect()
    for q in (0, 7):
        want = sorted([(-int(whole[i] @ whole[q]), i) for i in range(400) if i != q] + [(-int(whole[0] @ whole[q]), 0)] * 29 * (q > 0))[:5]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)] == want
    assert sorted(r.vec_id for r in got if r.query_id == 1000) == [1001, 1002, 1003, 1004]


def test_top_k_bounds_leave_few_rows():
    """Evenly spread vectors, made up for the test: the bounds exclude most rows before the lists end."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    found = topk.no_random_access(matrix, matrix[:20], np.full(20, 11))
    assert np.median([len(f) for f in found]) < 4000 / 10
    for q, rows in enumerate(found):
        assert set(np.argsort(-matrix @ matrix[q])[:11]) <= set(rows)


def test_near_vectors_among_longer_ones(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(600, 16))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, base + rng.normal(size=base.shape) * 0.02]))]
    longer = [(5000 + i, rng.normal(size=40).tolist(), 1) for i in range(6)]
    frame = spark.createDataFrame(rows + longer, "vec_id long, embedding array<double>, label int").repartition(6)
    got = {r.vec_id: r.component_id for r in embeddings.near_duplicates(frame, window=16).collect()}
    assert sum(got[600 + i] == i for i in range(600)) >= 594


def test_near_duplicate_vectors_equal_all_pairs(spark, vectors):
    labels = np.arange(len(vectors)) % 2
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels))] + ODD + [(905, vectors[0].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = np.arange(len(vectors))
    for _ in root:
        root = np.minimum(root, np.where(near, root, len(root)).min(axis=1))
    got = {r.vec_id: r for r in embeddings.near_duplicates(frame, window=16).collect()}
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(vectors))] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(vectors))] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(900, 906))
    assert embeddings.near_duplicates(frame.where("false")).count() == 0


def test_components_of_a_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(50, 90)] + [(3, 3), (None, 4), (7, 5), (5, 7), (5, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 50 for i in range(50, 91)} | {5: 5, 7: 5}


def test_archives_round_trip(spark):
    page = "<html>" + "same text " * 20
    rows = [(4, "http://a/ü b\n", page), (2, None, page), (3, "u", None), (1, "u", ""), (9, "u", "short"), (8, "u", "short"),
            (-5, "u", page + "\r\n\r\né"), (None, "u", page), (10, "u", "x" * 300_000)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id == 4 else ("response", None))
        assert r.payload == (None if page_id == 4 else data)
    none = os.path.join(tempfile.mkdtemp(prefix="run-"), "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), none)
    assert warc.read_archives(spark, none).count() == 0


def test_records_of_other_archives():
    info = b"software: made up for this test\r\n"
    head = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:0d5a9fd0-1111-4222-8333-123456789abc>\r\n" \
           b"WARC-Date: 2020-01-01T00:00:00Z\r\nContent-Type: application/warc-fields\r\nContent-Length: %d\r\n\r\n" % len(info)
    got = warc.parse(head + info + b"\r\n\r\n")
    assert (got["record_type"], got["page_id"], got["payload"], got["payload_bytes"]) == ("warcinfo", None, info, len(info))
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\ntext"
    other = head.replace(b"warcinfo", b"response").replace(b"application/warc-fields", b"application/http; msgtype=response").replace(
        b"Length: %d" % len(info), b"Length: %d\r\nWARC-Payload-Digest: sha1:ABC" % len(page))
    assert warc.parse(other + page + b"\r\n\r\n")["payload"] == b"text"


def test_broken_archives_are_refused():
    import zstandard

    words = b"<!DOCTYPE html><html>" * 10
    lead = (0x184D2A5D).to_bytes(4, "little") + len(words).to_bytes(4, "little") + words
    good = warc.record(1, "u", b"text", hashlib.sha256(b"text").hexdigest(), 4, None)
    data = lead + zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words)).compress(good)
    assert [warc.parse(f)["payload"] for f in warc.frames(data)] == [b"text"]
    with pytest.raises(ValueError, match="cut"):
        list(warc.frames(data[:-3]))
    for bad in (good[:-1], good.replace(b"text\r\n\r\n", b"tent\r\n\r\n"), good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
        after = docs.count()
        assert 0 < after < before
        before = after
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == before
