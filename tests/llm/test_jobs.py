"""The jobs on whole tables return the columns they promise, equal to plain versions (texts made up for the tests)."""

import hashlib
import random
import re
import tempfile
import zlib

import pytest

from tidewarden.llm import bpe, exact_dedup, licences, quality, simhash, toxicity
from tests.llm.test_documents import components, plain_fingerprint

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def texts() -> list[str | None]:
    rng = random.Random(9)
    parts = ["cc by", "CC-BY!", "GNU General Public License", "all rights\nreserved", "stone", "été", "river 12", "ACC by"]
    made = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(60)]
    return [None, "", " ", *made, made[0] + " ", made[1]]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def test_licence_job(spark, folder):
    for r in licences.document_licences(spark, folder).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in texts()[r.doc_id] or ""))
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], sorted({x for _, x in places})
        assert r[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_fingerprint_job(spark, folder):
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts())}
    groups = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.document_groups(spark, folder).collect()
    assert {tuple(r) for r in got} == {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_copies_job(spark, folder):
    plain = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in texts()]
    for r in exact_dedup.document_copies(spark, folder).collect():
        same = [i for i, p in enumerate(plain) if p == plain[r.doc_id]]
        keep = min(same, key=lambda i: (-len(texts()[i] or ""), i))
        assert tuple(r) == (r.doc_id, keep, len(same), keep == r.doc_id, hashlib.sha256(plain[r.doc_id].encode()).hexdigest())


def test_token_job(spark, folder):
    whole = bpe.encoding(bpe.read_vocabulary(bpe.tokenizer_file(bpe.RANKS_FILE)))
    for r in bpe.token_digests(spark, folder).collect():
        ids = whole.encode_ordinary(texts()[r.doc_id] or "")
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(),
                                hashlib.sha256((texts()[r.doc_id] or "").encode()).hexdigest())


# The bars for texts labelled 0 and 1 are those of the classifiers' own test, at the same size.
@pytest.mark.parametrize("job,label,parts,held,cut,least", [
    (quality.document_quality, "quality", 5, 0, 0.3, (0.9, 0.9)), (toxicity.document_toxicity, "toxic", 3, 1, 0.7, (0.97, 0.75))])
def test_classifier_jobs_on_held_out_rows(spark, data_root, job, label, parts, held, cut, least):
    path = f"{data_root}/sf0.1"
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    rows = job(spark, path).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= cut) for r in rows)
    for value in (0, 1):
        right = [r.predicted == value for r in rows if r.held_out and labels.get(r.doc_id) == value]
        assert len(right) > 50 and sum(right) > least[value] * len(right)
