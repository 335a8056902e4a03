"""Text operators against plain versions, on small made-up documents with odd rows."""

import os
import random
import zlib
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tidewarden.llm import bpe, licences, lm_score, packing, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, score double, label string, fp long"
WORDS = "river stone cloud window paper garden silver morning Straße été 12 ... naïve hill".split()


def texts() -> list[str | None]:
    rng = random.Random(3)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(40)]
    long = " ".join(rng.choices(WORDS, k=3000))
    return [None, "", "   ", "one", "two words", *made, made[0], made[0], made[1] + " end", long, long + " more", "x" * 3000,
            "a  b\n\n c\t\t'll don't 's  ", "<|endoftext|> is text"]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that clash with those of results, a repeated row and a row without an id."""
    rows = [(i, t, 0.5, "x", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", 0.5, "x", 1)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text)
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list[int], linked) -> dict[int, int]:
    found = {i: i for i in ids}
    moved = True
    while moved:
        moved = False
        for a in ids:
            for b in ids:
                if found[a] > found[b] and linked(a, b):
                    found[a], moved = found[b], True
    return found


def test_simhash_groups(docs, empty):
    prints = {i: plain_fingerprint(t or "") for i, t in enumerate(texts())}
    want = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(prints) + 2
    assert all(r.fp % (1 << 64) == prints[r.doc_id] and r.component_id == want[r.doc_id] for r in got if r.doc_id is not None)
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert simhash.near_duplicates(empty).count() == simhash.keep_first_of_groups(empty).count() == 0


def test_simhash_finds_all_links_of_large_groups(spark):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    prints = [base ^ sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(1500)] + [rng.getrandbits(64) for _ in range(500)]
    prints = list(dict.fromkeys(prints))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fp long, rep long"))
    got = {r.node: r.component for r in simhash.connected_components(links).collect()}
    want, rest = {}, set(range(len(prints)))
    while rest:
        root = min(rest)
        front = [root]
        while front:
            near = {j for j in rest if (prints[front[-1]] ^ prints[j]).bit_count() <= 3}
            front = front[:-1] + sorted(near - {root} if root in near else near)
            want |= {j: root for j in near}
            rest -= near
    assert {i: got.get(i, i) for i in range(len(prints))} == want


def test_bpe_equals_encoding_in_one_go(docs, empty):
    vocabulary = bpe.read_vocabulary(bpe.tokenizer_file(bpe.RANKS_FILE))
    whole: tiktoken.Encoding = bpe.encoding(vocabulary)
    coded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary, chunk=700, overlap=40), vocabulary).collect()
    assert len(coded) == len(texts()) + 2
    for r in coded:
        text = "no id" if r.doc_id is None else texts()[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()
    assert bpe.encode_documents(empty, vocabulary).count() == 0


@pytest.mark.parametrize("shard_tokens", [packing.SHARD_TOKENS, 600])
def test_packing_holds_each_token_once(docs, empty, shard_tokens):
    path = bpe.tokenizer_file(packing.VOCABULARY_FILE)
    tokenizer = Tokenizer.from_file(path)
    special = packing.special_tokens(path)
    pieces = packing.pack_documents(docs, bpe.read_vocabulary(path), special, window=64, shard_tokens=shard_tokens).collect()
    assert 50256 in np.frombuffer(b"".join(p.ids for p in pieces), "<u4")  # a text holds the special token
    copies, by_doc, by_sequence = {7: 2}, defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert sum(p.length for p in own) == len(ids) * copies.get(i, 1)
        for p in own:
            data = np.array(ids[p.start:p.start + p.length], "<u4").tobytes()
            assert p.ids == data and p.ids_crc32 == zlib.crc32(data) and p.doc_tokens == len(ids)
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(empty, bpe.read_vocabulary(path)).count() == 0


def test_packing_prefers_similar_texts():
    rng = np.random.default_rng(0)
    topics = [rng.integers(k * 1000, k * 1000 + 50, 40).astype("<u4") for k in (1, 2) for _ in range(12)]
    pieces = packing.pack(topics, 480, np.ones(3000), 40)
    by_sequence = defaultdict(set)
    for doc, _, _, sequence, _ in pieces:
        by_sequence[sequence].add(doc // 12)
    assert [len(t) for t in by_sequence.values()] == [1, 1]


def plain_bm25(texts: list[list[int]], seed: int) -> list[float]:
    """Scores of all texts for all terms of one of them."""
    n, mean = len(texts), sum(map(len, texts)) / len(texts)
    df = Counter(t for text in texts for t in set(text))
    return [sum(log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * text.count(t) * 2.2 / (text.count(t) + 1.2 * (0.25 + 0.75 * len(text) / mean))
                for t in set(texts[seed])) for text in texts]


def test_packing_index_scores_all_terms():
    rng = np.random.default_rng(2)
    made = [(rng.zipf(1.3, rng.integers(20, 60)) % 300).tolist() for _ in range(150)]
    df = np.bincount(np.concatenate([np.unique(t) for t in made]), minlength=300)
    index = packing.Bm25Index([np.array(t, "<u4") for t in made], np.log(1 + (150 - df + 0.5) / (df + 0.5)), sum(map(len, made)) / 150)
    for i, scores in enumerate(index.scores(np.arange(150))):
        want = plain_bm25(made, i)
        assert scores == pytest.approx(want, rel=1e-4)
        assert [want[d] for d in packing.best_first(scores)] == pytest.approx(sorted((w for w in want if w > 0), reverse=True), rel=1e-4)


def test_packing_router_spreads_equal_texts():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, packing.DIMENSIONS))
    vectors[:1200] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    counts = np.bincount(packing.Router(vectors, 10).shards(vectors, np.arange(2000)), minlength=10)
    assert counts.min() > 100 and counts.max() < 350


def test_packing_many_equal_texts(spark):
    docs = spark.createDataFrame([(i, "the same few words " * 20) for i in range(600)], "doc_id long, text string")
    path = bpe.tokenizer_file(packing.VOCABULARY_FILE)
    filled = defaultdict(int)
    for p in packing.pack_documents(docs, bpe.read_vocabulary(path), shard_tokens=10_000).collect():
        filled[p.sequence_id] += p.length
    assert sum(n < packing.WINDOW for n in filled.values()) <= 6  # one window of each shard may have room


def test_packing_brings_related_texts_together(spark):
    """Texts of one topic that lie in different partitions share their windows."""
    rng = random.Random(4)
    topics = [["river", "stone", "cloud", "rain", "lake"], ["tax", "bank", "loan", "price", "fee"]]
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=20))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(8, "doc_id")
    vocabulary = bpe.read_vocabulary(bpe.tokenizer_file(packing.VOCABULARY_FILE))
    by_sequence = defaultdict(set)
    for p in packing.pack_documents(docs, vocabulary, window=128, shard_tokens=2500).collect():
        by_sequence[p.sequence_id].add(p.doc_id % 2)
    assert len(by_sequence) > 20 and sum(len(t) > 1 for t in by_sequence.values()) <= 2


def test_licence_places_and_expressions(spark, empty):
    rows = [(0, "Under CC-BY, cc by. All  rights\nreserved", 0.0, "", 0), (1, None, 0.0, "", 0), (2, "accc by general public licenses", 0.0, "", 0),
            (3, "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND LGPL-2.1+ WITH x\nGNU General Public License", 0.0, "", 0)]
    got = {r.doc_id: r for r in licences.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(p.label, p.word) for p in got[0].places] == [("cc-by", 1), ("cc-by", 3), ("reserved", 5)]
    assert (got[0].n_words, got[1].n_words, got[2].places, got[0].freedom) == (8, 0, [], 0.0)
    assert got[3].tagged == ["gpl", "lgpl", "mit"] and got[3].freedom == licences.FREEDOM["gpl"]
    assert licences.evaluate("MIT AND GPL-3.0 OR Apache-2.0")[0] == 1.0
    assert all(licences.evaluate(e) is None for e in ("", "MIT OR", "(MIT", "MIT)", "MIT GPL", "AND MIT", "()"))
    for line, found in (("<!-- SPDX-License-Identifier: MIT -->", ["mit"]), ("SPDX-License-Identifier: MIT Copyright 2020", ["mit"]),
                        ("SPDX-License-Identifier: (MIT OR ISC) see more", ["isc", "mit"]), ("SPDX-License-Identifier: -", ["-"]),
                        ("SPDX-License-Identifier: ) MIT", []), ("SPDX-License-Identifier: MIT AND (ISC", ["mit"])):
        assert licences.scan(line, licences.automaton())["tagged"] == found, line
    assert licences.find_notices(empty).count() == 0


def ngram_counts(words: list[list[str]]) -> Counter:
    return Counter(tuple(ws[i:i + k]) for ws in words for k in (1, 2, 3) for i in range(len(ws) - k + 1))


def plain_lm_score(own: list[str], n: Counter, total: int, order: int) -> float:
    def share(gram):
        if len(gram) == 1:
            return n[gram] / total
        return n[gram] / n[gram[:-1]] if n[gram] > 1 else 0.4 * share(gram[1:])

    return sum(log(share(tuple(own[max(0, i + 1 - order):i + 1]))) for i in range(len(own)))


@pytest.mark.parametrize("order, block, part", [(2, 4_000_000, 8_000_000), (3, 4_000_000, 8_000_000), (3, 50, 700), (1, 1, 5000)])
def test_lm_scores_equal_plain_counts(docs, empty, monkeypatch, order, block, part):
    monkeypatch.setattr(lm_score, "PART_WORDS", part)
    made = [t or "" for t in texts()] + [texts()[7], "no id"]
    words = [t.lower().split() for t in made]
    n, total = ngram_counts(words), sum(map(len, words))
    rows = lm_score.score_documents(docs, order, block_words=block).collect()
    assert len(rows) == len(texts()) + 1
    for r in rows:
        own = words[-1] if r.doc_id is None else words[r.doc_id]
        times = 2 if r.doc_id == 7 else 1
        assert r.n_words == len(own) * times and (r.mean_log_score is None) == (not own)
        assert r.log_score == pytest.approx(plain_lm_score(own, n, total, order) * times)
    assert lm_score.score_documents(empty).count() == 0


def test_lm_counts_words_however_rare(spark):
    """Two words seen twice among 2.5 million still count as themselves."""
    made = ["rare pair"] * 2 + ["other thing", *["common words " * 50_000] * 25]
    words = [t.split() for t in made]
    n, total = ngram_counts(words), sum(map(len, words))
    got = lm_score.score_documents(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.log_score for r in got} == pytest.approx({i: plain_lm_score(ws, n, total, 3) for i, ws in enumerate(words)})


# About one text in seven labelled toxic there holds no abusive word at all, so no classifier can tell it.
@pytest.mark.parametrize("module, column, below, least", [(quality, "quality", 0.3, (0.9, 0.9)), (toxicity, "toxic", 0.7, (0.97, 0.75))])
def test_classifiers_on_held_out_rows(spark, data_root, docs, empty, module, column, below, least):
    folder = os.path.join(data_root, "sf0.1")
    known, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.selectExpr("doc_id", f"{column} AS label")
    model = module.train(known, labels.where("doc_id % 3 > 0"), per_class=600)
    scored = module.score_documents(known, model).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    right = (scored.score >= below) == (scored.label == 1)
    assert all(right[scored.label == y].mean() > least[y] for y in (0, 1))
    assert module.score_documents(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
    assert module.score_documents(empty, model).count() == 0
    filtered = (quality.filter_quality if module is quality else toxicity.drop_toxic)(docs, model)
    assert filtered.columns == docs.columns and filtered.count() <= docs.count()
    one_class = module.train(known, labels.where("label = 0"), per_class=20)
    assert module.score_documents(docs, one_class).where(f"score < {below}").count() == docs.count()
    assert module.score_documents(docs, module.train(empty, labels, per_class=5)).count() == docs.count()
