"""Exact duplicates, repeated stretches and spelling variants against plain versions, on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewarden.llm import exact_dedup, repeats, spelling

SCHEMA = "doc_id long, text string, part long, n long, word string, runs string"
CLASHING = (1, 2, "x", "y")


def frame(spark, rows):
    """Rows of (doc_id, text) with columns whose names clash with those of results."""
    return spark.createDataFrame([(*r, *CLASHING) for r in rows], SCHEMA)


def test_equal_texts(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choices(["stone", "Straße", "été", "12", "..."], k=rng.randint(1, 40))) for _ in range(40)]
    texts = [None, "", " \t\n", *base, *(t.replace(" ", "\n ") for t in base[:20]), *[base[0]] * 30, "x" * 3000, " ", "  "]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[5] + " "), (None, "only here"), (None, "only here")]
    plain = ["".join(c for c in t or "" if c not in " \t\n\v\f\r") for _, t in rows]
    groups = {}
    for i, ((doc_id, text), p) in enumerate(zip(rows, plain)):
        groups.setdefault(p, []).append((-len(text or ""), doc_id is None, doc_id or 0))
    want = Counter()
    for (doc_id, _), p in zip(rows, plain):
        best = min(groups[p])
        want[doc_id, None if best[1] else best[2], len(groups[p]), hashlib.sha256(p.encode()).hexdigest()] += 1
    for limit in (exact_dedup.TABLE_BYTES, 500):  # the small table is full after a few texts, so that passes follow
        got = exact_dedup.exact_duplicates(frame(spark, rows), limit, limit).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert Counter(r.text_sha256 for r in got if r.kept) == Counter({hashlib.sha256(p.encode()).hexdigest(): 1 for p in groups})
        assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_dedup.exact_duplicates(frame(spark, [])).count() == 0


def plain_runs(words: list, least: int, rounds: int) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // rounds + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(least, rounds * q):
                found.setdefault((start, length), q)  # the smallest period comes first
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


@pytest.mark.parametrize("rounds", [3, 4, 5])
def test_runs_of_random_words(rounds):
    rng = random.Random(rounds)
    for _ in range(1500):
        words = []
        while len(words) < rng.randint(0, 150):
            part = rng.choices(range(rng.randint(1, 4)), k=rng.randint(1, 12))
            words += part * rng.choice([1, 1, 2, 3, 4, 5, 9]) + part[:rng.randint(0, len(part))]
        assert repeats.find_runs(np.array(words, np.int64), 6, rounds) == plain_runs(words, 6, rounds), words
    assert repeats.find_runs(np.zeros(100_000, np.int64)) == [(0, 100_000, 1)]


def test_repeated_stretches(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a b " * 5 + "c"), (5, "x " * 5), (6, "go " * 6 + "on on"), (6, "go " * 6 + "on on"), (None, "a  b\tc")]
    docs = frame(spark, rows)
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.repeated_stretches(docs).collect()))
    again = (6, 7, [(0, 6, 1)], "go on on")
    assert got == [(0, 3, [], "a b c"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 11, [(0, 10, 2)], "a b c"), (5, 5, [], "x x x x x"), again, again]
    digest = {r.doc_id: r for r in repeats.run_digests(docs).collect()}
    assert digest[4][1:6] == (1, 0, 10, 2, 5000) and digest[4].runs_sha256 == hashlib.sha256(b"0,10,2\n").hexdigest()
    assert digest[1][1:6] == (0, None, None, None, None) and digest[1].runs_sha256 == digest[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert repeats.repeated_stretches(frame(spark, [])).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark, monkeypatch):
    rng = random.Random(2)
    words = ["".join(rng.choices("aabé", k=rng.randint(7, 9))) for _ in range(150)] + ["morning", "mornin", "mornings", "Mornings", "mourning", "été" * 400]
    texts = [" ".join(rng.choices(words, k=50)) + rng.choice([" 12morning3", ",Mourning;", "\n"]) for _ in range(60)] + ["morning " * 400, "blossom " * 90 + "blossoms " * 20 + "blossomss " * 4, None, ""]
    counts = Counter(w for t in texts for w in re.findall("[a-zà-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 3 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[form[w]] for w in form if form[w])
    docs = frame(spark, list(enumerate(texts)))
    assert {tuple(r) for r in spelling.spelling_variants(docs, ratio=3).collect()} == want
    found = spelling.near_words(spelling.word_counts(docs).where("n >= 2"), tile_rows=3)  # groups are cut into many tiles
    assert {r.word: r.n_near for r in found.collect()} == {w: len(v) for w, v in near.items() if v}
    assert spelling.spelling_variants(frame(spark, [])).count() == 0
