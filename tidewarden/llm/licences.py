"""Licence notices and identifier tags in texts, and what licence expressions allow."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.llm.common import read_table, texts_of

# Phrases that name a licence, with its label; the first three are the core ones.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "public domain": "public-domain",
}
CORE_LABELS = ("cc-by", "gpl", "reserved")

# How freely a text may be used under a licence: 1 freely, 0 not at all.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "mit": 1.0, "bsd": 1.0, "apache": 1.0, "isc": 1.0, "cc-by": 0.9, "mpl": 0.7,
    "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.5

TAG = "spdx license identifier"
TAG_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
EXPRESSION_PART = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

PLACE = "struct<label:string,phrase:string,word:bigint>"
SCHEMA = f"doc_id long, n_words long, places array<{PLACE}>, expressions array<string>, tagged array<string>, freedom double"

# Bytes of words stay, A-Z in small letters; all others become spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def family(identifier: str) -> str:
    """Label of a licence identifier: its known family, or the identifier in small letters."""
    name = identifier.lower().rstrip("+")
    known = [f for f in FREEDOM if name == f or name.startswith(f + "-")]
    return max(known, key=len, default=name)


def postfix(expression: str) -> list[str] | None:
    """Order an and/or/with expression for evaluation by the shunting-yard method; None if it is malformed."""
    out, stack, want_name = [], [], True
    for part in EXPRESSION_PART.findall(expression):
        word = part.lower()
        if word in PRECEDENCE:
            if want_name:
                return None
            while stack and stack[-1] != "(" and PRECEDENCE[stack[-1]] >= PRECEDENCE[word]:
                out.append(stack.pop())
            stack.append(word)
            want_name = True
        elif part == ")":
            if want_name:
                return None
            while stack and stack[-1] != "(":
                out.append(stack.pop())
            if not stack:
                return None
            stack.pop()
        elif not want_name:
            return None
        elif part == "(":
            stack.append(part)
        else:
            out.append(part)
            want_name = False
    if want_name or "(" in stack:
        return None
    return out + stack[::-1]


def leading_expression(line: str) -> str:
    """The longest well-formed expression that ``line`` begins with, or the line itself if it begins with none."""
    depth, want_name, end = 0, True, 0
    for m in EXPRESSION_PART.finditer(line):
        part = m[0].lower()
        if want_name != (part == "(" or part not in PRECEDENCE and part != ")"):
            break
        depth += (part == "(") - (part == ")")
        if depth < 0:
            break
        if part != "(":
            want_name = part in PRECEDENCE
        if not want_name and not depth:
            end = m.end()
    return line[:end] or line


def evaluate(expression: str) -> tuple[float, list[str]] | None:
    """Freedom an expression grants and the labels of its licences; None if it is malformed.

    ``or`` offers the freer side, ``and`` binds to the stricter one, and an exception
    named by ``with`` lifts its licence by a tenth.
    """
    parts = postfix(expression)
    if parts is None:
        return None
    stack: list[tuple[float, list[str]]] = []
    for p in parts:
        if p in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            if p == "with":
                stack.append((min(1.0, left[0] + 0.1), left[1]))
            else:
                stack.append(((max if p == "or" else min)(left[0], right[0]), left[1] + right[1]))
        else:
            label = family(p)
            stack.append((FREEDOM.get(label, UNKNOWN), [label]))
    return stack[0]


def automaton() -> ahocorasick.Automaton:
    """Matcher of all phrases and of the identifier tag as whole words."""
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str, matcher: ahocorasick.Automaton) -> dict:
    """Words, places of phrases, tagged expressions and freedom of one text.

    Words are runs of letters a-z, digits and characters beyond ASCII. ``freedom`` is that
    of the strictest notice or expression, as all of them bind; it is 0.5 without any, and a
    malformed expression counts as unknown.
    """
    words = text.encode().translate(_WORD_BYTES).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")  # one character for each byte
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in matcher.iter(line)]
    if not hits:
        return {"n_words": len(words), "places": [], "expressions": [], "tagged": [], "freedom": UNKNOWN}
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    at = np.searchsorted(spaces, [h[0] for h in hits])
    places = sorted(({"label": PHRASES[p], "phrase": p, "word": int(i)} for i, (_, p) in zip(at, hits) if p != TAG),
                    key=lambda x: (x["word"], x["phrase"]))
    expressions = [leading_expression(m.strip()) for m in TAG_LINE.findall(text)] if any(p == TAG for _, p in hits) else []
    values = [evaluate(e) or (UNKNOWN, []) for e in expressions]
    levels = [FREEDOM[x["label"]] for x in places] + [v for v, _ in values]
    return {"n_words": len(words), "places": places, "expressions": expressions,
            "tagged": sorted({label for _, labels in values for label in labels}), "freedom": min(levels, default=UNKNOWN)}


def find_notices(docs: DataFrame) -> DataFrame:
    """Scan every whole text: ``doc_id``, ``n_words``, ``places``, ``expressions``, ``tagged`` and ``freedom``.

    ``places`` lists each phrase found with its label and first word, counted from 0;
    ``tagged`` the licences named by identifier tags. What follows an expression on a tag's line
    doesn't matter. A NULL text counts as empty, repeated rows are scanned each, other columns of
    ``docs`` are ignored, and an empty input gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton()
        place = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64())])
        kinds = {"n_words": pa.int64(), "places": pa.list_(place), "expressions": pa.list_(pa.string()),
                 "tagged": pa.list_(pa.string()), "freedom": pa.float64()}
        for b in batches:
            rows = [scan(t, matcher) for t in texts_of(b.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in kinds.items())], ["doc_id", *kinds])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document and where its core notices stand, to decide what may be used."""
    core = F.filter("places", lambda p: p["label"].isin(*CORE_LABELS))
    first = F.transform(core, lambda p: p["word"])
    names = F.transform("places", lambda p: p["label"])
    return (find_notices(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", F.size(core).cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
                    F.array_max(first).alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct(F.transform(core, lambda p: p["label"]))), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(names, F.col("tagged"))), ",").alias("labels"),
                    F.col("freedom").alias("score")))
