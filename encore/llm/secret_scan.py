"""Finds credentials in text: by fixed patterns, and by formats learned from what those find.

One pass marks assignments, access keys and long hexadecimal strings, and
takes every other token of six or more characters, the least that an assigned
secret has, as a candidate.  The marked strings are the
labelled examples: for each kind a probabilistic automaton learns their
format.  One more has the format of ordinary tokens, from counts over all
candidates.  A candidate that a credential's automaton finds far more likely than
the ordinary one is a secret that no pattern names.  A string counts once, however
many copies of it there are.

Formats are sequences of character classes, so no credential is stored; a hash
tells different strings apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.automata import Automaton
from encore.llm.spans import COVER, SPANS, covered
from encore.session import scratch_path

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(rf"(?<![A-Za-z0-9+/_=\-{COVER}])[A-Za-z0-9+/_=-]{{6,}}+(?!{COVER})")
_REMEMBERED = 200_000  # so many strings that a task has seen are kept, to handle most of them once

# Character classes and how many characters each has; other characters stand for themselves.
_CLASSES = {"0": "0123456789", "f": "abcdef", "z": "ghijklmnopqrstuvwxyz", "F": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}
_FORMAT = str.maketrans({c: k for k, own in _CLASSES.items() for c in own})
_SYMBOLS = len(_CLASSES) + len("+/_=-.")
_CONTEXT = 2  # so many symbols before one tell what is ordinary there; more would learn single secrets


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def fixed_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, where the credential starts) of what the patterns find, by start, then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _others(text: str, own: list[tuple[str, int, int, int]]) -> str:
    """``text`` with everything covered that the patterns found."""
    return covered(text, ((a, b) for _, a, b, _ in own))


def _formats(docs: DataFrame) -> DataFrame:
    """(kind, string, format) of each different credential and, with a null kind, of each different candidate."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str | None, str]] = set()
        for batch in batches:
            new: set[tuple[str | None, str]] = set()
            for text in batch["text"].to_pylist():
                text = text or ""
                own = fixed_spans(text)
                new.update((k, text[at:b]) for k, _, b, at in own)
                new.update((None, t) for t in set(_TOKEN.findall(_others(text, own))))
            new -= seen
            seen = new if len(seen) > _REMEMBERED else seen | new
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in new], pa.string()), pa.array([_hash(t) for _, t in new], pa.int64()),
                 pa.array([t.translate(_FORMAT) for _, t in new], pa.string())], names=["kind", "string", "format"])

    return docs.select("text").mapInArrow(scan, "kind string, string long, format string").distinct()


class Formats:
    """Automata of each kind of credential, learned from (kind, format) pairs, and one of ordinary tokens."""

    def __init__(self, examples: list[tuple[str, str]], odds: float = 1.0):
        """``odds``: how many candidates there are for each known credential."""
        self.least = max(1.0, log(odds))
        by_kind: dict[str, list[str]] = {}
        for kind, text in sorted(examples):
            by_kind.setdefault(kind, []).append(text)
        self.secret = {kind: Automaton(own[::2]) for kind, own in by_kind.items() if len(own) > 1}
        self.typical = {}
        for kind, learned in self.secret.items():  # every other credential only shows what scores are usual
            scores = sorted(learned.score(t, _SYMBOLS) / max(1, len(t)) for t in by_kind[kind][1::2])
            unsure = 1 / len(scores)  # few examples show less of the range
            self.typical[kind] = scores[len(scores) // 100] - unsure, scores[-1 - len(scores) // 100] + unsure
        self.ordinary: Automaton | None = None

    def learn_ordinary(self, candidates: DataFrame, rounds: int = 3) -> None:
        """Learns what is ordinary from all ``candidates`` (format, n).

        A few of those are secrets without a name, so tokens that a credential's
        automaton explains better are left out when the next round counts again.
        """

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: Counter[tuple[str, str]] = Counter()
            for batch in batches:
                for text, n in zip(batch["format"].to_pylist(), batch["n"].to_pylist()):
                    if self.ordinary is None or not self.kind(text):
                        for i in range(len(text) + 1):
                            total[text[max(0, i - _CONTEXT):i], text[i:i + 1]] += n
            yield pa.RecordBatch.from_pylist([{"context": c, "symbol": s, "n": n} for (c, s), n in total.items()],
                                             pa.schema([("context", pa.string()), ("symbol", pa.string()), ("n", pa.int64())]))

        for _ in range(rounds if self.secret else 1):
            counts = candidates.mapInArrow(count, "context string, symbol string, n long").groupBy("context", "symbol").agg(
                F.sum("n").alias("n")).collect()  # bounded by the number of symbols
            self.ordinary = Automaton.of_contexts(sorted(map(tuple, counts)), _CONTEXT)

    def kind(self, text: str) -> str | None:
        """The likeliest kind of credential with this format; none if an ordinary token is as likely.

        Ordinary tokens are the more common ones, so a credential's automaton must outdo theirs by those odds.
        The format must score for each character what the kind's own credentials do.
        """
        least, found = self.ordinary.score(text, _SYMBOLS) + self.least, None
        for kind, learned in self.secret.items():
            score, (low, high) = learned.score(text, _SYMBOLS), self.typical[kind]
            if score > least and low <= score / max(1, len(text)) <= high:
                least, found = score, kind
        return found


def find_secrets(docs: DataFrame, most_examples: int = 1000) -> DataFrame:
    """doc_id and ``spans`` (see :mod:`encore.llm.spans`) for every row of ``docs``.

    Spans are ordered by start, then kind.  Learned ones are of kind
    "format_" and the kind that they resemble.  Each kind's automaton learns from
    at most ``most_examples`` different credentials, those with the least hashes;
    what is ordinary is learned from all candidates, and all are scored.  A null
    text counts as empty.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    path = scratch_path(spark, "credential-formats")
    _formats(texts).write.parquet(path)
    found = spark.read.parquet(path)
    sample = [row for kind in KINDS for row in found.filter(F.col("kind") == kind).orderBy("string", "format")
              .limit(most_examples).collect()]
    credentials, candidates = found.agg(F.count("kind"), F.count_if(F.col("kind").isNull())).first()
    formats = Formats([(r["kind"], r["format"]) for r in sample], max(1, candidates) / max(1, credentials))
    counted = scratch_path(spark, "candidate-formats")
    found.filter("kind is null").groupBy("format").agg(F.count(F.lit(1)).alias("n")).write.parquet(counted)
    formats.learn_ordinary(spark.read.parquet(counted))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary: set[str] = set()
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                text = text or ""
                own = fixed_spans(text)
                spans = [(a, KINDS.index(k), k, b, False) for k, a, b, _ in own]
                rest = _others(text, own)
                new = set(_TOKEN.findall(rest)) - ordinary
                kinds = {t: k for t in new if (k := formats.kind(t.translate(_FORMAT)))}
                if kinds:
                    spans += [(m.start(), len(KINDS), f"format_{kinds[m[0]]}", m.end(), True)
                              for m in _TOKEN.finditer(rest) if m[0] in kinds]
                if len(ordinary) > _REMEMBERED:
                    ordinary.clear()
                ordinary |= new - kinds.keys()
                rows.append([{"kind": k, "start": a, "end": b, "learned": new} for a, _, k, b, new in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])))],
                names=["doc_id", "spans"])

    return texts.mapInArrow(judge, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                   f"spans {SPANS.simpleString()}")
