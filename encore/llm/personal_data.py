"""Finds personal data in text, also where no pattern describes it.

Fixed patterns mark e-mail and IP addresses, payment cards and phone numbers.
They are the seeds: the words in front of them ("call me at") become lexical
patterns, and whatever else looks like an identifier is an instance.  Spark
scores the graph of patterns and instances in turns: a pattern is as good as
the instances it has are known, an instance as sure as its patterns are good.
Instances that end up sure are identifiers of a form nobody wrote down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.spans import COVER, SPANS, covered
from encore.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What can be an identifier: a token with a digit and the groups of digits behind it, in all with at least five digits.
_APART = r"\s\"'<>()\[\]{},;!?*#$%&|"
_TOKEN = re.compile(rf"(?<![^{_APART}])[^{_APART}0-9]*+[0-9][^{_APART}]*+"
                    rf"(?:\x20(?:[A-Z]{{4}}\x20)?[0-9]++(?![^{_APART}.:]|[.:][0-9])){{0,9}}+")
_WORD = re.compile(r"\w+")


def _passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """From each @ outwards, so a long text without one costs nothing."""
    end = 0
    for m in _DOMAIN.finditer(text):
        before = text[end:m.start()]
        start = end + len(before.rstrip(_LOCAL))
        if start < m.start():
            end = m.end()
            yield "email", start, end


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find, by kind, then start."""
    found = list(_emails(text)) if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in
                                                                   (p.lstrip("0") or "0" for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _context(text: str, start: int, words: int) -> str | None:
    """The words right before a place, in lower case; null if there are fewer."""
    back = 40 * words
    while True:
        lo = max(0, start - back)
        found = _WORD.findall(text[lo:start])
        if len(found) > words or not lo:  # the first one found may have begun before ``lo``
            return " ".join(found[-words:]).lower() if len(found) >= words else None
        back *= 4


def _instances(docs: DataFrame, words: int) -> DataFrame:
    """Each row's number, its fixed spans, and all instances with their context."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("value", pa.string()), ("context", pa.string())]))
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                text = text or ""
                own = fixed_spans(text)
                for m in _TOKEN.finditer(covered(text, [(a, b) for _, a, b in own])):
                    value = m[0].rstrip(".:")
                    if sum(map(str.isdigit, value)) >= 5 and COVER not in value:
                        own.append((None, m.start(), m.start() + len(value)))
                rows.append([{"kind": k, "start": a, "end": b, "value": text[a:b], "context": _context(text, a, words)}
                             for k, a, b in own])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(rows, kind)],
                                             names=["doc_id", "text_hash", "found"])

    found = "array<struct<kind: string, start: int, end: int, value: string, context: string>>"
    return docs.select("doc_id", "text_hash", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, found {found}")


def sure_instances(edges: DataFrame, rounds: int = 3, support: int = 3, least: float = 0.7) -> DataFrame:
    """The values that good patterns vouch for, with their score.

    ``edges`` has one row (context, value, seed) for each value seen after a
    context.  A pattern is trusted with ``support`` sure values and an average
    score of ``least`` or more.
    """
    known = edges.filter("seed").select("value", F.lit(1.0).alias("sure")).distinct()
    for _ in range(rounds):
        patterns = edges.join(known, "value", "left").groupBy("context").agg(
            F.avg(F.coalesce("sure", F.lit(0.0))).alias("good"), F.count("sure").alias("n"))
        patterns = patterns.filter((F.col("n") >= support) & (F.col("good") >= least))
        # One minus the chance that every pattern is wrong.
        doubt = F.sum(F.log(1.0 - 0.99 * F.col("good")))
        known = edges.join(patterns, "context").groupBy("value").agg(
            F.max("seed").alias("seed"), (1.0 - F.exp(doubt)).alias("score"))
        known = known.select("value", F.when(F.col("seed"), 1.0).otherwise(F.col("score")).alias("sure"), "seed") \
            .filter(F.col("sure") >= least)
        learned = known.filter(~F.col("seed")).select("value", "sure")
        known = edges.filter("seed").select("value", F.lit(1.0).alias("sure")).distinct().unionByName(learned)
    return learned


def _text_hash(text_col: str):
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def find_personal_data(docs: DataFrame, words: int = 3, rounds: int = 3) -> DataFrame:
    """doc_id, text_hash and ``spans`` (see :mod:`encore.llm.spans`) for every row of ``docs``.

    Spans are ordered by kind, then start; learned ones come last and are of
    kind "context".  ``words`` is the length of a pattern.  A null text counts
    as empty.  A value with a learned span is marked wherever it stands.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "identifiers")
    _instances(docs.select("doc_id", F.col("text").cast("string").alias("text"), _text_hash("text").alias("text_hash")),
               words).write.parquet(path)
    # Rows get a number for good once they are stored.
    numbered = scratch_path(spark, "numbered-identifiers")
    spark.read.parquet(path).withColumn("row", F.monotonically_increasing_id()).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    each = rows.select("row", F.explode("found").alias("f")).select("row", "f.*")
    edges = each.filter("context is not null").groupBy("context", "value").agg(
        F.max(F.col("kind").isNotNull()).alias("seed"))
    learned = each.filter("kind is null").join(sure_instances(edges, rounds), "value").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end", F.lit(True).alias("learned")))
                     ).alias("more"))
    base = F.transform(F.filter("found", lambda s: s["kind"].isNotNull()), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("learned")))
    none = F.array().cast(SPANS)
    return rows.join(learned, "row", "left").select(
        "doc_id", "text_hash", F.concat(base.cast(SPANS), F.coalesce(F.col("more").cast(SPANS), none)).alias("spans"))


def redact(docs: DataFrame, words: int = 3, rounds: int = 3) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Where spans overlap, they become one with the kind of the first.  A null
    text stays null.
    """
    found = find_personal_data(docs, words, rounds).filter(F.size("spans") > 0)
    found = found.groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("_id"), _text_hash("text").alias("_hash"))
    on = keyed["_id"].eqNullSafe(found["doc_id"]) & (keyed["_hash"] == found["text_hash"])
    joined = keyed.join(found, on, "left").select("row", "spans")

    def part(done, s):
        new = s["start"] >= done["end"]
        return F.struct(
            F.when(new, F.concat(done["text"], F.substring(F.col("row.text"), done["end"] + 1, s["start"] - done["end"]),
                                 F.lit("<"), s["kind"], F.lit(">"))).otherwise(done["text"]).alias("text"),
            F.greatest(done["end"], s["end"]).alias("end"))

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    text = F.aggregate(ordered, F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), part, lambda done: F.concat(
        done["text"], F.substring(F.col("row.text"), done["end"] + 1, F.length("row.text"))))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(text)
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
