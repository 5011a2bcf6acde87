"""The rules against a plain Python version, and what they keep and drop."""

import os
import re

import pytest
from pyspark.sql import functions as F

from encore.llm import queries, quality_rules

PROSE = "The council met in the old hall and it was agreed that the bridge is to be mended by spring. "


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs, covered = {}, set()
    for i in range(len(words) - 2):
        runs.setdefault(tuple(words[i:i + 3]), []).append(i)
    for found in runs.values():
        if len(found) > 1:
            covered.update(i + k for i in found for k in range(3))
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(covered), "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words)}


TEXTS = [None, "", " \t\r\n\x0b\x0c ", "one", "a a a a", "a b c a b c a b c", "x\n\nx\n x\nx", "é 漢字 😀 b  c",
         "#*$%&|<> ##", PROSE * 9, " ".join(f"w{i}" for i in range(49)), " ".join(f"w{i}" for i in range(50)),
         "\n".join(f"line {i % 7} of {i}" for i in range(400)), "a\tb\x0bc\x1cd e\x85f", "word " * 30_000]


def test_measures_equal_a_plain_version(docs_of, rows):
    got = rows(docs_of(TEXTS).select("doc_id", quality_rules.judge(F.col("text")).alias("j"))
               .select("doc_id", "j.measures.*", "j.base_failed"))
    for i, text in enumerate(TEXTS):
        assert {k: got[i][k] for k in plain(text)} == plain(text), repr(text)[:80]


@pytest.mark.parametrize("fixture", ["sf001", "odd"])
def test_query_equals_a_plain_version(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    for row in queries.judged_documents(spark, folder).collect():
        exp = plain(texts[row.doc_id])
        assert {k: row[k] for k in exp} == exp
        assert not (row.kept and row.base_failed)


def test_keeps_labelled_good_text_and_drops_bad(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    found = queries.judged_documents(spark, sf01).join(labels, "doc_id").filter("not base_failed").collect()
    good, bad = ([r.kept for r in found if r.quality == q] for q in (1, 0))
    assert sum(good) > 0.99 * len(good) and sum(bad) < 0.1 * len(bad)


def test_passing_leaves_rows_as_they_are(spark, docs_of):
    clean = " ".join(f"{w}{i} of the" for i, w in enumerate(PROSE.split()))
    docs = docs_of([clean, None, "", "short"]).withColumn("measures", F.lit(7)).withColumn("kept", F.lit("x"))
    assert quality_rules.passing(docs).collect() == docs.filter("doc_id = 0").collect()
    assert quality_rules.passing(docs.limit(0)).count() == 0
