"""Every stage of the pipeline on the columns it must keep, and the whole of it."""

import os
import random
import re

import corpus_pipeline
from encore.llm import quality_rules
from pyspark.sql import functions as F


def test_stages_on_given_and_odd_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = first = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        texts = {}
        for name, stage in corpus_pipeline.STAGES:
            was, docs = docs, stage(spark, docs, folder).cache()
            assert 0 < docs.count()
            if name != "packing":
                assert docs.dtypes == first.dtypes and docs.count() <= was.count()
            texts[name] = docs
        good = first.filter(quality_rules.judge(F.col("text"))["kept"])
        assert texts["quality rules"].count() == good.count()
        assert texts["repeated passages"].count() == texts["near duplicates"].count()
        assert not [r for r in texts["personal data"].collect() if re.search(r"\w@[\w-]+\.[a-z]", r.text or "")]
        assert docs.select("doc_id").distinct().count() == texts["personal data"].count()
        assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0


def test_a_passage_of_fifty_words_that_two_documents_share_is_cut(spark):
    chance = random.Random(5)
    words = lambda n: " ".join("".join(chance.choices("abcdefghij", k=chance.randint(1, 8))) for _ in range(n))
    passage, own = words(52), [words(90) for _ in range(4)]
    assert 250 < len(passage) < 400
    docs = spark.createDataFrame([(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}"), (3, words(60))],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left[1] == own[0] + own[1] and left[2] == own[2] + own[3]
    assert len(left[3].split()) == 60


def test_all_stages_take_no_rows(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0


def test_run(spark, sf001):
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(corpus_pipeline.run(spark, sf001).columns)
