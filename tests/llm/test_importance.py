"""Resampling against labels that it did not learn from, and its defined edge cases."""

import os

from encore.llm import importance, queries


def test_keeps_good_text_by_labels_held_out(spark):
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    got = importance.resample(docs, labels.filter("quality = 1 and doc_id % 2 = 0"), share=0.86)
    tested = got.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in tested) > 0.97 * len(tested)


def test_query_ranks_every_document(spark, odd):
    got = queries.resampled_documents(spark, odd).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
    kept = [r["rank"] for r in got if r.kept]
    assert len(got) > max(kept) == len(kept)


def test_odd_rows(spark, docs_of):
    docs = docs_of([None, "", " ", "good words here", "bad", (None, "x y"), (3, "good words here")])
    docs = docs.selectExpr("*", "1 as rank", "'a' as kept")
    good = docs.filter("doc_id = 3").select("doc_id")
    got = importance.resample(docs, good, share=0.5)
    assert got.count() == 7 and got.filter("kept").count() == 4
    assert {r.log_weight for r in got.filter("doc_id < 3").collect()} == {0.0}
    again = importance.resample(docs.repartition(1), good, share=0.5)
    assert sorted(got.collect(), key=repr) == sorted(again.collect(), key=repr)
    assert importance.resample(docs.limit(0), good, share=0.5).count() == 0
    assert importance.resample(docs, good.limit(0), share=0.0).filter("kept").count() == 0
