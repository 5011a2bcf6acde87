"""Draws the part of a corpus that resembles good text, by importance resampling.

Two generative models of hashed n-grams, one of labelled good documents and one
of the whole corpus, give each document a weight: how much likelier the good
model makes it.  Adding Gumbel noise to the log-weights and taking the highest
draws documents in proportion to their weights, without repeats, in one sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text_arrays import RangeHash, Texts, mix, slices, words
from encore.operators.ids import assign_dense_ids

BUCKETS = 1 << 16
PRIOR = 100  # n-grams in each bucket, on average, that the corpus lends to the good model


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and every pair of neighbouring words."""
    doc, start, end = words(texts)
    if not len(doc):
        return doc, doc
    word = RangeHash(texts.data)(start, end)
    pair = mix(word[:-1] * np.uint64(3) + word[1:])[doc[1:] == doc[:-1]]
    return (np.concatenate([doc, doc[1:][doc[1:] == doc[:-1]]]),
            (np.concatenate([word, pair]) % np.uint64(BUCKETS)).astype(np.int64))


def log_ratios(docs: DataFrame, good_ids: set[int]) -> np.ndarray:
    """For each bucket, the log of its share in the good documents over its share in all ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = np.array([i in good_ids for i in batch["doc_id"].to_pylist()], bool)
            for texts in slices(batch["text"]):
                doc, bucket = _grams(texts)
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[good[texts.first + doc]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])],
                                         names=["bucket", "every", "good"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "bucket long, every long, good long").groupBy("bucket").agg(
        F.sum("every").alias("every"), F.sum("good").alias("good")).toArrow()  # BUCKETS rows
    order = np.argsort(counts["bucket"].to_numpy())
    if not len(order):
        return np.zeros(BUCKETS)
    good, every = (counts[n].to_numpy()[order] for n in ("good", "every"))
    usual = (every + 1) / (every + 1).sum()
    # The good model starts from the corpus; what the labels show then moves it.
    start = PRIOR * BUCKETS
    return np.log((good + start * usual) / (good.sum() + start) / usual)


def resample(docs: DataFrame, good: DataFrame, share: float, most_labels: int = 20_000, seed: int = 1) -> DataFrame:
    """doc_id, log_weight, rank and ``kept`` for every row of ``docs`` (doc_id, text).

    The ``share`` of the rows with the highest noisy weights is kept.  The good
    model learns from at most ``most_labels`` of the ids in ``good`` (doc_id),
    those with the least hashes; the model of the corpus counts all of it.  An
    empty or null text has weight 0 in logarithms.  Ties go to the smaller id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = {r[0] for r in good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most_labels).collect()}
    ratios = log_ratios(docs, ids - {None})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                n = len(texts.offsets) - 1
                doc, bucket = _grams(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, n), pa.array(np.bincount(doc, ratios[bucket], n))],
                    names=["doc_id", "log_weight"])

    weighed = docs.mapInArrow(weigh, "doc_id long, log_weight double")
    # A number strictly between 0 and 1 from the id alone, so a repeated task draws the same.
    drawn = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = weighed.withColumn("_noisy", F.col("log_weight") - F.log(-F.log(drawn)))
    ranked = assign_dense_ids(noisy, [F.col("_noisy").desc(), F.col("doc_id")], "rank")
    return ranked.select("doc_id", "log_weight", "rank", (F.col("rank") <= F.ceil(F.lit(share) * _rows(ranked))).alias("kept"))


def _rows(df: DataFrame):
    return F.lit(df.count())
