"""Segmentations decode to their text, vary as asked, and without dropout equal the model's own."""

import os

import numpy as np
import pytest

from encore.llm import queries
from encore.llm.merge_dropout import DropoutEncoder, Vocabulary, segment
from encore.llm.word_encoder import tokenizer_file

TEXTS = ["", " ", "a", "  a  b\n\tc \xa0d é é ﬁ漢", "under▁score ▁ x", "x" * 5000, "😀 ß ẞ \x00 \x1f", "end  ", "\n",
         "the same words in the same order " * 30]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_no_dropout_is_the_models_own_segmentation(spark, sf001, model):
    from sentencepiece import SentencePieceProcessor
    own = SentencePieceProcessor(model_file=model)
    texts = [t for t in TEXTS if "▁" not in t] + [
        r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    got = DropoutEncoder(model, 1, 0.0).encode(texts, list(range(len(texts))))
    assert [x.tolist() for x in got] == own.encode(texts, num_threads=1)


def test_words_together_equal_words_alone(model):
    words, vocabulary = "▁the ▁Kätzchen ▁▁▁x 漢a漢 ▁ ▁segmentation aaaaaaaaaaaaaaaa \udc81b".split(), Vocabulary(model)
    for dropout in (0.0, 0.1, 0.6):
        keys = np.arange(len(words)) * 99_991
        alone = [np.array(vocabulary.encode_word(w, int(k), dropout), "<i4").tobytes() for w, k in zip(words, keys)]
        assert vocabulary.encode_words(words, keys, dropout) == alone


def test_every_occurrence_draws_its_own_merges(model):
    vocabulary = Vocabulary(model)
    once, = DropoutEncoder(model, 1, 0.1).encode(["of " * 20_000], [7])
    whole = int((once == vocabulary.ids["▁of"]).sum())
    # "▁of" is whole unless its last merge or all ways to it are skipped.
    assert 0.8 * 20_000 < whole < 0.95 * 20_000
    long = "internationalization"
    ids, = DropoutEncoder(model, 1, 0.1).encode([" ".join([long] * 2000)], [7])
    ways = {tuple(x) for x in np.split(ids, np.flatnonzero([vocabulary.parts[i][:1] == b" " for i in ids]))}
    assert len(ways) > 100


def test_words_encoded_once_equal_words_encoded_alone(model):
    texts = ["the segmentation of the Kätzchen under▁score " * 40 + "x" * 60, "the " * 500]
    shared, alone = DropoutEncoder(model, 3, 0.3), DropoutEncoder(model, 3, 0.3)
    alone._ways = lambda words, keys: np.arange(len(words))
    assert [x.tolist() for x in shared.encode(texts, [1, 2])] == [x.tolist() for x in alone.encode(texts, [1, 2])]


def test_every_text_decodes_and_words_vary(docs_of, rows, model):
    docs = docs_of([*TEXTS, None, (None, TEXTS[3]), TEXTS[9]]).selectExpr("*", "1 as key", "2 as ids")
    got = rows(segment(docs, model))
    vocabulary = Vocabulary(model)
    assert all(r["lossless"] for r in got.values())
    assert all(vocabulary.decode(np.array(got[i]["ids"])) == t for i, t in enumerate(TEXTS) if t)
    assert got[10]["ids"] == [] and got[10]["n_tokens"] == 0
    assert got[9]["ids"] != got[12]["ids"]  # one text under two ids
    assert rows(segment(docs.repartition(1), model)) == got
    assert rows(segment(docs, model, seed=2))[9] != got[9]
    assert len(rows(segment(docs, model, dropout=0.0))[9]["ids"]) < len(got[9]["ids"])
    assert segment(docs.limit(0), model).count() == 0


def test_query_loses_nothing(spark, odd):
    found = queries.varied_segmentations(spark, odd)
    assert found.filter("not lossless or n_tokens != size(ids)").count() == 0
    assert found.count() == spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
