"""Suffix arrays and removed repeats against plain versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from encore.llm import queries, substring_dedup
from encore.llm.suffix_sort import common_prefixes, suffix_array


@pytest.mark.parametrize("seed", range(6))
def test_suffix_array_and_prefixes(seed):
    chance = random.Random(seed)
    data = bytes(chance.choice(b"\x01\x02\x03" if seed % 2 else b"abcdefgh") for _ in range(700)) + b"a" * 60 * (seed % 3)
    data = data[:300] * 2 + data + b"\0"
    order = suffix_array(np.frombuffer(data, np.uint8), 2000)
    assert list(order) == sorted(range(len(data)), key=lambda i: data[i:])
    shared = common_prefixes(np.frombuffer(data, np.uint8), order, 64)
    for k in range(1, len(order)):
        a, b = data[order[k - 1]:], data[order[k]:]
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[k] == min(64, same)


def plain(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i:i + length]) for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, np.int64)
        for i in range(len(t) - length + 1):
            if seen[hash(t[i:i + length])] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append((len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("fixture", ["odd", "sf01"])
def test_query_equals_a_plain_version(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    exp = sorted((r.doc_id, *x) for r, x in zip(docs, plain([r.text for r in docs])))
    assert sorted(map(tuple, queries.documents_without_repeats(spark, folder).collect())) == exp


@pytest.mark.parametrize("most_segments", [4000, 2])
def test_edges_of_repeats(docs_of, most_segments):
    chance = random.Random(3)
    text = lambda n: "".join(chance.choice("abcdeé漢 ") for _ in range(n))
    passage, second = text(420), text(300)
    texts = [text(chance.randint(0, 500)) + passage[chance.randint(0, 60):chance.randint(380, 420)] + text(200)
             for _ in range(30)]
    texts += [None, "", "x" * 399, "x" * 400, "y" * 401, "ab" * 300, passage, passage, second + second, passage + second,
              text(50) + second + text(70) + second, texts[0], texts[1] + "."]
    docs = docs_of(texts).selectExpr("*", "'x' as spans", "1 as at")
    got = substring_dedup.remove_repeats(docs, most_segments=most_segments)
    assert got.columns == [*docs.columns, "result"]
    found = {r.doc_id: (r.result.n_bytes, r.result.n_removed, r.result.n_spans,
                        hashlib.sha256(r.result.kept).hexdigest()) for r in got.collect()}
    assert found == dict(enumerate(plain(texts)))


def test_null_and_repeated_ids_and_no_rows(docs_of):
    long = "".join(random.Random(1).choice("abcdefg ") for _ in range(900))
    docs = docs_of([(None, long), (None, long), (1, long[:700]), (1, "short"), (2, None)])
    got = sorted((r.doc_id or 0, r.result.n_removed) for r in substring_dedup.remove_repeats(docs).collect())
    assert got == [(0, 900), (0, 900), (1, 0), (1, 700), (2, 0)]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_texts_are_cut_between_characters(docs_of):
    passage = "".join(chr(0xE0 + i * i % 30) + str(i) for i in range(160))  # 400 bytes and more, in two-byte letters
    docs = docs_of([(1, "a" + passage + "é!"), (2, "b" + passage), (3, "clean"), (4, None), (5, passage[:90])])
    docs = docs.withColumn("result", docs["doc_id"] + 1).withColumn("spans", docs["text"])  # names used inside
    got = substring_dedup.cut_texts(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: (r.text, r.result) for r in got.collect()} == {
        1: ("aé!", 2), 2: ("b", 3), 3: ("clean", 4), 4: (None, 5), 5: (passage[:90], 6)}
    assert substring_dedup.remove_repeats(docs).filter("result.n_removed > 0").count() == 2
