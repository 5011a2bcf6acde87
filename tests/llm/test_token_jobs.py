"""Encoding, packing and token files against direct encoding."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import packing, queries, token_files
from encore.llm.word_encoder import WordEncoder, tokenizer_file

TEXTS = [None, "", " ", "  two  gaps ", "a\n b \n\nc", "\n x", "don't  stop <|endoftext|> x<|endoftext|>y", "é ́x",
         "漢字 かな　x 😀", "tab\tand\x1ccontrol \x1d x", "long" * 3000, "many words " * 2000, "one two three", "one two three",
         "\r\n windows \r\n", "end ", "hello world\n", "a b\n\n", "x y z\t", "hello world\n again", "world\n\n end",
         "1,2.5 it's, don't. no\u00a0 break\u2003 wide \u201cquoted\u201d text \u00e0 la\u0085 x"]


def direct(name, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_ids_equal_whole_text_ids(spark, odd, name):
    texts = [t or "" for t in TEXTS] + [r.text or "" for r in spark.read.parquet(
        os.path.join(odd, "documents.parquet")).limit(300).collect()]
    words = WordEncoder(tokenizer_file(name), most_pieces=500)
    for lo in range(0, len(texts), 40):
        own = texts[lo:lo + 40]
        assert [x + b"\2\0\0\0" for x in words.encode(own)] == [x.tobytes() for x in direct(name, own)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_mix_of_spaces_marks_and_letters(name):
    parts = [" ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", "\u1680", "a", "Bc", "é", "à", "漢", "'s",
             "don't", ".", ",", "...", "?!", "12", "3", "\u0301", "”", "–", "<|endoftext|>", "😀", "-", "Σ", "İ"]
    choose = random.Random(5)
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 12))) for _ in range(20_000)]
    found = WordEncoder(tokenizer_file(name)).encode(texts)
    assert [x + b"\2\0\0\0" for x in found] == [x.tobytes() for x in direct(name, texts)]


def check_packed(rows, ids, capacity):
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for doc, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids[doc])
        assert all(r.length == capacity for r in own[1:]) and (len(ids[doc]) > capacity or len(own) == 1)
        assert all(r.ids_crc32 == zlib.crc32(ids[doc][r.start:r.start + r.length].tobytes()) for r in own)
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_keep_their_ids_when_joined(name):
    parts = ["a", "Bc", "é", "12", "$$", "#", "&", "(", ")", "*", "%", "'", "'s", "'ll", "\x01", " ", "  ", "\n", "\x1c", "\u00a0", "!"]
    choose = random.Random(7)  # all texts are made up for the test
    texts = ["".join(choose.choices(parts, k=choose.randint(1, 8))) for _ in range(20_000)]
    found = WordEncoder(tokenizer_file(name)).encode(texts)
    assert [x + b"\2\0\0\0" for x in found] == [x.tobytes() for x in direct(name, texts)]


def test_new_pieces_are_joined_where_white_space_has_tokens():
    words, sent = WordEncoder(tokenizer_file("byte_bpe_50k.json")), []
    plain = words.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    words.tokenizer = Counting()
    texts = [" ".join(f"word{i}x{j}$$" for j in range(50)) for i in range(20)]
    assert [x + b"\2\0\0\0" for x in words.encode(texts)] == [x.tobytes() for x in direct("byte_bpe_50k.json", texts)]
    assert len(sent) < 30  # for a thousand new words


def test_new_pieces_reach_the_tokenizer_joined():
    words, sent = WordEncoder(tokenizer_file("word_bpe_49k.json")), []
    plain = words.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    words.tokenizer = Counting()
    # Made up for the test: some pieces hold the mark that parts joined ones.
    texts = [" ".join(f"w{i}x{k}, it's" for i in range(500)) for k in range(4)] + ["a \x01 b\x01", "\x01", "\u0301,\x01 ,"]
    found = [np.frombuffer(x, "<u4").tolist() for x in words.encode(texts)]
    assert found == [e.ids for e in plain.encode_batch_fast(texts, add_special_tokens=False)]
    assert len(sent) < 200  # of over 2000 pieces


def test_packing_is_gapless_and_near_the_least_number(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()
    ids = dict(zip((r.doc_id for r in docs), direct("byte_bpe_50k.json", [r.text for r in docs])))
    found = check_packed(queries.packed_documents(spark, sf01).collect(), ids, 1024)
    least = -(-sum(map(len, ids.values())) // 1024)
    assert found <= 1.01 * least + 1


def test_packing_odd_texts_and_sequences(docs_of):
    docs, path = docs_of(TEXTS), tokenizer_file("byte_bpe_50k.json")
    ids = dict(enumerate(direct("byte_bpe_50k.json", TEXTS)))
    packed = packing.pack(packing.token_pieces(docs, path, 64, keep_ids=True), 64).cache()
    check_packed(packed.collect(), ids, 64)
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        assert bytes(whole[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]) == bytes(r.ids)
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0


def test_combinations_are_the_fullest():
    import itertools
    import random
    chance = random.Random(5)
    for _ in range(200):
        left = dict(sorted(((chance.randint(1, 30), chance.randint(1, 3)) for _ in range(5)), reverse=True))
        room = chance.randint(0, 60)
        every = (sum(k * n for k, n in zip(left, c)) for c in itertools.product(*(range(v + 1) for v in left.values())))
        taken = packing.fullest(left, room)
        assert sum(k * n for k, n in taken.items()) == max(x for x in every if x <= room)
        assert all(n <= left[k] for k, n in taken.items())


def test_token_files_hold_every_document(spark, odd, sf01):
    for folder in (odd, sf01):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).orderBy("doc_id", "text").collect()
        start, exp = 0, []
        for r, ids in zip(docs, direct("word_bpe_49k.json", [r.text for r in docs])):
            exp.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert sorted(map(tuple, queries.stored_tokens(spark, folder).collect())) == sorted(exp)


def test_token_files_of_odd_and_no_rows(spark, docs_of, scratch):
    docs = docs_of([(5, "b"), (5, "a"), (None, None), (5, "a"), (7, "")]).withColumn("ids", F.lit(1))
    token_files.write_token_files(docs, f"{scratch}/some", tokenizer_file("word_bpe_49k.json"))
    got = sorted(token_files.read_token_files(spark, f"{scratch}/some").collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 1), (5, 1, 2), (5, 3, 2), (5, 5, 2), (7, 7, 1)]
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_ids_are_packed_without_a_shuffle(docs_of):
    packed = packing.pack(packing.token_pieces(docs_of(TEXTS), tokenizer_file("byte_bpe_50k.json"), keep_ids=True))
    packed.collect()
    exchanges = [line for line in packed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert exchanges and all("rightHint=(strategy=broadcast)" in line for line in exchanges)
