"""Near-duplicate groups against all pairs compared one by one."""

import os
import random
import re

import pytest

from encore.llm import jaccard_join, queries


def plain_groups(docs, size=5, percent=80):
    """The same result from every pair of sets of word runs."""
    sets, where = [], {}
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets.append(runs)
        for run in runs:
            where.setdefault(run, []).append(len(sets) - 1)
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in {j for run in x for j in where[run] if j < i}:
            both = len(x & sets[j])
            if 100 * both >= percent * (len(x) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[root(i)] = min(least.get(root(i), doc), doc)
    return {doc: (len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(docs)}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("fixture", ["odd", "sf01"])
def test_query_equals_all_pairs(spark, request, fixture):
    folder = request.getfixturevalue(fixture)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()]
    assert found(queries.near_duplicate_groups(spark, folder)) == plain_groups(docs)


def test_edited_copies_short_texts_and_shared_passages(docs_of):
    chance = random.Random(8)
    word = lambda: chance.choice("abcdefgh") + str(chance.randrange(3000))
    passage = [word() for _ in range(60)]
    docs = []
    for _ in range(25):
        own = [word() for _ in range(chance.randint(8, 160))]
        docs.append(own)
        for _ in range(chance.randint(0, 6)):  # copies of copies drift apart in chains
            own = list(own)
            for _ in range(chance.randint(0, 4)):
                own[chance.randrange(len(own))] = word()
            docs.append(own)
        docs.append([word() for _ in range(chance.randint(0, 20))] + passage)
    texts = [" ".join(d) for d in docs] + ["", None, " \n", "One two", "one TWO", "one two three", "É a b c d", "é a b c d"]
    chance.shuffle(texts)
    assert found(jaccard_join.near_duplicates(docs_of(texts))) == plain_groups(list(enumerate(texts)))


def test_one_of_each_group_stays(spark, docs_of):
    a, b = " ".join(f"a{i}" for i in range(80)), " ".join(f"b{i}" for i in range(80))
    docs = docs_of([(4, a), (2, a + " end"), (9, b), (None, a), (7, None), (8, None), (9, b)])
    docs = docs.selectExpr("*", "1 as n", "'x' as component_id")
    assert sorted((r.doc_id or -1) for r in jaccard_join.one_of_each(docs).collect()) == [2, 7, 8, 9]
    assert jaccard_join.one_of_each(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_keep_one_row_of_each_group(docs_of):
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    docs = docs_of([(1, a), (5, a), (5, b), (6, c), (6, c), (None, "x " + c), (None, "no copy"), (None, "of these"), (None, "of these")])
    kept = [(r.doc_id, r.text) for r in jaccard_join.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (5, b), (6, c), (None, "no copy"), (None, "of these")], key=str)


def test_rows_with_one_id_are_one_node(docs_of):
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    docs = docs_of([(1, a), (5, a), (5, b), (7, b), (8, c), (None, c), (9, "")])
    found = sorted(((r.doc_id or 0, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()), key=str)
    assert found == [(0, None), (1, 1), (5, 1), (5, 1), (7, 1), (8, 8), (9, 9)]


def test_a_passage_in_many_documents_is_compared_in_blocks(docs_of, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    monkeypatch.setattr(jaccard_join, "FEW", 2)
    chance = random.Random(2)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for i in range(120):
        own = [f"w{chance.randrange(10 ** 6)}" for _ in range(chance.randint(10, 40))]
        texts.append(" ".join(own + passage))
        if i % 4 == 0:
            texts.append(" ".join(own[:-1] + passage))
    chance.shuffle(texts)
    assert found(jaccard_join.near_duplicates(docs_of(texts))) == plain_groups(list(enumerate(texts)))


def test_links_of_many_near_copies_grow_with_their_number(spark, docs_of):
    chance = random.Random(4)
    base = [f"b{i}" for i in range(100)]

    def edited():
        own = list(base)
        for at in chance.sample(range(100), 3):
            own[at] = f"w{chance.randrange(10 ** 6)}"
        return " ".join(own)

    docs = docs_of([edited() for _ in range(200)])
    runs = jaccard_join._runs_of(docs, docs.select("doc_id"), 5)
    signed = jaccard_join._signatures(docs, jaccard_join.frequent_levels(docs, 5), 5, 60)
    tile = signed.join(runs, "doc_id").selectExpr("1L as run", "doc_id", "doc_id as group", "n", "short", "runs")
    links = jaccard_join._links_apart(tile, 60).collect()
    assert 150 < len(links) < 200  # of up to 19,900 pairs


def test_near_copies_are_compared_once_not_in_every_passage_they_share(docs_of, monkeypatch):
    chance = random.Random(6)
    texts = []
    for _ in range(60):
        own = [f"b{i}" for i in range(300)]
        for at in chance.sample(range(300), chance.randint(2, 12)):
            own[at] = f"w{chance.randrange(10 ** 6)}"
        texts.append(" ".join(own))
    compared, links_apart = [], jaccard_join._links_apart

    def counted(apart, percent):
        compared.append(apart.count())
        return links_apart(apart, percent)

    monkeypatch.setattr(jaccard_join, "_links_apart", counted)
    assert found(jaccard_join.near_duplicates(docs_of(texts))) == plain_groups(list(enumerate(texts)))
    assert len(compared) == 1 and 1 < compared[0] <= len(texts)


def test_more_runs_are_sorted_in_more_tasks(docs_of, rows, monkeypatch):
    tasks, stored = {}, jaccard_join._stored

    def counted(df, purpose):
        tasks[purpose] = df.rdd.getNumPartitions()
        return stored(df, purpose)

    monkeypatch.setattr(jaccard_join, "_stored", counted)
    monkeypatch.setattr(jaccard_join, "SORTED", 20, raising=False)
    texts = [" ".join(f"w{i // 2}x{k}" for k in range(100)) + f" end{i}" for i in range(30)]  # each offers 20 runs
    found = rows(jaccard_join.near_duplicates(docs_of(texts)))
    assert {i: r["component_id"] for i, r in found.items()} == {i: i - i % 2 for i in range(30)}
    assert tasks["tiles"] >= 30


def test_more_bytes_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 80)
    own = [(k, i, i, 10, bytes(range(8)), b"".join((100 * k + r).to_bytes(8, "little") for r in range(10)))
           for k in range(30) for i in (2 * k, 2 * k + 1)]
    tiles = spark.createDataFrame(own, "run long, doc_id long, group long, n long, short binary, runs binary")
    links = jaccard_join._links_apart(tiles, 80)
    assert links.rdd.getNumPartitions() >= 60
    assert sorted(map(tuple, links.distinct().collect())) == [(2 * k + 1, 2 * k) for k in range(30)]
