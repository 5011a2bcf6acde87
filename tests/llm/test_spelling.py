"""Near words and spelling groups against plain Python."""

import random
import re
from collections import Counter, defaultdict

from encore.llm import spelling


def near(words):
    letters, out = sorted(set("".join(words))), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            short = w[:i] + w[i + 1:]
            if short in words:
                out[w].add(short)
                out[short].add(w)
            out[w].update(x for c in letters if c != w[i] and (x := w[:i] + c + w[i + 1:]) in words)
    return out


def test_near_words_in_many_and_in_split_sets(spark):
    choose = random.Random(4)
    words = {"".join(choose.choices(letters, k=choose.randint(2, 9))) for letters in ("ab", "abcé", "abcdefgh") for _ in range(700)}
    df = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    want = sorted((a, b, len(b)) for a, own in near(words).items() for b in own)
    for set_size in (200_000, 900, 60):
        assert sorted(map(tuple, spelling.near_words(df, set_size).collect())) == want


# Made-up text with misspelled words.
def test_groups(spark):
    texts = [None, "", "Morning " * 40 + "mornin " * 12, "moorning " * 3 + "morni " * 5 + "mornin, MORNING;", "été-étés " * 9,
             "Naïve naive naïve " * 4, "tiny tiny tiny tin", "x" * 200_000 + " a1b2", "twin1 twins twine " * 3]
    df = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n int, word string")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(spelling.count_words(df)).collect()}
    counts = Counter(re.findall("[a-zà-ÿ]+", " ".join(t or "" for t in texts).lower()))
    assert found.keys() == {w for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert found["morning"] == (None, "morning", 41, 2, None)
    assert found["mornin"] == ("morning", "morning", 13, 2, 41)
    assert found["moorning"] == ("morning", "morning", 3, 1, 41)
    assert found["morni"] == ("mornin", "morning", 5, 1, 13)
    assert found["naive"] == ("naïve", "naïve", 4, 1, 8)
    assert found["twins"] == (None, "twins", 3, 1, None)
    assert spelling.group_variants(spelling.count_words(df.limit(0))).count() == 0
