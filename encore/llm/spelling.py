"""Groups the words of a corpus with the frequent word that each seems to be a misspelling of.

Two words are near if one inserted, deleted or replaced letter makes them
equal.  Cut a word in the middle, and one of its halves stands unchanged in
every near word.  So words meet by their halves, and each set of them gets an
FM-index over its text, the words with a delimiter between them; another one
over the reversed words reads the other way.  A search matches one half
exactly, starting from the delimiter, and goes on across the other half, where
it may go wrong once.  All searches of a set advance together, letter by
letter, as intervals of suffix ranks, so their cost does not depend on how
many words share a half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir, scratch_path

# Letters of UTF-8 text after lower-casing A-Z: a-z and U+00C0 to U+00FF.
_WORDS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def count_words(docs: DataFrame, text_col: str = "text", most_words: int = 500_000) -> DataFrame:
    """(word, n) over whole texts: runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case.

    A null text has no words.  ``most_words`` bounds what a task gathers before it hands it on.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array(list(counts), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch[0]:
                counts.update(_WORDS.findall((text.as_py() or b"").lower()))
                if len(counts) > most_words:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select(F.col(text_col).cast("string").cast("binary")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class SuffixIndex:
    """An FM-index over words of one byte for each letter; it reads words from their last letter on.

    Every word ends in a delimiter of its own, least in the order of the words,
    so ``step`` maps an interval of suffixes to those with one more letter before.
    """

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        self.size, self.words = len(text), len(words)
        self.word_at = np.cumsum(text == 0) - (text == 0)
        rank = np.where(text == 0, self.word_at, len(words) + text.astype(np.int64))
        span = 1
        while True:
            # Delimiters differ, so what comes after one never decides.
            after = np.zeros(self.size, np.int64)
            after[:-span] = rank[span:]
            key = rank * (self.size + 256) + after
            order = np.argsort(key, kind="stable")
            new = np.ones(self.size, bool)
            new[1:] = key[order[1:]] != key[order[:-1]]
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(new) - 1
            if new.all():
                break
            span *= 2
        self.order = order
        self.before = text[order - 1]
        by_letter = np.argsort(self.before, kind="stable")
        self.places = self.before[by_letter] * np.int64(self.size) + by_letter
        self.letters = np.unique(text)[1:]

    def step(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places, letter * np.int64(self.size) + rank)

    def word(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that equals what was read in each interval, or -1."""
        first = np.searchsorted(self.places, low)
        there = first < np.searchsorted(self.places, high)
        out = np.full(len(low), -1)
        out[there] = self.word_at[self.order[self.places[first[there]]]]
        return out

    def other_letters(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for the letters greater than ``letter`` that may stand before an interval."""
        wide = high - low > len(self.letters)
        many = np.flatnonzero(wide)
        own, found = np.repeat(many, len(self.letters)), np.tile(self.letters, len(many))
        few, count = np.flatnonzero(~wide), (high - low)[~wide]
        at = np.repeat(few, count)
        row = np.repeat(low[few] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        once = np.unique(at * 256 + self.before[row])
        own, found = np.concatenate([own, once // 256]), np.concatenate([found, once % 256])
        greater = found > letter[own]
        return own[greater], found[greater]


def _one_error(index: SuffixIndex, asked: list[bytes], exact: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """(asked, word of the index) for pairs where one letter is deleted or replaced by a greater one.

    The last ``exact`` letters of an asked word stay as they are.  Of equal letters in a row only the last one is
    deleted, so no pair comes twice; ``backwards`` says that the words are reversed.
    """
    text = np.frombuffer(b"\0".join([b"", *asked, b""]), np.uint8)
    end = np.flatnonzero(text == 0)[1:] - 1
    length = np.fromiter(map(len, asked), np.int64, len(asked))
    word = np.flatnonzero(length)
    low, high = np.zeros(len(word), np.int64), np.full(len(word), index.words)
    wrong = [np.zeros(0, np.int64)] * 3
    out: list[tuple[np.ndarray, np.ndarray]] = []
    step = 0
    while len(word) or len(wrong[0]):
        letter = text[end[word] - step]
        may = np.flatnonzero(exact[word] <= step)
        neighbour = text[end[word[may]] - step + (-1 if backwards else 1)]
        cut = may[neighbour != letter[may]]
        own, other = index.other_letters(low[may], high[may], letter[may])
        own = may[own]
        # Searches that went wrong before take the letter as it is.
        gone, a, b = wrong
        was = text[end[gone] - step]
        wrong = [np.concatenate(c) for c in (
            (gone, word[own], word[cut]),
            (index.step(was, a), index.step(other, low[own]), low[cut]),
            (index.step(was, b), index.step(other, high[own]), high[cut]))]
        low, high = index.step(letter, low), index.step(letter, high)
        step += 1
        wrong = [c[wrong[1] < wrong[2]] for c in wrong]
        done = length[wrong[0]] == step
        found = index.word(wrong[1][done], wrong[2][done])
        out.append((wrong[0][done][found >= 0], found[found >= 0]))
        wrong = [c[~done] for c in wrong]
        on = (low < high) & (length[word] > step)
        word, low, high = word[on], low[on], high[on]
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 2


def _near_in_set(rows: pa.Table) -> pa.Table:
    """Both directions of every pair of near words in a set: word, near, near_n."""
    backwards = bool(rows["backwards"][0].as_py())
    kept: tuple[dict, dict] = {}, {}
    for word, n, asks in zip(rows["word"].to_pylist(), rows["n"].to_pylist(), rows["asks"].to_pylist()):
        kept[asks][word.encode("latin-1")[::-1 if backwards else 1]] = n
    held, asked = map(sorted, kept)
    out = [[], [], []]
    if held:
        index = SuffixIndex(held)
        for lo in range(0, len(asked), 20_000):
            block = asked[lo:lo + 20_000]
            length = np.fromiter(map(len, block), np.int64, len(block))
            one, two = _one_error(index, block, length // 2 if backwards else length - length // 2, backwards)
            for a, b in zip(one.tolist(), two.tolist()):
                a, b = block[a], held[b]
                out[0] += a, b
                out[1] += b, a
                out[2] += kept[0][b], kept[1][a]
    way = -1 if backwards else 1
    words = [pa.array([w[::way].decode("latin-1") for w in c], pa.string()) for c in out[:2]]
    return pa.table([*words, pa.array(out[2], pa.int64())], names=["word", "near", "near_n"])


def near_words(words: DataFrame, set_size: int = 200_000) -> DataFrame:
    """(word, near, near_n) for every ordered pair of near words in ``words`` (word, n).

    Words are distinct, with letters up to U+00FF and at least two of them.
    ``set_size`` is how many rows meet in one task; the words of a half that
    more of them share are dealt to several sets, where each part meets each other part.
    """
    size, half = F.length("word"), F.expr("length(word) div 2")
    later = F.expr("(length(word) + 1) div 2")  # half of a word with one letter more

    def key(backwards: bool, asks: bool, letters) -> F.Column:
        own = F.substring("word", F.lit(1), letters) if backwards else F.right("word", letters)
        return F.struct(F.lit(backwards).alias("backwards"), F.lit(asks).alias("asks"), own.alias("half"))

    keys = F.array_distinct(F.array(
        key(True, True, half), key(True, False, half), key(True, False, later),
        key(False, True, size - half), key(False, False, size - half), key(False, False, size + 1 - later)))
    rows = words.select("word", "n", F.explode(keys).alias("k")).select("word", "n", "k.*")
    sets = max(1, words.count() * 5 // set_size)
    # Halves that over half a set of words share: at most ten for each set.
    hot = rows.groupBy("backwards", "half").count().filter(F.col("count") > set_size // 2).select(
        "backwards", "half", F.ceil(F.col("count") / (set_size // 2)).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(hot), ["backwards", "half"], "left")
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))
    name = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("half"), F.lit(sets)).cast("string")).otherwise(
        F.concat_ws("/", "half", F.when(F.col("asks"), own).otherwise(F.col("other")),
                    F.when(F.col("asks"), F.col("other")).otherwise(own)))
    dealt = rows.select("*", other.alias("other")).select("backwards", name.alias("set"), "word", "n", "asks")
    return dealt.groupBy("backwards", "set").applyInArrow(_near_in_set, "word string, near string, near_n long")


def group_variants(counts: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """For each word its likely correct form.

    Of ``counts`` (word, n), words of ``shortest`` letters and ``least``
    occurrences take part.  ``form`` is the near word with the largest
    ``form_n`` (the first in code-point order, if tied), if that is at least
    ``times`` the word's own count; ``root`` follows the forms to the last.
    ``n_near`` counts all near words.
    """
    spark = counts.sparkSession
    checkpoint_dir(spark)
    stored = scratch_path(spark, "words")
    counts.filter((F.length("word") >= shortest) & (F.col("n") >= least)).write.parquet(stored)
    words = spark.read.parquet(stored)
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    is_form = -F.col("best.n") >= times * F.col("n")
    found = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.when(is_form, F.col("best.near")).alias("form"),
                          F.when(is_form, -F.col("best.n")).alias("form_n")).checkpoint()
    # Counts at least double along the way, so paths are short; each turn doubles how far a word has looked.
    ahead = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        nexts = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = ahead.join(nexts, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if ahead.filter("moved").isEmpty():
            break
        ahead = ahead.drop("moved")
    return found.join(ahead.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
