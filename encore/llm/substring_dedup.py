"""Removes long byte strings that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes over it also starts anywhere
else, in another text or in the same one.  Sorting all suffixes of a corpus
together would move ``length`` bytes for every byte of text, so:

1. Every window of ``length`` bytes has an anchor: of its 64-byte grams the one
   with the least hash.  Equal windows have equal anchors, at the same place.
   About one place in 170 is an anchor, and most occur once: no repeat there.
   A window that equals one a few bytes before it ("la la la") goes at once,
   and only the first of such a row of equals gets an anchor.
2. The segment of an anchor is all that windows with it can cover.  Where the
   whole segment occurs twice, it goes.
3. The different segments of one anchor (the edges of repeats) meet in a task.
   There a suffix array, sorted in two stages, and the common prefixes of its
   neighbours show which windows repeat.  An anchor with too many segments for
   one task has the hashes of its windows counted by Spark instead.

Equal texts are handled once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.suffix_sort import common_prefixes, suffix_array
from encore.llm.text_arrays import RangeHash, Texts, slices
from encore.session import stored

GRAM = 64
TEXT = ["text_a", "text_b"]  # two hashes that stand for a text


def _turns(data: np.ndarray, offsets: np.ndarray, period: int, least: int) -> Iterator[tuple[int, int]]:
    """Every run of at least ``least`` bytes that each equal the one ``period`` on in the same text."""
    step = max(1, least // 4)
    same = data[:-period:step] == data[period::step]  # a long run has at least four of these places in a row
    if len(same) < 4:
        return
    marks = np.concatenate([[False], same[:-3] & same[1:-2] & same[2:-1] & same[3:], [False]])
    edges = np.flatnonzero(marks[1:] != marks[:-1])
    for first, last in zip((edges[::2] * step).tolist(), ((edges[1::2] + 2) * step).tolist()):
        while first and data[first - 1] == data[first - 1 + period]:
            first -= 1
        while last + period < len(data) and data[last] == data[last + period]:
            last += 1
        differ = np.flatnonzero(data[first:last] != data[first + period:last + period]) + first
        texts = offsets[np.searchsorted(offsets, first, "right"):np.searchsorted(offsets, last + period)]
        # A run ends where bytes differ, or where the later byte is in another text.
        ends = sorted([*zip(differ.tolist(), (differ + 1).tolist()), *zip((texts - period).tolist(), texts.tolist()),
                       (last, last)])
        for end, following in ends:
            if end - first >= least:
                yield first, end
            first = max(first, following)


def _repetitions(texts: Texts, length: int, longest: int = 24) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Finds what repeats within itself after at most ``longest`` bytes, as in "la la la".

    Three marks for every byte: whether the gram from there on repeats so (it
    recurs at every turn, so it is an anchor only where a window has no others);
    whether the window from there on equals one up to ``longest`` bytes before
    it in its text; and whether such a window or its equal covers the byte.
    """
    data, offsets = texts.data, texts.offsets
    grams, windows, covered = (np.zeros(len(data), bool) for _ in range(3))
    for period in range(1, longest + 1):
        for lo, hi in _turns(data, offsets, period, GRAM - period):
            grams[lo:hi + period - GRAM + 1] = True
            if hi - lo >= length:
                windows[lo + period:hi + period - length + 1] = True
                covered[lo:hi + period] = True
    return grams, windows, covered


def _runs(marks: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every run of marked bytes."""
    before, after = (np.concatenate(x) for x in (([False], marks[:-1]), (marks[1:], [False])))
    before[offsets[:-1][offsets[:-1] < len(marks)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(marks & ~before), np.flatnonzero(marks & ~after) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    return doc, start - offsets[doc], end - offsets[doc]


def _anchors(texts: Texts, length: int, periodic: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, place, gram hash and segment hash of every anchor of the windows that aren't ``known``."""
    n, offsets = len(texts.data), texts.offsets
    starts = n - length + 1
    none = np.zeros(0, np.int64)
    if starts <= 0:
        return none, none, none, none
    hashed, at = RangeHash(texts.data), np.arange(n - GRAM + 1, dtype=np.uint64)
    # Hash above place: the least of a window is its leftmost gram with the least hash.
    least = (hashed.windows(GRAM) >> np.uint64(1) & np.uint64(0x7FFFFFFF00000000)) | at
    least |= periodic[:len(at)].astype(np.uint64) << np.uint64(63)
    span, window = 1, length - GRAM + 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:starts], least[window - span:window - span + starts])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
    inside = (np.arange(starts) + length <= offsets[doc + 1]) & ~known[:starts]
    place, doc = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64), doc[inside]
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    place, doc = place[new], doc[new]
    lo, hi = np.maximum(offsets[doc], place + GRAM - length), np.minimum(offsets[doc + 1], place + length)
    return (doc, place - offsets[doc], hashed(place, place + GRAM).view(np.int64), hashed(lo, hi).view(np.int64))


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """Each distinct text: how often it occurs, one of its ids, its anchors and the spans that repeat within themselves."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                n = len(texts.offsets) - 1
                periodic, known, covered = _repetitions(texts, length)
                lists = []
                for doc, *columns in (_anchors(texts, length, periodic, known), _runs(covered, texts.offsets)):
                    cuts = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
                    lists += [pa.ListArray.from_arrays(cuts, c) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(texts.first, n) for c in (*TEXT, "doc_id")), pa.array(np.diff(texts.offsets)),
                     *lists], names=[*TEXT, "doc_id", "n_bytes", "at", "gram", "segment", "lo", "hi"])

    lists = ", ".join(f"{c} array<long>" for c in ("at", "gram", "segment", "lo", "hi"))
    found = docs.select(*TEXT, "doc_id", "text").mapInArrow(
        find, f"text_a long, text_b long, doc_id long, n_bytes long, {lists}")
    return found.groupBy(*TEXT).agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"),
        F.first(F.arrays_zip("at", "gram", "segment")).alias("anchors"),
        F.first(F.arrays_zip("lo", "hi")).alias("turning"))


def _segments(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted segments: gram, alone, members, the text's hashes, lo and data."""
    by_text = wanted.groupBy(*TEXT, "doc_id").agg(F.collect_list(F.struct("gram", "at", "alone", "members")).alias("own"))
    # Equal texts have one row here; a null id is compared like any other.
    on = [docs[c] == by_text[c] for c in TEXT] + [docs["doc_id"].eqNullSafe(by_text["doc_id"])]
    found = docs.join(by_text, on).select(*(by_text[c] for c in TEXT), F.col("text").cast("binary").alias("text"), "own")
    lo = F.greatest(F.lit(0), F.col("a.at") + (GRAM - length))
    return found.select(*TEXT, "text", F.explode("own").alias("a")).select(
        "a.gram", "a.alone", "a.members", *TEXT, lo.alias("lo"),
        F.substring(F.col("text"), (lo + 1).cast("int"), (F.col("a.at") + length - lo).cast("int")).alias("data"))


def _repeats_by_sorting(segments: DataFrame, length: int, most_bytes: int = 1 << 20) -> DataFrame:
    """(text, lo, hi) of what repeats between the segments that share a gram."""

    def repeated(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        parts = table["data"].to_pylist()
        # Bytes of UTF-8 end before 0xFF, so one more leaves 0 to part the segments.
        joined = b"\xff".join(parts) + b"\xff"
        data = np.frombuffer(joined, np.uint8) + np.uint8(1)
        size = np.array([len(p) for p in parts])
        start = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
        owner = np.repeat(np.arange(len(parts)), size + 1)
        order = suffix_array(data, length)
        order = order[order + length <= (start + size)[owner[order]]]
        if not len(order):
            return pa.RecordBatch.from_pydict({c: pa.array([], pa.int64()) for c in (*TEXT, "lo", "hi")})
        new = common_prefixes(data, order, length) < length
        # A place that two segments of one text cover is one occurrence.
        keys = np.stack([table[c].to_numpy() for c in TEXT], axis=1)
        text = np.unique(keys, axis=0, return_inverse=True)[1].reshape(-1)
        place = (order - start[owner[order]]) + table["lo"].to_numpy()[owner[order]]
        identity = (text[owner[order]].astype(np.int64) << 40) + place
        first = np.flatnonzero(new)
        twice = np.minimum.reduceat(identity, first) != np.maximum.reduceat(identity, first)
        hit = twice[np.cumsum(new) - 1] & table["alone"].to_numpy(zero_copy_only=False)[owner[order]]
        owner, place = owner[order][hit], place[hit]
        by = np.lexsort((place, owner))
        owner, place = owner[by], place[by]
        cut = np.ones(len(owner), bool)
        cut[1:] = (owner[1:] != owner[:-1]) | (place[1:] - place[:-1] > length)
        last = np.concatenate([np.flatnonzero(cut)[1:], [len(owner)]])[:int(cut.sum())] - 1
        return pa.RecordBatch.from_arrays([*(pa.array(keys[owner[cut], k]) for k in (0, 1)), pa.array(place[cut]),
                                           pa.array(place[last] + length)], names=[*TEXT, "lo", "hi"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            gram = batch["gram"].to_numpy()
            cuts = np.flatnonzero(gram[1:] != gram[:-1]) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(gram)]):
                if hi == lo:
                    continue
                if size >= most_bytes and gram[lo] != last:
                    yield repeated(waiting)
                    waiting, size = [], 0
                waiting.append(batch.slice(lo, hi - lo))
                size += (hi - lo) * 2 * length
                last = gram[lo]
        if waiting:
            yield repeated(waiting)

    return segments.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        sort, "text_a long, text_b long, lo long, hi long")


def _repeats_by_counting(segments: DataFrame, length: int) -> DataFrame:
    """The same for grams with any number of segments, from counts of hashed windows."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["data"]):
                hashed, at = RangeHash(texts.data), texts.offsets
                count = np.maximum(0, np.diff(at) - length + 1)
                row = np.repeat(np.arange(len(count)), count)
                inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start, own = at[row] + inside, pa.array(row + texts.first)
                half = start + length // 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed(start, half).view(np.int64)), pa.array(hashed(half, start + length).view(np.int64)),
                     *(batch[c].take(own) for c in TEXT),
                     pa.array(inside + batch["lo"].to_numpy()[row + texts.first]), batch["alone"].take(own)],
                    names=["a", "b", *TEXT, "lo", "alone"])

    found = segments.mapInArrow(windows, "a long, b long, text_a long, text_b long, lo long, alone boolean")
    place = F.struct(*TEXT, "lo")
    twice = found.groupBy("a", "b").agg(F.min(place).alias("x"), F.max(place).alias("y")).filter("x != y")
    return found.filter("alone").join(twice.select("a", "b"), ["a", "b"]).select(
        *TEXT, "lo", (F.col("lo") + length).alias("hi"))


def repeated_spans(docs: DataFrame, length: int = 400, most_segments: int = 1500) -> DataFrame:
    """The spans [lo, hi) to remove from each distinct text of ``docs``, overlapping and in any order.

    ``docs`` has doc_id, text and the text's hashes.  ``most_segments`` is how
    many segments of one gram a task sorts; more are counted by Spark.
    """
    # Most anchors occur once; with a row number for its text each takes little room.
    texts = stored(_anchored(docs, length).withColumn("row", F.monotonically_increasing_id()), "anchors")
    anchors = texts.select("row", F.explode("anchors").alias("a")).select("row", "a.*")
    kinds = anchors.groupBy("gram", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min_by("at", "row").alias("at"))
    kinds = stored(kinds, "segment-counts")
    whole = anchors.join(kinds.filter("n > 1").select("gram", "segment"), ["gram", "segment"]).select("row", "at").join(
        texts.select("row", *TEXT, "n_bytes"), "row").select(
        *TEXT, F.greatest(F.lit(0), F.col("at") + (GRAM - length)).alias("lo"),
        F.least("n_bytes", F.col("at") + length).alias("hi"))
    several = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    wanted = kinds.join(several, "gram").join(texts.select("row", *TEXT, "doc_id"), "row").select(
        "gram", "members", (F.col("n") == 1).alias("alone"), *TEXT, "doc_id", "at")
    segments = stored(_segments(docs, wanted, length), "segments")
    few = F.col("members") <= most_segments
    copies = texts.filter((F.col("copies") > 1) & (F.col("n_bytes") >= length)).select(
        *TEXT, F.lit(0).cast("long").alias("lo"), F.col("n_bytes").alias("hi"))
    turning = texts.select(*TEXT, F.explode("turning").alias("s")).select(*TEXT, "s.*")
    return (copies.unionByName(turning).unionByName(whole).unionByName(_repeats_by_sorting(segments.filter(few), length))
                  .unionByName(_repeats_by_counting(segments.filter(~few), length)))


def _with_spans(docs: DataFrame, length: int, most_segments: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, its text (null as empty) and the ``spans`` to remove from that."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    a, b = F.xxhash64(text), F.xxhash64(F.lit(1), text)
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), a.alias("text_a"), b.alias("text_b"))
    spans = repeated_spans(own, length, most_segments).groupBy(*TEXT).agg(
        F.collect_set(F.struct("lo", "hi")).alias("spans"))  # no more than a text has bytes
    keyed = docs.select(F.struct(*docs.columns).alias("row"), a.alias("text_a"), b.alias("text_b"))
    return keyed.join(spans, TEXT, "left").select(
        "row", F.coalesce(F.col("row.text").cast("string"), F.lit("")).alias("text"), "spans")


def remove_repeats(docs: DataFrame, length: int = 400, most_segments: int = 1500) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``result``, what is left of each text.

    ``result`` holds ``kept`` (the bytes left, joined), ``n_bytes``,
    ``n_removed`` and ``n_spans``; it replaces a column of that name.  A null
    text counts as empty.  Repeats are judged on the texts as given, so all
    copies of a string go.
    """

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_left, texts, spans), columns=["kept", "n_bytes", "n_removed", "n_spans"])

    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "result"]
    return _with_spans(docs, length, most_segments).select(*others, cut("text", "spans").alias("result"))


def cut_texts(docs: DataFrame, length: int = 400, most_segments: int = 1500) -> DataFrame:
    """``docs`` with the same columns, the repeats cut from ``text``.

    Characters that lost some of their bytes go too.  A text without repeats
    stays as it is, null included; one of nothing else becomes empty.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if own is None else _left(text, own)[0].decode("utf-8", "ignore")
                          for text, own in zip(texts, spans)], dtype=object)

    text = F.when(F.col("row.text").isNotNull(), cut("text", "spans"))
    return _with_spans(docs, length, most_segments).select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _left(text: str, spans: Iterable[dict] | None) -> tuple[bytes, int, int, int]:
    """The bytes outside all spans, the number of all bytes and of those removed, and of the runs removed."""
    data, kept, end, removed, count = text.encode(), [], 0, 0, 0
    for lo, hi in sorted((s["lo"], s["hi"]) for s in spans) if spans is not None else ():
        if hi <= end:
            continue
        if lo > end or not count:
            kept.append(data[end:lo])
            count += 1
            removed += hi - lo
        else:
            removed += hi - end
        end = hi
    kept.append(data[end:])
    return b"".join(kept), len(data), removed, count
