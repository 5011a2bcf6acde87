"""Varied subword segmentations of text, each of which decodes to exactly that text.

Byte-pair encoding merges the best-scored neighbours of a word until none is
left.  Here each candidate merge is skipped with a given probability, so a word
comes out in different pieces in different places, as a model should see it.
What is skipped depends on hashed keys alone: the same seed gives the same ids
on any cluster, and again after a lost executor.

Pieces never reach across the start of a word.  Every occurrence of a word draws
its own merges; which of all possible ones it skips settles its pieces, so
occurrences that skip the same are encoded once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text_arrays import mix

SPACE = "▁"  # stands for a space in the vocabulary
_OWN_SPACE = "\udc81"  # that very character in a text; no piece has it, so it is kept as bytes
_UNKNOWN = 1 << 24
_BITS = 46  # merges of a word that are told apart by bits; 17 more bits number the words
_WORDS = re.compile(r" *[^ ]+| +")


def _stretch(start, end):
    """A 32-bit number that names a stretch of a word; also for arrays."""
    return start * 0x9E3779B1 + end * 0x85EBCA77 & 0xFFFFFFFF


def _draw(key, stretch):
    """A 32-bit number for the candidate merge of a stretch; also for arrays."""
    drawn = (key ^ stretch) * 0x2C1B3C6D & 0xFFFFFFFF
    return (drawn ^ drawn >> 15) * 0x297A2D39 & 0xFFFFFFFF


class Vocabulary:
    """The pieces of a merge-type model file, and both directions."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        usual = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in usual}
        self.scores = {model.id_to_piece(i): -model.get_score(i) for i in usual}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        self.parts = [b""] * len(size)
        for piece, i in self.ids.items():
            self.parts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.parts[i] = bytes([byte])
        # The same as arrays: ids of single characters, and what each pair of pieces merges into.
        self._characters = np.full(0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = i
        pairs = sorted((self.ids[p[:k]] << 32 | self.ids[p[k:]], i) for p, i in self.ids.items() for k in range(1, len(p))
                       if p[:k] in self.ids and p[k:] in self.ids)
        self._pairs, self._merged = (np.array(x, np.int64) for x in zip(*pairs))
        self._by_rank = np.array(sorted(self.ids.values(), key=lambda i: -model.get_score(i)), np.int64)
        self._ranks = np.full(len(size), -1)
        self._ranks[self._by_rank] = np.arange(len(self._by_rank))
        self._longest = max(map(len, self.ids))

    def merges(self, word: str) -> bytes | None:
        """The stretches of a word that are pieces, as 32-bit numbers; None if they are too many to tell apart by bits."""
        if len(word) > 40:
            return None
        found = [_stretch(a, b) for a in range(len(word) - 1)
                 for b in range(a + 2, min(len(word), a + self._longest) + 1) if word[a:b] in self.ids]
        return np.array(found, np.uint32).tobytes() if len(found) <= _BITS else None

    def encode_word(self, word: str, key: int, dropout: float) -> list[int]:
        """The ids of one word of any length; ``key`` decides which merges are skipped."""
        pieces, agenda = list(word), []
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))

        def propose(left: int, right: int) -> None:
            merged = pieces[left] + pieces[right]
            score = self.scores.get(merged)
            if score is not None and _draw(key, _stretch(left, left + len(merged))) >= dropout * (1 << 32):
                heappush(agenda, (score, left, right, merged))

        for i in range(len(word) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, merged = heappop(agenda)
            if not pieces[left] or not pieces[right] or len(pieces[left]) + len(pieces[right]) != len(merged):
                continue  # one of the two has changed since
            pieces[left], pieces[right] = merged, ""
            after[left] = after[right]
            if after[right] < len(word):
                before[after[right]] = left
                propose(left, after[right])
            if before[left] >= 0:
                propose(before[left], left)
        out = []
        for piece in filter(None, pieces):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += (self.byte_ids[b] for b in piece.replace(_OWN_SPACE, SPACE).encode())
        return out

    def encode_words(self, words: list[str], keys: np.ndarray, dropout: float) -> list[bytes]:
        """The same for many words at once, as little-endian 32-bit ids.

        Each turn takes the best merge of every word's agenda together.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        size = np.array([len(w) for w in words], np.int64)
        # Characters that no piece has get ids of their own above all others; they merge with nothing.
        ids = np.where(self._characters[points] < 0, _UNKNOWN + points.astype(np.int64), self._characters[points])
        word = np.repeat(np.arange(len(words)), size)
        start = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
        end = start + 1
        long = size > 40  # these go one by one, or every turn would wait for them
        keep = ~long[word]
        ids, word, start, end = ids[keep], word[keep], start[keep], end[keep]
        none, done = len(self._ranks), []

        def candidates(at: np.ndarray) -> np.ndarray:
            """Ranks of merging the pieces at some places with the next ones."""
            rank = np.full(len(at), none)
            inside = at + 1 < len(ids)
            inside[inside] = word[at[inside]] == word[at[inside] + 1]
            at = at[inside]
            pair = ids[at] << 32 | ids[at + 1]
            found = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            drawn = _draw(keys[word[at]], _stretch(start[at], end[at + 1]))
            good = (self._pairs[found] == pair) & (drawn >= dropout * (1 << 32))
            rank[inside] = np.where(good, self._ranks[self._merged[found]], none)
            return rank

        agenda = candidates(np.arange(len(ids)))
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.repeat(np.minimum.reduceat(agenda, first), np.diff(np.append(first, len(ids))))
            over = best == none
            if over.any():
                done.append((word[over], ids[over]))
                ids, word, start, end, agenda, best = (x[~over] for x in (ids, word, start, end, agenda, best))
                if not len(ids):
                    break
            at = np.flatnonzero(agenda == best)
            at = at[np.concatenate([[True], word[at[1:]] != word[at[:-1]]])]  # the leftmost of equals
            ids[at], end[at] = self._by_rank[agenda[at]], end[at + 1]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))
            ids, word, start, end, agenda = (x[stay] for x in (ids, word, start, end, agenda))
            agenda[at] = candidates(at)
            left = at[at > 0] - 1
            agenda[left] = candidates(left)
        word, ids = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int), np.zeros(0, int))
        order = np.argsort(word, kind="stable")
        word, ids = word[order], ids[order]
        unknown = np.flatnonzero(ids >= _UNKNOWN)
        if len(unknown):
            own = [chr(c).encode("utf-8", "surrogatepass") if chr(c) != _OWN_SPACE else SPACE.encode()
                   for c in (ids[unknown] - _UNKNOWN).tolist()]
            more = np.ones(len(ids), np.int64)
            more[unknown] = [len(b) for b in own]
            word, ids, was = np.repeat(word, more), np.repeat(ids, more), np.repeat(ids >= _UNKNOWN, more)
            ids[was] = [self.byte_ids[b] for b in b"".join(own)]
        data = ids.astype("<i4").tobytes()
        ends = 4 * np.searchsorted(word, np.arange(len(words) + 1))
        out = [data[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
        for i in np.flatnonzero(long):
            out[i] = np.array(self.encode_word(words[i], int(keys[i]), dropout), "<i4").tobytes()
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        return b"".join(map(self.parts.__getitem__, ids.tolist()))[1:].decode()


def _marked(word: str) -> str:
    """A word as the vocabulary writes it."""
    return word.replace(SPACE, _OWN_SPACE).replace(" ", SPACE)


class DropoutEncoder:
    """Encodes texts with merge dropout; keeps the possible merges of up to about ``most_words`` words."""

    def __init__(self, path: str, seed: int, dropout: float, most_words: int = 1_000_000):
        self.vocabulary = Vocabulary(path)
        self.seed, self.dropout, self.most_words = seed, dropout, most_words
        self.merges: dict[str, bytes | None] = {}

    def _ways(self, words: list[str], keys: np.ndarray) -> np.ndarray:
        """A number for each of up to 1 << 17 words; equal ones have the same word and skip the same merges."""
        numbers: dict[str, int] = {}
        word = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
        if not self.dropout:
            return word
        if len(self.merges) > self.most_words:
            self.merges.clear()
        for w, n in zip(numbers, np.bincount(word).tolist()):
            if n > 3 and w not in self.merges:  # a rare word is sooner encoded than searched for merges
                self.merges[w] = self.vocabulary.merges(_marked(w))
        merges = list(map(self.merges.get, numbers))
        alone = np.array([m is None for m in merges])[word]
        size = np.array([len(m or b"") // 4 for m in merges])
        stretches, first = np.frombuffer(b"".join(filter(None, merges)), np.uint32), np.cumsum(size) - size
        own = size[word]
        before = np.cumsum(own) - own
        at = np.arange(own.sum()) + np.repeat(first[word] - before, own)
        skipped = np.flatnonzero(_draw(np.repeat(keys.astype(np.uint32), own), stretches[at]) < self.dropout * (1 << 32))
        place = np.searchsorted(before + own, skipped, "right")
        bits = np.bincount(place, np.ldexp(1.0, skipped - before[place]), len(words)).astype(np.int64)
        return np.where(alone, -1 - np.arange(len(words)), word << _BITS | bits)

    def _encode(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """The ids of each word, with merges drawn by its key."""
        _, first, way = np.unique(self._ways(words, keys), return_index=True, return_inverse=True)
        ids = self.vocabulary.encode_words([_marked(words[i]) for i in first.tolist()], keys[first], self.dropout)
        return [ids[i] for i in way.tolist()]

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """The ids of each text; the text's key and a word's position decide which merges the word skips."""
        words, drawn, ends, ids = [], [], [0], []
        for text, key in zip(texts, keys):
            own = _WORDS.findall(" " + text) if text else []
            first = np.uint64((key ^ self.seed * 0x9E3779B97F4A7C15) & (1 << 64) - 1)
            drawn.append((mix(np.arange(len(own), dtype=np.uint64) + first) >> np.uint64(32)).astype(np.int64))
            words += own
            ends.append(len(words))
        drawn = np.concatenate(drawn)
        for lo in range(0, len(words), 1 << 17):
            ids += self._encode(words[lo:lo + (1 << 17)], drawn[lo:lo + (1 << 17)])
        return [np.frombuffer(b"".join(ids[a:b]), "<i4") for a, b in zip(ends, ends[1:])]


_encoders: dict[tuple, DropoutEncoder] = {}


def segment(docs: DataFrame, model: str, seed: int = 1, dropout: float = 0.1) -> DataFrame:
    """doc_id, ids, n_tokens and ``lossless`` for every row of ``docs`` (doc_id, text).

    ``lossless`` says that the ids decode to the text.  A null text counts as
    empty and has no ids.  Rows with equal doc_id and text get equal ids.
    ``dropout`` 0 gives the model's own segmentation.
    """
    settings = model, seed, dropout

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if settings not in _encoders:
            _encoders[settings] = DropoutEncoder(*settings)
        own = _encoders[settings]
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                rows = batch.slice(lo, 512)
                texts = [t or "" for t in rows["text"].to_pylist()]
                ids = own.encode(texts, rows["key"].to_pylist())
                size = np.array([len(i) for i in ids])
                same = [own.vocabulary.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32),
                                                              np.concatenate(ids)), pa.array(size), pa.array(same)],
                    names=["doc_id", "ids", "n_tokens", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    return docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key")).mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_tokens long, lossless boolean")
