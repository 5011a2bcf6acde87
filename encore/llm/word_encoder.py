"""Token ids of whole texts, encoding each distinct piece of text once.

Running text repeats its words.  A byte-pair tokenizer splits a text into
tokens of letters, of digits or of other signs before it merges anything, and
white space can only start a token.  So a text is cut wherever white space
follows something visible, and between a letter or digit and a mark such as a
comma; each new piece goes through the ``tokenizers`` library once, and the ids
of a text are joined from its pieces.  They equal those of the whole text.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SPACE = _bytes_in(b" \t\n\v\f\r")
_NO_CUT_AFTER = _bytes_in(b" \t\n\v\f\r\x1c\x1d\x1e\x1f")
_MARK = _bytes_in(b".,;:!?#$%&*()")
_LETTER_OR_DIGIT = _bytes_in(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def _cuts(text: np.ndarray) -> np.ndarray:
    """Where pieces of UTF-8 bytes begin after the first one."""
    here, before = text[1:], text[:-1]
    at = np.flatnonzero((_SPACE[here] & ~_NO_CUT_AFTER[before]) | (_MARK[here] & _LETTER_OR_DIGIT[before])) + 1
    # After a character beyond ASCII: white space is U+0085, U+00A0 or has three bytes, with one of these in the middle.
    wide = text[at - 1] >= 0x80
    if wide.any():
        last, middle, first = text[at - 1], text[at - 2], text[np.maximum(at - 3, 0)]
        blank = ((middle == 0xC2) & ((last == 0x85) | (last == 0xA0))) | \
                ((first >= 0xE1) & (first <= 0xE3) & ((middle == 0x80) | (middle == 0x81) | (middle == 0x9A)))
        at = at[~(wide & blank)]
    return at


#: So many new pieces go through the tokenizer together; its results take far more memory than the ids.
_AT_ONCE = 8192
#: So many of them are one text, where a mark can part them.
_JOINED = 64
_PART = "\x01"


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``most_pieces`` bounds the memory of the tables of known pieces, not what
    is encoded: when the newer one is full it replaces the older one, and
    pieces that come again move on to the next.
    """

    def __init__(self, path: str, most_pieces: int = 200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_pieces = most_pieces
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._between, self._part = next(
            ((text, ids[0]) for text in (f" {_PART} ", _PART) if (ids := self._parting(text))), ("", None))

    def _parting(self, text: str) -> list[int] | None:
        """The one id of ``text`` if it has that between any pieces and leaves theirs alone."""
        pieces = ["a", " a", ",", "\n,", "a"]
        part, joined, *ids = self._plain([text, text.join(pieces), *pieces])
        if len(part) != 1 or joined != [i for own in ids for i in [*own, *part]][:-1]:
            return None
        # Beside other signs the mark stays a token of its own if no longer token has it.
        mark = self.tokenizer.id_to_token(part[0])
        return part if text != _PART or sum(mark in token for token in self.tokenizer.get_vocab()) == 1 else None

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; a call for each text costs much, so pieces are joined where that is safe."""
        if self._part is None:
            return [array("I", ids).tobytes() for ids in self._plain(pieces)]
        out = []
        groups = [pieces[lo:lo + _JOINED] for lo in range(0, len(pieces), _JOINED)]
        for group, ids in zip(groups, self._plain([self._between.join(g) for g in groups])):
            ids = np.array(ids, "<u4")
            cuts = np.flatnonzero(ids == self._part)
            # White space at an end and an apostrophe at a start depend on what is next to them.
            if len(cuts) == len(group) - 1 and not any(p[0] == "'" or p[-1].isspace() for p in group):
                data, ends = ids.tobytes(), (4 * cuts).tolist()
                out += [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(data)])]
            else:  # or a piece has the mark itself
                out += [array("I", own).tobytes() for own in self._plain(group)]
        return out

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > self.most_pieces // 2:
            self._older, self._known = self._known, {}
        missing = [p for p in pieces if p not in self._known]
        self._known.update((p, self._older[p]) for p in missing if p in self._older)
        new = [p for p in missing if p not in self._older]
        for lo in range(0, len(new), _AT_ONCE):
            some = new[lo:lo + _AT_ONCE]
            self._known.update(zip(some, self._encoded([p.decode() for p in some])))
        return [self._known[p] for p in pieces]

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens around it; a null text has none."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string())
        texts = texts.fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or ends[0] == ends[-1]:
            return [b""] * len(texts)
        text = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        begins = np.zeros(len(text) + 1, bool)
        begins[_cuts(text)] = begins[ends] = True
        begins = np.flatnonzero(begins)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins), pa.py_buffer(text)])
        coded = pieces.dictionary_encode()
        ids = self._ids_of(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        own, code = np.frombuffer(b"".join(ids), "<u4"), coded.indices.to_numpy()
        # Every piece copies its ids from where its distinct form has them.
        first, count = np.cumsum(sizes) - sizes, sizes[code]
        to = np.concatenate([[0], np.cumsum(count)])
        out = own[np.repeat(first[code] - to[:-1], count) + np.arange(to[-1])]
        bounds = to[np.searchsorted(begins, ends)]
        return [out[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for ``path``; later tasks find its pieces known."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
